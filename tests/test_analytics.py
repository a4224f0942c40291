"""Analyses without reference SQL, checked against brute force on collected small inputs."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from bazaar.operators.ranking import rank_counts, top_n
from bazaar.plans import analytics, approx
from bazaar.plans.warehouse import Warehouse

from conftest import data_dir

ROOT = "odd"


def test_rank_counts_brute_force(spark):
    values = [5, 1, 1, None, 3, 5, 5, 2, 8, 1] * 7 + list(range(100))
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = {r.x: (r.below, r.equal, r.total) for r in rank_counts(df, "x", buckets=5).collect()}
    present = [v for v in values if v is not None]
    for v in set(present):
        assert got[v] == (sum(p < v for p in present), present.count(v), len(present))


def test_rfm_scores_by_rank(spark):
    import bisect
    out = analytics.rfm_scores(spark, data_dir(ROOT)).toPandas()
    n = len(out)
    for col, score, greater_is_better in (("recency_days", "r_score", False), ("frequency", "f_score", True),
                                          ("monetary", "m_score", True)):
        vals = out[col].tolist()
        ordered = sorted(vals)
        for v, s in zip(vals, out[score].tolist()):
            worse = bisect.bisect_left(ordered, v) if greater_is_better else n - bisect.bisect_right(ordered, v)
            assert s == 1 + math.floor(5 * worse / n)


def test_top_n_has_no_shared_ranks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 3), ("b", 2)], "g string, v int")
    got = sorted(tuple(r) for r in top_n(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [("a", 1, 2), ("a", 3, 1), ("b", 2, 1)]


def _baskets(spark):
    items = Warehouse(spark, data_dir(ROOT)).enrich_order_items().where(
        F.col("product_category_name_english").isNotNull()).select("order_id", "product_category_name_english")
    baskets: dict[str, set] = {}
    for r in items.collect():
        baskets.setdefault(r[0], set()).add(r[1])
    return baskets


def test_basket_pairs_brute_force(spark):
    baskets = _baskets(spark)
    n = len(baskets)
    single = Counter(c for b in baskets.values() for c in b)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    got = {(r.cat_a, r.cat_b): (r.orders, r.lift) for r in approx.category_basket_pairs(spark, data_dir(ROOT)).collect()}
    assert set(got) == set(pairs)
    for (a, b), k in pairs.items():
        assert got[(a, b)][0] == k
        assert math.isclose(got[(a, b)][1], k * n / (single[a] * single[b]), rel_tol=1e-9)


def test_frequent_sets_brute_force(spark):
    baskets = _baskets(spark)
    n = len(baskets)
    s = max(2, math.ceil(0.001 * n))
    counts = Counter()
    for b in baskets.values():
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    want = {c: k for c, k in counts.items() if k >= s}
    got = {tuple(r.categories): r.orders for r in approx.frequent_category_sets(spark, data_dir(ROOT)).collect()}
    assert got == want


def test_quantiles_within_rank_error(spark):
    values = (Warehouse(spark, data_dir("sf0.01")).silver("order_payments").groupBy("order_id")
              .agg(F.sum("payment_value").alias("v")).where("v IS NOT NULL").toPandas()["v"].astype(float))
    ordered = sorted(values)
    n = len(ordered)
    for r in approx.approx_order_value_quantiles(spark, data_dir("sf0.01")).collect():
        target = math.ceil(r.probability * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.order_value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.005 * n


def test_distinct_buyers_within_five_percent(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    orders = wh.silver("orders").where("order_purchase_timestamp IS NOT NULL").join(
        wh.silver("customers").select("customer_id", "customer_unique_id"), "customer_id")
    exact = {r[0]: r[1] for r in orders.groupBy(F.trunc("order_purchase_timestamp", "month"))
             .agg(F.count_distinct("customer_unique_id")).collect()}
    for r in approx.approx_monthly_distinct_buyers(spark, data_dir("sf0.01")).collect():
        assert abs(r.buyers_estimate - exact[r.purchase_month]) <= 0.05 * exact[r.purchase_month]


def test_heavy_hitters_bounds(spark):
    lines = Warehouse(spark, data_dir("sf0.01")).silver("order_items")
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines_estimate for r in approx.approx_top_products(spark, data_dir("sf0.01")).collect()}
    for p, k in exact.items():
        if k >= 0.01 * n:
            assert p in got
        if k < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n


def test_dispatch_times_brute_force(spark):
    out = {r.seller_id: r for r in analytics.seller_dispatch_times(spark, data_dir(ROOT)).collect()}
    lines = Warehouse(spark, data_dir(ROOT)).fact_lines().where(
        "_seller_found AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL").select(
        "seller_id", "order_id", "order_approved_at", "order_delivered_carrier_date").distinct().toPandas()
    lines["h"] = (lines.order_delivered_carrier_date - lines.order_approved_at).dt.total_seconds() / 3600
    for seller, g in lines.groupby("seller_id"):
        r = out[seller]
        assert r.orders == len(g) and math.isclose(r.avg_dispatch_hours, g.h.mean(), rel_tol=1e-9)
        ordered = sorted(g.h)
        assert r.p50_dispatch_hours in ordered and r.p90_dispatch_hours in ordered
    assert set(out) == set(lines.seller_id)
