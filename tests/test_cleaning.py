"""Feed cleaners on small hand-made feeds (made up for the test), including odd rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from bazaar.operators.cleaning import clean, keep_first, rejection_counts
from bazaar.plans.specs import DEFAULT_RUN_TS, ORDER_ITEMS, ORDER_REVIEWS, ORDERS, PRODUCTS, SPECS

MEASURES = "product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, " \
           "product_length_cm, product_height_cm, product_width_cm"


def products(spark, rows):
    schema = "product_id string, product_category_name string, " + ", ".join(
        f"{m.strip()} string" for m in MEASURES.split(","))
    return spark.createDataFrame(rows, schema)


def test_product_dedupes_before_dropping_negatives(spark):
    # The listed-twice product keeps the row with weight -1 (it sorts first) and then vanishes.
    df = products(spark, [("p1", "moda", "1", "1", "1", "-1", "1", "1", "1"),
                          ("p1", "moda", "1", "1", "1", "100", "1", "1", "1"),
                          ("p2", None, None, None, None, "5", "1", "1", "1"),
                          (None, "x", "1", "1", "1", "1", "1", "1", "1")])
    out = clean(df, PRODUCTS, DEFAULT_RUN_TS).collect()
    assert [r.product_id for r in out] == ["p2"]
    counts = {r.reason: r.rejected_rows for r in rejection_counts(df, PRODUCTS, DEFAULT_RUN_TS).collect()}
    assert counts == {"required_null": 1, "duplicate_key": 1, "negative_value": 1}


def test_item_collisions_stay_and_money_rules(spark):
    df = spark.createDataFrame([
        ("o1", "1", "pA", "s1", "2018-01-01 00:00:00", "10.00", "1.00"),
        ("o1", "1", "pB", "s1", "2018-01-01 00:00:00", "11.00", "1.00"),
        ("o1", "1", "pB", "s1", "2018-01-01 00:00:00", "11.00", "1.00"),
        ("o2", "2", "pA", "s1", None, "-1.00", "0"),
        ("o3", "1.0", "pA", "s1", None, None, "0"),
        ("o4", "x", "pA", "s1", None, "1", "1"),
    ], "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, "
       "price string, freight_value string")
    out = {(r.order_id, r.product_id): r for r in clean(df, ORDER_ITEMS, DEFAULT_RUN_TS).collect()}
    assert set(out) == {("o1", "pA"), ("o1", "pB"), ("o3", "pA")}
    assert out[("o3", "pA")].price is None and out[("o3", "pA")].freight_value == Decimal("0.00")
    counts = {r.reason: r.rejected_rows for r in rejection_counts(df, ORDER_ITEMS, DEFAULT_RUN_TS).collect()}
    assert counts == {"required_null": 1, "negative_value": 1, "duplicate_key": 1}


def test_review_filed_twice_keeps_smaller_order(spark):
    df = spark.createDataFrame([
        ("r1", "o9", "5", None, None, None, None),
        ("r1", "o2", "1", " Ruim ", "não\tchegou\r\n", "2018-01-01 00:00:00", None),
        ("r2", "o3", "6", None, None, None, None),
        ("r3", "o3", " 4.0", None, "", None, None),
        ("r4", "o4", None, None, None, None, None),
    ], "review_id string, order_id string, review_score string, review_comment_title string, "
       "review_comment_message string, review_creation_date string, review_answer_timestamp string")
    out = {r.review_id: r for r in clean(df, ORDER_REVIEWS, DEFAULT_RUN_TS).collect()}
    assert set(out) == {"r1", "r3"}
    assert out["r1"].order_id == "o2" and out["r1"].review_comment_message == "não chegou "
    assert out["r1"].review_comment_title == "Ruim" and out["r3"].review_score == 4


def test_blank_key_is_a_value_and_null_key_drops(spark):
    df = spark.createDataFrame([("   ", "c1", "DELIVERED ", None, None, None, None, None),
                                (None, "c1", "shipped", None, None, None, None, None)],
                               ", ".join(f"{c} string" for c in SPECS["orders"].names))
    out = clean(df, ORDERS, DEFAULT_RUN_TS).collect()
    assert [(r.order_id, r.order_status) for r in out] == [("", "delivered")]


def test_keep_first_is_partitioning_independent(spark):
    rows = [(k % 7, f"v{(k * 37) % 11}", None if k % 5 == 0 else k % 3) for k in range(300)]
    df = spark.createDataFrame(rows, "k int, a string, b int")
    one = sorted(keep_first(df.repartition(1), ["k"]).collect())
    many = sorted(keep_first(df.repartition(13, "a"), ["k"]).collect())
    assert one == many
    brute = {}
    for k, a, b in rows:
        key = (a is None, a, b is None, b)
        if k not in brute or key < brute[k][0]:
            brute[k] = (key, (k, a, b))
    assert sorted(tuple(r) for r in one) == sorted(v[1] for v in brute.values())


def test_rejections_add_up(spark):
    from conftest import data_dir
    from bazaar.plans.silver import rejected_rows_report, row_count_audit
    root = data_dir("odd")
    rejected = rejected_rows_report(spark, root).groupBy("table_name").agg(F.sum("rejected_rows").alias("r"))
    audit = row_count_audit(spark, root)
    joined = audit.join(rejected, "table_name").collect()
    assert len(joined) == 8
    for r in joined:
        assert r.raw_count - r.clean_count == r.r, r
