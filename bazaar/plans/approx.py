"""Approximate summaries with stated error bounds, and basket analysis of categories.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and distinct
counts its HyperLogLog++ sketch (``approx_count_distinct``); both are built per partition
and merged, so no group is ever gathered in one task. Heavy hitters are counted exactly
with map-side combining, which already satisfies their bounds.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.warehouse import Warehouse

PROBABILITIES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# Sketch accuracy: the rank error of percentile_approx is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of order value (sum of an order's payments) across all paid orders."""
    values = (Warehouse(spark, root).silver("order_payments").groupBy("order_id")
              .agg(F.sum("payment_value").alias("order_value")).where(F.col("order_value").isNotNull()))
    quantiles = values.agg(F.percentile_approx(F.col("order_value").cast("double"), list(PROBABILITIES),
                                               QUANTILE_ACCURACY).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in PROBABILITIES]).alias("probability"), F.col("q").alias("v"))
    return quantiles.select(F.inline(pairs)).select(
        F.col("probability").cast("double"), F.col("v").cast("double").alias("order_value"))


def _orders_of_people(wh: Warehouse) -> DataFrame:
    orders = wh.silver("orders").where(F.col("order_purchase_timestamp").isNotNull())
    people = wh.silver("customers").select("customer_id", "customer_unique_id", "customer_state")
    return orders.join(people, "customer_id")


def approx_monthly_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct people buying per month (HyperLogLog, ~1% standard error)."""
    orders = _orders_of_people(Warehouse(spark, root))
    return orders.groupBy(F.trunc("order_purchase_timestamp", "month").alias("purchase_month")).agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("double").alias("buyers_estimate"),
        F.count(F.lit(1)).alias("orders"))


def approx_delivery_days_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of delivery time (days) per customer state."""
    orders = _orders_of_people(Warehouse(spark, root)).where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("customer_state").isNotNull())
    days = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"),
                            F.col("order_delivered_customer_date")).cast("double") / 86400.0
    out = orders.select("customer_state", days.alias("d")).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.percentile_approx("d", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return out.select("customer_state", "orders", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))


def approx_top_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all cleaned lines, with their line counts.

    Counts are exact (partial aggregation per partition, then a shuffle of one row per
    product and partition). The line total is computed first as one number and used as a
    literal threshold.
    """
    lines = Warehouse(spark, root).silver("order_items")
    total = lines.count()
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return per_product.where(F.col("n") >= F.lit(total * share)).select(
        "product_id", F.col("n").cast("double").alias("lines_estimate"))


# ---- baskets ------------------------------------------------------------------------

def category_baskets(wh: Warehouse) -> DataFrame:
    """One row per (order_id, English category) of the enriched lines."""
    return (wh.enrich_order_items().where(F.col("product_category_name_english").isNotNull())
            .select("order_id", F.col("product_category_name_english").alias("category")).distinct())


def category_basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of categories bought in the same order, with basket counts and lift.

    Each order is first reduced to its distinct categories, so the pairs of one order are
    bounded by the number of categories (a closed, small domain) however many lines the
    order has; pairs are then counted with map-side combining. The number of baskets is
    computed first as one number.
    """
    baskets = category_baskets(Warehouse(spark, root))
    a = baskets.select("order_id", F.col("category").alias("cat_a"))
    b = baskets.select("order_id", F.col("category").alias("cat_b"))
    pairs = a.join(b, "order_id").where(F.col("cat_a") < F.col("cat_b")).groupBy("cat_a", "cat_b").agg(
        F.count(F.lit(1)).alias("orders"))
    singles = baskets.groupBy("category").agg(F.count(F.lit(1)).alias("n_cat"))
    n = baskets.select("order_id").distinct().count()
    out = (pairs.join(singles.select(F.col("category").alias("cat_a"), F.col("n_cat").alias("n_a")), "cat_a")
           .join(singles.select(F.col("category").alias("cat_b"), F.col("n_cat").alias("n_b")), "cat_b"))
    lift = (F.col("orders").cast("double") * F.lit(float(n))) / (F.col("n_a").cast("double") * F.col("n_b"))
    return out.select("cat_a", "cat_b", F.col("orders").cast("bigint"), lift.alias("lift"))


def frequent_category_sets(spark: SparkSession, root: str, min_share: float = 0.001,
                           min_baskets: int = 2) -> DataFrame:
    """All category sets contained in at least max(2, ceil(0.001 * n)) baskets (FP-growth)."""
    baskets = category_baskets(Warehouse(spark, root))
    items = baskets.groupBy("order_id").agg(F.collect_set("category").alias("items"))
    n = items.count()
    if n == 0:
        return spark.createDataFrame([], "categories array<string>, size int, orders bigint")
    support = max(min_baskets, math.ceil(min_share * n))
    # FP-growth keeps itemsets with count >= ceil(minSupport * n); half a basket below s
    # makes that exactly s despite floating point.
    model = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / n, minConfidence=1.0).fit(items)
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").alias("categories"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("orders"))
