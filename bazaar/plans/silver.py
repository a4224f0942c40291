"""Bronze to silver: the eight feed cleaners and the reports about what cleaning did.

Every function takes ``(spark, root)``: ``root`` is the folder holding the landed feeds
as ``<root>/bronze_<feed>.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.cleaning import rejection_counts, standardize_names
from bazaar.plans.specs import DEFAULT_RUN_TS, FEEDS, text_limits
from bazaar.plans.warehouse import Warehouse


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders feed -> one typed row per order_id (status lower-cased, strict timestamps)."""
    return Warehouse(spark, root).silver("orders")


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines -> typed rows; money as decimal(12,2); NULL ids and negative money dropped."""
    return Warehouse(spark, root).silver("order_items")


def clean_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments -> one typed row per (order_id, payment_sequential)."""
    return Warehouse(spark, root).silver("order_payments")


def clean_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews -> one row per review_id with normalized comments and scores in 1..5."""
    return Warehouse(spark, root).silver("order_reviews")


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current customer extract -> one row per account."""
    return Warehouse(spark, root).silver("customers")


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Products -> one row per product_id, deduplicated before negative measures are dropped."""
    return Warehouse(spark, root).silver("products")


def clean_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers (untidy header names included) -> one row per seller_id."""
    return Warehouse(spark, root).silver("sellers")


def clean_category_translation(spark: SparkSession, root: str) -> DataFrame:
    """Category translation -> one English name per local category name."""
    return Warehouse(spark, root).silver("product_category_name_translation")


def row_count_audit_of(wh: Warehouse) -> DataFrame:
    parts = []
    for spec, _ in FEEDS:
        parts.append(wh.feed(spec.name).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(spec.name).alias("table_name"), F.lit("raw").alias("kind"), "n"))
        parts.append(wh.silver(spec.name).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(spec.name).alias("table_name"), F.lit("clean").alias("kind"), "n"))
    return _union(parts).groupBy("table_name").agg(
        F.sum(F.when(F.col("kind") == "raw", F.col("n"))).cast("bigint").alias("raw_count"),
        F.sum(F.when(F.col("kind") == "clean", F.col("n"))).cast("bigint").alias("clean_count"))


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and rows kept per feed (eight rows)."""
    return row_count_audit_of(Warehouse(spark, root))


def rejected_rows_report(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rows removed per feed and cleaning step, each counted under the first step removing it."""
    wh = Warehouse(spark, root, run_ts)
    parts = [rejection_counts(wh.feed(spec.name), spec, run_ts)
             .select(F.lit(spec.name).alias("table_name"), "reason", "rejected_rows") for spec, _ in FEEDS]
    return _union(parts)


def profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, NULL count and exact distinct count of every column.

    Each row is unpivoted into (column, value-as-text) pairs and counted per pair with
    map-side combining, so one very common value costs no more than a rare one, and all
    columns share one shuffle instead of one distinct aggregation each.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in df.columns])
    per_value = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    every_column = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n bigint")
    per_value = per_value.union(every_column)  # an empty table's columns are reported as well
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count_if(F.col("value").isNotNull()).cast("bigint").alias("distinct_count"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count", "distinct_count")


def profile_silver_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned table and column: rows, NULLs and distinct non-NULL values."""
    wh = Warehouse(spark, root)
    return _union([profile_of(wh.silver(spec.name), spec.name) for spec, _ in FEEDS])


def text_length_violations(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """Columns with values longer than their declared length (code points)."""
    cols = [c for c in df.columns if c in limits]
    aggs = []
    for i, c in enumerate(cols):
        length = F.char_length(F.col(c))
        aggs.append(F.count_if(length > limits[c]).alias(f"o{i}"))
        aggs.append(F.max(length).alias(f"m{i}"))
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(limits[c]).alias("declared_length"),
                              F.col(f"o{i}").cast("bigint").alias("overlong_rows"),
                              F.col(f"m{i}").cast("int").alias("max_length")) for i, c in enumerate(cols)])
    return (df.agg(*aggs).select(F.inline(rows)).where(F.col("overlong_rows") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name", "declared_length",
                    "overlong_rows", "max_length"))


def check_text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text columns holding values longer than the raw tables allow."""
    wh = Warehouse(spark, root)
    return _union([text_length_violations(wh.silver(spec.name), spec.name, text_limits(spec))
                   for spec, _ in FEEDS])


def validate_feed_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's header against the columns its cleaner expects (names stripped, lower-cased).

    Only the schemas are read (no rows); the eight results are assembled as one small
    DataFrame of metadata.
    """
    wh = Warehouse(spark, root)
    rows = []
    for spec, _ in FEEDS:
        header = [c for c in standardize_names(wh.feed(spec.name)).columns if c != "source_file_name"]
        expected = spec.names
        missing = sorted(set(expected) - set(header))
        extra = sorted(set(header) - set(expected))
        rows.append((spec.name, missing, extra, not missing and not extra))
    return spark.createDataFrame(
        rows, "feed_name string, missing_columns array<string>, extra_columns array<string>, ok boolean")

