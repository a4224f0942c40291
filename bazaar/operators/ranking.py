"""Ranking helpers: dense numbering of a small value set and top-n per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import stored_copy


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of a column (combined map-side before the shuffle)."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def enumerate_values(df: DataFrame, column: str, key: str) -> DataFrame:
    """Number the distinct non-NULL values 1..n in ascending order (by code point).

    The numbering window has no partition, so it runs in one task; it is applied after
    the distinct, to a lookup domain such as statuses or payment types.
    """
    values = distinct_values(df, column)
    return values.select(F.row_number().over(Window.orderBy(F.col(column).asc())).cast("bigint").alias(key), column)


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n without shared ranks.

    Spark plans ``row_number() <= n`` as a window group limit, which trims each group
    before and after the shuffle, so large groups never sort in full.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def rank_counts(df: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """Exact ``value, below, equal, total`` for every distinct non-NULL value of a column.

    ``below`` counts rows with a strictly smaller value, ``equal`` rows with this value and
    ``total`` all rows with a value. Rows are first collapsed to one per distinct value,
    so a value shared by many rows costs one row. The distinct values are then range
    partitioned: running counts are computed inside each range and offset by the sizes of
    the ranges before it, so no single task ever orders the whole column.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("equal"))
    # Stored, because range boundaries are sampled anew whenever the shuffle is planned again.
    ranged = stored_copy(counts.repartitionByRange(buckets, value).withColumn("_part", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("equal").over(inside), F.lit(0)))
    sizes = local.groupBy("_part").agg(F.sum("equal").alias("_size"))
    # One row per range: the ranges before each one, and all of them.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    return local.join(offsets, "_part").select(
        value, (F.col("_offset") + F.col("_before")).cast("bigint").alias("below"),
        F.col("equal").cast("bigint"), F.col("total").cast("bigint"))
