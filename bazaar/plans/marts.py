"""Intermediate models, customer history, dimensions and facts as queries.

Every function takes ``(spark, root)`` where ``root`` holds the landed feeds and the
archive of earlier customer extracts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from bazaar.operators.history import VALID_FROM, VALID_TO, as_of, integrity_problems
from bazaar.plans.warehouse import CUSTOMER_KEYS, CUSTOMER_TRACKED, Warehouse
from bazaar.session import fresh_location

AS_OF = dt.datetime(2018, 8, 15, 0, 0, 0)


def enrich_products(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned product with the English name of exactly its category."""
    return Warehouse(spark, root).enrich_products()


def enrich_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned order line with its order header, categories, seller location and total."""
    return Warehouse(spark, root).enrich_order_items()


def dedupe_customer_loads(spark: SparkSession, root: str) -> DataFrame:
    """One archived customer row per account and load, with effective day and attribute hash."""
    return Warehouse(spark, root).dedupe_customer_loads()


def replay_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer history rebuilt from the archived full extracts, applied in run order."""
    return Warehouse(spark, root).replayed_history()


def snapshot_to(spark: SparkSession, root: str, history_path: str, out_path: str,
                run_ts: dt.datetime | None = None) -> DataFrame:
    """Apply the current extract to the history stored at ``history_path``; store it at ``out_path``.

    The new history always goes to a different location than the one it is read from,
    because overwriting a Parquet folder that is being read empties it first.
    """
    if history_path.rstrip("/") == out_path.rstrip("/"):
        raise ValueError("new history must be written to a new location")
    stored = spark.read.parquet(history_path)
    wh = Warehouse(spark, root, history=stored) if run_ts is None else Warehouse(spark, root, run_ts, stored)
    wh.history().write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def snapshot_customers(spark: SparkSession, root: str) -> DataFrame:
    """Apply the current full customer extract to the stored (replayed) history.

    The stored history is first written to its own location; the new history is written
    to a second one and read back.
    """
    base = fresh_location(spark, "customer-history")
    stored_path, new_path = f"{base}/v0", f"{base}/v1"
    Warehouse(spark, root).replayed_history().write.parquet(stored_path)
    return snapshot_to(spark, root, stored_path, new_path)


def customer_history_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per load time: versions opened and closed there, versions open after it, accounts changed."""
    hist = Warehouse(spark, root).history()
    runs = (hist.select(F.col(VALID_FROM).alias("run_ts"))
            .unionByName(hist.where(F.col(VALID_TO).isNotNull()).select(F.col(VALID_TO).alias("run_ts")))
            .distinct())
    events = (hist.select("customer_id", F.col(VALID_FROM).alias("run_ts"), F.lit(1).alias("o"), F.lit(0).alias("c"))
              .unionByName(hist.where(F.col(VALID_TO).isNotNull())
                           .select("customer_id", F.col(VALID_TO).alias("run_ts"), F.lit(0).alias("o"),
                                   F.lit(1).alias("c"))))
    per_account = events.groupBy("run_ts", "customer_id").agg(F.sum("o").alias("o"), F.sum("c").alias("c"))
    per_run = per_account.groupBy("run_ts").agg(
        F.sum("o").cast("bigint").alias("opened"), F.sum("c").cast("bigint").alias("closed"),
        F.count_if((F.col("o") > 0) & (F.col("c") > 0)).cast("bigint").alias("accounts_changed"))
    # Open versions after each run: versions started by then minus versions ended by then,
    # as running sums over the (few) run times.
    deltas = (hist.select(F.col(VALID_FROM).alias("t"), F.lit(1).alias("d"))
              .unionByName(hist.where(F.col(VALID_TO).isNotNull()).select(F.col(VALID_TO).alias("t"),
                                                                             F.lit(-1).alias("d")))
              .groupBy("t").agg(F.sum("d").alias("d")))
    running = deltas.select(F.col("t").alias("run_ts"),
                            F.sum("d").over(Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
                            .cast("bigint").alias("open_after"))
    return (runs.join(per_run, "run_ts", "left").join(running, "run_ts", "left")
            .select(F.col("run_ts").cast(TimestampNTZType()),
                    F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
                    F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
                    F.coalesce("open_after", F.lit(0)).cast("bigint").alias("open_after"),
                    F.coalesce("accounts_changed", F.lit(0)).cast("bigint").alias("accounts_changed")))


def customers_as_of(spark: SparkSession, root: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """Each account's version valid at ``instant`` (load time, not purchase time)."""
    hist = Warehouse(spark, root).history()
    return as_of(hist, instant).select("customer_id", *CUSTOMER_TRACKED, VALID_FROM)


def check_history_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose history has several open versions, empty intervals or overlaps."""
    return integrity_problems(Warehouse(spark, root).history(), CUSTOMER_KEYS)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: one row per history version with surrogate key and current flag."""
    return Warehouse(spark, root).dim_customers()


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_products()


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_sellers()


def dim_order_status(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_order_status()


def dim_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_payment_type()


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fct_order_items()


def fct_order_payments(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fct_order_payments()


def fct_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fct_order_reviews()
