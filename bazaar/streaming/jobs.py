"""The streaming jobs of the warehouse, each reading a feed table's files as a stream.

Every job takes ``(spark, root)``, streams ``<root>/<feed>.parquet`` with a fresh checkpoint
and output folder below the shared checkpoint root, runs until the files present are
consumed and returns its final table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans.specs import DEFAULT_RUN_TS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS
from bazaar.plans.warehouse import CUSTOMER_KEYS, CUSTOMER_TRACKED, Warehouse, customer_loads_of
from bazaar.session import fresh_location
from bazaar.sources.tables import table_path
from bazaar.streaming.feeds import hourly_counts, payment_totals, stream_alerts, stream_customer_history, \
    stream_to_silver


def _silver_stream(spark: SparkSession, root: str, table: str, spec, label: str,
                   run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    loc = fresh_location(spark, label)
    return stream_to_silver(spark, table_path(root, table), spec, f"{loc}/silver", f"{loc}/checkpoint", run_ts)


def stream_orders_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """The orders feed cleaned as a stream and upserted by order_id into silver orders."""
    return _silver_stream(spark, root, "bronze_orders", ORDERS, "stream-orders")


def stream_hourly_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per purchase hour over the whole orders stream (no row dropped as late)."""
    return hourly_counts(_silver_stream(spark, root, "bronze_orders", ORDERS, "stream-hourly"))


def stream_payment_totals_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Payment count and value per type over the payments stream, each payment once."""
    return payment_totals(_silver_stream(spark, root, "bronze_order_payments", ORDER_PAYMENTS, "stream-payments"))


def stream_low_score_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Low scores for late or undelivered orders, from the reviews stream, one alert per review."""
    return stream_alerts(spark, table_path(root, "bronze_order_reviews"), ORDER_REVIEWS,
                         Warehouse(spark, root).silver("orders"), fresh_location(spark, "stream-reviews"), DEFAULT_RUN_TS)


def stream_customer_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Customer history kept current from archived extracts arriving as a stream."""
    loc = fresh_location(spark, "stream-history")

    def prepare(staged: DataFrame) -> DataFrame:
        return customer_loads_of(staged.drop("batch", "source_file_name"))

    return stream_customer_history(spark, table_path(root, "customer_extracts"), f"{loc}/history",
                                   f"{loc}/checkpoint", prepare, CUSTOMER_KEYS, CUSTOMER_TRACKED)
