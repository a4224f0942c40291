"""Streams resumed after a stop give exactly the batch results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from bazaar.operators.cleaning import clean
from bazaar.plans.specs import DEFAULT_RUN_TS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS
from bazaar.plans.warehouse import CUSTOMER_KEYS, CUSTOMER_TRACKED, Warehouse, customer_loads_of
from bazaar.session import list_names
from bazaar.streaming.feeds import hourly_counts, low_score_alerts, payment_totals, stream_alerts, stream_customer_history, stream_to_silver

from conftest import as_bag, data_dir


def split_feed(spark, table: str, parts: int, inbox: str, by: str | None = None):
    """Write the test feed as ``parts`` files, in file order, into separate drop folders."""
    df = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    order = F.col(by) if by else F.monotonically_increasing_id()
    numbered = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    drops = []
    for i in range(1, parts + 1):
        path = f"{inbox}-drop{i}"
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        drops.append(path)
    return df, drops


def land(spark, drops, inbox):
    for d in drops:
        spark.read.parquet(d).coalesce(1).write.mode("append").parquet(inbox)


def test_orders_stream_resumes_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="bazaar-stream-")
    inbox = f"{base}/inbox"
    feed, drops = split_feed(spark, "bronze_orders", 3, inbox)
    land(spark, drops[:1], inbox)
    stream_to_silver(spark, inbox, ORDERS, f"{base}/silver", f"{base}/ckpt", DEFAULT_RUN_TS).count()
    land(spark, drops[1:], inbox)
    out = stream_to_silver(spark, inbox, ORDERS, f"{base}/silver", f"{base}/ckpt", DEFAULT_RUN_TS)
    cols = [c for c in out.columns if c != "source_file_name"]
    want = clean(feed, ORDERS, DEFAULT_RUN_TS).select(cols)
    assert as_bag(map(tuple, out.select(cols).collect())) == as_bag(map(tuple, want.collect()))


def test_silver_table_is_rewritten_once_for_all_batches_of_a_start(spark):
    base = tempfile.mkdtemp(prefix="bazaar-stream-")
    inbox = f"{base}/inbox"
    feed, drops = split_feed(spark, "bronze_orders", 3, inbox)
    land(spark, drops, inbox)
    out = stream_to_silver(spark, inbox, ORDERS, f"{base}/silver", f"{base}/ckpt", DEFAULT_RUN_TS, files_per_batch=1)
    assert sum(name.startswith("v") for name in list_names(spark, f"{base}/silver")) == 1
    assert out.count() == clean(feed, ORDERS, DEFAULT_RUN_TS).count()


def test_payment_totals_count_each_payment_once(spark):
    base = tempfile.mkdtemp(prefix="bazaar-stream-")
    inbox = f"{base}/inbox"
    feed, drops = split_feed(spark, "bronze_order_payments", 2, inbox)
    land(spark, drops, inbox)
    out = stream_to_silver(spark, inbox, ORDER_PAYMENTS, f"{base}/silver", f"{base}/ckpt", DEFAULT_RUN_TS,
                           files_per_batch=1)
    want = payment_totals(clean(feed, ORDER_PAYMENTS, DEFAULT_RUN_TS))
    assert as_bag(map(tuple, payment_totals(out).collect())) == as_bag(map(tuple, want.collect()))


def test_alerts_are_emitted_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="bazaar-stream-")
    inbox = f"{base}/inbox"
    feed, drops = split_feed(spark, "bronze_order_reviews", 2, inbox, by="review_id")
    orders = Warehouse(spark, data_dir("odd")).silver("orders")

    def start():
        found = stream_alerts(spark, inbox, ORDER_REVIEWS, orders, f"{base}/state", DEFAULT_RUN_TS)
        return as_bag(map(tuple, found.collect()))

    land(spark, drops[:1], inbox)
    first = start()
    assert first and start() == first  # a start without new files emits nothing
    land(spark, drops[1:], inbox)
    both = start()
    want = low_score_alerts(clean(feed, ORDER_REVIEWS, DEFAULT_RUN_TS), orders)
    assert first < both and both == as_bag(map(tuple, want.collect()))


def test_customer_stream_applies_each_run_once(spark):
    base = tempfile.mkdtemp(prefix="bazaar-stream-")
    inbox = f"{base}/inbox"
    _, drops = split_feed(spark, "customer_extracts", 2, inbox, by="run_ts")
    land(spark, drops[:1], inbox)

    def prepare(staged):
        return customer_loads_of(staged.drop("batch", "source_file_name"))

    stream_customer_history(spark, inbox, f"{base}/history", f"{base}/ckpt", prepare, CUSTOMER_KEYS,
                            CUSTOMER_TRACKED, source_complete=False).count()
    land(spark, drops[1:], inbox)
    out = stream_customer_history(spark, inbox, f"{base}/history", f"{base}/ckpt", prepare, CUSTOMER_KEYS,
                                  CUSTOMER_TRACKED)
    want = Warehouse(spark, data_dir("odd")).replayed_history()
    assert as_bag(map(tuple, out.select(want.columns).collect())) == as_bag(map(tuple, want.collect()))


def streamed(spark, table, spec):
    """A feed that arrived as three files, cleaned as a stream; the table must have been written once."""
    base = tempfile.mkdtemp(prefix="bazaar-stream-")
    feed, drops = split_feed(spark, table, 3, f"{base}/inbox")
    land(spark, drops, f"{base}/inbox")
    out = stream_to_silver(spark, f"{base}/inbox", spec, f"{base}/silver", f"{base}/ckpt", DEFAULT_RUN_TS, files_per_batch=1)
    assert sum(name.startswith("v") for name in list_names(spark, f"{base}/silver")) == 1
    return out, clean(feed, spec, DEFAULT_RUN_TS)


def test_hourly_counts_of_several_files(spark):
    out, want = (hourly_counts(orders) for orders in streamed(spark, "bronze_orders", ORDERS))
    assert as_bag(map(tuple, out.collect())) == as_bag(map(tuple, want.collect()))


def test_alerts_of_several_files(spark):
    orders = Warehouse(spark, data_dir("odd")).silver("orders")
    out, want = (low_score_alerts(reviews, orders) for reviews in streamed(spark, "bronze_order_reviews", ORDER_REVIEWS))
    assert as_bag(map(tuple, out.collect())) == as_bag(map(tuple, want.collect()))


def test_payment_totals_of_several_files(spark):
    out, want = (payment_totals(payments) for payments in streamed(spark, "bronze_order_payments", ORDER_PAYMENTS))
    assert as_bag(map(tuple, out.collect())) == as_bag(map(tuple, want.collect()))
