"""Feeds read as streams: incremental cleaning into silver tables and running summaries.

Each stream reads the files of a feed as they arrive, about ``BATCH_BYTES`` bytes at a time. It cleans
every micro-batch with the batch cleaner's value rules and filters and stores its rows next to a
versioned silver table. When the files present are consumed, the rows that arrived since the
table's current version are upserted by key in one rewrite, whatever the number of batches:

* the survivor of a key is the smallest of its rows, so a batch stored again after a restart
  changes nothing;
* a ``CURRENT`` pointer, which also names the last batch included, moves only after a version
  is complete.

Together with the stream's checkpoint this gives exactly-once tables across restarts.
Summaries over the whole stream are computed from the final silver table, which equals
the batch cleaner's output on the whole feed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.operators.cleaning import Dedupe, FeedSpec, keep_first, typed_feed
from bazaar.operators.history import scd2_apply, zoneless
from bazaar.session import list_names, read_marker, write_marker

BATCH_BYTES = 1 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table (a folder, or a single file) as they arrive.

    A micro-batch takes ``files_per_batch`` files, or files of about ``BATCH_BYTES`` bytes in all.
    The schema is taken from the files present when the stream starts; every row gets
    the file it came from as ``source_file_name``.
    """
    schema: StructType = spark.read.parquet(path).schema
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_dir(spark, path):
        df = reader.parquet(path)
    else:
        parent, name = path.rstrip("/").rsplit("/", 1)
        df = reader.option("pathGlobFilter", name).parquet(parent)
    return df.withColumn("source_file_name", F.col("_metadata.file_name"))


class VersionedTable:
    """A table kept as numbered versions with a pointer to the complete one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> str | None:
        name = read_marker(self.spark, f"{self.root}/CURRENT")
        return f"{self.root}/{name.splitlines()[0].strip()}" if name else None

    def store_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("append").parquet(f"{self.root}/arrived/{batch_id}")

    def upsert_batches(self, keys: list[str], schema: StructType) -> None:
        """New version = the first row of each key among the current version and the batches stored since."""
        included = (read_marker(self.spark, f"{self.root}/CURRENT") or "\n-1").splitlines()[1]
        batches = sorted(int(name) for name in list_names(self.spark, f"{self.root}/arrived") if int(name) > int(included))
        if not batches:
            return
        rows = self.spark.read.schema(schema).parquet(*(f"{self.root}/arrived/{batch}" for batch in batches))
        version = f"v{batches[-1]}-{uuid.uuid4().hex[:12]}"
        keep_first(self.read(schema).unionByName(rows), keys).write.parquet(f"{self.root}/{version}")
        write_marker(self.spark, f"{self.root}/CURRENT", f"{version}\n{batches[-1]}")

    def read(self, schema: StructType) -> DataFrame:
        path = self.current()
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)


def _prefilters(spec: FeedSpec) -> list:
    """Row steps before the dedupe (they look at one row at a time)."""
    steps = []
    for step in spec.steps:
        if isinstance(step, Dedupe):
            break
        steps.append(step)
    return steps


def _postfilters(spec: FeedSpec) -> list:
    after, seen = [], False
    for step in spec.steps:
        if isinstance(step, Dedupe):
            seen = True
        elif seen:
            after.append(step)
    return after


def stream_to_silver(spark: SparkSession, source: str, spec: FeedSpec, table_root: str, checkpoint: str,
                     run_ts: dt.datetime, files_per_batch: int | None = None) -> DataFrame:
    """Clean a feed as a stream into the versioned silver table at ``table_root``.

    Runs until the files present are consumed (``availableNow``) and returns the table.
    Restarting with the same ``checkpoint`` resumes after the last committed batch.
    Steps after the dedupe (negative measures of products) are applied when the table
    is read, because they look at the survivor.
    """
    raw = read_stream(spark, source, files_per_batch)
    typed = typed_feed(raw, spec, run_ts)
    for step in _prefilters(spec):
        typed = typed.where(step.keep())
    typed = typed.select(spec.output_columns)
    table = VersionedTable(spark, table_root)
    query = (typed.writeStream.foreachBatch(table.store_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    table.upsert_batches(list(spec.dedupe_keys), typed.schema)
    out = table.read(typed.schema)
    for step in _postfilters(spec):
        out = out.where(step.keep())
    return out


def hourly_counts(silver_orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase hour ``[window_start, +1 hour)``."""
    timed = silver_orders.where(F.col("order_purchase_timestamp").isNotNull())
    return timed.groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w")).agg(
        F.count_distinct("order_id").alias("orders")).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), F.col("orders").cast("bigint"))


def payment_totals(silver_payments: DataFrame) -> DataFrame:
    """Payments and value per payment type (NULL type as one group)."""
    return silver_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("payment_value"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("value_sum"))


def low_score_alerts(silver_reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Reviews scoring 1 or 2 whose order arrived after its estimate or never arrived."""
    header = orders.select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    joined = silver_reviews.where(F.col("review_score") <= 2).join(header, "order_id")
    days_late = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    late = F.col("order_delivered_customer_date").isNull() | F.coalesce(days_late > 0, F.lit(False))
    return joined.where(late).select("review_id", "order_id", "review_score", days_late.cast("int").alias("days_late"))


def emit_once(log: str, alerts: DataFrame, keys: list[str]) -> DataFrame:
    """Append to the log at ``log`` the alerts whose keys it doesn't hold yet; return the whole log.

    An append that stops half-way leaves whole rows only, which the next call finds and does not
    repeat. What was emitted stays as it was, even if the row behind it changes later.
    """
    spark = alerts.sparkSession
    if any(name.endswith(".parquet") for name in list_names(spark, log)):
        alerts = alerts.join(spark.read.schema(alerts.schema).parquet(log).select(*keys), keys, "left_anti").select(alerts.columns)
    alerts.write.mode("append").parquet(log)
    return spark.read.schema(alerts.schema).parquet(log)


def stream_alerts(spark: SparkSession, source: str, spec: FeedSpec, orders: DataFrame, state_root: str,
                  run_ts: dt.datetime, files_per_batch: int | None = None) -> DataFrame:
    """Read the reviews that have arrived and emit their alerts; ``state_root`` carries progress to the next start.

    Alerts are drawn when the files present are consumed, from the surviving row of each review.
    """
    reviews = stream_to_silver(spark, source, spec, f"{state_root}/silver", f"{state_root}/checkpoint", run_ts,
                               files_per_batch)
    return emit_once(f"{state_root}/alerts", low_score_alerts(reviews, orders), ["review_id"])


def stream_customer_history(spark: SparkSession, source: str, history_root: str, checkpoint: str,
                            prepare, keys: list[str], tracked: list[str], files_per_batch: int | None = None,
                            source_complete: bool = True) -> DataFrame:
    """Apply archived full extracts arriving as a stream, one run at a time, each once.

    Rows are staged per batch; a run is applied once rows of a later run have arrived
    (runs land in run order). The latest run is applied at the end only when
    ``source_complete`` says no more of its rows can arrive; otherwise it waits for the
    next start. ``prepare`` turns a run's staged raw rows into its extract (one row per
    key). Applied runs are recorded next to the versioned history, so a restart resumes
    at the next unapplied run and never applies a run twice or in part.
    """
    staged_root = f"{history_root}/staged"
    history = VersionedTable(spark, f"{history_root}/versions")
    raw = read_stream(spark, source, files_per_batch)

    def applied_runs() -> list[str]:
        """Run times that the current history includes; the pointer lists them after its folder."""
        return (read_marker(spark, f"{history.root}/CURRENT") or "").splitlines()[1:]

    def apply_runs(complete_before: dt.datetime | None) -> None:
        if not list_names(spark, staged_root):
            return
        staged = spark.read.parquet(staged_root)
        runs = sorted(r["run_ts"] for r in staged.select("run_ts").distinct().collect())
        done = applied_runs()
        for run in runs:
            if complete_before is not None and run >= complete_before:
                break
            stamp = run.isoformat()
            if stamp in done:
                continue
            extract = prepare(staged.where(F.col("run_ts") == zoneless(run)))
            current = history.current()
            if current is None:
                empty = extract.select("*", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                                       F.lit(None).cast("timestamp_ntz").alias("valid_to")).where(F.lit(False))
                base = empty
            else:
                base = spark.read.parquet(current)
            new = scd2_apply(base, extract, keys, tracked, run)
            version = f"run-{uuid.uuid4().hex[:12]}"  # never the folder that is being read
            new.write.parquet(f"{history.root}/{version}")
            done.append(stamp)
            write_marker(spark, f"{history.root}/CURRENT", "\n".join([version, *done]))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staged_root}/batch={batch_id}")
        latest = spark.read.parquet(staged_root).agg(F.max("run_ts")).collect()[0][0]
        apply_runs(latest)

    query = (raw.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if source_complete:
        apply_runs(None)
    current = history.current()
    if current is None:
        return spark.createDataFrame([], raw.schema)
    return spark.read.parquet(current)
