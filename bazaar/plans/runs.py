"""The daily batch: audit feeds, land them, clean to silver, load raw tables, update customer
history, rebuild the marts and run the data assertions.

Each step writes its outputs under one run folder and then commits a marker file; a run
started again with the same folder skips committed steps and rewrites every output of an
uncommitted one whole, so a stop at any point (even in the middle of a table write)
ends, after the restart, with exactly the tables of an uninterrupted run.

Customer history is versioned: every application of an extract writes a new folder and
then moves the ``CURRENT`` pointer to it. The history being read is therefore never the
one being written, and a restart after the pointer moved reads the new history, to which
reapplying the same extract changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.cleaning import clean
from bazaar.plans.checks import quality_report_of, warehouse_models
from bazaar.plans.specs import DEFAULT_RUN_TS, FEEDS, RAW_TABLES, SPECS, text_limits
from bazaar.plans.warehouse import Warehouse
from bazaar.session import exists, fresh_location, read_marker, stored_copy, write_marker
from bazaar.sources.bronze import land_feed, read_landed, same_rows
from bazaar.sources.catalog import TOO_LONG, create_schema, load_full_refresh, load_with_quarantine, materialize_table, materialize_view, raw_table_ddl, truncate
from bazaar.sources.tables import read_table, table_path

DIMENSIONS = ("dim_customers", "dim_products", "dim_sellers", "dim_order_status", "dim_payment_type", "dim_date")
FACTS = ("fct_order_items", "fct_order_payments", "fct_order_reviews")
FEED_NAMES = [spec.name for spec, _ in FEEDS]


class RunStopped(RuntimeError):
    """Raised when a run is told to stop after a step (used to exercise restarts)."""


class StepFailed(RuntimeError):
    """A step of the daily run failed; later steps do not run."""


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts(spark: SparkSession, tables: list[tuple[str, DataFrame]], name: str = "table_name") -> DataFrame:
    """``name, row_count`` of stored tables, as one union of count aggregates."""
    return _union([df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(t).alias(name), "row_count") for t, df in tables])


# ---- feed audit and landing -------------------------------------------------------

def _data_bytes(spark: SparkSession, path: str) -> int | None:
    """Bytes of a landed file or folder of data files; None when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return int(fs.getContentSummary(hpath).getLength())


def audit_feeds_at(spark: SparkSession, root: str) -> DataFrame:
    """``feed_name, status, row_count`` for every expected feed, whether or not it exists.

    A missing or zero-byte file is ``missing_or_empty`` with NULL rows (the two are not
    told apart); a feed file holding zero rows is ``missing_or_empty`` with 0 rows. A failed feed
    does not stop the others being checked.
    """
    parts = []
    for spec, table in FEEDS:
        path = table_path(root, table)
        size = _data_bytes(spark, path)
        if not size:
            parts.append(spark.range(1).select(F.lit(spec.name).alias("feed_name"),
                                               F.lit(None).cast("bigint").alias("row_count")))
            continue
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(spec.name).alias("feed_name"), "row_count"))
    rows = _union(parts)
    status = F.when(F.coalesce(F.col("row_count"), F.lit(0)) > 0, F.lit("ok")).otherwise(F.lit("missing_or_empty"))
    return rows.select("feed_name", status.alias("status"), "row_count")


def audit_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Status of the eight expected raw feeds in ``root``."""
    return audit_feeds_at(spark, root)


def land_bronze(spark: SparkSession, root: str, bronze_root: str) -> DataFrame:
    """Land every feed as CSV under ``bronze_root/<feed>/`` and verify the read-back copy."""
    parts = []
    for spec, table in FEEDS:
        source = read_table(spark, root, table)
        target = f"{bronze_root}/{spec.name}"
        land_feed(source, target)
        landed = read_landed(spark, target).drop("source_file_name")
        rows = landed.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
            F.lit(spec.name).alias("feed_name"), "n", F.lit(None).cast("boolean").alias("same"))
        check = same_rows(source.select([F.col(c).cast("string").alias(c) for c in source.columns]), landed).select(
            F.lit(spec.name).alias("feed_name"), F.lit(None).cast("bigint").alias("n"), F.col("identical").alias("same"))
        parts += [rows, check]
    return _union(parts).groupBy("feed_name").agg(F.max("n").alias("rows_written"),
                                                  F.max("same").alias("identical"))


def land_bronze_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land the feeds of ``root`` under a fresh bronze folder; report rows and exactness."""
    return land_bronze(spark, root, f"{fresh_location(spark, 'landing')}/bronze")


# ---- bronze to silver -------------------------------------------------------------

def bronze_to_silver_at(spark: SparkSession, root: str, silver_root: str,
                        run_ts: dt.datetime = DEFAULT_RUN_TS, bronze_root: str | None = None) -> DataFrame:
    """Clean every feed and write it to ``silver_root/<feed>/``, replacing the last copy.

    Reads the landed CSV folders when ``bronze_root`` is given, else the feed tables.
    Feeds are processed one at a time; the first failure stops the job and feeds
    already written stay replaced. Returns ``table_name, raw_count, clean_count``, read
    from the written tables and the feeds.
    """
    wh = Warehouse(spark, root, run_ts)
    counts = []
    for spec, _ in FEEDS:
        feed = read_landed(spark, f"{bronze_root}/{spec.name}") if bronze_root else wh.feed(spec.name)
        clean(feed, spec, run_ts).write.mode("overwrite").parquet(f"{silver_root}/{spec.name}", compression="zstd")
        name, n, none = F.lit(spec.name).alias("table_name"), F.count(F.lit(1)), F.lit(0)
        counts.append(feed.agg(n.alias("raw")).select(name, "raw", none.alias("kept")))
        counts.append(spark.read.parquet(f"{silver_root}/{spec.name}").agg(n.alias("kept")).select(name, none.alias("raw"), "kept"))
    return _union(counts).groupBy("table_name").agg(F.sum("raw").cast("bigint").alias("raw_count"),
                                                    F.sum("kept").cast("bigint").alias("clean_count"))


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean all eight feeds into a fresh silver folder; report raw and clean row counts."""
    return bronze_to_silver_at(spark, root, f"{fresh_location(spark, 'silver')}/silver")


# ---- raw warehouse tables -----------------------------------------------------------

def load_raw_tables_at(spark: SparkSession, silver_root: str, database: str, location: str | None = None,
                       raise_on_failure: bool = False) -> DataFrame:
    """Create the typed raw tables if absent, empty all of them, then load them in order.

    A table holding a value longer than its declared length fails its load (Spark checks
    ``VARCHAR`` lengths on write, and a failed job commits nothing); later tables are
    skipped, so failed and skipped tables end empty. Returns ``table_name, status,
    row_count`` with the rows each table now holds.
    """
    create_schema(spark, database, location)
    names = []
    for feed, table in RAW_TABLES:
        full = f"{database}.{table}"
        spark.sql(raw_table_ddl(full, SPECS[feed], text_limits(SPECS[feed])))
        names.append((feed, table, full))
    for _, _, full in names:
        truncate(spark, full)
    statuses: dict[str, str] = {}
    failure: Exception | None = None
    for feed, table, full in names:
        if failure is not None:
            statuses[table] = "skipped"
            continue
        try:
            load_full_refresh(spark.read.parquet(f"{silver_root}/{feed}"), full, text_limits(SPECS[feed]))
            statuses[table] = "loaded"
        except Exception as exc:
            if TOO_LONG not in str(exc):
                raise
            statuses[table] = "failed"
            failure = exc
    if failure is not None and raise_on_failure:
        raise StepFailed(f"raw table load failed: {failure}") from failure
    counts = _counts(spark, [(table, spark.table(full)) for _, table, full in names])
    status = F.create_map(*[x for t, s in statuses.items() for x in (F.lit(t), F.lit(s))])
    return counts.select("table_name", status[F.col("table_name")].alias("status"), "row_count")


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Clean the feeds to silver, then create and fully reload the raw tables from it."""
    location = fresh_location(spark, "raw")
    silver_root = f"{location}/silver"
    bronze_to_silver_at(spark, root, silver_root).collect()
    database = f"staging_{uuid.uuid4().hex[:12]}"
    return load_raw_tables_at(spark, silver_root, database, f"{location}/{database}.db")


# ---- marts ------------------------------------------------------------------------

def publish_views(wh: Warehouse) -> None:
    """Publish the staging and intermediate models as temporary views."""
    for name, df in {**wh.staging(), **wh.intermediate()}.items():
        materialize_view(df, name)


def build_marts_at(wh: Warehouse, database: str) -> dict[str, DataFrame]:
    """Store the six dimensions, then the three facts, as tables of ``database``, each replacing its previous one.

    Returns the stored tables by name. Facts look keys up in the dimensions just stored, so the whole
    star is consistent (status and payment-type keys renumber together).
    """
    publish_views(wh)
    for name in DIMENSIONS:
        wh.use(name, materialize_table(getattr(wh, name)(), f"{database}.{name}"))
    wh.use("order_headers", stored_copy(wh.order_headers(), "order-headers", "zstd"))  # all facts read them
    for name in FACTS:
        wh.use(name, materialize_table(getattr(wh, name)(), f"{database}.{name}"))
    return {**wh.dimensions(), **wh.facts()}


def stored_star(spark: SparkSession, root: str) -> str:
    """Clean the feeds, apply the customer extract and build the star schema as tables of a new database."""
    location = fresh_location(spark, "marts")
    database = f"marts_{uuid.uuid4().hex[:12]}"
    create_schema(spark, database, f"{location}/{database}.db")
    bronze_to_silver_at(spark, root, f"{location}/silver").collect()
    history_path = f"{location}/history"
    Warehouse(spark, root, silver_root=f"{location}/silver").history().write.parquet(history_path, compression="zstd")
    build_marts_at(Warehouse(spark, root, silver_root=f"{location}/silver", applied_history=spark.read.parquet(history_path)), database)
    return database


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the star schema as tables of a fresh database; ``table_name, row_count`` per table."""
    database = stored_star(spark, root)
    return _counts(spark, [(name, spark.table(f"{database}.{name}")) for name in (*DIMENSIONS, *FACTS)])


# ---- the daily run ----------------------------------------------------------------

@dataclass
class RunLayout:
    """Where one warehouse keeps its run outputs and its customer history."""
    work_root: str
    database: str

    @property
    def bronze(self) -> str:
        return f"{self.work_root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.work_root}/silver"

    @property
    def history_root(self) -> str:
        return f"{self.work_root}/history"

    @property
    def database_root(self) -> str:
        return f"{self.work_root}/{self.database}.db"

    @property
    def report(self) -> str:
        return f"{self.work_root}/quality_report"

    def complete(self, spark: SparkSession, step: str) -> bool:
        """Whether every output of a step is there; Spark marks a folder when its last file is written."""
        folders = {"land_bronze_feeds": [f"{self.bronze}/{feed}" for feed in FEED_NAMES],
                   "bronze_to_silver": [f"{self.silver}/{feed}" for feed in FEED_NAMES], "quality_report": [self.report]}
        tables = {"load_raw_tables": [table for _, table in RAW_TABLES], "build_marts": [*DIMENSIONS, *FACTS]}
        return (all(exists(spark, f"{folder}/_SUCCESS") for folder in folders.get(step, []))
                and all(spark.catalog.tableExists(f"{self.database}.{table}") for table in tables.get(step, [])))

    def marker(self, run_ts: dt.datetime, step: str) -> str:
        return f"{self.work_root}/_runs/{run_ts:%Y%m%dT%H%M%S}/{step}.done"


def current_history(spark: SparkSession, layout: RunLayout) -> str | None:
    """Folder of the committed customer history, or None before the first one."""
    name = read_marker(spark, f"{layout.history_root}/CURRENT")
    if name is not None and not name.strip():
        raise ValueError(f"{layout.history_root}/CURRENT is empty")
    return f"{layout.history_root}/{name.strip()}" if name else None


def store_history(spark: SparkSession, layout: RunLayout, history: DataFrame) -> str:
    """Write a new history version to a new folder, then move the pointer to it."""
    name = f"v-{uuid.uuid4().hex[:12]}"
    history.write.mode("errorifexists").parquet(f"{layout.history_root}/{name}", compression="zstd")
    write_marker(spark, f"{layout.history_root}/CURRENT", name)
    return f"{layout.history_root}/{name}"


def seed_history(spark: SparkSession, root: str, layout: RunLayout) -> None:
    """Store the replay of the archived extracts as the first history version."""
    if current_history(spark, layout) is None:
        store_history(spark, layout, Warehouse(spark, root).replayed_history())


def daily_run(spark: SparkSession, root: str, layout: RunLayout, run_ts: dt.datetime = DEFAULT_RUN_TS,
              stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the daily batch for ``run_ts``; ``table_name, row_count, status`` rows.

    Committed steps are skipped; the first failing step ends the run. ``stop_after``
    raises :class:`RunStopped` once the named step has committed.
    """
    failed = False
    written: list[tuple[str, str]] = []  # (table name, kind) of what the run wrote or emptied

    def done(step: str) -> bool:
        return exists(spark, layout.marker(run_ts, step)) and layout.complete(spark, step)

    def commit(step: str) -> None:
        write_marker(spark, layout.marker(run_ts, step), step)
        if stop_after == step:
            raise RunStopped(step)

    # 1. audit: a missing or empty feed ends the run before anything is written.
    if not done("audit_feeds"):
        statuses = audit_feeds_at(spark, root).collect()
        if any(r["status"] != "ok" for r in statuses):
            return spark.createDataFrame([], "table_name string, row_count bigint, status string")
        commit("audit_feeds")
    # 2. land the feeds as bronze CSV.
    if not done("land_bronze_feeds"):
        land_bronze(spark, root, layout.bronze).collect()
        commit("land_bronze_feeds")
    # 3. clean to silver (from the landed copies).
    if not done("bronze_to_silver"):
        bronze_to_silver_at(spark, root, layout.silver, run_ts, bronze_root=layout.bronze).collect()
        commit("bronze_to_silver")
    written += [(f"silver_{f}", "silver") for f in FEED_NAMES]
    # 4. raw tables, emptied and reloaded; a failed load ends the run.
    if not done("load_raw_tables"):
        raw_status = load_raw_tables_at(spark, layout.silver, layout.database,
                                        layout.database_root).collect()
        if any(r["status"] != "loaded" for r in raw_status):
            failed = True
        else:
            commit("load_raw_tables")
    written += [(t, "table") for _, t in RAW_TABLES]
    if not failed:
        # 5. apply the current extract to the committed history, once.
        if not done("snapshot_customers"):
            stored = spark.read.parquet(current_history(spark, layout))
            wh = Warehouse(spark, root, run_ts, history=stored, silver_root=layout.silver)
            store_history(spark, layout, wh.history())
            commit("snapshot_customers")
        written.append(("customers_snapshot", "history"))
        history = spark.read.parquet(current_history(spark, layout))
        wh = Warehouse(spark, root, run_ts, silver_root=layout.silver, applied_history=history)
        # 6. dimensions, then facts.
        if not done("build_marts"):
            build_marts_at(wh, layout.database)
            commit("build_marts")
        else:
            publish_views(wh)
            for name in (*DIMENSIONS, *FACTS):
                wh.use(name, spark.table(f"{layout.database}.{name}"))
        written += [(t, "table") for t in (*DIMENSIONS, *FACTS)]
        # 7. the assertions, over the stored marts; stored as a table.
        if not done("quality_report"):
            quality_report_of(warehouse_models(wh)).write.mode("overwrite").parquet(layout.report)
            commit("quality_report")
        written.append(("quality_report", "report"))
        report = spark.read.parquet(layout.report)
        if report.where(~F.col("passed")).limit(1).count() > 0:
            failed = True

    tables = []
    for name, kind in written:
        if kind == "silver":
            tables.append((name, spark.read.parquet(f"{layout.silver}/{name[len('silver_'):]}")))
        elif kind == "table":
            tables.append((name, spark.table(f"{layout.database}.{name}")))
        elif kind == "history":
            tables.append((name, spark.read.parquet(current_history(spark, layout))))
        else:
            tables.append((name, spark.read.parquet(layout.report)))
    status = F.lit("failed" if failed else "passed")
    return _counts(spark, tables).select("table_name", "row_count", status.alias("status"))


def new_layout(spark: SparkSession, label: str) -> RunLayout:
    return RunLayout(fresh_location(spark, label), f"warehouse_{uuid.uuid4().hex[:12]}")


def daily_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily batch at the default run time over a fresh warehouse folder.

    The history stored before the run is the replay of the archived extracts.
    """
    layout = new_layout(spark, "daily")
    seed_history(spark, root, layout)
    return daily_run(spark, root, layout)


def recover_run(spark: SparkSession, root: str, layout: RunLayout, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Finish a run that stopped because texts were longer than the raw tables declare.

    Silver rows with such a text are set aside whole, all others are loaded. History, marts and the
    report are then built from the raw tables. Accounts set aside keep their history as it is. The extract
    is applied once, so recovering again changes nothing. Returns ``table_name, row_count,
    quarantined_rows, status``.
    """
    create_schema(spark, layout.database, layout.database_root)
    set_aside: dict[str, DataFrame] = {}
    cleaned: dict[str, DataFrame] = {}
    for feed, table in RAW_TABLES:
        full, limits = f"{layout.database}.{table}", text_limits(SPECS[feed])
        spark.sql(raw_table_ddl(full, SPECS[feed], limits))
        set_aside[table] = load_with_quarantine(spark.read.parquet(f"{layout.silver}/{feed}"), full, limits)
        cleaned[feed] = spark.table(full)
    applied = layout.marker(run_ts, "snapshot_customers")
    if not exists(spark, applied):
        history = spark.read.parquet(current_history(spark, layout))
        waiting = set_aside[dict(RAW_TABLES)["customers"]].select("customer_id")
        updated = Warehouse(spark, root, run_ts, history=history.join(waiting, "customer_id", "left_anti"), cleaned=cleaned).history()
        store_history(spark, layout, updated.unionByName(history.join(waiting, "customer_id", "left_semi")))
        write_marker(spark, applied, "snapshot_customers")
    history = spark.read.parquet(current_history(spark, layout))
    wh = Warehouse(spark, root, run_ts, applied_history=history, cleaned=cleaned)
    stored = build_marts_at(wh, layout.database)
    report = materialize_table(quality_report_of(warehouse_models(wh)), f"{layout.database}.quality_report")
    tables = {**{table: cleaned[feed] for feed, table in RAW_TABLES}, "customers_snapshot": history, **stored, "quality_report": report}
    waiting = _counts(spark, list(set_aside.items())).withColumnRenamed("row_count", "quarantined_rows")
    status = "passed" if report.where("not passed").isEmpty() else "failed"
    return _counts(spark, list(tables.items())).join(waiting, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias("quarantined_rows"),
        F.lit(status).alias("status"))


def recover_failed_run(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables, history, marts and report of a fresh warehouse, with texts that are too long set aside."""
    layout = new_layout(spark, "recover")
    seed_history(spark, root, layout)
    bronze_to_silver_at(spark, root, layout.silver).collect()
    return recover_run(spark, root, layout)
