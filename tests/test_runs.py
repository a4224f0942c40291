"""The daily batch: an interrupted and restarted run ends with the tables of an uninterrupted one."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import functions as F

from bazaar.plans.runs import RunLayout, RunStopped, current_history, daily_run, seed_history

from conftest import as_bag, data_dir


def layout():
    return RunLayout(tempfile.mkdtemp(prefix="bazaar-run-"), f"wh_{uuid.uuid4().hex[:8]}")


def stored_tables(spark, lay):
    # Landed part files get new names in each landing, so file lineage is left out.
    hist = spark.read.parquet(current_history(spark, lay)).drop("source_file_name")
    marts = {t: spark.table(f"{lay.database}.{t}") for t in ("dim_customers", "fct_order_items")}
    return {"history": as_bag(map(tuple, hist.collect())),
            **{t: as_bag(map(tuple, df.collect())) for t, df in marts.items()}}


def test_restart_gives_the_uninterrupted_tables(spark):
    root = data_dir("odd")
    whole = layout()
    seed_history(spark, root, whole)
    expected_rows = as_bag(map(tuple, daily_run(spark, root, whole).collect()))

    cut = layout()
    seed_history(spark, root, cut)
    try:
        daily_run(spark, root, cut, stop_after="snapshot_customers")
    except RunStopped:
        pass
    # A mart left with wrong rows, without its step's marker.
    spark.range(2).write.saveAsTable(f"{cut.database}.dim_customers")
    again = as_bag(map(tuple, daily_run(spark, root, cut).collect()))
    assert again == expected_rows
    assert stored_tables(spark, cut) == stored_tables(spark, whole)
    # Running once more changes nothing: the extract is applied once.
    assert as_bag(map(tuple, daily_run(spark, root, cut).collect())) == expected_rows
    # A step is done again when its output is gone, although its marker is there.
    spark.sql(f"DROP TABLE {cut.database}.fct_order_items")
    assert as_bag(map(tuple, daily_run(spark, root, cut).collect())) == expected_rows
    assert stored_tables(spark, cut) == stored_tables(spark, whole)
    statuses = {r.status for r in daily_run(spark, root, cut).collect()}
    assert len(statuses) == 1


def test_missing_feed_stops_the_run(spark, tmp_path):
    import os
    root = str(tmp_path)
    for name in os.listdir(data_dir("odd")):
        if name.startswith("bronze_") and name != "bronze_sellers.parquet" or name == "customer_extracts.parquet":
            os.symlink(f"{data_dir('odd')}/{name}", f"{root}/{name}")
    lay = layout()
    rows = daily_run(spark, root, lay).collect()
    assert rows == []
    assert spark.read.parquet(data_dir("odd") + "/bronze_sellers.parquet").where(F.lit(True)).count() > 0
