"""Type 2 history: the three-extract scenario, replay versus step-by-step, and integrity checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.operators.history import as_of, integrity_problems, scd2_apply, scd2_replay
from bazaar.plans.warehouse import CUSTOMER_KEYS, CUSTOMER_TRACKED, Warehouse, customer_loads_of
from bazaar.streaming.jobs import stream_customer_snapshots

T1, T2, T3 = dt.datetime(2018, 1, 1, 3), dt.datetime(2018, 7, 1, 3), dt.datetime(2018, 11, 1, 3)
SCHEMA = "customer_id string, customer_city string, source_file_name string"
KEYS, TRACKED = ["customer_id"], ["customer_city"]

# Made-up extracts: (customer, city) per load time; absent customers are left out.
EXTRACTS = {
    T1: [("same", "A"), ("moves", "A"), ("nulls", None), ("deleted", "A"), ("returns", "A")],
    T2: [("same", "A"), ("moves", "B"), ("nulls", None), ("new", "A")],
    T3: [("same", "A"), ("moves", "A"), ("nulls", "A"), ("returns", "A"), ("new", "A")],
}


def extract(spark, t):
    return spark.createDataFrame([(c, city, f"file_{t:%m}.csv") for c, city in EXTRACTS[t]], SCHEMA)


def empty_history(spark):
    return spark.createDataFrame([], SCHEMA + ", valid_from timestamp_ntz, valid_to timestamp_ntz")


def apply_all(spark):
    hist = empty_history(spark)
    for t in (T1, T2, T3):
        hist = scd2_apply(hist, extract(spark, t), KEYS, TRACKED, t)
    return hist


def rows(df):
    return sorted(((r.customer_id, r.customer_city, r.valid_from, r.valid_to) for r in df.collect()), key=repr)


def test_scenario(spark):
    got = rows(apply_all(spark))
    assert got == sorted([
        ("same", "A", T1, None),
        ("moves", "A", T1, T2), ("moves", "B", T2, T3), ("moves", "A", T3, None),
        ("nulls", None, T1, T3), ("nulls", "A", T3, None),
        ("deleted", "A", T1, T2),
        ("returns", "A", T1, T2), ("returns", "A", T3, None),
        ("new", "A", T2, None),
    ], key=repr)
    kept = {r.customer_id: r.source_file_name for r in apply_all(spark).where("valid_to IS NULL").collect()}
    assert kept["same"] == "file_01.csv"


def test_reapplying_changes_nothing(spark):
    hist = apply_all(spark)
    again = scd2_apply(hist, extract(spark, T3), KEYS, TRACKED, T3)
    assert rows(again) == rows(hist)


def test_replay_equals_step_by_step(spark):
    loads = None
    for t in (T1, T2, T3):
        part = extract(spark, t).withColumn("_run", F.lit(t).cast("timestamp_ntz"))
        loads = part if loads is None else loads.unionByName(part)
    replayed = scd2_replay(loads, KEYS, TRACKED, "_run")
    assert rows(replayed) == rows(apply_all(spark))


def test_a_run_without_valid_rows_closes_every_account(spark, tmp_path):
    """Replay, stream and step-by-step application agree on an extract that holds no usable row."""
    # Made-up extracts: the second run's only row lacks its account.
    raw = spark.createDataFrame(
        [(c, u, "01000", "a", "SP", t, "f.csv") for c, u, t in
         [("x", "p", T1), ("y", "q", T1), (None, "p", T2), ("x", "p", T3)]],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string, run_ts timestamp_ntz, source_file string")
    for t in (T1, T2, T3):
        raw.where(F.col("run_ts") == F.lit(t).cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/customer_extracts.parquet")
    want = sorted([("x", T1, T2), ("y", T1, T2), ("x", T3, None)], key=repr)
    got = [Warehouse(spark, str(tmp_path)).replayed_history(), stream_customer_snapshots(spark, str(tmp_path))]
    stepwise = None
    for t in (T1, T2, T3):
        load = customer_loads_of(raw.where(F.col("run_ts") == F.lit(t).cast("timestamp_ntz")))
        if stepwise is None:
            stepwise = load.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS valid_from",
                                       "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to").limit(0)
        stepwise = scd2_apply(stepwise, load, CUSTOMER_KEYS, CUSTOMER_TRACKED, t)
    for history in [*got, stepwise]:
        assert sorted(((r.customer_id, r.valid_from, r.valid_to) for r in history.collect()), key=repr) == want


def test_rejects_repeated_keys(spark):
    bad = spark.createDataFrame([("a", "X", "f"), ("a", "Y", "f")], SCHEMA)
    with pytest.raises(Exception, match="NULL or repeated key"):
        scd2_apply(empty_history(spark), bad, KEYS, TRACKED, T1).collect()


def test_as_of_and_integrity(spark):
    hist = apply_all(spark)
    at = {r.customer_id: r.customer_city for r in as_of(hist, dt.datetime(2018, 8, 15)).collect()}
    assert at == {"same": "A", "moves": "B", "nulls": None, "new": "A"}
    assert integrity_problems(hist, KEYS).count() == 0
    broken = hist.unionByName(spark.createDataFrame(
        [("same", "Z", "f", T2, None), ("moves", "Q", "f", T3, T2)],
        SCHEMA + ", valid_from timestamp_ntz, valid_to timestamp_ntz"))
    found = sorted((r.customer_id, r.problem) for r in integrity_problems(broken, KEYS).collect())
    assert found == [("moves", "empty_interval"), ("same", "many_open"), ("same", "overlap")]
