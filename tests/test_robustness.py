"""Run times in any zone, whole markers, exact ranks, over-long text and the revenue forecast."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.operators.history import zoneless
from bazaar.operators.ranking import rank_counts
from bazaar.plans.learning import forecast_category_revenue
from bazaar.plans.warehouse import Warehouse
from bazaar.session import fresh_location, list_names, read_marker, write_marker
from bazaar.sources.catalog import load_full_refresh
from conftest import data_dir


def test_run_times_ignore_the_process_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        text = spark.range(1).select(zoneless(dt.datetime(2018, 11, 1, 3)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2018-11-01 03:00:00"


def test_marker_is_replaced_whole(spark):
    folder = fresh_location(spark, "markers")
    for text in ("first", "second\nline"):
        write_marker(spark, f"{folder}/CURRENT", text)
        assert read_marker(spark, f"{folder}/CURRENT") == text
    assert [n for n in list_names(spark, folder) if not n.startswith(".")] == ["CURRENT"]


def test_rank_counts_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = rank_counts(spark.range(500_000).select((F.col("id") * 7919 % 500_009).alias("v")), "v").toPandas().sort_values("v")
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (got["below"].to_numpy() == np.arange(500_000)).all() and set(got["total"]) == {500_000}


def test_spaces_beyond_a_limit_fail_the_load(spark):
    spark.sql("CREATE TABLE short_text (v VARCHAR(3)) USING parquet")
    try:
        load_full_refresh(spark.createDataFrame([("ab ",)], "v string"), "short_text", {"v": 3})
        with pytest.raises(Exception, match="longer than the declared"):
            load_full_refresh(spark.createDataFrame([("abc ",)], "v string"), "short_text", {"v": 3})
        spark.catalog.refreshTable("short_text")
        assert spark.table("short_text").count() == 0  # a failed load leaves nothing behind
    finally:
        spark.sql("DROP TABLE short_text")


def test_forecast_fits_the_whole_history(spark):
    root = data_dir("sf0.01")
    got = {r.category_english: r for r in forecast_category_revenue(spark, root).collect()}
    days = (Warehouse(spark, root).fact_lines().where("product_category_name_english is not null and order_purchase_timestamp is not null")
            .select("product_category_name_english", "order_purchase_timestamp", F.col("total_item_value").cast("double")).toPandas())
    days.columns = ["category", "at", "value"]
    last = days["at"].max()
    month = days["at"].dt.year * 12 + days["at"].dt.month
    for category, own in days.groupby("category"):
        months = np.arange(month[own.index].min(), month.max() + 1)
        revenue = own["value"].groupby(month[own.index]).sum().reindex(months, fill_value=0.0).to_numpy()
        revenue[-1] *= last.days_in_month / last.day
        want = np.polyval(np.polyfit(months - months[-1], revenue, 1), 1) if len(months) > 1 else revenue[0]
        assert got[category].history_months == len(months)
        assert got[category].forecast_revenue == pytest.approx(max(want, 0.0), abs=1e-4)
    assert len(got) == days["category"].nunique()
