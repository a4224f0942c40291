"""Catalog tables: replacement by switching, partial updates, rows set aside, and models built from raw tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from bazaar.plans.runs import (bronze_to_silver_at, current_history, load_raw_tables_at, new_layout, recover_run,
                               seed_history, stored_star)
from bazaar.plans.specs import RAW_TABLES
from bazaar.plans.star_tables import CELL, FLAGS, dashboard_totals_of, subtotals
from bazaar.plans.warehouse import Warehouse
from bazaar.sources.catalog import materialize_table

from conftest import as_bag, data_dir


@pytest.fixture
def database(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}.db'")
    return name


def bag(df):
    return as_bag(map(tuple, df.collect()))


def files(spark, table):
    return {r[0] for r in spark.table(table).select(F.input_file_name()).distinct().collect()}


def test_a_table_is_replaced_whole_or_not_at_all(spark, database):
    table = f"{database}.numbers"
    materialize_table(spark.range(3), table)
    with pytest.raises(Exception, match="stopped half way"):
        broken = F.when(F.col("id") < 5, F.col("id")).otherwise(F.raise_error(F.lit("stopped half way")).cast("bigint"))
        materialize_table(spark.range(9).select(broken.alias("id")), table)
    assert spark.sql(f"SELECT sum(id) FROM {table}").first()[0] == 3
    materialize_table(spark.table(table).selectExpr("id + 1 AS id"), table)  # from its own rows
    assert spark.sql(f"SELECT sum(id) FROM {table}").first()[0] == 6
    assert materialize_table(spark.range(2).selectExpr("id", "'x' AS extra"), table).columns == ["id", "extra"]


def test_marts_from_raw_tables_equal_those_from_silver(spark):
    layout, root = new_layout(spark, "raw-source"), data_dir("odd")
    bronze_to_silver_at(spark, root, layout.silver).collect()
    assert {r.status for r in load_raw_tables_at(spark, layout.silver, layout.database, layout.database_root).collect()} == {"loaded"}
    raw = Warehouse(spark, root, cleaned={feed: spark.table(f"{layout.database}.{table}") for feed, table in RAW_TABLES})
    silver = Warehouse(spark, root, silver_root=layout.silver)
    for model in ("dim_products", "fct_order_items", "fct_order_reviews"):
        assert bag(getattr(raw, model)()) == bag(getattr(silver, model)())


def test_recovery_sets_long_texts_aside_and_changes_nothing_when_repeated(spark):
    layout, root = new_layout(spark, "recovery"), data_dir("odd")
    seed_history(spark, root, layout)
    bronze_to_silver_at(spark, root, layout.silver).collect()
    # Made up for the test: one known account's city and one review title that are too long, one of spaces.
    seeded = spark.read.parquet(current_history(spark, layout)).where("valid_to IS NULL")
    customers = spark.read.parquet(f"{layout.silver}/customers")
    account = customers.join(seeded, "customer_id", "left_semi").agg(F.min("customer_id")).first()[0]
    reviews = spark.read.parquet(f"{layout.silver}/order_reviews")
    review = reviews.agg(F.min("review_id")).first()[0]
    changed = {"customers": customers.withColumn("customer_city", F.when(F.col("customer_id") == account, F.lit("y" * 101)).otherwise(F.col("customer_city"))),
               "order_reviews": reviews.withColumn("review_comment_title", F.when(F.col("review_id") == review, F.lit(" " * 256)).otherwise(F.col("review_comment_title")))}
    kept = {feed: df.collect() for feed, df in changed.items()}
    schemas = {feed: df.schema for feed, df in changed.items()}
    for feed, rows in kept.items():
        spark.createDataFrame(rows, schemas[feed]).write.mode("overwrite").parquet(f"{layout.silver}/{feed}")

    first = recover_run(spark, root, layout)
    found = {r.table_name: r for r in first.collect()}
    assert len(found) == 19
    for feed, table in RAW_TABLES:
        assert found[table].row_count + found[table].quarantined_rows == spark.read.parquet(f"{layout.silver}/{feed}").count()
    assert found["stg_customers_raw"].quarantined_rows == 1 and found["stg_order_reviews_raw"].quarantined_rows >= 1
    assert spark.table(f"{layout.database}.stg_customers_raw_quarantine").first().customer_city == "y" * 101
    history = spark.read.parquet(current_history(spark, layout))
    assert bag(history.where(F.col("customer_id") == account)) == bag(
        Warehouse(spark, root).replayed_history().where(F.col("customer_id") == account).select(history.columns))
    tables = {name: bag(spark.table(f"{layout.database}.{name}")) for name in ("fct_order_items", "dim_customers", "quality_report")}
    assert bag(recover_run(spark, root, layout)) == as_bag(map(tuple, found.values()))
    assert tables == {name: bag(spark.table(f"{layout.database}.{name}")) for name in tables}


def test_dashboard_totals_can_be_queried_by_name(spark):
    database = stored_star(spark, data_dir("odd"))
    totals = dashboard_totals_of(spark, database)
    whole = spark.sql(f"SELECT lines, revenue FROM {database}.dashboard_totals WHERE NOT (by_month OR by_category OR by_state)").collect()
    assert len(whole) == 1 and whole[0].lines == spark.table(f"{database}.fct_order_items").count()
    sums = totals.groupBy("by_month", "by_category", "by_state").agg(F.sum("lines"), F.sum("revenue")).collect()
    assert len(sums) == 8 and {tuple(r)[3:] for r in sums} == {tuple(whole[0])}


def test_subtotals_equal_a_cube_and_shuffle_each_line_twice(spark):
    rows = [(f"o{n % 70}", None if n % 9 == 0 else f"b{n % 40}", None if n % 11 == 0 else n, [None, "2018-01-01", "2018-02-01"][n % 3],
             [None, "a", "b", "c"][n % 4], [None, "SP"][n % 2]) for n in range(500)]
    cells = spark.createDataFrame(rows, "order_id string, customer_unique_id string, v int, m string, category_english string, customer_state string")
    cells = cells.withColumn("purchase_month", F.to_date("m")).withColumn("total_item_value", F.col("v").cast("decimal(13,2)"))
    cube = cells.cube(*CELL).agg(*((F.grouping(c) == 0).alias(flag) for flag, c in zip(FLAGS, CELL)), F.count("*").alias("lines"),
                                 F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_unique_id").alias("buyers"),
                                 F.sum("total_item_value").cast("decimal(23,2)").alias("revenue"))
    got = subtotals(cells)
    assert as_bag(map(tuple, got.select(cube.columns).collect())) == as_bag(map(tuple, cube.na.fill(0, ["lines"]).collect()))
    assert "Expand" not in got._jdf.queryExecution().sparkPlan().toString()


def test_silver_tables_are_compressed_well(spark, tmp_path):
    bronze_to_silver_at(spark, data_dir("odd"), str(tmp_path / "silver"))
    assert all(".zstd." in name for name in spark.read.parquet(str(tmp_path / "silver" / "orders")).inputFiles())
