"""Physical plans stay JVM-side, prune columns and push filters to the scans."""

from __future__ import annotations

import pytest

from bazaar.plans import analytics, approx, checks, marts, runs, silver
from bazaar.plans.warehouse import Warehouse
from bazaar.session import checkpoint_root, list_names

from conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [silver.clean_orders, marts.fct_order_items, analytics.revenue_by_category_year,
                                   analytics.customer_purchasing, analytics.order_summary, marts.dim_customers,
                                   analytics.rfm_scores, analytics.order_volume_alerts, analytics.repeat_purchase_gaps,
                                   analytics.restated_revenue_by_state, approx.category_basket_pairs, approx.approx_top_products,
                                   checks.check_relationships, runs.bronze_to_silver])
def test_no_python_udf_or_cartesian_product(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scans_of_stored_tables_prune_columns_and_push_filters(spark, tmp_path):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    root = data_dir("sf0.001")
    silver_root = str(tmp_path / "silver")
    silver.clean_orders(spark, root).write.parquet(f"{silver_root}/orders")
    wh = Warehouse(spark, root, silver_root=silver_root)
    df = wh.silver("orders").where("order_status = 'canceled'").groupBy("order_status").count()
    text = plan_text(df)
    assert "ReadSchema: struct<order_status:string>" in text
    assert "EqualTo(order_status,canceled)" in text


@pytest.mark.parametrize("query", [analytics.revenue_by_category_year, analytics.seller_performance,
                                   analytics.payment_method_mix, analytics.delivery_vs_reviews])
def test_analyses_without_customers_read_no_customer_history(spark, query):
    assert "customer_unique_id" not in plan_text(query(spark, data_dir("sf0.001")))


def test_profile_reports_the_columns_of_an_empty_table(spark):
    got = silver.profile_of(spark.createDataFrame([], "a int, b string"), "t").collect()
    assert sorted(tuple(r) for r in got) == [("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)]


def test_checks_look_customers_up_once_for_all_facts(spark):
    def stored():
        return {name for name in list_names(spark, checkpoint_root(spark)) if name.startswith(("order_headers-", "fact_lines-", "history-"))}
    before = stored()
    checks.check_unique(spark, data_dir("odd"))
    assert [name.split("-")[0] for name in stored() - before] == ["order_headers"]
