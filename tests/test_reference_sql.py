"""Spark queries against their DuckDB reference SQL on the dirty copy and the smallest scale."""

from __future__ import annotations

import pytest

from bazaar.plans import analytics, approx, checks, marts, runs, silver, star_tables
from bazaar.plans.reference_sql import REFERENCE_SQL
from bazaar.streaming import jobs as streams

from conftest import assert_same_rows, data_dir, duck_views

QUERIES = {
    "clean_orders": silver.clean_orders,
    "clean_order_items": silver.clean_order_items,
    "clean_order_payments": silver.clean_order_payments,
    "clean_order_reviews": silver.clean_order_reviews,
    "clean_customers": silver.clean_customers,
    "clean_products": silver.clean_products,
    "clean_sellers": silver.clean_sellers,
    "clean_category_translation": silver.clean_category_translation,
    "row_count_audit": silver.row_count_audit,
    "enrich_products": marts.enrich_products,
    "enrich_order_items": marts.enrich_order_items,
    "snapshot_customers": marts.snapshot_customers,
    "dim_customers": marts.dim_customers,
    "dedupe_customer_loads": marts.dedupe_customer_loads,
    "fct_order_items": marts.fct_order_items,
    "revenue_by_category_year": analytics.revenue_by_category_year,
    "customer_purchasing": analytics.customer_purchasing,
    "seller_performance": analytics.seller_performance,
    "payment_method_mix": analytics.payment_method_mix,
    "order_summary": analytics.order_summary,
    "order_status_by_month": analytics.order_status_by_month,
    "check_order_timelines": checks.check_order_timelines,
    "payment_item_reconciliation": analytics.payment_item_reconciliation,
    "dim_order_status": marts.dim_order_status,
    "dim_payment_type": marts.dim_payment_type,
    "category_translation_coverage": analytics.category_translation_coverage,
    "review_response_times": analytics.review_response_times,
    "customer_cohort_retention": analytics.customer_cohort_retention,
    "replay_customer_history": marts.replay_customer_history,
    "dim_products": marts.dim_products,
    "dim_sellers": marts.dim_sellers,
    "fct_order_payments": marts.fct_order_payments,
    "fct_order_reviews": marts.fct_order_reviews,
    "revenue_by_product": analytics.revenue_by_product,
    "monthly_revenue_by_state": analytics.monthly_revenue_by_state,
    "freight_share_by_category": analytics.freight_share_by_category,
    "top_sellers_per_category": analytics.top_sellers_per_category,
    "top_categories_per_state": analytics.top_categories_per_state,
    "on_time_delivery_by_month": analytics.on_time_delivery_by_month,
    "delivery_vs_reviews": analytics.delivery_vs_reviews,
    "installments_vs_order_value": analytics.installments_vs_order_value,
    "review_score_by_category": analytics.review_score_by_category,
    "seller_review_scores": analytics.seller_review_scores,
    "cumulative_daily_revenue": analytics.cumulative_daily_revenue,
    "delivery_route_performance": analytics.delivery_route_performance,
    "customers_as_of": marts.customers_as_of,
    "customer_history_changes": marts.customer_history_changes,
    "check_history_integrity": marts.check_history_integrity,
    "stream_orders_to_silver": streams.stream_orders_to_silver,
    "stream_hourly_order_counts": streams.stream_hourly_order_counts,
    "stream_payment_totals_by_type": streams.stream_payment_totals_by_type,
    "stream_low_score_alerts": streams.stream_low_score_alerts,
    "stream_customer_snapshots": streams.stream_customer_snapshots,
    "order_volume_alerts": analytics.order_volume_alerts,
    "repeat_purchase_gaps": analytics.repeat_purchase_gaps,
    "restated_revenue_by_state": analytics.restated_revenue_by_state,
    "rejected_rows_report": silver.rejected_rows_report,
    "check_text_lengths": silver.check_text_lengths,
    "audit_feeds": runs.audit_feeds,
    "land_bronze_feeds": runs.land_bronze_feeds,
    "bronze_to_silver": runs.bronze_to_silver,
    "profile_silver_columns": silver.profile_silver_columns,
    "rfm_scores": analytics.rfm_scores,
    "category_basket_pairs": approx.category_basket_pairs,
    "review_terms_by_score": analytics.review_terms_by_score,
    "validate_feed_schemas": silver.validate_feed_schemas,
}

# Queries over the whole warehouse, compared on the dirty copy only (they take longest).
WAREHOUSE_QUERIES = {
    "quality_report": checks.quality_report,
    "check_unique": checks.check_unique,
    "check_relationships": checks.check_relationships,
    "build_marts": runs.build_marts,
    "load_raw_tables": runs.load_raw_tables,
    "daily_warehouse_run": runs.daily_warehouse_run,
    "dashboard_totals": star_tables.dashboard_totals,
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES) | set(WAREHOUSE_QUERIES)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, folder, name):
    root = data_dir(folder)
    got = QUERIES[name](spark, root)
    want = duck_views(root).execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", sorted(WAREHOUSE_QUERIES))
def test_warehouse_query_matches_reference(spark, name):
    root = data_dir("odd")
    got = WAREHOUSE_QUERIES[name](spark, root)
    want = duck_views(root).execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(got, want)
