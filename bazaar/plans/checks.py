"""The warehouse's data assertions and the checks built on them.

The rule inventory covers the staging models (cleaned tables), the intermediate models,
the six dimensions and the three facts: 65 not_null, 22 unique and 25 relationships
rules. A rule passes when it finds no failing rows; failures are reported, and the
daily run fails when any rule fails, after the marts have been written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.quality import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Rule,
    evaluate,
    orphan_values,
    per_rule_counts,
    repeated_values,
)
from bazaar.plans.warehouse import Warehouse
from bazaar.session import fresh_location


def _nn(model: str, *columns: str) -> list[Rule]:
    return [Rule(model, c, NOT_NULL) for c in columns]


def _u(model: str, *columns: str) -> list[Rule]:
    return [Rule(model, c, UNIQUE) for c in columns]


def _rel(model: str, column: str, parent: str) -> Rule:
    parent_model, parent_column = parent.split(".")
    return Rule(model, column, RELATIONSHIPS, parent_model, parent_column)


ITEM_DATE_KEYS = ("purchase_date_key", "approved_date_key", "shipping_limit_date_key", "delivered_carrier_date_key",
                  "delivered_customer_date_key", "estimated_delivery_date_key")
PAYMENT_DATE_KEYS = ("purchase_date_key", "approved_date_key")
REVIEW_DATE_KEYS = ("purchase_date_key", "delivered_customer_date_key", "review_creation_date_key",
                    "review_answer_date_key")


def warehouse_rules() -> list[Rule]:
    """All 112 assertions of the warehouse, by model."""
    rules: list[Rule] = []
    # staging models: the cleaned feeds
    rules += _nn("stg_customers", "customer_id", "customer_unique_id") + _u("stg_customers", "customer_id")
    rules += _nn("stg_orders", "order_id", "customer_id") + _u("stg_orders", "order_id")
    rules += [_rel("stg_orders", "customer_id", "stg_customers.customer_id")]
    rules += _nn("stg_order_items", "order_id", "order_item_id", "product_id", "seller_id")
    rules += [_rel("stg_order_items", "order_id", "stg_orders.order_id"),
              _rel("stg_order_items", "product_id", "stg_products.product_id"),
              _rel("stg_order_items", "seller_id", "stg_sellers.seller_id")]
    rules += _nn("stg_order_payments", "order_id", "payment_sequential")
    rules += [_rel("stg_order_payments", "order_id", "stg_orders.order_id")]
    rules += _nn("stg_order_reviews", "review_id", "order_id") + _u("stg_order_reviews", "review_id")
    rules += [_rel("stg_order_reviews", "order_id", "stg_orders.order_id")]
    rules += _nn("stg_products", "product_id") + _u("stg_products", "product_id")
    rules += _nn("stg_sellers", "seller_id") + _u("stg_sellers", "seller_id")
    rules += _nn("stg_product_category_translation", "product_category_name")
    rules += _u("stg_product_category_translation", "product_category_name")
    # intermediate models
    rules += _nn("int_customers_deduped", "customer_id", "customer_attr_hash", "ingestion_timestamp")
    rules += _nn("int_products_enriched", "product_id") + _u("int_products_enriched", "product_id")
    rules += _nn("int_orders_enriched", "order_id", "customer_id", "order_status")
    rules += _u("int_orders_enriched", "order_id")
    rules += _nn("int_order_items_enriched", "order_id", "order_item_id", "product_id", "seller_id",
                 "total_item_value")
    # dimensions
    for model, key, natural in (("dim_products", "product_key", "product_id"),
                                ("dim_sellers", "seller_key", "seller_id"),
                                ("dim_order_status", "order_status_key", "order_status"),
                                ("dim_payment_type", "payment_type_key", "payment_type"),
                                ("dim_date", "date_key", "full_date")):
        rules += _nn(model, key, natural) + _u(model, key, natural)
    rules += _nn("dim_customers", "customer_key", "customer_id", "effective_date", "is_current")
    rules += _u("dim_customers", "customer_key")
    # facts
    rules += _nn("fct_order_items", "order_item_fact_key", "order_id", "customer_key", "order_status_key",
                 "purchase_date_key", "item_count") + _u("fct_order_items", "order_item_fact_key")
    rules += [_rel("fct_order_items", "customer_key", "dim_customers.customer_key"),
              _rel("fct_order_items", "order_status_key", "dim_order_status.order_status_key")]
    rules += [_rel("fct_order_items", c, "dim_date.date_key") for c in ITEM_DATE_KEYS]
    rules += _nn("fct_order_payments", "order_payment_fact_key", "order_id", "payment_sequential", "customer_key",
                 "order_status_key", "payment_type_key", "purchase_date_key", "payment_installments",
                 "payment_value", "payment_count") + _u("fct_order_payments", "order_payment_fact_key")
    rules += [_rel("fct_order_payments", "customer_key", "dim_customers.customer_key"),
              _rel("fct_order_payments", "order_status_key", "dim_order_status.order_status_key"),
              _rel("fct_order_payments", "payment_type_key", "dim_payment_type.payment_type_key")]
    rules += [_rel("fct_order_payments", c, "dim_date.date_key") for c in PAYMENT_DATE_KEYS]
    rules += _nn("fct_order_reviews", "order_review_fact_key", "review_id", "order_id", "customer_key",
                 "order_status_key", "purchase_date_key", "review_score", "has_review_comment")
    rules += _u("fct_order_reviews", "order_review_fact_key")
    rules += [_rel("fct_order_reviews", "customer_key", "dim_customers.customer_key"),
              _rel("fct_order_reviews", "order_status_key", "dim_order_status.order_status_key")]
    rules += [_rel("fct_order_reviews", c, "dim_date.date_key") for c in REVIEW_DATE_KEYS]
    return rules


def warehouse_models(wh: Warehouse) -> dict[str, DataFrame]:
    models: dict[str, DataFrame] = {}
    models.update(wh.staging())
    models.update(wh.intermediate())
    models.update(wh.dimensions())
    models.update(wh.facts())
    return models


def quality_report_of(models: dict[str, DataFrame]) -> DataFrame:
    """``model, column_name, check_name, failures, passed``: one row per rule (112)."""
    return evaluate(models, warehouse_rules())


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate every assertion over the warehouse models and store the report.

    Each model is stored once in the shared checkpoint folder as it is built, so the 112
    rules scan stored tables instead of each re-deriving the warehouse; the report is
    written next to them and read back.
    """
    wh = Warehouse(spark, root, stored_models=True)
    report = quality_report_of(warehouse_models(wh))
    location = fresh_location(spark, "quality-report")
    report.write.parquet(location)
    return spark.read.parquet(location)


# Cleaned tables are named by their feed in the listings below.
CLEANED = ("customers", "orders", "order_items", "order_payments", "order_reviews", "products", "sellers",
           "product_category_name_translation")

UNIQUE_RULES = (
    ("customers", "customer_id"), ("orders", "order_id"), ("order_reviews", "review_id"),
    ("products", "product_id"), ("sellers", "seller_id"), ("product_category_name_translation", "product_category_name"),
    ("dim_customers", "customer_key"), ("dim_products", "product_key"), ("dim_sellers", "seller_key"),
    ("dim_order_status", "order_status_key"), ("dim_payment_type", "payment_type_key"), ("dim_date", "date_key"),
    ("fct_order_items", "order_item_fact_key"), ("fct_order_payments", "order_payment_fact_key"),
    ("fct_order_reviews", "order_review_fact_key"),
)

RELATIONSHIP_RULES = (
    ("orders", "customer_id", "customers.customer_id"),
    ("order_items", "order_id", "orders.order_id"),
    ("order_payments", "order_id", "orders.order_id"),
    ("order_reviews", "order_id", "orders.order_id"),
    ("order_items", "product_id", "products.product_id"),
    ("order_items", "seller_id", "sellers.seller_id"),
    *[(f, "customer_key", "dim_customers.customer_key") for f in ("fct_order_items", "fct_order_payments",
                                                                    "fct_order_reviews")],
    *[(f, "order_status_key", "dim_order_status.order_status_key") for f in ("fct_order_items",
                                                                              "fct_order_payments",
                                                                              "fct_order_reviews")],
    ("fct_order_payments", "payment_type_key", "dim_payment_type.payment_type_key"),
    *[("fct_order_items", c, "dim_date.date_key") for c in ITEM_DATE_KEYS],
    *[("fct_order_payments", c, "dim_date.date_key") for c in PAYMENT_DATE_KEYS],
    *[("fct_order_reviews", c, "dim_date.date_key") for c in REVIEW_DATE_KEYS],
)


def _named_models(wh: Warehouse) -> dict[str, DataFrame]:
    models = {feed: wh.silver(feed) for feed in CLEANED}
    models.update(wh.dimensions())
    models.update(wh.facts())
    return models


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Every value breaking a uniqueness rule, with its number of occurrences."""
    wh = Warehouse(spark, root, stored_models=True)
    rules = [(i, Rule(m, c, UNIQUE)) for i, (m, c) in enumerate(UNIQUE_RULES)]
    repeated = repeated_values(_named_models(wh), rules)
    names = spark.createDataFrame([(i, r.model, r.column) for i, r in rules],
                                  "_rule int, model string, column_name string")
    return repeated.join(names, "_rule").select("model", "column_name", "value", "occurrences")


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Orphan child rows per parent-child rule (25 rules, zero rows when a rule passes)."""
    models = _named_models(Warehouse(spark, root, stored_models=True))
    rules = []
    for i, (model, column, parent) in enumerate(RELATIONSHIP_RULES):
        pm, pc = parent.split(".")
        rules.append((i, Rule(model, column, RELATIONSHIPS, pm, pc)))
    counts = per_rule_counts(spark, rules, orphan_values(models, rules), "orphan_rows", F.col("child_rows"))
    return counts.select("model", "column_name", "parent", "orphan_rows")


TIMELINE_RULES = (
    ("approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("carrier_before_approval", "order_delivered_carrier_date", "order_approved_at"),
    ("delivered_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
)


def check_order_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose milestone times contradict each other or their status (one row per rule hit)."""
    orders = Warehouse(spark, root).silver("orders")
    fired = [F.when(F.col(later) < F.col(earlier), F.lit(name)) for name, later, earlier in TIMELINE_RULES]
    fired.append(F.when((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull(),
                        F.lit("delivered_without_date")))
    return orders.select("order_id", F.explode(F.filter(F.array(*fired), lambda r: r.isNotNull())).alias("rule"))
