"""Declarative cleaners of the eight marketplace feeds and the raw tables' text limits."""

from __future__ import annotations

import datetime as dt

from bazaar.operators.cleaning import Between, Dedupe, FeedSpec, NonNegative, Required

# Run time of the daily batch the feeds belong to.
DEFAULT_RUN_TS = dt.datetime(2018, 11, 1, 3, 0, 0)

# Declared text lengths (characters) of the raw warehouse tables.
ID_LEN, ZIP_LEN, CITY_LEN, STATE_LEN = 50, 20, 100, 5
STATUS_LEN, PAYMENT_TYPE_LEN, TITLE_LEN, MESSAGE_LEN, CATEGORY_LEN, FILE_LEN = 30, 50, 255, 2000, 100, 1000

PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

CUSTOMERS = FeedSpec(
    name="customers",
    columns=(
        ("customer_id", "text"),
        ("customer_unique_id", "text"),
        ("customer_zip_code_prefix", "text"),
        ("customer_city", "normalize"),
        ("customer_state", "upper"),
    ),
    steps=(Required(("customer_id", "customer_unique_id")), Dedupe(("customer_id",))),
    lengths={"customer_id": ID_LEN, "customer_unique_id": ID_LEN, "customer_zip_code_prefix": ZIP_LEN,
             "customer_city": CITY_LEN, "customer_state": STATE_LEN},
)

ORDERS = FeedSpec(
    name="orders",
    columns=(
        ("order_id", "text"),
        ("customer_id", "text"),
        ("order_status", "lower"),
        *[(c, "timestamp") for c in ORDER_TIMESTAMPS],
    ),
    steps=(Required(("order_id", "customer_id")), Dedupe(("order_id",))),
    lengths={"order_id": ID_LEN, "customer_id": ID_LEN, "order_status": STATUS_LEN},
)

ORDER_ITEMS = FeedSpec(
    name="order_items",
    columns=(
        ("order_id", "text"),
        ("order_item_id", "int"),
        ("product_id", "text"),
        ("seller_id", "text"),
        ("shipping_limit_date", "timestamp"),
        ("price", "decimal"),
        ("freight_value", "decimal"),
    ),
    steps=(
        Required(("order_id", "order_item_id", "product_id", "seller_id")),
        NonNegative(("price", "freight_value")),
        Dedupe(("order_id", "order_item_id", "product_id", "seller_id")),
    ),
    lengths={"order_id": ID_LEN, "product_id": ID_LEN, "seller_id": ID_LEN},
)

ORDER_PAYMENTS = FeedSpec(
    name="order_payments",
    columns=(
        ("order_id", "text"),
        ("payment_sequential", "int"),
        ("payment_type", "lower"),
        ("payment_installments", "int"),
        ("payment_value", "decimal"),
    ),
    steps=(
        Required(("order_id", "payment_sequential")),
        NonNegative(("payment_value", "payment_installments")),
        Dedupe(("order_id", "payment_sequential")),
    ),
    lengths={"order_id": ID_LEN, "payment_type": PAYMENT_TYPE_LEN},
)

ORDER_REVIEWS = FeedSpec(
    name="order_reviews",
    columns=(
        ("review_id", "text"),
        ("order_id", "text"),
        ("review_score", "int"),
        ("review_comment_title", "normalize"),
        ("review_comment_message", "normalize"),
        ("review_creation_date", "timestamp"),
        ("review_answer_timestamp", "timestamp"),
    ),
    steps=(Required(("review_id", "order_id")), Between("review_score", 1, 5), Dedupe(("review_id",))),
    lengths={"review_id": ID_LEN, "order_id": ID_LEN, "review_comment_title": TITLE_LEN,
             "review_comment_message": MESSAGE_LEN},
)

PRODUCTS = FeedSpec(
    name="products",
    columns=(("product_id", "text"), ("product_category_name", "normalize"), *[(m, "int") for m in PRODUCT_MEASURES]),
    steps=(Required(("product_id",)), Dedupe(("product_id",)), NonNegative(PRODUCT_MEASURES)),
    lengths={"product_id": ID_LEN, "product_category_name": CATEGORY_LEN},
)

SELLERS = FeedSpec(
    name="sellers",
    columns=(
        ("seller_id", "text"),
        ("seller_zip_code_prefix", "text"),
        ("seller_city", "normalize"),
        ("seller_state", "upper"),
    ),
    steps=(Required(("seller_id",)), Dedupe(("seller_id",))),
    lengths={"seller_id": ID_LEN, "seller_zip_code_prefix": ZIP_LEN, "seller_city": CITY_LEN,
             "seller_state": STATE_LEN},
)

CATEGORY_TRANSLATION = FeedSpec(
    name="product_category_name_translation",
    columns=(("product_category_name", "normalize"), ("product_category_name_english", "normalize")),
    steps=(Required(("product_category_name",)), Dedupe(("product_category_name",))),
    lengths={"product_category_name": CATEGORY_LEN, "product_category_name_english": CATEGORY_LEN},
)

# Feed specs in the order the daily batch processes them, with the landed table of each.
FEEDS = (
    (CUSTOMERS, "bronze_customers"),
    (ORDERS, "bronze_orders"),
    (ORDER_ITEMS, "bronze_order_items"),
    (ORDER_PAYMENTS, "bronze_order_payments"),
    (ORDER_REVIEWS, "bronze_order_reviews"),
    (PRODUCTS, "bronze_products"),
    (SELLERS, "bronze_sellers"),
    (CATEGORY_TRANSLATION, "bronze_category_translation"),
)

SPECS = {spec.name: spec for spec, _ in FEEDS}
BRONZE_TABLE = {spec.name: table for spec, table in FEEDS}

# Raw warehouse table of each feed, in load order.
RAW_TABLES = (
    ("orders", "stg_orders_raw"),
    ("customers", "stg_customers_raw"),
    ("order_items", "stg_order_items_raw"),
    ("order_payments", "stg_order_payments_raw"),
    ("order_reviews", "stg_order_reviews_raw"),
    ("products", "stg_products_raw"),
    ("sellers", "stg_sellers_raw"),
    ("product_category_name_translation", "stg_product_category_translation_raw"),
)


def text_limits(spec: FeedSpec) -> dict[str, int]:
    """Declared lengths of a feed's text columns, lineage file name included."""
    limits = dict(spec.lengths)
    limits["source_file_name"] = FILE_LEN
    return limits
