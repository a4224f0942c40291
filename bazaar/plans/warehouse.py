"""The marketplace warehouse as lazily built DataFrames.

:class:`Warehouse` reads the raw feeds of one folder and exposes every model of the
warehouse: the eight cleaned (silver) tables, the intermediate models, the customer
history, six dimensions and three facts. Each model is built once per instance and
reused, so a query that needs several of them shares one plan per model.

Everything is built from the DataFrame API: projections and filters for cleaning,
aggregations for deduplication, left equi-joins for lookups, and windows only where the
partition is bounded (one account's versions, one run's files, a small lookup domain).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.calendar import calendar_columns, date_spine
from bazaar.functions.keys import attribute_hash, date_key, surrogate_key, timestamp_text
from bazaar.operators.cleaning import LINEAGE_FILE, LINEAGE_TIME, Required, clean, typed_feed
from bazaar.operators.history import VALID_FROM, VALID_TO, scd2_apply, scd2_replay
from bazaar.operators.lookups import attach, lookup_key
from bazaar.operators.ranking import enumerate_values
from bazaar.plans.specs import BRONZE_TABLE, CUSTOMERS, DEFAULT_RUN_TS, ORDER_TIMESTAMPS, PRODUCT_MEASURES, SPECS
from bazaar.session import stored_copy
from bazaar.sources.tables import read_feed, read_table

CUSTOMER_KEYS = ["customer_id"]
CUSTOMER_TRACKED = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
# Models not worth a stored copy: projections of stored inputs, or read by one consumer only.
NOT_STORED = {"order_lines", "fact_lines", "enrich_order_items", "replayed_history", "history", "dedupe_customer_loads",
              "dim_products", "dim_sellers", "dim_date"}
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2022, 1, 1)


class Warehouse:
    """All models of one run over the tables in ``root``.

    ``history`` is the customer history stored before the run (default: the replay of
    the archived extracts); ``applied_history`` is an already stored result of applying
    this run's extract, used instead of applying it again. ``silver_root`` points at
    stored cleaned tables to read instead of cleaning the feeds again; ``cleaned`` gives such
    tables by source name, for example the typed raw tables of the catalog.

    With ``stored_models`` every model is written as Parquet to the shared checkpoint
    folder when first built and read from there afterwards. Queries that
    combine many models (the data assertions) then plan and run over stored tables
    instead of re-deriving each model from the raw feeds in every branch.
    """

    def __init__(self, spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 history: DataFrame | None = None, silver_root: str | None = None,
                 applied_history: DataFrame | None = None, stored_models: bool = False,
                 cleaned: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.run_ts = run_ts
        self._stored_history = history
        self.silver_root = silver_root
        self._memo: dict[str, DataFrame] = {f"silver:{name}": df for name, df in (cleaned or {}).items()}
        self.stored_models = stored_models
        if applied_history is not None:
            self._memo["history"] = applied_history

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            df = build()
            if self.stored_models and not name.startswith("feed:") and name not in NOT_STORED:
                df = stored_copy(df, name.replace(":", "-").strip("_"), "zstd")

            self._memo[name] = df
        return self._memo[name]

    def use(self, name: str, stored: DataFrame) -> None:
        """Read a model from its stored table from now on; models built later build on that."""
        self._memo[name] = stored

    # ---- feeds and silver tables -------------------------------------------------
    def feed(self, name: str) -> DataFrame:
        """Raw feed of a source name (customers, orders, ...), with its file lineage."""
        return self._once(f"feed:{name}", lambda: read_feed(self.spark, self.root, BRONZE_TABLE[name]))

    def silver(self, name: str) -> DataFrame:
        """Cleaned table of a source name (read from ``silver_root`` when it was stored)."""
        if self.silver_root is not None:
            return self._once(f"silver:{name}", lambda: self.spark.read.parquet(f"{self.silver_root}/{name}"))
        return self._once(f"silver:{name}", lambda: clean(self.feed(name), SPECS[name], self.run_ts))

    # ---- intermediate models -----------------------------------------------------
    def enrich_products(self) -> DataFrame:
        """Every cleaned product with the English name of exactly its category (or NULL)."""
        def build():
            products = self.silver("products")
            translation = self.silver("product_category_name_translation")
            out = attach(products, translation, ["product_category_name"], ["product_category_name_english"])
            return out.select("product_id", "product_category_name", "product_category_name_english",
                              *PRODUCT_MEASURES, LINEAGE_TIME, LINEAGE_FILE)
        return self._once("enrich_products", build)

    def orders_enriched(self) -> DataFrame:
        """The cleaned orders as the intermediate order model (same rows and columns)."""
        return self.silver("orders")

    def order_lines(self) -> DataFrame:
        """Cleaned lines with order header, product categories, seller location and found-flags."""
        return self._once("order_lines", lambda: self._lines_with(
            self.silver("orders").select("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS)))

    def _lines_with(self, orders: DataFrame) -> DataFrame:
        """Lines with the columns of ``orders``, which are the widest and so joined last."""
        products = self.enrich_products().select(
            "product_id", "product_category_name", "product_category_name_english",
            F.lit(True).alias("_product_found"))
        sellers = self.silver("sellers").select(
            "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
            F.lit(True).alias("_seller_found"))
        out = self.silver("order_items").join(products, "product_id", "left")
        out = out.join(sellers, "seller_id", "left")
        out = out.join(orders, "order_id", "left")
        return out.withColumn("total_item_value", F.col("price") + F.col("freight_value"))

    def enrich_order_items(self) -> DataFrame:
        """Every cleaned line once, with its order, categories, seller and line total."""
        return self._once("enrich_order_items", lambda: self.order_lines().select(
            "order_id", "order_item_id", "customer_id", "order_status", *ORDER_TIMESTAMPS,
            "product_id", "product_category_name", "product_category_name_english",
            "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
            "shipping_limit_date", "price", "freight_value", "total_item_value", LINEAGE_TIME, LINEAGE_FILE))

    # ---- customer history --------------------------------------------------------
    def customer_loads(self) -> DataFrame:
        """Archived extracts cleaned per run: one row per account and run (see :func:`customer_loads_of`)."""
        return self._once("customer_loads", lambda: customer_loads_of(
            read_table(self.spark, self.root, "customer_extracts")))

    def dedupe_customer_loads(self) -> DataFrame:
        return self._once("dedupe_customer_loads", lambda: self.customer_loads().select(
            "customer_id", *CUSTOMER_TRACKED, LINEAGE_TIME,
            F.col(LINEAGE_TIME).cast("date").alias("record_effective_date"), LINEAGE_FILE,
            attribute_hash(*CUSTOMER_TRACKED).alias("customer_attr_hash")))

    def replayed_history(self) -> DataFrame:
        """History rebuilt from the archived extracts, applied in run order."""
        def build():
            loads = self.customer_loads().withColumn("_run", F.col(LINEAGE_TIME))
            extracts = read_table(self.spark, self.root, "customer_extracts").select(
                F.col("run_ts").cast("timestamp_ntz").alias("_run"))
            return scd2_replay(loads, CUSTOMER_KEYS, CUSTOMER_TRACKED, "_run", extracts)
        return self._once("replayed_history", build)

    def stored_history(self) -> DataFrame:
        """History before this run: the one given, else the replay of the archive."""
        return self._stored_history if self._stored_history is not None else self.replayed_history()

    def history(self) -> DataFrame:
        """History after applying the current customer extract at ``run_ts``."""
        return self._once("history", lambda: scd2_apply(
            self.stored_history(), self.silver("customers"), CUSTOMER_KEYS, CUSTOMER_TRACKED, self.run_ts)
            .select("customer_id", *CUSTOMER_TRACKED, LINEAGE_TIME, LINEAGE_FILE, VALID_FROM, VALID_TO))

    # ---- dimensions --------------------------------------------------------------
    def dim_customers(self) -> DataFrame:
        return self._once("dim_customers", lambda: self.history().select(
            surrogate_key("customer_id", timestamp_text(VALID_FROM)).alias("customer_key"),
            "customer_id", *CUSTOMER_TRACKED,
            F.col(VALID_FROM).alias("effective_date"), F.col(VALID_TO).alias("end_date"),
            F.col(VALID_TO).isNull().alias("is_current")))

    def dim_products(self) -> DataFrame:
        return self._once("dim_products", lambda: self.enrich_products().select(
            surrogate_key("product_id").alias("product_key"), "product_id", "product_category_name",
            "product_category_name_english", *PRODUCT_MEASURES))

    def dim_sellers(self) -> DataFrame:
        return self._once("dim_sellers", lambda: self.silver("sellers").select(
            surrogate_key("seller_id").alias("seller_key"), "seller_id", "seller_zip_code_prefix",
            "seller_city", "seller_state"))

    def dim_order_status(self) -> DataFrame:
        return self._once("dim_order_status", lambda: enumerate_values(
            self.orders_enriched(), "order_status", "order_status_key"))

    def dim_payment_type(self) -> DataFrame:
        return self._once("dim_payment_type", lambda: enumerate_values(
            self.silver("order_payments"), "payment_type", "payment_type_key"))

    def dim_date(self) -> DataFrame:
        return self._once("dim_date", lambda: date_spine(self.spark, CALENDAR_START, CALENDAR_END)
                          .select(calendar_columns("date_day")))

    # ---- facts -------------------------------------------------------------------
    def order_headers(self) -> DataFrame:
        """Every cleaned order with the current customer version's key, person and state.

        All facts take them from here: customers are looked up once per order, not once
        more for its lines, payments and reviews.
        """
        def build():
            current = self.dim_customers().where(F.col("is_current")).select(
                "customer_id", "customer_key", F.col("customer_unique_id").alias("current_unique_id"),
                F.col("customer_state").alias("current_state"))
            orders = self.orders_enriched().select("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS)
            return orders.join(current, "customer_id", "left")
        return self._once("order_headers", build)

    def fact_lines(self) -> DataFrame:
        """Enriched lines with the current customer version's key, person and state."""
        return self._once("fact_lines", lambda: self._lines_with(self.order_headers()))

    def fct_order_items(self) -> DataFrame:
        """One row per cleaned line with dimension keys, date keys and money measures.

        Product and seller keys are the hashes of the natural keys of lines whose product
        or seller exists; that match is already known from the enrichment join, so the
        dimensions are not joined a second time.
        """
        def build():
            lines = lookup_key(self.fact_lines(), self.dim_order_status(), "order_status", "order_status_key")
            return lines.select(
                surrogate_key("order_id", "order_item_id").alias("order_item_fact_key"),
                "order_id", "order_item_id", "customer_key",
                F.when(F.col("_product_found"), surrogate_key("product_id")).alias("product_key"),
                F.when(F.col("_seller_found"), surrogate_key("seller_id")).alias("seller_key"),
                "order_status_key",
                date_key("order_purchase_timestamp").alias("purchase_date_key"),
                date_key("order_approved_at").alias("approved_date_key"),
                date_key("shipping_limit_date").alias("shipping_limit_date_key"),
                date_key("order_delivered_carrier_date").alias("delivered_carrier_date_key"),
                date_key("order_delivered_customer_date").alias("delivered_customer_date_key"),
                date_key("order_estimated_delivery_date").alias("estimated_delivery_date_key"),
                "price", "freight_value", "total_item_value", F.lit(1).alias("item_count"))
        return self._once("fct_order_items", build)

    def fct_order_payments(self) -> DataFrame:
        def build():
            header = self.order_headers().select("order_id", "customer_key", "order_status",
                                                 "order_purchase_timestamp", "order_approved_at")
            rows = self.silver("order_payments").join(header, "order_id", "left")
            rows = lookup_key(rows, self.dim_order_status(), "order_status", "order_status_key")
            rows = lookup_key(rows, self.dim_payment_type(), "payment_type", "payment_type_key")
            return rows.select(
                surrogate_key("order_id", "payment_sequential").alias("order_payment_fact_key"),
                "order_id", "payment_sequential", "customer_key", "order_status_key", "payment_type_key",
                date_key("order_purchase_timestamp").alias("purchase_date_key"),
                date_key("order_approved_at").alias("approved_date_key"),
                "payment_installments", "payment_value", F.lit(1).alias("payment_count"))
        return self._once("fct_order_payments", build)

    def fct_order_reviews(self) -> DataFrame:
        def build():
            header = self.order_headers().select("order_id", "customer_key", "order_status",
                                                 "order_purchase_timestamp", "order_delivered_customer_date")
            rows = self.silver("order_reviews").join(header, "order_id", "left")
            rows = lookup_key(rows, self.dim_order_status(), "order_status", "order_status_key")
            has_text = ((F.coalesce(F.col("review_comment_title"), F.lit("")) != "")
                        | (F.coalesce(F.col("review_comment_message"), F.lit("")) != ""))
            return rows.select(
                surrogate_key("review_id", "order_id").alias("order_review_fact_key"),
                "review_id", "order_id", "customer_key", "order_status_key",
                date_key("order_purchase_timestamp").alias("purchase_date_key"),
                date_key("order_delivered_customer_date").alias("delivered_customer_date_key"),
                date_key("review_creation_date").alias("review_creation_date_key"),
                date_key("review_answer_timestamp").alias("review_answer_date_key"),
                "review_score", has_text.alias("has_review_comment"))
        return self._once("fct_order_reviews", build)

    # ---- model registry ------------------------------------------------------------
    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers(),
            "dim_products": self.dim_products(),
            "dim_sellers": self.dim_sellers(),
            "dim_order_status": self.dim_order_status(),
            "dim_payment_type": self.dim_payment_type(),
            "dim_date": self.dim_date(),
        }

    def facts(self) -> dict[str, DataFrame]:
        return {
            "fct_order_items": self.fct_order_items(),
            "fct_order_payments": self.fct_order_payments(),
            "fct_order_reviews": self.fct_order_reviews(),
        }

    def staging(self) -> dict[str, DataFrame]:
        """The eight staging models: projections of the cleaned tables."""
        names = {"customers": "stg_customers", "orders": "stg_orders", "order_items": "stg_order_items",
                 "order_payments": "stg_order_payments", "order_reviews": "stg_order_reviews",
                 "products": "stg_products", "sellers": "stg_sellers",
                 "product_category_name_translation": "stg_product_category_translation"}
        return {model: self.silver(feed) for feed, model in names.items()}

    def intermediate(self) -> dict[str, DataFrame]:
        return {
            "int_customers_deduped": self.dedupe_customer_loads(),
            "int_products_enriched": self.enrich_products(),
            "int_orders_enriched": self.orders_enriched(),
            "int_order_items_enriched": self.enrich_order_items(),
        }



def customer_loads_of(raw: DataFrame) -> DataFrame:
    """Clean archived customer extracts (columns of the feed plus ``run_ts``, ``source_file``).

    Value rules and the NULL-key drop are those of the customer cleaner; load time and
    file come from the extract. Within a run the row from the greatest source file wins,
    then the usual survivor order. The window is per account and run, so it spans at
    most one row per file of that run.
    """
    typed = typed_feed(raw.withColumn(LINEAGE_FILE, F.col("source_file")), CUSTOMERS, None, run_ts_column="run_ts")
    typed = typed.where(Required(("customer_id", "customer_unique_id")).keep())
    order = [F.col(LINEAGE_FILE).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in CUSTOMER_TRACKED]
    w = Window.partitionBy("customer_id", LINEAGE_TIME).orderBy(*order)
    return (typed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
            .select("customer_id", *CUSTOMER_TRACKED, LINEAGE_TIME, LINEAGE_FILE))
