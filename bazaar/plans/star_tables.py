"""Jobs over the star schema stored as catalog tables: dashboard totals, and the order-line fact kept by month."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.runs import stored_star
from bazaar.plans.warehouse import Warehouse
from bazaar.sources.catalog import materialize_table
from bazaar.sources.partitions import store_partitioned, update_partitions

CELL = ("purchase_month", "category_english", "customer_state")
FLAGS = ("by_month", "by_category", "by_state")


def month_of(date_key: str) -> Column:
    """First day of the month of a yyyymmdd date key."""
    key = F.col(date_key)
    return F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, F.lit(1))


def subtotals(cells: DataFrame) -> DataFrame:
    """Lines, orders, buyers and revenue for each combination of CELL, with every subtotal.

    Each line is shuffled once by its order and once by its buyer. All lines of an order, or a buyer, are
    then in one task, which finds in how many totals it counts; only these counts are shuffled again.
    """
    counted = F.array(F.struct(F.lit(True).alias("is_order"), F.col("order_id").alias("id"), F.col("total_item_value").alias("value")),
                      F.struct(F.lit(False).alias("is_order"), F.col("customer_unique_id").alias("id"), F.lit(None).alias("value")))
    owned = cells.select(*CELL, F.inline(counted)).where("is_order OR id IS NOT NULL").repartition("is_order", "id")
    sets = F.array(*[F.struct(*[F.lit(by).alias(flag) for flag, by in zip(FLAGS, kept)],
                              *[(F.col(c) if by else F.lit(None)).alias(f"_{c}") for c, by in zip(CELL, kept)])
                     for kept in product((True, False), repeat=len(CELL))])
    keys = [*FLAGS, *(f"_{c}" for c in CELL)]
    each = owned.select("is_order", "id", "value", F.inline(sets)).groupBy("is_order", "id", *keys).agg(
        F.count("*").alias("lines"), F.sum("value").alias("value"))
    return each.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_order"), F.col("lines")).otherwise(0)).alias("lines"),
        F.count_if(F.col("is_order") & F.col("id").isNotNull()).alias("orders"), F.count_if(~F.col("is_order")).alias("buyers"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(23,2)").alias("revenue")).withColumnsRenamed({f"_{c}": c for c in CELL})


def dashboard_totals_of(spark: SparkSession, database: str) -> DataFrame:
    """Lines, orders, buyers and revenue by purchase month, category and state, with every subtotal.

    Reads the marts of ``database`` by name and stores the result there as ``dashboard_totals``. The flags
    ``by_month``, ``by_category`` and ``by_state`` tell a subtotal (false) from a missing value (true, NULL).
    """
    lines = spark.table(f"{database}.fct_order_items").select(
        "order_id", "product_key", "customer_key", "total_item_value", month_of("purchase_date_key").alias("purchase_month"))
    products = spark.table(f"{database}.dim_products").select("product_key", F.col("product_category_name_english").alias("category_english"))
    customers = spark.table(f"{database}.dim_customers").select("customer_key", "customer_unique_id", "customer_state")
    cells = lines.join(products, "product_key", "left").join(customers, "customer_key", "left")
    return materialize_table(subtotals(cells), f"{database}.dashboard_totals")


def dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the star schema of the feeds in ``root``, then its dashboard totals."""
    return dashboard_totals_of(spark, stored_star(spark, root))


def lines_by_month(wh: Warehouse) -> DataFrame:
    """The order-line fact with the month that its stored table is partitioned by (NULL without purchase time)."""
    return wh.fct_order_items().withColumn("purchase_month", month_of("purchase_date_key"))


def store_order_lines(wh: Warehouse, table: str) -> None:
    """Store the order-line fact as a new table with one partition per purchase month."""
    store_partitioned(lines_by_month(wh), table, "purchase_month")


def update_order_lines(wh: Warehouse, table: str) -> DataFrame:
    """Bring the stored fact up to date with ``wh``, rewriting only the months whose rows changed.

    Returns ``purchase_month, rows_before, rows_after, rewritten``.
    """
    return update_partitions(lines_by_month(wh), table, "purchase_month")
