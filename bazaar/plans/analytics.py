"""Analyses over the star schema: revenue, customers, sellers, payments, delivery, reviews.

Each function takes ``(spark, root)``. Facts are reduced to one row per order before they
meet another fact, so measures never multiply; day differences are taken between
calendar dates, never by subtracting date keys. Groupings use Spark's partial
aggregation, so a hot seller, product or category is combined map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bazaar.operators.ranking import rank_counts, top_n
from bazaar.plans.warehouse import Warehouse
from bazaar.session import stored_copy

REFERENCE_DAY = dt.date(2018, 11, 1)
LOW_SCORE = 2


def _zero(c: Column, precision: int) -> Column:
    """A decimal sum with 0.00 in place of NULL."""
    return F.coalesce(c, F.lit(0).cast(DecimalType(precision, 2))).cast(DecimalType(precision, 2))


def _month(c: Column) -> Column:
    return F.trunc(c, "month")


def _low_share(score: str = "review_score") -> Column:
    return F.avg((F.col(score) <= LOW_SCORE).cast("double"))


def _days(later: str, earlier: str) -> Column:
    return F.datediff(F.to_date(F.col(later)), F.to_date(F.col(earlier))).cast("int")


# ---- revenue ------------------------------------------------------------------------

def revenue_by_category_year(spark: SparkSession, root: str) -> DataFrame:
    """Lines and money per English category and purchase year (NULL groups included)."""
    lines = Warehouse(spark, root).order_lines()
    return lines.groupBy(
        F.col("product_category_name_english").alias("category_english"),
        F.year("order_purchase_timestamp").cast("int").alias("year"),
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast(DecimalType(22, 2)).alias("price_sum"),
        F.sum("freight_value").cast(DecimalType(22, 2)).alias("freight_sum"),
        F.sum("total_item_value").cast(DecimalType(23, 2)).alias("total_sum"),
    )


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders and money per product; one NULL row for lines of unknown products."""
    lines = Warehouse(spark, root).order_lines()
    known = F.col("_product_found").isNotNull()
    return lines.groupBy(
        F.when(known, F.col("product_id")).alias("product_id"),
        F.when(known, F.col("product_category_name_english")).alias("category_english"),
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(DecimalType(22, 2)).alias("price_sum"),
        F.sum("total_item_value").cast(DecimalType(23, 2)).alias("total_sum"),
    )


def monthly_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per current customer state and purchase month."""
    lines = Warehouse(spark, root).fact_lines()
    return lines.groupBy(
        F.col("current_state").alias("customer_state"),
        _month(F.col("order_purchase_timestamp")).alias("purchase_month"),
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        _zero(F.sum("total_item_value"), 23).alias("revenue"),
    )


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of what customers pay that goes to freight, per English category."""
    lines = Warehouse(spark, root).order_lines().where(
        F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    out = lines.groupBy(F.col("product_category_name_english").alias("category_english")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast(DecimalType(22, 2)).alias("price_sum"),
        F.sum("freight_value").cast(DecimalType(22, 2)).alias("freight_sum"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
    )
    paid = F.col("price_sum") + F.col("freight_sum")
    ratio = F.when(paid != 0, F.col("freight_sum").cast("double") / paid.cast("double"))
    return out.select("category_english", "items", "price_sum", "freight_sum",
                      ratio.alias("freight_ratio"), "avg_freight")


def cumulative_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with its running total and the trailing seven calendar days.

    The windows run over one row per purchase day, a domain bounded by the calendar.
    """
    lines = Warehouse(spark, root).enrich_order_items().where(F.col("order_purchase_timestamp").isNotNull())
    daily = lines.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        _zero(F.sum("total_item_value"), 23).alias("revenue"))
    day_number = F.datediff(F.col("purchase_date"), F.lit(dt.date(1970, 1, 1)))
    running = Window.orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, 0)
    trailing = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "purchase_date", "revenue",
        F.sum("revenue").over(running).cast(DecimalType(33, 2)).alias("cumulative_revenue"),
        F.sum("revenue").over(trailing).cast(DecimalType(33, 2)).alias("trailing_7d_revenue"),
    )


# ---- customers -----------------------------------------------------------------------

def customer_purchasing_of(wh: Warehouse) -> DataFrame:
    lines = wh.fact_lines().where(F.col("customer_key").isNotNull())
    return lines.groupBy(F.col("current_unique_id").alias("customer_unique_id")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        _zero(F.sum("total_item_value"), 23).alias("spend"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def customer_purchasing(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, spend, first and last purchase per person (current account version)."""
    return customer_purchasing_of(Warehouse(spark, root))


def _score(rank: DataFrame, value: str, better_when_greater: bool, name: str) -> DataFrame:
    """1 + floor(5 * (people strictly worse) / n) per distinct value."""
    worse = F.col("below") if better_when_greater else F.col("total") - F.col("below") - F.col("equal")
    return rank.select(value, (1 + F.floor(5 * worse / F.col("total"))).cast("int").alias(name))


def rfm_scores(spark: SparkSession, root: str, today: dt.date = REFERENCE_DAY) -> DataFrame:
    """Recency, frequency and monetary value per person with 1-5 scores by exact rank.

    Scores come from exact per-value rank counts (see ``rank_counts``), which stay
    distributed however many people there are; ties share a score. The per-person table
    is stored once, because each of the three rankings scans it several times.
    """
    people = customer_purchasing_of(Warehouse(spark, root)).where(F.col("last_purchase").isNotNull())
    rfm = stored_copy(people.select(
        "customer_unique_id",
        F.datediff(F.lit(today), F.to_date("last_purchase")).cast("int").alias("recency_days"),
        F.col("orders").cast("bigint").alias("frequency"),
        F.col("spend").alias("monetary"),
    ), "rfm")
    r = _score(rank_counts(rfm, "recency_days"), "recency_days", False, "r_score")
    f = _score(rank_counts(rfm, "frequency"), "frequency", True, "f_score")
    m = _score(rank_counts(rfm, "monetary"), "monetary", True, "m_score")
    return (rfm.join(r, "recency_days").join(f, "frequency").join(m, "monetary")
            .select("customer_unique_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase month's people buying again in each later month."""
    wh = Warehouse(spark, root)
    orders = wh.silver("orders").where(F.col("order_purchase_timestamp").isNotNull())
    people = wh.silver("customers").select("customer_id", "customer_unique_id")
    active = (orders.join(people, "customer_id")
              .select("customer_unique_id", _month(F.col("order_purchase_timestamp")).alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.months_between(F.col("month"), F.col("cohort_month"))).cast("int")
    per_month = (active.join(cohorts, "customer_unique_id")
                 .groupBy("cohort_month", since.alias("months_since"))
                 .agg(F.count(F.lit(1)).alias("active")))
    return per_month.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", F.col("cohort_size").cast("bigint"), F.col("active").cast("bigint"),
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"))


# ---- sellers and categories ----------------------------------------------------------

def seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, revenue and late hand-overs to the carrier per known seller."""
    lines = Warehouse(spark, root).order_lines().where(F.col("_seller_found").isNotNull())
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    out = lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        _zero(F.sum("price"), 22).alias("revenue"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_handovers"),
    )
    return out.withColumn("late_share", (F.col("late_handovers") / F.col("items")).cast("double"))


def top_sellers_per_category(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` sellers with the most revenue in each English category."""
    lines = Warehouse(spark, root).order_lines().where(
        F.col("product_category_name_english").isNotNull() & F.col("_seller_found").isNotNull()
        & F.col("price").isNotNull())
    revenue = lines.groupBy(F.col("product_category_name_english").alias("category_english"), "seller_id").agg(
        F.sum("price").cast(DecimalType(22, 2)).alias("revenue"))
    ranked = top_n(revenue, ["category_english"], [F.col("revenue").desc(), F.col("seller_id").asc()], n)
    return ranked.select("category_english", "rank", "seller_id", "revenue")


def top_categories_per_state(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` English categories with the most lines in each current customer state."""
    lines = Warehouse(spark, root).fact_lines().where(
        F.col("customer_key").isNotNull() & F.col("current_state").isNotNull()
        & F.col("product_category_name_english").isNotNull())
    items = lines.groupBy(F.col("current_state").alias("customer_state"),
                          F.col("product_category_name_english").alias("category_english")).agg(
        F.count(F.lit(1)).alias("items"))
    ranked = top_n(items, ["customer_state"], [F.col("items").desc(), F.col("category_english").asc()], n)
    return ranked.select("customer_state", "rank", "category_english", F.col("items").cast("bigint"))


def category_translation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Products per local category name and whether the name has an English translation."""
    products = Warehouse(spark, root).enrich_products()
    return products.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.bool_or(F.col("product_category_name_english").isNotNull()), F.lit(False)).alias("translated"))


# ---- payments ------------------------------------------------------------------------

def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments, value and share of value per payment type (NULL type as one group)."""
    wh = Warehouse(spark, root)
    out = wh.silver("order_payments").groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), _zero(F.sum("payment_value"), 22).alias("value_sum"))
    # The window spans the handful of payment types left after the aggregation.
    total = F.sum("value_sum").over(Window.partitionBy(F.lit(0)))
    return out.withColumn("value_share", F.when(total != 0, F.col("value_sum").cast("double") / total.cast("double")))


def _order_payments(wh: Warehouse) -> DataFrame:
    return wh.silver("order_payments").groupBy("order_id").agg(
        F.max("payment_installments").alias("max_installments"),
        _zero(F.sum("payment_value"), 22).alias("order_value"))


def installments_vs_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders and mean order value per largest instalment count of the order."""
    per_order = _order_payments(Warehouse(spark, root))
    return per_order.groupBy("max_installments").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("order_value").cast("double")).alias("avg_order_value"),
        F.sum("order_value").cast(DecimalType(32, 2)).alias("total_value"))


def payment_item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments do not add up to their line totals (each side summed first)."""
    wh = Warehouse(spark, root)
    items = wh.silver("order_items").groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total"))
    paid = wh.silver("order_payments").groupBy("order_id").agg(F.sum("payment_value").alias("payments_total"))
    both = items.join(paid, "order_id", "full").select(
        "order_id", _zero(F.col("items_total"), 23).alias("items_total"),
        _zero(F.col("payments_total"), 22).alias("payments_total"))
    return both.withColumn("difference", (F.col("payments_total") - F.col("items_total")).cast(DecimalType(24, 2))) \
        .where(F.col("difference") != 0)


# ---- orders and delivery -------------------------------------------------------------

def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with its lines, payments and reviews each reduced per order first."""
    wh = Warehouse(spark, root)
    orders = wh.silver("orders")
    items = wh.silver("order_items").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.sum(F.col("price") + F.col("freight_value")).cast(DecimalType(23, 2)).alias("items_total"))
    paid = wh.silver("order_payments").groupBy("order_id").agg(
        F.sum("payment_value").cast(DecimalType(22, 2)).alias("payments_total"))
    reviews = wh.silver("order_reviews").groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"))
    out = orders.join(items, "order_id", "left").join(paid, "order_id", "left").join(reviews, "order_id", "left")
    return out.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        F.coalesce(F.col("item_lines"), F.lit(0)).cast("bigint").alias("item_lines"),
        "items_total", "payments_total", "avg_review_score",
        _days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"))


def on_time_delivery_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of delivered orders arriving by the estimated date, per purchase month."""
    orders = Warehouse(spark, root).silver("orders").where(
        (F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
    on_time = F.to_date("order_delivered_customer_date") <= F.to_date("order_estimated_delivery_date")
    out = orders.groupBy(_month(F.col("order_purchase_timestamp")).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(on_time).alias("on_time_orders"))
    return out.withColumn("on_time_share", (F.col("on_time_orders") / F.col("delivered_orders")).cast("double"))


def order_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Status mix per purchase month; shares of a month add up to 1."""
    orders = Warehouse(spark, root).silver("orders").where(F.col("order_purchase_timestamp").isNotNull())
    out = orders.groupBy(_month(F.col("order_purchase_timestamp")).alias("purchase_month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("purchase_month"))
    return out.withColumn("share", (F.col("orders") / month_total).cast("double"))


def delivery_route_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivery time and lateness per route from seller state to current customer state."""
    lines = Warehouse(spark, root).fact_lines().where(
        F.col("seller_state").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
        & F.col("current_state").isNotNull())
    routes = lines.select(
        "order_id", "seller_state", F.col("current_state").alias("customer_state"),
        _days("order_delivered_customer_date", "order_purchase_timestamp").alias("days"),
        F.coalesce(F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"),
                   F.lit(False)).alias("late"),
    ).distinct()
    return routes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("days").cast("double")).alias("avg_delivery_days"),
        F.avg(F.col("late").cast("double")).alias("late_share"))


# ---- reviews -------------------------------------------------------------------------

def delivery_vs_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, mean score and low-score share per number of days delivered late."""
    wh = Warehouse(spark, root)
    header = wh.silver("orders").select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    reviews = wh.silver("order_reviews").join(header, "order_id", "left")
    return reviews.groupBy(_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_late")) \
        .agg(F.count(F.lit(1)).alias("reviews"),
             F.avg(F.col("review_score").cast("double")).alias("avg_score"),
             _low_share().alias("low_share"))


def review_response_times(spark: SparkSession, root: str) -> DataFrame:
    """How quickly reviews are answered, per score (hours, negative allowed)."""
    reviews = Warehouse(spark, root).silver("order_reviews").where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    hours = F.timestamp_diff("SECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / 3600.0
    timed = reviews.select("review_score", hours.cast("double").alias("h"))
    return timed.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("h").alias("avg_response_hours"),
        F.max("h").alias("max_response_hours"), F.count_if(F.col("h") <= 24).alias("answered_within_day"))


def _score_summary(attached: DataFrame, group: str) -> DataFrame:
    return attached.groupBy(group).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        _low_share().alias("low_share"))


def review_score_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, mean score and low-score share per English category of the order's lines."""
    wh = Warehouse(spark, root)
    categories = (wh.enrich_order_items().where(F.col("product_category_name_english").isNotNull())
                  .select("order_id", F.col("product_category_name_english").alias("category_english")).distinct())
    attached = wh.silver("order_reviews").select("review_id", "order_id", "review_score").join(categories, "order_id")
    return _score_summary(attached, "category_english")


def seller_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of orders each known seller took part in: count, orders, mean and low share."""
    wh = Warehouse(spark, root)
    sellers = wh.silver("sellers").select("seller_id")
    takers = wh.silver("order_items").select("order_id", "seller_id").join(sellers, "seller_id", "left_semi").distinct()
    attached = wh.silver("order_reviews").select("review_id", "order_id", "review_score").join(takers, "order_id")
    return attached.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("order_id").alias("orders"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"), _low_share().alias("low_share"))


def review_terms(messages: DataFrame, text: str = "review_comment_message", min_length: int = 3) -> DataFrame:
    """Distinct terms of each message: lower-cased runs of Unicode letters and digits."""
    terms = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[\p{L}\p{Nd}]+"), 0))
    return (messages.select("*", F.explode(terms).alias("term"))
            .where(F.char_length("term") >= min_length))


def review_terms_by_score(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` terms used in the most review messages of each score."""
    reviews = Warehouse(spark, root).silver("order_reviews").where(F.col("review_comment_message").isNotNull())
    counts = (review_terms(reviews.select("review_id", "review_score", "review_comment_message"))
              .groupBy("review_score", "term").agg(F.count(F.lit(1)).alias("reviews")))
    ranked = top_n(counts, ["review_score"], [F.col("reviews").desc(), F.col("term").asc()], n)
    return ranked.select("review_score", "rank", "term", F.col("reviews").cast("bigint"))


def seller_dispatch_times(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """How long each known seller takes from order approval to hand-over to the carrier.

    Each (seller, order) pair counts once. Median and 90th percentile come from Spark's
    mergeable quantile sketch (rank error at most orders / ``accuracy``), so a seller
    holding a large share of the orders is summarized per partition and merged, never
    gathered in one task.
    """
    lines = Warehouse(spark, root).order_lines().where(
        F.col("_seller_found").isNotNull() & F.col("order_approved_at").isNotNull()
        & F.col("order_delivered_carrier_date").isNotNull())
    hours = F.timestamp_diff("SECOND", F.col("order_approved_at"),
                             F.col("order_delivered_carrier_date")).cast("double") / 3600.0
    pairs = lines.select("seller_id", "order_id", hours.alias("h")).distinct()
    out = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("h").alias("avg_dispatch_hours"),
        F.percentile_approx("h", [0.5, 0.9], accuracy).alias("q"))
    return out.select("seller_id", "orders", "avg_dispatch_hours", F.col("q")[0].alias("p50_dispatch_hours"),
                      F.col("q")[1].alias("p90_dispatch_hours"))


# ---- monitoring and retention ----------------------------------------------------------

def order_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per calendar day against the mean of the same weekday in the four weeks before.

    Fewer than half of the expected orders raise ``low`` (a missing load), more than twice as many
    ``high`` (a doubled one). The windows run over one row per calendar day.
    """
    days = Warehouse(spark, root).silver("orders").where(F.col("order_purchase_timestamp").isNotNull()).groupBy(
        F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(F.count(F.lit(1)).alias("n"))
    calendar = days.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last")).where(
        F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("purchase_date"))
    counted = calendar.join(days, "purchase_date", "left").select(
        "purchase_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("orders"))
    in_order = Window.orderBy("purchase_date")
    earlier = F.array_compact(F.array(*[F.lag("orders", 7 * week).over(in_order) for week in range(1, 5)]))
    total = F.aggregate(earlier, F.lit(0).cast("bigint"), lambda sum_, n: sum_ + n)
    expected = F.when(F.size(earlier) > 0, total.cast("double") / F.size(earlier))
    alert = (F.when(F.col("expected").isNull(), F.lit(None)).when(F.col("orders") < 0.5 * F.col("expected"), "low")
             .when(F.col("orders") > 2 * F.col("expected"), "high").otherwise("none"))
    return counted.withColumn("expected", expected).withColumn("alert", alert)


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days between each order of a person and the one before, over all the person's accounts.

    Orders are stored in ranges of person and time. Each order looks back within its range, and the
    first of a range takes the person's last order of the ranges before, so one person's orders may
    span many tasks.
    """
    wh = Warehouse(spark, root)
    orders = wh.silver("orders").where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_purchase_timestamp")
    people = wh.silver("customers").select("customer_id", "customer_unique_id")
    at = F.struct("order_purchase_timestamp", "order_id")
    ranged = stored_copy(orders.join(people, "customer_id").drop("customer_id")
                         .repartitionByRange("customer_unique_id", "order_purchase_timestamp", "order_id")
                         .withColumn("range", F.spark_partition_id()), "orders-by-person")
    before_range = ranged.groupBy("customer_unique_id", "range").agg(F.max(at).alias("last")).select(
        "customer_unique_id", "range", F.lag("last").over(Window.partitionBy("customer_unique_id").orderBy("range")).alias("earlier"))
    within = Window.partitionBy("customer_unique_id", "range").orderBy("order_purchase_timestamp", "order_id")
    found = (ranged.withColumn("previous", F.lag(at).over(within)).join(before_range, ["customer_unique_id", "range"])
             .withColumn("previous", F.coalesce("previous", "earlier")).where(F.col("previous").isNotNull()))
    return found.select(
        "order_id", "customer_unique_id", F.col("previous.order_id").alias("previous_order_id"), "order_purchase_timestamp",
        _days("order_purchase_timestamp", "previous.order_purchase_timestamp").alias("gap_days"))


def restated_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per customer state at purchase and state today.

    The state at purchase is that of the account's latest version begun by then, or of its first
    version for purchases before the archive. An account has one version per extract at most, so its
    versions travel as one short array.
    """
    wh = Warehouse(spark, root)
    versions = wh.history().groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "customer_state"))).alias("versions"),
        F.max(F.when(F.col("valid_to").isNull(), F.col("customer_state"))).alias("current_state"))
    lines = wh.order_lines().select("order_id", "customer_id", "order_purchase_timestamp", "total_item_value")
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.col("order_purchase_timestamp"))
    at_purchase = F.when(F.col("order_purchase_timestamp").isNotNull(),
                         F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("versions", F.lit(1)))["customer_state"])
    return lines.join(versions, "customer_id", "left").groupBy(at_purchase.alias("state_at_purchase"), "current_state").agg(
        F.count_distinct("order_id").alias("orders"), _zero(F.sum("total_item_value"), 23).alias("revenue"))
