"""Predictive analyses trained with Spark ML on features built from the warehouse.

Features are assembled with DataFrame aggregations (each fact reduced per order first);
models are Spark ML estimators, so training and scoring are distributed. Held-out rows
are chosen by the last hex digit of an id (0, 1 or 2), which is stable and independent of
partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StandardScaler, StringIndexer, \
    VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.analytics import customer_purchasing_of
from bazaar.plans.warehouse import Warehouse
from bazaar.session import stored_copy

SEED = 7


def held_out(id_column: str) -> Column:
    """True for ids ending in hex digit 0, 1 or 2 (about 3/16 of them)."""
    return F.substring(F.lower(F.col(id_column)), -1, 1).isin("0", "1", "2")


def stored(df: DataFrame) -> DataFrame:
    """Write the examples once to the shared checkpoint folder and cut their lineage.

    Estimators scan their input several times (indexers, then every boosting round);
    without this each scan would rebuild the warehouse plan from the raw feeds.
    """
    return stored_copy(df, "examples")


def order_features(wh: Warehouse) -> DataFrame:
    """One row per cleaned order: times, status, money, lines, sellers and payments."""
    orders = wh.silver("orders")
    lines = wh.enrich_order_items().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("product_id").alias("products"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("price_total"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight_total"),
        F.max(F.when(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"), 1).otherwise(0))
        .alias("late_handover"),
    )
    payments = wh.silver("order_payments").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.max("payment_installments"), F.lit(0)).alias("max_installments"),
        F.max(F.when(F.col("payment_type") == "boleto", 1).otherwise(0)).alias("paid_boleto"),
        F.max(F.when(F.col("payment_type") == "voucher", 1).otherwise(0)).alias("paid_voucher"),
    )
    day = F.to_date
    out = orders.join(lines, "order_id", "left").join(payments, "order_id", "left")
    return out.select(
        "order_id", "order_status",
        F.coalesce(F.datediff(day("order_delivered_customer_date"), day("order_estimated_delivery_date")),
                   F.lit(0)).cast("double").alias("days_late"),
        F.col("order_delivered_customer_date").isNull().cast("double").alias("undelivered"),
        F.coalesce(F.datediff(day("order_delivered_customer_date"), day("order_purchase_timestamp")),
                   F.lit(0)).cast("double").alias("delivery_days"),
        F.coalesce(F.datediff(day("order_estimated_delivery_date"), day("order_purchase_timestamp")),
                   F.lit(0)).cast("double").alias("promised_days"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ("item_lines", "sellers", "products", "price_total", "freight_total", "late_handover",
                    "payments", "max_installments", "paid_boleto", "paid_voucher")],
    )


ORDER_NUMERIC = ("days_late", "undelivered", "delivery_days", "promised_days", "item_lines", "sellers", "products",
                 "price_total", "freight_total", "late_handover", "payments", "max_installments", "paid_boleto",
                 "paid_voucher")


def predict_low_review_score(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a review scores 1 or 2, from its order's facts only.

    Trained on reviews whose id does not end in 0, 1 or 2; returns those held-out reviews.
    """
    wh = Warehouse(spark, root)
    reviews = wh.silver("order_reviews").select("review_id", "order_id", "review_score")
    examples = stored(reviews.join(order_features(wh), "order_id").withColumn(
        "label", (F.col("review_score") <= 2).cast("double")).withColumn(
        "order_status", F.coalesce(F.col("order_status"), F.lit("unknown"))))
    stages = [
        StringIndexer(inputCol="order_status", outputCol="status_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["status_ix"], outputCols=["status_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*ORDER_NUMERIC, "status_vec"], outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=SEED),
    ]
    model = Pipeline(stages=stages).fit(examples.where(~held_out("review_id")))
    scored = model.transform(examples.where(held_out("review_id")))
    return scored.select("review_id", "order_id", vector_to_array("probability")[1].alias("probability"))


def classify_review_text(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a review scores 1 or 2, from the words of its message only."""
    reviews = Warehouse(spark, root).silver("order_reviews").where(
        F.col("review_comment_message").isNotNull() & (F.col("review_comment_message") != ""))
    examples = stored(reviews.select("review_id", "review_comment_message",
                                     (F.col("review_score") <= 2).cast("double").alias("label")))
    stages = [
        RegexTokenizer(inputCol="review_comment_message", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(examples.where(~held_out("review_id")))
    scored = model.transform(examples.where(held_out("review_id")))
    return scored.select("review_id", vector_to_array("probability")[1].alias("probability"))


def customer_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """K-means segments of people on log recency, frequency and spend (standardized)."""
    people = customer_purchasing_of(Warehouse(spark, root)).where(F.col("last_purchase").isNotNull())
    rfm = people.select(
        "customer_unique_id",
        F.datediff(F.lit("2018-11-01").cast("date"), F.to_date("last_purchase")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"), F.col("spend").alias("monetary"))
    feats = stored(rfm).select("*", F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("lr"),
                       F.log1p(F.col("frequency").cast("double")).alias("lf"),
                       F.log1p(F.col("monetary").cast("double")).alias("lm"))
    stages = [VectorAssembler(inputCols=["lr", "lf", "lm"], outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED)]
    model = Pipeline(stages=stages).fit(feats)
    return model.transform(feats).select("customer_unique_id", F.col("segment").cast("int"), "recency_days",
                                         "frequency", "monetary")


def predict_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    """Days from purchase to delivery predicted from what is known at purchase time.

    A regularized linear model on the promised days, calendar, size, money, weight and
    the seller and customer states, trained on delivered orders whose id does not end in
    0, 1 or 2; returns the held-out delivered orders with their actual and predicted days.
    """
    wh = Warehouse(spark, root)
    orders = wh.silver("orders").where(F.col("order_purchase_timestamp").isNotNull()
                                       & F.col("order_delivered_customer_date").isNotNull())
    lines = wh.fact_lines().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("price_total"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight_total"),
        F.count_distinct("seller_id").alias("sellers"),
        F.coalesce(F.min("seller_state"), F.lit("unknown")).alias("seller_state"),
        F.coalesce(F.min("current_state"), F.lit("unknown")).alias("customer_state"),
    )
    weight = (wh.silver("order_items").join(wh.silver("products").select("product_id", "product_weight_g"),
                                            "product_id", "left")
              .groupBy("order_id").agg(F.coalesce(F.sum("product_weight_g"), F.lit(0)).cast("double")
                                       .alias("weight_g")))
    day = F.to_date
    data = orders.join(lines, "order_id", "left").join(weight, "order_id", "left").select(
        "order_id",
        F.datediff(day("order_delivered_customer_date"), day("order_purchase_timestamp")).cast("double")
        .alias("label"),
        F.coalesce(F.datediff(day("order_estimated_delivery_date"), day("order_purchase_timestamp")), F.lit(0))
        .cast("double").alias("promised_days"),
        F.month("order_purchase_timestamp").cast("double").alias("month"),
        F.dayofweek("order_purchase_timestamp").cast("double").alias("weekday"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ("item_lines", "price_total", "freight_total", "sellers", "weight_g")],
        F.coalesce(F.col("seller_state"), F.lit("unknown")).alias("seller_state"),
        F.coalesce(F.col("customer_state"), F.lit("unknown")).alias("customer_state"),
    )
    data = stored(data)
    stages = [
        StringIndexer(inputCols=["seller_state", "customer_state"], outputCols=["ss_ix", "cs_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["ss_ix", "cs_ix"], outputCols=["ss_vec", "cs_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["promised_days", "month", "weekday", "item_lines", "price_total",
                                   "freight_total", "sellers", "weight_g", "ss_vec", "cs_vec"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1),
    ]
    model = Pipeline(stages=stages).fit(data.where(~held_out("order_id")))
    scored = model.transform(data.where(held_out("order_id")))
    return scored.select("order_id", F.col("label").cast("int").alias("delivery_days"),
                         F.col("prediction").alias("predicted_days"))


def forecast_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Next month's revenue per English category from the least-squares trend of its whole history.

    A category's history runs from its first month with sales to the last month of the feeds; months
    without sales count as zero. The last month is scaled up to its full length by the days it
    covers. The line is fitted from per-category sums, with months counted back from the last.
    """
    lines = Warehouse(spark, root).order_lines().where(
        F.col("product_category_name_english").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    day = F.col("order_purchase_timestamp").cast("date")
    daily = stored(lines.groupBy(F.col("product_category_name_english").alias("category_english"), day.alias("day"))
                   .agg(F.coalesce(F.sum("total_item_value"), F.lit(0)).cast("double").alias("revenue")))
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "category_english string, forecast_month date, forecast_revenue double, "
                                         "history_months int")
    back = (F.year("day") - last.year) * 12 + F.month("day") - last.month
    whole = F.when(back == 0, F.day(F.last_day(F.lit(last))) / last.day).otherwise(1.0)
    fit = daily.groupBy("category_english").agg((1 - F.min(back)).cast("double").alias("n"), F.sum(F.col("revenue") * whole).alias("sy"),
                                                F.sum(back * F.col("revenue") * whole).alias("sxy"))
    n = F.col("n")
    sx, sxx = -n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)).otherwise(0.0)
    return fit.select("category_english", F.date_add(F.last_day(F.lit(last)), 1).alias("forecast_month"),
                      F.greatest((F.col("sy") - slope * sx) / n + slope, F.lit(0.0)).alias("forecast_revenue"),
                      n.cast("int").alias("history_months"))
