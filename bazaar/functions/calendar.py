"""Calendar dimension helpers: a day spine and the parts of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.keys import date_key


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, column: str = "date_day") -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``."""
    days = (end - start).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(column)
    )


def calendar_columns(day: Column | str) -> list[Column]:
    """Calendar attributes of a date: Sunday is weekday 0, weeks are ISO weeks."""
    d = F.col(day) if isinstance(day, str) else day
    return [
        date_key(d).alias("date_key"),
        d.cast("date").alias("full_date"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        (F.dayofweek(d) - 1).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.year(d).cast("int").alias("year_number"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    ]
