"""Builders for the date and time dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    dayofmonth,
    dayofyear,
    explode,
    lit,
    month,
    quarter,
    sequence,
    weekofyear,
    year,
)

from martspark.functions import dates
from martspark.functions.columns import ColumnOrName, alias_columns


def generate_date_range(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``full_date`` per day from ``start_date`` to ``end_date`` inclusive; empty if they are reversed."""
    offsets = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets.select(
        date_add(lit(start_date.isoformat()), col("id").cast("int")).alias("full_date")
    )


def generate_date_spine(df: DataFrame, date_column: ColumnOrName) -> DataFrame:
    """Return one ``full_date`` per day from the min to the max of ``date_column``; empty if there are no dates."""
    bounds = df.agg(F.min(date_column).alias("first"), F.max(date_column).alias("last"))
    offset = explode(sequence(lit(0), date_diff("last", "first"))).alias("offset")
    return bounds.select("first", offset).select(
        date_add("first", "offset").alias("full_date")
    )


def build_date_dimension(dates_df: DataFrame) -> DataFrame:
    """Build the date dimension from a DataFrame of ``full_date`` values."""
    full_date = col("full_date")
    is_weekend = dates.iso_weekday(full_date) >= 6
    attributes = {
        "date_key": dates.date_key(full_date),
        "year_no": year(full_date),
        "quarter_no": quarter(full_date),
        "month_no": month(full_date),
        "day_of_month": dayofmonth(full_date),
        "day_of_year": dayofyear(full_date),
        "iso_week": weekofyear(full_date),
        "iso_weekday": dates.iso_weekday(full_date),
        "day_name": dates.day_name(full_date),
        "month_name": dates.month_name(full_date),
        "is_weekend": is_weekend,
        "is_workday": ~is_weekend,
    }
    return dates_df.select(full_date, *alias_columns(attributes))


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time dimension with one row per hour of the day, where ``time_key`` is the hour plus 1."""
    hour = col("id").cast("int")
    attributes = {
        "hour_of_day": hour,
        "time_key": hour + 1,
        "day_part": dates.day_part(hour),
        "is_business_hour": hour.between(*dates.BUSINESS_HOURS),
    }
    return spark.range(24, numPartitions=1).select(alias_columns(attributes))
