"""Raw trip input, shared column expressions and validation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martspark.functions.dates import date_of
from martspark.functions.numbers import is_finite_above
from martspark.sources.inputs import read_input

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
MEASURE_COLUMNS = ["trip_distance", "fare_amount", "total_amount"]


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "taxi_trips")


def pickup_date() -> Column:
    return date_of(PICKUP).alias("pickup_date")


def trip_count() -> Column:
    return count("*").alias("trip_count")


def build_validity_rules(fare_floor: float = 0.0) -> dict[str, Column]:
    """Return the validation predicates for a trip's fare, distance and timestamps. Null and NaN never pass."""
    return {
        "fare": is_finite_above("fare_amount", 0.0)
        & (col("fare_amount") >= fare_floor),
        "distance": is_finite_above("trip_distance", 0.0),
        "times": col(DROPOFF) > col(PICKUP),
    }
