"""Data quality jobs for raw trips: profiling, deduplication, imputation and fare anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from martspark.functions.dates import timestamp_ntz_literal
from martspark.functions.numbers import is_finite
from martspark.operators.aggregates import profile_columns
from martspark.operators.cleaning import impute_mean
from martspark.operators.dedup import collapse_duplicates
from martspark.operators.regression import fit_median_regression
from martspark.plans.trips.layers import clean_trips
from martspark.plans.trips.raw import MEASURE_COLUMNS, read_trips, trip_count

FARE_QUANTILES = {"fare_p50": 0.5, "fare_p95": 0.95, "fare_p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile distance, fare and total amount: count, missing count, mean, standard deviation, min and max."""
    return profile_columns(read_trips(spark, data_dir), MEASURE_COLUMNS)


def trip_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips, keeping the lowest trip ID and the record count for each."""
    return collapse_duplicates(read_trips(spark, data_dir), "trip_id")


def passenger_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trip's passenger count, imputing the mean for missing or unparseable values."""
    imputed_df = impute_mean(
        read_trips(spark, data_dir), "passenger_count", "passengers", "was_imputed"
    )
    return imputed_df.select("trip_id", "passengers", "was_imputed")


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare percentiles per pickup ZIP code, using one mergeable, bounded-size sketch per group."""
    quantiles = percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    trips_by_zip = (
        read_trips(spark, data_dir)
        .filter(is_finite("fare_amount"))
        .groupBy("pickup_zip")
    )
    return trips_by_zip.agg(
        trip_count(),
        *(quantiles[i].alias(name) for i, name in enumerate(FARE_QUANTILES)),
    )


def fare_plausibility_model(
    spark: SparkSession,
    data_dir: str,
    *,
    score_from: date = date(2016, 3, 1),
    usual_spreads: float = 10.0,
) -> DataFrame:
    """Fit a median regression of fare on distance and duration, and score valid trips from ``score_from`` onward.

    A large ``fare_gap`` (the residual) indicates a suspicious fare, distance or duration. All earlier valid trips are
    used for training; those more than ``usual_spreads`` interquartile ranges from a median are down-weighted.
    """
    trips = clean_trips(read_trips(spark, data_dir))
    is_training_row = col("pickup_ts") < timestamp_ntz_literal(score_from)
    features = ["trip_distance", "trip_minutes"]
    model = fit_median_regression(
        trips.filter(is_training_row),
        features,
        "fare_amount",
        usual_spreads=usual_spreads,
    )
    prediction = model.predict() if model else lit(None).cast("double")
    scored_df = trips.filter(~is_training_row).select(
        "trip_id", "fare_amount", prediction.alias("expected_fare")
    )
    return scored_df.withColumn("fare_gap", col("fare_amount") - col("expected_fare"))
