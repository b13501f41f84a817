"""Daily reports on raw trips: fare summaries, holiday comparisons, rankings and trip-to-trip fare changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from martspark.functions.dates import date_of, day_name
from martspark.functions.numbers import (
    bucketize,
    exact_mean,
    finite_or_null,
    is_finite_above,
    is_finite,
    rounded_ratio,
    round_to_two_decimals,
)
from martspark.operators.dedup import first_and_last_per_key
from martspark.operators.joins import flag_matches, lookup_join, anti_join
from martspark.operators.ordered import GroupOrder, top_n_per_group
from martspark.plans.trips.raw import (
    DROPOFF,
    PICKUP,
    pickup_date,
    read_trips,
    trip_count,
)
from martspark.runtime import literal_table
from martspark.sources.warehouse import publish_view

# Public holidays within the date range of the trip data.
HOLIDAYS = [
    (date(2016, 1, 1), "New Year's Day"),
    (date(2016, 1, 18), "Martin Luther King Jr. Day"),
    (date(2016, 2, 15), "Presidents' Day"),
]
TRIP_CLASS_EDGES = (1, 5)
TRIP_CLASS_LABELS = ("short", "medium", "long")

TRIPS_VIEW = "raw_trips"

# Spark SQL equivalent of ``aggregate_daily_fares``. Means are truncated to three decimals, then rounded to two.
DAILY_FARES_QUERY = f"""
    WITH exact AS (
        SELECT cast({PICKUP} AS DATE) AS pickup_date,
               try_cast(nanvl(fare_amount, NULL) AS DECIMAL(28,2)) AS fare,
               try_cast(nanvl(trip_distance, NULL) AS DECIMAL(28,2)) AS miles
        FROM {TRIPS_VIEW}),
    days AS (
        SELECT pickup_date, count(*) AS trip_count,
               sum(fare) AS fares, nullif(count(fare), 0) AS priced,
               sum(miles) AS miles, nullif(count(miles), 0) AS measured
        FROM exact GROUP BY pickup_date)
    SELECT pickup_date, trip_count,
           try_cast((fares * 1000 - fares * 1000 % priced) / priced / 1000 AS DECIMAL(18,2)) AS avg_fare,
           try_cast(fares AS DECIMAL(28,2)) AS total_fare,
           try_cast((miles * 1000 - miles * 1000 % measured) / measured / 1000 AS DECIMAL(18,2)) AS avg_distance
    FROM days"""


def aggregate_daily_fares(trips: DataFrame) -> DataFrame:
    """Compute the trip count, mean and total fare, and mean distance per day, without filtering any records."""
    rounded_df = trips.select(
        pickup_date(),
        round_to_two_decimals("fare_amount").alias("fare"),
        round_to_two_decimals("trip_distance").alias("miles"),
    )
    return rounded_df.groupBy("pickup_date").agg(
        trip_count(),
        exact_mean("fare", 18, 2).alias("avg_fare"),
        F.sum("fare").try_cast("decimal(28,2)").alias("total_fare"),
        exact_mean("miles", 18, 2).alias("avg_distance"),
    )


def trip_daily_fares_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trips as the ``raw_trips`` view and query it with Spark SQL for the daily fare summary."""
    publish_view(TRIPS_VIEW, read_trips(spark, data_dir))
    return spark.sql(DAILY_FARES_QUERY)


def _get_holiday_calendar(spark: SparkSession, holidays: DataFrame | None) -> DataFrame:
    return (
        literal_table(spark, HOLIDAYS, "holiday_date date, holiday_name string")
        if holidays is None
        else holidays
    )


def _load_daily_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate fare sums and counts by day, so the calendar joins to daily rows instead of individual trips."""
    fares_df = read_trips(spark, data_dir).select(
        pickup_date(), round_to_two_decimals("fare_amount").alias("fare")
    )
    return fares_df.groupBy("pickup_date").agg(
        trip_count(), F.sum("fare").alias("fares"), F.count("fare").alias("priced")
    )


def _fare_rollup_aggregates() -> list[Column]:
    mean_fare = rounded_ratio(F.sum("fares"), F.sum("priced"), 18, 2)
    return [F.sum("trip_count").alias("trip_count"), mean_fare.alias("avg_fare")]


def holiday_fare_comparison(
    spark: SparkSession, data_dir: str, *, holidays: DataFrame | None = None
) -> DataFrame:
    """Compare trip count and mean fare on holidays and other days. ``holidays`` needs a ``holiday_date`` column."""
    daily_df = _load_daily_fare_totals(spark, data_dir)
    calendar_df = _get_holiday_calendar(spark, holidays)
    flagged_df = flag_matches(
        daily_df, "pickup_date", calendar_df, "holiday_date", "is_holiday"
    )
    return flagged_df.groupBy("is_holiday").agg(*_fare_rollup_aggregates())


def holiday_trip_summary(
    spark: SparkSession, data_dir: str, *, holidays: DataFrame | None = None
) -> DataFrame:
    """Return the trip count and mean fare for each holiday with trips.

    ``holidays`` needs ``holiday_date`` and ``holiday_name`` columns.
    """
    daily_df = _load_daily_fare_totals(spark, data_dir).withColumnRenamed(
        "pickup_date", "holiday_date"
    )
    calendar_df = (
        _get_holiday_calendar(spark, holidays)
        .select("holiday_date", "holiday_name")
        .distinct()
    )
    return (
        lookup_join(calendar_df, daily_df, ["holiday_date"], "inner")
        .groupBy(calendar_df.columns)
        .agg(*_fare_rollup_aggregates())
    )


def _read_trips_with_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_trips(spark, data_dir).filter(col(PICKUP).isNotNull())
    return trips.withColumns({"pickup_ts": col(PICKUP), "pickup_date": date_of(PICKUP)})


def ordinary_weekday_trip_classes(
    spark: SparkSession, data_dir: str, *, holidays: DataFrame | None = None
) -> DataFrame:
    """Count short, medium and long trips by day of the week, excluding holidays."""
    trip_class = bucketize("trip_distance", TRIP_CLASS_EDGES, TRIP_CLASS_LABELS).alias(
        "trip_class"
    )
    daily_df = (
        _read_trips_with_pickup_time(spark, data_dir)
        .groupBy("pickup_date", trip_class)
        .agg(trip_count())
    )
    non_holiday_df = anti_join(
        daily_df, "pickup_date", _get_holiday_calendar(spark, holidays), "holiday_date"
    )
    by_weekday = non_holiday_df.groupBy(
        day_name("pickup_date").alias("day_name"), "trip_class"
    )
    return by_weekday.agg(F.sum("trip_count").alias("trip_count"))


def dearest_trips_per_day(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the top ``count`` trips by fare for each day, breaking ties by the lowest ``trip_id``."""
    valid_fares_df = _read_trips_with_pickup_time(spark, data_dir).filter(
        is_finite("fare_amount")
    )
    top_trips_df = top_n_per_group(
        valid_fares_df,
        ["pickup_date"],
        [-col("fare_amount"), "trip_id"],
        count,
        "fare_rank",
    )
    return top_trips_df.select(
        "pickup_date", "fare_rank", "trip_id", "pickup_ts", "fare_amount"
    )


def fare_change_from_previous_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's fare with that of the previous pickup on the same day. Large days are split to limit skew."""
    trips = _read_trips_with_pickup_time(spark, data_dir).select(
        "trip_id",
        "pickup_date",
        "pickup_ts",
        finite_or_null("fare_amount").alias("fare_amount"),
    )
    pickup_order = GroupOrder.measured(trips, ["pickup_date"], ["pickup_ts", "trip_id"])
    lagged_df = pickup_order.previous(trips, "fare_amount", "prev_fare").drop(
        "pickup_ts"
    )
    return lagged_df.withColumn("fare_delta", col("fare_amount") - col("prev_fare"))


def first_and_last_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, pickup time and fare of each day's first and last trip."""
    trips = _read_trips_with_pickup_time(spark, data_dir).withColumnRenamed(
        "fare_amount", "fare"
    )
    return first_and_last_per_key(
        trips,
        ["pickup_date"],
        ["pickup_ts", "trip_id"],
        ["trip_id", "pickup_ts", "fare"],
    )


def long_trip_fare_per_mile(
    spark: SparkSession, data_dir: str, *, longer_than: float = 5.0
) -> DataFrame:
    """Return the trips of more than ``longer_than`` miles with their fare per mile."""
    fare = finite_or_null("fare_amount")
    return (
        read_trips(spark, data_dir)
        .filter(is_finite_above("trip_distance", longer_than))
        .select(
            "trip_id",
            col(PICKUP).alias("pickup_ts"),
            col(DROPOFF).alias("dropoff_ts"),
            "trip_distance",
            fare.alias("fare_amount"),
            try_divide(fare, "trip_distance").alias("fare_per_mile"),
        )
    )
