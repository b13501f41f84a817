"""Trip aggregates by pickup ZIP code and distance band."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, desc

from martspark.functions.numbers import bucketize, exact_mean, round_to_two_decimals
from martspark.operators import quality
from martspark.operators.model_tests import ModelTests, report_tests
from martspark.plans.trips.raw import read_trips, trip_count, build_validity_rules
from martspark.runtime import run_concurrently
from martspark.sources.run_log import LogEntry
from martspark.sources.warehouse import Warehouse, sanitize_identifier

BAND_EDGES = (2, 5)
BAND_LABELS = ("0-2 mi", "2-5 mi", "5+ mi")
KILOMETRES_PER_MILE = Decimal("1.60934")
EUROS_PER_DOLLAR = Decimal("0.92")


def _group_by_zone_band(trips: DataFrame) -> GroupedData:
    rules = build_validity_rules()
    valid_df = trips.filter(
        col("pickup_zip").isNotNull() & rules["fare"] & rules["distance"]
    )
    return valid_df.select(
        "pickup_zip",
        bucketize("trip_distance", BAND_EDGES, BAND_LABELS).alias("distance_band"),
        round_to_two_decimals("trip_distance").alias("miles"),
        round_to_two_decimals("fare_amount").alias("dollars"),
    ).groupBy("pickup_zip", "distance_band")


def get_top_zone_bands(summary: DataFrame, count: int = 30) -> DataFrame:
    return summary.orderBy(desc("trip_count"), "pickup_zip", "distance_band").limit(
        count
    )


def trip_zone_band_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    owner: str = "analytics",
) -> DataFrame:
    """Save trip counts and average distance and fare as the catalog table ``zone_summary_<owner>``.

    The table is read back by name. Its row count, quality check results and top rows by trip count go to the run log.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table_name = f"zone_summary_{sanitize_identifier(owner)}"
    summary = _group_by_zone_band(read_trips(spark, data_dir)).agg(
        trip_count(),
        exact_mean("miles", 18, 2).alias("avg_trip_distance"),
        exact_mean("dollars", 18, 2).alias("avg_fare_amount"),
    )
    saved_df = warehouse.save_as_table(table_name, summary)
    checks = [
        quality.positive("trip_count_positive", "trip_count"),
        quality.not_null("means_not_null", "avg_trip_distance", "avg_fare_amount"),
    ]
    row_count, top_rows, _ = run_concurrently(
        spark,
        saved_df.count,
        get_top_zone_bands(saved_df)
        .select("pickup_zip", "distance_band", "trip_count")
        .collect,
        lambda: report_tests(warehouse.log, [ModelTests(saved_df, checks)]),
    )
    message = f"Busiest: {list(map(tuple, top_rows))}"
    warehouse.log.record(
        [LogEntry(f"save {table_name}", rows_loaded=row_count, message=message)]
    )
    return saved_df


def trip_zone_summary_metric_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone summary with averages converted to kilometres and euros. Distance bands remain in miles."""
    return _group_by_zone_band(read_trips(spark, data_dir)).agg(
        trip_count(),
        exact_mean("miles", 18, 2, KILOMETRES_PER_MILE).alias("avg_trip_distance_km"),
        exact_mean("dollars", 18, 2, EUROS_PER_DOLLAR).alias("avg_fare_amount_eur"),
    )
