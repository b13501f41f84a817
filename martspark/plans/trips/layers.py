"""Trip medallion layers: bronze (raw), silver (validated and typed) and gold (daily aggregates)."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from martspark.functions.columns import all_of, holds, alias_columns
from martspark.functions.dates import date_of, whole_seconds_between
from martspark.functions.numbers import (
    exact_mean,
    finite_or_null,
    parse_integer,
    rounded_ratio,
    round_to_two_decimals,
)
from martspark.plans.trips.raw import (
    DROPOFF,
    PICKUP,
    pickup_date,
    read_trips,
    trip_count,
    build_validity_rules,
)
from martspark.runtime import observe_row_count
from martspark.sources.tables import DailyTable
from martspark.sources.warehouse import Warehouse

BRONZE = "bronze/trips"
SILVER = "silver/trips"
GOLD = "gold/daily_revenue"
AIRPORT_THRESHOLD_MILES = 10

Layer = Literal["source", "bronze", "silver"]


def clean_trips(raw_df: DataFrame, fare_floor: float = 0.0) -> DataFrame:
    """Filter to valid trips, rename and cast columns, and add the duration. Unparseable codes and counts become null."""
    columns = {
        "pickup_ts": PICKUP,
        "dropoff_ts": DROPOFF,
        "passenger_count": parse_integer("passenger_count"),
        "trip_distance": "trip_distance",
        "fare_amount": "fare_amount",
        "total_amount": finite_or_null("total_amount"),
        "payment_type": parse_integer("payment_type"),
        "trip_minutes": whole_seconds_between(PICKUP, DROPOFF) / 60,
    }
    return raw_df.filter(all_of(build_validity_rules(fare_floor).values())).select(
        "trip_id", *alias_columns(columns)
    )


def aggregate_daily_metrics(
    silver_df: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Aggregate trip count, revenue and average amount, duration and distance per day. All sums are exact."""
    total_seconds = F.sum(whole_seconds_between("pickup_ts", "dropoff_ts"))
    rounded_df = silver_df.withColumns(
        {
            column: round_to_two_decimals(column)
            for column in ("total_amount", "trip_distance")
        }
    )
    return rounded_df.groupBy(
        date_of("pickup_ts").alias("pickup_date"), *extra_group_columns
    ).agg(
        trip_count(),
        F.sum("total_amount").try_cast("decimal(28,2)").alias("total_revenue"),
        exact_mean("total_amount", 18, 2).alias("avg_revenue_per_trip"),
        rounded_ratio(total_seconds, count("*") * 60, 18, 1).alias("avg_trip_minutes"),
        exact_mean("trip_distance", 18, 2).alias("avg_trip_distance"),
    )


def refresh_bronze(warehouse: Warehouse, trips: DataFrame) -> DailyTable:
    """Overwrite bronze with the raw trips, partitioned by day so that a correction rewrites only the affected days."""
    bronze_table = warehouse.daily_table(BRONZE, "pickup_date")
    with warehouse.log.step(f"refresh {BRONZE}") as entry:
        entry.rows_loaded = bronze_table.replace(
            trips.select("*", pickup_date())
        ).rows_written
    return bronze_table


def refresh_silver(warehouse: Warehouse, fare_floor: float = 0.0) -> None:
    """Rebuild silver from the bronze table and log the number of dropped rows."""
    with warehouse.log.step(f"refresh {SILVER}", source=BRONZE) as entry:
        bronze_df, get_row_count = observe_row_count(warehouse.table(BRONZE).read())
        entry.rows_loaded = (
            warehouse.table(SILVER)
            .replace(clean_trips(bronze_df, fare_floor))
            .rows_written
        )
        entry.rows_received = get_row_count()
        entry.message = f"Rows lost between bronze and silver: {entry.rows_received - entry.rows_loaded}."


def refresh_gold(warehouse: Warehouse) -> DataFrame:
    """Rebuild gold from the silver table."""
    return warehouse.refresh(
        GOLD, aggregate_daily_metrics(warehouse.table(SILVER).read())
    )


def trip_medallion_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    start_from: Layer = "source",
) -> DataFrame:
    """Load trips through the bronze and silver tables into the gold daily metrics.

    ``start_from`` is the first layer to read, so ``"silver"`` refreshes only gold.
    """
    if start_from not in ("source", "bronze", "silver"):
        raise ValueError(f"Cannot start from {start_from!r}.")
    warehouse = Warehouse(spark, warehouse_dir)
    if start_from == "source":
        refresh_bronze(warehouse, read_trips(spark, data_dir))
    if start_from != "silver":
        refresh_silver(warehouse)
    return refresh_gold(warehouse)


def trip_silver_layer(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    fare_floor: float = 0.0,
) -> DataFrame:
    """Rebuild the silver table directly from the source, excluding fares below ``fare_floor``."""
    return Warehouse(spark, warehouse_dir).refresh(
        SILVER, clean_trips(read_trips(spark, data_dir), fare_floor)
    )


def trip_airport_daily_gold(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag long trips as airport trips in a new silver version, and publish daily metrics grouped by the flag.

    The previous version remains readable without the flag. Silver is built first if it does not exist.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    silver_table = warehouse.table(SILVER)
    if not silver_table.exists():
        trip_silver_layer(spark, data_dir, warehouse.root)
    silver_table.replace(
        silver_table.read().withColumn(
            "is_airport_trip", col("trip_distance") > AIRPORT_THRESHOLD_MILES
        ),
        "add_columns",
    )
    return warehouse.refresh(
        "gold/daily_revenue_by_airport",
        aggregate_daily_metrics(silver_table.read(), "is_airport_trip"),
    )


def trip_layer_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips dropped before silver and the violations of each rule per day, in a single scan."""
    rules = build_validity_rules()
    raw_count = count("*")
    valid_count = count_if(all_of(rules.values()))
    metrics = {
        "bronze_rows": raw_count,
        "silver_rows": valid_count,
        "rows_lost": raw_count - valid_count,
        "lost_share": (raw_count - valid_count) / raw_count,
        **{f"bad_{name}": count_if(~holds(rule)) for name, rule in rules.items()},
    }
    return (
        read_trips(spark, data_dir).groupBy(pickup_date()).agg(*alias_columns(metrics))
    )
