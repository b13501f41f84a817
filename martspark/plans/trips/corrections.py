"""Corrections to a stored trip table. Each commits its own version, so it can be inspected and rolled back.

For a table partitioned by day, only partitions that contain a corrected trip are rewritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit

from martspark.functions.numbers import coalesce_zero, round_to_two_decimals
from martspark.operators.changes import summarize_version_changes
from martspark.operators.loading import MaterializedBatch, rewrite_partitions
from martspark.operators.merging import delete_where, merge_rows, update_where
from martspark.plans.trips.layers import BRONZE
from martspark.sources.inputs import read_input_file
from martspark.sources.tables import Table, Version
from martspark.sources.warehouse import Warehouse

MINIMUM_FARE = 2.5
MAX_PLAUSIBLE_MILES = 50.0


def apply_minimum_fare(trips: Table, min_fare: float = MINIMUM_FARE) -> Version:
    """Set fares below ``min_fare`` to ``min_fare``."""
    is_below_minimum = col("fare_amount") < min_fare
    update_fares = partial(
        update_where,
        condition=is_below_minimum,
        assignments={"fare_amount": lit(min_fare)},
    )
    return rewrite_partitions(
        trips, trips.read().filter(is_below_minimum), update_fares, "update"
    )


def delete_distance_outliers(
    trips: Table, max_miles: float = MAX_PLAUSIBLE_MILES
) -> Version:
    """Delete trips longer than ``max_miles``. Trips with a null or NaN distance are kept."""
    is_outlier = (col("trip_distance") > max_miles) & ~isnan("trip_distance")
    return rewrite_partitions(
        trips,
        trips.read().filter(is_outlier),
        partial(delete_where, condition=is_outlier),
        "delete",
    )


def merge_fare_corrections(trips: Table, corrections: DataFrame) -> Version:
    """Upsert corrected fares by ``trip_id``. Unmatched trips are inserted with only their ID and fare."""
    fare_batch = MaterializedBatch(
        corrections.select("trip_id", "fare_amount"), ["trip_id"]
    )
    merge_fares = partial(merge_rows, source=fare_batch.rows, keys=["trip_id"])
    return rewrite_partitions(
        trips, fare_batch.matches_in(trips.read()), merge_fares, "merge"
    )


def apply_trip_corrections(trips: Table, corrections: DataFrame) -> None:
    """Apply the minimum fare, delete distance outliers and merge fare corrections, in that order."""
    apply_minimum_fare(trips)
    delete_distance_outliers(trips)
    merge_fare_corrections(trips, corrections)


def get_correction_history(trips: Table) -> DataFrame:
    """Return each version's operation, insert, update and delete counts, row count and fare total."""
    changes_df = summarize_version_changes(
        trips, ["trip_id"], {"fare_total": F.sum(round_to_two_decimals("fare_amount"))}
    )
    return changes_df.withColumn(
        "fare_total", coalesce_zero("fare_total", "decimal(28,2)")
    )


def trip_corrections(
    spark: SparkSession, warehouse_dir: str, *, fare_corrections: str
) -> DataFrame:
    """Apply the standard corrections and a fare corrections file to the bronze table, and return its version history."""
    trips = Warehouse(spark, warehouse_dir).as_stored(BRONZE)
    apply_trip_corrections(
        trips, read_input_file(spark, fare_corrections, "fare_corrections")
    )
    return get_correction_history(trips)
