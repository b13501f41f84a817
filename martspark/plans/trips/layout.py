"""Storage layout for trips: export formats, monthly partitioning and compaction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from martspark.operators.sets import union_sources
from martspark.plans.trips.raw import MEASURE_COLUMNS, PICKUP, read_trips
from martspark.plans.upkeep.tables import table_compaction
from martspark.runtime import run_concurrently
from martspark.sources.files import PARQUET, csv_format
from martspark.sources.tables import rebalance_by
from martspark.sources.warehouse import Warehouse

MONTH_COLUMNS = ["pickup_year", "pickup_month"]


def with_pickup_month(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"pickup_year": year(PICKUP), "pickup_month": F.month(PICKUP)}
    )


def trip_format_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    single_line: bool = False,
) -> DataFrame:
    """Export trips to CSV and Parquet, then read both exports back and return their union.

    Set ``single_line`` if no value contains a line break, so that a CSV file can be split across tasks.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    trips = with_pickup_month(read_trips(spark, data_dir))
    file_formats = csv_format(line_breaks=not single_line), PARQUET
    exports = {
        fmt.name: warehouse.table(f"exports/trips_{fmt.name}", file_format=fmt)
        for fmt in file_formats
    }
    run_concurrently(
        spark, *(partial(export.replace, trips) for export in exports.values())
    )
    combined_df = union_sources(
        {name: export.read() for name, export in exports.items()}, "file_format"
    )
    return combined_df.drop("pickup_zip", "dropoff_zip")


def trip_partitioned_layout(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    month: int = 1,
) -> DataFrame:
    """Write all trips partitioned by year and month, then query one month using partition pruning."""
    partitioned_table = Warehouse(spark, warehouse_dir).table(
        "bronze/trips_by_month", partition_by=MONTH_COLUMNS
    )
    partitioned_table.replace(
        rebalance_by(with_pickup_month(read_trips(spark, data_dir)), *MONTH_COLUMNS)
    )
    return (
        partitioned_table.read()
        .filter(col("pickup_month") == month)
        .select("trip_id", *MONTH_COLUMNS, PICKUP, *MEASURE_COLUMNS)
    )


def compact_trips(warehouse: Warehouse, table: str) -> DataFrame:
    """Compact a raw trips table, clustered by pickup time. Adding the trip ID lets a skewed timestamp span several files."""
    return table_compaction(
        warehouse.spark, warehouse.root, table=table, cluster_by=[PICKUP, "trip_id"]
    )
