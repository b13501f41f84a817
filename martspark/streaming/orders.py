"""Streaming jobs that land, enrich and deduplicate order deliveries and update sales incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from martspark.functions.dates import date_of
from martspark.operators.loading import collect_distinct_days
from martspark.operators.merging import select_new_rows
from martspark.plans.shop.loader import ShopLoader
from martspark.plans.shop.orders import build_master_lookups, enrich_orders, is_complete
from martspark.runtime import materialize
from martspark.sources.files import PARQUET, FileFormat
from martspark.sources.inputs import SCHEMAS
from martspark.sources.tables import DailyTable
from martspark.streaming.runner import StreamRunner, read_file_stream

ENRICHED_COLUMNS = [
    "delivery_id",
    "order_id",
    "order_date",
    "store_id",
    "store_name",
    "store_city",
    "store_region",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "total_amount_eur",
]


def read_deliveries(
    spark: SparkSession,
    path: str,
    file_format: FileFormat = PARQUET,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the order feed files under ``path`` as a streaming DataFrame."""
    return read_file_stream(
        spark, path, SCHEMAS["order_feed"], file_format, files_per_batch
    )


def land_deliveries(runner: StreamRunner, deliveries_df: DataFrame) -> DataFrame:
    """Append each raw row to the landing table exactly once and return the table."""
    return runner.append_to_files("landing/deliveries", deliveries_df)


def enrich_deliveries(
    runner: StreamRunner,
    deliveries_df: DataFrame,
    products_df: DataFrame,
    stores_df: DataFrame,
) -> DataFrame:
    """Enrich complete deliveries with master data as of stream start, append them to a table and return it."""
    lookups = {
        key: materialize(lookup_df, key).rows
        for key, lookup_df in build_master_lookups(products_df, stores_df).items()
    }
    enriched_df = enrich_orders(deliveries_df.filter(is_complete()), lookups)
    return runner.append_to_files(
        "landing/enriched_deliveries", enriched_df.select(ENRICHED_COLUMNS)
    )


def _append_new_deliveries(table: DailyTable, batch_df: DataFrame) -> list[str]:
    """Append deliveries that are not yet in the table and return the batch's distinct fetch dates.

    A watermark would evict old IDs and drop late rows, so deduplicate against the target table instead.
    A replayed delivery has the same ``fetched_at``, so only the partitions for the batch's fetch dates are read.
    """
    dated_df = batch_df.withColumn("fetched_on", date_of("fetched_at"))
    days = collect_distinct_days(dated_df, "fetched_on")
    existing_df = table.read_days(days) if table.has_rows() else None
    table.append(
        select_new_rows(existing_df, dated_df, ["delivery_id"], ["fetched_at"])
    )
    return days


def deduplicate_deliveries(runner: StreamRunner, deliveries_df: DataFrame) -> DataFrame:
    """Append the first occurrence of each delivery, dropping duplicates no matter how late they arrive."""
    table = runner.warehouse.daily_table("landing/distinct_deliveries", "fetched_on")

    def append_batch(batch_df: DataFrame, _: int) -> None:
        _append_new_deliveries(table, batch_df)

    return runner.maintain(table, deliveries_df, append_batch).drop("fetched_on")


def update_sales_incrementally(
    runner: StreamRunner,
    deliveries_df: DataFrame,
    products_df: DataFrame,
    stores_df: DataFrame,
) -> DataFrame:
    """Upsert each batch into the staged orders and rebuild the affected days, including an order's previous day."""
    loader = ShopLoader(runner.warehouse)
    loader.refresh_masters(products_df, stores_df, force=True)

    def upsert_and_rebuild(batch_df: DataFrame, _: int) -> None:
        loader.stage_orders(batch_df)
        loader.build_changed_days()

    return runner.maintain(loader.sales, deliveries_df, upsert_and_rebuild)


def count_hourly_deliveries(
    runner: StreamRunner, deliveries_df: DataFrame
) -> DataFrame:
    """Maintain counts of distinct deliveries, total and incomplete, by fetch hour and store.

    Each batch recomputes the affected days from the deduplicated deliveries, so a delivery is counted once
    even if it arrives out of order or repeatedly. The latest hour holds partial counts.
    """
    deduplicated_table = runner.warehouse.daily_table(
        "landing/delivery_sightings", "fetched_on"
    )
    hourly_table = runner.warehouse.daily_table(
        "analytics/hourly_deliveries", "fetched_on"
    )
    fetch_hour = expr(
        "timestampadd(HOUR, hour(fetched_at), cast(fetched_on AS timestamp_ntz)) AS fetch_hour"
    )

    def recompute_counts(batch_df: DataFrame, _: int) -> None:
        projected_df = batch_df.select(
            "delivery_id", "fetched_at", "store_id", is_complete().alias("is_complete")
        )
        days = _append_new_deliveries(deduplicated_table, projected_df)
        counts_df = (
            deduplicated_table.read_days(days)
            .groupBy("fetched_on", fetch_hour, "store_id")
            .agg(
                count("*").alias("deliveries"),
                count_if(~col("is_complete")).alias("incomplete"),
            )
        )
        hourly_table.replace_days(counts_df, days)

    return runner.maintain(hourly_table, deliveries_df, recompute_counts).drop(
        "fetched_on"
    )
