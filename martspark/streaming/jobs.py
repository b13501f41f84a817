"""Command-line entry point for the order streaming jobs."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from martspark.plans.shop.jobs import read_master_data
from martspark.sources.files import FORMATS_BY_SUFFIX
from martspark.sources.inputs import resolve_input_format
from martspark.sources.warehouse import Warehouse
from martspark.streaming import orders
from martspark.streaming.closed_days import publish_closed_days
from martspark.streaming.runner import StreamRunner

Task = Literal["land", "enrich", "deduplicate", "sales", "closed_days", "hourly_counts"]


def order_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    task: Task,
    inbox: str,
    file_format: Literal["parquet", "csv", "jsonl"] = "parquet",
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a streaming task over the delivery files arriving in ``inbox`` and return its output table.

    Without an ``interval``, the query processes the available files and stops. When restarted on the same
    warehouse, it resumes from its checkpoint. Master data is read from ``data_dir``.
    """
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    input_format = resolve_input_format(spark, FORMATS_BY_SUFFIX[file_format])
    deliveries_df = orders.read_deliveries(spark, inbox, input_format, files_per_batch)
    match task:
        case "land":
            return orders.land_deliveries(runner, deliveries_df)
        case "enrich":
            return orders.enrich_deliveries(
                runner, deliveries_df, *read_master_data(spark, data_dir)
            )
        case "deduplicate":
            return orders.deduplicate_deliveries(runner, deliveries_df)
        case "sales":
            return orders.update_sales_incrementally(
                runner, deliveries_df, *read_master_data(spark, data_dir)
            )
        case "closed_days":
            return publish_closed_days(runner, deliveries_df)
        case "hourly_counts":
            return orders.count_hourly_deliveries(runner, deliveries_df)
    raise ValueError(f"Unknown stream task: {task!r}.")
