"""Operational reports for the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, max_by

from martspark.functions.columns import alias_columns
from martspark.operators.aggregates import summarize_activity
from martspark.operators.quality import check_freshness
from martspark.operators.sets import count_table_rows
from martspark.sources.inputs import read_input
from martspark.sources.run_log import ERROR, SKIPPED, SUCCESS, utc_now
from martspark.sources.warehouse import Warehouse

# Load timestamp column for each source.
LOAD_TIME_COLUMNS = {
    "order_feed": "fetched_at",
    "api_responses": "fetched_at",
    "user_pulls": "loaded_at",
    "post_feed": "loaded_at",
    "run_log": "finished_at",
}
ROW_COUNT_INPUTS = (
    *LOAD_TIME_COLUMNS,
    "shop_products",
    "shop_stores",
    "retail_export",
    "taxi_trips",
    "account_states",
    "contact_prefs",
    "country_docs",
)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    allowed_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each source's row count, latest load time, and whether it is stale as of ``now`` (UTC)."""
    sources = {
        name: (read_input(spark, data_dir, name), column)
        for name, column in LOAD_TIME_COLUMNS.items()
    }
    return check_freshness(sources, now or utc_now(), allowed_age)


def summarize_step_health(log_df: DataFrame) -> DataFrame:
    """Aggregate a run log by date and step: runs, attempts by status, retries and the latest outcome."""
    count_aggs = {
        "attempt_count": F.count("*"),
        **{
            f"{status}_count": count_if(col("status") == status)
            for status in (SUCCESS, ERROR, SKIPPED)
        },
        "retry_count": count_if(col("attempt_no") > 1),
    }
    latest_aggs = {
        f"last_{column}": max_by(column, "log_id")
        for column in ("status", "rows_loaded", "finished_at")
    }
    grouped = log_df.groupBy("logical_date", "step_name")
    return grouped.agg(
        count_distinct("run_id").alias("run_count"),
        *alias_columns(count_aggs | latest_aggs),
    )


def run_log_step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the health of the order loads by date and step."""
    return summarize_step_health(read_input(spark, data_dir, "run_log"))


def warehouse_step_health(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Summarize job health by date and step from the warehouse's own run log."""
    return summarize_step_health(Warehouse(spark, warehouse_dir).log.read())


def audit_trail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, active days, and first and last timestamps per user and event type."""
    return summarize_activity(
        read_input(spark, data_dir, "events"), ["user_id", "event_type"], "ts"
    )


def latest_run_log_entries(
    spark: SparkSession, data_dir: str, *, count: int = 25
) -> DataFrame:
    """Return the latest ``count`` run log entries for the order loads, newest first."""
    return read_input(spark, data_dir, "run_log").orderBy(desc("log_id")).limit(count)


def input_row_counts(
    spark: SparkSession, data_dir: str, *, inputs: Sequence[str] = ROW_COUNT_INPUTS
) -> DataFrame:
    """Return the row count of each raw input as a basic completeness check."""
    return count_table_rows(
        {name: read_input(spark, data_dir, name) for name in inputs}
    )
