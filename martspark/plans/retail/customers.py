"""The customer dimension as SCD Type 0 (insert-only), Type 2 (full history) and Type 3 (previous city)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martspark.functions.columns import all_not_null
from martspark.operators.dedup import last_per_key
from martspark.operators.history import (
    OutdatedCallback,
    apply_daily_scd2_changes,
    apply_scd3_changes,
    build_daily_scd2,
    logged_history_load,
    point_in_time_join,
)
from martspark.operators.loading import filter_period
from martspark.plans.retail.export import (
    CUSTOMER,
    CALENDAR_START_DATE,
    line_count,
    extract_dimension_members,
    read_export,
    revenue,
    filter_sales_lines,
    rollup_aggregates,
    zero_filled_totals,
    with_split_name,
)
from martspark.runtime import materialize
from martspark.sources.tables import Table, Version
from martspark.sources.warehouse import Warehouse


def get_daily_customer_cities(lines: DataFrame) -> DataFrame:
    """Return each customer's city and segment per order date, taken from that day's last line with a city."""
    valid_lines = lines.filter(
        all_not_null(["customer_id", "order_date", "customer_city"])
    )
    return last_per_key(
        valid_lines, ["customer_id", "order_date"], ["line_no"]
    ).selectExpr(
        "customer_id",
        "order_date AS observed_on",
        "customer_city AS city",
        "customer_segment AS segment",
    )


def insert_new_customers(dimension: Table, lines: DataFrame, load_no: int) -> None:
    """Append customers not yet in the dimension. Existing members keep their surrogate keys and attributes."""
    members = with_split_name(extract_dimension_members(CUSTOMER, lines)).selectExpr(
        "customer_id",
        f"{load_no:d} AS load_no",
        "first_name",
        "last_name",
        "customer_segment AS segment",
        "customer_city AS city",
    )
    dimension.append(CUSTOMER.new_members(dimension.read_if_exists(), members))


def update_city_history(
    history: Table, lines: DataFrame, on_outdated: OutdatedCallback = None
) -> Version:
    """Expire a customer's version the day before a city change and insert one with a new surrogate key."""
    existing = history.read_if_exists()
    observations = get_daily_customer_cities(lines)
    return history.replace(
        apply_daily_scd2_changes(
            existing,
            observations,
            "customer_id",
            ["city"],
            CUSTOMER.key,
            CALENDAR_START_DATE,
            on_outdated,
        )
    )


def update_previous_city(
    dimension: Table, lines: DataFrame, on_outdated: OutdatedCallback = None
) -> Version:
    """Update each customer's current and previous city (SCD Type 3)."""
    existing = dimension.read_if_exists()
    return dimension.replace(
        apply_scd3_changes(
            existing,
            get_daily_customer_cities(lines),
            "customer_id",
            "city",
            on_outdated,
        )
    )


def _lines(
    spark: SparkSession, data_dir: str, since: date | None, before: date | None
) -> DataFrame:
    return filter_period(read_export(spark, data_dir), "order_date", since, before)


def customer_dimension_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Insert new customers from the export, optionally filtered to a period, preserving existing surrogate keys."""
    dimension = Warehouse(spark, warehouse_dir).table("customers/dim_customer")
    insert_new_customers(
        dimension,
        _lines(spark, data_dir, since, before),
        load_no=dimension.version_count() + 1,
    )
    return dimension.read().select(
        "customer_id",
        CUSTOMER.key,
        "load_no",
        "first_name",
        "last_name",
        "segment",
        "city",
    )


def customer_history_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Apply city changes from the export, optionally filtered to a period, to the SCD Type 2 customer dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.table("customers/dim_customer_history")
    with logged_history_load(warehouse.log, "load_customer_history") as (
        log_entry,
        on_outdated,
    ):
        log_entry.rows_loaded = update_city_history(
            history, _lines(spark, data_dir, since, before), on_outdated
        ).rows_written
    return history.read().select(
        "customer_id",
        "valid_from",
        "valid_to",
        CUSTOMER.key,
        "city",
        "segment",
        "is_current",
    )


def customer_previous_city(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Apply city changes from the export, optionally filtered to a period, to the SCD Type 3 customer dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    dimension = warehouse.table("customers/dim_customer_city")
    with logged_history_load(warehouse.log, "load_customer_cities") as (
        log_entry,
        on_outdated,
    ):
        log_entry.rows_loaded = update_previous_city(
            dimension, _lines(spark, data_dir, since, before), on_outdated
        ).rows_written
    return dimension.read().drop("observed_on")


def sales_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer version valid on the order date, so past sales keep their historical city."""
    export = read_export(spark, data_dir)
    history = build_daily_scd2(
        get_daily_customer_cities(export), "customer_id", ["city"], CALENDAR_START_DATE
    )
    version_key = ["customer_id", "valid_from"]
    versions = materialize(
        history.select(*version_key, "valid_to", "city", "is_current"), "versions"
    ).rows
    daily_sales = (
        filter_sales_lines(export)
        .groupBy("customer_id", "order_date")
        .agg(line_count(), revenue())
    )
    attributed_sales = point_in_time_join(
        daily_sales, versions, "customer_id", "order_date", ["valid_from"]
    )
    totals = attributed_sales.groupBy(*version_key).agg(*rollup_aggregates())
    return versions.join(totals, version_key, "left").select(
        *versions.columns, *zero_filled_totals()
    )
