"""End-to-end load jobs and reports for the web shop."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from martspark.functions.dates import date_key, date_of, timestamp_ntz_literal
from martspark.functions.text import normalize_key
from martspark.operators.changes import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    classify_changes,
    state_as_of,
)
from martspark.operators.dimensions import (
    Dimension,
    OnMissing,
    resolve_surrogate_keys,
    with_unknown_member,
)
from martspark.operators.loading import filter_period
from martspark.operators.ordered import GroupOrder
from martspark.operators.quality import add_failed_checks
from martspark.operators.sets import union_sources
from martspark.plans.shop import orders
from martspark.plans.shop.loader import LOAD_ORDERS, ShopLoader, SourceCalendar
from martspark.runtime import run_concurrently
from martspark.sources.inputs import read_input
from martspark.sources.warehouse import Warehouse

LAST_PUBLISH_DATE = date(2026, 4, 1)

STORE = Dimension("shop_store", "store_key", ("store_id",))
PRODUCT = Dimension("shop_product", "product_key", ("product_id",))


def read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "order_feed")


def read_master_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the product and store master files."""
    return read_input(spark, data_dir, "shop_products"), read_input(
        spark, data_dir, "shop_stores"
    )


def _fetched_before(day: date) -> Column:
    return col("fetched_at") < timestamp_ntz_literal(day)


def daily_product_sales_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    day: date | None = None,
    calendar: SourceCalendar = SourceCalendar(),
    keep_masters: bool = False,
) -> DataFrame:
    """Stage the order feed, enrich it with master data and publish sales per day, store and product.

    If ``day`` is given, only that day is staged and built. Otherwise, days affected by master data changes
    are re-enriched. ``keep_masters`` skips refreshing master tables that are already loaded.
    """
    loader = ShopLoader(Warehouse(spark, warehouse_dir), calendar)
    feed_df = read_order_feed(spark, data_dir)
    if day is None:
        loader.load(
            feed_df, *read_master_data(spark, data_dir), keep_masters=keep_masters
        )
    else:
        loader.refresh_masters(
            *read_master_data(spark, data_dir), force=not keep_masters
        )
        loader.run_day(feed_df, day)
    return loader.sales.read()


def shop_dimensions_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Upsert the product and store tables from their master files and return the members of both."""
    loader = ShopLoader(Warehouse(spark, warehouse_dir))
    loader.refresh_masters(*read_master_data(spark, data_dir), force=force)
    members = {
        dim_name: table.read().withColumnsRenamed(
            {f"{dim_name}_id": "member_id", f"{dim_name}_name": "member_name"}
        )
        for dim_name, table in {
            "product": loader.products,
            "store": loader.stores,
        }.items()
    }
    return union_sources(members, "dimension").drop("line_no", "loaded_at")


def orders_staging_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Upsert deliveries into staging, keeping one current row per order. Optionally filter by ``fetched_at``."""
    loader = ShopLoader(Warehouse(spark, warehouse_dir))
    loader.stage_orders(
        filter_period(read_order_feed(spark, data_dir), "fetched_at", since, before)
    )
    return loader.orders.read().drop("delivery_id")


def daily_sales_scheduled_catch_up(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    calendar: SourceCalendar = SourceCalendar(),
) -> DataFrame:
    """Backfill closed days that the run log shows were never built, or refresh the open day if there are none.

    A new warehouse seeds its run log from the ``run_log`` input. Returns the totals for each day built.
    """
    loader = ShopLoader(Warehouse(spark, warehouse_dir), calendar)
    run_concurrently(
        spark,
        partial(loader.log.continue_from, read_input(spark, data_dir, "run_log")),
        partial(loader.refresh_masters, *read_master_data(spark, data_dir)),
    )
    built_days = loader.run_scheduled(read_order_feed(spark, data_dir))
    reason = when(col("sales_date") < calendar.business_date, "missing").otherwise(
        "open_day"
    )
    return loader.day_totals(built_days).select(
        "sales_date",
        reason.alias("reason"),
        "order_count",
        "sales_rows",
        "gross_sales_eur",
    )


def daily_sales_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date,
    last_day: date,
    calendar: SourceCalendar = SourceCalendar(),
) -> DataFrame:
    """Rebuild the sales table from the feed for a date range, leaving other days unchanged."""
    loader = ShopLoader(Warehouse(spark, warehouse_dir), calendar)
    calendar.require_range(first_day, last_day)
    loader.refresh_masters(*read_master_data(spark, data_dir))
    loader.backfill(read_order_feed(spark, data_dir), first_day, last_day)
    return loader.sales.read()


def orders_audited_daily_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    calendar: SourceCalendar = SourceCalendar(),
) -> DataFrame:
    """Stage each day's orders atomically and return this run's log entries for every day."""
    loader = ShopLoader(Warehouse(spark, warehouse_dir), calendar)
    loader.stage_whole_days(read_order_feed(spark, data_dir))
    log_df = loader.log.read().filter(
        (col("run_id") == loader.log.run_id) & (col("step_name") == LOAD_ORDERS)
    )
    return log_df.select(
        "logical_date", "status", "rows_received", "rows_loaded", "message"
    )


def daily_sales_quality_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    keep_masters: bool = False,
) -> DataFrame:
    """Publish only the days whose orders all have a known store and product, and return each day's check results.

    Master data is refreshed first, unless ``keep_masters`` is set to validate against the existing tables.
    """
    loader = ShopLoader(Warehouse(spark, warehouse_dir))
    run_concurrently(
        spark,
        partial(loader.stage_orders, read_order_feed(spark, data_dir)),
        partial(
            loader.refresh_masters,
            *read_master_data(spark, data_dir),
            force=not keep_masters,
        ),
    )
    check_results_df = loader.build_checked_days().selectExpr(
        "order_date AS sales_date",
        "row_count AS order_count",
        "store_id AS unknown_store_orders",
        "product_id AS unknown_product_orders",
        "passes AS published",
    )
    totals_df = (
        loader.sales.read()
        .groupBy("sales_date")
        .agg(F.sum("gross_sales_eur").alias("gross"))
    )
    published_gross = when(col("published"), col("gross").cast(orders.MONEY_TOTAL_TYPE))
    return (
        check_results_df.join(totals_df, "sales_date", "left")
        .withColumn("published_gross_eur", published_gross)
        .drop("gross")
    )


def stored_row_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return row counts for products and stores, and daily row counts for orders and sales. Nothing is written."""
    loader = ShopLoader(Warehouse(spark, warehouse_dir))
    row_count = count("*").alias("row_count")
    null_date = lit(None).cast("date").alias("business_date")
    master_tables = {"products": loader.products, "stores": loader.stores}
    counts = {
        name: table.read().select(null_date, row_count)
        for name, table in master_tables.items()
    }
    for name, table in {"orders": loader.orders, "daily_sales": loader.sales}.items():
        counts[name] = (
            table.read()
            .groupBy(col(table.day_column).alias("business_date"))
            .agg(row_count)
        )
    return union_sources(counts, "table_name")


def warehouse_row_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the shop's warehouse and return its table row counts as a post-load check."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily_product_sales_load(spark, data_dir, warehouse.root)
    return stored_row_counts(spark, warehouse.root)


def daily_sales_stale_days(
    spark: SparkSession, data_dir: str, *, published_before: date = LAST_PUBLISH_DATE
) -> DataFrame:
    """Return the published days that need a backfill because of late-arriving deliveries, with their deltas."""
    changes_df = orders.compute_sales_changes(
        read_order_feed(spark, data_dir), _fetched_before(published_before)
    )
    return changes_df.filter(col("sales_date") < published_before)


def fact_with_unknown_members(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    on_missing: OnMissing = "unknown",
) -> DataFrame:
    """Return current orders with surrogate keys. Unmatched stores and products default to the unknown member."""
    warehouse = Warehouse(spark, warehouse_dir)

    def load_dimension(dimension: Dimension, master_df: DataFrame) -> DataFrame:
        (id_column,) = dimension.natural_key
        members_df = dimension.build(
            master_df.withColumn(id_column, normalize_key(id_column))
        )
        return warehouse.refresh(
            f"analytics/dim_{dimension.name}",
            with_unknown_member(members_df, dimension.key),
        )

    master_dfs = dict(zip((PRODUCT, STORE), read_master_data(spark, data_dir)))
    dim_dfs = run_concurrently(
        spark, *(partial(load_dimension, *item) for item in master_dfs.items())
    )
    normalized_ids = {
        id_column: normalize_key(id_column) for id_column in ("store_id", "product_id")
    }
    current_orders_df = orders.get_current_orders(
        read_order_feed(spark, data_dir)
    ).withColumns(normalized_ids)
    return resolve_surrogate_keys(
        current_orders_df, dict(zip(master_dfs, dim_dfs)), on_missing
    ).select(
        "order_id",
        date_key("order_date").alias("date_key"),
        "store_key",
        "product_key",
        "quantity",
        orders.order_amount().alias("amount_eur"),
    )


def orders_restore_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = datetime(2026, 3, 15, 12),
) -> DataFrame:
    """Write a point-in-time snapshot of the orders by replaying the deliveries fetched up to ``as_of``."""
    deliveries_df = read_order_feed(spark, data_dir).filter(orders.is_complete())
    snapshot_df = state_as_of(
        deliveries_df,
        ["order_id"],
        "delivery_id",
        col("fetched_at") <= timestamp_ntz_literal(as_of),
    )
    restored_df = snapshot_df.select("order_id", "delivery_id", *orders.ORDER_FIELDS)
    return Warehouse(spark, warehouse_dir).refresh(
        "staging/orders_restored", restored_df
    )


def order_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated and unchanged orders per load date, with a running total of inserted orders."""
    deliveries_df = read_order_feed(spark, data_dir).filter(orders.is_complete())
    changes_df = classify_changes(
        deliveries_df, ["order_id"], "delivery_id", orders.ORDER_FIELDS
    )
    daily_counts_df = changes_df.groupBy(date_of("fetched_at").alias("load_date")).agg(
        *(
            count_if(col("change") == change_type).alias(f"rows_{change_type}")
            for change_type in (INSERTED, UPDATED, UNCHANGED)
        )
    )
    return GroupOrder([], ["load_date"]).running_total(
        daily_counts_df, "rows_inserted", "live_orders"
    )


def order_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store or product id on a current order that is missing from the master data."""
    checks = orders.build_master_data_checks(*read_master_data(spark, data_dir))
    checked_df = add_failed_checks(
        orders.get_current_orders(read_order_feed(spark, data_dir)), checks, "failed"
    )
    orphans_df = checked_df.withColumn("key_column", explode("failed"))
    key_value = when(col("key_column") == "store_id", col("store_id")).otherwise(
        col("product_id")
    )
    return orphans_df.select(
        "order_id", "key_column", key_value.alias("key_value"), "order_date"
    )
