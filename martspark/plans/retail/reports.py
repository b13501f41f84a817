"""Sales reports. Facts are generally aggregated first, then joined to dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_date

from martspark.functions.dates import day_name, day_part, iso_weekday, weekday_name
from martspark.functions.numbers import coalesce_zero, rounded_ratio
from martspark.operators.aggregates import (
    DistinctCount,
    Formula,
    Metric,
    Total,
    approx_distinct_cube,
    rollup_metrics,
    add_share_of_total,
)
from martspark.operators.ordered import GroupOrder
from martspark.plans.retail.export import (
    CUSTOMER,
    PRODUCT,
    REVENUE_TYPE,
    STORE,
    denormalize_sales,
    line_count,
    read_export,
    revenue,
    filter_sales_lines,
    sales_month,
    rollup_aggregates,
    join_dimension_attributes,
)
from martspark.plans.retail.stars import filter_campaign_lines
from martspark.runtime import materialize

DRILL_DOWN_LEVELS = ("region", "store_name", "sales_month")


def _total_quantity(column: str = "quantity") -> Column:
    return F.sum(column).alias("total_quantity")


def _revenue_per(count: str) -> Column:
    return rounded_ratio("revenue", count, 20, 2)


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, quantity and revenue per day and store."""
    export = read_export(spark, data_dir)
    totals = (
        filter_sales_lines(export)
        .groupBy("order_date", "store_name")
        .agg(line_count(), _total_quantity(), revenue())
    )
    return join_dimension_attributes(totals, export, STORE, "store_city").select(
        col("order_date").alias("sales_date"),
        "store_name",
        day_name("order_date").alias("day_name"),
        col("store_city").alias("city"),
        "line_count",
        "total_quantity",
        "revenue",
    )


def _aggregate_product_sales(export: DataFrame, *attributes: str) -> DataFrame:
    totals = (
        filter_sales_lines(export)
        .groupBy("product_name")
        .agg(line_count(), _total_quantity(), revenue())
    )
    enriched_totals = join_dimension_attributes(totals, export, PRODUCT, *attributes)
    return enriched_totals.withColumnsRenamed(
        {"product_category": "category", "product_brand": "brand"}
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals and average line amount per product category."""
    products = _aggregate_product_sales(
        read_export(spark, data_dir), "product_category"
    )
    line_count_sum, revenue_sum = rollup_aggregates()
    totals = products.groupBy("category").agg(
        line_count_sum, _total_quantity("total_quantity"), revenue_sum
    )
    return totals.withColumn("avg_line_amount", _revenue_per("line_count"))


def category_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct products sold, line count and revenue per category and brand."""
    products = _aggregate_product_sales(
        read_export(spark, data_dir), "product_category", "product_brand"
    )
    return products.groupBy("category", "brand").agg(
        F.count("*").alias("product_count"), *rollup_aggregates()
    )


def best_selling_products(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue, breaking ties by product name."""
    products = _aggregate_product_sales(
        read_export(spark, data_dir), "product_category", "product_brand"
    )
    report = products.selectExpr(
        "product_name",
        "category",
        "brand",
        "total_quantity AS quantity_sold",
        "revenue",
    )
    return report.orderBy(desc("revenue"), "product_name").limit(count)


def product_rank_in_category(
    spark: SparkSession, data_dir: str, *, dense: bool = False
) -> DataFrame:
    """Rank products by revenue within each category. Ties share a rank."""
    sales = _aggregate_product_sales(read_export(spark, data_dir), "product_category")
    products, product_count = materialize(
        sales.select("product_name", "category", "revenue"), "product_sales"
    )
    by_revenue = GroupOrder.measured(
        products, ["category"], [-col("revenue")], product_count
    )
    ranked = by_revenue.rank(products, "rank", dense=dense)
    return ranked.select(
        *products.columns, col("rank").cast("int").alias("category_rank")
    )


def payment_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per payment type and its percentage of total revenue."""
    totals = (
        filter_sales_lines(read_export(spark, data_dir))
        .groupBy("payment_type")
        .agg(line_count(), revenue())
    )
    return add_share_of_total(totals, "revenue", "share_pct")


def customer_segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue, average line amount and revenue per customer for each segment."""
    export = read_export(spark, data_dir)
    customer_totals = (
        filter_sales_lines(export).groupBy("customer_id").agg(line_count(), revenue())
    )
    segment_totals = (
        join_dimension_attributes(customer_totals, export, CUSTOMER, "customer_segment")
        .groupBy(col("customer_segment").alias("segment"))
        .agg(F.count("*").alias("customer_count"), *rollup_aggregates())
    )
    averages = {
        "avg_line_amount": _revenue_per("line_count"),
        "revenue_per_customer": _revenue_per("customer_count"),
    }
    return segment_totals.withColumns(averages)


def _aggregate_daily_region_revenue(export: DataFrame) -> DataFrame:
    """Aggregate revenue by region and day, so each region has at most one row per calendar day."""
    daily_store_revenue = (
        filter_sales_lines(export).groupBy("store_name", "order_date").agg(revenue())
    )
    return (
        join_dimension_attributes(daily_store_revenue, export, STORE, "store_region")
        .groupBy(
            col("store_region").alias("region"), col("order_date").alias("sales_date")
        )
        .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("day_revenue"))
    )


def region_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily revenue and its running total."""
    daily_revenue = _aggregate_daily_region_revenue(read_export(spark, data_dir))
    return GroupOrder(["region"], ["sales_date"]).running_total(
        daily_revenue, "day_revenue", "running_revenue"
    )


def region_revenue_trend(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Return each region's daily revenue with its moving average over ``days`` and its value lagged by ``days``.

    Both windows use calendar days rather than row offsets, so a day without sales counts as 0.
    """
    region_window = Window.partitionBy("region").orderBy(unix_date("sales_date"))
    rolling_revenue = F.sum("day_revenue").over(
        region_window.rangeBetween(1 - days, Window.currentRow)
    )
    lagged_revenue = F.sum("day_revenue").over(region_window.rangeBetween(-days, -days))
    trend_columns = {
        "moving_avg_revenue": rounded_ratio(rolling_revenue, lit(days), 20, 2),
        "earlier_revenue": coalesce_zero(lagged_revenue, REVENUE_TYPE),
    }
    return _aggregate_daily_region_revenue(read_export(spark, data_dir)).withColumns(
        trend_columns
    )


def store_day_part_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per store and day part, excluding lines with a null or out-of-range hour."""
    valid_lines = filter_sales_lines(read_export(spark, data_dir)).filter(
        col("order_hour").between(0, 23)
    )
    return valid_lines.groupBy(
        "store_name", day_part("order_hour").alias("day_part")
    ).agg(line_count(), revenue())


def campaign_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per campaign type and weekday."""
    lines = filter_campaign_lines(read_export(spark, data_dir))
    totals = lines.groupBy(
        "campaign_type", iso_weekday("order_date").alias("iso_weekday")
    ).agg(line_count(), revenue())
    return totals.select(
        "campaign_type",
        "iso_weekday",
        weekday_name("iso_weekday").alias("day_name"),
        "line_count",
        "revenue",
    )


def build_sales_metrics() -> list[Metric]:
    """Return the standard sales KPI definitions."""
    return [
        Total("revenue", "total_amount", REVENUE_TYPE),
        Total(
            "returned_amount", "total_amount", REVENUE_TYPE, where=col("quantity") < 0
        ),
        DistinctCount("order_count", "order_id"),
        DistinctCount("customer_count", "customer_id"),
        Formula("avg_order_value", _revenue_per("order_count")),
    ]


def sales_kpi_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[Metric] | None = None,
    levels: Sequence[str] = DRILL_DOWN_LEVELS,
) -> DataFrame:
    """Compute the metrics as a grand total and at each drill-down level (by default region, store and month)."""
    lines = denormalize_sales(
        read_export(spark, data_dir), STORE.narrowed_to("store_region")
    )
    enriched_lines = lines.select(
        "*", col("store_region").alias("region"), sales_month()
    )
    return rollup_metrics(enriched_lines, metrics or build_sales_metrics(), levels)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts per store and month, with cube subtotals and a grand total."""
    lines = filter_sales_lines(read_export(spark, data_dir)).select(
        "store_name", sales_month(), "customer_id"
    )
    return approx_distinct_cube(
        lines,
        ["store_name", "sales_month"],
        "customer_id",
        "line_count",
        "approx_customers",
    )
