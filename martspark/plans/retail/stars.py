"""Jobs that load star and snowflake schemas from the flat retail export."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martspark.functions.columns import all_not_null
from martspark.functions.dates import date_key
from martspark.functions.numbers import rounded_ratio
from martspark.operators.calendars import (
    generate_date_range,
    generate_date_spine,
    build_date_dimension,
    build_time_dimension,
)
from martspark.operators.dimensions import (
    Dimension,
    resolve_surrogate_keys,
    snowflake_dimension,
)
from martspark.operators.joins import lookup_join
from martspark.operators.ordered import GroupOrder
from martspark.operators.quality import DataQualityError
from martspark.plans.retail.export import (
    BRAND,
    CATEGORY,
    CUSTOMER,
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    PAYMENT,
    PRODUCT,
    STORE,
    denormalize_sales,
    line_count,
    extract_dimension_members,
    read_export,
    revenue,
    filter_sales_lines,
    zero_filled_totals,
    with_split_name,
)
from martspark.plans.retail.star import StarSchema
from martspark.runtime import run_concurrently
from martspark.sources.warehouse import Warehouse

BRANDED_PRODUCT = Dimension(
    "product", "product_key", ("product_name", "product_brand"), ("product_category",)
)
CAMPAIGN = Dimension(
    "campaign", "campaign_key", ("campaign_name", "campaign_type", "traffic_source")
)
TIME = Dimension("time", "time_key", ("order_hour",))


def load_sales_star(warehouse: Warehouse, export_df: DataFrame) -> StarSchema:
    """Load and verify the date, store, product, customer and payment dimensions and the line-level facts."""
    star = StarSchema(warehouse, "sales_star")
    members = {
        dimension: extract_dimension_members(dimension, export_df)
        for dimension in (STORE, PRODUCT, CUSTOMER, PAYMENT)
    }
    members[CUSTOMER] = with_split_name(members[CUSTOMER])
    dimensions = star.load_dimensions(
        members,
        generate_date_range(warehouse.spark, CALENDAR_START_DATE, CALENDAR_END_DATE),
    )
    fact_df = resolve_surrogate_keys(filter_sales_lines(export_df), dimensions).select(
        "line_no",
        date_key("order_date").alias("date_key"),
        *(dimension.key for dimension in dimensions),
        "order_hour",
        "quantity",
        "unit_price",
        "total_amount",
    )
    star.load_facts(fact_df)
    star.verify(fact_key="line_no")
    return star


def retail_star_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the export into a star schema with five dimensions and return its fact table."""
    star = load_sales_star(
        Warehouse(spark, warehouse_dir), read_export(spark, data_dir)
    )
    return star.facts.read().drop("order_hour")


def time_dimension_hourly_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add a time dimension to the sales star and return hourly sales with each period's share of revenue.

    The two periods are business and non-business hours. The star schema is loaded first if it does not exist.
    """
    star = StarSchema(Warehouse(spark, warehouse_dir), "sales_star")
    if not star.facts.exists():
        load_sales_star(star.warehouse, read_export(spark, data_dir))
    time_dim_df = star.store("dim_time", build_time_dimension(spark))
    fact_df = star.add_key(
        TIME, time_dim_df.withColumnRenamed("hour_of_day", "order_hour")
    )

    # At most 25 rows: one per hour, plus one for facts with a null time key, which count towards total revenue.
    totals_df = time_dim_df.join(
        fact_df.groupBy(TIME.key).agg(line_count(), revenue()), TIME.key, "full"
    )
    period_revenue = F.sum("revenue").over(Window.partitionBy("is_business_hour"))
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return (
        totals_df.select(*time_dim_df.columns, *zero_filled_totals())
        .withColumn(
            "period_share_pct",
            rounded_ratio(period_revenue * 100, total_revenue, 20, 1),
        )
        .filter("hour_of_day IS NOT NULL")
    )


def filter_campaign_lines(export_df: DataFrame) -> DataFrame:
    """Return the lines usable for campaign analysis: only the hour and store columns may be null."""
    nullable_columns = {"order_hour", *STORE.natural_key, *STORE.attributes}
    return export_df.filter(
        all_not_null(
            column for column in export_df.columns if column not in nullable_columns
        )
    )


def campaign_star_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the marketing star schema and return its fact table.

    Products and campaigns have composite natural keys. Facts get a gapless ``sale_key``, ordered by date,
    order and product.
    """
    star = StarSchema(Warehouse(spark, warehouse_dir), "campaign_star")
    lines_df = filter_campaign_lines(read_export(spark, data_dir))
    members = {
        dimension: extract_dimension_members(dimension, lines_df)
        for dimension in (CUSTOMER, BRANDED_PRODUCT, CAMPAIGN, PAYMENT)
    }
    sale_ordering, dimensions = run_concurrently(
        spark,
        partial(
            GroupOrder.measured,
            lines_df,
            [],
            ["order_date", "order_id", "product_name", "line_no"],
        ),
        partial(
            star.load_dimensions, members, generate_date_spine(lines_df, "order_date")
        ),
    )
    fact_df = resolve_surrogate_keys(
        sale_ordering.number(lines_df, "sale_key"), dimensions
    ).select(
        "line_no",
        "sale_key",
        date_key("order_date").alias("date_key"),
        "order_id",
        *(dimension.key for dimension in dimensions),
        "quantity",
        "total_amount",
    )
    return star.load_facts(fact_df)


def customer_product_star_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a customer and product star schema and return sales by segment and category.

    Line amounts are computed as quantity times unit price.
    """
    star = StarSchema(Warehouse(spark, warehouse_dir), "customer_product_star")
    customer_dim = CUSTOMER.narrowed_to("customer_name", "customer_segment")
    product_dim = replace(PRODUCT.narrowed_to("product_category"), sort_by=())
    required_columns = [
        "order_id",
        "order_date",
        "customer_id",
        "product_name",
        "quantity",
        "unit_price",
    ]
    valid_df = read_export(spark, data_dir).filter(all_not_null(required_columns))
    lines_df = star.store(
        "source_lines",
        valid_df.select(
            "line_no",
            *required_columns,
            *customer_dim.attributes,
            *product_dim.attributes,
        ),
    )

    members = {
        dimension: extract_dimension_members(dimension, lines_df)
        for dimension in (customer_dim, product_dim)
    }
    keyed_df = resolve_surrogate_keys(lines_df, star.load_dimensions(members))
    amount = (col("quantity") * col("unit_price")).alias("amount")
    star.load_facts(
        keyed_df.select(
            "line_no",
            "order_id",
            "order_date",
            customer_dim.key,
            product_dim.key,
            "quantity",
            "unit_price",
            amount,
        )
    )

    grouped = star.read(customer_dim, product_dim).groupBy(
        col("customer_segment").alias("segment"),
        col("product_category").alias("category"),
    )
    return grouped.agg(
        line_count(), F.sum("amount").cast("decimal(28,2)").alias("revenue")
    )


def product_snowflake_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalize category and brand into lookup tables and return the products with their keys and sales.

    The load fails if revenue per category does not reconcile with the flat product dimension.
    """
    star = StarSchema(Warehouse(spark, warehouse_dir), "product_snowflake")
    export_df = read_export(spark, data_dir)
    sales_df = (
        filter_sales_lines(export_df)
        .groupBy("product_name")
        .agg(line_count(), revenue())
    )
    members_df = lookup_join(
        extract_dimension_members(PRODUCT, export_df), sales_df, ["product_name"]
    )
    flat = PRODUCT.with_keys(
        members_df.select("product_name", *PRODUCT.attributes, *zero_filled_totals())
    )

    lookups = star.load_dimensions(
        {dimension: dimension.members(flat) for dimension in (CATEGORY, BRAND)}
    )
    columns = [
        "product_name",
        PRODUCT.key,
        CATEGORY.key,
        BRAND.key,
        "line_count",
        "revenue",
    ]
    products_df = star.store(
        "dim_product", snowflake_dimension(flat, lookups).select(columns)
    )

    _verify_category_revenue(
        flat, lookup_join(products_df, lookups[CATEGORY], [CATEGORY.key])
    )
    return products_df


def _verify_category_revenue(flat: DataFrame, snowflaked: DataFrame) -> None:
    """Raise if revenue per category differs between the flat and snowflaked product dimensions."""
    signed_revenue_df = flat.select("product_category", "revenue").union(
        snowflaked.selectExpr("product_category", "-revenue")
    )
    mismatch = (
        signed_revenue_df.groupBy("product_category")
        .agg(F.sum("revenue").alias("gap"))
        .filter("gap <> 0")
        .first()
    )
    if mismatch is not None:
        raise DataQualityError(
            f"The snowflake changes a category's revenue: {mismatch.asDict()}"
        )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering every day from the first to the last order date in the export."""
    return build_date_dimension(
        generate_date_spine(read_export(spark, data_dir), "order_date")
    )


def star_readable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts denormalized with the region, category and customer name from the dimensions."""
    dimensions = [
        STORE.narrowed_to("store_region"),
        PRODUCT.narrowed_to("product_category"),
        CUSTOMER.narrowed_to("customer_name"),
    ]
    return denormalize_sales(read_export(spark, data_dir), *dimensions).select(
        "line_no",
        "order_date",
        "store_name",
        "store_region",
        "product_name",
        "product_category",
        "customer_name",
        "payment_type",
        "quantity",
        "total_amount",
    )
