"""Dimensions, filters and measures for the flat retail export, which has one row per order line."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from martspark.functions.columns import all_not_null
from martspark.functions.numbers import coalesce_zero
from martspark.functions.text import first_name, last_name
from martspark.operators.dimensions import Dimension
from martspark.operators.joins import lookup_join
from martspark.runtime import run_concurrently, materialize
from martspark.sources.inputs import read_input

CALENDAR_START_DATE = date(2025, 1, 1)
CALENDAR_END_DATE = date(2026, 12, 31)
REVENUE_TYPE = "decimal(20,2)"

STORE = Dimension("store", "store_key", ("store_name",), ("store_city", "store_region"))
PRODUCT = Dimension(
    "product",
    "product_key",
    ("product_name",),
    ("product_category", "product_brand"),
    sort_by=("product_category",),
)
CUSTOMER = Dimension(
    "customer",
    "customer_key",
    ("customer_id",),
    ("customer_name", "customer_segment", "customer_city"),
)
PAYMENT = Dimension("payment", "payment_key", ("payment_type",))
CATEGORY = Dimension("category", "category_key", ("product_category",))
BRAND = Dimension("brand", "brand_key", ("product_brand",))


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export, marked as ``scanned_often`` because each dimension and the facts scan it separately."""
    return read_input(spark, data_dir, "retail_export", scanned_often=True)


def filter_sales_lines(export: DataFrame) -> DataFrame:
    """Return valid fact rows: within the calendar range, with all four natural keys and both measures non-null.

    Duplicate lines and returns are included.
    """
    required = [
        "store_name",
        "product_name",
        "customer_id",
        "payment_type",
        "quantity",
        "total_amount",
    ]
    return export.filter(
        all_not_null(required)
        & col("order_date").between(CALENDAR_START_DATE, CALENDAR_END_DATE)
    )


def extract_dimension_members(dimension: Dimension, lines: DataFrame) -> DataFrame:
    """Return a dimension's distinct members, taking attributes from the first line for each natural key."""
    return dimension.members(lines, first_by="line_no")


def join_dimension_attributes(
    totals: DataFrame, export: DataFrame, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Join the given dimension attributes onto ``totals`` by natural key."""
    return lookup_join(
        totals,
        extract_dimension_members(dimension.narrowed_to(*attributes), export),
        dimension.natural_key,
    )


def denormalize_sales(export: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Return the sales lines with their line-level attributes replaced by the values from the dimensions.

    Dimensions are materialized first so Spark knows their size and can broadcast small ones to avoid a shuffle.
    """
    tasks = [
        partial(
            materialize, extract_dimension_members(dimension, export), dimension.name
        )
        for dimension in dimensions
    ]
    lines = filter_sales_lines(export)
    for dimension, members in zip(
        dimensions, run_concurrently(export.sparkSession, *tasks)
    ):
        lines = lookup_join(
            lines.drop(*dimension.attributes), members.rows, dimension.natural_key
        )
    return lines


def with_split_name(customers: DataFrame) -> DataFrame:
    name_columns = {
        "first_name": first_name("customer_name"),
        "last_name": last_name("customer_name"),
    }
    return customers.withColumns(name_columns)


def sales_month() -> Column:
    return trunc("order_date", "month").alias("sales_month")


def line_count() -> Column:
    return count("*").alias("line_count")


def revenue() -> Column:
    return F.sum("total_amount").cast(REVENUE_TYPE).alias("revenue")


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll ``line_count`` and ``revenue`` up to a coarser grain."""
    return [
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    ]


def zero_filled_totals() -> list[Column]:
    """Return ``line_count`` and ``revenue`` with nulls replaced by 0, for use after an outer join."""
    return [
        coalesce_zero("line_count").alias("line_count"),
        coalesce_zero("revenue", REVENUE_TYPE).alias("revenue"),
    ]
