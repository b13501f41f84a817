"""Data quality rules for the export, with reporting and quarantine of invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size, when

from martspark.operators import quality
from martspark.plans.retail.export import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    REVENUE_TYPE,
    read_export,
)
from martspark.sources.files import csv_format, query_csv
from martspark.sources.warehouse import Warehouse

REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "store_name",
    "product_name",
    "customer_id",
    "payment_type",
    "quantity",
    "total_amount",
)
PAYMENT_TYPES = ("card", "cash", "gift card")
MAX_PRODUCT_NAME_LENGTH = 100


def build_export_rules() -> list[quality.RowCheck]:
    return [
        quality.not_null("required", *REQUIRED_COLUMNS),
        quality.positive("quantity", "quantity"),
        quality.in_range("hour", "order_hour", 0, 23),
        quality.in_range("date", "order_date", CALENDAR_START_DATE, CALENDAR_END_DATE),
        quality.accepted_values("payment", "payment_type", PAYMENT_TYPES),
        quality.max_length("length", "product_name", MAX_PRODUCT_NAME_LENGTH),
        quality.Rule(
            "total", col("total_amount") == col("quantity") * col("unit_price")
        ),
        quality.NoDuplicates("repeat", "line_no"),
    ]


def retail_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lines that fail each rule, with an OK or WARNING status."""
    return quality.build_quality_report(
        read_export(spark, data_dir), build_export_rules()
    )


def retail_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid lines as accepted, quarantine the rest, and return each line's destination and failed rules.

    Both outputs are partitions of one table, so they are written in a single pass and replaced together.
    """
    checked_lines = quality.add_failed_checks(
        read_export(spark, data_dir), build_export_rules(), "failed_rules"
    )
    destination = when(size("failed_rules") == 0, "accepted").otherwise("quarantine")
    output_table = Warehouse(spark, warehouse_dir).table(
        "staging/checked_lines", partition_by=["destination"]
    )
    output_table.replace(checked_lines.withColumn("destination", destination))
    return output_table.read().select(
        "line_no", "destination", array_join("failed_rules", ",").alias("failed_rules")
    )


def repeated_orders_in_csv(
    spark: SparkSession, path: str, *, single_line: bool = False
) -> DataFrame:
    """Query a CSV export in place and return duplicate ``order_id`` values, to check whether that is its grain."""
    column_types = {"order_id": "bigint", "total_amount": "decimal(18,2)"}
    lines = query_csv(
        spark, path, column_types, csv_format(line_breaks=not single_line)
    )
    order_total = {"order_total": F.sum("total_amount").cast(REVENUE_TYPE)}
    duplicates = quality.Unique("order_grain", ["order_id"]).violations(
        lines, order_total
    )
    return duplicates.withColumnRenamed("row_count", "line_count")
