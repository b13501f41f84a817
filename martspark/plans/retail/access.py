"""Role-based sales extracts with row-level and column-level access control.

Each entitlement has a ``role_name``, a ``scope`` (the store region the role can access, or null for all rows)
and the ``hidden_columns`` that the role must not see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martspark.operators.privacy import build_role_extract, build_role_extracts
from martspark.plans.retail.export import read_export
from martspark.sources.inputs import read_input_file

EXTRACT_COLUMNS = [
    "line_no",
    "order_date",
    "store_region",
    "product_name",
    "customer_id",
    "customer_name",
    "total_amount",
]


def build_sales_extracts(export: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Return the extracts for all roles in one DataFrame, masking each role's hidden columns with nulls."""
    return build_role_extracts(
        export.select(EXTRACT_COLUMNS), entitlements, "store_region"
    )


def sales_extract_for_role(
    spark: SparkSession, data_dir: str, *, entitlements: str, role: str
) -> DataFrame:
    """Return the sales lines that the entitlements file grants to a role, dropping its hidden columns."""
    lines = read_export(spark, data_dir).select(EXTRACT_COLUMNS)
    return build_role_extract(
        lines,
        read_input_file(spark, entitlements, "entitlements"),
        "store_region",
        role,
    )
