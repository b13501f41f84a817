"""PII detection, masking and role-based filtering for extracts. These helpers do not enforce access control."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    struct,
    when,
)

from martspark.functions.columns import alias_columns
from martspark.runtime import materialize

MaskingPolicy = Callable[[str], Column]


class PiiPattern(NamedTuple):
    """A regex and a character present in every match, used as a prefilter so most values skip the regex."""

    expression: str
    marker: str


PII_PATTERNS = {
    "email": PiiPattern(r"[A-Za-z0-9]@[A-Za-z0-9.-]+\.[A-Za-z]{2}", "@"),
    "phone": PiiPattern(r"\+[0-9](?:[ -]?[0-9]){6}", "+"),
}


def scan_pii(
    df: DataFrame,
    columns: Sequence[str],
    patterns: Mapping[str, PiiPattern] = PII_PATTERNS,
) -> DataFrame:
    """Return each column's ``value_count`` and the number of values matching each pattern, in a single scan."""

    def count_matches(column: str) -> Column:
        value = col(column)
        match_counts = {
            f"{pii_type}_count": count_if(
                value.contains(pattern.marker) & value.rlike(pattern.expression)
            )
            for pii_type, pattern in patterns.items()
        }
        return struct(
            *alias_columns(
                {
                    "column_name": lit(column),
                    "value_count": count(value),
                    **match_counts,
                }
            )
        )

    return df.agg(array(*map(count_matches, columns)).alias("findings")).select(
        inline("findings")
    )


def unmasked(column: str) -> Column:
    """Masking policy that passes the column through unchanged."""
    return col(column)


def mask_columns(df: DataFrame, policies: Mapping[str, MaskingPolicy]) -> DataFrame:
    """Apply each column's masking policy. Columns without a policy are dropped, so new columns cannot leak."""
    return df.select(
        alias_columns({column: policy(column) for column, policy in policies.items()})
    )


def _normalize_entitlements(entitlements: DataFrame) -> DataFrame:
    """Remove duplicate and overlapping entitlements so that each row matches a role at most once."""
    hidden_columns_df = entitlements.select(
        "role_name", "scope", explode_outer("hidden_columns").alias("column")
    )
    roles = hidden_columns_df.groupBy("role_name").agg(
        bool_or(col("scope").isNull()).alias("sees_all"),
        collect_set("column").alias("_hidden"),
    )
    scopes = (
        entitlements.select("role_name", "scope").distinct().join(roles, "role_name")
    )
    effective_scopes = scopes.filter(col("scope").isNull() == col("sees_all"))
    return effective_scopes.select(
        "role_name", struct("scope").alias("_scope"), "_hidden"
    )


def build_role_extracts(
    df: DataFrame, entitlements: DataFrame, scope_column: str
) -> DataFrame:
    """Return the rows visible to each role, with ``role_name`` first and the role's hidden columns set to null.

    ``entitlements`` has ``role_name``, ``scope`` (the value of ``scope_column`` that the role may see, or
    null for all rows) and the array ``hidden_columns``. A column hidden by any of a role's entitlements
    is hidden in all of that role's rows.
    """
    grants = materialize(_normalize_entitlements(entitlements), "grants").rows
    # Explode each row into its own scope and the wildcard (null) scope to keep this an equi-join.
    row_scope = struct(col(scope_column).alias("scope"))
    wildcard_scope = struct(
        lit(None).cast(df.schema[scope_column].dataType).alias("scope")
    )
    scoped_df = df.withColumn(
        "_scope", explode(array_distinct(array(row_scope, wildcard_scope)))
    )
    masked_columns = {
        column: when(~array_contains("_hidden", column), col(column))
        for column in df.columns
    }
    return scoped_df.join(grants, "_scope").select(
        "role_name", *alias_columns(masked_columns)
    )


def build_role_extract(
    df: DataFrame, entitlements: DataFrame, scope_column: str, role: str
) -> DataFrame:
    """Return the rows visible to ``role``, dropping its hidden columns. A role with no entitlements gets no rows."""
    role_grants = entitlements.filter(col("role_name") == role)
    hidden_df = role_grants.select(explode("hidden_columns").alias("column")).filter(
        col("column").isin(df.columns)
    )
    hidden_columns = [row.column for row in hidden_df.distinct().collect()]
    return build_role_extracts(df, role_grants, scope_column).drop(
        "role_name", *hidden_columns
    )
