"""Unions and key reconciliation across tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, count, inline, lit, struct, when

from martspark.functions.columns import ColumnOrName, as_column

MATCH_STATES = ("matched", "left_only", "right_only")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_sources(tables: Mapping[Any, DataFrame], source_column: str) -> DataFrame:
    """Union tables, prepending a ``source_column`` that holds each table's name."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, computed in a single job."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_sources(counts, "table_name")


def reconcile_keys(
    left: DataFrame, others: Mapping[str, DataFrame], key: ColumnOrName, key_alias: str
) -> DataFrame:
    """Compare the distinct non-null keys of ``left`` with those of each other table.

    Returns ``source_name``, the key as ``key_alias``, and ``match_state``. All comparisons share one
    aggregation, so ``left`` is read once.
    """
    tables = dict(enumerate([left, *others.values()]))
    keys = union_sources(
        {i: df.select(as_column(key).alias(key_alias)) for i, df in tables.items()},
        "side",
    )
    presence_df = (
        keys.dropna()
        .groupBy(key_alias)
        .agg(*(bool_or(col("side") == i).alias(f"in{i}") for i in tables))
    )
    matched, left_only, right_only = MATCH_STATES
    in_left = col("in0")
    comparisons = []
    for i, source in enumerate(others, 1):
        in_right = col(f"in{i}")
        state = (
            when(in_left & in_right, matched)
            .when(in_left, left_only)
            .when(in_right, right_only)
        )
        comparisons.append(
            struct(
                lit(source).alias("source_name"), key_alias, state.alias("match_state")
            )
        )
    return presence_df.select(inline(array(*comparisons))).filter(
        "match_state IS NOT NULL"
    )
