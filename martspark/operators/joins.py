"""Joins that avoid row fan-out and tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from martspark.functions.columns import ColumnOrName, all_not_null, as_column
from martspark.operators.dedup import first_per_key


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has at most one row per join key. Null keys never match.

    No broadcast hint is set. Spark broadcasts the lookup table when its measured size allows; otherwise it
    shuffles both sides and splits each skewed partition of ``df`` across multiple tasks.
    """
    return _skew_splittable_join(df, on, lookup_df, on, how)


def lookup_join_by(
    df: DataFrame,
    key: ColumnOrName,
    lookup_df: DataFrame,
    lookup_key: str,
    how: str = "left",
) -> DataFrame:
    """Like :func:`lookup_join`, but join on an expression, such as a cleaned ID. ``lookup_key`` is dropped."""
    return _skew_splittable_join(df, [key], lookup_df, [lookup_key], how)


def _skew_splittable_join(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    lookup_df: DataFrame,
    lookup_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on copies of the keys, so that no adjacent operator shares the join's partitioning.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the partitioning. An aggregation on the join key just before or after the join would prevent it.
    """

    def copy_keys(key_cols: Sequence[ColumnOrName]) -> dict[str, Column]:
        # greatest(key, key) equals the key but, unlike an alias, the optimizer treats it as a new expression.
        return {
            f"_key{i}": greatest(key, key)
            for i, key in enumerate(map(as_column, key_cols))
        }

    join_keys = copy_keys(keys)
    keyed_lookup_df = lookup_df.withColumns(copy_keys(lookup_keys)).drop(*lookup_keys)
    return (
        df.withColumns(join_keys)
        .join(keyed_lookup_df, list(join_keys), how)
        .drop(*join_keys)
    )


def lookup_first_match(
    df: DataFrame,
    key: ColumnOrName,
    lookup_df: DataFrame,
    lookup_key: str,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Left join each row to its first match in ``lookup_df`` by ``order_by``. Unmatched rows get nulls."""
    candidates_df = lookup_df.filter(all_not_null([lookup_key]))
    return lookup_join_by(
        df, key, first_per_key(candidates_df, [lookup_key], order_by), lookup_key
    )


def flag_matches(
    df: DataFrame,
    key: ColumnOrName,
    lookup_df: DataFrame,
    lookup_key: ColumnOrName,
    flag_col: str,
) -> DataFrame:
    """Add a boolean column indicating whether the row's key occurs at least once in ``lookup_df``."""
    keys_df = (
        lookup_df.select(as_column(lookup_key).alias("_known"))
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return lookup_join_by(df, key, keys_df, "_known").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def anti_join(
    df: DataFrame, key: ColumnOrName, lookup_df: DataFrame, lookup_key: ColumnOrName
) -> DataFrame:
    """Return the rows whose key does not occur in ``lookup_df``, including those with a null key."""
    keys_df = lookup_df.select(as_column(lookup_key).alias("_known")).distinct()
    return lookup_join_by(df, key, keys_df, "_known", "left_anti")


def star_join(
    facts_df: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join facts to each dimension in turn. ``dimensions`` maps each join key to its dimension."""
    for key, dimension_df in dimensions.items():
        facts_df = lookup_join(facts_df, dimension_df, [key], how)
    return facts_df


def expand_rows(df: DataFrame, template: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Repeat every row once per template entry, adding the entry's values as columns. Requires no shuffle."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in entry.items()))
        for entry in template
    ]
    return df.select("*", inline(array(*structs)))
