"""Deduplication and top-N selection per key. Each operator reduces its input map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from martspark.functions.columns import ColumnOrName


def hash_prefixed_keys(keys: Sequence[ColumnOrName]) -> list[ColumnOrName]:
    """Return the grouping keys prefixed with their hash to speed up sorting.

    Spark sorts on the first eight bytes of the first key and compares whole rows only on a tie. IDs with
    a common prefix always tie; a leading hash almost never does, which halves the sort time.
    """
    return [xxhash64(*keys), *keys]


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Like :func:`hash_prefixed_keys`, but add the hash as a ``_hash`` column that several windows can share."""
    return df.withColumn("_hash", xxhash64(*keys)), ["_hash", *keys]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit: each map task emits at most ``n`` rows per key, so a hot key
    cannot overload one task. This applies only to small ``n``; ``ordered.top_n_per_group`` handles any size.
    """
    window = Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order_by``, preserving its null values."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls rank lowest."""
    return first_per_key(df, keys, [desc(column) for column in order_by])


def first_and_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with ``first_<column>`` and ``last_<column>`` from its first and last rows."""
    sort_key = struct(*order_by)
    values = struct(*columns)
    boundary_rows: dict[str, Column] = {
        "first": min_by(values, sort_key),
        "last": max_by(values, sort_key),
    }
    return df.groupBy(*keys).agg(
        *(
            row[column].alias(f"{prefix}_{column}")
            for prefix, row in boundary_rows.items()
            for column in columns
        )
    )


def collapse_duplicates(
    df: DataFrame, id_col: str, count_col: str = "record_count"
) -> DataFrame:
    """Deduplicate rows that differ only by ID, keeping the lowest ID and adding a record count.

    Null equals null and NaN equals NaN.
    """
    group_cols = [column for column in df.columns if column != id_col]
    deduped_df = df.groupBy(*group_cols).agg(
        F.min(id_col).alias(id_col), count("*").alias(count_col)
    )
    return deduped_df.select(*df.columns, count_col)
