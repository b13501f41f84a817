"""Row keys and helpers for identifying and looking up documents without shuffling their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from martspark.runtime import materialize

ROW_KEY = "row_key"
MAX_BROADCAST_KEYS = 500_000


def row_key(id_column: str, text_column: str) -> Column:
    """Build a 128-bit key that identifies a document by ID and text, even when IDs are null or duplicated."""
    doc_id = col(id_column)
    text_hash = xxhash64(text_column)
    return struct(
        coalesce(doc_id.cast("long"), text_hash).alias("id"),
        xxhash64(doc_id, text_hash).alias("hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(
    df: DataFrame, sample_hash: Column, size: int, row_count: int
) -> DataFrame:
    """Return the ``size`` rows with the lowest 64-bit ``sample_hash`` from a DataFrame of ``row_count`` rows.

    Rows are prefiltered by a hash threshold, so all tasks combined emit only a small multiple of ``size`` rows.
    """
    hash_threshold = (2 * (2 * size + 50) / max(row_count, 1) - 1) * 2.0**63
    return df.filter(sample_hash <= hash_threshold).orderBy(sample_hash).limit(size)


class KeySet:
    """A materialized set of row keys for filtering documents.

    Sets of up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the document text. Larger sets
    fall back to a shuffle join, with the same result.
    """

    def __init__(self, keyed_df: DataFrame):
        keys_df, key_count = materialize(keyed_df.select(ROW_KEY), "keys")
        self._keys = broadcast(keys_df) if key_count <= MAX_BROADCAST_KEYS else keys_df

    def only(self, documents: DataFrame, key: Column) -> DataFrame:
        """Return the documents whose key is in the set (semi join)."""
        return self._join(documents, key, "left_semi")

    def others(self, documents: DataFrame, key: Column) -> DataFrame:
        """Return the documents whose key is not in the set (anti join)."""
        return self._join(documents, key, "left_anti")

    def _join(self, documents: DataFrame, key: Column, how: str) -> DataFrame:
        key_column = unique_column_name(documents, ROW_KEY)
        return documents.join(self._keys.toDF(key_column), key == col(key_column), how)


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array."""
    window = Window.partitionBy(ROW_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_island_start = coalesce(col("start") > previous_max_end, lit(True))
    numbered_df = spans_df.withColumn("opens", is_island_start).withColumn(
        "island", count_if("opens").over(window)
    )
    islands_df = numbered_df.groupBy(ROW_KEY, "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return islands_df.groupBy(ROW_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
