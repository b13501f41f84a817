"""Idempotent incremental loads into stored tables."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    equal_null,
    explode,
    expr,
    lit,
    struct,
)

from martspark.functions.columns import (
    ColumnOrName,
    all_of,
    all_not_null,
    as_column,
    holds,
)
from martspark.operators.dedup import first_per_key, last_per_key
from martspark.operators.dimensions import assign_surrogate_keys, next_surrogate_key
from martspark.operators.merging import upsert
from martspark.runtime import materialize
from martspark.sources.tables import (
    NULL_PARTITION,
    DailyTable,
    Day,
    CommitMetadata,
    Table,
    Version,
)

MergeFunction = Callable[[DataFrame | None, DataFrame], DataFrame]


class MaterializedBatch:
    """A batch materialized so that Spark knows its size and can join a small one without shuffling the table."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        key_stats = Observation()
        first_key = col(keys[0])
        min_max_exprs = F.min(first_key).cast("string").alias("low"), F.max(
            first_key
        ).cast("string").alias("high")
        null_key_count = count_if(~all_not_null(keys)).alias("null_keys")
        self.rows, self.row_count = materialize(
            df.observe(key_stats, *min_max_exprs, null_key_count), "batch"
        )
        # Use plain equality when no key is null, so a later join on the keys can reuse a large batch's shuffle.
        self._equals = equal_null if key_stats.get.get("null_keys") else operator.eq
        min_key, max_key = (
            lit(key_stats.get.get(bound)).cast(df.schema[keys[0]].dataType)
            for bound in ("low", "high")
        )
        self._is_in_range = first_key.between(min_key, max_key) | first_key.isNull()
        self._keys = list(keys)

    def matches_in(self, table: DataFrame) -> DataFrame:
        """Return the rows whose key is in the batch, skipping files outside the batch's range for the first key."""
        return self._join(table.filter(self._is_in_range), "left_semi")

    def others_in(self, table: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the batch."""
        return self._join(table, "left_anti")

    def _join(self, table: DataFrame, how: str) -> DataFrame:
        keys_df = self.rows.select(
            *(col(key).alias(f"_batch_{key}") for key in self._keys)
        )
        return table.join(
            keys_df,
            all_of(self._equals(col(key), col(f"_batch_{key}")) for key in self._keys),
            how,
        )


def filter_period(
    df: DataFrame, column: str, start: date | None, end: date | None
) -> DataFrame:
    """Return the rows from ``start`` (inclusive) to ``end`` (exclusive). Nulls count as later than any date."""

    def to_literal(boundary: date) -> Column:
        return lit(boundary.isoformat()).cast(df.schema[column].dataType)

    if start is not None:
        df = df.filter((col(column) >= to_literal(start)) | col(column).isNull())
    return df if end is None else df.filter(col(column) < to_literal(end))


def collect_distinct_days(df: DataFrame, day_col: ColumnOrName) -> list[str]:
    """Collect the distinct days as ISO strings or ``NULL_PARTITION``. The date range bounds the result size."""
    days_df = df.select(as_column(day_col).alias("day")).distinct()
    return sorted(
        row.day or NULL_PARTITION
        for row in days_df.select(col("day").cast("string")).collect()
    )


def day_filter(day_col: str, days: Iterable[Day]) -> Column:
    """Build a predicate that matches the given days and can be pushed down to the file scan."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"`{day_col}` IN ({date_literals})") if date_literals else lit(False)


def upsert_into(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    batch_wins: bool = False,
    notes: CommitMetadata | None = None,
) -> Version:
    """Upsert a batch by rewriting the whole table. Unaffected rows are copied without a shuffle."""
    latest_df = last_per_key(batch, keys, order_by)
    if not table.has_rows():
        return table.replace(latest_df, "upsert", notes)
    changes = MaterializedBatch(latest_df, keys)
    existing_df = table.read()
    merged_df = upsert(
        changes.matches_in(existing_df),
        changes.rows,
        keys,
        order_by,
        batch_wins=batch_wins,
    )
    return table.replace(
        changes.others_in(existing_df).unionByName(merged_df), "upsert", notes
    )


def merge_into_partitions(
    table: DailyTable, batch: DataFrame, merge_fn: MergeFunction
) -> Version:
    """Merge a batch whose key includes the partition day, reading and rewriting only the affected partitions."""
    if not table.has_rows():
        return table.replace(merge_fn(None, batch), "upsert")
    batch = materialize(batch, "batch").rows
    days = collect_distinct_days(batch, table.day_column)
    return table.replace_days(merge_fn(table.read_days(days), batch), days)


def rewrite_partitions(
    table: Table,
    affected_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    operation: str,
) -> Version:
    """Apply ``transform`` to the partitions in ``affected_df``, or to the whole table if not partitioned by day."""
    if not isinstance(table, DailyTable):
        return table.replace(transform(table.read()), operation)
    days = collect_distinct_days(affected_df, table.day_column)
    return table.replace_days(
        transform(table.read_days(days)), days, operation=operation
    )


def upsert_into_partitions(
    table: DailyTable,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    to_table_schema: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Version:
    """Upsert rows that may move between daily partitions, keeping the highest ``order_by`` row per key.

    The table's key and ordering columns are enough to identify new or updated rows in the batch. Only the
    partitions that those rows enter or leave are rewritten, so reapplying a batch rewrites nothing.
    ``to_table_schema`` converts rows to the table's schema and runs only on the rows being upserted.
    """
    if not table.has_rows():
        return table.replace(
            to_table_schema(last_per_key(batch, keys, order_by)), "upsert"
        )
    latest_batch = MaterializedBatch(last_per_key(batch, keys, order_by), keys)
    sort_key = struct(*order_by)
    existing_df = latest_batch.matches_in(table.read()).select(
        *keys,
        sort_key.alias("_stored_place"),
        col(table.day_column).alias("_stored_day"),
    )
    newer_df = latest_batch.rows.join(existing_df, list(keys), "left").filter(
        ~holds(sort_key <= col("_stored_place"))
    )
    changes_df = materialize(newer_df, "changes").rows
    days = collect_distinct_days(
        changes_df,
        explode(array(table.day_column, coalesce("_stored_day", table.day_column))),
    )
    unchanged_df = table.read_days(days).join(changes_df, list(keys), "left_anti")
    return table.revise_days(
        unchanged_df, to_table_schema(changes_df.select(batch.columns)), days
    )


def find_new_rows(
    table: Table, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first batch row for each key that is not already in the table."""
    deduped_df = first_per_key(batch, keys, order_by)
    if not table.has_rows():
        return deduped_df
    candidates = MaterializedBatch(deduped_df, keys)
    return candidates.rows.join(
        candidates.matches_in(table.read()), list(keys), "left_anti"
    ).select(batch.columns)


def append_new_rows(
    table: Table, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Version:
    """Append the first row for each key that is not already in the table. Existing files are not rewritten."""
    return table.append(find_new_rows(table, batch, keys, order_by))


def append_with_sequential_ids(
    table: Table, df: DataFrame, id_col: str, order_col: str
) -> DataFrame:
    """Append rows with IDs that continue the table's sequence, ordered by ``order_col``, which is then dropped."""
    next_id = next_surrogate_key(table.read(), id_col) if table.has_rows() else 1
    numbered_df = assign_surrogate_keys(df, id_col, [order_col], next_id).drop(
        order_col
    )
    table.append(numbered_df)
    return numbered_df


def get_high_watermark(df: DataFrame, column: str) -> str | None:
    """Return the maximum value of a column as a string, so that it can be stored in commit metadata."""
    return df.agg(F.max(column).cast("string")).first()[0]


def filter_after_watermark(
    source: DataFrame, column: str, watermark: str | None
) -> DataFrame:
    """Return the rows whose ``column`` exceeds a :func:`get_high_watermark` value, using predicate pushdown."""
    return (
        source
        if watermark is None
        else source.filter(
            col(column) > lit(watermark).cast(source.schema[column].dataType)
        )
    )


def filter_after_stored_watermark(
    source: DataFrame, column: str, existing_df: DataFrame | None, watermark_col: str
) -> DataFrame:
    """Return the source rows whose ``column`` exceeds the maximum stored ``watermark_col``, or all if there is none."""
    return filter_after_watermark(
        source,
        column,
        None if existing_df is None else get_high_watermark(existing_df, watermark_col),
    )
