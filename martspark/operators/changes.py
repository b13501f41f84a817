"""Change data capture (CDC): point-in-time state, change classification and per-version statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from martspark.functions.columns import holds, alias_columns
from martspark.operators.dedup import last_per_key, with_key_hash
from martspark.operators.ordered import GroupOrder
from martspark.operators.sets import union_sources
from martspark.runtime import literal_table
from martspark.sources.tables import Table

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


def state_as_of(
    change_log: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    as_of_filter: Column,
    is_delete: Column | None = None,
) -> DataFrame:
    """Reconstruct a table from a full-row change log, applying only entries that match ``as_of_filter``."""
    latest_df = last_per_key(change_log.filter(as_of_filter), keys, [sequence_col])
    return latest_df if is_delete is None else latest_df.filter(~holds(is_delete))


def classify_changes(
    change_log: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add a ``change`` column that classifies each entry as inserted, updated or unchanged.

    Entries with the same key and ``sequence_col`` are treated as replays and deduplicated.
    """
    change_log, partition_cols = with_key_hash(change_log, keys)
    order = GroupOrder.measured(change_log, partition_cols, [sequence_col])
    state = struct(*compare_cols)
    previous_state = col("_before")
    change_type = (
        when(previous_state.isNull(), INSERTED)
        .when(state == previous_state, UNCHANGED)
        .otherwise(UPDATED)
    )
    lagged_df = order.previous(order.without_copies(change_log), state, "_before")
    return lagged_df.withColumn("change", change_type).drop("_before", "_hash")


def summarize_version_changes(
    table: Table, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Summarize the operation and row-level changes of each version of a table with unique ``keys``.

    Returns ``version_no``, ``operation``, ``rows_inserted``, ``rows_updated``, ``rows_deleted``,
    ``live_rows`` and the aggregates in ``measures`` over the version's rows. All versions are compared in
    a single shuffle, in which each key has at most one row per version.
    """
    history = table.history()
    snapshots_df = union_sources(
        {version.number: table.read(version.number) for version in history},
        "version_no",
    )
    version_no = col("version_no")
    values = struct(*snapshots_df.columns[1:])
    key_window = Window.partitionBy(*keys).orderBy(version_no)
    in_previous_version = holds(lag(version_no).over(key_window) == version_no - 1)
    is_unchanged = values == lag(values).over(key_window)
    classified_df = snapshots_df.select(
        version_no,
        when(~in_previous_version, INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
        .alias("change"),
        values.alias("live"),
        (~holds(lead(version_no).over(key_window) == version_no + 1)).alias(
            "is_gone_next"
        ),
    )
    row_event = struct(version_no, "change", "live")
    delete_event = struct(
        *alias_columns(
            {"version_no": version_no + 1, "change": lit(DELETED), "live": lit(None)}
        )
    )
    events_df = classified_df.select(
        inline(array_compact(array(row_event, when(col("is_gone_next"), delete_event))))
    )
    counts = {
        f"rows_{change}": count_if(col("change") == change)
        for change in (INSERTED, UPDATED, DELETED)
    }
    counts["live_rows"] = count_if(col("change") != DELETED)
    totals_df = (
        events_df.select(version_no, "change", "live.*")
        .groupBy(version_no)
        .agg(*alias_columns(counts | dict(measures)))
    )
    operations = [(version.number, version.operation) for version in history]
    versions_df = literal_table(
        table.spark, operations, "version_no int, operation string"
    )
    return versions_df.join(totals_df, "version_no", "left").fillna(0, list(counts))
