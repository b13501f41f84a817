"""Slowly changing dimensions (SCD types 2 and 3) and point-in-time joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    least,
    lit,
    max_by,
    struct,
    when,
)

from martspark.functions.columns import holds
from martspark.functions.dates import timestamp_ntz_literal
from martspark.operators.dedup import last_per_key
from martspark.operators.dimensions import assign_surrogate_keys, next_surrogate_key
from martspark.operators.joins import lookup_join
from martspark.operators.loading import MaterializedBatch
from martspark.operators.ordered import GroupOrder
from martspark.operators.sets import union_all
from martspark.runtime import materialize
from martspark.sources.run_log import LogEntry, RunLog

OPEN_END_DATE = date(9999, 12, 31)

# Called with the number of observations ignored because the stored state is newer.
OutdatedCallback = Callable[[int], None] | None


@contextmanager
def logged_history_load(
    log: RunLog, step_name: str
) -> Iterator[tuple[LogEntry, OutdatedCallback]]:
    """Open a run log step and yield its entry with a callback that logs the outdated observation count."""
    with log.step(step_name) as entry:

        def log_outdated_count(count: int) -> None:
            entry.message = f"Observations ignored as outdated: {count}."

        yield entry, log_outdated_count


def _drop_outdated(
    df: DataFrame, is_outdated: Column, on_outdated: OutdatedCallback
) -> DataFrame:
    """Drop outdated observations and materialize the rest, counting the dropped rows in the same pass."""
    metrics = Observation()
    observed_df = df.observe(metrics, count_if(is_outdated).alias("outdated"))
    recent_df = materialize(
        observed_df.filter(~holds(is_outdated)), "observations"
    ).rows
    if on_outdated:
        on_outdated(metrics.get.get("outdated", 0))
    return recent_df


def _detect_versions(
    observations: DataFrame,
    order: GroupOrder,
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Keep observations that differ from the previous one, adding the time of the next change as ``_next``."""
    state = struct(*tracked_cols)
    lagged_df = order.previous(observations, state, "_before")
    changes_df = lagged_df.filter(~state.eqNullSafe(col("_before"))).drop("_before")
    return order.following(order.settled(changes_df), time_col, "_next")


def apply_scd2_snapshots(
    history_df: DataFrame | None,
    snapshots_df: DataFrame,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
    on_outdated: OutdatedCallback = None,
) -> DataFrame:
    """Apply any number of snapshots to an SCD type 2 history, as if they were applied one by one.

    A row opens a version if its key is new or any of ``tracked_cols`` changed. Versions are valid from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Keys missing from a snapshot stay open, and rows no
    newer than their key's open version are ignored. Rows with the same key and time must be exact duplicates.
    """
    open_end = timestamp_ntz_literal(OPEN_END_DATE)
    observations = snapshots_df.withColumnRenamed(time_col, "valid_from")
    closed_dfs = []
    candidates_df = observations
    if history_df is not None:
        closed_dfs = [history_df.filter(col("valid_to") != open_end)]
        current_df = history_df.filter(col("valid_to") == open_end).drop("valid_to")
        joined_df = lookup_join(
            observations,
            current_df.select(key, col("valid_from").alias("_opened")),
            [key],
        )
        newer_df = _drop_outdated(
            joined_df, col("valid_from") <= col("_opened"), on_outdated
        ).drop("_opened")
        candidates_df = current_df.unionByName(newer_df)
    order = GroupOrder.measured(observations, [key], ["valid_from"])
    versions_df = _detect_versions(
        order.without_copies(candidates_df), order, "valid_from", tracked_cols
    )
    attribute_cols = [
        column for column in observations.columns if column not in (key, "valid_from")
    ]
    valid_to = coalesce("_next", open_end).alias("valid_to")
    return union_all(
        [versions_df.select(key, "valid_from", valid_to, *attribute_cols), *closed_dfs]
    )


def build_daily_scd2(
    observations: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    backdate_to: date | None = None,
) -> DataFrame:
    """Build an SCD type 2 history from at most one observation per key and ``observed_on`` date.

    A version is valid from ``valid_from`` to ``valid_to`` inclusive, ending the day before the next version.
    A key's first version starts no later than ``backdate_to``, so that it covers older facts.
    """
    order = GroupOrder(
        [key], ["observed_on"]
    )  # A key has at most one row per calendar day.
    versions_df = order.number(
        _detect_versions(observations, order, "observed_on", tracked_cols),
        "_version_no",
    )
    backdated_start = when(col("_version_no") == 1, lit(backdate_to).cast("date"))
    validity_cols = {
        "valid_from": least("observed_on", backdated_start),
        "valid_to": coalesce(date_sub("_next", 1), lit(OPEN_END_DATE)),
        "is_current": col("_next").isNull(),
    }
    return versions_df.withColumns(validity_cols).drop("_next", "_version_no")


def apply_daily_scd2_changes(
    dimension_df: DataFrame | None,
    observations: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    surrogate_key: str,
    backdate_to: date | None = None,
    on_outdated: OutdatedCallback = None,
) -> DataFrame:
    """Incrementally update a dimension built by :func:`build_daily_scd2`, with one surrogate key per version.

    Existing versions keep their surrogate keys. Observations older than their key's open version are ignored,
    and one from the day that version opened replaces it. Only the open versions of the observed keys are
    re-sorted, along with their predecessors where a replacement could revert a change; all others pass through.
    """
    version_key = [key, "observed_on"]
    if dimension_df is None:
        versions_df = build_daily_scd2(observations, key, tracked_cols, backdate_to)
        return assign_surrogate_keys(versions_df, surrogate_key, version_key)
    batch = MaterializedBatch(observations, [key])
    current_df = batch.matches_in(dimension_df.filter("is_current")).select(
        key, col("observed_on").alias("_opened")
    )
    recent_df = _drop_outdated(
        lookup_join(batch.rows, current_df, [key]),
        col("observed_on") < col("_opened"),
        on_outdated,
    )

    predecessor_end = when(col("observed_on") == col("_opened"), date_sub("_opened", 1))
    end_dates = explode(
        array_compact(array(lit(OPEN_END_DATE), predecessor_end))
    ).alias("valid_to")
    affected_keys = MaterializedBatch(
        recent_df.select(key, end_dates).distinct(), [key, "valid_to"]
    )
    affected_df = affected_keys.matches_in(dimension_df)
    combined_df = union_all(
        [
            affected_df.select(observations.columns),
            recent_df.withColumn("_is_new", lit(True)),
        ]
    )
    deduped_df = last_per_key(combined_df, version_key, ["_is_new"]).select(
        observations.columns
    )
    existing_df = affected_df.select(
        surrogate_key, *version_key, col("valid_from").alias("_stored_from")
    )
    rebuilt_df = build_daily_scd2(deduped_df, key, tracked_cols, backdate_to).join(
        existing_df, version_key, "left"
    )
    reconciled_df = rebuilt_df.withColumn(
        "valid_from", coalesce("_stored_from", "valid_from")
    ).drop("_stored_from")
    versions_df = materialize(reconciled_df, "versions").rows
    new_df = versions_df.filter(col(surrogate_key).isNull()).drop(surrogate_key)
    inserts_df = assign_surrogate_keys(
        new_df,
        surrogate_key,
        version_key,
        next_surrogate_key(dimension_df, surrogate_key),
    )
    return union_all(
        [
            inserts_df,
            versions_df.filter(col(surrogate_key).isNotNull()),
            affected_keys.others_in(dimension_df),
        ]
    )


def apply_scd3_changes(
    dimension_df: DataFrame | None,
    observations: DataFrame,
    key: str,
    tracked_col: str,
    on_outdated: OutdatedCallback = None,
) -> DataFrame:
    """Update an SCD type 3 dimension from at most one observation per key and ``observed_on`` date.

    Each key has one row with ``current_<tracked_col>``, ``previous_<tracked_col>``, ``changed_on`` and the
    latest ``observed_on`` date. Observations on or before the stored ``observed_on`` are ignored.
    """
    current_col = f"current_{tracked_col}"
    previous_col = f"previous_{tracked_col}"
    df = observations.select(key, "observed_on", col(tracked_col).alias(current_col))
    stored_change = lit(None)
    if dimension_df is not None:
        joined_df = lookup_join(
            df, dimension_df.select(key, col("observed_on").alias("_seen")), [key]
        )
        newer_df = _drop_outdated(
            joined_df, col("observed_on") <= col("_seen"), on_outdated
        ).drop("_seen")
        df = union_all([dimension_df, newer_df])
        stored_change = when(
            col("changed_on").isNotNull(), struct("changed_on", previous_col)
        )
    order = GroupOrder(
        [key], ["observed_on"]
    )  # A key has at most one row per calendar day.
    lagged_df = order.previous(df, struct(current_col), "_before")
    previous_value = col("_before")[current_col]
    is_changed = col("_before").isNotNull() & ~previous_value.eqNullSafe(
        col(current_col)
    )
    change = struct(
        col("observed_on").alias("changed_on"), previous_value.alias(previous_col)
    )
    last_change = F.max(when(is_changed, change).otherwise(stored_change))
    return lagged_df.groupBy(key).agg(
        max_by(current_col, "observed_on").alias(current_col),
        last_change[previous_col].alias(previous_col),
        last_change["changed_on"].alias("changed_on"),
        F.max("observed_on").alias("observed_on"),
    )


def point_in_time_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    fact_id: str | None = None,
) -> DataFrame:
    """Join each fact to the ``columns`` of its key's latest version with ``valid_from`` at or before ``time_col``.

    Facts that predate the first version get nulls. Facts and versions are unioned, sorted and forward-filled,
    so the cost scales with the sum of their row counts, whereas a range join would compare every pair.
    ``fact_id`` lets facts with the same key and time be spread across tasks. Omit it only if ``time_col`` is a
    date and each key has one fact per day; the date range then bounds group sizes, so they are not measured.
    """
    version_events_df = versions_df.filter(col(key).isNotNull()).select(
        key, col("valid_from").alias(time_col), struct(*columns).alias("_version")
    )
    timeline_df = union_all([facts_df, version_events_df]).withColumn(
        "_is_fact", col("_version").isNull()
    )
    if fact_id is None:
        order = GroupOrder([key], [time_col, "_is_fact"])
    else:
        order = GroupOrder.measured(timeline_df, [key], [time_col, "_is_fact", fact_id])
    matched_df = order.carry_forward(timeline_df, "_version", "_valid").filter(
        "_is_fact"
    )
    return matched_df.select(*facts_df.columns, "_valid.*")
