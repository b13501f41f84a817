import re
from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from martspark.operators import loading, merging
from martspark.operators.quality import DataQualityError
from tests.helpers import get_physical_plan, collect_sorted_rows

SCHEMA = "key string, at int, value string"


def test_upsert_is_independent_of_batch_order(frame):
    batches = [
        frame(rows, SCHEMA)
        for rows in (
            [("a", 1, "old"), ("b", 5, "kept")],
            [("a", 3, None), ("b", 2, "stale")],
        )
    ]
    for first_df, second_df in permutations(batches):
        target_df = None
        for batch_df in (first_df, second_df, first_df):
            target_df = merging.upsert(target_df, batch_df, ["key"], ["at"])
        assert collect_sorted_rows(target_df) == [("a", 3, None), ("b", 5, "kept")]


def test_upsert_with_batch_wins_overwrites_newer_target_row(frame):
    target_df = frame([("a", 9, "old"), ("b", 9, "stays")], SCHEMA)
    batch_df = frame([("a", 1, "x"), ("a", 2, "y")], SCHEMA)
    assert collect_sorted_rows(
        merging.upsert(target_df, batch_df, ["key"], ["at"], batch_wins=True)
    ) == [
        ("a", 2, "y"),
        ("b", 9, "stays"),
    ]


def test_insert_only_columns_keep_earliest_value_regardless_of_arrival_order(frame):
    records = [("a", 1, None, "one"), ("a", 2, "moved", "two"), ("a", 3, "again", None)]
    for arrival_order in permutations(records):
        target_df = None
        for record in arrival_order:
            batch_df = frame([record], "key string, at int, place string, value string")
            target_df = merging.upsert_columns(
                target_df, batch_df, ["key"], ["at"], ["place"]
            )
        assert collect_sorted_rows(target_df, "at", "place", "value") == [
            (3, None, None)
        ]


def test_update_reads_original_values_and_null_conditions_leave_rows_unchanged(frame):
    df = frame([(1, 2), (None, 4), (7, 8)], "a int, b int")
    is_low = col("a") < 5
    assert collect_sorted_rows(
        merging.update_where(df, is_low, {"a": col("b"), "b": col("a")})
    ) == [
        (None, 4),
        (2, 1),
        (7, 8),
    ]
    assert collect_sorted_rows(merging.delete_where(df, is_low)) == [(None, 4), (7, 8)]


def test_merge_assigns_nulls_inserts_partial_rows_and_is_idempotent(frame):
    target_df = frame([("a", 1, "x"), ("b", 2, "y")], SCHEMA)
    source_df = frame([("a", None), ("c", "new")], "key string, value string")
    merged_df = merging.merge_rows(target_df, source_df, ["key"])
    assert collect_sorted_rows(merged_df) == [
        ("a", 1, None),
        ("b", 2, "y"),
        ("c", None, "new"),
    ]
    assert collect_sorted_rows(
        merging.merge_rows(merged_df, source_df, ["key"])
    ) == collect_sorted_rows(merged_df)


def test_merge_broadcasts_small_source_to_large_target(spark, frame):
    target_df = spark.range(10**10).withColumn("value", lit("old"))
    plan = get_physical_plan(
        merging.merge_rows(
            target_df, frame([(1, "new")], "id long, value string"), ["id"]
        )
    )
    assert (
        re.findall(r"(\w+Join) .*Left(?:Outer|Semi)", plan) == ["BroadcastHashJoin"] * 2
    )


def test_merge_rejects_duplicate_source_keys(frame):
    with pytest.raises(DataQualityError, match="repeats a key"):
        merging.merge_rows(
            frame([], SCHEMA), frame([("a", 1, "x"), ("a", 2, "y")], SCHEMA), ["key"]
        )


def test_partitioned_upsert_rewrites_only_affected_partitions(warehouse, frame):
    table = warehouse.daily_table("orders", "day")
    day_1, day_2, day_3 = (date(2026, 1, day) for day in (1, 2, 3))
    moved_and_stale_rows = [("a", 2, day_3), ("b", 0, day_1)]
    for rows in (
        [("a", 1, day_1), ("b", 1, day_2)],
        moved_and_stale_rows,
        moved_and_stale_rows,
    ):
        loading.upsert_into_partitions(
            table, frame(rows, "key string, at int, day date"), ["key"], ["at"]
        )
    assert collect_sorted_rows(table.read()) == [("a", 2, day_3), ("b", 1, day_2)]
    assert table.days_changed_since(0) == ["2026-01-01", "2026-01-03"]
    assert table.days_changed_since(1) == []


def test_append_new_rows_preserves_existing_rows_and_files(warehouse, frame):
    table = warehouse.table("posts")
    loading.append_new_rows(table, frame([("a", 5, "first")], SCHEMA), ["key"], ["at"])
    existing_files = set(table.read().inputFiles())
    batch_df = frame([("a", 1, "edit"), ("b", 2, "later"), ("b", 1, "early")], SCHEMA)
    assert [
        loading.append_new_rows(table, batch_df, ["key"], ["at"]).rows_written
        for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(table.read()) == [("a", 5, "first"), ("b", 1, "early")]
    assert existing_files < set(table.read().inputFiles())


def test_watermark_filter_returns_all_rows_when_watermark_is_null(frame):
    timestamp_rows = [(datetime(2026, 3, 8, 2, 30, 0, micros),) for micros in (1, 2)]
    source_df = frame(timestamp_rows, "at timestamp_ntz")
    for watermark_rows, expected in [
        (timestamp_rows[:1], timestamp_rows[1:]),
        ([(None,)], timestamp_rows),
    ]:
        assert (
            collect_sorted_rows(
                loading.filter_after_stored_watermark(
                    source_df, "at", frame(watermark_rows, "mark timestamp_ntz"), "mark"
                )
            )
            == expected
        )
