import random
from datetime import date, datetime, time

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martspark.operators import changes, history
from martspark.operators.history import OPEN_END_DATE
from martspark.runtime import materialize
from tests.helpers import collect_sorted_rows

SNAPSHOT_SCHEMA = "id int, at timestamp_ntz, city string, note string"
OBSERVATION_SCHEMA = "id int, observed_on date, city string"
OPEN_END_TIMESTAMP = datetime.combine(OPEN_END_DATE, time.min)


def day(day_of_month):
    return date(2026, 1, day_of_month)


def january_noon(day_of_month):
    return datetime(2026, 1, day_of_month, 12)


def test_scd2_snapshots_create_version_only_when_tracked_column_changes(frame):
    records = [
        (1, january_noon(1), None, "a"),
        (1, january_noon(2), None, "b"),
        (1, january_noon(3), "X", "c"),
        (1, january_noon(4), None, "d"),
    ]
    records += [(2, january_noon(1), "Y", "e")] * 2
    expected = [
        (1, january_noon(1), january_noon(3), None, "a"),
        (1, january_noon(3), january_noon(4), "X", "c"),
        (1, january_noon(4), OPEN_END_TIMESTAMP, None, "d"),
        (2, january_noon(1), OPEN_END_TIMESTAMP, "Y", "e"),
    ]
    assert (
        collect_sorted_rows(
            history.apply_scd2_snapshots(
                None, frame(records, SNAPSHOT_SCHEMA), "id", "at", ["city"]
            )
        )
        == expected
    )

    history_df = None
    daily_batches = [
        [record for record in records if record[1] == january_noon(day_of_month)]
        for day_of_month in (1, 2, 3, 4)
    ]
    for batch in [*daily_batches, records]:
        history_df = materialize(
            history.apply_scd2_snapshots(
                history_df, frame(batch, SNAPSHOT_SCHEMA), "id", "at", ["city"]
            ),
            "test",
        ).rows
    assert collect_sorted_rows(history_df) == expected


def apply_loads_sequentially(frame, *batches):
    dimension_df = None
    for batch in batches:
        dimension_df = history.apply_daily_scd2_changes(
            dimension_df,
            frame(batch, OBSERVATION_SCHEMA),
            "id",
            ["city"],
            "key",
            day(1),
        )
    return collect_sorted_rows(
        dimension_df, "key", "id", "city", "valid_from", "valid_to", "is_current"
    )


def test_daily_scd2_closes_version_on_previous_day_and_preserves_surrogate_keys(frame):
    first_batch = [(5, day(3), "X")]
    second_batch = [
        (5, day(4), "X"),
        (5, day(6), "Y"),
        (5, day(8), "X"),
        (1, day(9), "Z"),
    ]
    expected = [
        (1, 5, "X", day(1), day(5), False),
        (2, 1, "Z", day(1), OPEN_END_DATE, True),
        (3, 5, "Y", day(6), day(7), False),
        (4, 5, "X", day(8), OPEN_END_DATE, True),
    ]
    assert apply_loads_sequentially(frame, first_batch, second_batch) == expected
    assert (
        apply_loads_sequentially(
            frame, first_batch, second_batch, first_batch, second_batch
        )
        == expected
    )


def test_daily_scd2_same_day_change_replaces_version(frame):
    initial_batch = [(1, day(3), "X"), (1, day(6), "Y")]
    expected = [
        (1, 1, "X", day(1), day(5), False),
        (2, 1, "Z", day(6), OPEN_END_DATE, True),
    ]
    assert (
        apply_loads_sequentially(frame, initial_batch, [(1, day(6), "Z")]) == expected
    )
    assert apply_loads_sequentially(frame, initial_batch, [(1, day(6), "X")]) == [
        (1, 1, "X", day(1), OPEN_END_DATE, True)
    ]


def test_scd3_preserves_previous_value_across_unchanged_and_replayed_loads(frame):
    batches = [
        [(1, day(1), "X"), (1, day(2), "Y"), (2, day(1), "Q")],
        [(1, day(5), "Y")],
    ]
    dimension_df = None
    for batch in [*batches, *batches]:
        updated_df = history.apply_scd3_changes(
            dimension_df, frame(batch, OBSERVATION_SCHEMA), "id", "city"
        )
        dimension_df = materialize(updated_df, "test").rows
    assert collect_sorted_rows(dimension_df) == [
        (1, "Y", "X", day(2), day(5)),
        (2, "Q", None, None, day(1)),
    ]


def test_point_in_time_join_matches_brute_force_lookup(frame, tiny_slices):
    rng = random.Random(5)
    keys = [1] * 6 + [2, 3, None]
    versions = list({(rng.choice(keys), rng.randrange(5, 60)) for _ in range(50)})
    facts = [
        (fact_id, rng.choice([*keys, 4]), rng.choice([None, 30, 30, *range(0, 64, 3)]))
        for fact_id in range(300)
    ]

    def lookup_valid_from(key, event_time):
        start_times = [
            start
            for version_key, start in versions
            if None not in (key, event_time)
            and version_key == key
            and start <= event_time
        ]
        return max(start_times, default=None)

    facts_df = frame(facts, "id int, key int, at int")
    versions_df = frame(versions, "key int, valid_from int")
    joined_df = history.point_in_time_join(
        facts_df, versions_df, "key", "at", ["valid_from"], fact_id="id"
    )
    assert collect_sorted_rows(joined_df) == [
        (*fact, lookup_valid_from(*fact[1:])) for fact in facts
    ]


def test_state_as_of_ignores_later_changes_and_applies_deletes(frame):
    change_log_df = frame(
        [("a", 1, "put"), ("b", 2, "put"), ("a", 3, "delete"), ("a", 4, "put")],
        "key string, n int, op string",
    )

    def collect_state(max_sequence):
        return collect_sorted_rows(
            changes.state_as_of(
                change_log_df,
                ["key"],
                "n",
                col("n") <= max_sequence,
                col("op") == "delete",
            ),
            "key",
            "n",
        )

    assert [collect_state(max_sequence) for max_sequence in (2, 3, 4)] == [
        [("a", 1), ("b", 2)],
        [("b", 2)],
        [("a", 4), ("b", 2)],
    ]


def test_version_summary_diffs_consecutive_versions(warehouse, frame):
    table = warehouse.table("values")
    for operation, rows in {
        "write": [(1, None), (2, 5)],
        "update": [(1, None), (2, 6), (3, 1)],
        "delete": [],
    }.items():
        table.replace(frame(rows, "id int, value int"), operation)
    table.restore(0)
    assert collect_sorted_rows(
        changes.summarize_version_changes(table, ["id"], {"total": F.sum("value")})
    ) == [
        (0, "write", 2, 0, 0, 2, 5),
        (1, "update", 1, 1, 0, 3, 7),
        (2, "delete", 0, 0, 3, 0, None),
        (3, "restore", 2, 0, 0, 2, 5),
    ]
