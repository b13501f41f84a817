from datetime import datetime, timedelta

import pytest

from martspark.operators import quality
from martspark.operators.model_tests import ModelTests, report_tests
from tests.helpers import get_physical_plan, collect_sorted_rows


@pytest.fixture
def lines(frame):
    records = [
        (1, "mon", "ab", 1),
        (2, "mon", "ab", 1),
        (3, "tue", None, None),
        (4, "wed", "abcd", -1),
        (5, "thu", "a", 2),
    ]
    return frame(records, "id int, day string, code string, amount int")


@pytest.fixture
def codes(frame):
    return frame([("ab",), ("ab",), ("a",), (None,)], "known string")


def test_checks_return_expected_violations_and_allow_nulls_unless_required(
    lines, codes
):
    expected_ids_by_check = {
        quality.not_null("not_null", "code", "amount"): [3],
        quality.positive("positive", "amount"): [4],
        quality.in_range("range", "amount", -1, 1): [5],
        quality.accepted_values("accepted", "code", ["ab"]): [4, 5],
        quality.max_length("length", "code", 2): [4],
        quality.matches("pattern", "code", "b"): [5],
        quality.NoDuplicates("repeat", "id"): [2],
        quality.ForeignKey("optional_parent", "code", codes, "known"): [4],
        quality.ForeignKey("required_parent", "code", codes, "known", required=True): [
            3,
            4,
        ],
    }
    for check, ids in expected_ids_by_check.items():
        assert collect_sorted_rows(check.violations(lines), "id") == [
            (row_id,) for row_id in ids
        ], check.name
    report_rows = collect_sorted_rows(
        quality.build_quality_report(lines, list(expected_ids_by_check))
    )
    assert report_rows == sorted(
        (check.name, 5, len(ids), "WARNING")
        for check, ids in expected_ids_by_check.items()
    )


def test_duplicate_check_uses_slicing_for_skewed_data(frame, tiny_slices):
    df = frame(
        [(row_id, None if row_id % 3 == 1 else row_id) for row_id in range(90)],
        "id int, value int",
    )
    duplicates_df = quality.NoDuplicates("repeat", "id").violations(df)
    assert "_slice" in get_physical_plan(duplicates_df)
    assert collect_sorted_rows(duplicates_df, "id") == [
        (row_id,) for row_id in range(4, 90, 3)
    ]


def test_unique_check_returns_duplicate_keys_with_counts(codes):
    assert collect_sorted_rows(
        quality.Unique("key", ["known"]).violations(codes.union(codes))
    ) == [("a", 2), ("ab", 4)]


def test_row_level_checks_and_row_count_share_single_scan(spark):
    report_df = quality.build_quality_report(
        spark.range(10), [quality.positive("a", "id"), quality.not_null("b", "id")]
    )
    assert get_physical_plan(report_df).count("Range") == 1
    assert collect_sorted_rows(report_df) == [
        ("a", 10, 1, "WARNING"),
        ("b", 10, 0, "OK"),
    ]


def test_add_failed_checks_lists_all_failures_per_row(lines):
    checks = [
        quality.positive("z", "amount"),
        quality.NoDuplicates("r", "id"),
        quality.max_length("a", "code", 2),
    ]
    failures_per_row = collect_sorted_rows(
        quality.add_failed_checks(lines, checks, "failed"), "id", "failed"
    )
    assert failures_per_row == [(1, []), (2, ["r"]), (3, []), (4, ["a", "z"]), (5, [])]


def test_invalid_row_fails_only_its_own_partition(lines, codes):
    validation_df = quality.validate_partitions(
        lines, [quality.ForeignKey("orphans", "code", codes, "known")], "day"
    )
    assert collect_sorted_rows(validation_df) == [
        ("mon", 2, 0, True),
        ("thu", 1, 0, True),
        ("tue", 1, 0, True),
        ("wed", 1, 1, False),
    ]


def test_failing_model_tests_are_logged_without_raising(warehouse, lines):
    model_tests = ModelTests(
        lines, [quality.Unique("days", ["day"]), quality.Unique("ids", ["id"])]
    )
    assert report_tests(warehouse.log, [model_tests]) == {"days": 1, "ids": 0}
    assert collect_sorted_rows(warehouse.log.read(), "step_name", "status") == [
        ("test days", "error"),
        ("test ids", "success"),
    ]


def test_source_at_exactly_max_age_is_fresh(frame):
    now = datetime(2026, 3, 8, 12)
    max_age = timedelta(hours=24)
    rows_by_source = {
        "edge": [(now - max_age,)],
        "old": [(now - max_age - timedelta(microseconds=1),)],
        "empty": [],
    }
    sources = {
        name: (frame(rows, "at timestamp_ntz"), "at")
        for name, rows in rows_by_source.items()
    }
    results = collect_sorted_rows(
        quality.check_freshness(sources, now, max_age), "source_name", "is_stale"
    )
    assert results == [("edge", False), ("empty", True), ("old", True)]
