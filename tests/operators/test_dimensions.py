from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from martspark.operators import calendars
from martspark.operators.dimensions import (
    Dimension,
    assign_surrogate_keys,
    resolve_surrogate_keys,
    with_unknown_member,
)
from martspark.operators.integrity import (
    KeyedTable,
    count_key_violations,
    validate_keys,
)
from martspark.operators.quality import DataQualityError
from tests.helpers import get_physical_plan, collect_sorted_rows

SHOP_DIMENSION = Dimension("shop", "shop_key", ("shop",), ("city",), sort_by=("city",))
SOURCE_SCHEMA = "line int, shop string, city string"


def test_member_attributes_come_from_first_row_and_nulls_sort_last(frame):
    source_df = frame(
        [(2, "a", "X"), (1, "a", None), (3, "b", "Z"), (4, "B", "Z"), (5, None, "Q")],
        SOURCE_SCHEMA,
    )
    assert collect_sorted_rows(SHOP_DIMENSION.build(source_df, "line")) == [
        (1, "B", "Z"),
        (2, "b", "Z"),
        (3, "a", None),
    ]


def test_new_members_continue_surrogate_key_sequence(frame):
    existing_df = with_unknown_member(
        SHOP_DIMENSION.build(frame([(1, "m", "X")], SOURCE_SCHEMA), "line"),
        SHOP_DIMENSION.key,
    )
    members_df = SHOP_DIMENSION.members(
        frame([(1, "m", "moved"), (2, "a", "X")], SOURCE_SCHEMA), "line"
    )
    assert collect_sorted_rows(SHOP_DIMENSION.new_members(existing_df, members_df)) == [
        (2, "a", "X")
    ]


def test_large_table_gets_contiguous_surrogate_keys_without_single_partition(spark):
    keyed_df = assign_surrogate_keys(
        spark.range(250_000).selectExpr("-id AS value"), "key", ["value"], start=10
    )
    assert keyed_df.filter("key <> 250009 + value").isEmpty()
    assert "hashpartitioning(_slice" in get_physical_plan(keyed_df)


@pytest.mark.parametrize(
    ("on_missing", "expected"),
    [("drop", [(1, 1)]), ("null", [(1, 1), (2, None)]), ("unknown", [(1, 1), (2, -1)])],
)
def test_unmatched_facts_follow_on_missing_policy(frame, on_missing, expected):
    facts_df = frame([(1, "a"), (2, "x")], "line int, shop string")
    members_df = frame([(1, "a")], "shop_key long, shop string")
    assert (
        collect_sorted_rows(
            resolve_surrogate_keys(facts_df, {SHOP_DIMENSION: members_df}, on_missing),
            "line",
            "shop_key",
        )
        == expected
    )


def test_unmatched_fact_raises_with_fail_policy(frame):
    facts_df = frame([("x",)], "shop string")
    members_df = frame([(1, "a")], "shop_key long, shop string")
    with pytest.raises(SparkRuntimeException, match='No shop member for {"shop":"x"}'):
        resolve_surrogate_keys(facts_df, {SHOP_DIMENSION: members_df}, "fail").collect()


def test_counts_key_violations_per_table(frame):
    tables = {
        "shop": KeyedTable(
            frame([(1,), (1,), (2,), (None,)], "shop_key int"), "shop_key"
        ),
        "sale": KeyedTable(
            frame([(1, 2), (2, 9), (3, 9), (4, None)], "id int, shop_key long"),
            "id",
            {"shop_key": "shop"},
        ),
    }
    assert collect_sorted_rows(count_key_violations(tables)) == [
        ("sale", 0, 0, 0),
        ("shop", 1, 1, 1),
    ]
    with pytest.raises(DataQualityError, match="shop"):
        validate_keys(tables)


def test_date_dimension_uses_iso_weeks_across_year_boundary(spark):
    dates_df = calendars.build_date_dimension(
        calendars.generate_date_range(spark, date(2026, 12, 31), date(2027, 1, 4))
    )
    assert collect_sorted_rows(
        dates_df, "date_key", "iso_week", "day_name", "is_weekend"
    ) == [
        (20261231, 53, "Thursday", False),
        (20270101, 53, "Friday", False),
        (20270102, 53, "Saturday", True),
        (20270103, 53, "Sunday", True),
        (20270104, 1, "Monday", False),
    ]


def test_date_range_is_empty_when_start_is_after_end(spark):
    assert calendars.generate_date_range(
        spark, date(2026, 1, 5), date(2026, 1, 1)
    ).isEmpty()
