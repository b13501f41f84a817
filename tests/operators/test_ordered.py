"""Verify that sliced window operations return exactly the same results as standard windows."""

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from martspark.operators.ordered import GroupOrder, global_top_n
from martspark.operators.slicing import SMALL_GROUP_SETTING, SLICE_COLUMN
from martspark.runtime import session_setting
from tests.helpers import get_physical_plan, collect_sorted_rows

TOTAL_ORDER = ["at", "weight", "id"]
ORDER_WITH_TIES = ["at", "weight"]
OPERATIONS = {
    "number": (TOTAL_ORDER, lambda order, df: order.number(df, "out")),
    "previous": (TOTAL_ORDER, lambda order, df: order.previous(df, "value", "out")),
    "following": (TOTAL_ORDER, lambda order, df: order.following(df, "value", "out")),
    "carry_forward": (
        TOTAL_ORDER,
        lambda order, df: order.carry_forward(df, "value", "out"),
    ),
    "running_total": (
        ORDER_WITH_TIES,
        lambda order, df: order.running_total(df, "value", "out"),
    ),
    "rank": (ORDER_WITH_TIES, lambda order, df: order.rank(df, "out")),
    "dense_rank": (
        ORDER_WITH_TIES,
        lambda order, df: order.rank(df, "out", dense=True),
    ),
}


@pytest.fixture
def skewed(frame):
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 6 + list("abcdefghijklmnop")
    timestamps = [
        None,
        *(datetime(2026, 3, 8, 2, 30, 0, micros) for micros in range(4)),
    ]
    weights = [None, -0.5, 0.0, math.inf, math.nan]
    values = [None] * 12 + [-3, 1, 8]
    records = [
        (row_id, *map(rng.choice, (keys, timestamps, weights, values)))
        for row_id in range(400)
    ]
    return frame(
        records, "id int, key string, at timestamp_ntz, weight double, value int"
    )


@pytest.mark.parametrize("by", [[], ["key"]], ids=["whole_table", "per_key"])
@pytest.mark.parametrize("operation", OPERATIONS)
def test_sliced_window_matches_unsliced_window(skewed, tiny_slices, operation, by):
    order_by, apply_operation = OPERATIONS[operation]
    sliced_order = GroupOrder.measured(skewed, by, order_by)
    assert sliced_order.slicing is not None
    assert collect_sorted_rows(
        apply_operation(sliced_order, skewed), "id", "out"
    ) == collect_sorted_rows(
        apply_operation(GroupOrder(by, order_by), skewed), "id", "out"
    )


@pytest.mark.parametrize("operation", ["number", "previous", "following"])
def test_sliced_window_handles_subset_with_empty_slices(skewed, tiny_slices, operation):
    order_by, apply_operation = OPERATIONS[operation]
    subset_df = skewed.filter("value = 8")
    sliced_order = GroupOrder.measured(skewed, ["key"], order_by)
    unsliced_order = GroupOrder(["key"], order_by)
    assert collect_sorted_rows(
        apply_operation(sliced_order, subset_df), "id", "out"
    ) == collect_sorted_rows(apply_operation(unsliced_order, subset_df), "id", "out")


def test_only_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    )
    with session_setting(spark, SMALL_GROUP_SETTING, "1000"):
        slicing = GroupOrder.measured(df, ["key"], ["id"]).slicing
    slice_sizes_df = (
        slicing.assign(df, ["key"], ["id"]).groupBy("key", SLICE_COLUMN).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 1500
    assert collect_sorted_rows(
        slice_sizes_df.filter(col(SLICE_COLUMN) > 0).select("key").distinct()
    ) == [(-1,)]


def test_large_groups_without_skew_are_not_sliced(spark, tiny_slices):
    assert (
        GroupOrder.measured(
            spark.range(10_000).selectExpr("id", "id % 50 AS key"), ["key"], ["id"]
        ).slicing
        is None
    )


def test_small_groups_use_unsliced_window_with_single_shuffle(skewed):
    order = GroupOrder.measured(skewed, ["key"], TOTAL_ORDER)
    plan = get_physical_plan(
        order.previous(order.without_copies(skewed), "value", "out")
    )
    assert order.slicing is None
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("small_group_rows", ["5", "100000"])
def test_removes_duplicates(spark, frame, small_group_rows):
    df = frame(
        [("a", 1)] * 40 + [("a", 2), ("a", None), ("a", None), (None, 1)],
        "key string, at int",
    )
    with session_setting(spark, SMALL_GROUP_SETTING, small_group_rows):
        deduplicated_df = GroupOrder.measured(df, ["key"], ["at"]).without_copies(df)
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 1),
        ("a", None),
        ("a", 1),
        ("a", 2),
    ]


def test_global_top_n_avoids_full_sort(spark):
    top_df = global_top_n(spark.range(1000), [desc("id")], 2, "place")
    assert collect_sorted_rows(top_df) == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
