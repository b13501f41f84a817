import math
import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lower

from martspark.operators import dedup, joins, sets
from martspark.operators.ordered import top_n_per_group
from martspark.runtime import session_setting
from tests.helpers import get_physical_plan, collect_sorted_rows


def test_last_per_key_keeps_entire_latest_row_and_ranks_nulls_lowest(frame):
    df = frame(
        [("a", 1, "x"), ("a", 2, None), ("a", None, "z"), (None, 1, "n")],
        "key string, at int, value string",
    )
    assert collect_sorted_rows(dedup.last_per_key(df, ["key"], ["at"])) == [
        (None, 1, "n"),
        ("a", 2, None),
    ]


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 3)
    plan = get_physical_plan(dedup.top_n_per_key(df, ["key"], [desc("id")], 3, "place"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("count", [1000, 1001])
def test_top_n_per_group_supports_large_n(spark, tiny_slices, count):
    df = spark.range(2010).selectExpr("id", "id < 2000 AS is_hot")
    top_df = top_n_per_group(df, ["is_hot"], [-df.id], count, "place")
    assert collect_sorted_rows(top_df.filter("is_hot"), "place", "id") == [
        (rank, 2000 - rank) for rank in range(1, count + 1)
    ]
    assert (
        top_df.filter("NOT is_hot").count() == 10
        and dict(top_df.dtypes)["place"] == "int"
    )


def test_deduplication_uses_null_safe_and_nan_safe_equality(frame):
    df = frame(
        [(3, math.nan), (2, math.nan), (5, None), (4, None), (9, 1.0)],
        "id int, value double",
    )
    assert collect_sorted_rows(
        dedup.collapse_duplicates(df, "id"), "id", "record_count"
    ) == [(2, 2), (4, 2), (9, 1)]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    facts_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 10 < 9, 0, id)")
    )
    aggregated_df = (
        spark.range(20_000)
        .groupBy((col("id") % 10_000).alias("key"))
        .agg(F.max("id").alias("detail"))
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with ExitStack() as stack:
        for setting in settings.items():
            stack.enter_context(session_setting(spark, *setting))
        joined_df = joins.lookup_join(facts_df, aggregated_df, ["key"], how).distinct()
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_duplicate_and_null_join_keys_do_not_fan_out_or_drop_rows(frame):
    df = frame([("A",), ("b",), (None,)], "name string")
    lookup_df = frame([("a", 2), ("a", 1), (None, 7)], "key string, value int")
    join_key = lower("name")
    assert collect_sorted_rows(
        joins.lookup_first_match(df, join_key, lookup_df, "key", ["value"])
    ) == [(None, None), ("A", 1), ("b", None)]
    assert collect_sorted_rows(
        joins.flag_matches(df, join_key, lookup_df, "key", "found")
    ) == [(None, False), ("A", True), ("b", False)]
    assert collect_sorted_rows(joins.anti_join(df, join_key, lookup_df, "key")) == [
        (None,),
        ("b",),
    ]


def test_expand_rows_avoids_join(spark):
    expanded_df = joins.expand_rows(spark.range(2), [{"post": "x"}, {"post": "y"}])
    assert collect_sorted_rows(expanded_df) == [(0, "x"), (0, "y"), (1, "x"), (1, "y")]
    assert "Join" not in get_physical_plan(expanded_df)


def test_reconciles_keys_per_source(frame):
    left_df, first_df, second_df = (
        frame([(key,) for key in keys], "k int")
        for keys in ([1, 1, 2, None], [2, 3], [None])
    )
    assert collect_sorted_rows(
        sets.reconcile_keys(
            left_df, {"first": first_df, "second": second_df}, "k", "key"
        )
    ) == [
        ("first", 1, "left_only"),
        ("first", 2, "matched"),
        ("first", 3, "right_only"),
        ("second", 1, "left_only"),
        ("second", 2, "left_only"),
    ]
