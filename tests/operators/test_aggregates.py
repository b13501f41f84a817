import math
import random

import pytest
from pyspark.sql.functions import col

from martspark.operators import aggregates, cleaning
from martspark.operators.regression import fit_median_regression
from tests.helpers import get_physical_plan, collect_sorted_rows


def test_rollup_level_distinguishes_null_group_from_grand_total(frame):
    df = frame(
        [("a", 1, 5), ("a", 1, -2), (None, 1, 7), (None, None, 1)],
        "region string, customer int, amount int",
    )
    metrics = [
        aggregates.Total("refunds", "amount", "bigint", where=col("amount") < 0),
        aggregates.DistinctCount("customers", "customer"),
        aggregates.Formula("both", col("refunds") + col("customers")),
    ]
    expected = [(0, None, -2, 1, -1), (1, None, 0, 1, 1), (1, "a", -2, 1, -1)]
    assert (
        collect_sorted_rows(aggregates.rollup_metrics(df, metrics, ["region"]))
        == expected
    )


def test_share_is_null_when_total_is_zero(frame):
    assert collect_sorted_rows(
        aggregates.add_share_of_total(frame([(-2,), (2,)], "n bigint"), "n", "share")
    ) == [(-2, None), (2, None)]


def test_profile_stddev_is_null_for_single_finite_value(frame):
    df = frame([(2.0,), (math.nan,), (math.inf,), (None,)], "x double")
    assert collect_sorted_rows(aggregates.profile_columns(df, ["x"])) == [
        ("x", 1, 3, 2.0, None, 2.0, 2.0)
    ]


def test_imputes_missing_values_with_frequency_weighted_mean(frame):
    df = frame([("1",), ("1",), (" 4.0 ",), ("many",), (None,)], "text string")
    imputed_rows = collect_sorted_rows(
        cleaning.impute_mean(df, "text", "value", "filled"), "value", "filled"
    )
    assert imputed_rows == [
        (1.0, False),
        (1.0, False),
        (2.0, True),
        (2.0, True),
        (4.0, False),
    ]


def test_parses_json_once_for_multiple_fields(spark):
    json_df = spark.range(3).selectExpr("to_json(struct(id AS a, id AS b)) AS text")
    parsed_df = cleaning.parse_json_column(
        json_df, "text", "a: string, b: string", "doc"
    )
    assert (
        get_physical_plan(
            parsed_df.filter("doc.a IS NOT NULL").select("doc.a", "doc.b")
        ).count("from_json")
        == 1
    )


def test_explode_pads_short_and_null_arrays_with_nulls(frame):
    df = frame(
        [(["x", "y"], [1], None), ([], [1], [2])],
        "days array<string>, a array<int>, b array<int>",
    )
    exploded_df = cleaning.explode_parallel_arrays(
        df, {"day": "days", "first": "a", "second": "b"}, "at"
    )
    assert collect_sorted_rows(exploded_df, "at", "day", "first", "second") == [
        (0, "x", 1, None),
        (1, "y", None, None),
    ]


def test_median_regression_is_robust_to_outliers_and_constant_values(frame):
    rng = random.Random(2)
    points = [
        (x, y, 3 + 2.5 * x + 0.4 * y)
        for x, y in ((rng.uniform(0, 9), rng.uniform(0, 30)) for _ in range(900))
    ]
    points += [(1e300, 5.0, 9.0)] * 40 + [
        (rng.uniform(0, 9), 5.0, 45.0) for _ in range(60)
    ]
    df = frame(points, "x double, y double, price double")
    model = fit_median_regression(df, ["x", "y"], "price")
    assert (model.intercept, *model.slopes.values()) == pytest.approx(
        (3, 2.5, 0.4), abs=0.02
    )
    assert all(
        math.isfinite(prediction)
        for (prediction,) in df.select(model.predict()).collect()
    )


def test_median_regression_handles_empty_and_single_row_input(frame):
    schema = "x double, price double"
    assert fit_median_regression(frame([], schema), ["x"], "price") is None
    assert fit_median_regression(
        frame([(2.0, 7.0)], schema), ["x"], "price"
    ).intercept == pytest.approx(7.0)
