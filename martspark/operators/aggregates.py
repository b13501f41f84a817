"""Aggregations that need more than a single ``groupBy``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from martspark.functions.columns import ColumnOrName, as_column, alias_columns
from martspark.functions.numbers import finite_or_null, rounded_ratio
from martspark.runtime import materialize
from martspark.operators.sets import union_all

# 2**14 HyperLogLog registers give a standard error of about 0.8% using 8 KB per group.
_SKETCH_BITS = 14


def add_share_of_total(
    totals: DataFrame, measure: str, output_column: str
) -> DataFrame:
    """Add each row's percentage of the total ``measure``, rounded to one decimal place; null if the total is 0.

    ``totals`` is materialized first so that its source is scanned only once.
    """
    materialized_df = materialize(totals, "totals").rows
    with_grand_total = materialized_df.withColumn(
        "_whole", materialized_df.agg(F.sum(measure)).scalar()
    )
    return with_grand_total.withColumn(
        output_column, rounded_ratio(col(measure) * 100, "_whole", 20, 1)
    ).drop("_whole")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of numeric columns in a single scan.

    Null, NaN and infinite values are counted as missing and excluded from the other statistics.
    """

    def build_profile(column: str) -> Column:
        value = finite_or_null(col(column).cast("double"))
        stats = {
            "column_name": lit(column),
            "value_count": F.count(value),
            "missing_count": F.count("*") - F.count(value),
            "mean_value": avg(value),
            "stddev_value": stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }
        return struct(*alias_columns(stats))

    return df.agg(array(*map(build_profile, columns)).alias("profiles")).select(
        inline("profiles")
    )


@dataclass(frozen=True, eq=False)
class Total:
    """A metric that sums ``value`` over the rows matching ``where``, or is 0 if none match."""

    name: str
    value: ColumnOrName
    data_type: str
    where: Column | None = None


@dataclass(frozen=True, eq=False)
class DistinctCount:
    """A metric that counts the distinct non-null values in the rows matching ``where``."""

    name: str
    value: ColumnOrName
    where: Column | None = None


@dataclass(frozen=True, eq=False)
class Formula:
    """A derived metric that references earlier metrics by column name."""

    name: str
    value: Column


Metric = Total | DistinctCount | Formula


def rollup_metrics(
    df: DataFrame, metrics: Sequence[Metric], levels: Sequence[str]
) -> DataFrame:
    """Compute metrics for the grand total (``level_no`` 0) and for each successive rollup level in ``levels``.

    Totals are rolled up from the finest grain. For each distinct count, values are deduplicated at the finest
    grain before being expanded per level. The values are part of the shuffle key, so no level sends them all
    to a single task.
    """
    level_no = (len(levels) - bit_count(grouping_id())).alias("level_no")
    totals = [metric for metric in metrics if isinstance(metric, Total)]
    distinct_counts = [
        metric for metric in metrics if isinstance(metric, DistinctCount)
    ]

    def apply_filter(metric: Total | DistinctCount) -> Column:
        value = as_column(metric.value)
        return value if metric.where is None else when(metric.where, value)

    def rollup_distinct_count(metric: DistinctCount) -> DataFrame:
        distinct_df = df.select(
            *levels, apply_filter(metric).alias("_value")
        ).distinct()
        return distinct_df.rollup(*levels).agg(
            level_no, count_distinct("_value").alias(metric.name)
        )

    base_df = df.groupBy(*levels).agg(
        F.count("*"),
        *(F.sum(apply_filter(total)).alias(total.name) for total in totals),
    )
    totals_df = base_df.rollup(*levels).agg(
        level_no, *(F.sum(total.name).alias(total.name) for total in totals)
    )
    metrics_df = (
        union_all([totals_df, *map(rollup_distinct_count, distinct_counts)])
        .groupBy("level_no", *levels)
        .agg(
            *(
                coalesce(F.max(total.name), lit(0))
                .cast(total.data_type)
                .alias(total.name)
                for total in totals
            ),
            *(F.max(count.name).alias(count.name) for count in distinct_counts),
        )
    )
    for metric in metrics:
        if isinstance(metric, Formula):
            metrics_df = metrics_df.withColumn(metric.name, metric.value)
    return metrics_df.select("level_no", *levels, *(metric.name for metric in metrics))


def approx_distinct_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    value_column: str,
    count_column: str,
    estimate_column: str,
) -> DataFrame:
    """Compute exact row counts and approximate distinct counts for every combination of the dimensions.

    HyperLogLog sketches are built once at the finest grain and merged for coarser grains, so a value that appears
    in several groups is counted once. A null dimension in the output means all values of that dimension.
    """
    sketches = df.groupBy(*dimensions).agg(
        F.count("*").alias(count_column),
        hll_sketch_agg(value_column, _SKETCH_BITS).alias("_sketch"),
    )
    return sketches.cube(*dimensions).agg(
        F.sum(count_column).alias(count_column),
        hll_sketch_estimate(hll_union_agg("_sketch")).alias(estimate_column),
    )


def summarize_activity(
    events: DataFrame, group_by: Sequence[str], timestamp_column: str
) -> DataFrame:
    """Return ``action_count``, ``first_at``, ``last_at`` and the number of ``active_days`` for each group."""
    daily_df = events.groupBy(
        *group_by, col(timestamp_column).cast("date").alias("_day")
    ).agg(
        F.count("*").alias("action_count"),
        F.min(timestamp_column).alias("first_at"),
        F.max(timestamp_column).alias("last_at"),
    )
    return daily_df.groupBy(*group_by).agg(
        F.sum("action_count").alias("action_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count("_day").alias("active_days"),
    )
