"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in a single task, and an unpartitioned window does so for the whole
table. ``GroupOrder`` first estimates the group sizes and uses a standard window if all are small. Otherwise
it splits large groups into slices (ranges of the sort order), evaluates the window within each slice, and
adjusts the results using per-slice aggregates. Both strategies produce the same exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from martspark.functions.columns import ColumnOrName, as_column
from martspark.operators.dedup import first_per_key, top_n_per_key
from martspark.operators.joins import lookup_join
from martspark.operators.slicing import (
    SLICE_COLUMN,
    SlicePlan,
    plan_slices,
    to_sort_struct,
)
from martspark.runtime import materialize


@dataclass(frozen=True, eq=False)
class GroupOrder:
    """An ascending window ordering, partitioned by ``by``, or global if ``by`` is empty.

    Instantiate it directly only when groups are known to be small, such as one row per calendar day.
    Otherwise use :meth:`measured`.
    """

    by: Sequence[str]
    order_by: Sequence[ColumnOrName]
    slicing: SlicePlan | None = None

    @classmethod
    def measured(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order_by: Sequence[ColumnOrName],
        row_count: int | None = None,
    ) -> GroupOrder:
        """Create an ordering that slices any group a sample of ``df`` shows to be too large for one task.

        The result is also valid for any subset of ``df``, so pass the superset that is cheapest to compute.
        """
        return cls(by, order_by, plan_slices(df, by, order_by, row_count))

    def number(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add consecutive row numbers within each group, starting at 1."""
        return self._add_up(
            df,
            output_column,
            row_number().over(self._window()).cast("bigint"),
            count("*"),
        )

    def running_total(
        self, df: DataFrame, value: ColumnOrName, output_column: str
    ) -> DataFrame:
        """Add the cumulative sum of ``value``, including the current row and any rows tied with it."""
        return self._add_up(
            df, output_column, F.sum(value).over(self._window()), F.sum(value)
        )

    def rank(
        self, df: DataFrame, output_column: str, *, dense: bool = False
    ) -> DataFrame:
        """Rank rows starting at 1. Ties share a rank and leave a gap after it unless ``dense`` is set."""
        if self.slicing is None:
            rank = dense_rank() if dense else F.rank()
            return df.withColumn(
                output_column, rank.over(self._window()).cast("bigint")
            )
        # Tied rows cannot be split across slices, so rank each distinct sort key once and join the ranks back.
        keyed_df = df.withColumn("_tie", self._place())
        fields = [
            col("_tie")[field] for field in keyed_df.schema["_tie"].dataType.names
        ]
        ties = keyed_df.groupBy("_tie").agg(
            (lit(1) if dense else count("*")).alias("_size")
        )
        tie_order = replace(self, order_by=fields[len(self.by) :])
        totals = tie_order.running_total(
            ties.withColumns(dict(zip(self.by, fields))), "_size", output_column
        )
        ranks = totals.select(
            "_tie", (col(output_column) - col("_size") + 1).alias(output_column)
        )
        return lookup_join(keyed_df, ranks, ["_tie"]).drop("_tie")

    def previous(
        self, df: DataFrame, value: ColumnOrName, output_column: str
    ) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for a group's first row. The order must have no ties."""
        return self._neighbour(df, value, output_column, lag, max_by)

    def following(
        self, df: DataFrame, value: ColumnOrName, output_column: str
    ) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for a group's last row. The order must have no ties."""
        return self._neighbour(df, value, output_column, lead, min_by)

    def carry_forward(
        self, df: DataFrame, value: ColumnOrName, output_column: str
    ) -> DataFrame:
        """Forward-fill ``value`` with the last non-null value up to and including the current row."""
        value = as_column(value)
        cumulative_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._scan(
            df,
            output_column,
            inside_slice=last(value, ignorenulls=True).over(cumulative_window),
            summary=max_by(
                value, when(value.isNotNull(), to_sort_struct(self.order_by))
            ),
            from_other_slices=lambda summary, window: last(
                summary, ignorenulls=True
            ).over(_preceding_window(window)),
            combine=coalesce,
        )

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows on the group and sort keys."""
        if self.slicing is not None:
            return first_per_key(df, [*self.by, *self.order_by], self.order_by)
        # For small groups, this shares its shuffle and sort with downstream windows.
        is_duplicate = self._place().eqNullSafe(lag(self._place()).over(self._window()))
        return (
            df.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if slicing is in use, since a sliced window reads its input twice."""
        return df if self.slicing is None else materialize(df, "window").rows

    def _add_up(
        self,
        df: DataFrame,
        output_column: str,
        inside_slice: Column,
        slice_total: Column,
    ) -> DataFrame:
        return self._scan(
            df,
            output_column,
            inside_slice=inside_slice,
            summary=slice_total,
            from_other_slices=lambda summary, window: F.sum(summary).over(
                _preceding_window(window)
            ),
            combine=lambda local_total, offset: coalesce(
                local_total + offset, local_total, offset
            ),
        )

    def _neighbour(
        self,
        df: DataFrame,
        value: ColumnOrName,
        output_column: str,
        offset_fn: Callable[[ColumnOrName], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if self.slicing is None:
            return df.withColumn(output_column, offset_fn(value).over(self._window()))
        # Wrap the value in a struct to distinguish a null value from having no adjacent row in the slice.
        value_struct = to_sort_struct([value])
        return self._scan(
            df,
            output_column,
            inside_slice=offset_fn(value_struct).over(self._window()),
            summary=boundary_agg(value_struct, to_sort_struct(self.order_by)),
            from_other_slices=lambda summary, window: offset_fn(summary).over(window),
            combine=lambda local_value, carryover: coalesce(local_value, carryover)[
                "c0"
            ],
        )

    def _scan(
        self,
        df: DataFrame,
        output_column: str,
        *,
        inside_slice: Column,
        summary: Column,
        from_other_slices: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if self.slicing is None:
            return df.withColumn(output_column, inside_slice)
        sliced_df = self.slicing.assign(df, self.by, self.order_by)
        group_key = to_sort_struct(self.by).alias("_group")
        summaries = (
            sliced_df.filter(self.slicing.is_cut(self.by))
            .groupBy(SLICE_COLUMN, *self.by)
            .agg(summary.alias("_summary"))
        )
        carryover = from_other_slices(
            col("_summary"), Window.partitionBy(*self.by).orderBy(SLICE_COLUMN)
        )
        # Safe to broadcast: one row per slice of a split group, at most 2 * MAX_SLICES regardless of input size.
        corrections = broadcast(
            summaries.select(group_key, SLICE_COLUMN, carryover.alias("_carried"))
        )
        return (
            sliced_df.withColumn("_own", inside_slice)
            .select("*", group_key)
            .join(corrections, ["_group", SLICE_COLUMN], "left")
            .select(
                *df.columns, combine(col("_own"), col("_carried")).alias(output_column)
            )
        )

    def _window(self) -> WindowSpec:
        partition_keys = (
            [*self.by] if self.slicing is None else [*self.by, SLICE_COLUMN]
        )
        return Window.partitionBy(*partition_keys).orderBy(*self.order_by)

    def _place(self) -> Column:
        return to_sort_struct([*self.by, *self.order_by])


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group in ascending order, numbered from 1, for any ``n``.

    If ``n`` is too large for Spark to apply its window group limit before the shuffle, large groups are sliced.
    """
    if n <= int(
        df.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold", "1000"
        )
    ):
        return top_n_per_key(df, by, order_by, n, rank_column)
    ranked_df = GroupOrder.measured(df, by, order_by).number(df, rank_column)
    return ranked_df.filter(col(rank_column) <= n).withColumn(
        rank_column, col(rank_column).cast("int")
    )


def global_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
