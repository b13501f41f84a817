"""Range-partition groups that are too large for one task into slices by sort key.

Slice boundaries are sampled and affect only how the work is distributed, never the result. They are embedded
in the query plan as literals, so a retried task assigns every row to the same slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    from_json,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from martspark.functions.columns import ColumnOrName, as_column

SMALL_GROUP_SETTING = "spark.martspark.window.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 20_000
MAX_SLICES = 16_384
SLICE_COLUMN = "_slice"

_SAMPLES_PER_SLICE = 20
_SEED = 7
_BOUNDARY_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_sort_struct(columns: Sequence[ColumnOrName]) -> Column:
    """Pack the columns into a struct with fields ``c0``, ``c1``, etc. It sorts like the columns, nulls first."""
    fields = [as_column(column) for column in columns] or [lit(0)]
    return struct(*(field.alias(f"c{i}") for i, field in enumerate(fields)))


@dataclass(frozen=True, eq=False)
class SlicePlan:
    """Sorted slice boundaries (group and sort keys of sampled rows, as JSON) and the hashes of the split groups."""

    cuts: Sequence[str]
    cut_type: StructType
    cut_groups: Sequence[int]

    def is_cut(self, by: Sequence[str]) -> Column:
        """Return a predicate that is true for rows whose group is split into multiple slices."""
        if not by:
            return lit(True)
        keys = ", ".join(f"`{key}`" for key in by)
        hashes = ", ".join(f"{group_hash}L" for group_hash in self.cut_groups)
        return expr(f"xxhash64({keys}) IN ({hashes})")

    def assign(
        self, df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row, or 0 if its group is not split."""
        slice_id = col(SLICE_COLUMN)
        df = df.withColumns(
            {
                "_place": when(self.is_cut(by), to_sort_struct([*by, *order_by])),
                SLICE_COLUMN: lit(0),
            }
        )
        # Binary search, unrolled into one projection per step so that whole-stage codegen can compile it.
        for stride in (
            2**power for power in reversed(range(len(self.cuts).bit_length()))
        ):
            # Only these boundaries can be probed in this step, so each appears in the query plan once.
            pivots = self._literal(self.cuts[stride - 1 :: 2 * stride])
            is_at_or_after_pivot = get(pivots, slice_id) <= col("_place")
            df = df.withColumn(
                SLICE_COLUMN, slice_id * 2 + when(is_at_or_after_pivot, 1).otherwise(0)
            )
        return df.drop("_place")

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries)}]"),
            ArrayType(self.cut_type),
            _BOUNDARY_JSON_OPTIONS,
        )


def plan_slices(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    row_count: int | None = None,
) -> SlicePlan | None:
    """Plan slices for groups larger than one task's even share of ``df``, or return ``None`` if there are none.

    Groups of a few thousand rows are not worth splitting. Passing a known ``row_count`` can skip size estimation.
    """
    conf = df.sparkSession.conf
    small_group_rows = int(conf.get(SMALL_GROUP_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_group_rows = row_count
    if row_count is None or (by and row_count > small_group_rows):
        max_group_rows, row_count = _estimate_group_sizes(
            df, by, min(1.0, _SAMPLES_PER_SLICE / small_group_rows)
        )
    if max_group_rows <= max(small_group_rows, row_count / num_partitions):
        return None
    # Use several slices per partition to reduce the skew caused by slices hashing to the same partition.
    num_slices = min(
        4 * math.ceil(row_count / small_group_rows), 8 * num_partitions, MAX_SLICES
    )
    return _sample_boundaries(
        df,
        by,
        order_by,
        num_slices,
        min(1.0, _SAMPLES_PER_SLICE * num_slices / row_count),
    )


def _group_hash(by: Sequence[str]) -> Column:
    return xxhash64(*by) if by else lit(0)


def _estimate_group_sizes(
    df: DataFrame, by: Sequence[str], fraction: float
) -> tuple[float, float]:
    """Estimate the size of the largest group and the total row count from a sample."""
    group_sizes = (
        df.select(*by).sample(fraction=fraction, seed=_SEED).groupBy(*by).count()
    )
    max_size, total_size = group_sizes.agg(F.max("count"), F.sum("count")).first()
    return (max_size or 0) / fraction, (total_size or 0) / fraction


def _sample_boundaries(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    num_slices: int,
    fraction: float,
) -> SlicePlan | None:
    """Pick evenly spaced boundaries from a sorted sample whose size depends only on the number of slices."""
    key_struct = struct(
        to_sort_struct([*by, *order_by]).alias("place"), _group_hash(by).alias("group")
    )
    sample_df = df.sample(fraction=fraction, seed=_SEED).agg(
        sort_array(collect_list(key_struct)).alias("sample")
    )
    stride = greatest(ceil(size("sample") / num_slices), lit(1)).cast("int")

    def is_boundary(row: Column, index: Column) -> Column:
        return (index % stride == 0) & (
            get("sample", index - stride)["group"] == row["group"]
        )

    bounds_df = sample_df.select(F.filter("sample", is_boundary).alias("cuts")).select(
        "cuts.place", "cuts.group"
    )
    bounds, hashes = bounds_df.select(
        transform("place", lambda x: to_json(x, _BOUNDARY_JSON_OPTIONS)), "group"
    ).first()
    return (
        SlicePlan(
            bounds, bounds_df.schema["place"].dataType.elementType, sorted(set(hashes))
        )
        if hashes
        else None
    )
