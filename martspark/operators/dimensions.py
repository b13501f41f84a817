"""Build dimensions, assign surrogate keys and resolve those keys for fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    to_json,
)

from martspark.functions.columns import ColumnOrName, all_not_null, nulls_last
from martspark.operators.dedup import first_per_key
from martspark.operators.joins import lookup_join
from martspark.operators.ordered import GroupOrder
from martspark.runtime import literal_table, materialize

UNKNOWN_KEY = -1

OnMissing = Literal["drop", "fail", "null", "unknown"]


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension derived from a denormalized source.

    There is one member per distinct non-null ``natural_key``. The surrogate ``key`` is assigned
    in order of ``sort_by`` (nulls last), then the natural key.
    """

    name: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def narrowed_to(self, *attributes: str) -> Dimension:
        """Return a copy with only the given attributes, so that fewer columns are read."""
        return replace(self, attributes=attributes)

    def members(self, source: DataFrame, first_by: str | None = None) -> DataFrame:
        """Return one row per member, without surrogate keys.

        Conflicting attributes are taken from the member's row with the lowest ``first_by``, which is
        required unless the dimension has no attributes.
        """
        valid_df = source.filter(all_not_null(self.natural_key))
        if not self.attributes:
            return valid_df.select(*self.natural_key).distinct()
        # A hash aggregate reduces the source to its few distinct variants, so only those are sorted.
        variants_df = valid_df.groupBy(*self.natural_key, *self.attributes).agg(
            F.min(first_by).alias(first_by)
        )
        return first_per_key(variants_df, self.natural_key, [first_by]).drop(first_by)

    def with_keys(self, members_df: DataFrame, start: int = 1) -> DataFrame:
        return assign_surrogate_keys(
            members_df, self.key, [*self.sort_by, *self.natural_key], start
        )

    def build(self, source: DataFrame, first_by: str | None = None) -> DataFrame:
        """Return the members with surrogate keys, which are deterministic for a given source."""
        return self.with_keys(self.members(source, first_by))

    def new_members(
        self, existing_df: DataFrame | None, members_df: DataFrame
    ) -> DataFrame:
        """Return the members missing from ``existing_df``, with surrogate keys that continue its sequence."""
        if existing_df is None:
            return self.with_keys(members_df)
        new_df = members_df.join(existing_df, list(self.natural_key), "left_anti")
        return self.with_keys(new_df, next_surrogate_key(existing_df, self.key))


def assign_surrogate_keys(
    df: DataFrame, key_col: str, order_by: Sequence[ColumnOrName], start: int = 1
) -> DataFrame:
    """Prepend a gapless ``key_col`` sequence from ``start``, in ascending ``order_by`` order with nulls last.

    The input is materialized first. This provides the row count and avoids computing a large table twice,
    once to split it into ranges and again to number the rows.
    """
    materialized_df, row_count = materialize(df, key_col)
    numbered_df = GroupOrder.measured(
        materialized_df, [], nulls_last(*order_by), row_count
    ).number(materialized_df, key_col)
    return numbered_df.select((col(key_col) + (start - 1)).alias(key_col), *df.columns)


def next_surrogate_key(dimension_df: DataFrame, key_col: str) -> int:
    """Return the next available surrogate key for the dimension."""
    return max(dimension_df.agg(F.max(key_col)).first()[0] or 0, 0) + 1


def with_unknown_member(dimension_df: DataFrame, key_col: str) -> DataFrame:
    """Add the unknown member for unmatched facts. Its natural key is null, so it never matches a lookup."""
    unknown_df = literal_table(
        dimension_df.sparkSession, [(UNKNOWN_KEY,)], f"{key_col} bigint"
    )
    return dimension_df.unionByName(unknown_df, allowMissingColumns=True)


def resolve_surrogate_keys(
    df: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    on_missing: OnMissing = "drop",
) -> DataFrame:
    """Add each dimension's surrogate key by looking up its natural key.

    Depending on ``on_missing``, an unmatched row is dropped, fails the job, or gets a null key or ``UNKNOWN_KEY``.
    """
    if on_missing not in ("drop", "fail", "null", "unknown"):
        raise ValueError(f"Unknown choice for unmatched keys: {on_missing!r}.")
    for dimension, members_df in dimensions.items():
        keys_df = members_df.select(dimension.key, *dimension.natural_key)
        df = lookup_join(
            df,
            keys_df,
            dimension.natural_key,
            "inner" if on_missing == "drop" else "left",
        )
        if on_missing == "unknown":
            df = df.withColumn(dimension.key, coalesce(dimension.key, lit(UNKNOWN_KEY)))
        elif on_missing == "fail":
            natural_key_json = to_json(struct(*dimension.natural_key))
            error_expr = raise_error(
                concat(lit(f"No {dimension.name} member for "), natural_key_json)
            )
            df = df.withColumn(dimension.key, coalesce(dimension.key, error_expr))
    return df


def snowflake_dimension(
    dimension_df: DataFrame, lookups: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace dimension attributes with foreign keys to their lookup tables, keeping unmatched members."""
    natural_key_cols = [column for lookup in lookups for column in lookup.natural_key]
    return resolve_surrogate_keys(dimension_df, lookups, on_missing="null").drop(
        *natural_key_cols
    )
