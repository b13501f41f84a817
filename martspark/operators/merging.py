"""Upsert, insert, update, delete and merge as functions from the old rows to the new ones.

``stored`` may be ``None`` for a table that has not been loaded yet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from martspark.functions.columns import holds
from martspark.operators.dedup import first_per_key, last_per_key, hash_prefixed_keys
from martspark.operators.quality import DataQualityError, Unique
from martspark.runtime import materialize

FIRST_SEEN = "first_seen"


def upsert(
    stored: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    batch_wins: bool = False,
) -> DataFrame:
    """One whole row per key: the greatest in ``order_by``, whether it is stored or in the batch.

    Batches may therefore be applied in any order and any number of times. With ``batch_wins`` any row
    of the batch replaces the stored one, for sources whose order starts anew in every batch.
    """
    if stored is None:
        return last_per_key(batch, keys, order_by)
    both = stored.withColumn("_is_new", lit(False)).unionByName(
        batch.withColumn("_is_new", lit(True))
    )
    precedence = ["_is_new", *order_by] if batch_wins else [*order_by, "_is_new"]
    return last_per_key(both, keys, precedence).drop("_is_new")


def upsert_columns(
    stored: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    insert_only: Sequence[str],
) -> DataFrame:
    """Like :func:`upsert`, but the ``insert_only`` columns keep the values of the key's first row.

    That row's place in the order is kept in ``first_seen``, so batches may still come in any order.
    """
    rows = batch.withColumn(FIRST_SEEN, struct(*order_by))
    kept = [*insert_only, FIRST_SEEN]
    updated = [column for column in rows.columns if column not in (*keys, *kept)]
    both = rows if stored is None else stored.unionByName(rows)
    merged = both.groupBy(*hash_prefixed_keys(keys)).agg(
        min_by(struct(*kept), FIRST_SEEN).alias("_first"),
        max_by(struct(*updated), struct(*order_by)).alias("_last"),
    )
    return merged.select(*keys, "_first.*", "_last.*").select(rows.columns)


def select_new_rows(
    stored: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """What to append so that stored keys never change: the first row of each key not stored yet."""
    firsts = first_per_key(batch, keys, order_by)
    return (
        firsts
        if stored is None
        else firsts.join(stored, list(keys), "left_anti").select(batch.columns)
    )


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Assign new values where the condition is true. Every expression sees the old values."""
    types = {field.name: field.dataType for field in rows.schema}
    return rows.withColumns(
        {
            name: when(condition, value.cast(types[name])).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows for which the condition is true. Where it is null the row stays."""
    return rows.filter(~holds(condition))


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Give matched rows the source's other columns, nulls included, and insert the unmatched ones.

    Columns that the source lacks stay as they are, and are null in inserted rows. A source that has a
    key twice is refused, since the outcome would depend on chance.
    """
    # Once stored, the source has a known size, and the target is not shuffled to meet a small one.
    source = materialize(source, "merge_source").rows
    repeated = Unique("merge_key", keys).violations(source).first()
    if repeated is not None:
        raise DataQualityError(f"The merge source repeats a key: {repeated.asDict()}")
    on = list(keys)
    assigned = [column for column in source.columns if column not in keys]
    joined = target.join(
        source.select(*keys, struct(*assigned).alias("_source")), on, "left"
    )
    new_values = {column: col("_source")[column] for column in assigned}
    updated = update_where(joined, col("_source").isNotNull(), new_values).select(
        target.columns
    )
    inserted = source.join(
        target.select(on).join(source, on, "left_semi"), on, "left_anti"
    )
    return updated.unionByName(inserted, allowMissingColumns=True)
