"""Validate primary key uniqueness and referential integrity across related tables in one pass."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martspark.operators.quality import DataQualityError
from martspark.operators.sets import union_all


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A DataFrame with an integer primary key and a mapping of foreign key columns to parent tables."""

    rows: DataFrame
    primary_key: str | None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


def count_key_violations(tables: Mapping[str, KeyedTable]) -> DataFrame:
    """Count ``repeated_keys``, ``null_keys`` and ``missing_keys`` for each table with a primary key.

    A key is missing if a foreign key references it but no row has it; null foreign keys are ignored. Each
    table is scanned once and all keys are checked in one aggregation, instead of one join per foreign key.
    """

    def unpivot_keys(name: str, table: KeyedTable) -> DataFrame:
        key_specs = [
            (parent, column, 0) for column, parent in table.foreign_keys.items()
        ]
        key_specs += [(name, table.primary_key, 1)] if table.primary_key else []
        stack_args = ", ".join(
            f"'{table_name}', CAST(`{key}` AS BIGINT), {is_primary}"
            for table_name, key, is_primary in key_specs
        )
        return table.rows.selectExpr(
            f"stack({len(key_specs)}, {stack_args}) AS (table_name, key, held)"
        )

    all_keys_df = union_all(unpivot_keys(*item) for item in tables.items())
    key_counts_df = all_keys_df.groupBy("table_name", "key").agg(
        F.sum("held").alias("held")
    )
    return key_counts_df.groupBy("table_name").agg(
        expr("count_if(key IS NOT NULL AND held > 1) AS repeated_keys"),
        expr("sum(if(key IS NULL, held, 0)) AS null_keys"),
        expr("count_if(key IS NOT NULL AND held = 0) AS missing_keys"),
    )


def validate_keys(tables: Mapping[str, KeyedTable]) -> None:
    """Raise ``DataQualityError`` if any primary key is null or duplicated, or any foreign key is orphaned."""
    violations = (
        count_key_violations(tables)
        .filter("repeated_keys + null_keys + missing_keys > 0")
        .collect()
    )
    if violations:
        raise DataQualityError(
            f"Broken keys: {[violation.asDict() for violation in violations]}"
        )
