"""Declarative data quality checks, and the reports, quarantines and quality gates built on them.

Files do not enforce constraints, so keys, required values and ranges are validated with queries. Every
check can list its violations and passes when there are none.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from martspark.functions.columns import (
    ColumnOrName,
    all_of,
    all_not_null,
    as_column,
    holds,
    alias_columns,
)
from martspark.functions.dates import timestamp_ntz_literal
from martspark.operators.dedup import collapse_duplicates, with_key_hash
from martspark.operators.joins import flag_matches
from martspark.operators.ordered import GroupOrder
from martspark.operators.sets import union_all, union_sources

_VIOLATION_FLAG = "_broken"


class DataQualityError(Exception):
    """Raised when the data fails a blocking quality check."""


@dataclass(frozen=True, eq=False)
class Check(ABC):
    name: str

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return the records that violate the check."""

    def count_violations(self, df: DataFrame) -> DataFrame:
        """Return the violation count as a single-row, single-column DataFrame."""
        return self.violations(df).agg(count("*"))


class RowCheck(Check):
    """A check that flags each row as valid or invalid."""

    @abstractmethod
    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` that is true for rows that violate the check."""

    def violations(self, df: DataFrame) -> DataFrame:
        return self.mark(df, _VIOLATION_FLAG).filter(_VIOLATION_FLAG).select(df.columns)


@dataclass(frozen=True, eq=False)
class Rule(RowCheck):
    """A row-level predicate. As in a SQL check constraint, a null result passes."""

    condition: Column

    @property
    def broken(self) -> Column:
        return holds(~self.condition)

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        return df.withColumn(flag_column, self.broken)


@dataclass(frozen=True, eq=False)
class ForeignKey(RowCheck):
    """Check that ``key`` exists as ``parent_key`` in ``parent``. Null keys pass unless ``required`` is set."""

    key: ColumnOrName
    parent: DataFrame
    parent_key: ColumnOrName
    required: bool = False

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        flagged_df = flag_matches(
            df, self.key, self.parent, self.parent_key, flag_column
        )
        needs_parent = lit(self.required) | as_column(self.key).isNotNull()
        return flagged_df.withColumn(flag_column, ~col(flag_column) & needs_parent)

    def count_violations(self, df: DataFrame) -> DataFrame:
        key_counts = df.groupBy(as_column(self.key).alias("_value")).count()
        return replace(self, key="_value").violations(key_counts).agg(F.sum("count"))


@dataclass(frozen=True, eq=False)
class NoDuplicates(RowCheck):
    """Check for rows that are identical except for the unique ``id_column``. The row with the lowest ID passes."""

    id_column: str

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        columns = [
            column
            for column in df.columns
            if column != self.id_column and not column.startswith(_VIOLATION_FLAG)
        ]
        hashed_df, dedup_keys = with_key_hash(df, columns)
        numbered_df = GroupOrder.measured(
            hashed_df, dedup_keys, [self.id_column]
        ).number(hashed_df, flag_column)
        return numbered_df.withColumn(flag_column, col(flag_column) > 1).drop("_hash")

    def count_violations(self, df: DataFrame) -> DataFrame:
        return collapse_duplicates(df, self.id_column, "_records").agg(
            F.sum(col("_records") - 1)
        )


@dataclass(frozen=True, eq=False)
class Unique(Check):
    """Check that ``columns`` form a unique key, e.g. to test a table's grain. Keys containing a null pass."""

    columns: Sequence[str]

    def violations(
        self, df: DataFrame, measures: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return each duplicate key with its ``row_count`` and any additional ``measures``."""
        grouped = df.filter(all_not_null(self.columns)).groupBy(*self.columns)
        return grouped.agg(
            count("*").alias("row_count"), *alias_columns(measures or {})
        ).filter("row_count > 1")


def not_null(name: str, *columns: str) -> Rule:
    return Rule(name, all_not_null(columns))


def accepted_values(name: str, column: str, values: Sequence[Any]) -> Rule:
    return Rule(name, col(column).isin(*values))


def in_range(name: str, column: str, min_value: Any, max_value: Any) -> Rule:
    return Rule(name, col(column).between(min_value, max_value))


def positive(name: str, column: str) -> Rule:
    return Rule(name, col(column) > 0)


def max_length(name: str, column: str, max_chars: int) -> Rule:
    return Rule(name, length(column) <= max_chars)


def matches(name: str, column: str, pattern: str) -> Rule:
    """Build a rule requiring the regex ``pattern`` to match anywhere in the value."""
    return Rule(name, col(column).rlike(pattern))


def status_from_violations(violations: ColumnOrName) -> Column:
    return when(as_column(violations) == 0, "OK").otherwise("WARNING")


def count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``rule_name`` and ``violations`` for each check. All ``Rule`` checks share a single scan."""
    rules = [check for check in checks if isinstance(check, Rule)]
    counts = [
        check.count_violations(df)
        .toDF("violations")
        .select(lit(check.name).alias("rule_name"), "violations")
        for check in checks
        if check not in rules
    ]
    if rules:
        rule_counts = [
            struct(
                lit(rule.name).alias("rule_name"),
                count_if(rule.broken).alias("violations"),
            )
            for rule in rules
        ]
        counts.insert(
            0, df.agg(array(*rule_counts).alias("outcomes")).select(inline("outcomes"))
        )
    return union_all(counts).fillna(0)


def build_quality_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``rule_name``, ``rows_checked``, ``violations`` and ``status`` for each check."""
    # An always-failing rule yields the total row count in the same scan as the other rules.
    row_count_rule = Rule("_every_row", lit(False))
    is_total = col("rule_name") == row_count_rule.name
    summary_df = count_violations(df, [*checks, row_count_rule]).agg(
        F.max(when(is_total, col("violations"))).alias("rows_checked"),
        collect_list(when(~is_total, struct("rule_name", "violations"))).alias(
            "one_per_check"
        ),
    )
    report = summary_df.select("rows_checked", inline("one_per_check"))
    return report.select(
        "rule_name",
        "rows_checked",
        "violations",
        status_from_violations("violations").alias("status"),
    )


def _add_violation_flags(
    df: DataFrame, checks: Sequence[RowCheck]
) -> tuple[DataFrame, dict[str, Column]]:
    flags = {}
    for i, check in enumerate(checks):
        df = check.mark(df, f"{_VIOLATION_FLAG}{i}")
        flags[check.name] = col(f"{_VIOLATION_FLAG}{i}")
    return df, flags


def add_failed_checks(
    df: DataFrame, checks: Sequence[RowCheck], output_column: str
) -> DataFrame:
    """Add an array column with the names of the checks each row fails, sorted alphabetically."""
    flagged_df, flags = _add_violation_flags(df, checks)
    failed_checks = array_compact(
        array(*(when(flags[name], name) for name in sorted(flags)))
    )
    return flagged_df.select(*df.columns, failed_checks.alias(output_column))


def validate_partitions(
    df: DataFrame, checks: Sequence[RowCheck], partition_column: str
) -> DataFrame:
    """Return each partition's ``row_count``, a violation count column named after each check, and ``passes``."""
    flagged_df, flags = _add_violation_flags(df, checks)
    violations = {name: count_if(flag) for name, flag in flags.items()}
    counts = flagged_df.groupBy(partition_column).agg(
        count("*").alias("row_count"), *alias_columns(violations)
    )
    return counts.withColumn("passes", all_of(col(name) == 0 for name in flags))


def check_freshness(
    sources: Mapping[str, tuple[DataFrame, str]], now: datetime, max_age: timedelta
) -> DataFrame:
    """Return ``row_count``, ``newest_at`` and ``is_stale`` for each (DataFrame, load time column) source.

    An empty source is stale; one that is exactly ``max_age`` old is not.
    """
    load_stats = {
        name: df.agg(
            count("*").alias("row_count"), F.max(load_time_column).alias("newest_at")
        )
        for name, (df, load_time_column) in sources.items()
    }
    is_fresh = holds(col("newest_at") >= timestamp_ntz_literal(now - max_age))
    return union_sources(load_stats, "source_name").withColumn("is_stale", ~is_fresh)
