"""Helpers for multi-column conditions and sort keys."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``select`` or ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where none of the named top-level columns is null. Supports predicate pushdown."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns) or "true")


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort keys that order nulls last in each column."""
    return [
        key for column in map(as_column, columns) for key in (column.isNull(), column)
    ]
