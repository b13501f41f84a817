"""Numeric parsing, bucketing and exact rounding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnan,
    lit,
    nullif,
    regexp_extract,
    try_divide,
    try_mod,
    when,
)

from martspark.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z"
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(number) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def is_finite_above(number: ColumnOrName, lower_bound: float) -> Column:
    """Return true for finite numbers above ``lower_bound``. Supports Parquet predicate pushdown."""
    number = as_column(number)
    return (number > lower_bound) & (number < math.inf)


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits, ignoring surrounding whitespace. Return null for anything else."""
    return _extract_group(text, _INTEGER_PATTERN).try_cast(data_type)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number with an optional decimal point and exponent. Return null for anything else."""
    return finite_or_null(_extract_group(text, _NUMBER_PATTERN).try_cast("double"))


def _extract_group(text: ColumnOrName, pattern: str) -> Column:
    # Null out non-matching strings before the cast, since a failed cast costs an exception per row.
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def round_to_two_decimals(number: ColumnOrName) -> Column:
    """Cast a floating-point measure to a decimal with scale 2, so that sums are exact.

    Rounds half away from zero. NaN and infinite values become null.
    """
    return finite_or_null(number).try_cast("decimal(28,2)")


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int, scale: int
) -> Column:
    """Divide two exact numbers, rounding half away from zero. Return null for a zero denominator.

    Spark rounds the quotient of high-precision decimals to six places, so double rounding can be off by
    one in the last digit. Truncating the quotient to ``scale + 1`` places first keeps the rounding exact.
    """
    multiplier = Decimal(10) ** (scale + 1)
    scaled = as_column(numerator) * lit(multiplier)
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return (truncated * lit(1 / multiplier)).try_cast(f"decimal({precision},{scale})")


def exact_mean(
    number: ColumnOrName, precision: int, scale: int, factor: Decimal | None = None
) -> Column:
    """Aggregate exact numbers to their rounded mean. With a ``factor``, the input scale must be at most 2."""
    # Reduce the precision of the sum; otherwise Spark would round the product to six places.
    total = (
        F.sum(number)
        if factor is None
        else F.sum(number).try_cast("decimal(30,2)") * lit(factor)
    )
    return rounded_ratio(total, count(number), precision, scale)


def coalesce_zero(number: ColumnOrName, data_type: str = "bigint") -> Column:
    """Replace a null count or total, such as from an outer join or an empty group, with 0."""
    return coalesce(number, lit(0)).cast(data_type)


def bucketize(
    number: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the bucket label for a number, using exclusive upper edges. Null and NaN map to null."""
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("Bands need ascending edges and one more label than edges.")
    number = as_column(number)
    bucket = when(number.isNull() | isnan(number), lit(None))
    for edge, label in zip(edges, labels):
        bucket = bucket.when(number < edge, label)
    return bucket.otherwise(labels[-1])
