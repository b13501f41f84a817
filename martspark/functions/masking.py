"""Length-preserving data masking. Null and empty values are left unchanged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    repeat,
    right,
    substring,
    substring_index,
    when,
)

from martspark.functions.columns import ColumnOrName


def _asterisks(count: Column) -> Column:
    return repeat(lit("*"), count)


def mask_all(text: ColumnOrName) -> Column:
    return _asterisks(length(text))


def keep_first(text: ColumnOrName, shown: int = 1) -> Column:
    """Mask all but the first ``shown`` characters. Values of that length or shorter are fully masked."""
    mask_length = length(text) - shown
    masked = concat(substring(text, 1, shown), _asterisks(mask_length))
    return when(mask_length > 0, masked).otherwise(mask_all(text))


def keep_last(text: ColumnOrName, shown: int = 4) -> Column:
    """Mask all but the last ``shown`` characters. Values of that length or shorter are fully masked."""
    mask_length = length(text) - shown
    masked = concat(_asterisks(mask_length), right(text, lit(shown)))
    return when(mask_length > 0, masked).otherwise(mask_all(text))


def keep_domain(email: ColumnOrName) -> Column:
    """Mask everything before the last ``@`` of an email address. Values without an ``@`` are fully masked."""
    domain = concat(lit("@"), substring_index(email, "@", -1))
    masked = concat(_asterisks(length(email) - length(domain)), domain)
    return when(contains(email, lit("@")), masked).otherwise(mask_all(email))
