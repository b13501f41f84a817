"""Business codes derived from ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, greatest, lit, lpad, md5, substring, upper

from martspark.functions.columns import ColumnOrName, as_column


def padded_code(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Return ``prefix`` plus the zero-padded number. Longer numbers are not truncated, so codes stay unique."""
    digits = as_column(number).cast("string")
    return concat(
        lit(prefix), lpad(digits, greatest(F.length(digits), lit(width)), "0")
    )


def md5_code(*parts: ColumnOrName, length: int = 8) -> Column:
    """Return the first ``length`` uppercase hex digits of the MD5 hash of the concatenated parts."""
    text = concat(*(as_column(part).cast("string") for part in parts))
    return upper(substring(md5(text), 1, length))
