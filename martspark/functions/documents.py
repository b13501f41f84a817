"""Strict parsing of JSON documents stored as strings.

Declare every leaf field as ``variant`` and extract it with :func:`variant_string` or :func:`variant_number_text`.
A type mismatch then nulls only that value, whereas a typed field would null the whole enclosing array and a
string field would silently accept an object as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    size,
    transform,
    when,
    xxhash64,
)

from martspark.functions.columns import ColumnOrName, as_column

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse a string containing exactly one complete JSON object. Return null for anything else.

    ``from_json`` ignores trailing text and cannot distinguish a malformed document from an empty one.
    The input is therefore wrapped in an array and followed by a sentinel, which must parse as the only other element.
    The sentinel contains the hash of the input, so the input cannot spoof it.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
    )
    items = from_json(
        wrapped, f"array<struct<{fields}, _seal: bigint>>", STRICT_JSON_OPTIONS
    )

    def extract_document(arr: Column) -> Column:
        return when(
            (size(arr) == 2) & (get(arr, 1)["_seal"] == checksum),
            get(arr, 0).dropFields("_seal"),
        )

    # Bind the parsed array to a lambda argument so that the JSON is not re-parsed for each reference.
    return transform(array(items), extract_document)[0]


def _is_string(value: ColumnOrName) -> Column:
    # Only string variants cast to binary. Checking the variant's schema is equivalent but several times slower.
    return as_column(value).try_cast("binary").isNotNull()


def variant_string(value: ColumnOrName) -> Column:
    """Extract a JSON string from a variant. Return null for any other type."""
    return when(_is_string(value), as_column(value).try_cast("string"))


def variant_number_text(value: ColumnOrName, *, quoted: bool = False) -> Column:
    """Extract a JSON number from a variant as text. If ``quoted``, also accept plain decimal strings."""
    text = as_column(value).try_cast("string")
    is_quoted_number = text.rlike(_DECIMAL_PATTERN) if quoted else lit(False)
    return when(
        when(_is_string(value), is_quoted_number).otherwise(text.rlike("^[-0-9]")), text
    )


def parse_whole_number(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a whole number in any notation (``7``, ``7.0``, ``7e3``). Return null if fractional or out of range."""
    number = as_column(text).try_cast("decimal(38,18)")
    truncated = number.try_cast(data_type)
    return when(truncated == number, truncated)


def truncate_to_long(text: ColumnOrName) -> Column:
    """Truncate a number toward zero to a 64-bit integer. Return null on overflow."""
    return as_column(text).try_cast("decimal(38,18)").try_cast("bigint")


def first_map_entry(mapping: ColumnOrName) -> Column:
    """Return the first ``key`` and ``value`` of a JSON object in document order, or null if it is empty."""
    return get(map_entries(mapping), 0)
