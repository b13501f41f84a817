"""Normalization of names, join keys and other strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    upper,
)

from martspark.functions.columns import ColumnOrName

# Matches an alphanumeric run with its trailing separators, or the leading separators of a string.
_WORD_PATTERN = r"[\p{L}\p{N}]+[^\p{L}\p{N}]*|[^\p{L}\p{N}]+"


def normalize_key(text: ColumnOrName) -> Column:
    """Trim and lowercase an id for comparison."""
    return lower(trim(text))


def email_key(email: ColumnOrName) -> Column:
    """Normalize an email address for use as a join key. Blank addresses become null, so they never match."""
    return nullif(normalize_key(email), lit(""))


def phone_key(phone: ColumnOrName) -> Column:
    """Return the ASCII digits of a phone number, or null if it has none."""
    return nullif(regexp_replace(phone, "[^0-9]+", ""), lit(""))


def collapse_white_space(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of letters and digits.

    ``initcap`` only treats spaces as word boundaries; this also converts ``o'neil-lee`` to ``O'Neil-Lee``.
    """
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    return array_join(transform(words, capitalize), "")


def normalize_name(text: ColumnOrName) -> Column:
    """Trim and title-case the name of a person or place."""
    return title_case(trim(text))


def first_name(full_name: ColumnOrName) -> Column:
    """Return the part of a full name before the first space."""
    return substring_index(full_name, " ", 1)


def last_name(full_name: ColumnOrName, *, second_word_only: bool = False) -> Column:
    """Return the part of a full name after the first space, or an empty string if there is no space."""
    rest = substr(full_name, length(first_name(full_name)) + 2)
    return first_name(rest) if second_word_only else rest


def join_with_space(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Concatenate two strings with a space. Return null if either is null."""
    return concat(left, lit(" "), right)
