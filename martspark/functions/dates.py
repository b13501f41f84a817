"""Date and time expressions that are independent of the session time zone and locale.

Timestamps are ``TIMESTAMP_NTZ`` throughout.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    element_at,
    lit,
    month,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
    year,
)

from martspark.functions.columns import ColumnOrName, as_column

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]

# Inclusive hour range of each part of the day; the remaining hours are night.
DAY_PARTS = {
    "morning": (6, 11),
    "midday": (12, 13),
    "afternoon": (14, 17),
    "evening": (18, 22),
}
BUSINESS_HOURS = (8, 17)

_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, using midnight for a date. ``lit`` would apply the local time zone."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC. A cast would use the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )


def from_utc_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to an instant."""
    seconds = (as_column(timestamp_ntz) - timestamp_ntz_literal(_EPOCH)).cast(
        "decimal(20,6)"
    )
    return timestamp_seconds(seconds)


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def weekday_name(weekday: ColumnOrName) -> Column:
    """Return the English name for an ISO weekday number."""
    return element_at(lit(DAY_NAMES), as_column(weekday))


def day_name(day: ColumnOrName) -> Column:
    return weekday_name(iso_weekday(day))


def month_name(day: ColumnOrName) -> Column:
    return element_at(lit(MONTH_NAMES), month(day))


def day_part(hour: ColumnOrName) -> Column:
    """Return the part of the day for an hour, or null if the hour is out of range."""
    hour = as_column(hour)
    parts = [when(hour.between(*hours), name) for name, hours in DAY_PARTS.items()]
    return coalesce(*parts, when(hour.between(0, 23), "night"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date. Return null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with seconds and ``Z`` or an offset to UTC. Return null for anything else."""
    text = as_column(text)
    return to_utc_ntz(
        when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert numeric or string epoch seconds to a UTC timestamp. Return null outside the years 1 to 9999."""
    seconds = as_column(seconds).try_cast("decimal(18,6)")
    earliest, latest = (
        (bound - _EPOCH).days * 86_400 for bound in (datetime.min, datetime.max)
    )
    micros = when(
        (seconds >= earliest) & (seconds < latest + 86_400), seconds * 1_000_000
    )
    return timestamp_add(
        "MICROSECOND", micros.cast("bigint"), timestamp_ntz_literal(_EPOCH)
    )


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` after truncating each to a whole second."""
    # ``timestamp_diff`` would shift timestamps that fall in a DST gap of the session time zone.
    origin = timestamp_ntz_literal(datetime.min)
    return (as_column(end) - origin).cast("bigint") - (as_column(start) - origin).cast(
        "bigint"
    )
