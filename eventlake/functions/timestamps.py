"""Parsing and arithmetic for local timestamps.

All timestamps are ``timestamp_ntz``. Nothing here depends on the session time zone, so times
that fall in a daylight saving gap are preserved.
"""

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    find_in_set,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
)

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# Two-digit years at or above this value are parsed as 19xx, lower ones as 20xx.
CENTURY_PIVOT = 69

# The reports start in 1950, so years at or above this value were parsed into the wrong century.
FIRST_MISREAD_YEAR = 2050

# UTC offsets in hours for time zone abbreviations that are reported without a numeric offset.
ZONE_OFFSETS = {"EST": -5, "CST": -6, "MST": -7, "PST": -8}

_TIME_PATTERN = r"\d\d?:\d\d?:\d\d?"


def parse_event_time(text: Column) -> Column:
    """Read ``07-JUN-57 16:20:00``; null for other layouts and impossible times.

    Nearly all texts are written just so and are cut up by position. Only the others (padded, with
    single digits, in lower case) pay for being rewritten first.
    """
    cleaned = _normalize_timestamp_text(text, r"\d\d?-[A-Za-z]{3}-\d\d?", _TIME_PATTERN)
    normalized = translate(
        regexp_replace(cleaned, r"\b\d\b", "0$0"), ascii_lowercase, ascii_uppercase
    )
    canonical = when(
        text.rlike(r"^\d\d-[A-Z]{3}-\d\d \d\d:\d\d:\d\d\z"), text
    ).otherwise(normalized)

    day, month_name, year, time_part = (
        substring(canonical, *span) for span in ((1, 2), (4, 3), (8, 2), (10, 9))
    )
    century = when(year >= str(CENTURY_PIVOT), "19").otherwise("20")
    month = find_in_set(month_name, lit(",".join(MONTHS))).cast("string")
    return concat(century, year, lit("-"), month, lit("-"), day, time_part).try_cast(
        "timestamp_ntz"
    )


def parse_fatality_time(text: Column) -> Column:
    """Read ``03/14/1962 09:05:00``, month first. The year stands as written, even ``62`` or ``00``."""
    cleaned = _normalize_timestamp_text(text, r"\d\d?/\d\d?/\d{1,4}", _TIME_PATTERN)
    year_first = regexp_replace(cleaned, r"^(\d+)/(\d+)/(\d+)", "000$3-$1-$2")
    return regexp_replace(year_first, r"^0*(?=\d{4}-)", "").try_cast("timestamp_ntz")


def parse_listing_time(text: Column) -> Column:
    """Parse a directory listing timestamp like ``2024-01-10 05:50``."""
    return _normalize_timestamp_text(
        text, r"(?!0000)\d{4}-\d\d?-\d\d?", r"\d\d?:\d\d?"
    ).try_cast("timestamp_ntz")


def time_from_fields(yearmonth: Column, day: Column, hhmm: Column) -> Column:
    """Build a timestamp from fields like 196203, 14 and ``0905``; null if the result is invalid."""
    joined = concat_ws(" ", yearmonth, day, hhmm)
    pattern = r"^(\d{4})(\d\d) (\d\d?) (\d\d)(\d\d)\z"
    formatted = when(
        joined.rlike(pattern), regexp_replace(joined, pattern, "$1-$2-$3 $4:$5")
    )
    return formatted.try_cast("timestamp_ntz")


def is_century_misread(moment: Column, yearmonth: Column) -> Column:
    """Return true where the year is ``FIRST_MISREAD_YEAR`` or later and ``yearmonth`` does not confirm it."""
    year = F.year(moment)
    is_year_mismatch = ~year.eqNullSafe(year_of(yearmonth))
    return moment.isNotNull() & (year >= FIRST_MISREAD_YEAR) & is_year_mismatch


def fix_century(moment: Column, yearmonth: Column) -> Column:
    """Subtract 100 years from timestamps whose two-digit year was parsed into the wrong century."""
    corrected = moment - expr("INTERVAL 100 YEARS")
    return when(is_century_misread(moment, yearmonth), corrected).otherwise(moment)


def utc_offset_hours(zone: Column) -> Column:
    """Return the UTC offset in hours for a time zone string such as ``CST-6``, ``GST10`` or ``EST``."""
    offset_pattern = r"^[A-Za-z]++([+-]?\d\d?)\z"
    offset = when(
        zone.rlike(offset_pattern), regexp_extract(zone, offset_pattern, 1).cast("int")
    )
    for name, hours in ZONE_OFFSETS.items():
        offset = offset.when(zone.rlike(rf"^(?i:{name})\z"), hours)
    return offset


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, dropping any time zone."""
    return lit(moment.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the duration from ``start`` to ``end``, truncated to whole seconds."""
    return (end - start).cast("bigint")


def to_epoch_seconds(moment: Column) -> Column:
    """Return the seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), moment)


def year_of(yearmonth: Column) -> Column:
    """Extract the year from a YYYYMM value like 195706."""
    return (yearmonth / 100).cast("int")


def decade_of(moment: Column) -> Column:
    """Return the year rounded down to the start of its decade."""
    return (F.year(moment) / 10).cast("int") * 10


def _normalize_timestamp_text(
    text: Column, date_pattern: str, time_pattern: str
) -> Column:
    """Trim padding and separate date and time with a single space; null if the patterns do not match."""
    pattern = rf"^\p{{Zs}}*+\s*+({date_pattern})\s++({time_pattern})\s*+\p{{Zs}}*+\z"
    return when(text.rlike(pattern), regexp_replace(text, pattern, "$1 $2"))
