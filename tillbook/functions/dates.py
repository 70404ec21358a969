"""Strict date parsing and calendar keys, independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Date formats used by the legacy ledger system, in order of precedence.
LEGACY_DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyyMMdd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
)

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_DAY_FIELDS = ("yyyy", "MM", "dd")
_TIME_FIELDS = ("HH", "mm", "ss")


def parse_iso(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``.

    Return null for any other input, including invalid dates and times.
    """
    return F.when(text.rlike(_ISO_DATE), text.try_cast("timestamp_ntz"))


def parse_format(text: Column, date_format: str) -> Column:
    """Parse strings that match ``date_format`` exactly, including field widths; otherwise return null.

    The format must contain ``yyyy``, ``MM`` and ``dd``, and may contain ``HH``, ``mm`` and ``ss``, with
    any punctuation or ``T`` as separators. The input is rearranged into ISO order because Spark's
    format-based parsers either raise on malformed input or use the session time zone.
    """
    tokens = re.split(f"({'|'.join(_DAY_FIELDS + _TIME_FIELDS)})", date_format)
    literals, fields = tokens[0::2], tokens[1::2]
    if (
        re.search("[A-SU-Za-z']", "".join(literals))
        or len(set(fields)) < len(fields)
        or set(_DAY_FIELDS) - set(fields)
    ):
        raise ValueError(
            f"Unsupported date format {date_format!r}: use yyyy, MM, dd and optionally HH, mm, ss"
        )

    body = "".join(
        rf"(?<{token}>\d{{{len(token)}}})" if token in fields else re.escape(token)
        for token in tokens
    )
    pattern = rf"\A{body}\z"
    date_template = "-".join(f"${{{field}}}" for field in _DAY_FIELDS)
    time_template = ":".join(
        f"${{{field}}}" if field in fields else "00" for field in _TIME_FIELDS
    )
    return F.when(
        text.rlike(pattern),
        parse_iso(F.regexp_replace(text, pattern, f"{date_template} {time_template}")),
    )


def parse_first_matching_format(text: Column, formats: Sequence[str]) -> Column:
    """Parse a string using the first matching format in ``formats``."""
    return F.coalesce(*(parse_format(text, date_format) for date_format in formats))


def first_matching_format(text: Column, formats: Sequence[str]) -> Column:
    """Return the format that `parse_first_matching_format` would use, or null if none matches."""
    return F.coalesce(
        *(
            F.when(parse_format(text, date_format).isNotNull(), date_format)
            for date_format in formats
        )
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def iso_week(day: Column | str) -> Column:
    """Return the ISO week number (1 to 53)."""
    return F.weekofyear(day).cast("long")


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year, which is the calendar year of the week's Thursday."""
    return F.year(F.date_add(week_start(day), 3)).cast("long")


def weekday_name(weekday: Column | str) -> Column:
    """Return the English name for a weekday index (0 = Monday)."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
