"""Strict, time-zone-independent parsing of the date formats in the source files."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import fullmatch

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d(?:[ Tt]\d\d:\d\d:\d\d)?"

# Maps each remaining source format to the regex that validates it.
_FORMAT_PATTERNS = {
    "MM/dd/yyyy HH:mm": rf"\d\d/\d\d/{_YEAR_PATTERN} \d\d:\d\d",
    "dd-MMM-yyyy hh:mma": rf"(?i)\d\d-[a-z]{{3}}-{_YEAR_PATTERN} \d\d:\d\d[ap]m",
    "yyyyMMddHHmmss": rf"{_YEAR_PATTERN}\d{{10}}",
    "M/d/yyyy H:mm": rf"\d\d?/\d\d?/{_YEAR_PATTERN} \d\d?:\d\d",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR_PATTERN}",
    "yyyy/M/d": rf"{_YEAR_PATTERN}/\d\d?/\d\d?",
    "yyyy-M-d": rf"{_YEAR_PATTERN}-\d\d?-\d\d?",
}


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column | str, *formats: str) -> Column:
    """Parse trimmed text in any of the given formats, returning null for invalid values.

    A regex check runs first to avoid a parser exception for every malformed value. The text is
    then parsed as UTC, because the session time zone would shift timestamps that fall in a
    daylight-saving gap.
    """
    pattern = "|".join(f"(?:{_FORMAT_PATTERNS[fmt]})" for fmt in formats)
    utc_text = F.when(
        fullmatch(text, f" *(?:{pattern}) *"), F.concat(F.trim(text), F.lit("Z"))
    )
    instant = F.try_to_timestamp(
        utc_text, F.lit("".join(f"[{fmt}]" for fmt in formats) + "X")
    )
    return timestamp_ntz_literal(date(1970, 1, 1)) + F.unix_seconds(instant).cast(
        "interval second"
    )


def parse_date(text: Column | str, *formats: str) -> Column:
    """Parse text with ``parse_timestamp`` and cast the result to a date."""
    return parse_timestamp(text, *formats).cast("date")


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or T and ``HH:mm:ss``.

    Returns null for any other input.
    """
    return F.when(fullmatch(text, f" *{_ISO_PATTERN} *"), F.upper(text)).try_cast(
        "timestamp_ntz"
    )


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def minutes_between(start: str, end: str) -> Column:
    """Return the number of whole minutes from the ``start`` to the ``end`` timestamp column."""
    return (F.col(end) - F.col(start)).cast("interval minute").cast("bigint")
