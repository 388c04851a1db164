"""Parsing of the exports' text dates and duration arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by ' HH:mm:ss' or 'THH:mm:ss' and a fraction,
# with surrounding whitespace allowed; group 1 is the date text without it.
_DATE_TEXT = r"^\s*(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?)\s*$"


def parse_text_timestamp(text: Column) -> Column:
    """Parse export date text as a UTC instant; malformed or impossible dates give null.

    Surrounding whitespace is trimmed. The shape is checked first, so lenient
    forms such as ``2022-1-5`` or a zone suffix are rejected (they extract as
    '', which no cast accepts); the cast then rejects impossible calendar
    dates such as ``2022-02-30``. Appending ``Z`` makes the result independent
    of the session time zone. The text is matched once.
    """
    m = F.regexp_extract(text, _DATE_TEXT, 1)
    return F.concat(m, F.when(F.length(m) == 10, F.lit(" 00:00:00")).otherwise(F.lit("")), F.lit("Z")) \
        .try_cast("timestamp")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded toward minus infinity."""
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def day_start(d: str) -> Column:
    """Midnight UTC of a ``yyyy-MM-dd`` date given as a parameter."""
    return F.lit(d + " 00:00:00Z").try_cast("timestamp")
