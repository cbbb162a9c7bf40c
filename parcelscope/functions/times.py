"""Date and time helpers for ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.measures import as_column

SECONDS_PER_DAY = 86_400


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact signed number of seconds from ``start`` to ``end``.

    Uses subtraction because ``timestampdiff`` converts its inputs to the session time zone, which
    shifts timestamps that fall in a daylight-saving gap.
    """
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed fractional days from ``start`` to ``end``, using 86,400 seconds per day."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def date_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Format a timestamp as its calendar month, e.g. ``2022-07``."""
    return F.date_format(F.trunc(date_of(timestamp), "month"), "yyyy-MM")


def quarter_of(timestamp: Column | str) -> Column:
    """Format a timestamp as its calendar quarter, e.g. ``2022-Q3``."""
    return F.date_format(F.trunc(date_of(timestamp), "quarter"), "yyyy-'Q'Q")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
