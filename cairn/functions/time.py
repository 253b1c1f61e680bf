"""Date and time expressions. Every job runs with a UTC session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.bands import as_column


def instant(iso_text: Column | str) -> Column:
    """ISO-8601 text with a zone offset (``+02:00``, ``Z``) or a plain UTC ``YYYY-MM-DD
    HH:MM:SS`` as an instant. Text that is not a time makes the job fail (ANSI cast)."""
    return as_column(iso_text).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(as_column(ts))


def epoch_to_date(epoch_seconds: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC as the UTC calendar date."""
    return F.to_date(F.timestamp_seconds(as_column(epoch_seconds).cast("long")))


def month_start(ts: Column | str) -> Column:
    """UTC start of the calendar month of a timestamp (a timestamp)."""
    return F.date_trunc("month", as_column(ts))


def month_first_day(d: Column | str) -> Column:
    """First day of the calendar month of a date (a date)."""
    return F.trunc(as_column(d), "month")


def month_index(ts: Column | str) -> Column:
    """Calendar month number (year * 12 + month), for whole-month differences."""
    c = as_column(ts)
    return F.year(c).cast("long") * 12 + F.month(c).cast("long")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later``: 31 January to 1 February is 1."""
    return month_index(later) - month_index(earlier)


def hour_start(ts: Column | str) -> Column:
    return F.date_trunc("hour", as_column(ts))
