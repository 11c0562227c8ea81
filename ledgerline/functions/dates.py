"""Date helpers for vendor timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_date(text: Column) -> Column:
    """The calendar date written in the first 10 characters (``YYYY-MM-DD``).

    Any time of day or UTC offset after them is ignored, so the result is the
    exchange-local trading day whatever the session time zone: going through
    a timestamp could shift ``2024-01-02 00:00:00+09:00`` to the 1st. NULL
    when the text is NULL or not a valid date.
    """
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def year_start(date: Column) -> Column:
    """1 January of the date's calendar year, as a date."""
    return F.trunc(date, "year")
