"""Calendar helpers shared by the reports (all in the UTC session clock)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default report date: the end of the span covered by the exports.
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def as_of_literal(as_of: dt.date | str | None) -> Column:
    """The report anchor date as a literal column; today's date when not given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def month_start(value: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(value, "month")


def midnight(day: Column) -> Column:
    """Midnight at the start of a date, as a zone-free timestamp."""
    return day.cast("timestamp_ntz")


def date_text(value: Column) -> Column:
    """The date of a timestamp or date as text yyyy-MM-dd."""
    return F.date_format(F.to_date(value), "yyyy-MM-dd")
