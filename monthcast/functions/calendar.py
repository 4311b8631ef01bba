"""Calendar column expressions for monthly series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a ``date`` (no time zone)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_seq(start: Column, stop: Column) -> Column:
    """Array of month starts from ``start`` to ``stop`` inclusive."""
    return F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))


def months_between_starts(start: Column, stop: Column) -> Column:
    """Whole months from one month start to another."""
    return (F.year(stop) - F.year(start)) * 12 + F.month(stop) - F.month(start)


def calendar_parts(ds: Column | str) -> dict[str, Column]:
    """``year``, ``month`` (1-12) and ``quarter`` (1-4) of a date."""
    d = _col(ds)
    return {"year": F.year(d), "month": F.month(d), "quarter": F.quarter(d)}


def calendar_labels(ds: Column | str) -> dict[str, Column]:
    """English month name, day of month and ISO text of a date."""
    d = _col(ds)
    return {
        "month_name": F.date_format(d, "MMMM"),
        "day_of_month": F.dayofmonth(d),
        "ds_text": F.date_format(d, "yyyy-MM-dd"),
    }


def epoch_days(ds: Column | str) -> Column:
    """Days from 1970-01-01 to the date (negative before)."""
    return F.unix_date(_col(ds))
