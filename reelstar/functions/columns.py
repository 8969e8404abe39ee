"""Column functions shared by the loads and reports.

All are compositions of built-in Spark expressions, so they stay inside
whole-stage code generation.  Timestamps are ``timestamp_ntz`` (local shop
time): none of these shifts by a time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_of(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp; midnight belongs to the day it begins."""
    return F.to_date(_col(ts))


def month_of(ts: ColumnOrName) -> Column:
    """Month number 1-12."""
    return F.month(_col(ts)).cast("int")


def year_of(ts: ColumnOrName) -> Column:
    return F.year(_col(ts)).cast("int")


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return _col(year).cast("int") * 12 + _col(month).cast("int") - 1


def previous_day(run_date: dt.date | str | ColumnOrName) -> Column:
    """The day before ``run_date`` as ISO text (yyyy-MM-dd)."""
    if isinstance(run_date, dt.date):
        run_date = F.lit(run_date)
    elif isinstance(run_date, str) and len(run_date) == 10 and run_date[4] == "-":
        run_date = F.lit(run_date).cast("date")
    return F.date_format(F.date_sub(_col(run_date), 1), "yyyy-MM-dd")


def percent_of(n: ColumnOrName, total: ColumnOrName, places: int = 3) -> Column:
    """``n / total * 100`` rounded; null when total is zero."""
    return F.round(F.try_divide(_col(n).cast("double"), _col(total).cast("double")) * 100, places)


def percent_change(value: ColumnOrName, previous: ColumnOrName, places: int = 3) -> Column:
    """Growth from ``previous`` to ``value`` in percent; null when previous is null or zero."""
    v, p = _col(value).cast("double"), _col(previous).cast("double")
    return F.when(p.isNull() | (p == 0), F.lit(None).cast("double")).otherwise(F.round((v - p) / p * 100, places))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in hours, as a fraction."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 3.6e9


def day_start(day: dt.date | str) -> Column:
    """Midnight at the start of ``day`` as a timestamp_ntz literal."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
