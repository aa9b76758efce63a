"""Scalar column functions.  Each returns a ``Column`` and stays inside codegen."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import OPEN_DAY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A timestamp-without-time-zone literal from text, a date or a datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def at_midnight(day) -> Column:
    """A date widened to a timestamp at 00:00:00."""
    return _col(day).cast("timestamp_ntz")


def shift_seconds(ts, seconds: int) -> Column:
    """A timestamp moved by a whole number of seconds (negative moves back)."""
    return _col(ts) + F.make_dt_interval(secs=F.lit(seconds))


def filename_date(name) -> Column:
    """The first eight consecutive digits of a file name read as DDMMYYYY; null if none or invalid."""
    digits = F.regexp_extract(_col(name), r"(\d{8})", 1)
    return F.when(digits == "", F.lit(None).cast("date")).otherwise(F.try_to_date(digits, "ddMMyyyy"))


def full_name(last, first, patronymic) -> Column:
    """Last, first and patronymic joined by single spaces; null if any part is null."""
    return F.concat(_col(last), F.lit(" "), _col(first), F.lit(" "), _col(patronymic))


def is_open(end_dt) -> Column:
    """True for a version whose end falls on 9999-12-31 (any time that day)."""
    return F.to_date(_col(end_dt)) == F.lit(OPEN_DAY).cast("date")


def blank_to_empty(c) -> Column:
    """Null text as the empty string, the way blank cells load."""
    return F.coalesce(_col(c), F.lit(""))


def elapsed_hours(start, end) -> Column:
    """(end - start) in fractional hours, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 3.6e9
