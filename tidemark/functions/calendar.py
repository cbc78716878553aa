"""Calendar and clock expressions on timestamp columns.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# pandas-style date parsing patterns of the raw bar files
BAR_DATE_PATTERN = "yyyyMMdd"
BAR_TIME_PATTERN = "HHmmss"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_compact_date(col) -> Column:
    """True when text is an 8-digit ``yyyyMMdd`` calendar date."""
    c = _c(col)
    ok = c.rlike(r"^[0-9]{8}$") & F.try_to_timestamp(c, F.lit(BAR_DATE_PATTERN)).isNotNull()
    return F.coalesce(ok, F.lit(False))


def valid_compact_time(col) -> Column:
    """True when text is a 6-digit ``HHmmss`` time of day."""
    c = _c(col)
    ok = (c.rlike(r"^[0-9]{6}$")
          & (F.substring(c, 1, 2).cast("int") < 24)
          & (F.substring(c, 3, 2).cast("int") < 60)
          & (F.substring(c, 5, 2).cast("int") < 60))
    return F.coalesce(ok, F.lit(False))


def compact_timestamp(date_col, time_col) -> Column:
    """``yyyyMMdd`` plus ``HHmmss`` text to a wall-clock timestamp, NULL if invalid."""
    return F.try_to_timestamp(F.concat(_c(date_col), _c(time_col)),
                              F.lit(BAR_DATE_PATTERN + BAR_TIME_PATTERN))


def day_name(ts) -> Column:
    """Full English day name, e.g. ``Monday``."""
    return F.date_format(_c(ts), "EEEE")


def seconds_of_day(ts) -> Column:
    c = _c(ts)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")


def time_text(ts) -> Column:
    return F.date_format(_c(ts), "HH:mm:ss")


def weekday_monday0(ts) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(ts)).cast("int")


def iso_week(ts) -> Column:
    return F.weekofyear(_c(ts)).cast("int")


def even_day(ts) -> Column:
    """1 on Tuesday, Thursday and Saturday, else 0."""
    return (F.weekday(_c(ts)) % 2).cast("int")


def week_of_month(ts) -> Column:
    """1 for days 1-7, 2 for days 8-14, ... 5 for days 29-31."""
    return (F.floor((F.dayofmonth(_c(ts)) - 1) / 7) + 1).cast("int")


def hour_start(ts) -> Column:
    return F.date_trunc("hour", _c(ts))


def covariates(ts) -> dict[str, Column]:
    """Raw calendar covariates: minute, hour, weekday, day, day of year, month, week."""
    c = _c(ts)
    return {
        "minute": F.minute(c).cast("int"),
        "hour": F.hour(c).cast("int"),
        "weekday": weekday_monday0(c),
        "day": F.dayofmonth(c).cast("int"),
        "day_of_year": F.dayofyear(c).cast("int"),
        "month": F.month(c).cast("int"),
        "week": iso_week(c),
    }
