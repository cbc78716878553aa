"""Session filtering and time-bucket resampling.

Resampling is an aggregate keyed by ``(series, bucket)``: Spark combines
partial aggregates map-side, so a hot series never lands in one task, and no
empty buckets are produced (left-closed buckets, as in pandas' default).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import seconds_of_day, weekday_monday0


def _hms(text: str) -> int:
    h, m, s = (int(x) for x in text.split(":"))
    return h * 3600 + m * 60 + s


def session_filter(df: DataFrame, ts: str = "ts", start: str = "17:30:00",
                   end: str = "22:59:00", closed_weekdays: Sequence[int] = (5,)) -> DataFrame:
    """Keep rows with ``start <= time of day < end`` on open weekdays.

    ``closed_weekdays`` uses Monday = 0; the default drops Saturdays only
    (Sunday sessions stay), which is the trading calendar of the bar files.
    """
    sec = seconds_of_day(ts)
    cond = (sec >= _hms(start)) & (sec < _hms(end))
    if closed_weekdays:
        cond = cond & ~weekday_monday0(ts).isin(list(closed_weekdays))
    return df.filter(cond)


def bucket_start(ts: str, freq: str = "1 hour") -> Column:
    """Left-closed bucket label of ``ts`` for a fixed-width frequency."""
    unit = {"1 hour": "hour", "1 day": "day", "1 minute": "minute", "1 week": "week"}.get(freq)
    if unit:
        return F.date_trunc(unit, F.col(ts))
    return F.window(F.col(ts), freq).start


def first_by_time(value: str, ts: str) -> Column:
    """Value of the earliest row whose value is not NULL (event-time order)."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(ts)))


def last_by_time(value: str, ts: str) -> Column:
    """Value of the latest row whose value is not NULL (event-time order)."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(ts)))


_AGGS = {
    "first": first_by_time,
    "last": last_by_time,
    "max": lambda v, ts: F.max(v),
    "min": lambda v, ts: F.min(v),
    "sum": lambda v, ts: F.sum(v),
    "mean": lambda v, ts: F.avg(v),
    "count": lambda v, ts: F.count(v),
}

OHLCV = {"open": "first", "high": "max", "low": "min", "close": "last", "volume": "sum"}


def resample(df: DataFrame, key: str, ts: str, features: Mapping[str, str],
             freq: str = "1 hour", out_ts: str = "bucket_start",
             names: Mapping[str, str] | None = None) -> DataFrame:
    """Aggregate each feature per ``(key, bucket)`` with a named function.

    ``features`` maps a column to one of first, last, max, min, sum, mean,
    count.  first and last follow event time, never file order.
    """
    names = names or {}
    aggs = [_AGGS[fn](col, ts).alias(names.get(col, col)) for col, fn in features.items()]
    return (df.withColumn(out_ts, bucket_start(ts, freq))
            .groupBy(key, out_ts).agg(*aggs))


def resample_ohlcv(df: DataFrame, key: str = "ticker", ts: str = "ts",
                   freq: str = "1 hour") -> DataFrame:
    out = resample(df, key, ts, OHLCV, freq)
    return out.select(key, "bucket_start", "open", "high", "low", "close",
                      F.col("volume").cast("bigint").alias("volume"))


def resample_mean(df: DataFrame, key: str = "ticker", ts: str = "ts", value: str = "close",
                  freq: str = "1 hour", out: str = "close_mean") -> DataFrame:
    return resample(df, key, ts, {value: "mean"}, freq, names={value: out})


def right_closed_hour(ts: str) -> Column:
    """Label of the right-closed hour ``(h, h + 1 hour]`` holding ``ts``."""
    return F.date_trunc("hour", F.col(ts) - F.expr("INTERVAL 1 MICROSECOND"))
