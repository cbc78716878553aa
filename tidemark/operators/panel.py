"""Panels: aligning many series on a shared time axis.

Panels stay long ``(series, ts, value...)``; a wide table with one column per
series is produced only for export.  The shared axis is a set of timestamps
from a bounded period (at most one per bucket of the calendar), so it travels
as one array in a one-row broadcast and is exploded per series; the values are
then attached with an equi-join on ``(series, ts)``, which hash-partitions
evenly whatever the size of any one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast)."""
    return df.crossJoin(F.broadcast(one_row))


def align_on_axis(values: DataFrame, key: str, ts: str, value_cols: Sequence[str],
                  axis: DataFrame | None = None, series: DataFrame | None = None) -> DataFrame:
    """One row per series and axis timestamp, values NULL where missing.

    ``axis`` defaults to the distinct timestamps of ``values`` (the union of
    observed times, not a regular grid); ``series`` to its distinct keys.
    """
    if axis is None:
        axis = values.select(ts)
    if series is None:
        series = values.select(key).distinct()
    axis_row = axis.agg(F.array_sort(F.collect_set(ts)).alias("_axis"))
    grid = (with_scalars(series, axis_row)
            .select(key, F.explode("_axis").alias(ts)))
    return grid.join(values.select(key, ts, *value_cols), [key, ts], "left")


def regular_grid(values: DataFrame, key: str, ts: str, value_cols: Sequence[str],
                 step: str = "1 hour") -> DataFrame:
    """Each series on a regular grid from its own first time to the global last."""
    last = values.agg(F.max(ts).alias("_end"))
    starts = values.groupBy(key).agg(F.min(ts).alias("_start"))
    grid = (with_scalars(starts, last)
            .select(key, F.explode(F.sequence("_start", "_end", F.expr(f"INTERVAL {step}"))).alias(ts)))
    return grid.join(values.select(key, ts, *value_cols), [key, ts], "left")


def complete_times(values: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Times at which every series that has any row has a non-NULL value."""
    n_series = values.agg(F.count_distinct(key).alias("_n"))
    per_time = values.groupBy(ts).agg(F.count(value).alias("_k"))
    return (with_scalars(per_time, n_series)
            .filter(F.col("_k") == F.col("_n")).select(ts))


def compact_axis(values: DataFrame, key: str, ts: str, value: str,
                 out: str = "compact_ts", step_hours: int = 1) -> DataFrame:
    """Keep complete times and restamp them as consecutive steps from the first.

    The kept times form a bounded calendar set, so ranking them runs on a
    small table; the result is joined back on ``ts``.
    """
    kept = complete_times(values, key, ts, value)
    first = kept.agg(F.min(ts).alias("_first"))
    ranked = (kept.withColumn("_rank", F.row_number().over(Window.orderBy(ts)) - 1))
    ranked = with_scalars(ranked, first).select(
        ts, (F.col("_first") + F.make_dt_interval(hours=F.col("_rank") * step_hours)).alias(out))
    return values.join(ranked, ts, "inner").select(key, ts, out, value)


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
            variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and variable, NULL values kept."""
    return df.unpivot(list(ids), list(cols), variable, value)


def wide_export(long: DataFrame, ts: str, key: str, value: str,
                keys: Sequence[str] | None = None) -> DataFrame:
    """One row per time and one column per series (for export only).

    Pass ``keys`` (the known series list) to avoid a separate distinct job.
    """
    grouped = long.groupBy(ts)
    pivoted = grouped.pivot(key, list(keys)) if keys is not None else grouped.pivot(key)
    return pivoted.agg(F.first(value, ignorenulls=True)).orderBy(ts)


def drop_incomplete_times(values: DataFrame, key: str, ts: str, value_cols: Sequence[str]) -> DataFrame:
    """Keep only times at which every series has all ``value_cols`` present
    (the long-form equivalent of dropping wide rows with any missing cell)."""
    complete = F.lit(True)
    for c in value_cols:
        complete = complete & F.col(c).isNotNull()
    n_series = values.agg(F.count_distinct(key).alias("_n"))
    per_time = values.groupBy(ts).agg(F.count_if(complete).alias("_k"))
    keep = with_scalars(per_time, n_series).filter(F.col("_k") == F.col("_n")).select(ts)
    return values.join(keep, ts, "left_semi")


def select_channels(columns: Sequence[str], univariate: bool, target: str | None = None):
    """Target and covariate column names of a multivariate table.

    The univariate target is ``target`` when given, else ``OT``, else
    ``MT_001``, else the last column; multivariate mode uses every column.
    Returns ``(covariates, targets)``.
    """
    cols = list(columns)
    if not univariate:
        return [], cols
    chosen = target or next((c for c in ("OT", "ot", "MT_001") if c in cols), cols[-1])
    return [c for c in cols if c != chosen], [chosen]


def split_by_day_ratio(df: DataFrame, ts: str, ratio: float, out: str = "split") -> DataFrame:
    """Train before day ``round(ratio * n_days)`` of the data's calendar span
    (half-to-even rounding), test from it on."""
    bounds = df.agg(F.min(F.to_date(ts)).alias("_a"), F.max(F.to_date(ts)).alias("_b"))
    bounds = bounds.withColumn("_cut", F.date_add("_a", F.bround(
        F.lit(ratio) * (F.datediff("_b", "_a") + 1)).cast("int")))
    return with_scalars(df, bounds.select("_cut")).withColumn(
        out, F.when(F.to_date(ts) < F.col("_cut"), "train").otherwise("test")).drop("_cut")
