"""Profiling aggregates: counts, coverage, histograms and top-k.

Each is one or two aggregates with map-side partial combining; counts per
series are then small tables (one row per series), and whole-table scalars
(maximum, totals) are one-row aggregates broadcast back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .panel import with_scalars


def profile(df: DataFrame, key: str, ts: str, fields) -> DataFrame:
    """Rows, distinct series, days and times of day, NULL cells per field."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_tickers"),
        F.count_distinct(F.to_date(ts)).alias("n_days"),
        F.count_distinct(F.date_format(ts, "HH:mm:ss")).alias("n_times"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in fields],
    )


def daily_counts(df: DataFrame, ts: str, value: str) -> DataFrame:
    """Non-NULL values per calendar day from the first to the last day, gaps 0."""
    per_day = (df.groupBy(F.to_date(ts).alias("day"))
               .agg(F.count(value).alias("n")))
    bounds = per_day.agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    days = bounds.select(F.explode(F.sequence("_a", "_b")).alias("day"))
    return (days.join(per_day, "day", "left")
            .select("day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def counts_by_dimensions(df: DataFrame, value: str, dims: Mapping[str, Column]) -> DataFrame:
    """Non-NULL counts of ``value`` by several dimensions in one aggregate.

    Each row is expanded into one ``(dimension, value)`` pair per dimension and
    counted in a single shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("value"))
                      for name, expr in dims.items()])
    return (df.filter(F.col(value).isNotNull())
            .select(F.inline(pairs))
            .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n")))


def equal_width_histogram(counts: DataFrame, col: str, bins: int = 10,
                          out_count: str = "n_tickers") -> DataFrame:
    """Equal-width bins between min and max; the last bin includes the max.

    When all values are equal the range is ``min - 0.5 .. min + 0.5``.  Every
    bin appears, empty ones with 0.
    """
    stats = counts.agg(F.min(col).cast("double").alias("_lo0"), F.max(col).cast("double").alias("_hi0"))
    stats = stats.select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    binned = with_scalars(counts, stats).select(
        F.least(F.lit(bins - 1),
                F.floor((F.col(col) - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo")))).cast("int")
        .alias("bin"))
    per_bin = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(out_count))
    frame = stats.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "_lo", "_hi")
    width = (F.col("_hi") - F.col("_lo")) / bins
    return (frame.join(per_bin, "bin", "left")
            .select(F.col("bin").cast("int"),
                    (F.col("_lo") + F.col("bin") * width).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(out_count, F.lit(0)).cast("bigint").alias(out_count)))


def top_k(counts: DataFrame, key: str, score: str, k: int) -> DataFrame:
    """The ``k`` rows of largest ``score``, ties by ``key`` ascending, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k and a small merge.
    """
    top = counts.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, score)


def share_of_max(counts: DataFrame, col: str, out: str = "coverage") -> DataFrame:
    """``col / max(col)`` over all rows."""
    mx = counts.agg(F.max(col).alias("_max"))
    return with_scalars(counts, mx).withColumn(out, F.try_divide(F.col(col).cast("double"), F.col("_max"))) \
        .drop("_max")


def share_of_total(counts: DataFrame, col: str, out: str = "pct", scale: float = 100.0) -> DataFrame:
    total = counts.agg(F.sum(col).alias("_total"))
    return with_scalars(counts, total).withColumn(
        out, F.try_divide(F.col(col) * F.lit(scale), F.col("_total")).cast("double")).drop("_total")


def missing_share_on_axis(values: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Per series: share of the shared time axis (distinct ``ts``) lacking a value."""
    n_times = values.agg(F.count_distinct(ts).alias("_n"))
    present = values.groupBy(key).agg(F.count(value).alias("_k"))
    return with_scalars(present, n_times).select(
        key, ((F.col("_n") - F.col("_k")) / F.col("_n")).alias("missing_share"))
