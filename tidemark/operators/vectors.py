"""Fixed-length vector columns (``array<float>`` / ``array<double>``).

Element-wise work uses Spark's higher-order array functions, so it runs in
the JVM; only the small per-dimension statistics vectors are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .panel import with_scalars


def clean_vectors(df: DataFrame, col: str = "embedding", required: Sequence[str] = ("label",)) -> DataFrame:
    """Rows whose vector has the most common length and no NULL element.

    Rows with a NULL vector or a NULL in ``required`` are dropped first.  The
    most common length (ties: the longer) is a one-row aggregate.
    """
    base = df.filter(F.col(col).isNotNull())
    for c in required:
        base = base.filter(F.col(c).isNotNull())
    lengths = base.groupBy(F.size(col).alias("_len")).agg(F.count(F.lit(1)).alias("_c"))
    top = lengths.orderBy(F.col("_c").desc(), F.col("_len").desc()).limit(1).select(F.col("_len").alias("_D"))
    ok = with_scalars(base, top).filter(
        (F.size(col) == F.col("_D")) & F.forall(col, lambda x: x.isNotNull()))
    return ok.drop("_D").withColumn(col, F.col(col).cast("array<double>"))


def vector_stats(df: DataFrame, col: str, fit_rows: Column | None = None) -> DataFrame:
    """One row: per-dimension mean and population std (0 replaced by 1) as arrays."""
    src = df.filter(fit_rows) if fit_rows is not None else df
    flat = src.select(F.posexplode(col).alias("_i", "_v"))
    per_dim = flat.groupBy("_i").agg(F.avg("_v").alias("_m"), F.stddev_pop("_v").alias("_s"))
    return per_dim.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_m"))), lambda s: s["_m"]).alias("_mean"),
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_s"))),
                    lambda s: F.when(s["_s"] == 0, F.lit(1.0)).otherwise(s["_s"])).alias("_std"))


def standardise(df: DataFrame, col: str, stats: DataFrame, out: str | None = None) -> DataFrame:
    """``(x - mean) / std`` element-wise with a one-row statistics table."""
    out = out or col
    z = F.zip_with(F.zip_with(col, "_mean", lambda x, m: x - m), "_std", lambda d, s: d / s)
    return with_scalars(df, stats).withColumn(out, z).drop("_mean", "_std")


def centre(df: DataFrame, col: str, stats: DataFrame, out: str | None = None) -> DataFrame:
    out = out or col
    return with_scalars(df, stats).withColumn(out, F.zip_with(col, "_mean", lambda x, m: x - m)) \
        .drop("_mean", "_std")


def dot(a, b) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def l1_distance(a, b) -> Column:
    """Sum of absolute element differences."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda acc, v: acc + v)


def elementwise_max_by_group(df: DataFrame, keys: Sequence[str], col: str, out: str = "pooled") -> DataFrame:
    """Element-wise maximum of all vectors of a group.

    NULL elements count as missing and positions beyond a vector's length are
    missing; the result is as long as the group's longest vector, NULL where
    every vector is missing.  Exploding by dimension keeps each aggregate
    small and lets Spark combine partial maxima map-side.
    """
    keys = list(keys)
    flat = df.filter(F.col(col).isNotNull()).select(*keys, F.posexplode(col).alias("_i", "_v"))
    per_dim = flat.groupBy(*keys, "_i").agg(F.max("_v").alias("_m"))
    return per_dim.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_m"))), lambda s: s["_m"]).alias(out))


def moving_max(df: DataFrame, series: str, pos: str, row_id: str, col: str,
               radii: Sequence[tuple[int, int]], out: str = "pooled") -> DataFrame:
    """Element-wise maxima over position windows, one column ``{out}_{k}`` per scale.

    For each ``(before, after)`` in ``radii`` the window holds the series'
    rows with ``pos - before <= p <= pos + after``; positions are unique in a
    series.  Each scale's vector is as long as the longest vector in its window.

    Maxima of 1, 2, 4, ... positions are built from two shifted ones of half the
    length, and any window is the union of two of those on each side.  So all
    frames are single rows, and work grows with the logarithm of the width.
    """
    rows = df.where(F.col(col).isNotNull()).select(*dict.fromkeys((series, pos, row_id)), col)
    spans = rows.groupBy(series).agg(F.min(pos).alias("_first"), F.max(pos).alias("_last"))
    every = F.explode(F.sequence("_first", "_last")).alias(pos)
    grid = spans.select(series, every).join(rows, [series, pos], "left").withColumns({"_ahead0": F.col(col), "_back0": F.col(col)})
    order = Window.partitionBy(series).orderBy(pos)
    shifts = {"_ahead": lambda table, n: F.lead(table, n).over(order), "_back": lambda table, n: F.lag(table, n).over(order)}

    def larger(a: Column, b: Column) -> Column:
        return F.coalesce(F.zip_with(a, b, lambda x, y: F.greatest(x, y)), a, b)

    widest = max(max(r) for r in radii) + 1
    for level in range(1, widest.bit_length()):
        halves = {side: F.col(f"{side}{level - 1}") for side in shifts}
        grid = grid.withColumns({f"{side}{level}": larger(half, shifts[side](half, 1 << level - 1)) for side, half in halves.items()})

    def reach(side: str, length: int) -> Column:
        """The maximum of ``length`` positions from this one on."""
        level = length.bit_length() - 1
        table, rest = F.col(f"{side}{level}"), length - (1 << level)
        return larger(table, shifts[side](table, rest)) if rest else table

    pooled = [larger(reach("_ahead", after + 1), reach("_back", before + 1)).alias(f"{out}_{k}") for k, (before, after) in enumerate(radii)]
    return grid.select(*dict.fromkeys((row_id, series, pos)), col, *pooled).where(F.col(col).isNotNull()).drop(col)


def multiscale_max(df: DataFrame, series: str, pos: str, row_id: str, col: str, out: str = "pooled") -> DataFrame:
    """Element-wise maxima over the radii 1, 2, 4, ... in one array.

    A series of ``T`` rows has the scales with ``2^p + 1 < T``; a shorter one has none.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(series).agg(F.count(F.lit(1)).alias("_T"))
    longest = counts.agg(F.max("_T")).first()[0] or 0
    scales = [p for p in range(longest.bit_length()) if 2 ** p + 1 < longest]
    pooled = moving_max(df, series, pos, row_id, col, [(2 ** p, 2 ** p) for p in scales] or [(0, 0)], "_s").join(counts, series)
    nothing = F.array().cast(df.schema[col].dataType)
    parts = [F.when(F.lit(2 ** p + 1) < F.col("_T"), F.col(f"_s_{k}")).otherwise(nothing) for k, p in enumerate(scales)]
    return pooled.select(*dict.fromkeys((row_id, series, pos)), F.concat(nothing, *parts).alias(out))


def flatten_vectors(df: DataFrame, col: str, dims: int, prefix: str = "emb_") -> DataFrame:
    """One column per vector element: ``emb_0 .. emb_{dims-1}`` (missing elements NULL)."""
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, *[F.get(F.col(col), i).alias(f"{prefix}{i}") for i in range(dims)])


def pad_array(col, target_len, side: str = "right") -> Column:
    """Pad an array with NULLs to ``target_len`` (never truncates).

    ``side``: ``right``, ``left`` or ``both`` (an odd extra goes right).
    """
    c = F.col(col) if isinstance(col, str) else col
    total = F.greatest(F.lit(target_len) - F.size(c), F.lit(0))
    if side == "right":
        left, right = F.lit(0), total
    elif side == "left":
        left, right = total, F.lit(0)
    else:
        left = F.floor(total / 2).cast("int")
        right = total - left
    null = F.lit(None).cast("double")
    return F.concat(F.array_repeat(null, left.cast("int")), c.cast("array<double>"),
                    F.array_repeat(null, right.cast("int")))


def one_hot(label, n_classes: int) -> Column:
    """Indicator array per class ``0..n-1``; two classes give a single indicator of class 1."""
    c = F.col(label) if isinstance(label, str) else label
    if n_classes == 2:
        return F.array((c == 1).cast("int"))
    return F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda i: (c == i).cast("int"))
