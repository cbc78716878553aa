"""Per-series work on series of any length.

A window over a whole series runs in one task.  These helpers cut a series into
chunks of consecutive rows, so that each chunk is a window partition of its own:
row positions come from counts per part of the series, rows that look back a few
rows get a copy of the end of the chunk before, and running totals start from
the totals of all earlier chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 50_000
PARTS = 64


def number_rows(df: DataFrame, key: str, order: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add each row's 0-based ``pos`` in its series and the series' length ``n``.

    Series longer than a chunk are cut at quantiles of ``order``, the parts are
    numbered on their own and each continues from the count of those before it.
    """
    marks = F.percentile_approx(order, [k / PARTS for k in range(1, PARTS)], 10_000)
    series = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), marks.alias("_marks"))
              .withColumn("_marks", F.when(F.col("n") > chunk_rows, F.array_distinct("_marks"))))
    part = F.when(F.col("_marks").isNull(), 0).otherwise(F.size(F.filter("_marks", lambda m: m < F.col(order))))
    parted = df.join(series, key).withColumn("_part", part).drop("_marks")
    earlier = Window.partitionBy(key).orderBy("_part")
    counts = (parted.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select(key, "_part", (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before")))
    place = F.row_number().over(Window.partitionBy(key, "_part").orderBy(order)) - 1
    return parted.join(counts, [key, "_part"]).withColumn("pos", (F.col("_before") + place).cast("int")).drop("_part", "_before")


def chunk_of(pos: str = "pos", chunk_rows: int = CHUNK_ROWS) -> Column:
    return F.floor(F.col(pos) / chunk_rows).cast("int")


def with_lead_in(df: DataFrame, rows: int, pos: str = "pos", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``chunk``, and copy the last ``rows`` rows of each chunk into the next one.

    Windows over (series, chunk) then see what precedes a chunk's own rows; keep
    those with ``own_rows`` afterwards.
    """
    here = chunk_of(pos, chunk_rows)
    shared = F.col(pos) % chunk_rows >= chunk_rows - rows
    return df.withColumn("chunk", F.explode(F.when(shared, F.array(here, here + 1)).otherwise(F.array(here))))


def own_rows(df: DataFrame, pos: str = "pos", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    return df.where(F.col("chunk") == chunk_of(pos, chunk_rows)).drop("chunk")


def running_moments(df: DataFrame, key: str, value: str, pos: str = "pos", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``seen``, ``mean`` and ``deviation`` (population) of all values of a series up to each row.

    NULL values are skipped.  The moments inside a chunk are merged with those of
    all chunks before it.
    """
    chunked = df.withColumn("_chunk", chunk_of(pos, chunk_rows))
    n, total, spread = F.count(value), F.sum(value), F.count(value) * F.var_pop(value)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (chunked.groupBy(key, "_chunk").agg(n.alias("_n"), total.alias("_t"), spread.alias("_s"))
               .withColumn("_q", F.col("_s") + F.try_divide(F.col("_t") * F.col("_t"), F.col("_n")))
               .select(key, "_chunk", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}0") for c in ("_n", "_t", "_q"))))
    inside = Window.partitionBy(key, "_chunk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    joined = (chunked.join(earlier, [key, "_chunk"])
              .withColumns({"_n1": F.count(value).over(inside), "_m1": F.coalesce(F.avg(value).over(inside), F.lit(0.0)),
                            "_s1": F.coalesce(F.var_pop(value).over(inside), F.lit(0.0)), "_m0": F.coalesce(F.try_divide("_t0", "_n0"), F.lit(0.0))})
              .withColumn("seen", F.col("_n0") + F.col("_n1")))
    gap = F.col("_m1") - F.col("_m0")
    share = F.try_divide("_n1", "seen")
    old = F.coalesce(F.try_divide("_q0", "_n0"), F.lit(0.0)) - F.col("_m0") * F.col("_m0")
    variance = (1 - share) * F.greatest(old, F.lit(0.0)) + share * F.col("_s1") + share * (1 - share) * gap * gap
    return (joined.withColumns({"mean": F.col("_m0") + share * gap, "deviation": F.sqrt(variance)})
            .drop("_chunk", "_n0", "_t0", "_q0", "_n1", "_m1", "_s1", "_m0"))
