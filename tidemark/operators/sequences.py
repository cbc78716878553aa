"""Operators on fixed-length labelled series stored long: ``(series..., pos, value)``.

Series lengths are per dataset (the longest line), obtained by a small
aggregate and joined back; padding grids are generated per series with
``sequence`` and attached with an equi-join on ``(series, pos)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import seeded_hash


def padded_grid(values: DataFrame, series: Sequence[str], group: Sequence[str], pos: str = "pos",
                value: str = "value") -> DataFrame:
    """Every series padded with NULL to the longest length ``T`` of its group.

    Adds ``T`` (group length).  ``series`` must include the ``group`` columns.
    """
    series, group = list(series), list(group)
    lengths = values.groupBy(*group).agg((F.max(pos) + 1).alias("T"))
    keys = values.select(*series).distinct().join(lengths, group)
    grid = keys.select(*series, "T", F.explode(F.sequence(F.lit(0), F.col("T") - 1)).alias(pos))
    return grid.join(values.select(*series, pos, value), [*series, pos], "left")


def center(values: DataFrame, series: Sequence[str], group: Sequence[str], pos: str = "pos",
           value: str = "value") -> DataFrame:
    """Shift series so leading and trailing missing stretches balance.

    Applies only when some series of the group lacks its first or last value
    (after padding to ``T``); then each series moves by
    ``(lead + trail) // 2 - lead`` positions, cyclically; all-missing series
    stay put.
    """
    series, group = list(series), list(group)
    grid = padded_grid(values, series, group, pos, value)
    per_series = grid.groupBy(*series).agg(
        F.first("T").alias("T"),
        F.min(F.when(F.col(value).isNotNull(), F.col(pos))).alias("_first"),
        F.max(F.when(F.col(value).isNotNull(), F.col(pos))).alias("_last"),
        F.max(F.when((F.col(pos) == 0) & F.col(value).isNull(), 1).otherwise(0)).alias("_miss0"),
        F.max(F.when((F.col(pos) == F.col("T") - 1) & F.col(value).isNull(), 1).otherwise(0)).alias("_missT"))
    needed = per_series.groupBy(*group).agg(
        (F.max(F.greatest("_miss0", "_missT")) > 0).alias("_needed"))
    lead = F.col("_first")
    trail = F.col("T") - 1 - F.col("_last")
    offset = F.when(F.col("_needed") & F.col("_first").isNotNull(),
                    F.floor((lead + trail) / 2) - lead).otherwise(F.lit(0))
    shifts = per_series.join(needed, group).select(*series, offset.cast("int").alias("_off"))
    moved = grid.join(shifts, series)
    return moved.select(*series, F.pmod(F.col(pos) + F.col("_off"), F.col("T")).cast("int").alias(pos), value)


def split_sections(values: DataFrame, series: Sequence[str], group: Sequence[str], max_len: int,
                   pos: str = "pos", value: str = "value") -> DataFrame:
    """Cut series longer than ``max_len`` into ``T // max_len`` near-equal sections.

    With ``T = q * sections + r`` the first ``r`` sections have ``q + 1``
    positions and the rest ``q``, padded with NULL to ``q + 1``; series are
    padded to ``T`` first.  When fewer than two sections result, the series
    is one section 0 with its own positions.
    """
    series, group = list(series), list(group)
    lengths = values.groupBy(*group).agg((F.max(pos) + 1).alias("T"))
    lengths = lengths.withColumn("_k", (F.col("T") / max_len).cast("int"))
    tagged = values.join(lengths, group)
    short = tagged.filter(F.col("_k") < 2).select(*series, F.lit(0).alias("section"), pos, value)
    long_keys = tagged.filter(F.col("_k") >= 2).select(*series, "T", "_k").distinct()
    q = (F.col("T") / F.col("_k")).cast("int")
    r = F.col("T") - q * F.col("_k")
    cells = (long_keys.withColumn("_q", q).withColumn("_r", r)
             .withColumn("section", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
             .withColumn("_in", F.explode(F.sequence(F.lit(0), F.col("_q")))))
    length = F.when(F.col("section") < F.col("_r"), F.col("_q") + 1).otherwise(F.col("_q"))
    start = F.col("section") * F.col("_q") + F.least(F.col("section"), F.col("_r"))
    cells = cells.withColumn("_src", F.when(F.col("_in") < length, start + F.col("_in")))
    long = (cells.join(values.select(*series, F.col(pos).alias("_src"), value), [*series, "_src"], "left")
            .select(*series, F.col("section").cast("int"), F.col("_in").cast("int").alias(pos), value))
    return short.unionByName(long)


def keep_masks(df: DataFrame, series: Sequence[str], group_len: str, seed: int, pos: str = "pos",
               value: str = "value", p: float = 0.5, n_spans: int = 5, span_share: float = 0.1) -> DataFrame:
    """Random keep-masks per timestamp, each ANDed with "value present".

    binomial: keep with probability ``p``; continuous: hide ``n_spans`` spans
    of ``int(span_share * T)`` steps at random starts; all_true; all_false;
    mask_last: hide the last step only.  Draws are hashes of the seed and the
    row key, so a rerun gives the same masks.
    """
    series = list(series)
    present = F.col(value).isNotNull()
    binom = seeded_hash(seed, *series, F.col(pos)) < F.lit(int(p * 2 ** 62))
    span = F.greatest(F.floor(F.col(group_len) * span_share), F.lit(1)).cast("long")
    starts = F.transform(F.sequence(F.lit(0), F.lit(n_spans - 1)),
                         lambda i: F.pmod(seeded_hash(seed + 1, *series, i), F.col(group_len) - span + 1))
    hidden = F.exists(starts, lambda s: (F.col(pos) >= s) & (F.col(pos) < s + span))
    return df.select(
        *series, pos,
        (binom & present).alias("binomial"),
        (~hidden & present).alias("continuous"),
        present.alias("all_true"),
        F.lit(False).alias("all_false"),
        ((F.col(pos) != F.col(group_len) - 1) & present).alias("mask_last"),
    )
