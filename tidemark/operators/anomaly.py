"""Anomaly scoring rules on long series tables ``(series_id, ts, ...)``.

Positions, scores and thresholds are worked out in chunks of a series, so a long
one spreads over many tasks (see ``chunks``).  Alert suppression, which reads its
own output, has a module of its own (``suppression``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import chunks
from .windows import row_position, series_window


def half_split(df: DataFrame, key: str = "series_id", order: str = "ts", chunk_rows: int = chunks.CHUNK_ROWS) -> DataFrame:
    """Add ``pos``, ``n`` and ``split``: train for the first ``floor(n / 2)`` rows of a series, else test."""
    p = chunks.number_rows(df, key, order, chunk_rows)
    return p.withColumn("split", F.when(F.col("pos") < F.floor(F.col("n") / 2), "train").otherwise("test"))


def relative_score(df: DataFrame, key: str = "series_id", value: str = "value", window: int = 21,
                   chunk_rows: int = chunks.CHUNK_ROWS) -> DataFrame:
    """``err = |x - previous x|``; ``score = (err - ma) / ma`` with ``ma`` the mean of
    the previous ``window`` errors, all of which must exist and be non-NULL.  Expects ``pos``."""
    lead_in = chunks.with_lead_in(df, window + 1, "pos", chunk_rows)
    before = F.lag(value, 1).over(series_window([key, "chunk"], "pos"))
    return chunks.own_rows(_scored(lead_in.withColumn("err", F.abs(F.col(value) - before)), key, window), "pos", chunk_rows)


def relative_score_from_err(df: DataFrame, key: str = "series_id", window: int = 21, chunk_rows: int = chunks.CHUNK_ROWS) -> DataFrame:
    """``score`` as in ``relative_score`` for a given column ``err``."""
    return chunks.own_rows(_scored(chunks.with_lead_in(df, window, "pos", chunk_rows), key, window), "pos", chunk_rows)


def _scored(df: DataFrame, key: str, window: int) -> DataFrame:
    frame = series_window([key, "chunk"], "pos").rowsBetween(-window, -1)
    ma = F.when(F.count("err").over(frame) == window, F.avg("err").over(frame))
    return (df.withColumn("_ma", ma).withColumn("score", F.try_divide(F.col("err") - F.col("_ma"), F.col("_ma"))).drop("_ma"))


def fixed_threshold(df: DataFrame, key: str = "series_id", skip: int = 22, k: float = 4.0) -> DataFrame:
    """Threshold from train scores (``pos >= skip``): ``mean + k * population std``.

    Expects ``pos``, ``split`` and ``score``; alerts only test rows.
    """
    in_fit = (F.col("split") == "train") & (F.col("pos") >= skip)
    stats = (df.filter(in_fit).groupBy(key)
             .agg(F.avg("score").alias("_m"), F.stddev_pop("score").alias("_s")))
    test = df.filter(F.col("split") == "test").join(stats, key, "left")
    thr = F.col("_m") + F.lit(k) * F.col("_s")
    return (test.withColumn("threshold", thr)
            .withColumn("alert", F.coalesce((F.col("score") > F.col("threshold")).cast("int"), F.lit(0)))
            .drop("_m", "_s"))


def expanding_threshold(df: DataFrame, key: str = "series_id", k: float = 4.0, min_share: int = 10,
                        chunk_rows: int = chunks.CHUNK_ROWS) -> DataFrame:
    """Running ``mean + k * population std`` including the current score.

    NULL until ``floor(n / min_share)`` non-NULL scores are seen.  Expects ``pos`` and ``n``.
    """
    known = chunks.running_moments(df, key, "score", "pos", chunk_rows)
    enough = F.col("seen") >= F.greatest(F.floor(F.col("n") / min_share), F.lit(1))
    return (known.withColumn("threshold", F.when(enough, F.col("mean") + F.lit(k) * F.col("deviation")))
            .withColumn("alert", F.coalesce((F.col("score") > F.col("threshold")).cast("int"), F.lit(0)))
            .drop("seen", "mean", "deviation"))


def point_adjust(df: DataFrame, delay: int, key: str = "series_id", order: str = "ts",
                 label: str = "label", alert: str = "alert", out: str = "adjusted") -> DataFrame:
    """Credit each run of consecutive label-1 rows fully if any of its first
    ``delay + 1`` rows is flagged, otherwise not at all; other rows keep their alert."""
    w = series_window(key, order)
    start = (F.col(label) == 1) & (F.coalesce(F.lag(label, 1).over(w), F.lit(0)) != 1)
    staged = (df.withColumn("_i", row_position(w))
              .withColumn("_run", F.sum(start.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    run_w = Window.partitionBy(key, "_run")
    in_head = (F.col("_i") - F.min(F.when(F.col(label) == 1, F.col("_i"))).over(run_w)) <= delay
    hit = F.max(F.when((F.col(label) == 1) & in_head & (F.col(alert) == 1), 1).otherwise(0)).over(run_w)
    return (staged.withColumn(out, F.when(F.col(label) == 1, hit).otherwise(F.col(alert)))
            .drop("_i", "_run"))


def precision_recall_f1(df: DataFrame, label: str = "label", pred: str = "adjusted") -> DataFrame:
    """Pooled precision, recall and F1; an empty denominator gives 0."""
    tp = F.count_if((F.col(pred) == 1) & (F.col(label) == 1))
    pp = F.count_if(F.col(pred) == 1)
    ap = F.count_if(F.col(label) == 1)
    counts = df.agg(tp.alias("tp"), pp.alias("pp"), ap.alias("ap"))
    p = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(F.lit(0.0))
    r = F.when(F.col("ap") > 0, F.col("tp") / F.col("ap")).otherwise(F.lit(0.0))
    staged = counts.select(p.alias("precision"), r.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))) \
        .otherwise(F.lit(0.0))
    return staged.select("precision", "recall", f1.alias("f1"))


def densify_labels(df: DataFrame, key: str = "series_id", ts: str = "ts", label: str = "label", *more: str) -> DataFrame:
    """Labels on a regular grid whose step is the series' smallest positive gap.

    ``label`` is 1 if any point of a slot is labelled 1, and so are the columns
    ``more``; ``observed`` tells whether the slot holds a point.  The grid of each
    series is generated from its own bounds and step.
    """
    distinct_ts = df.select(key, ts).distinct()
    w = Window.partitionBy(key).orderBy(ts)
    gaps = distinct_ts.withColumn("_gap", F.col(ts) - F.lag(ts, 1).over(w))
    stats = gaps.groupBy(key).agg(F.min(ts).alias("_min"), F.max(ts).alias("_max"),
                                  F.min(F.when(F.col("_gap") > 0, F.col("_gap"))).alias("_step"))
    stats = stats.withColumn("_step", F.coalesce("_step", F.lit(1)).cast("long"))
    flags = {name: f"_lab{i}" for i, name in enumerate((label, *more))}
    slots = (df.join(stats, key)
             .withColumn("_slot", F.floor((F.col(ts) - F.col("_min")) / F.col("_step")).cast("long"))
             .groupBy(key, "_slot").agg(*(F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(flag) for name, flag in flags.items())))
    grid = stats.select(key, "_min", "_step", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_max") - F.col("_min")) / F.col("_step")).cast("long")))
        .alias("_slot"))
    flagged = {name: F.coalesce(flag, F.lit(0)).cast("int").alias(name) for name, flag in flags.items()}
    return (grid.join(slots, [key, "_slot"], "left")
            .select(key, (F.col("_min") + F.col("_slot") * F.col("_step")).alias(ts), flagged.pop(label),
                    F.col("_lab0").isNotNull().alias("observed"), *flagged.values()))
