"""Sampled forecasts from counts of which value follows which.

The values of a series fall into equal bins between its bounds, and Spark counts
how often one bin follows another.  The distribution of the next value combines
the moves seen from the current bin with those seen anywhere in the series, so
every bin has a successor.  Paths are drawn step by step from that distribution
after the usual cut-offs: temperature, top-k and top-p.

Counting is distributed; the task that draws a series' paths gets its counts,
which the number of bins bounds, and never its history.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 512
MARGIN = 0.25   # room below and above the values seen, as a share of their range
ANYWHERE = 0.1  # weight of a move seen anywhere against one seen from the same bin


def moves_anywhere(counts: np.ndarray) -> np.ndarray:
    """How often each move (``to - from``, shifted by ``n - 1``) occurs in a matrix of counts (from, to)."""
    start, end = np.nonzero(counts)
    return np.bincount(end - start + len(counts) - 1, counts[start, end], 2 * len(counts) - 1)


def next_weights(counts: np.ndarray, anywhere: np.ndarray, bin_: int) -> np.ndarray:
    """Unnormalised weights of all bins to follow ``bin_``; moves beyond the ends stop there."""
    n = len(counts)
    moved = ANYWHERE * anywhere
    weights = counts[bin_] + moved[n - 1 - bin_:2 * n - 1 - bin_]
    weights[0] += moved[:n - 1 - bin_].sum()
    weights[-1] += moved[2 * n - 1 - bin_:].sum()
    if not weights.any():
        weights[bin_] = 1.0  # a single value was seen: it repeats
    return weights


def cut_off(weights: np.ndarray, temperature: float = 1.0, top_k: int = 50, top_p: float = 1.0) -> np.ndarray:
    """Probabilities after temperature, then the ``top_k`` likeliest, then the fewest that reach ``top_p``.

    On equal weights the lower bin comes first.  At least one bin is kept.
    """
    with np.errstate(divide="ignore"):
        scaled = np.log(weights) / temperature
    p = np.exp(scaled - scaled.max())
    order = np.argsort(-p, kind="stable")
    kept = order[:max(1, top_k)]
    reached = np.cumsum(p[kept]) / p[kept].sum()
    if top_p < 1:
        kept = kept[:int(np.searchsorted(reached, top_p)) + 1]
    out = np.zeros(len(p))
    out[kept] = p[kept]
    return out / out.sum()


def draw_paths(counts: np.ndarray, start: int, horizon: int, paths: int, rng: np.random.Generator,
               temperature: float = 1.0, top_k: int = 50, top_p: float = 1.0) -> np.ndarray:
    """Bins of ``paths`` seeded paths of ``horizon`` steps after bin ``start``."""
    totals: dict[int, np.ndarray] = {}
    anywhere = moves_anywhere(counts)
    now, out = np.full(paths, start), np.empty((paths, horizon), np.int64)
    for step in range(horizon):
        chance = rng.random(paths)
        for bin_ in np.unique(now):
            if bin_ not in totals:
                totals[bin_] = np.cumsum(cut_off(next_weights(counts, anywhere, bin_), temperature, top_k, top_p))
            here = now == bin_
            out[here, step] = np.searchsorted(totals[bin_] / totals[bin_][-1], chance[here], "right")
        now = out[:, step]
    return out


def count_transitions(history: DataFrame, key: str, order: str, value: str, bins: int = BINS) -> DataFrame:
    """Per series: ``low`` and ``width`` of its bins, the ``last`` one, and ``moves`` (from, to, n) between neighbours in time.

    Missing values are skipped.
    """
    seen = history.select(F.col(key).alias("key"), F.col(order).alias("order"), F.col(value).cast("double").alias("value")).where(
        "value is not null and not isnan(value) and abs(value) < double('infinity')")
    spread = F.max("value") - F.min("value")
    bounds = seen.groupBy("key").agg((F.min("value") - MARGIN * spread).alias("low"), (spread * (1 + 2 * MARGIN) / bins).alias("width"))
    place = F.when(F.col("width") > 0, F.least(F.floor((F.col("value") - F.col("low")) / F.col("width")), F.lit(bins - 1))).otherwise(0)
    binned = seen.join(bounds, "key").withColumn("bin", place.cast("int"))
    ahead = F.lead("bin").over(Window.partitionBy("key").orderBy("order", "value"))
    moves = (binned.withColumn("to", ahead).groupBy("key", "low", "width", "bin", "to").agg(F.count("*").alias("n")))
    last = F.max(F.when(F.col("to").isNull(), F.col("bin")))
    return (moves.groupBy("key", "low", "width")
            .agg(last.alias("last"), F.collect_list(F.when(F.col("to").isNotNull(), F.struct("bin", "to", "n"))).alias("moves"))
            .withColumnRenamed("key", key))


def sample_transitions(history: DataFrame, key: str, order: str, value: str, horizon: int, paths: int = 20, seed: int = 0,
                       temperature: float = 1.0, top_k: int = 50, top_p: float = 1.0, bins: int = BINS) -> DataFrame:
    """``key``, ``step`` (from 1) and ``samples``: element i of each step belongs to path i.

    A series whose values are all equal repeats that value, and one without
    values has no rows.  The same seed gives the same samples, whatever other
    series there are; twice the values give twice the samples.
    """
    counted = count_transitions(history, key, order, value, bins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                counts = np.zeros((bins, bins), np.float32)
                for move in row["moves"]:
                    counts[move["bin"], move["to"]] = move["n"]
                rng = np.random.default_rng([seed, zlib.crc32(str(row[key]).encode())])
                drawn = draw_paths(counts, row["last"], horizon, paths, rng, temperature, top_k, top_p)
                values = row["low"] + (drawn + 0.5 * (row["width"] > 0)) * row["width"]
                out += [(row[key], step, values[:, step - 1].tolist()) for step in range(1, horizon + 1)]
            keys, steps, samples = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(key).type), pa.array(steps, pa.int32()), pa.array(samples, pa.list_(pa.float64()))],
                                             [key, "step", "samples"])

    return counted.mapInArrow(run, f"`{key}` {history.schema[key].dataType.simpleString()}, step int, samples array<double>")


def with_spread(samples: DataFrame) -> DataFrame:
    """The 0.1, 0.5 and 0.9 quantiles of each step's ``samples``, interpolated linearly, as ``low``, ``median``, ``high``."""
    ranked = F.array_sort("samples")

    def quantile(q: float):
        at = F.lit(q) * (F.size("samples") - 1)
        below, above = F.get(ranked, F.floor(at).cast("int")), F.get(ranked, F.ceil(at).cast("int"))
        return below + (above - below) * (at - F.floor(at))

    return samples.withColumns({"low": quantile(0.1), "median": quantile(0.5), "high": quantile(0.9)})
