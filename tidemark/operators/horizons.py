"""Ridge regression of many later values on an embedding, for all horizons in one pass.

A series is cut into chunks of consecutive steps that also carry the values after
them, as many as the longest horizon.  Inside a task, the products of a chunk's
embeddings with its later values are summed for every horizon; no row ever holds
its own targets.  Spark adds the sums up, and the small systems are solved for
every penalty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .regression import RIDGE_ALPHAS, solve_ridge

CHUNK_STEPS = 2048
CHUNKS_IN_TASK = 32  # a task holds all of its chunks, which are large rows


class Fit(NamedTuple):
    horizon: int
    alpha: float
    weights: np.ndarray  # features x (channels * horizon)
    intercepts: np.ndarray


def step_chunks(steps: DataFrame, key: str, ahead: int, chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """One row per series, split and chunk, with flat arrays of its embeddings and values.

    ``steps`` has ``pos`` (consecutive within a split), ``split``, ``at``,
    ``embedding``, ``values`` (one per channel), and the series' ``means`` and
    ``deviations``.  ``values`` go on for up to ``ahead`` steps after the chunk.
    """
    own = F.floor(F.col("pos") / chunk_steps).cast("int")
    first = F.greatest(F.floor((F.col("pos") - ahead) / chunk_steps), F.lit(0)).cast("int")
    shared = steps.withColumns({"own": own, "chunk": F.explode(F.sequence(first, own))})
    inside = F.col("chunk") == F.col("own")
    step = F.struct("pos", "values", *(F.when(inside, F.col(c)).alias(c) for c in ("at", "embedding")))
    held = F.filter("steps", lambda s: s["at"].isNotNull())
    return (shared.groupBy(key, "split", "chunk").agg(F.array_sort(F.collect_list(step)).alias("steps"), F.first("means").alias("means"),
                                                      F.first("deviations").alias("deviations"))
            .where(F.size(held) > 0)  # a chunk with nothing but later values has no rows to explain
            .select(key, "split", held[0]["pos"].alias("start"), F.transform(held, lambda s: s["at"]).alias("times"),
                    F.flatten(F.transform(held, lambda s: s["embedding"])).alias("x"),
                    F.flatten(F.transform("steps", lambda s: s["values"])).alias("y"), "means", "deviations"))


def _dealt(chunks: DataFrame) -> DataFrame:
    """The chunks in partitions of about equal, bounded size, however many there are."""
    return chunks.repartition(max(1, math.ceil(chunks.count() / CHUNKS_IN_TASK), chunks.sparkSession.sparkContext.defaultParallelism))


def _scaled(row, channels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embeddings, values in units of their channel's deviation (missing: NaN), and those deviations."""
    spread = np.where(np.asarray(row.deviations, float) == 0, 1.0, np.asarray(row.deviations, float))
    y = (np.asarray(row.y, float).reshape(-1, channels) - np.asarray(row.means, float)) / spread
    return np.asarray(row.x, float).reshape(len(row.times), -1), y, spread


def later_values(y: np.ndarray, horizon: int, rows: int) -> np.ndarray:
    """The next ``horizon`` values of each of the first ``rows`` steps that have them all: steps x channels x horizon."""
    if len(y) <= horizon:
        return np.zeros((0, y.shape[1], horizon))
    return np.lib.stride_tricks.sliding_window_view(y[1:], horizon, axis=0)[:rows]


def _known(y: np.ndarray) -> np.ndarray:
    """Missing values repeat the one before, or the channel's mean at the start."""
    return pd.DataFrame(y).ffill().fillna(0.0).to_numpy()


def product_sums(chunks: DataFrame, channels: int, horizons: Sequence[int], skip: int) -> dict[int, np.ndarray]:
    """Per horizon: the summed products of (1, x) with (1, x, later values) over all steps from ``skip`` on."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples():
                x, y, _ = _scaled(row, channels)
                y, unused = _known(y), max(0, skip - row.start)
                for h in horizons:
                    later = later_values(y, h, len(x))[unused:]
                    if len(later):
                        left = np.hstack([np.ones((len(later), 1)), x[unused:unused + len(later)]])
                        sums[h] = sums.get(h, 0) + left.T @ np.hstack([left, later.reshape(len(later), -1)])
        for h, total in sums.items():
            yield pd.DataFrame({"horizon": h, "place": range(len(total)), "total": list(total)})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return part.head(1).assign(total=[np.sum(np.stack(part["total"]), axis=0)])

    schema = "horizon int, place int, total array<double>"
    rows = _dealt(chunks).mapInPandas(run, schema).groupBy("horizon", "place").applyInPandas(add, schema).collect()  # one row per horizon and feature
    return {h: np.array([r.total for r in sorted(rows, key=lambda r: r.place) if r.horizon == h]) for h in {r.horizon for r in rows}}


def solve(sums: np.ndarray | None, horizon: int, features: int, channels: int, alpha: float) -> Fit:
    """The ridge fit of summed products; without any, it predicts each channel's mean."""
    if sums is None:
        return Fit(horizon, alpha, np.zeros((features, channels * horizon)), np.zeros(channels * horizon))
    n, means = sums[0, 0], sums[0, 1:] / sums[0, 0]
    centred = sums[1:, 1:] - n * np.outer(means[:features], means)
    return Fit(horizon, alpha, *solve_ridge(means[:features], means[features:], centred[:, :features], centred[:, features:], alpha))


def error_sums(chunks: DataFrame, channels: int, fits: Sequence[Fit]) -> pd.DataFrame:
    """Squared and absolute errors per fit and channel, scaled and raw, over all known later values."""
    sent = chunks.sparkSession.sparkContext.broadcast(list(fits))
    names = ["squared", "absolute", "squared_raw", "absolute_raw", "cells"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(sent.value), channels, len(names)))
        for batch in batches:
            for row in batch.itertuples():
                x, y, spread = _scaled(row, channels)
                for k, fit in enumerate(sent.value):
                    later = later_values(y, fit.horizon, len(x))
                    gap = (x[:len(later)] @ fit.weights + fit.intercepts).reshape(later.shape) - later
                    known = ~np.isnan(gap)
                    gap = np.where(known, gap, 0.0)
                    squared, absolute = (gap * gap).sum(axis=(0, 2)), np.abs(gap).sum(axis=(0, 2))
                    spread_known = np.nan_to_num(spread)
                    sums[k] += np.stack([squared, absolute, squared * spread_known ** 2, absolute * spread_known, known.sum(axis=(0, 2))], axis=1)
        fit, channel = np.divmod(np.arange(len(sent.value) * channels), channels)
        yield pd.DataFrame({"fit": fit, "channel": channel} | dict(zip(names, sums.reshape(-1, len(names)).T)))

    parts = _dealt(chunks).mapInPandas(run, "fit int, channel int, " + ", ".join(f"{n} double" for n in names))
    out = parts.groupBy("fit", "channel").agg(*(F.sum(n).alias(n) for n in names)).toPandas()  # one row per fit and channel
    sent.unpersist()
    return out.sort_values(["fit", "channel"], ignore_index=True)


def fit_horizons(chunks: DataFrame, features: int, channels: int, horizons: Sequence[int], skip: int,
                 alphas: Sequence[float] = RIDGE_ALPHAS) -> list[Fit]:
    """The fit of each horizon on the train chunks whose penalty has the least RMSE + MAE on the valid ones."""
    sums = product_sums(chunks.where("split = 'train'"), channels, horizons, skip)
    fits = [solve(sums.get(h), h, features, channels, float(a)) for h in horizons for a in alphas]
    errors = error_sums(chunks.where("split = 'valid'"), channels, fits).groupby("fit").sum()
    score = np.full(len(fits), np.inf)
    known = errors[errors.cells > 0]
    score[known.index] = np.sqrt(known.squared / known.cells) + known.absolute / known.cells
    return [fits[k + int(score[k:k + len(alphas)].argmin())] for k in range(0, len(fits), len(alphas))]


def predictions(chunks: DataFrame, key: str, channels: Sequence[str], fit: Fit) -> DataFrame:
    """``key``, ``at``, ``channel`` and the later values, true and predicted, scaled and raw, of every step that has them all."""
    sent = chunks.sparkSession.sparkContext.broadcast(fit)
    columns = ["actual", "predicted", "actual_scaled", "predicted_scaled"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = lambda cells, missing: [None if gone else [None if np.isnan(v) else v for v in line] for line, gone in zip(cells.tolist(), missing)]
        for batch in batches:
            for row in batch.itertuples():
                x, y, spread = _scaled(row, len(channels))
                raw = np.asarray(row.y, float).reshape(-1, len(channels))
                scaled = later_values(y, sent.value.horizon, len(x))
                if not len(scaled):
                    continue
                guess = (x[:len(scaled)] @ sent.value.weights + sent.value.intercepts).reshape(scaled.shape)
                means = np.asarray(row.means, float)
                unknown = np.tile(np.isnan(means), len(scaled))
                cells = [later_values(raw, sent.value.horizon, len(x)), guess * spread[:, None] + means[:, None], scaled, guess]
                flat = [c.reshape(-1, sent.value.horizon) for c in cells]
                yield pd.DataFrame({key: getattr(row, key), "at": np.repeat(np.asarray(row.times)[:len(scaled)], len(channels)), "channel": list(channels) * len(scaled)}
                                   | {name: listed(c, unknown if "predicted" in name else np.zeros(len(c), bool)) for name, c in zip(columns, flat)})

    kinds = {f.name: f.dataType for f in chunks.schema}
    return _dealt(chunks).mapInPandas(run, f"`{key}` {kinds[key].simpleString()}, at {kinds['times'].elementType.simpleString()}, channel string, "
                                   + ", ".join(f"{c} array<double>" for c in columns))
