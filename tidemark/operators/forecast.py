"""Batch inference with a sampling forecaster.

A predictor factory is called once per task (the place to load a model),
then every context row yields ``n_samples`` sample paths of ``horizon``
steps.  Quantiles per step are exact percentiles over the paths, with the
same linear interpolation as NumPy's default.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Predictor = Callable[[np.ndarray, int, int, np.random.Generator], np.ndarray]


def residual_bootstrap() -> Predictor:
    """Seeded residual bootstrap: the last value plus resampled step changes.

    Paths start at the last observed context value and add step changes
    drawn with replacement from the context's own changes (missing values
    skipped).  A context with no change repeats its last value.
    """
    def predict(context: np.ndarray, horizon: int, n_samples: int, rng: np.random.Generator) -> np.ndarray:
        obs = context[~np.isnan(context)]
        if len(obs) == 0:
            return np.full((n_samples, horizon), np.nan)
        steps = np.diff(obs)
        if len(steps) == 0:
            return np.repeat(obs[-1:], n_samples * horizon).reshape(n_samples, horizon)
        draws = rng.choice(steps, size=(n_samples, horizon), replace=True)
        return obs[-1] + np.cumsum(draws, axis=1)
    return predict


def sample_paths(contexts: DataFrame, key: str, context_col: str, horizon: int, n_samples: int = 100,
                 seed: int = 0, predictor_factory: Callable[[], Predictor] = residual_bootstrap) -> DataFrame:
    """Rows ``(key, sample, step, value)``: ``n_samples`` paths per context."""
    key_type = dict(contexts.dtypes)[key]

    def run(batches):
        predict = predictor_factory()
        for pdf in batches:
            out = []
            for k, ctx in zip(pdf[key], pdf[context_col]):
                arr = np.array([np.nan if v is None else v for v in ctx], dtype=float)
                rng = np.random.default_rng([seed, zlib.crc32(str(k).encode())])
                paths = predict(arr, horizon, n_samples, rng)
                s_idx, h_idx = np.meshgrid(np.arange(n_samples), np.arange(horizon), indexing="ij")
                out.append(pd.DataFrame({key: k, "sample": s_idx.ravel(), "step": h_idx.ravel(),
                                         "value": paths.ravel()}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return contexts.select(key, context_col).mapInPandas(
        run, f"{key} {key_type}, sample int, step int, value double")


def path_quantiles(paths: DataFrame, keys: Sequence[str], qs: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Exact quantiles of the sample values per key and step."""
    q = F.percentile("value", list(qs))
    out = paths.groupBy(*keys, "step").agg(q.alias("_q"))
    return out.select(*keys, "step", *[F.col("_q")[i].alias(f"q{int(round(p * 100)):02d}")
                                       for i, p in enumerate(qs)])
