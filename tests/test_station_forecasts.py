"""Forecasts of all channels: the fit against a direct one, and laws of the forecast table."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import horizons
from tidemark.plans import loads, station_forecasts

TINY = dict(output_dims=8, hidden_dims=4, depth=3)


@pytest.fixture(scope="module")
def steps():
    rng = np.random.default_rng(1)
    rows = []
    for name, n in (("a", 230), ("b", 90)):
        for pos in range(n):
            values = [None if rng.random() < 0.03 else float(v) for v in rng.normal(5, 2, 2)]
            rows.append((name, pos, "train" if pos < 0.6 * n else "valid" if pos < 0.8 * n else "test", pos, rng.normal(size=3).tolist(), values, [5.0, 4.0], [2.0, 0.0]))
    return rows


def direct(steps, split, horizon, skip):
    """Features and scaled later values of every step, one row each."""
    x, y = [], []
    for name in "ab":
        part = [r for r in steps if r[0] == name and r[2] == split]
        scaled = (np.array([r[5] for r in part], float) - [5, 4]) / [2, 1]
        for i, r in enumerate(part):
            if i + horizon < len(part) and r[1] >= skip:
                x.append(r[4])
                y.append(scaled[i + 1:i + 1 + horizon].T.ravel())
    return np.array(x), np.array(y)


def test_fits_equal_direct_ones(spark, steps):
    schema = "station string, pos int, split string, at int, embedding array<float>, values array<double>, means array<double>, deviations array<double>"
    chunks = horizons.step_chunks(spark.createDataFrame(steps, schema).repartition(3), "station", 7, chunk_steps=16).cache()
    full = [r for r in steps if None not in r[5]]
    fits = horizons.fit_horizons(chunks, 3, 2, [3, 7], skip=10, alphas=(0.1, 50))
    errors = horizons.error_sums(chunks.where("split = 'test'"), 2, fits)
    for k, fit in enumerate(fits):
        x, y = direct(steps, "train", fit.horizon, 10)
        assert len(x) and len(full) < len(steps)
        sums = horizons.product_sums(chunks.where("split = 'train'"), 2, [fit.horizon], 10)[fit.horizon]
        assert sums[0, 0] == len(x) and np.allclose(sums[1:, 1:4], x.T @ x, rtol=1e-5)
        x, y = direct(steps, "test", fit.horizon, 0)
        gap = (x @ fit.weights + fit.intercepts - y).reshape(len(x), 2, -1)
        want = np.nansum(gap ** 2, axis=(0, 2))
        mine = errors[errors.fit == k]
        assert np.allclose(mine.squared, want, rtol=1e-5) and np.allclose(mine.squared_raw, want * [4, 1], rtol=1e-5)
        assert mine.cells.tolist() == (~np.isnan(gap)).sum(axis=(0, 2)).tolist()


def test_known_relation_is_learned(spark):
    """Later values that depend on the embedding alone are forecast."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    y = np.zeros((400, 1))
    y[1:, 0] = x[:-1] @ [1, -2, 0.5]
    splits = ["train"] * 250 + ["valid"] * 75 + ["test"] * 75
    rows = pd.DataFrame({"s": "a", "pos": range(400), "split": splits, "at": range(400), "embedding": x.tolist(), "values": y.tolist()})
    steps = spark.createDataFrame(rows).withColumns({"means": F.array(F.lit(0.0)), "deviations": F.array(F.lit(1.0))})
    chunks = horizons.step_chunks(steps, "s", 1, chunk_steps=100)
    fit, = horizons.fit_horizons(chunks, 3, 1, [1], skip=0)
    assert fit.alpha == 0.1 and np.allclose(fit.weights[:, 0], [1, -2, 0.5], atol=0.01)


def readings(spark, tmp_path, name, change=lambda df: df):
    """Two made-up stations with daily cycles, one missing a channel."""
    rng = np.random.default_rng(3)
    frames = []
    for station, n in (("A", 500), ("B", 420)):
        t = np.arange(n)
        part = pd.DataFrame({"station": station, "recorded_at": pd.Timestamp("2025-03-01") + pd.to_timedelta(t, "h")})
        for k, c in enumerate(loads.CHANNELS):
            part[c] = 10 * (k + 1) + (k + 1) * np.sin(2 * np.pi * t / 24 + k) + rng.normal(0, 0.1, n)
        frames.append(part)
    frames[1]["load_b"] = np.nan
    frames[0].loc[[450, 455], "ot"] = np.nan
    df = change(pd.concat(frames, ignore_index=True))
    (tmp_path / name).mkdir()
    df.astype({"recorded_at": "datetime64[us]"}).to_parquet(tmp_path / name / "transformer_loads.parquet")
    return df, str(tmp_path / name)


def forecasts(spark, root, **options):
    rows = station_forecasts.forecast_station_channels(spark, root, size=TINY, padding=20, **options).collect()
    return {(r.station, r.recorded_at, r.channel): (r.actual, r.predicted) for r in rows}


def test_station_forecasts(spark, tmp_path):
    df, root = readings(spark, tmp_path, "plain")
    got = forecasts(spark, root, out=str(tmp_path / "out"))
    assert len(got) == 7 * (100 - 24 + 84 - 24)
    a = df[df.station == "A"].reset_index(drop=True)
    for (station, at, channel), (actual, predicted) in got.items():
        assert (predicted is None) == (station == "B" and channel == "load_b")
        if station == "A":
            row = a.index[a.recorded_at == at][0]
            want = a[channel][row + 1:row + 25].tolist()
            assert actual == [None if np.isnan(v) else v for v in want] and np.isfinite(predicted).all()
    metrics = spark.read.parquet(str(tmp_path / "out" / "metrics")).toPandas().set_index("channel")
    assert (metrics.mse < 0.9).all()  # a forecast of the mean would have 1
    errors = [np.array(x, float) - y for (s, _, c), (x, y) in got.items() if c == "ot"]
    assert metrics.mae_raw["ot"] == pytest.approx(np.nanmean(np.abs(errors)))

    def later_and_doubled(df):
        df.loc[(df.station == "A") & (df.recorded_at >= a.recorded_at[450]), "load_a"] *= 3
        df.loc[df.station == "A", "load_c"] *= 2
        return df

    changed = forecasts(spark, readings(spark, tmp_path, "changed", later_and_doubled)[1])
    for (station, at, channel), (_, predicted) in got.items():
        if station == "A" and at < a.recorded_at[450]:
            assert np.allclose(np.array(predicted) * (2 if channel == "load_c" else 1), changed[station, at, channel][1], rtol=1e-3)


def test_evaluation_covers_horizons_and_channels(spark, root):
    got = station_forecasts.evaluate_forecasting(spark, root, size=TINY, horizons_=(24, 48)).toPandas()
    assert len(got) == 14 and set(got.channel) == set(loads.CHANNELS) and (got.mse > 0).all() and (got.mae_raw > 0).all()


def test_a_task_holds_few_chunks_of_many(spark):
    chunks = horizons._dealt(spark.range(40 * horizons.CHUNKS_IN_TASK).coalesce(1))
    held = chunks.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert held[0] <= 2 * horizons.CHUNKS_IN_TASK and held[1] == 40 * horizons.CHUNKS_IN_TASK
