"""Sampled paths: cut-offs, frequencies against the stated distribution, and laws of the backtest."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators import transitions
from tidemark.plans import forecasting

WALK = "key string, ts long, value double"


def test_cut_offs_keep_the_likeliest():
    weights = np.array([1.0, 4.0, 4.0, 0.0, 1.0])
    assert np.allclose(transitions.cut_off(weights), weights / 10)
    assert np.allclose(transitions.cut_off(weights, temperature=0.5), weights ** 2 / 34)
    assert np.allclose(transitions.cut_off(weights, top_k=1), [0, 1, 0, 0, 0])
    assert np.allclose(transitions.cut_off(weights, top_k=3), np.array([1, 4, 4, 0, 0]) / 9)
    assert np.allclose(transitions.cut_off(weights, top_p=0.75), [0, 0.5, 0.5, 0, 0])


def test_weights_equal_a_plain_count():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 3, (9, 9)).astype(float)
    for bin_ in range(9):
        want = counts[bin_].copy()
        for a in range(9):
            for b in range(9):
                want[min(max(bin_ + b - a, 0), 8)] += transitions.ANYWHERE * counts[a, b]
        assert np.allclose(transitions.next_weights(counts, transitions.moves_anywhere(counts), bin_), want)


def test_steps_are_as_frequent_as_drawn_directly():
    """Counts of many two-step paths against the product of the stated distributions."""
    counts = np.random.default_rng(2).integers(0, 4, (6, 6)).astype(float)
    options = dict(temperature=1.5, top_k=4, top_p=0.9)
    anywhere = transitions.moves_anywhere(counts)
    chance = lambda b: transitions.cut_off(transitions.next_weights(counts, anywhere, b), **options)
    want = chance(2)[:, None] * np.array([chance(b) for b in range(6)])
    drawn = transitions.draw_paths(counts, 2, 2, 200_000, np.random.default_rng(3), **options)
    got = np.zeros((6, 6))
    np.add.at(got, (drawn[:, 0], drawn[:, 1]), 1 / len(drawn))
    assert np.abs(got - want).max() < 0.005 and (got[want == 0] == 0).all()


def test_transitions_equal_a_plain_count(spark):
    rng = random.Random(4)
    series = {name: [round(rng.gauss(0, 1), 2) for _ in range(200)] for name in "ab"}
    rows = [(k, i, v) for k, values in series.items() for i, v in enumerate(values)] + [("a", 500, None), ("c", 0, 7.0), ("d", 0, float("nan"))]
    got = {r.key: r for r in transitions.count_transitions(spark.createDataFrame(rows, WALK).repartition(5), "key", "ts", "value", 16).collect()}
    assert set(got) == {"a", "b", "c"} and got["c"].moves == [] and got["c"].last == 0
    for k, values in series.items():
        spread = max(values) - min(values)
        low, width = min(values) - 0.25 * spread, spread * 1.5 / 16
        bins = [math.floor((v - low) / width) for v in values]
        want = {}
        for pair in zip(bins, bins[1:]):
            want[pair] = want.get(pair, 0) + 1
        assert {(m.bin, m.to): m.n for m in got[k].moves} == want and got[k].last == bins[-1]


def test_samples_follow_seed_scale_and_top_k(spark):
    rng = random.Random(5)
    level, rows = 50.0, []
    for i in range(400):
        level += rng.gauss(0, 1)
        rows.append(("a", i, level))
    table = spark.createDataFrame(rows + [("b", 0, 3.0)], WALK)
    draw = lambda df, **options: {(r.key, r.step): r.samples for r in transitions.sample_transitions(df, "key", "ts", "value", 5, **options).collect()}
    first = draw(table)
    assert first == draw(table.where("key = 'a'").union(table.where("key = 'b'"))) != draw(table, seed=1)
    assert first["b", 5] == [3.0] * 20 and len(set(first["a", 5])) > 5
    doubled = draw(table.withColumn("value", 2 * F.col("value")))
    assert all(np.allclose(np.array(v) * 2, doubled[k]) for k, v in first.items())
    assert all(len(set(v)) == 1 for v in draw(table, top_k=1).values())
    assert abs(np.median(first["a", 1]) - level) < 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_of_closes(spark, scale):
    from tidemark.plans import market
    root = data_dir(scale)
    got = forecasting.backtest_sampled_closes(spark, root).toPandas()
    watch = [r.ticker for r in spark.read.parquet(f"{root}/instruments.parquet").where("on_watchlist").select("ticker").distinct().collect()]
    hourly = market.hourly_bars(spark, root).where("close is not null").select("ticker", "bucket_start", "close").toPandas()
    hourly = hourly[hourly.ticker.isin(watch)].sort_values(["ticker", "bucket_start"])
    want = hourly[hourly.groupby("ticker").ticker.transform("size") > 12].groupby("ticker").tail(12)
    got = got.sort_values(["ticker", "bucket_start"])
    assert got[["ticker", "bucket_start", "actual"]].values.tolist() == want.values.tolist()
    if got.empty:  # the odd tables have no watchlist ticker with enough closes
        assert scale == "odd"
        return
    assert got.step.tolist() == list(range(1, 13)) * (len(got) // 12)
    samples = np.array(got.samples.tolist())
    assert samples.shape[1] == 20 and np.isfinite(samples).all()
    assert np.allclose(np.quantile(samples, [0.1, 0.5, 0.9], axis=1).T, got[["low", "median", "high"]])


def test_station_paths(spark, root):
    got = forecasting.sample_station_paths(spark, root, top_k=5).toPandas()
    assert (got.groupby("station").size() == 24).all() and (got.samples.map(len) == 20).all()
