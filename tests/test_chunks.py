"""Series cut into small chunks give the results of whole series."""

import random

import numpy as np
import pytest

from tidemark.operators import anomaly, chunks, suppression

SCHEMA = "series_id string, ts long, value double"


@pytest.fixture(scope="module")
def series():
    rng = random.Random(11)
    made = {}
    for name, n in (("long", 1500), ("short", 40), ("single", 1)):
        times = rng.sample(range(10 ** 6), n)
        if name == "long":
            times[0] = 10 ** 12  # one time far from all others
        made[name] = [(t, None if rng.random() < 0.02 else rng.gauss(1000, 5)) for t in sorted(times)]
    return made


@pytest.fixture(scope="module")
def numbered(spark, series):
    rows = [(k, t, v) for k, points in series.items() for t, v in points]
    random.Random(2).shuffle(rows)
    return chunks.number_rows(spark.createDataFrame(rows, SCHEMA).repartition(4), "series_id", "ts", chunk_rows=100).cache()


def by_series(df, *columns):
    out = {}
    for r in df.orderBy("series_id", "ts").collect():
        out.setdefault(r.series_id, []).append(tuple(r[c] for c in columns))
    return out


def test_positions(series, numbered):
    assert by_series(numbered, "ts", "pos", "n") == {k: [(t, i, len(p)) for i, (t, _) in enumerate(p)] for k, p in series.items()}


def test_running_moments(series, numbered):
    got = by_series(chunks.running_moments(numbered, "series_id", "value", chunk_rows=90), "seen", "mean", "deviation")
    for k, points in series.items():
        for i, row in enumerate(got[k]):
            seen = [v for _, v in points[:i + 1] if v is not None]
            assert row[0] == len(seen)
            if seen:
                assert row[1:] == pytest.approx((np.mean(seen), np.std(seen)), rel=1e-9, abs=1e-6)


def test_scores_and_expanding_alerts(series, numbered):
    scored = anomaly.relative_score(numbered, window=5, chunk_rows=60)
    got = by_series(anomaly.expanding_threshold(scored, k=1.5, chunk_rows=70), "score", "threshold", "alert")
    for name, points in series.items():
        values = [v for _, v in points]
        errors = [None] + [None if None in (a, b) else abs(b - a) for a, b in zip(values, values[1:])]
        seen = []
        assert len(got[name]) == len(points)
        for i, (score, threshold, alert) in enumerate(got[name]):
            before = errors[max(0, i - 5):i]
            want = None
            if errors[i] is not None and len(before) == 5 and None not in before:
                want = (errors[i] - np.mean(before)) / np.mean(before)
                seen.append(want)
            assert score == (None if want is None else pytest.approx(want, rel=1e-7))
            limit = np.mean(seen) + 1.5 * np.std(seen) if seen and len(seen) >= len(points) // 10 else None
            assert threshold == (None if limit is None else pytest.approx(limit, rel=1e-7))
            if None not in (want, limit) and abs(want - limit) > 1e-6:
                assert alert == (want > limit)


def test_an_alert_at_every_point_takes_linear_time():
    places = np.arange(300_000)
    assert suppression.surviving(places, 2, 3, False) == list(range(2, 300_000, 4))
    assert suppression.surviving(places, 0, 3, True) == [0, 1, 2, *range(6, 300_000, 4)]
