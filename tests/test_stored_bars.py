"""Mis-scaled prices, and market jobs that read only the days they need."""

import datetime
import random
import shutil

from conftest import data_dir
from tidemark.operators import chunks
from tidemark.plans import embedding_analysis, market
from tidemark.sources import bars

BAR = "ticker string, ts timestamp, open double, high double, low double, close double, volume long, bar_day date"


def made_up_bars(spark, closes):
    start = datetime.datetime(2025, 3, 3)
    rows = [(t, start + datetime.timedelta(hours=i), c, c, c, c, 1, start.date()) for t, line in closes.items() for i, c in enumerate(line)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, BAR)


def test_spikes(spark, monkeypatch):
    monkeypatch.setattr(chunks.number_rows, "__defaults__", (7,))  # small chunks
    monkeypatch.setattr(chunks.with_lead_in, "__defaults__", ("pos", 7))
    monkeypatch.setattr(chunks.own_rows, "__defaults__", ("pos", 7))
    rng = random.Random(2)
    closes = {"A": [5, 500, 5.1], "B": [5, 50, 5], "C": [5, 500, 510, 5], "D": [500, 500, 5, 5], "E": [500.0], "F": [700, None, 7, None, 0, 650],
              "G": [None if rng.random() < 0.1 else rng.choice([1.5, 1, 100, 1000, 1]) for _ in range(60)]}
    closes = {t: [None if c is None else float(c) for c in line] for t, line in closes.items()}
    want = set()
    for t, line in closes.items():
        seen = [(i, c) for i, c in enumerate(line) if c]
        for (_, a), (i, b), (_, c) in zip(seen, seen[1:], seen[2:]):
            if b > 10 * max(a, c) or 10 * b < min(a, c):
                want.add((t, i, b, a, c))
    table = made_up_bars(spark, closes)
    kept, spikes = bars.without_spikes(table)
    got = {(r.ticker, int((r.ts - datetime.datetime(2025, 3, 3)).total_seconds() // 3600), r.close, r.prev_close, r.next_close) for r in spikes.collect()}
    assert got == want and {("A", 1, 500, 5, 5.1), ("F", 2, 7, 700, 650)} <= want
    assert kept.count() == table.count() - len(want)


def test_jobs_read_the_days_they_need_from_the_stored_table(spark, tmp_path):
    raw, root = data_dir("sf0.01"), str(tmp_path)
    market.quarantine_price_spikes(spark, raw, out=root)
    shutil.copy(f"{raw}/instruments.parquet", root)
    stored = bars.read_bar_table(spark, f"{root}/{market.BAR_TABLE}", ("2025-10-30", "2025-11-02"))
    plan = stored._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bar_day" in plan and {str(r.bar_day) for r in stored.select("bar_day").distinct().collect()} <= {"2025-10-30", "2025-10-31", "2025-11-01"}
    clean = bars.without_spikes(market.bars(spark, raw))[0]
    month = clean.where("bar_day >= '2025-10-01' and bar_day < '2025-11-01'")
    hours = market.resample.resample_ohlcv(market.resample.session_filter(month, "ts", market.SESSION_START, market.SESSION_END), "ticker", "ts")
    assert sorted(map(tuple, market._train_month(spark, root).collect())) == sorted(map(tuple, hours.select(*market._train_month(spark, root).columns).collect()))
    assert market.prepare_panel(spark, root).count() > 0


def test_raw_scan_gets_the_day_filter(spark):
    plan = market.bars(spark, data_dir("sf0.01"), ("2025-10-01", "2025-11-01"))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(bar_date,20251001)" in plan and "LessThan(bar_date,20251101)" in plan


def test_top_modes(spark):
    rows = [(0, "ticker", t, n) for t, n in (("b", 5), ("a", 5), ("c", 9), ("d", 0))] + [(0, "weekday", "Monday", 3), (0, "even_day", "1", 3), (1, "ticker", "a", 1)]
    got = embedding_analysis.top_modes(spark.createDataFrame(rows, "cluster int, dimension string, value string, n long"), {"ticker": 2, "weekday": 7}).collect()
    assert {tuple(r) for r in got} == {(0, "ticker", 1, "c", 9), (0, "ticker", 2, "a", 5), (0, "weekday", 1, "Monday", 3), (1, "ticker", 1, "a", 1)}
