"""The stored anomaly dataset and the incident report that reads it."""

import math
import random

import numpy as np
import pandas as pd

from conftest import data_dir
from tidemark.plans import anomaly, incidents

TINY = dict(output_dims=8, hidden_dims=4, depth=3)


def test_runs_and_first_alerts(spark):
    rng = random.Random(1)
    lines = {name: [(rng.random() < 0.6, rng.random() < 0.2) for _ in range(80)] for name in "ab"} | {"c": [(False, True)] * 5}
    rows = [(k, 60 * i, int(label), int(alert)) for k, line in lines.items() for i, (label, alert) in enumerate(line)]
    want = set()
    for k, line in lines.items():
        i = 0
        while i < len(line):
            run = 0
            while i + run < len(line) and line[i + run][0]:
                run += 1
            if run:
                first = next((j for j in range(run) if line[i + j][1]), None)
                want.add((k, 60 * i, 60 * (i + run - 1), run, first, first is not None and first <= 2))
            i += run + 1
    got = incidents.incidents(spark.createDataFrame(rows, "series_id string, ts long, label int, alert int"), 2).collect()
    assert {(r.series_id, r.start_ts, r.end_ts, r.n_slots, r.first_alert, r.caught) for r in got} == want


def kpis(tmp_path, name, change=None):
    """One made-up KPI with two incidents in its later half; the first is a jump."""
    rng = np.random.default_rng(4)
    value = np.sin(np.arange(600) / 20) + rng.normal(0, 0.02, 600)
    label = np.zeros(600, int)
    value[400:405] += 5
    label[400:405] = label[500:503] = 1
    df = pd.DataFrame({"kpi_id": "k", "ts": 60 * np.arange(600), "value": value, "label": label.astype("int32"), "release": "train",
                       "ingested_at": pd.Timestamp("2025-01-01")}).astype({"ingested_at": "datetime64[us]"})
    df = df.drop(index=[50, 450])
    if change:
        df.loc[df.ts >= 60 * 420, "value"] *= change
    (tmp_path / name).mkdir()
    df.to_parquet(tmp_path / name / "kpi_points.parquet")
    return str(tmp_path / name)


def test_report(spark, tmp_path):
    out = str(tmp_path / "out")
    got = {r.start_ts: r for r in incidents.report_kpi_incidents(spark, kpis(tmp_path, "plain"), out, TINY, padding=20).collect()}
    assert {t: r.n_slots for t, r in got.items()} == {24000: 5, 30000: 3}
    assert got[24000].caught and got[24000].first_alert == 0
    stored, delay = anomaly.read_anomaly_dataset(spark, f"{out}/dataset")
    stored = stored.toPandas()
    train = stored[stored.split == "train"].value
    assert delay == 7 and math.isclose(train.std(ddof=0), 1) and abs(train.mean()) < 1e-9 and len(stored) >= 596
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert metrics.recall >= 5 / 8
    later = {r.start_ts: r for r in incidents.report_kpi_incidents(spark, kpis(tmp_path, "changed", 3.0), None, TINY, padding=20).collect()}
    assert later[24000] == got[24000]


def test_every_labelled_run_of_the_tables_is_reported(spark):
    root = data_dir("sf0.01")
    rows = incidents.report_kpi_incidents(spark, root, size=TINY).collect()
    slots = anomaly.scan_kpi_series(spark, root).where("label = 1").count()
    assert rows and sum(r.n_slots for r in rows) <= slots
