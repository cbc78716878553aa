"""Anomaly jobs against their SQL statements, and the sequential rules on
small hand-built series against plain Python loops."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same, duck
from conftest import data_dir
from tidemark.operators import anomaly as ops
from tidemark.operators.suppression import suppress_repeats
from tidemark.plans import anomaly

CASES = [
    ("scan_kpi_series", anomaly.scan_kpi_series, anomaly.SCAN_KPI_SERIES_SQL),
    ("densify_labels", anomaly.densify_labels, anomaly.DENSIFY_LABELS_SQL),
    ("difference_series", anomaly.difference_series, anomaly.DIFFERENCE_SERIES_SQL),
    ("scan_anomaly_families", anomaly.scan_anomaly_families, anomaly.SCAN_ANOMALY_FAMILIES_SQL),
    ("relative_anomaly_score", anomaly.relative_anomaly_score, anomaly.RELATIVE_ANOMALY_SCORE_SQL),
    ("fixed_threshold_alerts", anomaly.fixed_threshold_alerts, anomaly.FIXED_THRESHOLD_ALERTS_SQL),
    ("expanding_threshold_alerts", anomaly.expanding_threshold_alerts, anomaly.EXPANDING_THRESHOLD_ALERTS_SQL),
    ("suppress_repeat_alerts", anomaly.suppress_repeat_alerts, anomaly.SUPPRESS_REPEAT_ALERTS_SQL),
    ("point_adjust", anomaly.point_adjust, anomaly.POINT_ADJUST_SQL),
    ("anomaly_metrics", anomaly.anomaly_metrics, anomaly.ANOMALY_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sql, scale):
    path = data_dir(scale)
    n = assert_same(job(spark, path), duck(path), sql)
    assert n > 0


def _suppress_loop(alerts, delay):
    out = list(alerts)
    for i in range(delay, len(out)):
        if any(out[i - d] for d in range(1, delay + 1)):
            out[i] = 0
    return out


def _series_df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_suppress_worked_example(spark):
    alerts = [1, 1, 1, 1, 1, 1, 0, 1]
    df = _series_df(spark, [("s", i, a) for i, a in enumerate(alerts)], "series_id string, pos int, alert int")
    got = [r.alert for r in suppress_repeats(df, 2).orderBy("pos").collect()]
    assert got == [1, 1, 0, 0, 1, 0, 0, 1]


@pytest.mark.parametrize("chunk_rows", [4, 7, 1000])
def test_suppress_matches_loop_on_random_series(spark, chunk_rows):
    rng = random.Random(7)
    rows, expect = [], {}
    for s in range(30):
        n = rng.randint(1, 60)
        a = [1 if rng.random() < rng.choice([0.1, 0.4, 1]) else 0 for _ in range(n)]
        delay = 3
        expect[f"s{s}"] = _suppress_loop(a, delay)
        rows += [(f"s{s}", i, x) for i, x in enumerate(a)]
    df = _series_df(spark, rows, "series_id string, pos int, alert int")
    got = {}
    for r in suppress_repeats(df, 3, chunk_rows=chunk_rows).orderBy("series_id", "pos").collect():
        got.setdefault(r.series_id, []).append(r.alert)
    assert got == expect


def test_point_adjust_and_metrics_worked_example(spark):
    labels = [0, 1, 1, 1, 0, 1, 1, 1]
    alerts = [1, 0, 1, 0, 0, 0, 0, 1]
    df = _series_df(spark, [("s", i, l, a) for i, (l, a) in enumerate(zip(labels, alerts))],
                    "series_id string, ts int, label int, alert int")
    adj = ops.point_adjust(df, 1)
    assert [r.adjusted for r in adj.orderBy("ts").collect()] == [1, 1, 1, 1, 0, 0, 0, 0]
    m = ops.precision_recall_f1(adj).collect()[0]
    assert (round(m.precision, 6), round(m.recall, 6), round(m.f1, 6)) == (0.75, 0.5, 0.6)


def test_point_adjust_run_at_series_end(spark):
    df = _series_df(spark, [("s", i, l, a) for i, (l, a) in enumerate(zip([0, 0, 1, 1], [0, 0, 0, 1]))],
                    "series_id string, ts int, label int, alert int")
    assert [r.adjusted for r in ops.point_adjust(df, 1).orderBy("ts").collect()] == [0, 0, 1, 1]


def test_relative_score_worked_example(spark):
    values = [0.0]
    for _ in range(21):
        values.append(values[-1] + 1)
    values.append(values[-1] + 3)
    df = _series_df(spark, [("s", i, v) for i, v in enumerate(values)],
                    T.StructType([T.StructField("series_id", T.StringType()), T.StructField("ts", T.LongType()),
                                  T.StructField("value", T.DoubleType())]))
    scores = [r.score for r in ops.relative_score(df.withColumn("pos", F.col("ts"))).orderBy("ts").collect()]
    assert scores[:22] == [None] * 22 and scores[22] == pytest.approx(2.0)


def test_densify_worked_example(spark):
    df = _series_df(spark, [("s", 0, 1), ("s", 60, 0), ("s", 240, 1)], "series_id string, ts long, label int")
    got = [(r.ts, r.label, r.observed) for r in ops.densify_labels(df).orderBy("ts").collect()]
    assert got == [(0, 1, True), (60, 0, True), (120, 0, False), (180, 0, False), (240, 1, True)]


def test_labels_and_alerts_share_one_grid(spark):
    df = spark.createDataFrame([("a", 0, 0, 1), ("a", 10, 1, 0), ("a", 10, 0, 1), ("a", 40, 1, 0)], "series_id string, ts long, label int, alert int")
    got = [(r.ts, r.label, r.alert, r.observed) for r in ops.densify_labels(df, "series_id", "ts", "label", "alert").orderBy("ts").collect()]
    assert got == [(0, 0, 1, True), (10, 1, 1, True), (20, 0, 0, False), (30, 0, 0, False), (40, 1, 0, True)]
