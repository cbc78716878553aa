"""Unit-root differencing: decisions on series with known behaviour, and the
Spark differencing against NumPy."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators import stationarity as st
from tidemark.plans import anomaly


def test_adf_separates_random_walk_from_noise():
    rng = np.random.default_rng(0)
    noise = rng.normal(size=400)
    walk = np.cumsum(noise)
    assert st.is_stationary(noise)
    assert not st.is_stationary(walk)
    assert st.differencing_order(walk)[0] == 1
    assert st.differencing_order(np.cumsum(walk))[0] == 2


def test_adf_statistic_matches_closed_form_without_lags():
    rng = np.random.default_rng(1)
    x = np.cumsum(rng.normal(size=200)) * 0.1 + rng.normal(size=200)
    dx = np.diff(x)
    xm = np.column_stack([x[:-1], np.ones(len(dx))])
    beta = np.linalg.lstsq(xm, dx, rcond=None)[0]
    resid = dx - xm @ beta
    s2 = resid @ resid / (len(dx) - 2)
    t = beta[0] / np.sqrt(s2 * np.linalg.inv(xm.T @ xm)[0, 0])
    assert abs(st.adf_statistic(x, 0, autolag=False) - t) < 1e-9


def test_spark_differencing_matches_numpy(spark):
    rng = np.random.default_rng(2)
    rows = []
    for s, d in [("a", 0), ("b", 1), ("c", 3)]:
        x = rng.normal(size=30).cumsum()
        rows += [(s, i, float(v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "series_id string, ts long, x double")
    orders = spark.createDataFrame([("a", 0), ("b", 1), ("c", 3)], "series_id string, order int")
    got = st.apply_differencing(df, orders, "series_id", "ts", "x").toPandas()
    pdf = pd.DataFrame(rows, columns=["series_id", "ts", "x"])
    for s, d in [("a", 0), ("b", 1), ("c", 3)]:
        want = np.diff(pdf[pdf.series_id == s].sort_values("ts").x.to_numpy(), n=d)
        g = got[got.series_id == s].sort_values("ts").diffed.to_numpy()
        assert np.allclose(g, want)


def test_prepared_dataset_is_scaled_on_train(spark):
    out = anomaly.prepare_anomaly_dataset(spark, data_dir("sf0.01"))
    stats = (out.filter("split = 'train' and value is not null").groupBy("series_id")
             .agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect())
    assert stats
    for r in stats:
        assert abs(r.m) < 1e-9 and abs(r.s - 1) < 1e-9
    orders = anomaly.stationarize_series(spark, data_dir("sf0.01")).collect()
    assert {r.source for r in orders} == {"kpi", "benchmark"}


def test_long_regression_is_reduced_without_changing_its_fit():
    walk = np.random.default_rng(3).normal(size=9000).cumsum()
    whole, rows = st._regression(walk, 20, rows=10_000)
    small, same = st._regression(walk, 20, rows=1000)
    assert len(whole) == rows == same and len(small) == small.shape[1]
    for lags in (0, 7, 20):
        cols = [*range(lags + 1), 21]
        all_rows, reduced = (st._ols_and_aic(t[:, -1], t[:, cols], rows) for t in (whole, small))
        assert np.allclose(all_rows[0], reduced[0]) and np.allclose(all_rows[1:], reduced[1:])
