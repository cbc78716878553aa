"""Encoder-based jobs and forecasting helpers on small inputs: they run end to
end, and their numeric parts agree with direct NumPy computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators import encoder, forecast, training
from tidemark.plans import encoding, forecasting


def test_quantiles_match_numpy(spark):
    rows = [("s", i, 0, float(v)) for i, v in enumerate([1.0, 2.0, 4.0, 8.0])]
    paths = spark.createDataFrame(rows, "station string, sample int, step int, value double")
    q = forecast.path_quantiles(paths, ["station"]).first()
    assert (q.q10, q.q50, q.q90) == pytest.approx(tuple(np.quantile([1, 2, 4, 8], [0.1, 0.5, 0.9])))
    assert (q.q10, q.q50, q.q90) == pytest.approx((1.3, 3.0, 6.8))


def test_bootstrap_paths_are_reproducible(spark):
    ctx = spark.createDataFrame([("a", [1.0, 2.0, None, 4.0]), ("b", [5.0])], "k string, c array<double>")
    p1 = forecast.sample_paths(ctx, "k", "c", 3, 5, seed=1).orderBy("k", "sample", "step").collect()
    p2 = forecast.sample_paths(ctx, "k", "c", 3, 5, seed=1).orderBy("k", "sample", "step").collect()
    assert p1 == p2 and len(p1) == 30
    assert {r.value for r in p1 if r.k == "b"} == {5.0}


def test_sample_forecast_job(spark):
    out = forecasting.sample_forecast(spark, data_dir("sf0.001"))
    rows = out.collect()
    assert rows and all(r.q10 <= r.q50 <= r.q90 for r in rows if r.q50 is not None)
    assert {r.step for r in rows} == set(range(forecasting.HORIZON))


SMALL = dict(output_dims=8, hidden_dims=8, depth=3)


def test_encoder_jobs_run_small(spark):
    root = data_dir("sf0.001")
    fitted = encoding.fit_encoder(spark, root, size=SMALL)
    kinds = {r.kind for r in fitted.select("kind").distinct().collect()}
    assert kinds == {"loss", "weight"}
    assert {r.source for r in fitted.collect()} == {"labelled_lines", "transformer_loads", "kpi_points"}
    emb = encoding.encode_series(spark, root, size=SMALL)
    want = {r.key: r.n for r in encoding.labelled_series(spark, root).select("key", F.size("x").alias("n")).collect()}
    want |= {r.station: r.n for r in encoding.load_series(spark, root).select("station", F.size("x").alias("n")).collect()}
    assert {r.series: r["count"] for r in emb.groupBy("series").count().collect()} == want
    metrics = {r.source: r for r in encoding.detect_anomalies(spark, root, size=SMALL).collect()}
    assert set(metrics) == {"anomaly_files", "kpi_points"}
    assert all(0.0 <= v <= 1.0 for r in metrics.values() for v in (r.precision, r.recall, r.f1))


def test_run_outputs_have_metrics_of_every_dataset(spark):
    root = data_dir("sf0.001")
    rows = encoding.write_run_outputs(spark, root, size=SMALL).collect()
    datasets = {r.dataset for r in encoding.labelled_series(spark, root).where("split = 'TEST'").select("dataset").distinct().collect()}
    assert {r.dataset for r in rows if r.kind == "metric"} == datasets
    assert {r.kind for r in rows} == {"metric", "loss", "checkpoints"}


def test_cluster_profile_counts_every_hour_and_fills_all_clusters(spark):
    from tidemark.plans.embedding_analysis import cluster_profile

    rows = [(["A", "B"][k % 2], 3600 * 7 * k, [float(k % 12), 1e6 if k % 12 == 0 else 0.0]) for k in range(96)]
    table = spark.createDataFrame(rows, "ticker string, at long, v array<float>").withColumn("at", F.timestamp_seconds("at"))
    got = cluster_profile(table, "v", "ticker", "at").toPandas()
    assert (got.groupby(["dimension", "value"]).size() == 12).all()
    assert got[got.dimension == "ticker"].groupby("value").n.sum().tolist() == [48, 48]
    sizes = got.groupby(["cluster", "dimension"]).n.sum().unstack()
    assert (sizes.nunique(axis=1) == 1).all() and (sizes > 0).all().all()


def test_context_scale_is_worked_out_once_per_block(spark, monkeypatch):
    seen = []

    def untrained(series, key, x_col, cfg, seed):
        seen.append(series)
        return training.TrainedEncoder(cfg, encoder.init_params(cfg, seed))

    monkeypatch.setattr(training, "fit", untrained)
    assert forecasting.embed_with_model(spark, data_dir("sf0.001"), size=SMALL).count()
    assert "aggregate(" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()
