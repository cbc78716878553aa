"""Embedding-analysis jobs against SQL, and model probes against NumPy."""

import numpy as np
import pytest

from compare import assert_same, duck
from conftest import data_dir
from tidemark.plans import embedding_analysis as ea

CASES = [
    ("nearest_neighbor_probe", ea.nearest_neighbor_probe, ea.NEAREST_NEIGHBOR_PROBE_SQL),
    ("classification_metrics", ea.classification_metrics, ea.CLASSIFICATION_METRICS_SQL),
    ("feature_correlation", ea.feature_correlation, ea.FEATURE_CORRELATION_SQL),
    ("top_correlated_features", ea.top_correlated_features, ea.TOP_CORRELATED_FEATURES_SQL),
    ("pool_full_series", ea.pool_full_series, ea.POOL_FULL_SERIES_SQL),
    ("pool_window", ea.pool_window, ea.POOL_WINDOW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sql, scale):
    path = data_dir(scale)
    digits = 6 if "corr" in name else 9
    n = assert_same(job(spark, path), duck(path), sql, digits=digits)
    assert n > 0


def _clean(path):
    df = duck(path).execute(f"SELECT vec_id, v, label FROM ({ea.CLEAN_SQL}) ORDER BY vec_id").fetchdf()
    return df.vec_id.to_numpy(), np.stack(df.v.to_numpy()), df.label.to_numpy()


def test_project_2d_matches_eigenvectors(spark):
    path = data_dir("sf0.01")
    ids, x, _ = _clean(path)
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    axes = vecs[:, ::-1][:, :2]
    for j in range(2):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] *= -1
    want = xc @ axes
    got = ea.project_2d(spark, path).toPandas().sort_values("vec_id")
    assert np.allclose(got[["pc1", "pc2"]].to_numpy(), want, atol=1e-6)


def test_pool_multiscale_matches_loop(spark):
    path = data_dir("sf0.01")
    ids, x, _ = _clean(path)
    got = {r.vec_id: r.pooled for r in ea.pool_multiscale(spark, path).collect()}
    series = ids // 50
    for vid in [0, 7, 49, 123, 499]:
        s = series[ids == vid][0]
        members = ids[series == s]
        pos = vid % 50
        t = len(members)
        want = []
        p = 0
        while 2 ** p + 1 < t:
            sel = [m for m in members if abs(m % 50 - pos) <= 2 ** p]
            want.extend(x[np.isin(ids, sel)].max(0))
            p += 1
        assert np.allclose(np.array(got[vid], dtype=float), np.array(want, dtype=np.float32), atol=1e-6)


def test_elbow_starts_at_total_sum_of_squares(spark):
    path = data_dir("sf0.01")
    _, x, _ = _clean(path)
    rows = {r.k: r.inertia for r in ea.elbow_curve(spark, path, max_k=4).collect()}
    assert rows[1] == pytest.approx(((x - x.mean(0)) ** 2).sum(), rel=1e-9)
    assert rows[1] >= rows[2] >= rows[4] > 0


def test_cap_training_rows_exact_and_stratified(spark):
    path = data_dir("sf0.1")
    out = ea.cap_training_rows(spark, path, cap=301)
    assert out.count() == 301
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    full = {r.label: r["count"] for r in ea.clean_embeddings(spark, path).filter("vec_id % 5 <> 0")
            .groupBy("label").count().collect()}
    n = sum(full.values())
    for c, k in counts.items():
        assert abs(k - 301 * full[c] / n) < 1.0


def _blobs(spark, n, seed):
    # made-up separable classes: three Gaussian blobs in eight dimensions
    centres = np.random.default_rng(0).normal(0, 4, size=(3, 8))
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        c = i % 3
        rows.append((i, [float(v) for v in centres[c] + rng.normal(0, 1, 8)], c))
    return spark.createDataFrame(rows, "vec_id long, z array<double>, label int")


def test_probe_jobs_run(spark):
    path = data_dir("sf0.01")
    assert ea.logistic_probe(spark, path).count() == 100
    assert ea.svm_probe(spark, path).count() == 100
