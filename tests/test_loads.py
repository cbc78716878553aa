"""Load-forecasting jobs against SQL, and the regressions against NumPy solves."""

import numpy as np
import pytest

from compare import assert_same, duck
from conftest import data_dir
from tidemark.plans import loads

CASES = [
    ("unpivot_panel", loads.unpivot_panel, loads.UNPIVOT_PANEL_SQL),
    ("split_by_position", loads.split_by_position, loads.SPLIT_BY_POSITION_SQL),
    ("zscore_channels", loads.zscore_channels, loads.ZSCORE_CHANNELS_SQL),
    ("attach_covariates", loads.attach_covariates, loads.ATTACH_COVARIATES_SQL),
    ("horizon_labels", loads.horizon_labels, loads.HORIZON_LABELS_SQL),
    ("context_windows", loads.context_windows, loads.CONTEXT_WINDOWS_SQL),
    ("holdout_tail", loads.holdout_tail, loads.HOLDOUT_TAIL_SQL),
    ("persistence_metrics", loads.persistence_metrics, loads.PERSISTENCE_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sql, scale):
    path = data_dir(scale)
    n = assert_same(job(spark, path), duck(path), sql)
    assert n > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("longest", [loads.SECTION, 70])
def test_training_set_matches_sql(spark, scale, longest):
    path = data_dir(scale)
    assert assert_same(loads.prepare_load_training_set(spark, path, longest), duck(path), loads.training_set_sql(longest)) > 0


def test_linear_regression_matches_lstsq(spark):
    path = data_dir("sf0.01")
    rows = duck(path).execute(
        f"SELECT * FROM ({loads.READINGS_SQL}) WHERE split = 'train' AND "
        + " AND ".join(f"{c} IS NOT NULL" for c in loads.CHANNELS)).fetchdf()
    x = np.column_stack([np.ones(len(rows))] + [rows[c].to_numpy() for c in loads.LOADS])
    want = np.linalg.lstsq(x, rows["ot"].to_numpy(), rcond=None)[0]
    got = {r.term: r.coef for r in loads.linear_regression(spark, path).collect()}
    assert [got["intercept"]] + [got[c] for c in loads.LOADS] == pytest.approx(list(want), rel=1e-6, abs=1e-8)


def _ridge(x, y, alpha):
    mx, my = x.mean(0), y.mean(0)
    xc, yc = x - mx, y - my
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return w, my - mx @ w


def test_ridge_search_matches_numpy(spark):
    path = data_dir("sf0.01")
    con = duck(path)
    scaled = con.execute(f"SELECT * FROM ({loads.SCALED_SQL})").fetchdf()
    scaled = scaled.sort_values(["station", "recorded_at"]).reset_index(drop=True)
    xs, ys, splits = [], [], []
    for (_, split), g in scaled.groupby(["station", "split"]):
        g = g.reset_index(drop=True)
        for i in range(len(g) - loads.HORIZON):
            feat = g.loc[i, list(loads.CHANNELS)].to_numpy(dtype=float)
            targ = g.loc[i + 1:i + loads.HORIZON, "ot"].to_numpy(dtype=float)
            if np.isnan(feat).any() or np.isnan(targ).any():
                continue
            xs.append(feat)
            ys.append(targ)
            splits.append(split)
    x, y, s = np.array(xs), np.array(ys), np.array(splits)
    want = []
    for a in loads.regression.RIDGE_ALPHAS:
        w, b = _ridge(x[s == "train"], y[s == "train"], a)
        pred = x[s == "valid"] @ w + b
        err = pred - y[s == "valid"]
        want.append(np.sqrt((err ** 2).mean()) + np.abs(err).mean())
    got = loads.ridge_search(spark, path).orderBy("alpha").collect()
    assert [r.alpha for r in got] == list(map(float, loads.regression.RIDGE_ALPHAS))
    assert [r.score for r in got] == pytest.approx(want, rel=1e-6)
    assert [r.chosen for r in got] == [i == int(np.argmin(want)) for i in range(len(want))]
