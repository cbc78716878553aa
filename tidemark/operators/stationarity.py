"""Augmented Dickey-Fuller decisions and differencing to stationarity.

The unit-root test runs per series inside ``applyInPandas`` (one series per
group); everything around it - differencing, splitting, scaling - is DataFrame
work.  A long series' regression is reduced to a small triangular factor, on which
all candidate lags are fitted: a test passes over its series twice, however many it tries.

Test: regression of ``dx_t`` on a constant, ``x_{t-1}`` and ``p`` lagged
differences; ``p`` is chosen by AIC among ``0..maxlag`` on a common sample;
the statistic is the t-value of ``x_{t-1}``.  The default ``maxlag`` is
``ceil(12 * (n / 100) ** 0.25)``, capped at ``n // 2 - 2``.  A series is
stationary at 5% when the statistic is at most the asymptotic 5% point of
the constant-only case.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .windows import series_window

# Asymptotic 5% point of the ADF t-statistic with a constant (MacKinnon's
# response surface: the statistic whose approximate p-value is 0.05).
ADF_5PCT_CONSTANT = -2.8616
MAX_ORDER = 10
BLOCK_ROWS = 2048  # regression rows held at once


def _regression(x: np.ndarray, lags: int, rows: int = BLOCK_ROWS) -> tuple[np.ndarray, int]:
    """The test regression with ``lags`` lagged differences, and its number of rows.

    The columns are the level, the lagged differences, the constant and the target.
    More than ``rows`` rows are worked off in blocks and reduced to their triangular
    factor: a least-squares fit on it is that on all rows, whichever columns it uses.
    """
    dx = np.diff(x)
    table = np.zeros((0, lags + 3))
    for first in range(lags, len(dx), rows):
        end = min(first + rows, len(dx))
        columns = [x[first:end], *(dx[first - k:end - k] for k in range(1, lags + 1)), np.ones(end - first), dx[first:end]]
        table = np.vstack([table, np.column_stack(columns)])
        if len(dx) - lags > rows:
            table = np.linalg.qr(table, mode="r")
    return table, len(dx) - lags


def _ols_and_aic(y: np.ndarray, x: np.ndarray, n: int):
    """Least squares on a table that stands for ``n`` rows: coefficients, sum of squared residuals and AIC."""
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=np.finfo(float).eps * max(n, x.shape[1]))
    resid = y - x @ beta
    ssr = float(resid @ resid)
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n if ssr > 0 else 1e-300) + 1)
    aic = -2 * llf + 2 * rank
    return beta, ssr, aic


def adf_statistic(x: np.ndarray, maxlag: int | None = None, autolag: bool = True) -> float:
    """ADF t-statistic with a constant; NaN when the series is too short."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if maxlag is None:
        maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
        maxlag = min(n // 2 - 2, maxlag)
    if maxlag < 0 or n < 4:
        return float("nan")

    best = 0
    if autolag and maxlag > 0:
        full, nobs = _regression(x, maxlag)
        scores = []
        for lags in range(0, maxlag + 1):
            cols = [*range(lags + 1), maxlag + 1]
            scores.append((_ols_and_aic(full[:, -1], full[:, cols], nobs)[2], lags))
        best = min(scores)[1]
    elif not autolag:
        best = maxlag
    table, nobs = _regression(x, best)
    y, xm = table[:, -1], table[:, :-1]
    if nobs <= xm.shape[1]:
        return float("nan")
    beta, ssr, _ = _ols_and_aic(y, xm, nobs)
    sigma2 = ssr / (nobs - xm.shape[1])
    try:
        cov = sigma2 * np.linalg.inv(xm.T @ xm)
    except np.linalg.LinAlgError:
        return float("nan")
    se = math.sqrt(cov[0, 0]) if cov[0, 0] > 0 else float("nan")
    return float(beta[0] / se) if se and not math.isnan(se) else float("nan")


def _both_tests(x: np.ndarray) -> tuple[float, float]:
    return adf_statistic(x, 1), adf_statistic(x)


def _reject(statistics: tuple[float, float]) -> bool:
    return all(not math.isnan(s) and s <= ADF_5PCT_CONSTANT for s in statistics)


def is_stationary(x: np.ndarray) -> bool:
    """Both tests (max lag 1 and the default max lag, AIC lag choice) reject at 5%."""
    return _reject(_both_tests(x))


def differencing_order(values: np.ndarray, max_order: int = MAX_ORDER, whole: bool = False):
    """Times to difference until the first half (of the original length), or the ``whole``, is stationary.

    Returns ``(order, hit_max, stat_lag1, stat_auto)``; ``hit_max`` tells the
    bound stopped the loop.
    """
    data = np.asarray(values, dtype=float)
    half = len(data) if whole else len(data) // 2
    order = 0
    while not _reject(found := _both_tests(data[:half])):
        if order >= max_order or len(data) < 3:
            return order, True, *found
        data = np.diff(data)
        order += 1
    return order, False, *found


def unit_root_orders(df: DataFrame, key: str, order: str, value: str, max_order: int = MAX_ORDER, whole: bool = False) -> DataFrame:
    """Per series: length, differencing order and the two final ADF statistics.

    The tests use the first half of each series, or all of it with ``whole``.
    """
    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        vals = pdf[value].to_numpy(dtype=float)
        d, hit, s1, s2 = differencing_order(vals, max_order, whole)
        return pd.DataFrame({key: [pdf[key].iloc[0]], "n": [len(vals)], "order": [d], "hit_max_order": [hit],
                             "adf_lag1": [s1], "adf_auto": [s2]})

    schema = f"{key} string, n long, order int, hit_max_order boolean, adf_lag1 double, adf_auto double"
    return df.select(key, order, value).groupBy(key).applyInPandas(per_series, schema)


def difference_n(value: str, w, order: Column, max_order: int = MAX_ORDER) -> Column:
    """``order``-th difference of ``value`` (order varies by row, up to ``max_order``).

    Uses the binomial form ``sum_k (-1)^k C(d, k) x_{t-k}``, all lags in one frame.
    """
    expr = None
    for d in range(0, max_order + 1):
        term = None
        for k in range(0, d + 1):
            c = (-1) ** k * math.comb(d, k)
            lagged = F.col(value) if k == 0 else F.lag(value, k).over(w)
            piece = F.lit(float(c)) * lagged
            term = piece if term is None else term + piece
        expr = F.when(order == d, term) if expr is None else expr.when(order == d, term)
    return expr


def apply_differencing(df: DataFrame, orders: DataFrame, key: str, ts: str, value: str,
                       max_order: int = MAX_ORDER) -> DataFrame:
    """Difference each series ``order`` times and drop its first ``order`` rows."""
    w = series_window(key, ts)
    j = df.join(orders.select(key, "order"), key)
    return (j.withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("diffed", difference_n(value, w, F.col("order"), max_order))
            .filter(F.col("_i") >= F.col("order")).drop("_i"))
