"""Per-series window operators over row position.

Every window is partitioned by the series key and ordered by time plus a
tiebreaker, so Spark sorts once per partition and streams the frames.  Frames
that would end at ``unboundedFollowing`` are written as a running frame over
the reversed order instead, which Spark evaluates in linear time.

Series here are hourly or coarser, so one series holds at most one row per
bucket of its history: the longest window partition is bounded by the length
of the calendar, not by the volume of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: str | Sequence[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def series_window(key: str | Sequence[str], order: str | Sequence[str]):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(*_order(order))


def running(w) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(col: str, w) -> Column:
    """Latest non-NULL value up to and including the current row."""
    return F.last(F.col(col), ignorenulls=True).over(running(w))


def pct_change(df: DataFrame, key: str, order: str, cols: Sequence[str],
               prefix: str = "r_") -> DataFrame:
    """``x / previous x - 1`` per series after forward-filling gaps.

    The first row, and any row whose previous value is zero or NULL, is NULL
    (never infinity).  Rows are consecutive rows, not clock steps.
    """
    w = series_window(key, order)
    filled = df.select(key, *_order(order), *[forward_fill(c, w).alias(c) for c in cols])
    out = [F.try_subtract(F.try_divide(F.col(c), F.lag(c, 1).over(w)), F.lit(1.0))
           .alias(prefix + c) for c in cols]
    return filled.select(key, *_order(order), *out)


def lag_features(df: DataFrame, key: str, order: str, value: str, n_lags: int,
                 prefix: str = "shift_") -> DataFrame:
    """Values 1..n rows earlier as columns; rows lacking any of them are dropped."""
    w = series_window(key, order)
    names = [f"{prefix}{i}" for i in range(1, n_lags + 1)]
    lagged = df.select(key, *_order(order),
                       *[F.lag(value, i).over(w).alias(n) for i, n in zip(range(1, n_lags + 1), names)])
    return lagged.dropna(subset=names)


def interpolate_linear(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Linear interpolation over row position; ends take the nearest value.

    A NULL between two values is interpolated by position (not elapsed time);
    leading NULLs take the first value and trailing NULLs the last.  A series
    with no value stays NULL.  Uses one ascending and one descending running
    frame, both linear-time.
    """
    order_cols = _order(order)
    w = series_window(key, order_cols)
    w_desc = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order_cols])
    staged = df.withColumn("_pos", F.row_number().over(w))
    for c in cols:
        staged = (staged
                  .withColumn(f"_pv_{c}", F.last(F.when(F.col(c).isNotNull(), F.struct(
                      F.col("_pos").alias("p"), F.col(c).alias("v"))), ignorenulls=True).over(running(w)))
                  )
    for c in cols:
        staged = staged.withColumn(f"_nv_{c}", F.last(F.when(F.col(c).isNotNull(), F.struct(
            F.col("_pos").alias("p"), F.col(c).alias("v"))), ignorenulls=True).over(running(w_desc)))
    outs = []
    for c in cols:
        pv, nv = F.col(f"_pv_{c}"), F.col(f"_nv_{c}")
        frac = (F.col("_pos") - pv["p"]) / (nv["p"] - pv["p"])
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(pv.isNull(), nv["v"])
                  .when(nv.isNull(), pv["v"])
                  .otherwise(pv["v"] + (nv["v"] - pv["v"]) * frac))
        outs.append(filled.alias(c))
    keep = [x for x in df.columns if x not in cols]
    return staged.select(*keep, *outs)


def compound_from_anchor(df: DataFrame, key: str, order: str, ret: str, anchor: str,
                         out: str = "price") -> DataFrame:
    """``anchor * running product of (1 + r)`` over non-NULL returns.

    A row whose return is NULL gives NULL and is skipped by the product.
    """
    w = running(series_window(key, order))
    growth = F.product(F.when(F.col(ret).isNotNull(), F.lit(1.0) + F.col(ret))).over(w)
    return df.withColumn(out, F.when(F.col(ret).isNotNull(), F.col(anchor) * growth))


def difference(df: DataFrame, key: str, order: str, value: str, out: str = "diff") -> DataFrame:
    """``x - previous x`` per series; the first row of each series is dropped."""
    w = series_window(key, order)
    return (df.withColumn("_n", F.row_number().over(w))
            .withColumn(out, F.col(value) - F.lag(value, 1).over(w))
            .filter(F.col("_n") > 1).drop("_n"))


def shift(col: str, w, periods: int, fill=None) -> Column:
    """Shift forward (``periods > 0``) or backward with a fill value."""
    if periods >= 0:
        return F.lag(col, periods, fill).over(w)
    return F.lead(col, -periods, fill).over(w)


def _frame_values(col: str, frame) -> Column:
    """Values of ``col`` over a window frame in order; wrapping each value in a
    struct keeps NULLs, which ``collect_list`` would otherwise skip."""
    return F.transform(F.collect_list(F.struct(F.col(col).alias("v"))).over(frame), lambda s: s["v"])


def future_values(col: str, w, horizon: int) -> Column:
    """Array of the next ``horizon`` values of ``col`` in window order, NULLs
    kept and NULL past the end of the series.

    One bounded frame per row (rather than ``horizon`` separate ``lead``
    expressions) keeps the plan small for long horizons.
    """
    vals = _frame_values(col, w.rowsBetween(1, horizon))
    pad = F.array_repeat(F.lit(None), F.greatest(F.lit(horizon) - F.size(vals), F.lit(0)))
    return F.concat(vals, pad)


def past_window(col: str, w, length: int) -> Column:
    """Array of the ``length`` previous values and the current one, oldest first.

    Positions before the first row are NULL.
    """
    vals = _frame_values(col, w.rowsBetween(-length, Window.currentRow))
    pad = F.array_repeat(F.lit(None), F.greatest(F.lit(length + 1) - F.size(vals), F.lit(0)))
    return F.concat(pad, vals)


def row_position(w) -> Column:
    """0-based row position within the window partition."""
    return (F.row_number().over(w) - 1).cast("int")


def price_level_error(df: DataFrame, key: str, order: str, true_ret: str, pred_ret: str, anchor: str):
    """Compound true and predicted returns from each series' anchor price into
    price paths; returns ``df`` with ``true_price`` and ``pred_price`` for a
    metric to score (rows with a missing return stay missing)."""
    a = compound_from_anchor(df, key, order, true_ret, anchor, "true_price")
    return compound_from_anchor(a, key, order, pred_ret, anchor, "pred_price")
