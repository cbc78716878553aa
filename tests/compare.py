"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, (datetime.datetime, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_value(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.5g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(_coarse(x))) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, digits: int = 9) -> int:
    """Run both; compare as multisets of rows over the Spark columns.

    Floats match to a relative tolerance of ``10 ** -digits``.
    """
    got = spark_df.toPandas()
    want = con.execute(sql).to_arrow_table().to_pandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"SQL lacks columns {missing}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    g = sorted(_rows(got, cols), key=_sort_key)
    w = sorted(_rows(want, cols), key=_sort_key)
    rel = 10.0 ** -digits
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            if not _close(x, y, rel):
                raise AssertionError(f"row {i} column {c} differs: {x!r} vs {y!r}\n{a}\n{b}")
    return len(got)
