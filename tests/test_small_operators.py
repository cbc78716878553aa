"""Small operators checked on rows built here, including odd rows."""

import random

from pyspark.sql import functions as F

from tidemark.operators import panel, vectors, windows


def test_drop_incomplete_times(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0), ("a", 2, None), ("b", 2, 3.0), ("a", 3, 4.0)],
                               "k string, t int, v double")
    got = sorted(r.t for r in panel.drop_incomplete_times(df, "k", "t", ["v"]).select("t").distinct().collect())
    assert got == [1]


def test_select_channels():
    assert panel.select_channels(["a", "OT", "b"], True) == (["a", "b"], ["OT"])
    assert panel.select_channels(["MT_001", "MT_002"], True) == (["MT_002"], ["MT_001"])
    assert panel.select_channels(["x", "y"], True) == (["x"], ["y"])
    assert panel.select_channels(["x", "y"], False) == ([], ["x", "y"])


def test_split_by_day_ratio(spark):
    df = spark.createDataFrame([(f"2025-01-0{d} 10:00:00",) for d in range(1, 9)], "ts string") \
        .select(F.col("ts").cast("timestamp").alias("ts"))
    out = {r.ts.day: r.split for r in panel.split_by_day_ratio(df, "ts", 0.75).collect()}
    assert [out[d] for d in range(1, 9)] == ["train"] * 6 + ["test"] * 2


def test_pad_flatten_one_hot(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 2), (2, [3.0], 0)], "id int, v array<double>, y int")
    got = {r.id: (r.b, r.l, r.r) for r in df.select(
        "id", vectors.pad_array("v", 5, "both").alias("b"), vectors.pad_array("v", 3, "left").alias("l"),
        vectors.pad_array("v", 1, "right").alias("r")).collect()}
    assert got[1] == ([None, 1.0, 2.0, None, None], [None, 1.0, 2.0], [1.0, 2.0])
    assert got[2] == ([None, None, 3.0, None, None], [None, None, 3.0], [3.0])
    flat = vectors.flatten_vectors(df.drop("y"), "v", 2).orderBy("id").collect()
    assert [(r.emb_0, r.emb_1) for r in flat] == [(1.0, 2.0), (3.0, None)]
    oh = [r.o for r in df.select(vectors.one_hot("y", 3).alias("o")).orderBy("id").collect()]
    assert oh == [[0, 0, 1], [1, 0, 0]]


def test_moving_maxima_equal_a_loop(spark):
    rng = random.Random(9)
    rows = [(k, "a", k, [rng.choice([None, rng.random()]) for _ in range(rng.randint(0, 3))]) for k in rng.sample(range(60), 35)]
    rows += [(900, "a", 60, None), (901, "b", 5, [1.0])]
    radii = [(0, 0), (2, 1), (4, 4), (0, 9), (16, 16)]
    table = spark.createDataFrame(rows, "id int, s string, p int, v array<double>")
    got = vectors.moving_max(table, "s", "p", "id", "v", radii).collect()
    assert len(got) == 36
    for r in got:
        for k, (before, after) in enumerate(radii):
            near = [v for _, s, p, v in rows if s == r.s and v is not None and r.p - before <= p <= r.p + after]
            want = [max((v[i] for v in near if i < len(v) and v[i] is not None), default=None) for i in range(max(map(len, near)))]
            assert r[f"pooled_{k}"] == want


def test_price_level_error(spark):
    df = spark.createDataFrame([("s", 1, 0.1, 0.0, 100.0), ("s", 2, None, 0.1, 100.0), ("s", 3, -0.5, 0.1, 100.0)],
                               "k string, t int, r double, p double, a double")
    got = [(r.true_price, r.pred_price) for r in
           windows.price_level_error(df, "k", "t", "r", "p", "a").orderBy("t").collect()]
    assert abs(got[0][0] - 110.0) < 1e-9 and got[1][0] is None and abs(got[2][0] - 55.0) < 1e-9
    assert got[0][1] == 100.0 and abs(got[2][1] - 121.0) < 1e-9
