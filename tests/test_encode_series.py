"""Encoding series in chunks, with masks and pooling, against the network on whole series."""

import numpy as np
import pyarrow as pa
import pytest

from conftest import data_dir
from tidemark.operators import encoder as enc
from tidemark.operators import training
from tidemark.plans import encoding

SMALL = dict(output_dims=8, hidden_dims=8, depth=2)


@pytest.fixture(scope="module")
def model():
    config = enc.EncoderConfig(input_dims=2, **SMALL)
    return training.TrainedEncoder(config, enc.init_params(config, 1))


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(2)
    made = {name: rng.normal(size=(n, 2)) for name, n in (("a", 150), ("b", 33), ("c", 1))}
    made["a"][70] = np.nan
    return made


def table(spark, series):
    rows = [(k, [[None if np.isnan(v) else float(v) for v in step] for step in x]) for k, x in series.items()]
    return spark.createDataFrame(rows, "key string, x array<array<double>>")


def test_chunks_equal_whole_series(spark, model, series):
    want = {k: enc.forward(model.params, model.cfg, x[None], None)[0] for k, x in series.items()}
    rows = table(spark, series)
    got = training.encode_series(rows, "key", "x", model, chunk=20).toPandas().sort_values(["key", "pos"])
    whole = {r.key: r.embedding for r in training.encode_series(rows, "key", "x", model, full_series=True, chunk=20).collect()}
    for k, part in got.groupby("key"):
        assert part.pos.tolist() == list(range(len(series[k])))
        assert np.allclose(np.stack(part.embedding), want[k], atol=1e-4)
        assert np.allclose(whole[k], want[k].max(axis=0), atol=1e-4)


def test_masks_hide_steps(spark, series):
    rows = table(spark, series)
    hidden = {}
    for mask in encoding.MASKS:
        out = {r.key: np.array(r.x, float) for r in encoding.masked_series(rows, "key", mask).collect()}
        for k, x in series.items():
            gone = np.isnan(out[k]).all(axis=1)
            assert np.array_equal(out[k][~gone], x[~gone], equal_nan=True)
            hidden[mask, k] = np.flatnonzero(gone & ~np.isnan(x).all(axis=1)).tolist()
    assert hidden["mask_last", "a"] == [149] and hidden["all_true", "a"] == [] and len(hidden["all_false", "b"]) == 33
    assert 40 < len(hidden["binomial", "a"]) < 110 and 10 < len(hidden["continuous", "a"]) < 80
    with pytest.raises(ValueError, match="unknown mask"):
        encoding.masked_series(rows, "key", "mask_first")


def test_pooled_embeddings(spark, model, series):
    steps = training.encode_series(table(spark, series), "key", "x", model)
    plain = {k: np.stack(p.sort_values("pos").embedding) for k, p in steps.toPandas().groupby("key")}
    for pooling, spans in ((4, [(2, 1)]), ("multiscale", [(1, 1), (2, 2), (4, 4), (8, 8), (16, 16), (32, 32), (64, 64), (128, 128)])):
        for k, part in encoding.pooled_embeddings(steps, "key", pooling).toPandas().groupby("key"):
            n = len(plain[k])
            used = spans if pooling == 4 else [s for s in spans if s[0] + 1 < n]
            for r in part.itertuples():
                want = [plain[k][max(0, r.pos - a):r.pos + b + 1].max(axis=0) for a, b in used]
                assert np.allclose(r.embedding, np.concatenate(want) if want else [])
    for wrong in ("full", 0, True):
        with pytest.raises(ValueError, match="unknown pooling"):
            encoding.pooled_embeddings(steps, "key", wrong)


def test_table_is_stored(spark, tmp_path):
    out = str(tmp_path / "table")
    got = encoding.encode_series(spark, data_dir("sf0.001"), size=SMALL, pooling="multiscale", mask="binomial", out=out)
    stored = spark.read.parquet(out)
    assert got.count() == stored.count() > 0 and {r.source for r in stored.select("source").distinct().collect()} == {"labelled_lines", "transformer_loads"}


def test_embeddings_are_handed_on_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(training, "VECTORS_AT_ONCE", 5)
    rows = pa.RecordBatch.from_pydict({"key": ["a", "b", "b", "c"], "_start": [0, 0, 4, 0], "_size": [3, 4, 2, 1]})
    vectors = lambda row: np.arange(row["_start"], row["_start"] + row["_size"])[:, None] + np.array([0.0, 0.5])
    out = list(training._embedding_batches(rows, "key", vectors))
    assert [batch.num_rows for batch in out] == [7, 3]
    found = [(r["key"], r["pos"], r["embedding"]) for batch in out for r in batch.to_pylist()]
    assert found == [(k, p, [p, p + 0.5]) for k, n in (("a", 3), ("b", 6), ("c", 1)) for p in range(n)]
