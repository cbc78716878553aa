"""Quality scores from random-indexing word vectors and a two-layer network.

Random indexing gives every word a sparse random index vector; a word's own
vector is the sum of the index vectors of its neighbours.  A document is the
mean and the spread of its words' vectors, and the share of words that repeat
the one before (their index vectors agree).  A small network scores it, and a
temperature, fitted on rows the network hasn't seen, calibrates the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Block, word_blocks
from tidemark.session import scratch_path

BUCKETS = 1 << 13
SIZE = 32
HIDDEN = 32
REACH = 2


@dataclass(frozen=True)
class QualityModel:
    words: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def score(self, features: np.ndarray) -> np.ndarray:
        logits = _forward(self.layers, (features - self.centre) / self.scale)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def _index_vectors() -> np.ndarray:
    """Four random places per word bucket, two of them +1 and two -1."""
    places = np.random.default_rng(104_729).random((BUCKETS, SIZE)).argsort(axis=1)[:, :4]
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    np.put_along_axis(vectors, places, np.array([[1, 1, -1, -1]], np.float32), axis=1)
    return vectors


def _buckets(block: Block) -> np.ndarray:
    return (block.hashes % np.uint64(BUCKETS)).astype(np.int64)


def _neighbour_sums(texts: pa.Array, index: np.ndarray) -> np.ndarray:
    """Sum of neighbours' index vectors per word bucket, over whole texts."""
    sums = np.zeros((BUCKETS, SIZE))
    for block in word_blocks(texts, split_marks=True):
        words = _buckets(block)
        owner = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        around = np.zeros((len(words), SIZE), np.float32)
        for step in range(1, REACH + 1):
            near = (owner[step:] == owner[:-step])[:, None]
            around[:-step] += index[words[step:]] * near
            around[step:] += index[words[:-step]] * near
        order = np.argsort(words, kind="stable")
        firsts = np.flatnonzero(np.append(True, np.diff(words[order]) > 0)) if len(words) else []
        if len(words):
            sums[words[order][firsts]] += np.add.reduceat(around[order], firsts, axis=0)
    return sums


def pooled(texts: pa.Array, words: np.ndarray) -> np.ndarray:
    """Mean and deviation of each whole text's word vectors, and its share of repeats (no words: zeros)."""
    out = np.zeros((len(texts), 2 * SIZE + 1))
    for block in word_blocks(texts, split_marks=True):
        sizes = np.diff(block.bounds)
        filled = np.flatnonzero(sizes)
        if not len(filled):
            continue
        vectors, starts, n = words[_buckets(block)], block.bounds[filled], sizes[filled, None]
        repeats = np.append(False, block.hashes[1:] == block.hashes[:-1])
        repeats[starts] = False
        mean = np.add.reduceat(vectors, starts, axis=0, dtype=np.float64) / n
        square = np.add.reduceat(vectors * vectors, starts, axis=0, dtype=np.float64) / n
        out[block.first + filled] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)),
                                                   np.add.reduceat(repeats, starts, dtype=np.float64)[:, None] / n])
    return out


def _forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2[0]


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 256, rate: float = 0.01,
                  decay: float = 1e-4) -> tuple[np.ndarray, ...]:
    """Two layers fitted to 0/1 labels by Adam on the logistic loss."""
    rng = np.random.default_rng(31)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for k in range(0, len(x), batch):
            rows, step = order[k:k + batch], step + 1
            hidden, logits = _forward(tuple(layers), x[rows])
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * layers[2] * (1 - hidden ** 2)
            slopes = [x[rows].T @ back + decay * layers[0], back.sum(axis=0), hidden.T @ error + decay * layers[2], error.sum(keepdims=True)]
            for p, g, m, v in zip(layers, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature from 0.25 to 8 with the least logistic loss on held-back rows."""
    options = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(y > 0, -logits, logits) / t).mean() for t in options]
    return float(options[int(np.argmin(losses))]) if len(y) else 1.0


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> QualityModel | None:
    """Fit on ``docs`` (``doc_id``, ``text``) joined with ``labels`` (``doc_id``, ``quality``).

    At most ``sample_rows`` labelled rows are used, those of the smallest id
    hash, so the choice doesn't depend on how the tables are stored.  Every
    fifth of them is held back for the temperature.  Word vectors are summed
    over all of ``docs``, labelled or not.  Returns None where no labelled row
    has a text.
    """
    chosen = (labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    path = scratch_path(spark, "quality-sample")
    (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows
     .repartition(8).write.parquet(path))
    sample = spark.read.parquet(path)
    index = _index_vectors()

    def sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BUCKETS, SIZE))
        for batch in batches:
            sums += _neighbour_sums(batch.column(0), index)
        yield pa.RecordBatch.from_arrays([pa.array([sums.astype("<f4").tobytes()])], ["sums"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_buffer(), "<f4")
        yield pa.RecordBatch.from_arrays([pa.array([total.astype("<f4").tobytes()])], ["sums"])

    parts = (docs.select("text").mapInArrow(sum_neighbours, "sums binary")
             .repartition(8).mapInArrow(add_up, "sums binary").collect())  # 8 parts of 1 MB
    words = sum((np.frombuffer(p.sums, "<f4").reshape(BUCKETS, SIZE).astype(np.float64) for p in parts), np.zeros((BUCKETS, SIZE)))
    words = (words / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    rows = sample.select("doc_id", "quality", feature_column(F.col("text"), words).alias("features")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    if not rows:
        return None
    x = np.stack([np.frombuffer(r.features, "<f4") for r in rows]).astype(np.float64)
    y = np.array([r.quality for r in rows], float)
    held = np.arange(len(y)) % 5 == 4
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    layers = train_network((x[~held] - centre) / scale, y[~held])
    return QualityModel(words, centre, scale, layers, fit_temperature(_forward(layers, (x[held] - centre) / scale)[1], y[held]))


def feature_column(text, words: np.ndarray):
    """Column expression for the pooled vector of a text, as little-endian 32-bit floats."""

    @F.arrow_udf("binary")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in pooled(column, words).astype("<f4")], pa.binary())

    return features(text)


def quality_column(text, model: QualityModel | None):
    """Column expression for the score from 0 to 1 (higher: good quality is likelier).

    A NULL text is scored as an empty one.  Without a model every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def quality(column: pa.Array) -> pa.Array:
        return pa.array(model.score(pooled(column, model.words)), pa.float64())

    return quality(text)
