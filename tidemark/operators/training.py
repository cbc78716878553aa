"""Data-parallel training and batch inference of the contrastive encoder.

Series are rows ``(key, x)`` with ``x`` an ``array<array<double>>`` of shape
``(T, F)``.  Training is local SGD with model averaging.  Series are cut into
short sections, and these are dealt into shards of about equal size, so that one
long series trains in many tasks and a task holds a bounded number of sections.
Every round broadcasts the current weights and optimiser state; each shard goes
through all of its sections in AdamW steps, and Spark sums the shards' weights,
so that one vector reaches the driver.  The inference weights are the average of
the initial weights and the weights after every round.

Inference maps over series rows.  Causal sliding encoding cuts each series
into chunks that carry the ``padding`` steps before them, so one long series
spreads over many tasks.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from . import contrastive, vectors
from . import encoder as enc

CHUNK = 512
VECTORS_AT_ONCE = 8192  # embeddings that a task gathers before it hands them on
SECTION = 512  # longest training section; wider than the causal windows that are encoded
# Tasks run the network in single precision, as GPU training does; weights,
# optimiser state and averaging stay in float64.
TASK_DTYPE = np.float32


class NoTrainingData(ValueError):
    """Raised by ``fit`` when no series has an observed value."""


def _to_bytes(*arrays: np.ndarray) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, *arrays)
    return buf.getvalue()


def _from_bytes(blob: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return [z[f"arr_{i}"] for i in range(len(z.files))]


@dataclass
class TrainedEncoder:
    cfg: enc.EncoderConfig
    params: dict[str, np.ndarray]
    losses: list[tuple[int, float, int]] = field(default_factory=list)

    def weights_rows(self):
        return [(k, list(v.shape), v.ravel().astype(float).tolist()) for k, v in sorted(self.params.items())]


def _series_matrix(x, width: int) -> np.ndarray:
    """Steps of ``width`` values each from one flat array; reading nested arrays takes longer than encoding them."""
    return np.asarray(x, dtype=float).reshape(-1, width)


def _embedding_batches(rows: pa.RecordBatch, key: str, encode):
    """Arrow batches ``(key, pos, embedding)`` of a bounded number of vectors.

    ``encode`` gives the vectors of one row, the first of which stands at its ``_start``.
    """
    def batch(done):
        places, starts, vectors = zip(*done)
        sizes = [len(v) for v in vectors]
        values = np.concatenate(vectors).astype(np.float32)
        ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        pos = np.concatenate([np.arange(start, start + n, dtype=np.int32) for start, n in zip(starts, sizes)])
        return pa.RecordBatch.from_arrays([rows.column(key).take(pa.array(np.repeat(places, sizes))), pa.array(pos),
                                           pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))], [key, "pos", "embedding"])

    done, held = [], 0
    for place, row in enumerate(rows.to_pandas().to_dict("records")):
        done.append((place, row["_start"], encode(row)))
        held += len(done[-1][2])
        if held >= VECTORS_AT_ONCE:
            yield batch(done)
            done, held = [], 0
    if done:
        yield batch(done)


def _centred_batch(sections: list[np.ndarray]) -> np.ndarray:
    """Sections as one array; shorter ones stand in the middle, with missing steps around."""
    steps = max(len(m) for m in sections)
    out = np.full((len(sections), steps, sections[0].shape[1]), np.nan)
    for row, m in zip(out, sections):
        begin = (steps - len(m)) // 2
        row[begin:begin + len(m)] = m
    return out


def _batches(lengths: np.ndarray, size: int, steps: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Sections for ``steps`` batches of at most ``size``: every section once, then all again as long as steps are left.

    Sections of similar length share a batch, so few steps are padding.  Which ones
    meet, and the order of the batches, are drawn anew for every pass.
    """
    count, out = math.ceil(len(lengths) / size), []
    while len(out) < steps:
        order = rng.permutation(len(lengths))
        alike = np.array_split(order[np.argsort(lengths[order], kind="stable")], count)
        out += [alike[k] for k in rng.permutation(count)]
    return out[:steps]


def sections(series: DataFrame, key: str, x_col: str, longest: int = SECTION) -> DataFrame:
    """Series cut into near-equal sections of at most ``longest`` steps: ``(key, section, x)``.

    Sections without an observed value are left out, as they teach nothing.
    """
    n = F.size(x_col)
    count = F.ceil(n / F.lit(longest)).cast("int")
    begin = lambda k: F.floor(k * n / count).cast("int")
    cut = F.slice(x_col, begin(F.col("section")) + 1, begin(F.col("section") + 1) - begin(F.col("section")))
    return (series.where(n > 0).select(key, x_col, F.explode(F.sequence(F.lit(0), count - 1)).alias("section"))
            .select(key, "section", cut.alias(x_col))
            .where(F.exists(x_col, lambda step: F.exists(step, lambda v: v.isNotNull() & ~F.isnan(v)))))


def fit(series: DataFrame, key: str, x_col: str, cfg: enc.EncoderConfig, batch_size: int = 8, lr: float = 1e-3,
        rounds: int = 8, shard_steps: int = 12, seed: int = 0, longest: int = SECTION, temporal_unit: int = 0,
        on_round=None) -> TrainedEncoder:
    """Train the encoder on every section of every series of ``series``.

    A shard holds about ``batch_size * shard_steps`` sections.  In each round it
    makes ``shard_steps`` steps, or more if its sections need more, and every
    section is used at least once.  The number of shards follows from the data
    alone, so the result doesn't depend on the cluster.  ``on_round(round,
    encoder)`` is called after every round, e.g. to write periodic checkpoints.
    """
    spark = series.sparkSession
    # Written to reliable storage once: a lost executor reads it again.
    checkpoint_root(spark)
    source = sections(series, key, x_col, longest).checkpoint(eager=True)
    total = source.count()
    if not total:
        raise NoTrainingData("no series with observed values")
    shards = max(1, round(total / (batch_size * shard_steps)))
    flat = source.select(key, "section", F.flatten(x_col).alias(x_col))
    data = flat.repartition(shards, key, "section").sortWithinPartitions(key, "section").persist()

    like = enc.init_params(cfg, seed)
    names, size = sorted(like), enc.param_count(like)
    state = np.concatenate([enc.flatten(like), np.zeros(2 * size)])  # weights and both AdamW moments
    average, steps_done, losses = state[:size].copy(), 0, []
    for r in range(rounds):
        sent = spark.sparkContext.broadcast(_to_bytes(state))

        def run(batches, r=r, sent=sent, steps_done=steps_done):
            own = [_series_matrix(x, cfg.input_dims) for pdf in batches for x in pdf[x_col]]
            if not own:
                return
            weights, first, second = (enc.unflatten(v, like) for v in np.split(_from_bytes(sent.value)[0], 3))
            adam = {"t": steps_done} | {f"m_{k}": v for k, v in first.items()} | {f"v_{k}": v for k, v in second.items()}
            rng = np.random.default_rng([seed, r, TaskContext.get().partitionId()])
            steps = max(shard_steps, math.ceil(len(own) / batch_size))
            loss = 0.0
            for chosen in _batches(np.array([len(m) for m in own]), batch_size, steps, rng):
                value, grads = contrastive.training_gradients(weights, cfg, _centred_batch([own[i] for i in chosen]), rng,
                                                              temporal_unit, dtype=TASK_DTYPE)
                enc.adamw_step(weights, grads, adam, lr=lr)
                loss += value
            moments = [adam[f"{m}_{k}"].ravel() for m in "mv" for k in names]
            result = np.concatenate([enc.flatten(weights), *moments, [loss / steps, 1]]) * steps
            yield pd.DataFrame({"at": np.arange(len(result)), "value": result, "shard": 1})

        sums = (data.mapInPandas(run, "at int, value double, shard int").groupBy("at")
                .agg(F.sum("value").alias("value"), F.sum("shard").alias("shards")).toPandas().sort_values("at"))
        sent.unpersist()
        values, steps = sums["value"].to_numpy(), sums["value"].iloc[-1]
        state = values[:3 * size] / steps
        steps_done += round(steps / sums["shards"].iloc[0])
        average += (state[:size] - average) / (r + 2)
        losses.append((r, float(values[-2] / steps), int(steps)))
        if on_round is not None:
            on_round(r, TrainedEncoder(cfg, enc.unflatten(average, like), list(losses)))
    data.unpersist()
    return TrainedEncoder(cfg, enc.unflatten(average, like), losses)


def encode_series(series: DataFrame, key: str, x_col: str, model: TrainedEncoder, full_series: bool = False,
                  chunk: int | None = None) -> DataFrame:
    """Embeddings per timestamp ``(key, pos, embedding)``, or per series with ``full_series`` (element-wise maximum over time).

    Long series are cut into chunks that carry as many steps on either side as an
    embedding can see, so the result is that of the whole series.
    """
    spark = series.sparkSession
    cfg = model.cfg
    around = cfg.receptive_radius()
    bc = spark.sparkContext.broadcast(_to_bytes(enc.flatten(model.params)))
    like = model.params
    key_type = dict(series.dtypes)[key]

    def run(batches):
        prm = {k: v.astype(TASK_DTYPE) for k, v in enc.unflatten(_from_bytes(bc.value)[0], like).items()}

        def encode(row):
            before = row["_start"] - row["_from"]
            steps = _series_matrix(row["_x"], cfg.input_dims)[None].astype(TASK_DTYPE)
            out = enc.forward(prm, cfg, steps, None)[0][before:before + row["_size"]]
            return out.max(axis=0, keepdims=True) if full_series else out

        for rows in batches:
            yield from _embedding_batches(rows, key, encode)

    chunks = _chunks_in_context(series, key, x_col, around, around, chunk or max(SECTION, 4 * around))
    out = chunks.mapInArrow(run, f"{key} {key_type}, pos int, embedding array<float>")
    return vectors.elementwise_max_by_group(out, [key], "embedding", "embedding") if full_series else out


def _encode_partitions(spark) -> int:
    """Partition count for encoding work: at least two per core, or the
    shuffle partition count if larger."""
    return max(2 * spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _chunks_in_context(series: DataFrame, key: str, x_col: str, before: int, after: int, chunk: int) -> DataFrame:
    """Cut every series into chunks of ``chunk`` positions ``(key, _start,
    _from, _size, _x)``, each carrying the positions around it as context,
    and spread the chunks over the cluster.  ``_x`` holds the values of all steps
    in one flat array.

    The rows are small in bytes but expensive to encode, so they are hashed
    into an explicit number of partitions; adaptive execution would otherwise
    coalesce them into a handful of tasks.
    """
    n = F.size(x_col)
    parts = _encode_partitions(series.sparkSession)
    return (series.select(key, x_col).where(n > 0)
            .withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))))
            .withColumn("_start", F.col("_c") * chunk)
            .withColumn("_size", F.least(F.lit(chunk), n - F.col("_start")))
            .withColumn("_from", F.greatest(F.col("_start") - before, F.lit(0)))
            .withColumn("_x", F.flatten(F.slice(x_col, F.col("_from") + 1,
                                                F.least(F.col("_start") + chunk + after, n) - F.col("_from"))))
            .select(key, "_start", "_from", "_size", "_x")
            .repartition(parts, key, "_start"))


def encode_causal(series: DataFrame, key: str, x_col: str, model: TrainedEncoder, padding: int = 200,
                  hide_last: bool = False, chunk: int = CHUNK) -> DataFrame:
    """One embedding per timestamp from the causal window ``[t - padding, t]``.

    Each series is cut into chunks of ``chunk`` positions that also carry
    the ``padding`` positions before them, so chunks encode independently.
    """
    spark = series.sparkSession
    cfg = model.cfg
    bc = spark.sparkContext.broadcast(_to_bytes(enc.flatten(model.params)))
    like = model.params
    key_type = dict(series.dtypes)[key]
    chunks = _chunks_in_context(series, key, x_col, padding, 0, chunk)

    def run(batches):
        prm = enc.unflatten(_from_bytes(bc.value)[0], like)

        def encode(row):
            steps = _series_matrix(row["_x"], cfg.input_dims)
            return enc.encode_causal_windows(prm, cfg, steps, padding, hide_last, first=row["_start"] - row["_from"], dtype=TASK_DTYPE)

        for rows in batches:
            yield from _embedding_batches(rows, key, encode)

    return chunks.mapInArrow(run, f"{key} {key_type}, pos int, embedding array<float>")


def causal_gap(series: DataFrame, key: str, x_col: str, model: TrainedEncoder, padding: int = 200,
               chunk: int = CHUNK) -> DataFrame:
    """Per timestamp, the L1 gap between the causal embedding with and without
    its own step: ``(key, pos, err)``.  Both views come from one pass."""
    spark = series.sparkSession
    cfg = model.cfg
    bc = spark.sparkContext.broadcast(_to_bytes(enc.flatten(model.params)))
    like = model.params
    key_type = dict(series.dtypes)[key]
    chunks = _chunks_in_context(series, key, x_col, padding, 0, chunk)

    def run(batches):
        prm = enc.unflatten(_from_bytes(bc.value)[0], like)
        for pdf in batches:
            keys, pos, errs = [], [], []
            for k, start, frm, x in zip(pdf[key], pdf["_start"], pdf["_from"], pdf["_x"]):
                mat = _series_matrix(x, cfg.input_dims)
                lead = start - frm
                gap = enc.causal_gap(prm, cfg, mat, padding, first=lead, dtype=TASK_DTYPE)
                keys.extend([k] * len(gap))
                pos.extend(range(start, start + len(gap)))
                errs.extend(gap.tolist())
            yield pd.DataFrame({key: keys, "pos": pos, "err": errs})

    return chunks.mapInPandas(run, f"{key} {key_type}, pos int, err double")


def weights_table(spark, model: TrainedEncoder) -> DataFrame:
    """Weights as rows ``(name, shape, values)``."""
    return spark.createDataFrame(model.weights_rows(), "name string, shape array<int>, values array<double>")


def from_weights_table(df: DataFrame, cfg: enc.EncoderConfig) -> TrainedEncoder:
    """Rebuild a model from its weights table (a small collect)."""
    params = {r.name: np.array(r["values"], dtype=float).reshape(r.shape) for r in df.collect()}
    return TrainedEncoder(cfg, params)


def loss_table(spark, model: TrainedEncoder) -> DataFrame:
    return spark.createDataFrame([(r, loss, s) for r, loss, s in model.losses], "round int, loss double, steps int")
