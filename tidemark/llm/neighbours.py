"""Approximate nearest neighbours over robust-pruned directed graphs.

Vectors are dealt to shards of bounded size, and each shard gets a graph: greedy
searches from a central vector propose neighbours for every vector, and relaxed
distance pruning keeps an edge only where no kept neighbour is much closer to
its end, so that the edges point in different directions.  A query walks every
shard's graph with a beam, and the nearest of all shards are ranked by their
exact distance.  Searches of a shard advance together, one NumPy step for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path

SHARD_ROWS = 4096
DEGREE = 24
BEAM = 48
RELAXED = 1.2
QUERY_BLOCK = 512


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``a`` (n, d) to its own rows of ``b`` (n, m, d)."""
    gap = b - a[:, None, :]
    return np.einsum("nmd,nmd->nm", gap, gap)


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The nearest rows met by each query and their squared distances, nearest first.

    ``graph`` holds each row's neighbours, padded with -1.  Every step expands the
    nearest row of each query's beam that isn't expanded yet; the walk ends when
    all are.  Missing places have row -1 and an infinite distance.
    """
    n = len(queries)
    rows, gaps = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    rows[:, 0], done[:, 0] = start, False
    gaps[:, 0] = ((queries - vectors[start]) ** 2).sum(axis=1)
    active = np.arange(n)
    while len(active):
        at = np.where(done[active], np.inf, gaps[active]).argmin(axis=1)
        done[active, at] = True
        near = graph[rows[active, at]]
        known = (near[:, :, None] == rows[active][:, None, :]).any(axis=2) | (near < 0)
        far = np.where(known, np.inf, _squared(queries[active], vectors[np.maximum(near, 0)])).astype(np.float32)
        all_rows, all_gaps = np.hstack([rows[active], near]), np.hstack([gaps[active], far])
        all_done = np.hstack([done[active], known])
        order = np.argsort(all_gaps, axis=1, kind="stable")[:, :beam]
        rows[active], gaps[active], done[active] = (np.take_along_axis(x, order, axis=1) for x in (all_rows, all_gaps, all_done))
        done[active] |= np.isinf(gaps[active])
        active = active[~done[active].all(axis=1)]
    return np.where(np.isinf(gaps), -1, rows), gaps


def robust_prune(vectors: np.ndarray, points: np.ndarray, proposed: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point among its proposed ones (-1: none)."""
    gaps = np.where((proposed < 0) | (proposed == points[:, None]), np.inf, _squared(vectors[points], vectors[np.maximum(proposed, 0)]))
    order = np.argsort(gaps, axis=1, kind="stable")
    proposed, gaps = np.take_along_axis(proposed, order, axis=1), np.take_along_axis(gaps, order, axis=1)
    kept = np.full((len(points), degree), -1)
    line = np.arange(len(points))
    for k in range(degree):
        best = gaps.argmin(axis=1)
        open_ = np.isfinite(gaps[line, best])
        if not open_.any():
            break
        chosen = np.where(open_, proposed[line, best], -1)
        kept[:, k] = chosen
        between = _squared(vectors[np.maximum(chosen, 0)], vectors[np.maximum(proposed, 0)])
        gaps[open_[:, None] & ((relaxed ** 2 * between <= gaps) | (proposed == chosen[:, None]))] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxed: float = RELAXED, block: int = QUERY_BLOCK) -> tuple[np.ndarray, int]:
    """The neighbour table of a shard and the row where searches start.

    Starts from random edges and improves every row once without and once with
    relaxed pruning, in blocks; new edges are also proposed in reverse.
    """
    n = len(vectors)
    rng = np.random.default_rng(n)
    graph = rng.integers(0, n, (n, degree)) if n > 1 else np.full((n, degree), -1)
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    for factor in (1.0, relaxed):
        order = rng.permutation(n)
        for k in range(0, n, block):
            points = order[k:k + block]
            met, _ = beam_search(vectors, graph, start, vectors[points], beam)
            graph[points] = robust_prune(vectors, points, np.hstack([met, graph[points]]), degree, factor)
            ends, origins = graph[points].ravel(), np.repeat(points, degree)
            held = np.flatnonzero(ends >= 0)
            held = held[np.argsort(ends[held], kind="stable")]
            targets, firsts, sizes = np.unique(ends[held], return_index=True, return_counts=True)
            place = np.arange(len(held)) - np.repeat(firsts, sizes)
            back = np.full((len(targets), sizes.max(initial=0)), -1)
            back[np.repeat(np.arange(len(targets)), sizes), place] = origins[held]
            for t in range(0, len(targets), block):
                some = targets[t:t + block]
                offered = np.hstack([graph[some], back[t:t + block]])
                offered.sort(axis=1)
                offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = -1
                graph[some] = robust_prune(vectors, some, offered, degree, factor)
    return graph, start


def _clean(vectors: DataFrame) -> DataFrame:
    """Distinct rows with an id and a finite, nonzero vector."""
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id is not null and size(embedding) > 0")
            .where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
            .where("exists(embedding, x -> x <> 0)").distinct())


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _shard_task(k: int, beam: int):
    """Builds the graph of one shard's points and gives each query's k nearest ids in it."""

    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if points.num_rows and queries.num_rows:
            exact, asked = _matrix(points["embedding"]), _matrix(queries["embedding"])
            vectors, ids = exact.astype(np.float32), points["ids"].to_pylist()
            graph, start = build_graph(vectors)
            for first in range(0, len(asked), QUERY_BLOCK):
                rows, _ = beam_search(vectors, graph, start, asked[first:first + QUERY_BLOCK].astype(np.float32), beam)
                for place, met in enumerate(rows, first):
                    met = met[met >= 0]
                    scores = np.sqrt(((exact[met] - asked[place]) ** 2).sum(axis=1)).tolist()
                    query, number = queries["vec_id"][place].as_py(), queries["query"][place].as_py()
                    near = sorted((s, i) for s, row in zip(scores, met) for i in ids[row] if i != query)[:k]
                    out += [(number, query, i, s) for s, i in near]
        columns = list(zip(*out)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                        names=["query", "query_id", "vec_id", "score"])

    return run


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10,
                       shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's k nearest.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``.  A query is not
    its own neighbour.  Every vector is indexed.  Ties go to the smaller
    ``vec_id``; a vector shared by many ids is one point of a graph, with its
    k + 1 smallest ids, which is all that a result can hold.  Rows without id,
    and vectors that are NULL, empty, zero or not finite, take no part; only
    vectors of equal length are compared.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    path = scratch_path(spark, "points")
    (_clean(vectors).withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
     .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).write.parquet(path))
    points = spark.read.parquet(path)
    shards = max(1, -(-points.count() // shard_rows))
    points = points.select(F.size("embedding").alias("length"), F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"), "ids", "embedding")
    asked = _clean(queries).select(
        F.size("embedding").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>")).alias("shard"),
        F.xxhash64("vec_id", "embedding").alias("query"), "vec_id", "embedding")
    found = (points.groupBy("length", "shard").cogroup(asked.groupBy("length", "shard"))
             .applyInArrow(_shard_task(k, beam), "query long, query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
