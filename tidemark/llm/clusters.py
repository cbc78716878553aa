"""K-means in exact integers, with a coarse-to-fine search for the nearest centroid.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps squared
distances up to a constant factor.  Its coefficients are compared from the
coarsest (no change of sign) to the finest.  The sum so far can only grow, so a
centroid whose part is already beyond the full distance of another one is out;
those left are compared over all coefficients.  Only strictly worse centroids
go, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path

LENGTH = 64
STEPS = (0, 4, 12, 28, LENGTH)
BLOCK = 2048
#: Within this bound, transformed coefficients, squares and sums fit 64-bit integers.
SMALL = 1 << 20
LARGEST = 10 ** 27
MOST_LONG = (1 << 63) - 1


def walsh_matrix(length: int = LENGTH) -> np.ndarray:
    """The Hadamard matrix of a power of two, its columns ordered by their changes of sign."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < length:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:, np.argsort((matrix[1:] != matrix[:-1]).sum(axis=0))]


WALSH = walsh_matrix()


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """``floor(256 * x)``; as Python integers if any value is too large for exact 64-bit sums."""
    with np.errstate(over="ignore"):
        scaled = np.clip(np.floor(256 * vectors), -LARGEST, LARGEST)
    if np.abs(scaled).max(initial=0) <= SMALL:
        return scaled.astype(np.int64)
    return np.array([[int(x) for x in row] for row in scaled], object)


def transformed(vectors: np.ndarray) -> np.ndarray:
    """All 64 coefficients, exact; small integers stay exact in a product of doubles."""
    if vectors.dtype == object:
        return vectors @ WALSH.astype(object)
    return (vectors.astype(float) @ WALSH.astype(float)).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each integer vector (the first on ties) and its squared distance."""
    if vectors.dtype == object or centroids.dtype == object:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    fine, goals = transformed(vectors), transformed(centroids)
    line = np.arange(len(vectors))
    part = lambda rows, places, a, b: ((fine[rows, a:b] - goals[places, a:b]) ** 2).sum(axis=1)
    coarse = sum((fine[:, k, None] - goals[None, :, k]) ** 2 for k in range(STEPS[1]))
    first = coarse.argmin(axis=1)
    bound = coarse[line, first] + part(line, first, STEPS[1], LENGTH)
    rows, places = np.nonzero(coarse <= bound[:, None])
    sums = coarse[rows, places]
    for a, b in zip(STEPS[1:], STEPS[2:]):
        sums = sums + part(rows, places, a, b)
        left = sums <= bound[rows]
        rows, places, sums = rows[left], places[left], sums[left]
    full = np.full(coarse.shape, bound.max(initial=0) + 1, coarse.dtype)
    full[rows, places] = sums
    best = full.argmin(axis=1)
    return best, full[line, best] // LENGTH


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for k in range(0, batch.num_rows, BLOCK):
        ids, vectors = batch.slice(k, BLOCK).columns
        yield ids, to_integers(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), LENGTH))


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floor of its vectors' mean; those without vectors stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, object), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, vectors in _blocks(batch):
                found, _ = nearest(vectors, centroids)
                counts += np.bincount(found, minlength=len(counts))
                for k in np.unique(found):
                    sums[k] += vectors[found == k].sum(axis=0)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(held, LENGTH), "place": np.tile(np.arange(LENGTH), len(held)),
            "total": pa.array([str(x) for k in held for x in sums[k]], pa.string()), "n": np.repeat(counts[held], LENGTH)})

    totals = (points.mapInArrow(run, "cluster long, place long, total string, n long")
              .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    moved = centroids.astype(object)
    for row in totals.collect():  # at most one row per centroid and component
        moved[row.cluster, row.place] = int(row.total) // row.n
    return moved.astype(np.int64) if np.abs(moved).max() <= SMALL else moved


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid`` of every vector.

    ``vectors`` has ``vec_id`` and ``embedding``; those with exactly 64
    components, none NULL or not finite, take part as integers, 256 to the unit.
    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``, fewer if there are fewer vectors.  Repeated rows count each;
    a row without an id takes part, and starts a centroid only where ids run out.
    Distances and their sums beyond the largest long are given as that, and
    components beyond 10^27 count as that.  An empty table gives an empty result.
    """
    path, found_path = scratch_path(spark, "points"), scratch_path(spark, "clusters")
    (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.size("embedding") == LENGTH)
     .where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))").write.parquet(path))
    points = spark.read.parquet(path)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "embedding").limit(clusters).collect()  # as many rows as centroids
    centroids = to_integers(np.array([r.embedding for r in first], float).reshape(len(first), LENGTH))
    if len(first):
        for _ in range(rounds):
            centroids = _moved(points, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in _blocks(batch):
                found, gaps = nearest(block, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.int32()), pa.array([min(int(g), MOST_LONG) for g in gaps], pa.int64())],
                                                 ["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    points.mapInArrow(run, f"vec_id {kind}, cluster int, distance long").write.parquet(found_path)
    found = spark.read.parquet(found_path)
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)")).alias("total"))
    inertia = {r.cluster: int(r.total) for r in sums.collect()}  # one row per centroid
    rows = [(k, min(inertia.get(k, 0), MOST_LONG), min(sum(inertia.values()), MOST_LONG), [str(x) for x in c]) for k, c in enumerate(centroids)]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<string>")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
