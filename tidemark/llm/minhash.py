"""MinHash fingerprints of documents over word shingles.

Shingles are hashed once per text; each fingerprint lane keeps the smallest
value under one of many universal hash permutations, computed by NumPy for all
texts of a block together.  Two fingerprints agree on a lane with a probability
equal to the Jaccard similarity of the texts' shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.words import BASE, mix, shingle_hashes, word_blocks
from tidemark.session import scratch_path

LANES = 128
WIDTH = 5
BLOCK_SHINGLES = 500_000  # two blocks of texts of about this size meet in a task
TEXT_COST = 100  # what a text counts besides its shingles


def permutations(lanes: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets: ``factor * x + offset`` permutes the 32-bit integers."""
    rng = np.random.default_rng(1_009)
    draw = rng.integers(0, 1 << 32, (2, lanes), dtype=np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def lane_minima(texts: pa.Array, lanes: int = LANES, width: int = WIDTH) -> np.ndarray:
    """The smallest permuted shingle of every text and lane (no words: the largest integer)."""
    factors, offsets = permutations(lanes)
    out = np.full((len(texts), lanes), 0xFFFFFFFF, np.uint32)
    for block in word_blocks(texts):
        hashes, bounds = shingle_hashes(block, width)
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            continue
        low, starts = hashes.astype(np.uint32), bounds[filled]
        values = np.empty_like(low)
        for k in range(lanes):
            np.multiply(low, factors[k], out=values)
            values += offsets[k]
            out[block.first + filled, k] = np.minimum.reduceat(values, starts)
    return out


def fingerprints(texts: pa.Array, lanes: int = LANES, width: int = WIDTH) -> pa.Array:
    """The fingerprint of every text: one byte (the lowest of its minimum) per lane.

    Equal texts have equal fingerprints.  Words are separated by ASCII white
    space and compared without case (A-Z).  NULL counts as empty; all texts
    without words share one fingerprint.
    """
    lows = np.ascontiguousarray(lane_minima(texts, lanes, width).astype(np.uint8))
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(lanes), len(texts), [None, pa.py_buffer(lows)]).cast(pa.binary())


def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity of paired fingerprints, from 0 to 1 (NULL if either is)."""
    both = pa.compute.and_(a.is_valid(), b.is_valid())
    known = both.to_numpy(zero_copy_only=False)
    out = np.zeros(len(a))
    if known.any():
        x, y = (np.frombuffer(b"".join(c.filter(both).to_pylist()), np.uint8).reshape(int(known.sum()), -1) for c in (a, b))
        chance = 1 / 256  # unequal minima share their lowest byte this often
        out[known] = np.clip(((x == y).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return pa.array(out, pa.float64(), mask=~known)


def fingerprint_column(text, lanes: int = LANES, width: int = WIDTH):
    """Column expression for the fingerprints of a text column."""

    @F.arrow_udf("binary")
    def minhash(column: pa.Array) -> pa.Array:
        return fingerprints(column, lanes, width)

    return minhash(text)


def band_keys(texts: pa.Array, rows: int = 5) -> pa.Array:
    """One number per band of ``rows`` neighbouring lanes; texts that agree on a whole band share its number."""
    minima = lane_minima(texts).astype(np.uint64)
    bands = LANES // rows
    keys = np.zeros((len(texts), bands), np.uint64)
    for k in range(rows):
        keys = mix(keys * BASE + minima[:, k:bands * rows:rows])
    return pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64()))


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> pa.Array:
    """The distinct shingle hashes of every text."""
    sets = []
    for block in word_blocks(texts):
        hashes, bounds = shingle_hashes(block, width)
        sets += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
    return pa.array(sets, pa.list_(pa.int64()))


def links_between(nodes: list[str], labels: np.ndarray, bands: np.ndarray, band: int, sets: pa.ListArray,
                  first: int | None, similarity: float) -> list[tuple[str, str]]:
    """Links that join the classes (``labels``) of texts with a Jaccard similarity of at least ``similarity``.

    The ``first`` texts are compared with the others, or all with each other if
    it is None.  Left out are pairs within one class, also one joined here, and
    those that agree on an earlier band, where they meet as well.
    """
    bounds = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
    values, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    sizes, held, labels, links = np.diff(bounds), np.zeros(len(values), bool), labels.copy(), []
    for k in range(len(nodes) if first is None else first):
        start = k + 1 if first is None else first
        met = (bands[start:, :band] == bands[k, :band]).any(axis=1)
        others = start + np.flatnonzero((labels[start:] != labels[k]) & ~met)
        if not len(others):
            continue
        own = codes[bounds[k]:bounds[k + 1]]
        held[own] = True
        ends = np.cumsum(sizes[others])
        at = np.arange(ends[-1]) + np.repeat(bounds[others] - ends + sizes[others], sizes[others])
        sums = np.concatenate([[0], np.cumsum(held[codes[at]])])
        held[own] = False
        shared = sums[ends] - sums[ends - sizes[others]]
        union = sizes[k] + sizes[others] - shared
        alike = others[np.where(union > 0, shared / np.maximum(union, 1), 1.0) >= similarity]
        joined, one_each = np.unique(labels[alike], return_index=True)
        links += [(nodes[k], nodes[j]) for j in alike[one_each]]
        labels[np.isin(labels, joined)] = labels[k]
    return links


def _links_within_bands(texts: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between texts that share a band but are in different classes so far.

    The texts of a band are dealt into blocks, and every two blocks meet in a
    task of their own, so no task grows with the band.  Bands of up to three
    texts are complete once all are compared with both ends.
    """

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        band, _, low, high = (k.as_py() for k in key)
        table = table.combine_chunks().sort_by("block")
        column = lambda name: table[name].combine_chunks()
        bands = column("bands").flatten().to_numpy().reshape(len(table), -1)
        labels = np.unique(column("root").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)[1]
        first = None if low == high else int(pa.compute.sum(pa.compute.equal(table["block"], low)).as_py() or 0)
        links = links_between(column("node").to_pylist(), labels, bands, band, column("set"), first, similarity)
        return pa.table({"a": pa.array([a for a, _ in links], pa.string()), "b": pa.array([b for _, b in links], pa.string())})

    placed = (texts.join(sets.select("node", (F.size("set") + TEXT_COST).alias("cost")), "node").join(roots, "node", "left")
              .select("node", F.coalesce("root", "node").alias("root"), "cost", F.posexplode("bands").alias("band", "key")))
    mixed = (placed.groupBy("band", "key")
             .agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
                  F.ceil(F.sum("cost") / BLOCK_SHINGLES).cast("int").alias("blocks"))
             .where("n > 3 and low < high").select("band", "key", "blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (placed.join(mixed, ["band", "key"]).withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", "root", "band", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .join(texts, "node").join(sets, "node")
            .groupBy("band", "key", "low", "high").applyInArrow(compare, "a string, b string"))


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``similarity``: ``(doc_id, class_id)``.

    Equal texts are one text from the start.  Texts that share a band of their
    signatures are candidates, compared by their whole shingle sets: first each
    with the two texts of least and greatest digest in the band, which joins most
    copies, then all that are still in different classes with each other.  The
    second step takes time by the square of the classes only where many texts
    share much of their wording without being alike.

    ``class_id`` is the smallest ``doc_id`` of the class.  NULL counts as an empty
    text, and texts without words are alike.  Repeated rows stay repeated.
    """

    @F.arrow_udf("array<long>")
    def bands(column: pa.Array) -> pa.Array:
        return band_keys(column)

    @F.arrow_udf("array<long>")
    def shingles(column: pa.Array) -> pa.Array:
        return shingle_sets(column)

    def stored(name: str, table: DataFrame) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    text = F.coalesce("text", F.lit(""))
    marks = stored("signatures", docs.select("doc_id", F.md5(text).alias("node"), bands(text).alias("bands")))
    texts = marks.groupBy("node").agg(F.first("bands").alias("bands"))
    keyed = texts.select("node", F.posexplode("bands").alias("band", "key"))
    ends = keyed.groupBy("band", "key").agg(F.array(F.min("node"), F.max("node")).alias("ends")).where("ends[0] < ends[1]")
    pairs = stored("candidates", keyed.join(ends, ["band", "key"]).select("node", F.explode("ends").alias("other"))
                   .where("node != other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored("shingles", docs.select(F.md5(text).alias("node"), text.alias("text")).join(compared, "node", "left_semi")
                  .dropDuplicates(["node"]).select("node", shingles("text").alias("set")))
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    jaccard = F.coalesce(F.try_divide(shared, F.size("x") + F.size("y") - shared), F.lit(1.0))
    roots = connected_components(spark, both.where(jaccard >= similarity).select("a", "b"))
    links = _links_within_bands(texts, roots, sets, similarity)
    roots = connected_components(spark, roots.select("node", "root").union(links))
    rooted = marks.join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(classes, "root").select("doc_id", "class_id")
