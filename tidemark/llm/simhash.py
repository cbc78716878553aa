"""Near-duplicate groups of documents by SimHash and Hamming distance.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it.  Fingerprints within the radius are found with BK-trees: the
children of a node are keyed by their Hamming distance to it, and a search
follows only the edges within the radius of its own distance.

The trees are sharded by pigeonhole.  The 64 bits are cut into more blocks than
may differ, so two fingerprints within the radius agree on some set of whole
blocks; there is one tree for every value of every such set.  A tree is built
and searched in the task that its shard is shuffled to: the trees together grow
with the corpus, so none is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import scratch_path

SEED = 42
FRONTIER = 1 << 21  # comparisons held in memory at once


def fingerprint(text: str | None, width: int = 4) -> int:
    """The fingerprint of one text as a signed 64-bit integer (no words: 0)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(width, len(words))
    starts = (ends - lengths)[:len(words) - span + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[span - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    bits = np.packbits(ones * 2 > len(hashes))
    return int(bits.view(">i8")[0])


def fingerprint_column(text, width: int = 4):
    """Column expression for the fingerprint of a text column."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, width) for t in column.to_pylist()], pa.int64())

    return simhash(text)


def block_masks(blocks: int, radius: int) -> list[int]:
    """Masks of all sets of ``blocks - radius`` blocks of the 64 bits, as signed integers."""
    cuts = np.linspace(0, 64, blocks + 1).round().astype(int).tolist()
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def choose_blocks(n: int, radius: int, shard_rows: int = 2048) -> int:
    """The fewest blocks whose shards hold about ``shard_rows`` fingerprints at most.

    Any number of blocks gives the same links; more blocks mean smaller trees
    and more copies of each fingerprint.
    """
    blocks = radius + 1
    while blocks < radius + 4 and n / 2 ** (64 * (blocks - radius) / blocks) > shard_rows:
        blocks += 1
    return blocks


def _expand(lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges [low, high) and the range that each is from."""
    sizes = highs - lows
    owner = np.repeat(np.arange(len(lows)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + lows[owner], owner


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lower the labels until linked items share the smallest."""
    while True:
        la, lb = labels[a], labels[b]
        open_ = la != lb
        if not open_.any():
            return labels
        a, b, la, lb = a[open_], b[open_], la[open_], lb[open_]
        low = np.minimum(la, lb)
        np.minimum.at(labels, la, low)
        np.minimum.at(labels, lb, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def tree_groups(shards: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first position of those it is linked to within its shard.

    ``shards`` is sorted; ``values`` are distinct within a shard.  One BK-tree
    is built per shard, all of them level by level, then every fingerprint
    searches the tree of its shard.
    """
    n = len(values)
    starts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))
    sizes = np.diff(np.append(starts, n))
    root_of = np.repeat(starts, sizes)
    parent, edge = np.full(n, -1), np.zeros(n, np.int64)
    rest, above = np.delete(np.arange(n), starts), np.delete(root_of, starts)
    while len(rest):
        distance = np.bitwise_count(values[rest] ^ values[above]).astype(np.int64)
        key = above * 65 + distance
        order = np.argsort(key, kind="stable")
        rest, key = rest[order], key[order]
        new = np.append(True, key[1:] != key[:-1])
        child = rest[new]
        parent[child], edge[child] = key[new] // 65, key[new] % 65
        above = np.repeat(child, np.diff(np.append(np.flatnonzero(new), len(rest))))
        rest, above = rest[~new], above[~new]

    keys = np.where(parent >= 0, parent * 65 + edge, -1)
    children = np.argsort(keys, kind="stable")
    keys = keys[children]
    labels = np.arange(n)
    blocks = np.cumsum(np.repeat(sizes, sizes)) // FRONTIER
    for begin, end in zip(*(lambda c: (c, np.append(c[1:], n)))(np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])))):
        query = np.arange(begin, end)
        node = root_of[query]
        while len(query):
            distance = np.bitwise_count(values[query] ^ values[node]).astype(np.int64)
            hit = (distance <= radius) & (query != node)
            labels = _merge(labels, query[hit], node[hit])
            low = np.searchsorted(keys, node * 65 + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(keys, node * 65 + np.minimum(distance + radius, 64), "right")
            at, owner = _expand(low, high)
            query, node = query[owner], children[at]
    return labels


def _linked(radius: int):
    """Arrow task: rows sorted by shard in, links (fingerprint, first linked one) out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        rows = 0

        def links(which, shard, value):
            key = np.append(True, (shard[1:] != shard[:-1]) | (which[1:] != which[:-1])).cumsum()
            root = tree_groups(key, value.view(np.uint64), radius)
            linked = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], ["a", "b"])

        for batch in batches:
            held.append(tuple(batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)))
            rows += batch.num_rows
            if rows < 200_000:
                continue
            which, shard, value = map(np.concatenate, zip(*held))
            last = np.flatnonzero((shard != shard[-1]) | (which != which[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0  # the last shard may go on
            if cut:
                yield links(which[:cut], shard[:cut], value[:cut])
            held, rows = [(which[cut:], shard[cut:], value[cut:])], 0
        if held and sum(len(h[0]) for h in held):
            yield links(*map(np.concatenate, zip(*held)))

    return run


def fingerprint_groups(spark: SparkSession, prints: DataFrame, radius: int = 4) -> DataFrame:
    """Groups of distinct fingerprints linked by chains of steps within ``radius`` bits.

    ``prints`` has one distinct column ``fingerprint`` (long).  Returns
    ``(node, root)`` for the fingerprints that are not the root of their group.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(choose_blocks(prints.count(), radius), radius)])
    shards = (prints.select("fingerprint", F.posexplode(masks).alias("which", "mask"))
              .select("which", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shard"), "fingerprint"))
    links = (shards.repartition("which", "shard").sortWithinPartitions("which", "shard")
             .mapInArrow(_linked(radius), "a long, b long"))
    return connected_components(spark, links)


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """One row per document with its fingerprint and near-duplicate group.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``fingerprint`` (long),
    ``text_hash``, ``component_id`` (the smallest ``doc_id`` of the group) and
    ``keeper`` (the ``text_hash`` of that document).  A NULL text counts as
    empty; texts without words share the fingerprint 0 and so one group.
    Repeated rows stay repeated.  A NULL ``doc_id`` takes part and is never
    chosen as ``component_id`` unless its whole group has none.
    """
    path = scratch_path(spark, "fingerprints")
    (docs.select("doc_id", "text")
     .select("doc_id", fingerprint_column(F.col("text"), width).alias("fingerprint"),
             F.xxhash64("text").alias("text_hash"))
     .write.parquet(path))
    prints = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    distinct_path = scratch_path(spark, "distinct-fingerprints")
    prints.groupBy("fingerprint").agg(first).write.parquet(distinct_path)
    distinct = spark.read.parquet(distinct_path)
    roots = fingerprint_groups(spark, distinct.select("fingerprint"), radius)
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("least"))
    groups = (rooted.join(firsts, "root")
              .select("fingerprint", F.col("least.doc_id").alias("component_id"),
                      F.col("least.text_hash").alias("keeper")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "text_hash", "component_id", "keeper")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest ``doc_id``.

    All columns are kept as they are.  Of repeated rows of that document, one stays.
    """
    no_id = F.lit(-(1 << 63))
    keep = (near_duplicates(spark, docs, width, radius)
            .select(F.coalesce("component_id", no_id).alias("__id"), F.col("keeper").alias("__hash")).distinct())
    keyed = docs.withColumns({"__id": F.coalesce("doc_id", no_id), "__hash": F.xxhash64("text")})
    return keyed.join(keep, ["__id", "__hash"], "left_semi").dropDuplicates(["__id", "__hash"]).drop("__id", "__hash")
