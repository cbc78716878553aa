"""Merkle manifests of datasets: one root digest, and a proof for every row.

Rows are the leaves of a tree per group, and the groups' roots are the leaves of
one more tree.  Every node carries the interval of leaf ranks that it covers, so
the table says by itself who belongs to whom: a node's parent is the node of the
next level whose interval contains its own, found by a join on the bucket of the
first rank, and its siblings are the parent's children outside its own interval.
Ancestors are attached from the top down, so a run of siblings is worked out
once for all leaves below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path

FANOUT = 8
SIBLINGS = "array<struct<left string, right string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hexadecimal) of a row: ``-`` for NULL, else the value's UTF-8 length, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all sibling digests, level by level from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings; it differs if the row was changed."""
    return F.aggregate(siblings, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def _ranked(spark: SparkSession, leaves: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Leaves with their interval ``lo``-``hi`` in their tree and its ``size``; and the largest size.

    The leaves are written before they are sorted, as finding the bounds of the
    sorted parts takes a pass of its own.  A leaf's rank is its place in its part of
    the table plus the leaves of its tree in earlier parts, so no task holds a
    whole tree.
    """
    given, path, sums = (scratch_path(spark, name) for name in ("leaves", "sorted-leaves", "leaf-counts"))
    leaves.write.parquet(given)
    (spark.read.parquet(given).repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
     .write.parquet(path))
    placed = spark.read.parquet(path)
    parts = Window.partitionBy("tree")
    (placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
     .withColumns({"before": F.sum("n").over(parts.orderBy("part")) - F.col("n"), "size": F.sum("n").over(parts)})
     .select("tree", "part", "size", (F.col("before") - F.col("first")).alias("shift")).write.parquet(sums))
    counts = spark.read.parquet(sums)
    ranked = (placed.join(counts, ["tree", "part"]).withColumn("lo", F.col("place") + F.col("shift"))
              .withColumn("hi", F.col("lo") + 1).drop("part", "place", "shift"))
    return ranked, counts.agg(F.max("size")).first()[0] or 0


def _bucket(width: int) -> Column:
    return F.floor(F.col("lo") / width)


def _levels(spark: SparkSession, leaves: DataFrame, largest: int, fanout: int) -> list[DataFrame]:
    """The nodes of every level above the leaves, each with its children in order."""
    levels, nodes, width = [], leaves, 1
    while width < largest:
        path = scratch_path(spark, "nodes")
        (nodes.where(F.col("size") > width).groupBy("tree", "size", _bucket(width * fanout).alias("bucket"))
         .agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "leaf"))).alias("children"))
         .select("tree", "size", "bucket", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
                 F.sha2(F.array_join("children.leaf", ""), 256).alias("leaf"), "children").write.parquet(path))
        nodes = spark.read.parquet(path)
        levels.append(nodes)
        width *= fanout
    return levels


def _attach(nodes: DataFrame, parents: DataFrame | None, tops: DataFrame, width: int, fanout: int) -> DataFrame:
    """Nodes of one level with the siblings of themselves and of all their ancestors."""
    whole = nodes.where((F.col("lo") == 0) & (F.col("hi") == F.col("size"))).join(tops, "tree")
    if parents is None:
        return whole
    above = parents.select(F.col("tree").alias("in_tree"), F.col("bucket").alias("in_bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                           F.col("children").alias("run"), "siblings", "subroot", "root")
    inside = (F.col("tree") == F.col("in_tree")) & (_bucket(width * fanout) == F.col("in_bucket")) & (F.col("lo") >= F.col("from")) & (F.col("hi") <= F.col("to"))
    run = lambda test: F.array_join(F.transform(F.filter("run", test), lambda c: c["leaf"]), "")
    own = F.struct(run(lambda c: c["hi"] <= F.col("lo")).alias("left"), run(lambda c: c["lo"] >= F.col("hi")).alias("right"))
    below = (nodes.where(F.col("hi") - F.col("lo") < F.col("size")).join(above, inside)
             .withColumn("siblings", F.concat(F.array(own), "siblings")))
    return whole.unionByName(below.select(whole.columns))


def _proved(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    parents = None
    for level in range(len(levels), -1, -1):
        parents = _attach(levels[level - 1] if level else leaves, parents, tops, fanout ** level, fanout)
    return parents


def prove_rows(spark: SparkSession, rows: DataFrame, group: str, order: list[str], fanout: int = FANOUT) -> DataFrame:
    """All rows with ``siblings`` (their proof), ``subroot`` (their group's root) and ``root``.

    ``rows`` has the digest of each row in ``leaf``; its other columns are kept,
    so select only what is needed.  In a group, leaves follow each other by
    ``order`` (NULL first) and, on ties, by digest: repeated rows are leaves of
    their own with equal digests.  Every ``fanout`` neighbours get a parent, whose
    digest is that of their digests in a row, until one node is left.  The
    groups' roots, ordered by the group's text in UTF-8 with NULL first, are
    joined in the same way.  An empty table gives an empty result.
    """
    kept = {f"kept{k}": c for k, c in enumerate(rows.columns) if c != "leaf"}
    names = {c: new for new, c in kept.items()}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    leaves = rows.select(tree.alias("tree"), "leaf", *(F.col(f"`{c}`").alias(new) for new, c in kept.items()))
    leaves, largest = _ranked(spark, leaves, [*(names[c] for c in order), "leaf"])
    levels = _levels(spark, leaves, largest, fanout)
    no_siblings = F.array().cast(SIBLINGS)
    single = [n.where((F.col("lo") == 0) & (F.col("hi") == F.col("size"))).select("tree", "leaf") for n in (leaves, *levels)]
    roots = single[0]
    for more in single[1:]:
        roots = roots.union(more)
    groups, count = _ranked(spark, roots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "leaf"), ["member"])
    upper = _levels(spark, groups, count, fanout)
    root = (upper[-1] if upper else groups).select("tree", F.col("leaf").alias("root"))
    tops = root.select("tree", no_siblings.alias("siblings"), F.lit("").alias("subroot"), "root")
    path = scratch_path(spark, "groups")
    _proved(groups, upper, tops, fanout).select(F.col("member").alias("tree"), "siblings", F.col("leaf").alias("subroot"), "root").write.parquet(path)
    proved = _proved(leaves, levels, spark.read.parquet(path), fanout)
    return proved.select(*(F.col(new).alias(c) for new, c in kept.items()), "leaf", "siblings", "subroot", "root")
