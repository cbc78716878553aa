"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path


def _stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    path = scratch_path(spark, "links")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns of node ids (in any direction; NULL and self
    links are ignored).  Returns ``(node, root)``, without the roots
    themselves.  Each turn first hangs larger neighbours, then smaller ones,
    under the smallest neighbour of a node; the number of turns grows with the
    logarithm of the component size, and every turn is written to the shared
    scratch folder, so a lost executor costs one turn at most.
    """
    x, y = (F.col(c) for c in links.columns[:2])
    edges = _stored(spark, links.where(x != y).select(
        F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        hung = (both.join(low, "a").where("b > a")
                .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = _stored(spark, hung.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .union(low).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
