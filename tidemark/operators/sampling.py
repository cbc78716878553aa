"""Seeded, exact-size random selection without a global sort.

Every row gets a reproducible 63-bit hash of ``(seed, row key)``.  Choosing
exactly ``k`` rows per group means taking the ``k`` smallest hashes; instead
of sorting a whole group in one task, rows are first counted per group and
hash bucket (a small aggregate), the bucket holding the ``k``-th row is found
from cumulative counts, and only that one bucket is ranked.  Groups of any
size therefore spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_BUCKETS = 4096


def seeded_hash(seed: int, *cols) -> Column:
    """Non-negative 63-bit hash of the seed and the given columns."""
    return F.abs(F.xxhash64(F.lit(seed), *cols) % F.lit(2 ** 62))


def seeded_uniform(seed: int, *cols) -> Column:
    """Uniform [0, 1) draw reproducible from the seed and the row key."""
    return seeded_hash(seed, *cols) / F.lit(float(2 ** 62))


def flag_smallest(df: DataFrame, groups: Sequence[str], hash_col: str, k_col: str,
                  out: str = "chosen", n_buckets: int = N_BUCKETS) -> DataFrame:
    """Flag the ``k_col`` rows of smallest ``hash_col`` in each group.

    ``k_col`` is a per-row column holding the group's quota.  Exact: ties in
    the hash are broken by the hash order only, which is a total order when
    the hashed key is unique.
    """
    groups = list(groups)
    bucket = (F.col(hash_col).cast("double") / F.lit(float(2 ** 62)) * n_buckets).cast("int")
    staged = df.withColumn("_b", bucket)
    per_bucket = staged.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"),
                                                  F.first(k_col).alias("_k"))
    wb = Window.partitionBy(*groups).orderBy("_b")
    cum = (per_bucket.withColumn("_upto", F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_before", F.col("_upto") - F.col("_c")))
    # Buckets wholly inside the quota, the one bucket straddling it, the rest.
    plan = cum.select(*groups, "_b", "_before",
                      F.when(F.col("_upto") <= F.col("_k"), F.lit("all"))
                      .when(F.col("_before") < F.col("_k"), F.lit("part"))
                      .otherwise(F.lit("none")).alias("_take"))
    joined = staged.join(plan, [*groups, "_b"], "left")
    wr = Window.partitionBy(*groups, "_b").orderBy(hash_col)
    rank_in_bucket = F.row_number().over(wr)
    part = joined.filter(F.col("_take") == "part").withColumn(
        out, (F.col("_before") + rank_in_bucket) <= F.col(k_col))
    rest = joined.filter(F.col("_take") != "part").withColumn(out, F.col("_take") == "all")
    return part.unionByName(rest).drop("_b", "_before", "_take")
