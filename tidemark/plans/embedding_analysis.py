"""Analysis of learned embedding vectors: probes, correlation, projection,
pooling, clustering and sampling.

Vectors arrive as ``array<float>`` rows ``(vec_id, embedding, label)``.  The
probe split holds out every fifth id; pooling treats ids as series and
positions (``series = vec_id div 50``, ``pos = vec_id mod 50``).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import probes, vectors
from ..operators.sampling import flag_smallest, seeded_hash
from ..session import scratch_path
from ..sources.tables import read_table

HOLDOUT_EVERY = 5
SERIES_LEN = 50
POOL_WIDTH = 4
TOP_K = 30
SEED = 42

CLEAN_SQL = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v, label FROM embeddings
           WHERE embedding IS NOT NULL AND label IS NOT NULL),
d AS (SELECT len(v) AS D FROM e GROUP BY 1 ORDER BY count(*) DESC, D DESC LIMIT 1)
SELECT e.* FROM e, d WHERE len(v) = d.D AND list_count(v) = len(v)
"""

# ---------------------------------------------------------------- inputs


def clean_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a label and a complete vector of the most common length (as doubles)."""
    return vectors.clean_vectors(read_table(spark, root, "embeddings"), "embedding", ["label"])


def _is_test(col: str = "vec_id"):
    return F.pmod(F.col(col), F.lit(HOLDOUT_EVERY)) == 0


def standardised_split(spark: SparkSession, root: str) -> DataFrame:
    """Clean vectors standardised with train mean and population std; ``is_test`` flag."""
    e = clean_embeddings(spark, root).withColumn("is_test", _is_test())
    stats = vectors.vector_stats(e, "embedding", ~F.col("is_test"))
    return vectors.standardise(e, "embedding", stats, "z")


# ---------------------------------------------------------------- nearest-neighbour probe

NN_SQL = f"""
WITH c AS ({CLEAN_SQL}),
lg AS (SELECT vec_id, label, vec_id % {HOLDOUT_EVERY} = 0 AS is_test,
              unnest(range(len(v))) AS i, unnest(v) AS x FROM c),
st AS (SELECT i, avg(x) AS m, CASE WHEN stddev_pop(x) = 0 THEN 1 ELSE stddev_pop(x) END AS s
       FROM lg WHERE NOT is_test GROUP BY i),
z AS (SELECT lg.vec_id, lg.label, lg.is_test, lg.i, (lg.x - st.m) / st.s AS z FROM lg JOIN st USING (i)),
p AS (SELECT a.vec_id, a.label, b.vec_id AS bid, b.label AS blab, sum((a.z - b.z) * (a.z - b.z)) AS d
      FROM z a JOIN z b ON a.i = b.i AND a.is_test AND NOT b.is_test
      GROUP BY a.vec_id, a.label, b.vec_id, b.label)
SELECT vec_id, label, blab AS predicted FROM p
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY d, bid) = 1
"""

NEAREST_NEIGHBOR_PROBE_SQL = NN_SQL


def nearest_neighbor_probe(spark: SparkSession, root: str) -> DataFrame:
    """Each test vector's label predicted by its nearest standardised training vector."""
    z = standardised_split(spark, root)
    train = z.filter(~F.col("is_test"))
    test = z.filter(F.col("is_test"))
    nn = probes.nearest_neighbours(train, test, "vec_id", "z", "label")
    return test.select("vec_id", "label").join(nn.select("vec_id", "predicted"), "vec_id")


CLASSIFICATION_METRICS_SQL = f"""
WITH p AS ({NN_SQL}),
cls AS (SELECT DISTINCT label AS cls FROM ({CLEAN_SQL}) WHERE vec_id % {HOLDOUT_EVERY} <> 0),
n AS (SELECT count(*) AS n, avg(CASE WHEN label = predicted THEN 1.0 ELSE 0.0 END) AS accuracy FROM p),
pos AS (SELECT label AS cls, count(*) AS npos FROM p GROUP BY label),
hit AS (SELECT predicted AS cls, count(*) AS p1, count(*) FILTER (WHERE label = predicted) AS tp1
        FROM p GROUP BY predicted),
ap AS (SELECT CASE WHEN coalesce(hit.p1, 0) > 0
                   THEN (hit.tp1 / pos.npos) * (hit.tp1 / hit.p1) + (1 - hit.tp1 / pos.npos) * (pos.npos / n.n)
                   ELSE pos.npos / n.n END AS ap
       FROM cls JOIN pos USING (cls) LEFT JOIN hit USING (cls), n)
SELECT n.accuracy, (SELECT avg(ap) FROM ap) AS macro_ap FROM n
"""


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro average precision of the nearest-neighbour probe."""
    path = scratch_path(spark, "neighbour-predictions")
    nearest_neighbor_probe(spark, root).write.parquet(path)  # read several times
    pred = spark.read.parquet(path)
    classes = (clean_embeddings(spark, root).filter(~_is_test())
               .select(F.col("label").alias("cls")).distinct())
    return probes.accuracy_and_macro_ap(pred, classes, "label", "predicted")


# ---------------------------------------------------------------- correlation and projection

FEATURE_CORRELATION_SQL = f"""
WITH c AS ({CLEAN_SQL}),
lg AS (SELECT label, unnest(range(len(v))) AS i, unnest(v) AS x FROM c)
SELECT CAST(i AS INT) AS dim,
       covar_pop(x, label) / nullif(stddev_pop(x) * stddev_pop(label), 0) AS corr
FROM lg GROUP BY i
"""


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every dimension with the label; NULL on zero variance."""
    e = clean_embeddings(spark, root)
    flat = e.select(F.col("label").cast("double").alias("y"), F.posexplode("embedding").alias("dim", "x"))
    return flat.groupBy("dim").agg(
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("corr")) \
        .select(F.col("dim").cast("int"), "corr")


TOP_CORRELATED_FEATURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(corr) DESC, dim) AS INT) AS rank, dim, corr
FROM ({FEATURE_CORRELATION_SQL}) WHERE corr IS NOT NULL
ORDER BY abs(corr) DESC, dim LIMIT {TOP_K}
"""


def top_correlated_features(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The dimensions most correlated with the label in absolute value, ranked."""
    c = feature_correlation(spark, root).filter(F.col("corr").isNotNull())
    top = c.orderBy(F.abs("corr").desc(), F.col("dim")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.abs("corr").desc(), F.col("dim"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "dim", "corr")


def project_2d(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates on the first two principal axes of the centred vectors.

    MLlib fits the axes from a distributed covariance; the vectors are
    centred by their column means before projecting, and each axis is signed
    so its largest-magnitude loading is positive.
    """
    e = clean_embeddings(spark, root)
    stats = vectors.vector_stats(e, "embedding")
    centred = vectors.centre(e, "embedding", stats, "c").withColumn("features", array_to_vector("c"))
    model = PCA(k=2, inputCol="features", outputCol="pc").fit(centred)
    axes = np.array(model.pc.toArray(), copy=True)
    for j in range(axes.shape[1]):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] = -axes[:, j]
    a1 = F.array(*[F.lit(float(v)) for v in axes[:, 0]])
    a2 = F.array(*[F.lit(float(v)) for v in axes[:, 1]])
    return centred.select("vec_id", vectors.dot("c", a1).alias("pc1"), vectors.dot("c", a2).alias("pc2"))


# ---------------------------------------------------------------- pooling

def _series_rows(spark: SparkSession, root: str) -> DataFrame:
    e = read_table(spark, root, "embeddings").filter(F.col("embedding").isNotNull())
    return e.select("vec_id", F.floor(F.col("vec_id") / SERIES_LEN).cast("long").alias("series"),
                    F.pmod("vec_id", F.lit(SERIES_LEN)).cast("int").alias("pos"), "embedding")


POOL_FULL_SERIES_SQL = f"""
WITH e AS (SELECT vec_id // {SERIES_LEN} AS series, embedding FROM embeddings WHERE embedding IS NOT NULL),
lg AS (SELECT series, unnest(range(len(embedding))) AS i, unnest(embedding) AS x FROM e),
m AS (SELECT series, i, max(x) AS m FROM lg GROUP BY series, i)
SELECT series, list(m ORDER BY i) AS pooled FROM m GROUP BY series
"""


def pool_full_series(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise maximum of all vectors of each series."""
    rows = _series_rows(spark, root)
    out = vectors.elementwise_max_by_group(rows, ["series"], "embedding", "pooled")
    return out.select("series", F.col("pooled").cast("array<float>"))


def _window_pool_sql(radius_before: int, radius_after: int) -> str:
    return f"""
WITH e AS (SELECT vec_id, vec_id // {SERIES_LEN} AS series, CAST(vec_id % {SERIES_LEN} AS INT) AS pos, embedding
           FROM embeddings WHERE embedding IS NOT NULL),
L AS (SELECT series, max(len(embedding)) AS L FROM e GROUP BY series),
g AS (SELECT e.vec_id, e.series, e.pos, len(e.embedding) AS n, unnest(range(L.L)) AS i, e.embedding
      FROM e JOIN L USING (series)),
v AS (SELECT vec_id, series, pos, n, i, embedding[i + 1] AS x FROM g),
w AS (SELECT vec_id, series, pos, i,
             max(x) OVER (PARTITION BY series, i ORDER BY pos RANGE BETWEEN {radius_before} PRECEDING
                          AND {radius_after} FOLLOWING) AS m,
             max(n) OVER (PARTITION BY series, i ORDER BY pos RANGE BETWEEN {radius_before} PRECEDING
                          AND {radius_after} FOLLOWING) AS ln
      FROM v)
SELECT vec_id, series, pos, list(m ORDER BY i)[1:max(ln)] AS pooled FROM w GROUP BY vec_id, series, pos
"""


POOL_WINDOW_SQL = _window_pool_sql(POOL_WIDTH // 2, (POOL_WIDTH - 1) // 2)


def pool_window(spark: SparkSession, root: str, k: int = POOL_WIDTH) -> DataFrame:
    """Element-wise moving maximum of width ``k`` (even widths lean backward)."""
    rows = _series_rows(spark, root)
    out = vectors.moving_max(rows, "series", "pos", "vec_id", "embedding", [(k // 2, (k - 1) // 2)], "pooled")
    return out.select("vec_id", "series", "pos", F.col("pooled_0").cast("array<float>").alias("pooled"))


def pool_multiscale(spark: SparkSession, root: str) -> DataFrame:
    """Concatenated moving maxima over radii 1, 2, 4, ... shorter than the series."""
    return (vectors.multiscale_max(_series_rows(spark, root), "series", "pos", "vec_id", "embedding")
            .select("vec_id", "series", "pos", F.col("pooled").cast("array<float>").alias("pooled")))


# ---------------------------------------------------------------- clustering and sampling

def elbow_curve(spark: SparkSession, root: str, max_k: int = 16, seed: int = SEED) -> DataFrame:
    """K-means inertia (within-cluster sum of squares) for k = 1..max_k on raw vectors.

    k = 1 is the total sum of squares around the mean, computed directly.
    """
    e = clean_embeddings(spark, root).withColumn("features", array_to_vector("embedding")).persist()
    try:
        stats = vectors.vector_stats(e, "embedding")
        c = vectors.centre(e, "embedding", stats, "c")
        total = c.agg(F.sum(vectors.dot("c", "c"))).first()[0]
        out = [(1, float(total))]
        for k in range(2, max_k + 1):
            model = KMeans(k=k, seed=seed, featuresCol="features").fit(e)
            out.append((k, float(model.summary.trainingCost)))
    finally:
        e.unpersist()
    return spark.createDataFrame(out, "k int, inertia double")


def kmeans_assign(df: DataFrame, col: str, k: int, seed: int = SEED) -> DataFrame:
    """Standardise vectors and assign K-means clusters (``cluster`` column)."""
    stats = vectors.vector_stats(df, col)
    z = vectors.standardise(df, col, stats, "_z").withColumn("_f", array_to_vector("_z"))
    model = KMeans(k=k, seed=seed, featuresCol="_f", predictionCol="cluster").fit(z)
    return model.transform(z).drop("_z", "_f")


def cap_training_rows(spark: SparkSession, root: str, cap: int = 10000, seed: int = SEED) -> DataFrame:
    """Training vectors subsampled to exactly ``cap`` rows, stratified by label.

    Each class keeps ``floor(cap * n_c / n)`` rows plus one for the classes
    with the largest remainders until the total is ``cap``; rows are chosen by
    the smallest seeded hashes.  With ``n <= cap`` every row is kept.
    """
    e = clean_embeddings(spark, root).filter(~_is_test())
    counts = e.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    total = counts.agg(F.sum("_nc").alias("_n"))
    q = counts.crossJoin(F.broadcast(total))
    exact = F.lit(float(cap)) * F.col("_nc") / F.col("_n")
    q = q.withColumn("_base", F.floor(exact).cast("long")).withColumn("_frac", exact - F.floor(exact))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("_frac").desc(), F.col("label"))
    q = q.withColumn("_rk", F.row_number().over(w))
    short = F.lit(cap) - F.sum("_base").over(Window.partitionBy())
    q = q.withColumn("_quota", F.when(F.col("_n") <= cap, F.col("_nc"))
                     .otherwise(F.col("_base") + F.when(F.col("_rk") <= short, 1).otherwise(0)))
    staged = e.join(q.select("label", "_quota"), "label").withColumn("_h", seeded_hash(seed, "vec_id"))
    chosen = flag_smallest(staged, ["label"], "_h", "_quota", "kept")
    return chosen.filter("kept").select("vec_id", "label", F.col("embedding").cast("array<float>"))


def logistic_probe(spark: SparkSession, root: str) -> DataFrame:
    """Standardised vectors, one-vs-rest logistic regression, class probabilities per test row."""
    from ..operators.models import one_vs_rest_logistic
    z = standardised_split(spark, root)
    return one_vs_rest_logistic(z.filter(~F.col("is_test")), z.filter(F.col("is_test")), "vec_id", "z", "label")


def svm_probe(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """RBF-kernel SVM probe approximated by random Fourier features, C by 5-fold CV."""
    from ..operators.models import rbf_svm_probe
    z = standardised_split(spark, root)
    return rbf_svm_probe(z.filter(~F.col("is_test")), z.filter(F.col("is_test")), "vec_id", "z", "label", seed)


def to_array(col: str):
    return vector_to_array(F.col(col))


def cluster_report(df: DataFrame, vec_col: str, key_col: str, ts_col: str, k: int = 12,
                   seed: int = SEED, top_n: int | None = None) -> DataFrame:
    """K-means on standardised vectors and one profile row per cluster.

    ``df`` holds one vector per series key and timestamp (for example a
    ticker and an hour).  Per cluster: its size, its keys with their
    counts, most frequent first (only ``top_n`` of them if given), the share of each weekday (Monday first) and of each week of the
    month, and its even- and odd-day counts (even: Tuesday, Thursday,
    Saturday).
    """
    from ..functions import calendar as cal
    assigned = kmeans_assign(df, vec_col, k, seed)
    staged = assigned.select("cluster", key_col, cal.weekday_monday0(ts_col).alias("_wd"),
                             cal.week_of_month(ts_col).alias("_wm"), cal.even_day(ts_col).alias("_even"))
    sizes = staged.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg((F.col("_wd") == d).cast("double")).alias(f"_wd{d}") for d in range(7)],
        *[F.avg((F.col("_wm") == m).cast("double")).alias(f"_wm{m}") for m in range(1, 6)],
        F.sum("_even").alias("even_days"), F.sum(1 - F.col("_even")).alias("odd_days"))
    from pyspark.sql import Window
    per_key = staged.groupBy("cluster", key_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("cluster").orderBy(F.col("_n").desc(), F.col(key_col))
    top = (per_key.withColumn("_r", F.row_number().over(w)).filter(F.lit(True) if top_n is None else F.col("_r") <= top_n)
           .groupBy("cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("_r", key_col, "_n"))),
                                               lambda s: F.struct(s[key_col].alias("key"), s["_n"].alias("n")))
                                   .alias("top_keys")))
    return sizes.join(top, "cluster", "left").select(
        F.col("cluster").cast("int"), "size", "top_keys",
        F.array(*[F.col(f"_wd{d}") for d in range(7)]).alias("weekday_share"),
        F.array(*[F.col(f"_wm{m}") for m in range(1, 6)]).alias("week_of_month_share"),
        "even_days", "odd_days")


def full_clusters(df: DataFrame, col: str, k: int, seed: int = SEED) -> DataFrame:
    """K-means of standardised vectors with no empty cluster, if at least ``k`` vectors differ.

    K-means can leave clusters empty.  Each of them takes over the vector that
    lies farthest from its centre, among all but the nearest of every cluster.
    """
    assigned = kmeans_assign(df, col, k, seed).withColumn("cluster", F.col("cluster").cast("int")).checkpoint()
    used = {r.cluster for r in assigned.select("cluster").distinct().collect()}
    free = [c for c in range(k) if c not in used]
    if not free or not used:
        return assigned
    kinds = assigned.groupBy("cluster", col).count()
    centres = kinds.groupBy("cluster").agg(F.array(*[F.avg(F.col(col)[i]) for i in range(len(assigned.first()[col]))]).alias("centre"))
    gap = F.zip_with(F.col(col).cast("array<double>"), "centre", lambda a, b: (a - b) * (a - b))
    far = kinds.join(centres, "cluster").withColumn("far", F.aggregate(gap, F.lit(0.0), lambda a, b: a + b))
    nearest = far.groupBy("cluster").agg(F.min_by(col, F.struct("far", col)).alias("stays"))
    moved = (far.join(nearest, "cluster").where(F.col(col) != F.col("stays")).orderBy(F.desc("far"), col).limit(len(free)).collect())
    if not moved:
        return assigned
    rows = [(r[col], c) for r, c in zip(moved, free)]
    return (assigned.join(F.broadcast(assigned.sparkSession.createDataFrame(rows, f"{col} {dict(df.dtypes)[col]}, _new int")), col, "left")
            .withColumn("cluster", F.coalesce("_new", "cluster")).drop("_new"))


def cluster_profile(df: DataFrame, vec_col: str, key_col: str, ts_col: str, k: int = 12, seed: int = SEED) -> DataFrame:
    """Rows per cluster and value of four dimensions: key, weekday, week of month and even day.

    Every value that occurs has one row per cluster, with 0 where the cluster lacks it.
    """
    from ..functions import calendar as cal
    facts = {key_col: F.col(key_col), "weekday": F.date_format(ts_col, "EEEE"),
             "week_of_month": cal.week_of_month(ts_col).cast("string"), "even_day": cal.even_day(ts_col).cast("string")}
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in facts.items()])
    counts = (full_clusters(df, vec_col, k, seed).select("cluster", F.inline(pairs))
              .groupBy("cluster", "dimension", "value").agg(F.count(F.lit(1)).alias("n")))
    cells = counts.select("dimension", "value").distinct().withColumn("cluster", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    return cells.join(counts, ["cluster", "dimension", "value"], "left").select(
        "cluster", "dimension", "value", F.coalesce("n", F.lit(0)).alias("n"))


def top_modes(profile: DataFrame, most: dict[str, int]) -> DataFrame:
    """The most frequent values of each dimension of a cluster profile, ``rank`` 1 first; ties by value.

    ``most`` names the dimensions and how many values to report of each.
    """
    from pyspark.sql import Window
    order = Window.partitionBy("cluster", "dimension").orderBy(F.desc("n"), "value")
    limit = F.create_map(*[F.lit(x) for pair in most.items() for x in pair])[F.col("dimension")]
    return (profile.where(F.col("dimension").isin(*most) & (F.col("n") > 0)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= limit).select("cluster", "dimension", "rank", "value", "n"))
