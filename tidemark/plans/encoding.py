"""Encoder jobs: train the contrastive encoder, embed series, and evaluate the
embeddings on classification, forecasting and anomaly detection.

Model sizes: ``REFERENCE`` is the encoder's published default (320 output
channels, 64 hidden, depth 10).  The registered jobs use ``COMPACT`` (a
narrower, shallower network whose receptive field still spans the 201-step
causal windows) so that stride-1 sliding inference over every timestamp
stays affordable; pass another config to any job function to change it.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import anomaly as aops
from ..operators import chunks, contrastive
from ..operators import encoder as enc
from ..operators import models, probes, sequences, suppression, training, vectors
from ..session import scratch_path, written
from . import anomaly, labelled, loads

REFERENCE = dict(output_dims=320, hidden_dims=64, depth=10)
COMPACT = dict(output_dims=32, hidden_dims=16, depth=6)
SEED = 42
PADDING = 200

# ---------------------------------------------------------------- series builders


def labelled_series(spark: SparkSession, root: str) -> DataFrame:
    """One univariate series per labelled line: ``(key, dataset, split, line_no, label, x)``."""
    s = labelled.assemble_sequences(spark, root)
    key = F.concat_ws("|", "dataset", "split", F.col("line_no").cast("string"))
    return s.select(key.alias("key"), "dataset", "split", "line_no", "label",
                    F.transform("values", lambda v: F.array(v)).alias("x"))


def load_series(spark: SparkSession, root: str) -> DataFrame:
    """One multivariate series per station: scaled channels in time order, ``(station, x, n_train)``."""
    s = loads.scaled_readings(spark, root)
    rows = F.struct("pos", F.array(*[F.col(c) for c in loads.CHANNELS]).alias("v"))
    return (s.groupBy("station")
            .agg(F.array_sort(F.collect_list(rows)).alias("_r"),
                 F.count_if(F.col("split") == "train").alias("n_train"))
            .select("station", F.transform("_r", lambda r: r["v"]).alias("x"), "n_train"))


def benchmark_series(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark series as ``(series_id, x, ts, label, n_train)``, values in time order."""
    s = anomaly.scan_anomaly_families(spark, root)
    rows = F.struct("ts", "value", "label")
    g = s.groupBy("series_id").agg(F.array_sort(F.collect_list(rows)).alias("_r"))
    return g.select("series_id",
                    F.transform("_r", lambda r: F.array(r["value"])).alias("x"),
                    F.floor(F.size("_r") / 2).cast("int").alias("n_train"))


def kpi_release_series(spark: SparkSession, root: str) -> DataFrame:
    """Each KPI release as one series of scaled values, ``(series_id, release, x, times)``."""
    rows = F.array_sort(F.collect_list(F.struct("ts", "scaled")))
    return (anomaly.kpi_series(spark, root).groupBy("series_id", "release").agg(rows.alias("_r"))
            .select("series_id", "release", F.transform("_r", lambda r: F.array(r["scaled"])).alias("x"),
                    F.transform("_r", lambda r: r["ts"]).alias("times")))


def training_steps(series: DataFrame) -> DataFrame:
    """The first ``n_train`` steps of every series; those without any are left out."""
    return series.where("n_train > 0").withColumn("x", F.slice("x", 1, F.col("n_train").cast("int")))


def kpi_train_series(spark: SparkSession, root: str) -> DataFrame:
    """Training halves of the prepared KPI series, ``(series_id, x)``."""
    p = anomaly.prepare_anomaly_dataset(spark, root).filter(F.col("split") == "train")
    rows = F.struct("ts", "value")
    return (p.groupBy("series_id").agg(F.array_sort(F.collect_list(rows)).alias("_r"))
            .select("series_id", F.transform("_r", lambda r: F.array(r["value"])).alias("x")))


def _cfg(input_dims: int, size: dict) -> enc.EncoderConfig:
    return enc.EncoderConfig(input_dims=input_dims, **size)


# ---------------------------------------------------------------- training and encoding

def train_labelled(spark: SparkSession, root: str, size: dict = COMPACT, seed: int = SEED,
                   on_round=None) -> training.TrainedEncoder:
    train = labelled_series(spark, root).filter(F.col("split") == "TRAIN")
    return training.fit(train, "key", "x", _cfg(1, size), seed=seed, on_round=on_round)


def train_loads(spark: SparkSession, root: str, size: dict = COMPACT, seed: int = SEED) -> training.TrainedEncoder:
    return training.fit(training_steps(load_series(spark, root)), "station", "x", _cfg(len(loads.CHANNELS), size), seed=seed)


def train_kpis(spark: SparkSession, root: str, size: dict = COMPACT, seed: int = SEED) -> training.TrainedEncoder:
    released = kpi_release_series(spark, root).where("release = 'train'")
    return training.fit(released, "series_id", "x", _cfg(1, size), seed=seed)


def fit_encoder(spark: SparkSession, root: str, size: dict = COMPACT, seed: int = SEED) -> DataFrame:
    """Train one encoder per table of series; loss per round and averaged weights.

    ``source`` names the table: labelled lines, station loads or KPI points, each
    with its training series.  Rows of kind ``loss`` carry ``round``/``loss``;
    rows of kind ``weight`` carry a parameter's ``name``, ``shape`` and ``values``.
    A table without an observed training value has no rows.
    """
    schema = "source string, kind string, round int, loss double, name string, shape array<int>, values array<double>"
    rows = []
    for source, train in (("labelled_lines", train_labelled), ("transformer_loads", train_loads), ("kpi_points", train_kpis)):
        try:
            model = train(spark, root, size, seed)
        except training.NoTrainingData:
            continue
        rows += [(source, "loss", r, loss, None, None, None) for r, loss, _ in model.losses]
        rows += [(source, "weight", None, None, *weight) for weight in model.weights_rows()]
    return spark.createDataFrame(rows, schema)


MASKS = ("binomial", "continuous", "all_true", "all_false", "mask_last")


def masked_series(series: DataFrame, key: str, mask: str, seed: int = SEED) -> DataFrame:
    """``(key, x)`` with the steps that a mask mode hides set to NULL, which the encoder can't see."""
    if mask not in MASKS:
        raise ValueError(f"unknown mask {mask!r}; use one of {', '.join(MASKS)}")
    steps = series.select(key, F.size("x").alias("T"), F.posexplode("x").alias("pos", "v")).withColumn("here", F.lit(1))
    keep = sequences.keep_masks(steps, [key], "T", seed, "pos", "here").select(key, "pos", F.col(mask).alias("keep"))
    rows = F.array_sort(F.collect_list(F.struct("pos", F.when(F.col("keep"), F.col("v")).otherwise(F.transform("v", lambda _: F.lit(None))).alias("v"))))
    return steps.join(keep, [key, "pos"]).groupBy(key).agg(rows.alias("rows")).select(key, F.transform("rows", lambda r: r["v"]).alias("x"))


def pooled_embeddings(steps: DataFrame, key: str, pooling: str | int) -> DataFrame:
    """Moving maxima over a width of ``pooling`` steps (even widths lean backward), or over every scale (``multiscale``)."""
    if pooling == "multiscale":
        return vectors.multiscale_max(steps, key, "pos", "pos", "embedding", "embedding")
    if isinstance(pooling, bool) or not isinstance(pooling, int) or pooling < 1:
        raise ValueError(f"unknown pooling {pooling!r}; use full_series, multiscale or a width")
    pooled = vectors.moving_max(steps, key, "pos", "pos", "embedding", [(pooling // 2, (pooling - 1) // 2)])
    return pooled.select(key, "pos", F.col("pooled_0").alias("embedding"))


def encode_series(spark: SparkSession, root: str, size: dict = COMPACT, seed: int = SEED, pooling: str | int | None = None,
                  mask: str | None = None, out: str | None = None) -> DataFrame:
    """Embed every timestamp of every labelled line and station, and store the table.

    Each table has an encoder trained on its training series.  ``series`` is the
    station, or dataset, split and line number joined by ``|``.  ``mask`` hides
    steps from the encoder (see ``masked_series``).  ``pooling`` is None, a width,
    ``multiscale``, or ``full_series`` for one row per series.  The table is written
    to ``out`` (default: a new folder under the checkpoint directory), partitioned
    by source, and read back.
    """
    whole = pooling == "full_series"
    columns = ["source", "series", *([] if whole else ["pos"]), "embedding"]
    parts = []
    for source, series, key, train in (("labelled_lines", labelled_series, "key", train_labelled),
                                       ("transformer_loads", load_series, "station", train_loads)):
        rows = series(spark, root).select(F.col(key).alias("series"), "x")
        rows = masked_series(rows, "series", mask, seed) if mask is not None else rows
        table = training.encode_series(rows, "series", "x", train(spark, root, size, seed), full_series=whole)
        table = table if whole or pooling is None else pooled_embeddings(table, "series", pooling)
        parts.append(table.withColumn("source", F.lit(source)).select(*columns))
    out = out or scratch_path(spark, "series-embeddings")
    write_embeddings(parts[0].unionByName(parts[1]), out)
    return spark.read.parquet(out).select(*columns)


def write_embeddings(df: DataFrame, path: str) -> None:
    """Store an embedding table partitioned by the table that its series are from."""
    df.write.mode("overwrite").partitionBy("source").parquet(path)


def encode_loads(spark: SparkSession, root: str, size: dict = COMPACT, seed: int = SEED,
                 padding: int = PADDING) -> DataFrame:
    """Causal embedding of every station reading, with its time and split."""
    emb = training.encode_causal(load_series(spark, root), "station", "x", train_loads(spark, root, size, seed), padding)
    times = loads.split_readings(spark, root).select("station", "pos", "recorded_at", "split")
    return emb.join(times, ["station", "pos"]).select("station", "recorded_at", "split", "pos", "embedding")


def encode_sliding(spark: SparkSession, root: str, size: dict = COMPACT, seed: int = SEED,
                   padding: int = PADDING) -> DataFrame:
    """Causal sliding-window encoding of every station reading and KPI point.

    One embedding per timestamp, from an encoder trained on the training rows of
    the same table (``source``); ``series`` is the station or KPI series.
    """
    stations = encode_loads(spark, root, size, seed, padding).select(
        F.lit("transformer_loads").alias("source"), F.col("station").alias("series"), F.col("recorded_at").alias("at"), "pos", "embedding")
    released = kpi_release_series(spark, root)
    times = released.select("series_id", F.posexplode("times").alias("pos", "ts"))
    kpis = (training.encode_causal(released, "series_id", "x", train_kpis(spark, root, size, seed), padding)
            .join(times, ["series_id", "pos"])
            .select(F.lit("kpi_points").alias("source"), F.col("series_id").alias("series"),
                    F.timestamp_seconds("ts").alias("at"), "pos", "embedding"))
    return stations.unionByName(kpis)


# ---------------------------------------------------------------- runs on storage

def write_run_outputs(spark: SparkSession, root: str, size: dict = COMPACT, seed: int = SEED,
                      save_every: int = 2) -> DataFrame:
    """Train with periodic checkpoints, persist weights, losses, predictions and
    metrics under one run folder, then reload everything from storage.

    The run folder is a new folder under the session's checkpoint directory.
    Test lines are compared with the training lines of their own dataset.
    Returns the reloaded metrics and losses as rows ``(kind, dataset, name,
    value)``; only metrics have a dataset.
    """
    run = scratch_path(spark, "run")
    cfg = _cfg(1, size)

    def checkpoint(r, model):
        if (r + 1) % save_every == 0:
            training.weights_table(spark, model).write.mode("overwrite").parquet(f"{run}/checkpoints/round={r}")

    model = train_labelled(spark, root, size, seed, on_round=checkpoint)
    training.weights_table(spark, model).write.mode("overwrite").parquet(f"{run}/weights")
    training.loss_table(spark, model).write.mode("overwrite").parquet(f"{run}/losses")
    spark.createDataFrame([(json.dumps({"config": cfg.__dict__, "seed": seed}),)], "settings string") \
        .write.mode("overwrite").json(f"{run}/settings")
    reloaded = training.from_weights_table(spark.read.parquet(f"{run}/weights"), cfg)
    series = labelled_series(spark, root)
    pooled = training.encode_series(series, "key", "x", reloaded, full_series=True)
    feats = pooled.join(series.select("key", "dataset", "split", F.col("label").try_cast("double").alias("label")), "key")
    codes = labelled.label_codes(series.select("dataset", "split", "label")).select(
        "dataset", F.col("label_num").alias("label"), F.col("code").cast("int").alias("code"))
    feats = (feats.join(codes, ["dataset", "label"], "left")
             .select("key", "dataset", "split", "embedding", F.coalesce("code", F.lit(-1)).alias("label")))  # -1: not a training label
    known = feats.filter("split = 'TRAIN' AND label >= 0")
    pred = probes.nearest_neighbours(known, feats.filter("split = 'TEST'"),
                                     "key", "embedding", "label", within="dataset")
    pred = pred.join(feats.select("key", "dataset", "label"), "key")
    pred.write.mode("overwrite").parquet(f"{run}/predictions")
    classes = known.select("dataset", F.col("label").alias("cls")).distinct()
    probes.accuracy_and_macro_ap(spark.read.parquet(f"{run}/predictions"), classes, by=("dataset",)) \
        .write.mode("overwrite").parquet(f"{run}/metrics")
    metrics = spark.read.parquet(f"{run}/metrics")
    losses = spark.read.parquet(f"{run}/losses")
    n_ckpt = spark.read.parquet(f"{run}/checkpoints").select("round").distinct().count()
    m_rows = metrics.select("dataset", F.inline(F.array(
        F.struct(F.lit("metric").alias("kind"), F.lit("accuracy").alias("name"), F.col("accuracy").alias("value")),
        F.struct(F.lit("metric").alias("kind"), F.lit("macro_ap").alias("name"), F.col("macro_ap").alias("value"))))
                            ).select("kind", "dataset", "name", "value")
    l_rows = losses.select(F.lit("loss").alias("kind"), F.lit(None).cast("string").alias("dataset"), F.concat(F.lit("round_"), F.col("round").cast("string"))
                           .alias("name"), F.col("loss").alias("value"))
    c_rows = spark.createDataFrame([("checkpoints", None, "saved", float(n_ckpt))],
                                   "kind string, dataset string, name string, value double")
    return m_rows.unionByName(l_rows).unionByName(c_rows)


# ---------------------------------------------------------------- classification protocol

def evaluate_classification(spark: SparkSession, root: str, protocol: str = "svm", size: dict = COMPACT,
                            seed: int = SEED) -> DataFrame:
    """Encode each labelled line to one vector (max over time), fit a probe on
    the training lines, and report accuracy and macro average precision per dataset.

    ``protocol``: ``linear`` (logistic), ``svm`` (random-feature SVM) or ``knn``.
    """
    model = train_labelled(spark, root, size, seed)
    series = labelled_series(spark, root)
    pooled = training.encode_series(series, "key", "x", model, full_series=True)
    codes = labelled.label_codes(series.select("dataset", "split", "label"))
    feats = (pooled.join(series.select("key", "dataset", "split", F.col("label").try_cast("double").alias("label_num")),
                         "key")
             .join(codes.select("dataset", "label_num", "code"), ["dataset", "label_num"], "left")
             .select("key", "dataset", "split", F.col("code").alias("label"),
                     F.col("embedding").cast("array<double>").alias("z"))).persist()
    out = []
    for ds in [r.dataset for r in feats.select("dataset").distinct().collect()]:
        part = feats.filter(F.col("dataset") == ds)
        train = part.filter("split = 'TRAIN'")
        test = part.filter("split = 'TEST'").fillna(-1, subset=["label"])
        if protocol == "knn":
            pred = probes.nearest_neighbours(train, test, "key", "z", "label").join(test.select("key", "label"), "key")
            scores = pred.select("label", "predicted", F.lit(None).cast("array<double>").alias("scores"))
        elif protocol == "linear":
            pred = models.one_vs_rest_logistic(train, test, "key", "z", "label")
            scores = pred.select("label", "predicted", F.col("probability").alias("scores"))
        else:
            pred = models.rbf_svm_probe(train, test, "key", "z", "label", seed)
            scores = pred.select("label", "predicted", F.col("margins").alias("scores"))
        classes = train.select(F.col("label").alias("cls")).distinct()
        if protocol == "knn":
            m = probes.accuracy_and_macro_ap(scores, classes)
        else:
            m = macro_average_precision(scores, classes)
        out.append(m.withColumn("dataset", F.lit(ds)).withColumn("protocol", F.lit(protocol)))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    # The per-dataset results are small; materialise them before releasing the features.
    result = spark.createDataFrame(res.select("dataset", "protocol", "accuracy", "macro_ap").collect(),
                                   "dataset string, protocol string, accuracy double, macro_ap double")
    feats.unpersist()
    return result


def macro_average_precision(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Accuracy and macro average precision from per-class score arrays.

    ``scores[c]`` ranks the test rows for class ``c`` (codes 0..L-1).  For each
    class present in the test labels: sum over distinct scores, high to low,
    of the recall step times the precision at that score (ties together).
    """
    from pyspark.sql import Window
    n = scored.agg(F.count(F.lit(1)).alias("_n"),
                   F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))
    cells = scored.select("label", F.posexplode("scores").alias("cls", "s"))
    cells = cells.join(classes, "cls", "left_semi")
    per = cells.groupBy("cls", "s").agg(F.count(F.lit(1)).alias("_k"),
                                        F.count_if(F.col("label") == F.col("cls")).alias("_tp"))
    w = Window.partitionBy("cls").orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per = (per.withColumn("_ck", F.sum("_k").over(w)).withColumn("_ctp", F.sum("_tp").over(w))
           .withColumn("_pos", F.sum("_tp").over(Window.partitionBy("cls"))))
    ap = (per.filter(F.col("_pos") > 0)
          .groupBy("cls").agg(F.sum(F.col("_tp") / F.col("_pos") * (F.col("_ctp") / F.col("_ck"))).alias("ap")))
    return n.crossJoin(ap.agg(F.avg("ap").alias("macro_ap"))).select("accuracy", "macro_ap")


# ---------------------------------------------------------------- anomaly protocol

def _embedding_gap(series: DataFrame, key: str, model: training.TrainedEncoder, padding: int) -> DataFrame:
    """Gap of every point, written once: scoring and suppression read it several times."""
    spark = series.sparkSession
    path = scratch_path(spark, "embedding-gaps")
    training.causal_gap(series, key, "x", model, padding).write.parquet(path)
    return spark.read.parquet(path)


def _benchmark_points(spark: SparkSession, root: str) -> DataFrame:
    s = anomaly.scan_anomaly_families(spark, root)
    return aops.half_split(s, "series_id", "ts")


def on_grid(alerts: DataFrame) -> DataFrame:
    """Labels and alerts on each series' regular grid; holes have neither."""
    return aops.densify_labels(alerts, "series_id", "ts", "label", "alert").select("series_id", "ts", "label", "observed", "alert")


def grid_metrics(grid: DataFrame, delay: int) -> DataFrame:
    """Point-adjusted precision, recall and F1 over all slots."""
    adj = aops.point_adjust(grid, delay, "series_id", "ts", "label", "alert", "adjusted")
    return aops.precision_recall_f1(adj, "label", "adjusted")


def halves_alerts(series: DataFrame, points: DataFrame, size: dict, seed: int, delay: int, padding: int) -> DataFrame:
    """Train on the first halves, alert on the second: ``series`` as vectors, ``points`` with ``pos`` and ``split``."""
    model = training.fit(training_steps(series), "series_id", "x", _cfg(1, size), seed=seed)
    gap = _embedding_gap(series.select("series_id", "x"), "series_id", model, padding)
    scored = aops.relative_score_from_err(points.join(gap, ["series_id", "pos"]))
    alerts = aops.fixed_threshold(scored, "series_id", 22, 4.0)
    first = alerts.groupBy("series_id").agg(F.min("pos").alias("_first"))
    alerts = alerts.join(first, "series_id").withColumn("pos", F.col("pos") - F.col("_first")).drop("_first")
    return suppression.suppress_repeats(alerts, delay)


def stored_kpis(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, int]:
    """A stored anomaly dataset as vectors and as points, and its delay."""
    stored, delay = anomaly.read_anomaly_dataset(spark, path)
    points = chunks.number_rows(stored, "series_id", "ts")
    rows = F.array_sort(F.collect_list(F.struct("ts", "value")))
    series = (points.groupBy("series_id").agg(rows.alias("_r"), F.count_if(F.col("split") == "train").alias("n_train"))
              .select("series_id", F.transform("_r", lambda r: F.array(r["value"])).alias("x"), "n_train"))
    return series, points, delay


def detect_anomalies(spark: SparkSession, root: str, size: dict = COMPACT, seed: int = SEED,
                     delay: int = anomaly.BENCH_DELAY, kpi_delay: int = anomaly.KPI_DELAY,
                     padding: int = PADDING) -> DataFrame:
    """Embedding-gap anomaly detection on the benchmark series and the prepared KPI series.

    For each table (``source``) an encoder trains on the train halves; each point
    is scored by the L1 gap between its causal embedding with and without its own
    step, turned into a relative score against the mean of the 21 previous gaps;
    test points above the train mean plus four deviations alert, repeats within
    the table's delay are suppressed, and precision, recall and F1 are pooled
    after densifying and point adjustment.  A table without an observed training
    value has NULL metrics.
    """
    prepared = scratch_path(spark, "anomaly-dataset")
    anomaly.write_anomaly_dataset(spark, root, prepared, kpi_delay)
    tables = {"anomaly_files": (benchmark_series(spark, root), _benchmark_points(spark, root), delay),
              "kpi_points": stored_kpis(spark, prepared)}
    parts = []
    for source, (series, points, wait) in tables.items():
        try:
            metrics = grid_metrics(on_grid(written(halves_alerts(series, points, size, seed, wait, padding), "alerts")), wait)
        except training.NoTrainingData:
            metrics = spark.createDataFrame([(None, None, None)], "precision double, recall double, f1 double")
        parts.append(metrics.select(F.lit(source).alias("source"), "precision", "recall", "f1"))
    return parts[0].unionByName(parts[1])


def detect_anomalies_coldstart(spark: SparkSession, root: str, size: dict = COMPACT, seed: int = SEED,
                               delay: int = anomaly.BENCH_DELAY, padding: int = PADDING) -> DataFrame:
    """As ``detect_anomalies`` with an encoder trained on other series (the
    KPI training halves) and an expanding threshold over each whole series;
    the first tenth of each series is dropped after suppression."""
    model = training.fit(kpi_train_series(spark, root), "series_id", "x", _cfg(1, size), seed=seed)
    series = benchmark_series(spark, root)
    gap = _embedding_gap(series.select("series_id", "x"), "series_id", model, padding)
    pts = chunks.number_rows(anomaly.scan_anomaly_families(spark, root), "series_id", "ts").join(
        gap, ["series_id", "pos"])
    scored = aops.relative_score_from_err(pts)
    alerts = aops.expanding_threshold(scored, "series_id", 4.0)
    alerts = suppression.suppress_repeats(alerts, delay)
    kept = alerts.filter(F.col("pos") >= F.floor(F.col("n") / 10))
    return grid_metrics(on_grid(written(kept, "alerts")), delay)


# ---------------------------------------------------------------- contrastive loss of given views

def contrastive_loss(views: DataFrame, batch: str, series: str, t: str, z1: str, z2: str,
                     alpha: float = 0.5, temporal_unit: int = 0) -> DataFrame:
    """Hierarchical contrastive loss per batch of paired views.

    ``views`` holds one row per (batch, series, t) with the two views'
    vectors.  Each batch (bounded by the training batch size) is scored in
    one Arrow task.  A step that some series of the batch lack counts for the others.
    """
    import pandas as pd

    def per_batch(rows: pd.DataFrame) -> pd.DataFrame:
        names, who = np.unique(rows[series].to_numpy(), return_inverse=True)
        when = (rows[t] - rows[t].min()).to_numpy()
        both = np.stack([np.stack(rows[z].to_numpy()) for z in (z1, z2)]).astype(float)
        stacked = np.zeros((2, len(names), when.max() + 1, both.shape[2]))
        present = np.zeros(stacked.shape[1:3], bool)
        stacked[:, who, when], present[who, when] = both, True
        loss, _ = contrastive.view_loss(stacked, present, alpha, temporal_unit)
        return pd.DataFrame({batch: [rows[batch].iloc[0]], "n_series": [len(names)], "length": [stacked.shape[2]],
                             "n_steps": [len(rows)], "loss": [loss]})

    kind = dict(views.dtypes)[batch]
    return views.groupBy(batch).applyInPandas(per_batch, f"{batch} {kind}, n_series int, length int, n_steps int, loss double")
