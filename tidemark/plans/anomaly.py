"""Anomaly-detection jobs over service KPIs and labelled benchmark series.

KPI points arrive late and repeated; each KPI's train and ground-truth
releases become separate series.  The labelled benchmark comes as four file
families with different column names and time encodings, unified into one
long table.  Scores and alert rules follow the evaluation protocol of the
encoder-based detector: relative jump score, threshold from the train half,
suppression of repeated alerts and point adjustment of labelled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import anomaly as ops
from ..operators import stationarity, suppression
from ..operators.windows import difference, series_window
from ..session import written
from ..sources.tables import read_table

SCORE_WINDOW = 21
FIT_SKIP = 22
THRESHOLD_K = 4.0
BENCH_DELAY = 3   # alert delay of the benchmark families
KPI_DELAY = 7     # alert delay of the KPI dataset
F1_EPOCH = 1483225200   # epoch seconds of hour index 0 in family F1

# ---------------------------------------------------------------- KPI series


def kpi_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per (series_id, ts) with the training-scaled value."""
    raw = read_table(spark, root, "kpi_points")
    sid = F.concat(F.col("kpi_id"), F.when(F.col("release") == "train", F.lit("_t1"))
                   .when(F.col("release") == "ground_truth", F.lit("_t2")))
    latest = F.max_by(F.struct("value", "label"), F.struct("ingested_at", "value"))
    points = (raw.filter(F.col("release").isin("train", "ground_truth"))
              .groupBy("kpi_id", "release", sid.alias("series_id"), "ts")
              .agg(latest.alias("p"))
              .select("kpi_id", "release", "series_id", "ts", "p.value", "p.label"))
    stats = (points.filter(F.col("release") == "train").groupBy("kpi_id")
             .agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_s")))
    return (points.join(stats, "kpi_id", "left")
            .withColumn("scaled", F.try_divide(F.col("value") - F.col("_m"),
                                               F.when(F.col("_s") != 0, F.col("_s"))))
            .drop("_m", "_s"))


KPI_POINTS_SQL = """
WITH p AS (
  SELECT kpi_id, release, kpi_id || CASE release WHEN 'train' THEN '_t1' ELSE '_t2' END AS series_id,
         ts, value, label
  FROM kpi_points WHERE release IN ('train', 'ground_truth')
  QUALIFY row_number() OVER (PARTITION BY kpi_id, release, ts
                             ORDER BY ingested_at DESC, value DESC NULLS LAST) = 1
), s AS (
  SELECT kpi_id, avg(value) AS m, stddev_samp(value) AS sd FROM p WHERE release = 'train' GROUP BY kpi_id
)
SELECT p.series_id, p.ts, p.value, (p.value - s.m) / nullif(s.sd, 0) AS scaled, p.label
FROM p LEFT JOIN s USING (kpi_id)
"""

SCAN_KPI_SERIES_SQL = KPI_POINTS_SQL


def scan_kpi_series(spark: SparkSession, root: str) -> DataFrame:
    """KPI train and ground-truth releases as separate, de-duplicated, scaled series."""
    return kpi_series(spark, root).select("series_id", "ts", "value", "scaled", "label")


def kpi_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per KPI: training mean and sample deviation used by ``scan_kpi_series``."""
    s = kpi_series(spark, root)
    return (s.filter(F.col("release") == "train").groupBy("kpi_id")
            .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                 F.count("value").alias("n")))


DENSIFY_LABELS_SQL = f"""
WITH s AS ({KPI_POINTS_SQL}),
d AS (SELECT DISTINCT series_id, ts FROM s),
g AS (SELECT series_id, ts - lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS gap, ts FROM d),
st AS (SELECT series_id, min(ts) AS mn, max(ts) AS mx, coalesce(min(gap) FILTER (WHERE gap > 0), 1) AS step
       FROM g GROUP BY series_id),
sl AS (SELECT s.series_id, CAST(floor((s.ts - st.mn) / st.step) AS BIGINT) AS slot,
              max(CASE WHEN s.label = 1 THEN 1 ELSE 0 END) AS lab
       FROM s JOIN st USING (series_id) GROUP BY 1, 2),
grid AS (SELECT series_id, mn, step, unnest(range(0, CAST(floor((mx - mn) / step) AS BIGINT) + 1)) AS slot FROM st)
SELECT grid.series_id, grid.mn + grid.slot * grid.step AS ts, CAST(coalesce(sl.lab, 0) AS INT) AS label,
       sl.lab IS NOT NULL AS observed
FROM grid LEFT JOIN sl USING (series_id, slot)
"""


def densify_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each KPI series' labels on a regular grid of its smallest gap; holes are 0."""
    return ops.densify_labels(scan_kpi_series(spark, root), "series_id", "ts", "label")


DIFFERENCE_SERIES_SQL = f"""
WITH s AS ({KPI_POINTS_SQL}),
d AS (SELECT series_id, ts, scaled - lag(scaled) OVER w AS diff, label, row_number() OVER w AS rn
      FROM s WINDOW w AS (PARTITION BY series_id ORDER BY ts))
SELECT series_id, ts, diff, label FROM d WHERE rn > 1
"""


def difference_series(spark: SparkSession, root: str) -> DataFrame:
    """First differences of each scaled KPI series; the first point is dropped."""
    s = scan_kpi_series(spark, root)
    return difference(s, "series_id", "ts", "scaled", "diff").select("series_id", "ts", "diff", "label")


# ---------------------------------------------------------------- labelled benchmark families

FAMILY_SQL = f"""
SELECT family, file_name AS series_id,
       CASE family WHEN 'F1' THEN {F1_EPOCH} + 3600 * "timestamp" WHEN 'F2' THEN "timestamp"
                   ELSE timestamps END AS ts,
       value,
       CASE WHEN family IN ('F1', 'F2') THEN is_anomaly ELSE anomaly END AS label
FROM anomaly_files
WHERE family IN ('F1', 'F2', 'F3', 'F4')
  AND (CASE family WHEN 'F1' THEN {F1_EPOCH} + 3600 * "timestamp" WHEN 'F2' THEN "timestamp"
                   ELSE timestamps END) IS NOT NULL
"""

SCAN_ANOMALY_FAMILIES_SQL = FAMILY_SQL


def scan_anomaly_families(spark: SparkSession, root: str) -> DataFrame:
    """The four benchmark file families as one long table with epoch-second timestamps."""
    raw = read_table(spark, root, "anomaly_files")
    fam = F.col("family")
    ts = (F.when(fam == "F1", F.lit(F1_EPOCH) + F.lit(3600) * F.col("timestamp"))
          .when(fam == "F2", F.col("timestamp"))
          .when(fam.isin("F3", "F4"), F.col("timestamps")))
    label = F.when(fam.isin("F1", "F2"), F.col("is_anomaly")).otherwise(F.col("anomaly"))
    return (raw.filter(fam.isin("F1", "F2", "F3", "F4"))
            .select("family", F.col("file_name").alias("series_id"), ts.cast("long").alias("ts"),
                    "value", label.cast("int").alias("label"))
            .filter(F.col("ts").isNotNull()))


def family_series_counts(spark: SparkSession, root: str) -> DataFrame:
    """Series per family, the completeness check of the benchmark delivery."""
    return (scan_anomaly_families(spark, root).groupBy("family")
            .agg(F.count_distinct("series_id").alias("n_series"), F.count(F.lit(1)).alias("n_points")))


def scored_families(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark series split in halves and scored by relative jump."""
    s = ops.half_split(scan_anomaly_families(spark, root))
    return ops.relative_score(s, "series_id", "value", SCORE_WINDOW)


SCORED_SQL = f"""
WITH s AS ({FAMILY_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS pos,
             count(*) OVER (PARTITION BY series_id) AS n FROM s),
e AS (SELECT *, CASE WHEN pos < floor(n / 2) THEN 'train' ELSE 'test' END AS split,
             abs(value - lag(value) OVER (PARTITION BY series_id ORDER BY ts)) AS err FROM p),
m AS (SELECT *, CASE WHEN count(err) OVER w = 21 THEN avg(err) OVER w END AS ma
      FROM e WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING))
SELECT *, (err - ma) / nullif(ma, 0) AS score FROM m
"""

RELATIVE_ANOMALY_SCORE_SQL = f"SELECT series_id, ts, split, err, score FROM ({SCORED_SQL})"


def relative_anomaly_score(spark: SparkSession, root: str) -> DataFrame:
    """Each point's jump relative to the mean jump of the 21 previous points."""
    return scored_families(spark, root).select("series_id", "ts", "split", "err", "score")


FIXED_SQL = f"""
WITH s AS ({SCORED_SQL}),
t AS (SELECT series_id, avg(score) AS m, stddev_pop(score) AS sd FROM s
      WHERE split = 'train' AND pos >= 22 GROUP BY series_id)
SELECT s.series_id, s.ts, s.label, t.m + 4 * t.sd AS threshold,
       CASE WHEN s.score > t.m + 4 * t.sd THEN 1 ELSE 0 END AS alert
FROM s LEFT JOIN t USING (series_id) WHERE s.split = 'test'
"""

FIXED_THRESHOLD_ALERTS_SQL = f"SELECT series_id, ts, threshold, alert FROM ({FIXED_SQL})"


def fixed_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ops.fixed_threshold(scored_families(spark, root), "series_id", FIT_SKIP, THRESHOLD_K)


def fixed_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Test points scoring above the train mean plus four population deviations."""
    return fixed_alerts(spark, root).select("series_id", "ts", "threshold", "alert")


EXPANDING_THRESHOLD_ALERTS_SQL = f"""
WITH s AS ({SCORED_SQL}),
x AS (SELECT series_id, ts, score, n,
             count(score) OVER w AS seen, avg(score) OVER w + 4 * stddev_pop(score) OVER w AS thr
      FROM s WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT series_id, ts, CASE WHEN seen >= floor(n / 10) THEN thr END AS threshold,
       CASE WHEN score > (CASE WHEN seen >= floor(n / 10) THEN thr END) THEN 1 ELSE 0 END AS alert
FROM x
"""


def expanding_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Points above an expanding mean plus four deviations that includes the point."""
    s = scored_families(spark, root)
    return ops.expanding_threshold(s, "series_id", THRESHOLD_K).select(
        "series_id", "ts", "threshold", "alert")


def from_test_start(halves: DataFrame) -> DataFrame:
    """Number the rows of each test half from 0."""
    return halves.withColumn("pos", (F.col("pos") - F.floor(F.col("n") / 2)).cast("int"))


def suppressed_alerts(spark: SparkSession, root: str, delay: int = BENCH_DELAY) -> DataFrame:
    return suppression.suppress_repeats(from_test_start(fixed_alerts(spark, root)), delay)


def suppress_repeat_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-threshold alerts with repeats within the previous three points cleared."""
    return suppressed_alerts(spark, root).select("series_id", "ts", "alert")


def adjusted_alerts(spark: SparkSession, root: str, delay: int = BENCH_DELAY) -> DataFrame:
    s = suppressed_alerts(spark, root, delay)
    return ops.point_adjust(s, delay, "series_id", "ts", "label", "alert", "adjusted")


def point_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Labelled runs credited fully when flagged within their first delay + 1 points."""
    return adjusted_alerts(spark, root).select("series_id", "ts", "label", "adjusted")


def anomaly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Pooled precision, recall and F1 of adjusted alerts over all test points."""
    return ops.precision_recall_f1(adjusted_alerts(spark, root), "label", "adjusted")


SUPPRESSED_SQL = f"""
WITH RECURSIVE a AS (
  SELECT series_id, ts, label, alert, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS pos
  FROM ({FIXED_SQL})
), r AS (
  SELECT series_id, pos, alert AS o, 0 AS p1, 0 AS p2 FROM a WHERE pos = 0
  UNION ALL
  SELECT a.series_id, a.pos,
         CASE WHEN a.pos >= {BENCH_DELAY} AND r.o + r.p1 + r.p2 > 0 THEN 0 ELSE a.alert END, r.o, r.p1
  FROM r JOIN a ON a.series_id = r.series_id AND a.pos = r.pos + 1
)
SELECT a.series_id, a.ts, a.label, r.o AS alert FROM a JOIN r USING (series_id, pos)
"""

SUPPRESS_REPEAT_ALERTS_SQL = f"SELECT series_id, ts, alert FROM ({SUPPRESSED_SQL})"

ADJUSTED_SQL = f"""
WITH s AS ({SUPPRESSED_SQL}),
i AS (SELECT *, row_number() OVER w - 1 AS i,
             CASE WHEN label = 1 AND coalesce(lag(label) OVER w, 0) <> 1 THEN 1 ELSE 0 END AS st
      FROM s WINDOW w AS (PARTITION BY series_id ORDER BY ts)),
r AS (SELECT *, sum(st) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM i),
h AS (SELECT *, min(CASE WHEN label = 1 THEN i END) OVER (PARTITION BY series_id, run) AS r0 FROM r),
k AS (SELECT *, max(CASE WHEN label = 1 AND i - r0 <= {BENCH_DELAY} AND alert = 1 THEN 1 ELSE 0 END)
                OVER (PARTITION BY series_id, run) AS hit FROM h)
SELECT series_id, ts, label, CASE WHEN label = 1 THEN hit ELSE alert END AS adjusted FROM k
"""

POINT_ADJUST_SQL = ADJUSTED_SQL

ANOMALY_METRICS_SQL = f"""
WITH a AS ({ADJUSTED_SQL}),
c AS (SELECT count(*) FILTER (WHERE adjusted = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE adjusted = 1) AS pp, count(*) FILTER (WHERE label = 1) AS ap FROM a),
pr AS (SELECT CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
              CASE WHEN ap > 0 THEN tp / ap ELSE 0.0 END AS recall FROM c)
SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM pr
"""


# ---------------------------------------------------------------- stationarity and the prepared dataset

def stationarize_series(spark: SparkSession, root: str, max_order: int = stationarity.MAX_ORDER) -> DataFrame:
    """Differencing order per series: KPI series and benchmark series.

    A series is differenced until both unit-root tests on its first half
    reject at 5%; ``hit_max_order`` flags series that reached the bound.
    Missing values are left out of the test.
    """
    kpi = (scan_kpi_series(spark, root).filter(F.col("scaled").isNotNull())
           .select("series_id", "ts", F.col("scaled").alias("x")))
    bench = (scan_anomaly_families(spark, root).filter(F.col("value").isNotNull())
             .select("series_id", "ts", F.col("value").alias("x")))
    k = stationarity.unit_root_orders(kpi, "series_id", "ts", "x", max_order).withColumn("source", F.lit("kpi"))
    b = stationarity.unit_root_orders(bench, "series_id", "ts", "x", max_order).withColumn("source",
                                                                                           F.lit("benchmark"))
    return k.unionByName(b).select("source", "series_id", "n", "order", "hit_max_order", "adf_lag1", "adf_auto")


def prepare_anomaly_dataset(spark: SparkSession, root: str) -> DataFrame:
    """KPI series halved, differenced to stationarity, scaled from the train half.

    The first half of a series' points is the train split.  Missing values are
    left out, and each series is differenced as often as the unit-root tests on
    its train points ask for; its first points, as many, are dropped.  All values
    are scaled by the train mean and population deviation, so nothing here
    depends on test values but those values themselves.
    """
    s = (ops.half_split(scan_kpi_series(spark, root)).filter(F.col("scaled").isNotNull())
         .select("series_id", "ts", "scaled", "label", "split"))
    tested = stationarity.unit_root_orders(s.where("split = 'train'"), "series_id", "ts", "scaled", whole=True)
    orders = s.select("series_id").distinct().join(tested, "series_id", "left").fillna(0, subset=["order"])
    d = stationarity.apply_differencing(s, orders, "series_id", "ts", "scaled")
    stats = (d.filter(F.col("split") == "train").groupBy("series_id")
             .agg(F.avg("diffed").alias("_m"), F.stddev_pop("diffed").alias("_s")))
    out = d.join(stats, "series_id", "left").withColumn(
        "value", F.try_divide(F.col("diffed") - F.col("_m"), F.when(F.col("_s") != 0, F.col("_s"))))
    return out.select("series_id", "ts", "value", "label", "split", "order")


def write_anomaly_dataset(spark: SparkSession, root: str, out: str, delay: int = KPI_DELAY) -> None:
    """Store the prepared KPI dataset partitioned by split, with a manifest of its series' orders and its delay."""
    rows = written(prepare_anomaly_dataset(spark, root), "prepared-kpis")
    rows.write.mode("overwrite").partitionBy("split").parquet(f"{out}/series")
    manifest = (rows.groupBy("series_id").agg(F.first("order").alias("order"), F.count(F.lit(1)).alias("n"))
                .withColumn("delay", F.lit(delay)))
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")


def read_anomaly_dataset(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The stored points, ``(series_id, ts, value, label, split)``, and the delay that alerts are judged with."""
    schema = "series_id string, ts long, value double, label int, order int, split string"
    manifest = spark.read.parquet(f"{path}/manifest").select("delay").first()
    return spark.read.schema(schema).parquet(f"{path}/series").drop("order"), manifest.delay if manifest else KPI_DELAY


def write_kpi_series(spark: SparkSession, root: str, out: str) -> None:
    """Store the scaled KPI series (partitioned by release suffix) and their scaling statistics."""
    s = scan_kpi_series(spark, root).withColumn("release", F.substring_index("series_id", "_", -1))
    s.write.mode("overwrite").partitionBy("release").parquet(f"{out}/series")
    kpi_scaling_stats(spark, root).write.mode("overwrite").parquet(f"{out}/scaling")
