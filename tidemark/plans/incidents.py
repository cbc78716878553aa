"""Incident reports on service KPIs: which labelled incidents an alert caught in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import anomaly as rules
from ..operators import chunks, training
from ..session import scratch_path, written
from . import anomaly, encoding


def incidents(grid: DataFrame, delay: int) -> DataFrame:
    """One row per run of slots with label 1, and its first slot with an alert.

    ``grid`` has ``series_id``, ``ts``, ``label`` and ``alert``, one row per slot.
    An incident is caught if that slot is among its first ``delay + 1``.
    """
    order = Window.partitionBy("series_id").orderBy("pos")
    slots = chunks.number_rows(grid, "series_id", "ts").where("label = 1")  # few slots belong to incidents
    runs = (slots.withColumn("run", F.col("pos") - F.row_number().over(order)).groupBy("series_id", "run")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).cast("int").alias("n_slots"),
                 (F.min(F.when(F.col("alert") == 1, F.col("pos"))) - F.min("pos")).cast("int").alias("first_alert")))
    return runs.drop("run").withColumn("caught", F.coalesce(F.col("first_alert") <= delay, F.lit(False)))


def report_kpi_incidents(spark: SparkSession, root: str, out: str | None = None, size: dict = encoding.COMPACT, seed: int = encoding.SEED,
                         padding: int = encoding.PADDING) -> DataFrame:
    """Labelled incidents in the later half of every KPI series, with their first alert.

    ``out`` (default: a new folder under the checkpoint directory) gets the
    prepared ``dataset`` with its delay, which the detector reads, the ``incidents``
    and the ``metrics``: precision, recall and F1 over all slots.  Without any
    training value no alert is raised.
    """
    out = out or scratch_path(spark, "kpi-incidents")
    anomaly.write_anomaly_dataset(spark, root, f"{out}/dataset")
    series, points, delay = encoding.stored_kpis(spark, f"{out}/dataset")
    try:
        alerts = encoding.halves_alerts(series, points, size, seed, delay, padding).select("series_id", "ts", "alert")
    except training.NoTrainingData:
        alerts = points.select("series_id", "ts", F.lit(0).alias("alert"))
    later = rules.half_split(anomaly.scan_kpi_series(spark, root)).where("split = 'test'").select("series_id", "ts", "label")
    judged = later.join(alerts, ["series_id", "ts"], "left").fillna(0, subset=["alert"])
    grid = written(encoding.on_grid(written(judged, "kpi-alerts")), "kpi-slots")
    encoding.grid_metrics(grid, delay).write.parquet(f"{out}/metrics")
    incidents(grid, delay).write.parquet(f"{out}/incidents")
    return spark.read.parquet(f"{out}/incidents").select("series_id", "start_ts", "end_ts", "n_slots", "first_alert", "caught")
