"""Hourly per-KPI counts and means maintained from a stream of points.

Every micro-batch stores the counts and sums of its own points by ``(kpi_id,
hour of ts)`` under its batch id, and reading the table adds them up.  No state
is kept between batches and no watermark is needed, so a point counts however
late it comes.  A replayed batch overwrites its own partition, so a restart
neither loses nor double-counts points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import pin_utc, scratch_path
from ..sources.tables import SCHEMAS, table_path


def hourly_parts(points: DataFrame) -> DataFrame:
    """Counts and value sums of the given points per (kpi_id, hour) bucket."""
    return (points.groupBy("kpi_id", F.date_trunc("hour", F.timestamp_seconds("ts")).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_label"),
                 F.count("value").alias("n_value"), F.sum("value").alias("sum_value")))


def start_stream(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 base_path: str | None = None):
    """Start the stream from Parquet files arriving under ``source_dir``.

    ``source_dir`` may also be a glob of files, with ``base_path`` naming the
    folder that holds them.

    Every micro-batch writes the parts of its own points under ``batch_id=N`` of the
    sink, overwriting that one partition if the batch is replayed.
    """
    pin_utc(spark)
    reader = spark.readStream.schema(SCHEMAS["kpi_points"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    points = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (hourly_parts(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(sink_path))

    writer = (points.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every bucket, summed over the batches that had points of it."""
    return (spark.read.parquet(sink_path).groupBy("kpi_id", "bucket_start")
            .agg(F.sum("n").alias("n"), F.sum("n_label").alias("n_label"),
                 F.try_divide(F.sum("sum_value"), F.sum("n_value")).alias("mean_value")))


def stream_kpi_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the KPI points under ``root`` to completion and return the table.

    The stream's sink and checkpoint live in a fresh folder under the
    session's checkpoint directory.
    """
    base = scratch_path(spark, "kpi-hourly")
    # The table is one file: stream it through a one-file glob under its folder.
    source = table_path(root, "kpi_points")[:-1] + "[t]"
    query = start_stream(spark, source, f"{base}/sink", f"{base}/checkpoint", base_path=root.rstrip("/"))
    query.awaitTermination()
    return current_table(spark, f"{base}/sink")


STREAM_KPI_HOURLY_SQL = """
SELECT kpi_id, date_trunc('hour', to_timestamp(ts)::TIMESTAMP) AS bucket_start, count(*) AS n,
       count(*) FILTER (WHERE label = 1) AS n_label, avg(value) AS mean_value
FROM kpi_points GROUP BY 1, 2
"""
