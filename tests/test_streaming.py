"""Streaming hourly KPI aggregate: equals the batch result, survives a restart."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import data_dir
from tidemark.sources.tables import read_table
from tidemark.streaming import kpi_hourly


def test_stream_matches_batch(spark):
    path = data_dir("sf0.01")
    n = assert_same(kpi_hourly.stream_kpi_hourly(spark, path), duck(path), kpi_hourly.STREAM_KPI_HOURLY_SQL)
    assert n > 0


def test_restart_neither_loses_nor_double_counts(spark):
    path = data_dir("odd")
    work = tempfile.mkdtemp(prefix="kpi-stream-")
    src = f"{work}/arrivals"
    points = read_table(spark, path, "kpi_points").withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))
    # Deliver the points as ten files in arrival order.
    ranked = points.withColumn("_part", F.ntile(10).over(Window.orderBy("ingested_at")))
    for k in range(1, 11):
        ranked.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{src}/part={k:02d}")
    flat = f"{work}/flat"
    os.makedirs(flat)
    for i, f in enumerate(sorted(glob.glob(f"{src}/part=*/*.parquet"))):
        dst = os.path.join(flat, os.path.basename(os.path.dirname(f)) + ".parquet")
        shutil.copy(f, dst)
        os.utime(dst, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))   # arrival order
    sink, ckpt = f"{work}/sink", f"{work}/ckpt"
    q = kpi_hourly.start_stream(spark, flat, sink, ckpt, available_now=True, max_files_per_trigger=3)
    q.awaitTermination()
    first = kpi_hourly.current_table(spark, sink).count()
    # A restart with nothing new leaves the table unchanged.
    q = kpi_hourly.start_stream(spark, flat, sink, ckpt, available_now=True, max_files_per_trigger=3)
    q.awaitTermination()
    got = kpi_hourly.current_table(spark, sink)
    assert got.count() == first
    # Means are summed across micro-batches in another order: compare to 7 digits.
    n = assert_same(got, duck(path), kpi_hourly.STREAM_KPI_HOURLY_SQL, digits=7)
    assert n > 0


def test_very_late_points_count(spark):
    work = tempfile.mkdtemp(prefix="kpi-late-")
    day = 86_400
    for k, ts in enumerate((100 * day, 100 * day + 60, 2 * day)):  # the last one is months late
        row = spark.sql(f"select 'a' kpi_id, {ts}L ts, 1.0D value, 0 label, 'train' release, timestamp_ntz '2025-01-01 00:00:00' ingested_at")
        row.coalesce(1).write.mode("append").parquet(f"{work}/in")
        kpi_hourly.start_stream(spark, f"{work}/in", f"{work}/sink", f"{work}/ckpt").awaitTermination()
    assert sorted(r["n"] for r in kpi_hourly.current_table(spark, f"{work}/sink").collect()) == [1, 2]
