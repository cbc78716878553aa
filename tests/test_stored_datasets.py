"""Datasets stored with their scaling statistics can be read and scaled back."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.plans import anomaly


def test_kpi_series(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path)
    anomaly.write_kpi_series(spark, root, out)
    rows, stats = spark.read.parquet(f"{out}/series"), spark.read.parquet(f"{out}/scaling")
    assert rows.count() == anomaly.scan_kpi_series(spark, root).count() > 0
    assert {r.release for r in rows.select("release").distinct().collect()} <= {"t1", "t2"}
    joined = rows.withColumn("kpi_id", F.regexp_replace("series_id", "_t[12]$", "")).join(stats, "kpi_id").where("scaled is not null")
    assert joined.count() > 0
    assert joined.agg(F.max(F.abs(F.col("scaled") * F.col("std") + F.col("mean") - F.col("value")))).first()[0] == pytest.approx(0, abs=1e-6)
