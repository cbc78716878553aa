"""Electricity meter jobs: raw 15-minute text readings to a scaled hourly
forecasting set.

Readings carry a decimal comma and mark the end of their interval, so hours
are right-closed: hour ``h`` sums readings with ``h < reading_at <= h + 1``.
Every meter is placed on the shared hour axis (zero where it has no reading);
meters that are still idle at an early axis row are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decimal_comma_number
from ..operators import scaling
from ..operators.panel import with_scalars
from ..operators.resample import right_closed_hour
from ..sources.tables import read_table

ACTIVE_ROW = 8920   # axis row at which a meter must have consumed something
READING_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_readings(raw: DataFrame) -> DataFrame:
    return raw.select("meter", F.try_to_timestamp("reading_at", F.lit(READING_FORMAT)).alias("reading_at"),
                      decimal_comma_number("kw").alias("kw"))


SCAN_METER_READINGS_SQL = """
SELECT meter, try_strptime(reading_at, '%Y-%m-%d %H:%M:%S') AS reading_at,
       CASE WHEN isnan(try_cast(trim(replace(kw, ',', '.')) AS DOUBLE)) THEN NULL
            ELSE try_cast(trim(replace(kw, ',', '.')) AS DOUBLE) END AS kw
FROM meter_readings
"""


def scan_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw meter text parsed: timestamps and decimal-comma readings."""
    return parse_readings(read_table(spark, root, "meter_readings"))


def hourly_axis_sums(readings: DataFrame) -> DataFrame:
    """Right-closed hourly sums on the shared hour axis; every meter gets every hour.

    Adds ``pos`` (axis row) and ``n`` (axis length).  The axis bounds are a
    one-row aggregate; each meter's hours are generated from them and the
    sums attached with an equi-join on ``(meter, bucket_start)``.
    """
    sums = (readings.filter(F.col("reading_at").isNotNull())
            .groupBy("meter", right_closed_hour("reading_at").alias("bucket_start"))
            .agg(F.sum("kw").alias("kw_sum")))
    bounds = sums.agg(F.min("bucket_start").alias("_a"), F.max("bucket_start").alias("_b"))
    meters = readings.select("meter").distinct()
    grid = with_scalars(meters, bounds).select(
        "meter", "_a", "_b",
        F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("bucket_start"))
    hours = lambda c: F.col(c).cast("long")
    grid = grid.withColumn("pos", ((hours("bucket_start") - hours("_a")) / 3600).cast("int")) \
        .withColumn("n", ((hours("_b") - hours("_a")) / 3600 + 1).cast("int")).drop("_a", "_b")
    return (grid.join(sums, ["meter", "bucket_start"], "left")
            .withColumn("kw_sum", F.coalesce("kw_sum", F.lit(0.0))))


RIGHT_CLOSED_SQL = f"""
WITH r AS ({SCAN_METER_READINGS_SQL}),
s AS (SELECT meter, date_trunc('hour', reading_at - INTERVAL 1 MICROSECOND) AS bucket_start, sum(kw) AS kw_sum
      FROM r WHERE reading_at IS NOT NULL GROUP BY 1, 2),
b AS (SELECT min(bucket_start) AS a, max(bucket_start) AS z FROM s),
g AS (SELECT m.meter, unnest(generate_series(b.a, b.z, INTERVAL 1 HOUR)) AS bucket_start, b.a, b.z
      FROM (SELECT DISTINCT meter FROM r) m, b)
SELECT g.meter, g.bucket_start, coalesce(s.kw_sum, 0.0) AS kw_sum,
       CAST(epoch(g.bucket_start - g.a) / 3600 AS INT) AS pos, CAST(epoch(g.z - g.a) / 3600 + 1 AS INT) AS n
FROM g LEFT JOIN s USING (meter, bucket_start)
"""

RESAMPLE_RIGHT_CLOSED_SQL = f"SELECT meter, bucket_start, kw_sum FROM ({RIGHT_CLOSED_SQL})"


def resample_right_closed(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sums over right-closed hours labelled by hour start; empty hours 0."""
    return hourly_axis_sums(scan_meter_readings(spark, root)).select("meter", "bucket_start", "kw_sum")


def running_sum_at(hourly: DataFrame, row: int = ACTIVE_ROW) -> DataFrame:
    """Per meter, the running sum of ``kw_sum`` up to axis row ``min(row, n - 1)``.

    A prefix sum at one row is a filtered aggregate; no window is needed.
    """
    k = F.least(F.lit(row), F.col("n") - 1)
    return hourly.groupBy("meter").agg(F.sum(F.when(F.col("pos") <= k, F.col("kw_sum"))).alias("running_sum"))


ACTIVE_SERIES_FILTER_SQL = f"""
WITH h AS ({RIGHT_CLOSED_SQL})
SELECT meter, sum(kw_sum) FILTER (WHERE pos <= least({ACTIVE_ROW}, n - 1)) AS running_sum
FROM h GROUP BY meter HAVING sum(kw_sum) FILTER (WHERE pos <= least({ACTIVE_ROW}, n - 1)) <> 0
"""


def active_series_filter(spark: SparkSession, root: str) -> DataFrame:
    """Meters whose cumulative hourly consumption at an early axis row is non-zero."""
    h = hourly_axis_sums(scan_meter_readings(spark, root))
    return running_sum_at(h).filter(F.col("running_sum") != 0)


def forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    """Active meters' hourly sums with axis position and 60/20/20 split."""
    raw = read_table(spark, root, "meter_readings").dropDuplicates(["meter", "reading_at"])
    r = parse_readings(raw).withColumn("kw", F.coalesce("kw", F.lit(0.0)))
    h = hourly_axis_sums(r)
    active = running_sum_at(h).filter(F.col("running_sum") != 0).select("meter")
    h = h.join(active, "meter", "left_semi")
    split = (F.when(F.col("pos") < F.floor(F.col("n") * 0.6), "train")
             .when(F.col("pos") < F.floor(F.col("n") * 0.8), "valid").otherwise("test"))
    return h.withColumn("split", split)


def forecast_stats(rows: DataFrame) -> DataFrame:
    return scaling.fit_stats(rows, ["meter"], ["kw_sum"], F.col("split") == "train", ddof=0)


def prepare_forecast_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Scaled hourly meter forecasting set of active meters, split by position."""
    rows = forecast_rows(spark, root)
    scaled = scaling.apply_stats(rows, forecast_stats(rows), ["meter"], ["kw_sum"], suffix="_scaled")
    return scaled.select("meter", "bucket_start", "pos", "split", "kw_sum",
                         F.col("kw_sum_scaled").alias("scaled"))


def write_forecast_dataset(spark: SparkSession, root: str, out: str) -> None:
    """Write the forecasting set partitioned by split, with its scaling statistics."""
    rows = forecast_rows(spark, root)
    stats = forecast_stats(rows)
    scaled = scaling.apply_stats(rows, stats, ["meter"], ["kw_sum"], suffix="_scaled")
    (scaled.select("meter", "bucket_start", "pos", "split", "kw_sum", F.col("kw_sum_scaled").alias("scaled"))
     .write.mode("overwrite").partitionBy("split").parquet(f"{out}/rows"))
    scaling.long_stats(stats, ["meter"], ["kw_sum"]).write.mode("overwrite").parquet(f"{out}/scaling")


PREPARE_FORECAST_DATASET_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (meter, reading_at) meter, try_strptime(reading_at, '%Y-%m-%d %H:%M:%S') AS reading_at,
         coalesce(CASE WHEN isnan(try_cast(trim(replace(kw, ',', '.')) AS DOUBLE)) THEN NULL
                       ELSE try_cast(trim(replace(kw, ',', '.')) AS DOUBLE) END, 0.0) AS kw
  FROM meter_readings),
s AS (SELECT meter, date_trunc('hour', reading_at - INTERVAL 1 MICROSECOND) AS bucket_start, sum(kw) AS kw_sum
      FROM r WHERE reading_at IS NOT NULL GROUP BY 1, 2),
b AS (SELECT min(bucket_start) AS a, max(bucket_start) AS z FROM s),
g AS (SELECT m.meter, unnest(generate_series(b.a, b.z, INTERVAL 1 HOUR)) AS bucket_start, b.a, b.z
      FROM (SELECT DISTINCT meter FROM r) m, b),
h AS (SELECT g.meter, g.bucket_start, coalesce(s.kw_sum, 0.0) AS kw_sum,
             CAST(epoch(g.bucket_start - g.a) / 3600 AS INT) AS pos, CAST(epoch(g.z - g.a) / 3600 + 1 AS INT) AS n
      FROM g LEFT JOIN s USING (meter, bucket_start)),
act AS (SELECT meter FROM h GROUP BY meter
        HAVING sum(kw_sum) FILTER (WHERE pos <= least({ACTIVE_ROW}, n - 1)) <> 0),
x AS (SELECT h.*, CASE WHEN pos < floor(n * 0.6) THEN 'train' WHEN pos < floor(n * 0.8) THEN 'valid'
                       ELSE 'test' END AS split FROM h WHERE meter IN (SELECT meter FROM act)),
st AS (SELECT meter, avg(kw_sum) FILTER (WHERE split = 'train') AS m,
              stddev_pop(kw_sum) FILTER (WHERE split = 'train') AS sd FROM x GROUP BY meter)
SELECT x.meter, x.bucket_start, x.pos, x.split, x.kw_sum,
       (x.kw_sum - st.m) / CASE WHEN st.sd = 0 THEN 1 ELSE st.sd END AS scaled
FROM x JOIN st USING (meter)
"""
