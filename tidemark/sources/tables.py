"""Typed readers for the raw input tables.

Every table is read with an explicit schema (no inference), and naive
``timestamp_ntz`` columns are cast to ``timestamp`` under a UTC session zone,
which keeps their wall-clock value.  Column pruning and filters still reach the
Parquet scan because the cast is a plain projection on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import pin_utc

# Raw layouts as they are delivered.
SCHEMAS: dict[str, T.StructType] = {
    "bar_rows": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("bar_date", T.StringType()),
        T.StructField("bar_time", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]),
    "landed_files": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]),
    "instruments": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("vendor_code", T.LongType()),
        T.StructField("sector", T.StringType()),
        T.StructField("in_index", T.BooleanType()),
        T.StructField("on_watchlist", T.BooleanType()),
    ]),
    "kpi_points": T.StructType([
        T.StructField("kpi_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("release", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]),
    "anomaly_files": T.StructType([
        T.StructField("family", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("timestamps", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("is_anomaly", T.IntegerType()),
        T.StructField("anomaly", T.IntegerType()),
    ]),
    "meter_readings": T.StructType([
        T.StructField("reading_at", T.StringType()),
        T.StructField("meter", T.StringType()),
        T.StructField("kw", T.StringType()),
    ]),
    "labelled_lines": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "transformer_loads": T.StructType([
        T.StructField("station", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        *[T.StructField(c, T.DoubleType())
          for c in ("load_a", "load_b", "load_c", "load_d", "load_e", "load_f", "ot")],
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    pin_utc(spark)
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    cols = []
    for field in schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
