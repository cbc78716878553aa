"""Readers for the raw file formats the jobs consume, producing the tables
the jobs read.

* per-ticker minute-bar CSVs (no header) -> the ``bar_rows`` layout, with
  the file name and 1-based line number of every line;
* labelled series TSVs ``<dataset>_TRAIN.tsv`` / ``_TEST.tsv`` -> ``labelled_lines``;
* relational ARFF (channel-major multivariate series) -> long rows;
* wide CSVs (a time column and one column per variable) and long CSVs;
* ``.npy`` time-by-variable matrices -> one row per time step;
* ``;``-separated meter CSVs with decimal commas -> ``meter_readings``.

Line numbers need each file's lines in order, so line-oriented formats are
read with ``binaryFile`` and split inside one task per file; a single file
must fit in a task (per-ticker and per-dataset files do).  Column formats use
Spark's CSV reader with explicit schemas.
"""

from __future__ import annotations

import io
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import number_or_null
from ..session import pin_utc


def read_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every line of every matching file: ``(file_name, line_no, line)``.

    Empty files yield no rows.  Line endings ``\\n`` and ``\\r\\n`` are accepted.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def split(batches):
        for pdf in batches:
            names, nos, lines = [], [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                text = bytes(content).decode("utf-8", errors="replace")
                for i, line in enumerate(text.splitlines(), start=1):
                    names.append(os.path.basename(path))
                    nos.append(i)
                    lines.append(line)
            yield pd.DataFrame({"file_name": names, "line_no": nos, "line": lines})

    return files.mapInPandas(split, "file_name string, line_no int, line string")


def read_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticker bar CSVs (``date,time,open,high,low,close,volume``) as ``bar_rows``.

    A line that does not have seven fields keeps its whole text in
    ``bar_date`` with the other fields NULL, so ingestion flags its file.
    """
    lines = read_lines(spark, folder, "*.csv")
    f = F.split("line", ",", -1)
    ok = F.size(f) == 7

    def field(i, typ):
        v = F.trim(f[i])
        return F.when(ok, v if typ == "string" else v.try_cast(typ))

    return lines.select(
        F.col("file_name").alias("source_file"), "line_no",
        F.when(ok, F.trim(f[0])).otherwise(F.col("line")).alias("bar_date"),
        field(1, "string").alias("bar_time"),
        field(2, "double").alias("open"), field(3, "double").alias("high"),
        field(4, "double").alias("low"), field(5, "double").alias("close"),
        field(6, "bigint").alias("volume"))


def read_labelled_files(spark: SparkSession, folder: str) -> DataFrame:
    """``<dataset>_TRAIN.tsv`` / ``<dataset>_TEST.tsv`` files as ``labelled_lines``."""
    lines = read_lines(spark, folder, "*.tsv")
    stem = F.regexp_extract("file_name", r"^(.*)_(TRAIN|TEST)\.tsv$", 1)
    split = F.regexp_extract("file_name", r"^(.*)_(TRAIN|TEST)\.tsv$", 2)
    return (lines.filter(split != "")
            .select(stem.alias("dataset"), split.alias("split"), "line_no", "line"))


def read_arff_series(spark: SparkSession, folder: str) -> DataFrame:
    """Relational ARFF files as time-major long rows.

    Each data line is ``'c1v1,c1v2,...\\nc2v1,...',label`` (channels
    separated by a literal ``\\n``).  Returns ``(file_name, line_no, label,
    channel, pos, value)``; ``?`` and unparsable values are NULL.  Header
    lines up to ``@data`` are dropped.
    """
    lines = read_lines(spark, folder, "*.arff")
    marks = lines.filter(F.lower(F.trim("line")) == "@data").groupBy("file_name").agg(
        F.min("line_no").alias("_data_at"))
    data = (lines.join(marks, "file_name")
            .filter((F.col("line_no") > F.col("_data_at")) & (F.trim("line") != "")
                    & ~F.trim("line").startswith("%")))
    body = F.regexp_extract("line", r"^\s*'(.*)'\s*,\s*(.*?)\s*$", 1)
    label = F.regexp_extract("line", r"^\s*'(.*)'\s*,\s*(.*?)\s*$", 2)
    chans = data.select("file_name", "line_no", label.alias("label"),
                        F.posexplode(F.split(body, r"\\n")).alias("channel", "_c"))
    vals = chans.select("file_name", "line_no", "label", "channel",
                        F.posexplode(F.split("_c", ",")).alias("pos", "_v"))
    return vals.select("file_name", "line_no", "label", F.col("channel").cast("int"), F.col("pos").cast("int"),
                       F.when(F.trim("_v") == "?", F.lit(None).cast("double"))
                       .otherwise(number_or_null("_v")).alias("value"))


def read_wide_csv(spark: SparkSession, path: str, time_col: str, variables: list[str] | None = None,
                  time_format: str | None = None, sep: str = ",") -> DataFrame:
    """A time-indexed CSV with one column per variable, as long rows
    ``(ts, variable, value)``.  All variable columns are read as text and
    parsed, so no schema inference runs."""
    pin_utc(spark)
    header = spark.read.option("header", True).option("sep", sep).csv(path).columns
    variables = variables or [c for c in header if c != time_col]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = spark.read.option("header", True).option("sep", sep).schema(schema).csv(path)
    ts = F.try_to_timestamp(F.col(time_col), F.lit(time_format)) if time_format else F.col(time_col).cast("timestamp")
    wide = raw.select(ts.alias("ts"), *[number_or_null(F.col(f"`{c}`")).alias(c) for c in variables])
    return wide.unpivot(["ts"], variables, "variable", "value")


def read_long_csv(spark: SparkSession, path: str, ts: str = "timestamp", item: str | None = "item_id",
                  target: str = "target", default_item: str = "series") -> DataFrame:
    """Stacked ``(timestamp, item_id, target)`` rows; a file with no id column is one series."""
    pin_utc(spark)
    raw = spark.read.option("header", True).csv(path)
    ident = F.col(item) if item and item in raw.columns else F.lit(default_item)
    return raw.select(F.col(ts).cast("timestamp").alias("ts"), ident.alias("item_id"),
                      number_or_null(target).alias("target"))


def read_npy_files(spark: SparkSession, folder: str) -> DataFrame:
    """Time-by-variable ``.npy`` matrices, one task per file (pickled objects refused).

    Returns ``(file_name, pos, values)`` with ``values`` the row at time ``pos``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.npy")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def load(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                arr = np.load(io.BytesIO(bytes(content)), allow_pickle=False)
                arr = arr.reshape(len(arr), -1).astype(float)
                out.append(pd.DataFrame({"file_name": os.path.basename(path), "pos": np.arange(len(arr)),
                                         "values": list(arr)}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return files.mapInPandas(load, "file_name string, pos long, values array<double>")


def read_meter_csv(spark: SparkSession, path: str, time_col: str | None = None) -> DataFrame:
    """``;``-separated meter readings (first column the time, one column per
    meter, decimal commas) as ``meter_readings`` rows ``(reading_at, meter, kw)``
    with the reading kept as text."""
    header = spark.read.option("header", True).option("sep", ";").csv(path).columns
    time_col = time_col or header[0]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = spark.read.option("header", True).option("sep", ";").schema(schema).csv(path)
    meters = [c for c in header if c != time_col]
    long = raw.select(F.col(f"`{time_col}`").alias("reading_at"), *[F.col(f"`{m}`").alias(m) for m in meters]) \
        .unpivot(["reading_at"], meters, "meter", "kw")
    return long.select("reading_at", "meter", F.coalesce("kw", F.lit("")).alias("kw"))
