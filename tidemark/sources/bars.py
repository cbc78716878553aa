"""Minute-bar files: validation, de-duplication and the stored bar table.

Raw bars arrive as one row per line of a per-ticker file ``<TICKER>.csv``.
Files are not in time order, lines may be repeated within a file, and the same
file may be delivered more than once.  A file with any malformed line (an HTML
error page, a cut-off last line) is skipped whole.

Scale notes
-----------
* Validation is one partial aggregate per file; its result has one row per
  file and is joined back with a left-anti join that AQE turns into a
  broadcast when it is small and splits when a file is skewed.
* De-duplication is an aggregate keyed by ``(ticker, ts)``.  Copies of a hot
  file are combined map-side, and no single key holds more than the copies of
  one line, so a ticker holding a third of all rows still spreads evenly.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import compact_timestamp, valid_compact_date, valid_compact_time
from ..functions.text import strip_suffix
from ..operators import chunks
from ..session import written

BAR_FIELDS = ("open", "high", "low", "close", "volume")


def with_line_checks(raw: DataFrame) -> DataFrame:
    """Add ``ticker``, ``ts`` and ``line_ok`` to raw bar lines."""
    return raw.select(
        "source_file", "line_no",
        strip_suffix("source_file", ".csv").alias("ticker"),
        (valid_compact_date("bar_date") & valid_compact_time("bar_time")).alias("line_ok"),
        compact_timestamp("bar_date", "bar_time").alias("ts"),
        *BAR_FIELDS,
    )


def file_checks(raw: DataFrame) -> DataFrame:
    """Per source file: distinct lines and distinct malformed lines.

    Copies of a line are dropped first, so each line is counted once.
    """
    lines = with_line_checks(raw).groupBy("source_file", "line_no").agg(F.bool_or(~F.col("line_ok")).alias("bad"))
    return lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad_lines"))


def unreadable_files(raw: DataFrame) -> DataFrame:
    """Files skipped whole, with the reason: ``(source_file, bad_lines, reason)``."""
    return (file_checks(raw).drop("lines").filter(F.col("bad_lines") > 0)
            .withColumn("reason", F.lit("malformed bar_date or bar_time")))


def ingest_bars(raw: DataFrame, keep_line_no: bool = False, days: tuple[str, str] | None = None) -> DataFrame:
    """Readable files only, one row per ``(ticker, ts)``; the largest line wins.

    ``days`` keeps bars from its first day up to, but not including, its second
    (``yyyy-MM-dd``); the filter reaches the scan.  Files are checked whole.

    Columns: ticker, ts, open, high, low, close, volume, bar_day
    (plus ``line_no`` when ``keep_line_no``, used to merge later deliveries).
    """
    checked = with_line_checks(raw)
    bad = (checked.groupBy("source_file")
           .agg(F.bool_or(~F.col("line_ok")).alias("bad"))
           .filter("bad").select("source_file"))
    if days:
        first, end = (day.replace("-", "") for day in days)
        checked = with_line_checks(raw.where((F.col("bar_date") >= first) & (F.col("bar_date") < end)))
    good = checked.join(bad, "source_file", "left_anti")
    return dedupe_bars(good, keep_line_no)


def dedupe_bars(rows: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """Collapse rows to one per ``(ticker, ts)``, keeping the largest ``line_no``.

    Rows sharing the largest ``line_no`` of a ``(ticker, ts)`` are copies of
    one line, so each field can be taken by its own ``max_by``; fixed-width
    buffers keep the aggregate a hash aggregate.
    """
    out = (rows.groupBy("ticker", "ts")
           .agg(*[F.max_by(c, "line_no").alias(c) for c in BAR_FIELDS], F.max("line_no").alias("line_no"))
           .select("ticker", "ts", *BAR_FIELDS, F.to_date("ts").alias("bar_day"), "line_no"))
    return out if keep_line_no else out.drop("line_no")


def read_bar_table(spark: SparkSession, path: str, days: tuple[str, str] | None = None) -> DataFrame:
    """The stored bar table; with ``days`` (end exclusive), only the folders of those days are read."""
    stored = spark.read.parquet(path)
    if days:
        first, end = (F.lit(day).cast("date") for day in days)
        stored = stored.where((F.col("bar_day") >= first) & (F.col("bar_day") < end))
    return stored.select("ticker", "ts", *BAR_FIELDS, "bar_day")


def without_spikes(bars: DataFrame, factor: float = 10.0) -> tuple[DataFrame, DataFrame]:
    """Split bars into those to keep and mis-scaled ones, ``(ticker, ts, close, prev_close, next_close)``.

    A spike's close is more than ``factor`` times the closes of both neighbours in
    time, or less than that part of both.  Bars without a positive close have no
    part in this and are kept, and so are a ticker's first and last bar.
    """
    priced = chunks.number_rows(bars.where("close > 0").select("ticker", "ts", "close"), "ticker", "ts")
    order = Window.partitionBy("ticker", "chunk").orderBy("pos")
    # Each bar judges the one before it, so a chunk needs the last two bars of the chunk before.
    judged = chunks.with_lead_in(priced, 2).select(
        "ticker", "pos", "chunk", F.lag("ts").over(order).alias("ts"), F.lag("close").over(order).alias("close"),
        F.lag("close", 2).over(order).alias("prev_close"), F.col("close").alias("next_close"))
    high = F.col("close") / factor > F.greatest("prev_close", "next_close")
    low = F.col("close") < F.least("prev_close", "next_close") / factor
    spikes = written(chunks.own_rows(judged).where(F.col("prev_close").isNotNull() & (high | low)).drop("pos"), "price-spikes")
    return bars.join(spikes.select("ticker", "ts"), ["ticker", "ts"], "left_anti"), spikes


def write_bar_table(bars: DataFrame, path: str, files_per_day: int = 16) -> None:
    """Write the bar table partitioned by ``bar_day``.

    Only the days present in ``bars`` are replaced (dynamic partition
    overwrite), so a rerun or a restart after a failure rewrites the same
    partitions with the same rows and never duplicates them.  Each day is
    spread over up to ``files_per_day`` writer tasks by a hash of the ticker,
    so a busy day is never written by a single task.
    """
    spark = bars.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spread = F.pmod(F.xxhash64("ticker"), F.lit(files_per_day))
        (bars.repartition("bar_day", spread).sortWithinPartitions("bar_day", "ticker", "ts")
         .write.mode("overwrite").partitionBy("bar_day").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def merge_deliveries(spark: SparkSession, table_path: str, new_bars: DataFrame,
                     staging_path: str) -> None:
    """Merge newly ingested bars into the stored table by ``(ticker, ts)``.

    ``new_bars`` must carry ``line_no`` (``ingest_bars(..., keep_line_no=True)``).
    Only the days touched by the delivery are read, merged with the same
    largest-line rule as ingestion, staged in a new folder under ``staging_path``
    and then swapped in with a dynamic partition overwrite.  Running it twice
    with the same delivery leaves the table unchanged.

    Use one ``staging_path`` per delivery.  After a stop, call again with the
    same one: the swap deletes stored days before it brings in the new ones, so
    a copy that was staged whole is swapped in as it is, never merged anew from
    a table that may lack days.
    """
    ready = f"{staging_path}/ready"
    try:
        copy = spark.read.parquet(ready).first()["copy"]
    except AnalysisException:  # nothing is staged whole yet, so the table is untouched
        copy = f"{staging_path}/{uuid.uuid4().hex}"
        stored = spark.read.parquet(table_path)
        touched = new_bars.select("bar_day").distinct()
        old = stored.join(touched, "bar_day", "left_semi")
        merged = dedupe_bars(
            old.select("ticker", "ts", "line_no", *BAR_FIELDS)
            .unionByName(new_bars.select("ticker", "ts", "line_no", *BAR_FIELDS)),
            keep_line_no=True,
        )
        write_bar_table(merged, copy)
        spark.createDataFrame([(copy,)], "copy string").coalesce(1).write.mode("append").parquet(ready)
    write_bar_table(spark.read.parquet(copy), table_path)
