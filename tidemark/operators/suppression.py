"""Suppression of repeated alerts, a rule that reads its own output.

An alert survives if no surviving alert lies in the ``delay`` rows before it.
All that a chunk of a series needs to know of the past is how many of its first
rows are still blocked, a number from 0 to ``delay``.  So each chunk is first
described by what it makes of every such number; the chunks of a series are then
chained, which needs one number per chunk; and at last each chunk is worked out
from its true start.  Work grows in proportion to the number of alerts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chunks import CHUNK_ROWS, chunk_of


def surviving(places: np.ndarray, blocked: int, delay: int, first: bool) -> list[int]:
    """Surviving ones of a chunk's alert ``places`` (ascending, from 0) if its first ``blocked`` rows are blocked.

    In a series' ``first`` chunk, alerts in the first ``delay`` rows always survive.
    """
    kept, at = [], int(np.searchsorted(places, blocked))
    if first:
        at = int(np.searchsorted(places, delay))
        kept = places[:at].tolist()
        if kept:
            at = int(np.searchsorted(places, kept[-1] + delay, "right"))
    following = np.searchsorted(places, places + delay, "right").tolist()
    places = places.tolist()
    while at < len(places):
        kept.append(places[at])
        at = following[at]
    return kept


def _still_blocked(kept: list[int], delay: int, chunk_rows: int) -> int:
    """How many rows of the next chunk a chunk's last surviving alert blocks."""
    return max(0, kept[-1] + delay + 1 - chunk_rows) if kept else 0


def suppress_repeats(df: DataFrame, delay: int, key: str = "series_id", pos: str = "pos", alert: str = "alert",
                     chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Clear an alert when a surviving alert lies in the previous ``delay`` rows.

    ``pos`` numbers the rows of a series from 0.  The first ``delay`` rows are
    never cleared.
    """
    if delay >= chunk_rows:
        raise ValueError("the delay must be shorter than a chunk")
    kind = df.schema[key].dataType.simpleString()
    place = (F.col(pos) % chunk_rows).cast("long")
    chunks = (df.where(F.col(alert) == 1).select(F.col(key).alias("key"), chunk_of(pos, chunk_rows).alias("chunk"), place.alias("place"))
              .groupBy("key", "chunk").agg(F.array_sort(F.collect_list("place")).alias("places")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [[_still_blocked(surviving(np.array(places), blocked, delay, chunk == 0), delay, chunk_rows) for blocked in range(delay + 1)]
                    for chunk, places in zip(batch["chunk"].to_pylist(), batch["places"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["chunk"], pa.array(ends, pa.list_(pa.int32()))], ["key", "chunk", "ends"])

    def chain(series: pa.Table) -> pa.Table:
        series = series.sort_by("chunk")
        starts, last, blocked = [], None, 0
        for chunk, ends in zip(series["chunk"].to_pylist(), series["ends"].to_pylist()):
            starts.append(blocked if last == chunk - 1 else 0)  # a chunk without alerts blocks nothing
            last, blocked = chunk, ends[starts[-1]]
        return pa.table({"key": series["key"], "chunk": series["chunk"], "blocked": pa.array(starts, pa.int32())})

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [[chunk * chunk_rows + p for p in surviving(np.array(places), blocked, delay, chunk == 0)]
                    for chunk, places, blocked in zip(*(batch[c].to_pylist() for c in ("chunk", "places", "blocked")))]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(kept, pa.list_(pa.int64()))], ["key", "kept"])

    ends = chunks.mapInArrow(describe, f"key {kind}, chunk int, ends array<int>")
    starts = ends.groupBy("key").applyInArrow(chain, f"key {kind}, chunk int, blocked int")
    kept = (chunks.join(starts, ["key", "chunk"]).mapInArrow(work_out, f"key {kind}, kept array<long>")
            .select(F.col("key").alias(key), F.explode(F.col("kept").cast(f"array<{df.schema[pos].dataType.simpleString()}>")).alias(pos), F.lit(True).alias("_kept")))
    cleared = (F.col(alert) == 1) & F.col("_kept").isNull()
    return df.join(kept, [key, pos], "left").withColumn(alert, F.when(cleared, 0).otherwise(F.col(alert))).drop("_kept")
