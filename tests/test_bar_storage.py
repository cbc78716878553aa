"""The stored bar table: partitioned write, idempotent rerun, merge of a new delivery."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.sources import bars
from tidemark.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.select("ticker", "ts", "open", "high", "low", "close", "volume").collect())


def test_write_rerun_and_merge(spark):
    raw = read_table(spark, data_dir("sf0.001"), "bar_rows")
    ingested = bars.ingest_bars(raw, keep_line_no=True)
    work = tempfile.mkdtemp(prefix="bars-")
    table = f"{work}/table"
    bars.write_bar_table(ingested, table)
    first = _rows(spark.read.parquet(table))
    assert first == _rows(ingested)
    # the same delivery again: no duplicates, same table
    bars.merge_deliveries(spark, table, ingested, f"{work}/stage1")
    assert _rows(spark.read.parquet(table)) == first
    # a re-delivery of one file with a corrected close on a later line wins
    one = ingested.orderBy("ticker", "ts").limit(1)
    fixed = one.withColumn("close", F.col("close") + 1).withColumn("line_no", F.col("line_no") + 100000)
    bars.merge_deliveries(spark, table, fixed, f"{work}/stage2")
    after = spark.read.parquet(table)
    assert after.count() == len(first)
    key = one.first()
    got = after.filter((F.col("ticker") == key.ticker) & (F.col("ts") == key.ts)).first()
    assert got.close == key.close + 1


def test_merge_stopped_during_the_swap_is_finished_by_the_next_call(spark, monkeypatch, tmp_path):
    ingested = bars.ingest_bars(read_table(spark, data_dir("sf0.001"), "bar_rows"), keep_line_no=True)
    table, stage, write = str(tmp_path / "table"), str(tmp_path / "stage"), bars.write_bar_table
    write(ingested, table)
    first = _rows(spark.read.parquet(table))
    delivery = ingested.orderBy("ticker", "ts").limit(1)
    day = delivery.first().bar_day

    def stops_at_the_table(rows, path, **options):
        if path != table:
            return write(rows, path, **options)
        (tmp_path / "table" / f"bar_day={day}").rename(tmp_path / "lost")  # the stored day is gone, the new one not there yet
        raise KeyboardInterrupt

    monkeypatch.setattr(bars, "write_bar_table", stops_at_the_table)
    with pytest.raises(KeyboardInterrupt):
        bars.merge_deliveries(spark, table, delivery, stage)
    monkeypatch.undo()
    assert len(_rows(spark.read.parquet(table))) < len(first)
    bars.merge_deliveries(spark, table, delivery, stage)
    assert _rows(spark.read.parquet(table)) == first


def test_prepared_panel_outputs(spark):
    from tidemark.plans import market
    work = tempfile.mkdtemp(prefix="panel-")
    market.write_prepared_panel(spark, data_dir("sf0.01"), work)
    p = spark.read.parquet(f"{work}/panel")
    assert {r.split for r in p.select("split").distinct().collect()} == {"train", "test"}
    wide = spark.read.option("header", True).csv(f"{work}/close_train")
    n_hours = p.filter("split = 'train'").select("bucket_start").distinct().count()
    assert wide.count() == n_hours and "bucket_start" in wide.columns
    manifest = spark.read.text(f"{work}/manifest").first()[0]
    assert '"tickers"' in manifest
