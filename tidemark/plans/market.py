"""Market-bar jobs: from raw per-ticker minute-bar files to hourly panels,
profiles and features.

Each job takes a Spark session and the folder holding the raw tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over the raw tables (DuckDB dialect); the test suite runs them as an
independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.text import tidy_title
from ..operators import panel, profile, resample, windows
from ..sources import bars as barsrc
from ..session import scratch_path, written
from ..sources.tables import read_table

TRAIN_START, TRAIN_END = "2025-10-01", "2025-11-01"   # train: start <= day < end
TEST_START, TEST_LAST = "2025-11-01", "2025-11-07"    # test: start <= day <= last (inclusive)
TEST_END = "2025-11-08"                               # the day after it
BAR_TABLE = "bar_table"                               # name of the stored bar table in a folder of tables
SESSION_START, SESSION_END = "17:30:00", "22:59:00"
N_LAGS = 18

# ---------------------------------------------------------------- building blocks


def bars(spark: SparkSession, root: str, days: tuple[str, str] | None = None) -> DataFrame:
    """One row per (ticker, ts), of ``days`` (end exclusive) if given.

    Read from the stored bar table ``bar_table`` of the folder, if there is one
    (only the folders of the days asked for), else from the readable raw files.
    """
    try:
        return barsrc.read_bar_table(spark, f"{root}/{BAR_TABLE}", days)
    except AnalysisException:  # no stored table
        return barsrc.ingest_bars(read_table(spark, root, "bar_rows"), days=days)


def session_bars(spark: SparkSession, root: str, days: tuple[str, str] | None = None) -> DataFrame:
    return resample.session_filter(bars(spark, root, days), "ts", SESSION_START, SESSION_END)


def hourly_bars(spark: SparkSession, root: str, days: tuple[str, str] | None = None) -> DataFrame:
    return resample.resample_ohlcv(session_bars(spark, root, days), "ticker", "ts")


def _in_days(col: str, first: str, end: str, inclusive_end: bool = False):
    day = F.to_date(col)
    upper = day <= F.lit(end).cast("date") if inclusive_end else day < F.lit(end).cast("date")
    return (day >= F.lit(first).cast("date")) & upper


def _train_month(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars of the training month, built once: the axis, the tickers and the values of a panel all need them."""
    return written(hourly_bars(spark, root, (TRAIN_START, TRAIN_END)), "hourly-bars")


def _instruments(spark: SparkSession, root: str) -> DataFrame:
    # The instrument dimension lists the universe once; it does not grow with
    # the bar data, so broadcasting it is bounded.
    return F.broadcast(read_table(spark, root, "instruments"))


# ---------------------------------------------------------------- ingestion

BARS_SQL = r"""
WITH checked AS (
  SELECT source_file, line_no, regexp_replace(source_file, '\.csv$', '') AS ticker,
         coalesce(regexp_full_match(bar_date, '[0-9]{8}')
                  AND try_strptime(bar_date, '%Y%m%d') IS NOT NULL, false)
         AND coalesce(regexp_full_match(bar_time, '[0-9]{6}')
                  AND try_cast(substr(bar_time, 1, 2) AS INT) < 24
                  AND try_cast(substr(bar_time, 3, 2) AS INT) < 60
                  AND try_cast(substr(bar_time, 5, 2) AS INT) < 60, false) AS line_ok,
         try_strptime(bar_date || bar_time, '%Y%m%d%H%M%S') AS ts,
         open, high, low, close, volume
  FROM bar_rows
), bad AS (
  SELECT source_file FROM checked GROUP BY source_file HAVING bool_or(NOT line_ok)
)
SELECT ticker, ts, open, high, low, close, volume, CAST(ts AS DATE) AS bar_day
FROM checked
WHERE source_file NOT IN (SELECT source_file FROM bad)
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY line_no DESC) = 1
"""


def ingest_ticker_files(spark: SparkSession, root: str) -> DataFrame:
    """The typed bar table: readable files only, repeated lines counted once."""
    return bars(spark, root).select("ticker", "ts", "open", "high", "low", "close", "volume", "bar_day")


INGEST_TICKER_FILES_SQL = BARS_SQL

SKIPPED_BAR_FILES_SQL = r"""
SELECT source_file, count(DISTINCT line_no) AS bad_lines, 'malformed bar_date or bar_time' AS reason
FROM bar_rows
WHERE NOT (coalesce(regexp_full_match(bar_date, '[0-9]{8}') AND try_strptime(bar_date, '%Y%m%d') IS NOT NULL, false)
           AND coalesce(regexp_full_match(bar_time, '[0-9]{6}')
                        AND try_cast(substr(bar_time, 1, 2) AS INT) < 24
                        AND try_cast(substr(bar_time, 3, 2) AS INT) < 60
                        AND try_cast(substr(bar_time, 5, 2) AS INT) < 60, false))
GROUP BY source_file
"""


def skipped_bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Files left out of the bar table, with the count of malformed lines and the reason."""
    return barsrc.unreadable_files(read_table(spark, root, "bar_rows")).select("source_file", "bad_lines", "reason")

AUDIT_SOURCE_FILES_SQL = r"""
WITH landed AS (
  SELECT source_file, count(*) AS deliveries, max(byte_size) AS byte_size
  FROM landed_files GROUP BY source_file
), lines AS (
  SELECT source_file, count(DISTINCT line_no) AS lines,
         count(DISTINCT CASE WHEN NOT (
             coalesce(regexp_full_match(bar_date, '[0-9]{8}')
                      AND try_strptime(bar_date, '%Y%m%d') IS NOT NULL, false)
             AND coalesce(regexp_full_match(bar_time, '[0-9]{6}')
                      AND try_cast(substr(bar_time, 1, 2) AS INT) < 24
                      AND try_cast(substr(bar_time, 3, 2) AS INT) < 60
                      AND try_cast(substr(bar_time, 5, 2) AS INT) < 60, false))
             THEN line_no END) AS bad_lines
  FROM bar_rows GROUP BY source_file
), delivered AS (
  SELECT l.source_file, regexp_replace(l.source_file, '\.csv$', '') AS ticker,
         l.deliveries, l.byte_size, coalesce(x.lines, 0) AS lines, coalesce(x.bad_lines, 0) AS bad_lines
  FROM landed l LEFT JOIN lines x USING (source_file)
), missing AS (
  SELECT ticker || '.csv' AS source_file, ticker, 0 AS deliveries, CAST(NULL AS BIGINT) AS byte_size,
         0 AS lines, 0 AS bad_lines
  FROM instruments WHERE in_index AND ticker || '.csv' NOT IN (SELECT source_file FROM landed)
)
SELECT source_file, ticker, CAST(deliveries AS BIGINT) AS deliveries, byte_size,
       CAST(lines AS BIGINT) AS lines, CAST(bad_lines AS BIGINT) AS bad_lines,
       CASE WHEN deliveries = 0 THEN 'missing' WHEN lines = 0 THEN 'empty'
            WHEN bad_lines > 0 THEN 'unreadable' ELSE 'ok' END AS status
FROM (SELECT * FROM delivered UNION ALL SELECT * FROM missing)
"""


def audit_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file and per expected index ticker: ok, empty, unreadable or missing.

    A report only; nothing is deleted.
    """
    landed = (read_table(spark, root, "landed_files").groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("deliveries"), F.max("byte_size").alias("byte_size")))
    checks = barsrc.file_checks(read_table(spark, root, "bar_rows"))
    delivered = (landed.join(checks, "source_file", "left")
                 .select("source_file", barsrc.strip_suffix("source_file", ".csv").alias("ticker"),
                         "deliveries", "byte_size",
                         F.coalesce("lines", F.lit(0)).alias("lines"),
                         F.coalesce("bad_lines", F.lit(0)).alias("bad_lines")))
    expected = (_instruments(spark, root).filter("in_index")
                .select(F.concat("ticker", F.lit(".csv")).alias("source_file"), "ticker"))
    missing = (expected.join(landed.select("source_file"), "source_file", "left_anti")
               .select("source_file", "ticker", F.lit(0).cast("bigint").alias("deliveries"),
                       F.lit(None).cast("bigint").alias("byte_size"),
                       F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("bad_lines")))
    both = delivered.unionByName(missing)
    status = (F.when(F.col("deliveries") == 0, "missing").when(F.col("lines") == 0, "empty")
              .when(F.col("bad_lines") > 0, "unreadable").otherwise("ok"))
    return both.select("source_file", "ticker", F.col("deliveries").cast("bigint"), "byte_size",
                       F.col("lines").cast("bigint"), F.col("bad_lines").cast("bigint"),
                       status.alias("status"))


QUARANTINE_PRICE_SPIKES_SQL = f"""
WITH b AS (SELECT ticker, ts, close, lag(close) OVER w AS prev_close, lead(close) OVER w AS next_close
           FROM ({BARS_SQL}) WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY ts))
SELECT * FROM b WHERE (close / 10 > prev_close AND close / 10 > next_close) OR (close < prev_close / 10 AND close < next_close / 10)
"""


def quarantine_price_spikes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bars whose close is mis-scaled against both neighbours, set aside from the bar table.

    ``out`` (default: a new folder under the checkpoint directory) gets the spikes
    as ``quarantine`` and all other bars as ``bar_table``; the market jobs read that
    table when given ``out`` as their folder (put the other tables there too).
    """
    out = out or scratch_path(spark, "clean-bars")
    kept, spikes = barsrc.without_spikes(written(bars(spark, root), "bars"))
    spikes.write.parquet(f"{out}/quarantine")
    barsrc.write_bar_table(kept, f"{out}/{BAR_TABLE}")
    return spark.read.parquet(f"{out}/quarantine").select("ticker", "ts", "close", "prev_close", "next_close")


# ---------------------------------------------------------------- session and resampling

SESSION_FILTER_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT ticker, ts, open, high, low, close, volume FROM bars
WHERE dayofweek(ts) <> 6 AND CAST(ts AS TIME) >= TIME '17:30:00' AND CAST(ts AS TIME) < TIME '22:59:00'
"""


def session_filter(spark: SparkSession, root: str) -> DataFrame:
    """Bars inside the trading session: no Saturdays, 17:30:00 <= time < 22:59:00."""
    return session_bars(spark, root).select("ticker", "ts", "open", "high", "low", "close", "volume")


HOURLY_SQL = f"""
SELECT ticker, date_trunc('hour', ts) AS bucket_start,
       arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume
FROM ({SESSION_FILTER_SQL}) GROUP BY 1, 2
"""

RESAMPLE_OHLCV_SQL = HOURLY_SQL


def resample_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars per ticker from session minute bars, in event-time order."""
    return hourly_bars(spark, root)


WEEKLY_OHLCV_SQL = f"""
SELECT ticker, CAST(date_trunc('week', ts) AS DATE) + 6 AS week_end,
       arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume
FROM ({SESSION_FILTER_SQL}) GROUP BY 1, 2
"""


def weekly_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """OHLCV bars per ticker and calendar week, labelled by the Sunday that closes the week."""
    weeks = resample.resample_ohlcv(session_bars(spark, root), "ticker", "ts", "1 week")
    return weeks.select("ticker", F.date_add("bucket_start", 6).alias("week_end"), *FEATURES)


PCT_CHANGE_SQL = f"""
WITH h AS ({HOURLY_SQL}),
f AS (
  SELECT ticker, bucket_start,
    last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
    last_value(volume IGNORE NULLS) OVER w AS volume
  FROM h WINDOW w AS (PARTITION BY ticker ORDER BY bucket_start
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT ticker, bucket_start,
  open / nullif(lag(open) OVER w, 0) - 1 AS r_open,
  high / nullif(lag(high) OVER w, 0) - 1 AS r_high,
  low / nullif(lag(low) OVER w, 0) - 1 AS r_low,
  close / nullif(lag(close) OVER w, 0) - 1 AS r_close,
  volume / nullif(lag(volume) OVER w, 0) - 1 AS r_volume
FROM f WINDOW w AS (PARTITION BY ticker ORDER BY bucket_start)
"""

FEATURES = ("open", "high", "low", "close", "volume")


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Hour-over-hour relative change of every hourly field, gaps forward-filled first."""
    h = hourly_bars(spark, root).withColumn("volume", F.col("volume").cast("double"))
    return windows.pct_change(h, "ticker", "bucket_start", FEATURES)


# ---------------------------------------------------------------- universe selection

SELECT_UNIVERSE_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT b.ticker, count(*) AS n_bars FROM bars b
JOIN instruments i ON i.ticker = b.ticker AND i.on_watchlist
GROUP BY b.ticker
"""


def select_universe(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist tickers that have bars, with their bar counts."""
    watch = _instruments(spark, root).filter("on_watchlist").select("ticker")
    return (bars(spark, root).join(watch, "ticker", "left_semi")
            .groupBy("ticker").agg(F.count(F.lit(1)).alias("n_bars")))


NULL_RATIO_FILTER_SQL = f"""
WITH h AS (SELECT * FROM ({HOURLY_SQL})
           WHERE CAST(bucket_start AS DATE) >= DATE '2025-10-01' AND CAST(bucket_start AS DATE) < DATE '2025-11-01'),
n AS (SELECT count(DISTINCT bucket_start) AS n_times FROM h),
s AS (SELECT ticker, (n.n_times - count(close)) / n.n_times AS missing_share FROM h, n GROUP BY ticker, n.n_times)
SELECT ticker, missing_share FROM s WHERE missing_share < 0.3
"""


def null_ratio_filter(spark: SparkSession, root: str, max_missing: float = 0.3) -> DataFrame:
    """Tickers whose hourly close is missing on less than 30% of the training month's axis."""
    month = _train_month(spark, root)
    shares = profile.missing_share_on_axis(month, "ticker", "bucket_start", "close")
    return shares.filter(F.col("missing_share") < max_missing)


COVERAGE_FILTER_SQL = f"""
WITH bars AS ({BARS_SQL}),
c AS (SELECT b.ticker, count(b.close) AS n FROM bars b
      JOIN instruments i ON i.ticker = b.ticker AND i.in_index GROUP BY b.ticker),
m AS (SELECT max(n) AS mx FROM c)
SELECT ticker, n, n / mx AS coverage FROM c, m WHERE n / mx > 0.7
"""


def coverage_filter(spark: SparkSession, root: str, min_coverage: float = 0.7) -> DataFrame:
    """Index tickers whose non-NULL close count exceeds 70% of the best-covered one."""
    idx = _instruments(spark, root).filter("in_index").select("ticker")
    counts = (bars(spark, root).join(idx, "ticker", "left_semi")
              .groupBy("ticker").agg(F.count("close").alias("n")))
    return (profile.share_of_max(counts, "n", "coverage")
            .filter(F.col("coverage") > min_coverage).select("ticker", "n", "coverage"))


# ---------------------------------------------------------------- panels

PIVOT_PANEL_SQL = f"""
WITH h AS (SELECT * FROM ({HOURLY_SQL})
           WHERE CAST(bucket_start AS DATE) >= DATE '2025-10-01' AND CAST(bucket_start AS DATE) < DATE '2025-11-01'),
axis AS (SELECT DISTINCT bucket_start FROM h),
t AS (SELECT DISTINCT ticker FROM h)
SELECT t.ticker, axis.bucket_start, h.close
FROM t CROSS JOIN axis LEFT JOIN h ON h.ticker = t.ticker AND h.bucket_start = axis.bucket_start
"""


def pivot_panel(spark: SparkSession, root: str) -> DataFrame:
    """Hourly closes of all tickers aligned on the union of observed training-month hours."""
    month = _train_month(spark, root)
    return panel.align_on_axis(month, "ticker", "bucket_start", ["close"])


INTERPOLATE_LINEAR_SQL = f"""
WITH p AS ({PIVOT_PANEL_SQL}),
q AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bucket_start) AS pos FROM p),
r AS (
  SELECT *,
    last_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER wa AS pp,
    last_value(close IGNORE NULLS) OVER wa AS pv,
    last_value(CASE WHEN close IS NOT NULL THEN pos END IGNORE NULLS) OVER wd AS np,
    last_value(close IGNORE NULLS) OVER wd AS nv
  FROM q
  WINDOW wa AS (PARTITION BY ticker ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wd AS (PARTITION BY ticker ORDER BY bucket_start DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT ticker, bucket_start,
  CASE WHEN close IS NOT NULL THEN close WHEN pv IS NULL THEN nv WHEN nv IS NULL THEN pv
       ELSE pv + (nv - pv) * ((pos - pp) / (np - pp)) END AS close
FROM r
"""


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    """Aligned training-month closes with gaps filled linearly by row position."""
    aligned = pivot_panel(spark, root)
    return windows.interpolate_linear(aligned, "ticker", "bucket_start", ["close"])


SPLIT_BY_DATE_SQL = f"""
SELECT ticker, bucket_start,
  CASE WHEN CAST(bucket_start AS DATE) < DATE '2025-11-01' THEN 'train' ELSE 'test' END AS split
FROM ({HOURLY_SQL})
WHERE CAST(bucket_start AS DATE) >= DATE '2025-10-01' AND CAST(bucket_start AS DATE) <= DATE '2025-11-07'
"""


def split_column(ts: str):
    return (F.when(_in_days(ts, TRAIN_START, TRAIN_END), F.lit("train"))
            .when(_in_days(ts, TEST_START, TEST_LAST, inclusive_end=True), F.lit("test")))


def split_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars labelled train or test by date bounds (inclusive test end)."""
    h = hourly_bars(spark, root, (TRAIN_START, TEST_END))
    return (h.select("ticker", "bucket_start", split_column("bucket_start").alias("split"))
            .filter(F.col("split").isNotNull()))


# ---------------------------------------------------------------- dimensions

TIDY_SECTOR_SQL = ("nullif(array_to_string(list_transform(string_split(lower(trim(sector)), ' '), "
                   "lambda w: upper(w[1:1]) || w[2:]), ' '), '')")

ATTACH_SECTOR_SQL = f"""
WITH bars AS ({BARS_SQL}),
t AS (SELECT DISTINCT ticker FROM bars)
SELECT t.ticker, {TIDY_SECTOR_SQL} AS sector FROM t LEFT JOIN instruments i ON i.ticker = t.ticker
"""


def attach_sector(spark: SparkSession, root: str) -> DataFrame:
    """Each bar ticker's tidied sector; NULL when unknown."""
    tickers = bars(spark, root).select("ticker").distinct()
    inst = _instruments(spark, root).select("ticker", tidy_title("sector").alias("sector"))
    return tickers.join(inst, "ticker", "left")


SECTOR_SHARE_SQL = f"""
WITH s AS (SELECT {TIDY_SECTOR_SQL} AS sector FROM instruments WHERE in_index),
g AS (SELECT sector, count(*) AS n_tickers FROM s GROUP BY sector)
SELECT sector, n_tickers, 100.0 * n_tickers / (SELECT count(*) FROM s) AS pct FROM g
"""


def sector_share(spark: SparkSession, root: str) -> DataFrame:
    """Index tickers per tidied sector and each sector's percentage."""
    inst = read_table(spark, root, "instruments").filter("in_index")
    counts = inst.groupBy(tidy_title("sector").alias("sector")).agg(F.count(F.lit(1)).alias("n_tickers"))
    return profile.share_of_total(counts, "n_tickers", "pct")


# ---------------------------------------------------------------- profiling

PROFILE_TABLE_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, count(DISTINCT CAST(ts AS DATE)) AS n_days,
  count(DISTINCT CAST(ts AS TIME)) AS n_times,
  count(*) FILTER (WHERE open IS NULL) AS null_open, count(*) FILTER (WHERE high IS NULL) AS null_high,
  count(*) FILTER (WHERE low IS NULL) AS null_low, count(*) FILTER (WHERE close IS NULL) AS null_close,
  count(*) FILTER (WHERE volume IS NULL) AS null_volume
FROM bars
"""


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the bar table."""
    return profile.profile(bars(spark, root), "ticker", "ts", FEATURES)


DAILY_COUNTS_SQL = f"""
WITH bars AS ({BARS_SQL}),
c AS (SELECT CAST(ts AS DATE) AS day, count(close) AS n FROM bars GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT d.day, coalesce(c.n, 0) AS n FROM d LEFT JOIN c USING (day)
"""


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL closes per calendar day, every day of the history present."""
    return profile.daily_counts(bars(spark, root), "ts", "close")


COUNTS_BY_DIMENSION_SQL = f"""
WITH bars AS (SELECT * FROM ({BARS_SQL}) WHERE close IS NOT NULL)
SELECT 'weekday' AS dimension, dayname(ts) AS value, count(*) AS n FROM bars GROUP BY 2
UNION ALL SELECT 'time', strftime(ts, '%H:%M:%S'), count(*) FROM bars GROUP BY 2
UNION ALL SELECT 'ticker', ticker, count(*) FROM bars GROUP BY 2
"""


def counts_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL closes counted by weekday name, by time of day and by ticker."""
    b = bars(spark, root)
    return profile.counts_by_dimensions(b, "close", {
        "weekday": cal.day_name("ts"),
        "time": cal.time_text("ts"),
        "ticker": F.col("ticker"),
    })


COUNT_HISTOGRAM_SQL = f"""
WITH bars AS ({BARS_SQL}),
c AS (SELECT ticker, count(close) AS c FROM bars GROUP BY ticker),
s0 AS (SELECT CAST(min(c) AS DOUBLE) AS lo0, CAST(max(c) AS DOUBLE) AS hi0 FROM c),
s AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s0),
b AS (SELECT CAST(least(9, floor((c.c - s.lo) * 10 / (s.hi - s.lo))) AS INT) AS bin FROM c, s),
g AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
bins AS (SELECT CAST(unnest(range(0, 10)) AS INT) AS bin)
SELECT bins.bin, s.lo + bins.bin * ((s.hi - s.lo) / 10) AS lower,
       s.lo + (bins.bin + 1) * ((s.hi - s.lo) / 10) AS upper, coalesce(g.n, 0) AS n_tickers
FROM bins CROSS JOIN s LEFT JOIN g ON g.bin = bins.bin
"""


def count_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of per-ticker non-NULL close counts."""
    counts = bars(spark, root).groupBy("ticker").agg(F.count("close").alias("c"))
    return profile.equal_width_histogram(counts, "c", bins, "n_tickers")


TOP_SERIES_BY_COUNT_SQL = f"""
WITH bars AS ({BARS_SQL}),
c AS (SELECT ticker, count(close) AS n FROM bars GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY n DESC, ticker) AS INT) AS rank, ticker, n
FROM c ORDER BY n DESC, ticker LIMIT 50
"""


def top_series_by_count(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The tickers with the most non-NULL closes, ranked."""
    counts = bars(spark, root).groupBy("ticker").agg(F.count("close").alias("n"))
    return profile.top_k(counts, "ticker", "n", k)


CALENDAR_FEATURES_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT ticker, ts, CAST(ts AS DATE) AS day, dayname(ts) AS day_name,
  CAST(hour(ts) * 3600 + minute(ts) * 60 + second(ts) AS INT) AS seconds,
  CAST(minute(ts) AS INT) AS minute, CAST(hour(ts) AS INT) AS hour, CAST(isodow(ts) - 1 AS INT) AS weekday,
  CAST(day(ts) AS INT) AS day_of_month, CAST(dayofyear(ts) AS INT) AS day_of_year,
  CAST(month(ts) AS INT) AS month, CAST(weekofyear(ts) AS INT) AS iso_week,
  CAST((isodow(ts) - 1) % 2 AS INT) AS even_day, CAST(floor((day(ts) - 1) / 7) + 1 AS INT) AS week_of_month
FROM bars
"""


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Date parts, day name, covariates and week-of-month flags for every bar."""
    b = bars(spark, root)
    cov = cal.covariates("ts")
    return b.select(
        "ticker", "ts", F.to_date("ts").alias("day"), cal.day_name("ts").alias("day_name"),
        cal.seconds_of_day("ts").alias("seconds"), cov["minute"].alias("minute"), cov["hour"].alias("hour"),
        cov["weekday"].alias("weekday"), cov["day"].alias("day_of_month"),
        cov["day_of_year"].alias("day_of_year"), cov["month"].alias("month"), cov["week"].alias("iso_week"),
        cal.even_day("ts").alias("even_day"), cal.week_of_month("ts").alias("week_of_month"))


# ---------------------------------------------------------------- regression targets

RESAMPLE_MEAN_SQL = f"""
SELECT ticker, date_trunc('hour', ts) AS bucket_start, avg(close) AS close_mean
FROM ({SESSION_FILTER_SQL}) GROUP BY 1, 2
"""


def resample_mean(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean close per ticker from session bars."""
    return resample.resample_mean(session_bars(spark, root), "ticker", "ts", "close")


REINDEX_REGULAR_GRID_SQL = f"""
WITH m AS ({RESAMPLE_MEAN_SQL}),
e AS (SELECT max(bucket_start) AS e FROM m),
s AS (SELECT ticker, min(bucket_start) AS s FROM m GROUP BY ticker),
g AS (SELECT ticker, unnest(generate_series(s, e, INTERVAL 1 HOUR)) AS bucket_start FROM s, e)
SELECT g.ticker, g.bucket_start, m.close_mean FROM g LEFT JOIN m USING (ticker, bucket_start)
"""


def reindex_regular_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's hourly mean close on a regular hourly grid up to the global last hour."""
    m = resample_mean(spark, root)
    return panel.regular_grid(m, "ticker", "bucket_start", ["close_mean"], "1 hour")


COMPACT_TIME_AXIS_SQL = f"""
WITH m AS (SELECT m.* FROM ({RESAMPLE_MEAN_SQL}) m JOIN instruments i ON i.ticker = m.ticker AND i.on_watchlist),
n AS (SELECT count(DISTINCT ticker) AS n FROM m),
k AS (SELECT bucket_start FROM m, n GROUP BY bucket_start, n.n HAVING count(close_mean) = n.n),
r AS (SELECT bucket_start, (min(bucket_start) OVER ()) + to_hours(CAST(row_number() OVER (ORDER BY bucket_start) - 1 AS BIGINT)) AS compact_ts FROM k)
SELECT m.ticker, m.bucket_start, r.compact_ts, m.close_mean FROM m JOIN r USING (bucket_start)
"""


def compact_time_axis(spark: SparkSession, root: str) -> DataFrame:
    """Hours where every watchlist ticker has a mean close, restamped as consecutive hours."""
    watch = _instruments(spark, root).filter("on_watchlist").select("ticker")
    m = resample_mean(spark, root).join(watch, "ticker", "left_semi")
    return panel.compact_axis(m, "ticker", "bucket_start", "close_mean", "compact_ts")


LAG_FEATURES_SQL = f"""
WITH h AS ({HOURLY_SQL}),
l AS (SELECT ticker, bucket_start, {", ".join(f"lag(close, {i}) OVER w AS shift_{i}" for i in range(1, N_LAGS + 1))}
      FROM h WINDOW w AS (PARTITION BY ticker ORDER BY bucket_start))
SELECT * FROM l WHERE {" AND ".join(f"shift_{i} IS NOT NULL" for i in range(1, N_LAGS + 1))}
"""


def lag_features(spark: SparkSession, root: str, n_lags: int = N_LAGS) -> DataFrame:
    """The previous ``n_lags`` hourly closes per ticker; incomplete rows dropped."""
    return windows.lag_features(hourly_bars(spark, root), "ticker", "bucket_start", "close", n_lags)


PRICE_FROM_RETURNS_SQL = f"""
WITH h AS ({HOURLY_SQL}),
r AS ({PCT_CHANGE_SQL}),
a AS (SELECT ticker, arg_max(close, bucket_start) AS anchor FROM h
      WHERE CAST(bucket_start AS DATE) < DATE '2025-11-01' GROUP BY ticker),
t AS (SELECT r.ticker, r.bucket_start, r.r_close, a.anchor FROM r JOIN a USING (ticker)
      WHERE CAST(r.bucket_start AS DATE) >= DATE '2025-11-01' AND CAST(r.bucket_start AS DATE) <= DATE '2025-11-07')
SELECT ticker, bucket_start,
  CASE WHEN r_close IS NOT NULL THEN anchor * product(1 + r_close) OVER (
       PARTITION BY ticker ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS price
FROM t
"""


def price_from_returns(spark: SparkSession, root: str) -> DataFrame:
    """Test-period prices compounded from each ticker's last training close."""
    h = hourly_bars(spark, root)
    anchors = (h.filter(F.to_date("bucket_start") < F.lit(TEST_START).cast("date"))
               .groupBy("ticker").agg(F.max_by("close", "bucket_start").alias("anchor")))
    returns = windows.pct_change(h.select("ticker", "bucket_start", "close"),
                                 "ticker", "bucket_start", ["close"])
    test = (returns.filter(_in_days("bucket_start", TEST_START, TEST_LAST, inclusive_end=True))
            .join(anchors, "ticker", "inner"))
    return (windows.compound_from_anchor(test, "ticker", "bucket_start", "r_close", "anchor")
            .select("ticker", "bucket_start", "price"))


# ---------------------------------------------------------------- composed preprocessing job

def prepare_panel(spark: SparkSession, root: str, causal: bool = False) -> DataFrame:
    """Interpolated hourly train and test panels for the watchlist tickers.

    Session filter, watchlist universe (a list is given, so no missing-share
    filter), hourly OHLCV, date split, alignment on each split's union of hours
    and per-split linear interpolation of every feature.  With ``causal``, gaps
    repeat the value before them instead, so that no hour knows a later one.
    """
    watch = _instruments(spark, root).filter("on_watchlist").select("ticker")
    h = resample.resample_ohlcv(session_bars(spark, root, (TRAIN_START, TEST_END)).join(watch, "ticker", "left_semi"))
    h = written(h.withColumn("volume", F.col("volume").cast("double"))
                .withColumn("split", split_column("bucket_start")).filter(F.col("split").isNotNull()), "hourly-bars")
    parts = []
    for name in ("train", "test"):
        part = h.filter(F.col("split") == name)
        aligned = panel.align_on_axis(part, "ticker", "bucket_start", list(FEATURES))
        if causal:
            order = windows.series_window("ticker", "bucket_start")
            filled = aligned.select("ticker", "bucket_start", *[windows.forward_fill(c, order).alias(c) for c in FEATURES])
        else:
            filled = windows.interpolate_linear(aligned, "ticker", "bucket_start", list(FEATURES))
        parts.append(filled.withColumn("split", F.lit(name)))
    out = parts[0].unionByName(parts[1])
    return out.select("split", "ticker", "bucket_start", *FEATURES)


PREPARE_PANEL_SQL = f"""
WITH s AS (SELECT s.* FROM ({SESSION_FILTER_SQL}) s JOIN instruments i ON i.ticker = s.ticker AND i.on_watchlist),
h AS (
  SELECT ticker, date_trunc('hour', ts) AS bucket_start,
         arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close, CAST(sum(volume) AS DOUBLE) AS volume
  FROM s GROUP BY 1, 2),
hs AS (
  SELECT *, CASE WHEN CAST(bucket_start AS DATE) < DATE '2025-11-01' THEN 'train' ELSE 'test' END AS split
  FROM h WHERE CAST(bucket_start AS DATE) >= DATE '2025-10-01' AND CAST(bucket_start AS DATE) <= DATE '2025-11-07'),
axis AS (SELECT DISTINCT split, bucket_start FROM hs),
t AS (SELECT DISTINCT split, ticker FROM hs),
p AS (
  SELECT t.split, t.ticker, axis.bucket_start, hs.open, hs.high, hs.low, hs.close, hs.volume,
         row_number() OVER (PARTITION BY t.split, t.ticker ORDER BY axis.bucket_start) AS pos
  FROM t JOIN axis ON axis.split = t.split
  LEFT JOIN hs ON hs.split = t.split AND hs.ticker = t.ticker AND hs.bucket_start = axis.bucket_start),
r AS (
  SELECT *,
  {", ".join(f'''last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER wa AS pp_{c},
  last_value({c} IGNORE NULLS) OVER wa AS pv_{c},
  last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER wd AS np_{c},
  last_value({c} IGNORE NULLS) OVER wd AS nv_{c}''' for c in FEATURES)}
  FROM p
  WINDOW wa AS (PARTITION BY split, ticker ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wd AS (PARTITION BY split, ticker ORDER BY bucket_start DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT split, ticker, bucket_start,
  {", ".join(f'''CASE WHEN {c} IS NOT NULL THEN {c} WHEN pv_{c} IS NULL THEN nv_{c} WHEN nv_{c} IS NULL THEN pv_{c}
       ELSE pv_{c} + (nv_{c} - pv_{c}) * ((pos - pp_{c}) / (np_{c} - pp_{c})) END AS {c}''' for c in FEATURES)}
FROM r
"""


def write_prepared_panel(spark: SparkSession, root: str, out: str) -> None:
    """Store the prepared panels partitioned by split, a manifest of tickers,
    bounds and settings, and one wide close table per split (CSV, a column
    per ticker)."""
    panel_df = prepare_panel(spark, root).persist()
    try:
        panel_df.write.mode("overwrite").partitionBy("split").parquet(f"{out}/panel")
        tickers = sorted(r.ticker for r in panel_df.select("ticker").distinct().collect())
        settings = {
            "tickers": tickers, "features": list(FEATURES), "frequency": "1 hour",
            "session": [SESSION_START, SESSION_END], "closed_weekdays": ["Saturday"],
            "train": [TRAIN_START, TRAIN_END, "end exclusive"], "test": [TEST_START, TEST_LAST, "end inclusive"],
            "fill": "linear by row position, ends nearest, per split",
        }
        import json
        spark.createDataFrame([(json.dumps(settings),)], "manifest string").coalesce(1) \
            .write.mode("overwrite").text(f"{out}/manifest")
        for name in ("train", "test"):
            wide = panel.wide_export(panel_df.filter(F.col("split") == name), "bucket_start", "ticker", "close",
                                     tickers)
            wide.write.mode("overwrite").option("header", True).csv(f"{out}/close_{name}")
    finally:
        panel_df.unpersist()
