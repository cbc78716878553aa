"""Market-bar jobs against their SQL statements, at the 0.01 scale."""

import pytest

from compare import assert_same, duck
from conftest import data_dir
from tidemark.plans import market

CASES = [
    ("ingest_ticker_files", market.ingest_ticker_files, market.INGEST_TICKER_FILES_SQL),
    ("audit_source_files", market.audit_source_files, market.AUDIT_SOURCE_FILES_SQL),
    ("session_filter", market.session_filter, market.SESSION_FILTER_SQL),
    ("resample_ohlcv", market.resample_ohlcv, market.RESAMPLE_OHLCV_SQL),
    ("quarantine_price_spikes", market.quarantine_price_spikes, market.QUARANTINE_PRICE_SPIKES_SQL),
    ("weekly_ohlcv", market.weekly_ohlcv, market.WEEKLY_OHLCV_SQL),
    ("pct_change", market.pct_change, market.PCT_CHANGE_SQL),
    ("select_universe", market.select_universe, market.SELECT_UNIVERSE_SQL),
    ("null_ratio_filter", market.null_ratio_filter, market.NULL_RATIO_FILTER_SQL),
    ("coverage_filter", market.coverage_filter, market.COVERAGE_FILTER_SQL),
    ("pivot_panel", market.pivot_panel, market.PIVOT_PANEL_SQL),
    ("interpolate_linear", market.interpolate_linear, market.INTERPOLATE_LINEAR_SQL),
    ("split_by_date", market.split_by_date, market.SPLIT_BY_DATE_SQL),
    ("attach_sector", market.attach_sector, market.ATTACH_SECTOR_SQL),
    ("sector_share", market.sector_share, market.SECTOR_SHARE_SQL),
    ("profile_table", market.profile_table, market.PROFILE_TABLE_SQL),
    ("daily_counts", market.daily_counts, market.DAILY_COUNTS_SQL),
    ("counts_by_dimension", market.counts_by_dimension, market.COUNTS_BY_DIMENSION_SQL),
    ("count_histogram", market.count_histogram, market.COUNT_HISTOGRAM_SQL),
    ("top_series_by_count", market.top_series_by_count, market.TOP_SERIES_BY_COUNT_SQL),
    ("calendar_features", market.calendar_features, market.CALENDAR_FEATURES_SQL),
    ("resample_mean", market.resample_mean, market.RESAMPLE_MEAN_SQL),
    ("reindex_regular_grid", market.reindex_regular_grid, market.REINDEX_REGULAR_GRID_SQL),
    ("compact_time_axis", market.compact_time_axis, market.COMPACT_TIME_AXIS_SQL),
    ("lag_features", market.lag_features, market.LAG_FEATURES_SQL),
    ("price_from_returns", market.price_from_returns, market.PRICE_FROM_RETURNS_SQL),
    ("prepare_panel", market.prepare_panel, market.PREPARE_PANEL_SQL),
]


# These select nothing at the 0.01 scale (no ticker is complete enough), so
# they are checked on the 0.1 tables where they keep rows.
LARGER = {"null_ratio_filter", "compact_time_axis"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, job, sql):
    path = data_dir("sf0.1" if name in LARGER else "sf0.01")
    n = assert_same(job(spark, path), duck(path), sql)
    assert n > 0


def test_skipped_files_match_sql(spark):
    path = data_dir("sf0.01")
    assert assert_same(market.skipped_bar_files(spark, path), duck(path), market.SKIPPED_BAR_FILES_SQL) > 0
