"""Queries on the bar store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import ingestion
from barloom.jobs.bar_store import SeriesStore, upsert_feed
from barloom.operators import bars, quality, quotes
from barloom.plans.inputs import read_all_bars
from barloom.sources.scratch import scratch_path
from barloom.sources.tables import OHLCV_COLUMNS, SERIES_KEY, read_tables

_SEQUENCED_COLUMNS = ("bar_id", *bars.BAR_KEY, "local_ts", "seq", *OHLCV_COLUMNS)


def clean_session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, in-session bars with exchange-local timestamps and per-series sequence numbers."""
    clean_bars = bars.with_sequence_number(
        bars.session_bars(read_all_bars(spark, data_dir))
    )
    return bars.with_local_time(clean_bars).select(*_SEQUENCED_COLUMNS)


def symbol_history(
    spark: SparkSession, data_dir: str, symbol: str = "zuvqo", interval: str = "1h"
) -> DataFrame:
    """Return all stored bars for one symbol and interval, numbered chronologically."""
    return bars.get_symbol_history(
        read_all_bars(spark, data_dir), symbol, interval
    ).select(*_SEQUENCED_COLUMNS)


def stored_symbol_history(
    spark: SparkSession, data_dir: str, symbol: str = "zuvqo", interval: str = "1h"
) -> DataFrame:
    """Write all bars to a store and read back one symbol's history using partition pruning."""
    store = SeriesStore(spark, scratch_path(spark, "store"))
    store.seed(read_all_bars(spark, data_dir))
    return bars.get_symbol_history(store.read(symbol), symbol, interval).select(
        *_SEQUENCED_COLUMNS
    )


def retain_recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy: keep the latest 220 hourly or 820 five-minute bars within a 60-day window."""
    return bars.apply_retention(read_all_bars(spark, data_dir)).select(
        "bar_id", *bars.BAR_KEY, "age_rank", *OHLCV_COLUMNS
    )


def replace_refreshed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each successfully downloaded series in full and return the store's contents."""
    stored_bars, frames = read_tables(spark, data_dir, "bars", "provider_frames")
    store = ingestion.refresh_store(stored_bars, frames, scratch_path(spark, "store"))
    return bars.with_sequence_number(store.read()).select(
        *SERIES_KEY, "seq", "origin", "bar_ts", *OHLCV_COLUMNS
    )


def upsert_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored history, keeping the latest version per series and timestamp."""
    return upsert_feed(
        *read_tables(spark, data_dir, "bars", "bar_feed"), scratch_path(spark, "upsert")
    )


def export_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export complete bars to CSV with exchange-local timestamps and read them back."""
    return ingestion.export_bars(
        read_all_bars(spark, data_dir), scratch_path(spark, "export")
    )


def stored_bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, shortfall, duplicate timestamps and out-of-session bars for each stored series."""
    return quality.compute_series_quality(read_all_bars(spark, data_dir))


def bar_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each series lags behind the latest bar of its interval, and when its next bar is due."""
    return quality.compute_freshness(read_all_bars(spark, data_dir))


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and volume for each series, with the change from the previous bar."""
    return quotes.latest_quotes(read_all_bars(spark, data_dir))
