"""Queries that replay a logged table as a stream and return the output table once all input is processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.plans.inputs import (
    read_all_bars,
    index_lines,
    read_bar_requests,
    stored_model,
)
from barloom.sources.scratch import scratch_path
from barloom.sources.tables import read_table
from barloom.streaming.bars import CleanBars, FeedQuality, QuoteBoard
from barloom.streaming.features import BarFeatures
from barloom.streaming.requests import RequestScoring
from barloom.streaming.runner import replay_as_stream
from barloom.streaming.signals import IndexSignals, ReleasedSignals
from barloom.streaming.weights import IndexWeights


def stream_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the cleaned bars, including late-arriving and corrected bars."""
    return CleanBars(spark, scratch_path(spark, "live")).catch_up(
        _replay_bar_feed(spark, data_dir)
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the latest quotes."""
    return QuoteBoard(spark, scratch_path(spark, "live")).catch_up(
        _replay_bar_feed(spark, data_dir)
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running data quality metrics for each series in the feed."""
    return FeedQuality(spark, scratch_path(spark, "live")).catch_up(
        _replay_bar_feed(spark, data_dir)
    )


def stream_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators for all bars added or affected by the feed."""
    return BarFeatures(
        read_all_bars(spark, data_dir), scratch_path(spark, "live")
    ).catch_up(_replay_bar_feed(spark, data_dir))


def stream_index_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the final signal for each index."""
    return _replay_index_signals(spark, data_dir).read()


def stream_symbol_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final per-symbol predictions used by the live signals, excluding symbols with no action."""
    predictions = (
        _replay_index_signals(spark, data_dir).calls().filter("action IS NOT NULL")
    )
    return predictions.select("symbol", "bar_ts", "action", "confidence", "newest_ts")


def stream_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of each index's signal at every live refresh."""
    return _replay_index_signals(spark, data_dir).history()


def stream_released_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal audit trail with the logged model promotions and rollbacks applied."""
    load_lines = partial(index_lines, spark, data_dir)
    releases = read_table(spark, data_dir, "model_releases")
    stored_bars = read_all_bars(spark, data_dir)
    initial_model = stored_model(spark, data_dir)
    signals = ReleasedSignals(
        stored_bars, load_lines, initial_model, releases, scratch_path(spark, "live")
    )
    signals.catch_up(_replay_bar_feed(spark, data_dir))
    return signals.history()


def stream_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the holdings pages and return the final weights for each index."""
    weights = IndexWeights(
        read_table(spark, data_dir, "fallback_weights"), scratch_path(spark, "live")
    )
    return weights.catch_up(_replay_table(spark, data_dir, "holdings_pages", "page_id"))


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of bar requests and return hourly response counts."""
    scoring = RequestScoring(
        spark, lambda: stored_model(spark, data_dir), scratch_path(spark, "live")
    )
    return scoring.catch_up(
        replay_as_stream(
            read_bar_requests(spark, data_dir), "bar_requests", "request_id"
        )
    )


def _replay_index_signals(spark: SparkSession, data_dir: str) -> IndexSignals:
    load_lines = partial(index_lines, spark, data_dir)
    load_model = partial(stored_model, spark, data_dir)
    signals = IndexSignals(
        read_all_bars(spark, data_dir),
        load_lines,
        load_model,
        scratch_path(spark, "live"),
    )
    signals.catch_up(_replay_bar_feed(spark, data_dir))
    return signals


def _replay_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_table(spark, data_dir, "bar_feed", "delivery_id")


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str, arrival_col: str
) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table_name), table_name, arrival_col
    )
