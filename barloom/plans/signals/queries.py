"""Queries that aggregate per-symbol actions into index signals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from barloom.operators import performance, quotes, signals
from barloom.operators.scoring import (
    to_backtest_calls,
    forecast_calls,
    predict_per_symbol,
    score_history,
)
from barloom.plans.inputs import (
    read_all_bars,
    read_hourly_bars,
    index_lines,
    read_index_lines,
    stored_model,
)
from barloom.sources.scratch import materialize, scratch_path
from barloom.sources.tables import read_table, read_tables


def wss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored holding's contribution to its index signal, ranked by descending weight."""
    contributions = materialize(
        signals.compute_contributions(
            _predict_hourly(spark, data_dir), index_lines(spark, data_dir)
        )
    )
    return signals.with_weight_rank(contributions).select(
        "index_id", *signals.CONTRIBUTION_COLUMNS, "weight_rank"
    )


def formatted_prediction_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each scored holding's signal contribution as report text."""
    return signals.format_prediction_cards(
        signals.compute_contributions(
            _predict_hourly(spark, data_dir), index_lines(spark, data_dir)
        )
    )


def action_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each index's constituents by predicted action."""
    return signals.action_distribution(
        _predict_hourly(spark, data_dir), read_index_lines(spark, data_dir)
    )


def logged_index_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute index signals from each external model's logged predictions."""
    return signals.logged_index_signals(
        read_table(spark, data_dir, "prediction_log"), index_lines(spark, data_dir)
    )


def momentum_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constituent's weight and its action under the price momentum rule."""
    return quotes.with_momentum_actions(
        quotes.get_constituent_quotes(
            read_all_bars(spark, data_dir), index_lines(spark, data_dir)
        )
    )


def dashboard_rule_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's stance and futures signal from the price momentum rule, for use when no model exists."""
    return quotes.compute_rule_signal(
        quotes.get_constituent_quotes(
            read_all_bars(spark, data_dir), index_lines(spark, data_dir)
        )
    )


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each index's volatility by the magnitude of its constituents' latest price changes."""
    return quotes.risk_metrics(
        quotes.get_constituent_quotes(
            read_all_bars(spark, data_dir), read_index_lines(spark, data_dir)
        )
    )


def change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each index's latest constituent price changes, using ten equal-width bins."""
    return quotes.change_histogram(
        quotes.get_constituent_quotes(
            read_all_bars(spark, data_dir), read_index_lines(spark, data_dir)
        )
    )


def _predict_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_per_symbol(
        read_hourly_bars(spark, data_dir), stored_model(spark, data_dir)
    )
