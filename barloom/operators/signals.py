"""Aggregate per-symbol actions into one weighted sentiment score (``wss``) and signal per index.

``index_weights`` holds the loaded index weight entries, and ``predictions`` holds at most one ``action`` per
``symbol``. Confidence is reported but does not affect the score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from barloom.functions import actions, numbers, times
from barloom.operators.joins import lookup_join
from barloom.operators.ordered import last_row, numbered
from barloom.operators.slices import Ordering
from barloom.params import SignalParams

CONTRIBUTION_COLUMNS = (
    "line_no",
    "symbol",
    "action",
    "confidence",
    "weight",
    "score",
    "contrib",
)


def with_contribution(constituent_actions: DataFrame) -> DataFrame:
    """Add ``score`` and ``contrib`` to each index entry, replacing null weights with 0."""
    weighted = constituent_actions.withColumn("weight", coalesce("weight", lit(0.0)))
    scored = weighted.withColumn("score", actions.action_score(col("action")))
    return scored.withColumn("contrib", expr("score * weight"))


def compute_contributions(
    predictions: DataFrame, index_weights: DataFrame
) -> DataFrame:
    """Compute the contribution of each index entry that has a prediction. A symbol listed twice counts twice."""
    return with_contribution(lookup_join(index_weights, predictions, "symbol"))


def with_signal(
    scores: DataFrame, thresholds: SignalParams = SignalParams()
) -> DataFrame:
    """Add the trading ``signal`` derived from ``wss``."""
    return scores.withColumn("signal", actions.trading_signal(col("wss"), thresholds))


def index_signals(
    predictions: DataFrame,
    index_weights: DataFrame,
    thresholds: SignalParams = SignalParams(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per index with ``wss``, ``signal``, ``n`` (scored entries) and ``num_symbols`` (scored or not).

    ``by`` lists extra join and grouping keys, for processing several sets of predictions and weights separately.
    """
    contributions = with_contribution(
        lookup_join(
            index_weights,
            predictions.select(*by, "symbol", "action"),
            [*by, "symbol"],
            "left",
        )
    )
    scores = contributions.groupBy(*by, "index_id").agg(
        actions.weighted_sentiment("contrib").alias("wss"),
        count("action").alias("n"),
        count_distinct("symbol").alias("num_symbols"),
    )
    return with_signal(scores, thresholds).select(
        *by, "index_id", "wss", "signal", "n", "num_symbols"
    )


def with_weight_rank(
    contributions: DataFrame, keys: tuple[str, ...] = ("index_id",)
) -> DataFrame:
    """Add ``weight_rank``, ranking each group's contributions by descending weight."""
    weight_desc_ordering = Ordering(keys, ("_lightness", "symbol", "line_no"))
    ranked = numbered(
        contributions.withColumn("_lightness", 0.0 - col("weight")),
        weight_desc_ordering,
        "weight_rank",
    )
    return ranked.withColumn("weight_rank", col("weight_rank").cast("int")).drop(
        "_lightness"
    )


def format_prediction_cards(contributions: DataFrame) -> DataFrame:
    """Format contributions as report text, independent of the system locale and time zone."""
    return contributions.select(
        "index_id",
        "line_no",
        "symbol",
        actions.action_text(col("action")).alias("action_text"),
        actions.polarity(col("action")).alias("polarity"),
        numbers.format_percent(col("confidence")).alias("confidence_text"),
        numbers.format_percent(col("weight")).alias("weight_text"),
        numbers.format_fixed(col("contrib"), 3).alias("contrib_text"),
        times.exchange_iso(col("bar_ts")).alias("scored_at_text"),
    )


def action_distribution(predictions: DataFrame, index_weights: DataFrame) -> DataFrame:
    """Compute sentiment breadth: the count and share of each index's distinct scored symbols by action."""
    constituent_actions = lookup_join(
        index_weights.select("index_id", "symbol").distinct(),
        predictions.select("symbol", "action"),
        "symbol",
    )
    counts = constituent_actions.groupBy("index_id", "action").agg(
        count("*").alias("n_symbols")
    )
    return counts.withColumn(
        "share", expr("n_symbols / sum(n_symbols) OVER (PARTITION BY index_id)")
    )


def logged_index_signals(
    prediction_log: DataFrame,
    index_weights: DataFrame,
    thresholds: SignalParams = SignalParams(),
) -> DataFrame:
    """Compute one signal per external model and index.

    Uses each model's latest logged prediction per symbol, even if its action is unrecognized.
    """
    latest_records = last_row(
        prediction_log,
        Ordering(("model_name", "symbol"), ("bar_ts", "logged_at", "prediction_id")),
    )
    predictions = latest_records.select(
        "model_name", "symbol", col("predicted_action").alias("action")
    )
    scores = (
        compute_contributions(predictions, index_weights)
        .groupBy("model_name", "index_id")
        .agg(
            count("*").alias("n"),
            (count("*") - count_if(col("action").isin(*actions.ACTIONS))).alias(
                "n_unknown"
            ),
            actions.weighted_sentiment("contrib").alias("wss"),
        )
    )
    return with_signal(scores, thresholds)
