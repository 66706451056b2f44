"""Column expressions for assigning the five trading actions and converting them to scores and signals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from barloom.params import LabelParams, SignalParams

# The score each action contributes to an index, ordered from most bearish to most bullish.
ACTION_SCORES = {"strong_sell": -2, "sell": -1, "hold": 0, "buy": 1, "strong_buy": 2}
ACTIONS = tuple(ACTION_SCORES)
# Price change thresholds, in percent, for the momentum rule's regular and strong actions.
MOMENTUM_BOUNDS = (0.5, 2.0)


def label_action(next_return: Column, thresholds: LabelParams | Column) -> Column:
    """Bin the next-bar return into an action label. Bins are right-closed; null input returns null.

    For per-row thresholds, pass a struct column with the fields of ``LabelParams``.
    """
    return (
        when(next_return <= -thresholds.threshold_t2, "strong_sell")
        .when(next_return <= -thresholds.threshold_t1, "sell")
        .when(next_return <= thresholds.threshold_t1, "hold")
        .when(next_return <= thresholds.threshold_t2, "buy")
        .when(next_return.isNotNull(), "strong_buy")
    )


def momentum_action(change_pct: Column) -> Column:
    """Map a percentage price change to a rule-based action. Thresholds are exclusive; null maps to 'hold'."""
    weak_threshold, strong_threshold = MOMENTUM_BOUNDS
    return (
        when(change_pct > strong_threshold, "strong_buy")
        .when(change_pct > weak_threshold, "buy")
        .when(change_pct < -strong_threshold, "strong_sell")
        .when(change_pct < -weak_threshold, "sell")
        .otherwise("hold")
    )


def action_score(action: Column) -> Column:
    """Map an action to its score from -2 to 2. Unknown or null actions score 0."""
    return coalesce(_lookup_by_action(action, ACTION_SCORES), lit(0))


def polarity(action: Column) -> Column:
    """Return 'positive' for buy actions, 'negative' for sell actions and 'neutral' otherwise."""
    score = action_score(action)
    return when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def action_text(action: Column) -> Column:
    """Format an action as a display label, such as 'Strong Buy'."""
    return _lookup_by_action(
        action, {name: name.replace("_", " ").title() for name in ACTIONS}
    )


def weighted_sentiment(contribution: Column | str) -> Column:
    """Sum contributions into a score, rounded so that summation order cannot push it across a threshold."""
    return sentiment_score(F.sum(contribution))


def sentiment_score(total: Column) -> Column:
    """Round a pre-aggregated contribution total to a sentiment score, treating null as 0."""
    return F.round(coalesce(total, lit(0.0)), 12)


def trading_signal(score: Column, thresholds: SignalParams) -> Column:
    """Map a weighted sentiment score to a futures trading signal."""
    return (
        when(score >= thresholds.buy, "BUY /NQ")
        .when(score <= thresholds.sell, "SELL /NQ")
        .otherwise("HOLD")
    )


def stance_confidence(stance: Column) -> Column:
    """Return 'Low' confidence for a neutral market stance and 'High' otherwise."""
    return when(stance == "NEUTRAL", "Low").otherwise("High")


def _lookup_by_action(action: Column, mapping: dict[str, int | str]) -> Column:
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]), action
    )
