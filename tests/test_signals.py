"""Tests for scoring, index signals, signal reports and signal history."""

import gzip
import json
import math

import pytest
from pyspark.sql.functions import lit
from barloom.models.bundle import ModelBundle
from barloom.models.linear import LinearClassifier, load_stage_bundle
from barloom.operators import quotes, scoring, signals
from barloom.operators.datasets import select_scoring_rows
from barloom.operators.weights import normalize_weights
from barloom.sources.reports import from_records
from tests.payloads import arrivals
from tests.support import (
    make_bars_table,
    make_bars,
    table,
    make_weights_table,
)

RISING = range(100, 125)
FALLING = range(125, 100, -1)


def test_weight_normalization_includes_unscored_constituents(spark):
    records = [
        {"symbol": symbol, "action": action}
        for symbol, action in zip("ABC", ("buy", "hold", "strong_buy"))
    ]
    weights_by_index = {
        1: [("A", 0.40), ("B", 0.35), ("C", 0.25)],
        2: [("a", 40.0), ("B", 35.0), ("UNSCORED", 25.0)],
        3: [("A", 0.1), ("a", 0.2), ("A", 0.2), (None, 0.5), ("C", float("nan"))],
        4: [(" A", 1.0)],
    }
    predictions_df = from_records(spark, records, "symbol string, action string")
    assert sorted(
        signals.index_signals(
            predictions_df,
            normalize_weights(make_weights_table(spark, weights_by_index)),
        ).collect()
    ) == [
        (1, 0.9, "BUY /NQ", 3, 3),
        (2, 0.4, "HOLD", 2, 3),
        (3, 0.5, "BUY /NQ", 4, 2),
        (4, 0.0, "HOLD", 0, 1),
    ]


def test_rule_signal_is_neutral_at_exact_threshold(spark):
    bars_df = make_bars_table(
        spark,
        make_bars([100, 101], "UP"),
        make_bars([100], "ONE"),
        make_bars([0, 5], "ZERO"),
    )
    weights_df = normalize_weights(
        make_weights_table(
            spark, {1: [("UP", 1.0), ("ONE", 0.5), ("ZERO", 0.5)], 2: [("UP", 1.0)]}
        )
    )
    assert sorted(
        quotes.compute_rule_signal(
            quotes.get_constituent_quotes(bars_df, weights_df)
        ).collect()
    ) == [
        (1, 3, 0.5, "NEUTRAL", "HOLD /NQ", "Low"),
        (2, 1, 1.0, "BULLISH", "LONG /NQ", "High"),
    ]


def test_scoring_accepts_custom_classifier_and_breaks_ties_alphabetically(spark):
    class UniformClassifier:
        classes = ("sell", "hold")

        def with_probabilities(self, df):
            return df.withColumn("probabilities", lit([0.5, 0.5]))

    row = scoring.predict_per_symbol(
        make_bars_table(spark, make_bars(RISING)), ModelBundle(UniformClassifier())
    ).first()
    assert (row.bar_id, row.action, row.confidence, row.p_sell, row.p_buy) == (
        24,
        "hold",
        0.5,
        0.5,
        0,
    )


def test_inputs_follow_training_feature_order_with_one_hot_symbols(spark):
    classifier = LinearClassifier(
        ["sym_B", "volume", "sym_A"], ["hold"], [0], [[0, 0, 0]]
    )
    aligned_df = classifier.aligned_inputs(
        select_scoring_rows(
            make_bars_table(spark, make_bars(RISING, "A"), make_bars(RISING, "UNSEEN"))
        )
    )
    assert [row[2:] for row in sorted(aligned_df.collect())] == [
        (bar_id, name, value)
        for bar_id, values in ((24, (0, 1000, 1)), (49, (0, 1000, 0)))
        for name, value in zip(classifier.feature_columns, values)
    ]


def test_missing_production_model_raises_lookup_error(spark):
    with pytest.raises(LookupError, match="no Production model"):
        load_stage_bundle(table(spark, "model_bundles", []))
