"""Tests for the forward returns of historical signals."""

import pytest

from barloom.operators import ordered
from barloom.operators.performance import compute_period_returns
from barloom.operators.weights import normalize_weights
from tests.support import make_bars_table, make_bars, make_weights_table


def test_prices_and_predictions_share_one_as_of_lookup(spark, monkeypatch):
    lookup_calls = []
    original_lookup = ordered.as_seen_by
    monkeypatch.setattr(
        ordered,
        "as_seen_by",
        lambda *args, **kwargs: lookup_calls.append(1)
        or original_lookup(*args, **kwargs),
    )
    bars_df = make_bars_table(
        spark, make_bars([100, 100, 110, 99], "AAA"), make_bars([10, 10, 12], "BBB")
    )
    predictions_df = bars_df.filter("bar_id = 2").selectExpr(
        "symbol", "bar_ts AS available_at", "bar_id", "'strong_buy' AS action"
    )
    weights_df = normalize_weights(
        make_weights_table(spark, {1: [("AAA", 0.5), ("BBB", 0.5)]})
    )
    periods = (
        compute_period_returns(predictions_df, bars_df, weights_df)
        .orderBy("signal_ts")
        .collect()
    )
    assert [(row.signal, row.num_symbols) for row in periods] == [("BUY /NQ", 1)] * 2
    assert [row.period_return for row in periods] == pytest.approx([0.15, -0.05])
    assert len(lookup_calls) == 1
