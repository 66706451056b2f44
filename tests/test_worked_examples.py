"""Tests for named queries on small tables with hand-calculated expected results."""

import math
import uuid
from dataclasses import replace
from datetime import date, timedelta

import pytest

from barloom.models.bundle import PRODUCTION, STAGING
from barloom.models.linear import bundle_to_row
from barloom.params import FeatureParams, LabelParams
from barloom.plans.catalog import discover_queries
from tests.support import (
    MARKET_OPEN,
    bar,
    make_bars,
    table,
    trend_model,
    make_weights_table,
    with_ids,
)

pytestmark = pytest.mark.usefixtures("standard_slices")

FLAT_CLOSES = [100.0] * 20
RISING = range(100, 125)
FALLING = range(125, 100, -1)
# After the warm-up: up, down, flat, up and flat, at minutes 20 to 24.
VOLATILE_CLOSES = [*FLAT_CLOSES, 110.0, 99.0, 99.0, 100.0, 100.0]
ID_COLUMNS = {
    "bars": "bar_id",
    "lookup_requests": "request_id",
    "prediction_log": "prediction_id",
}


def at_minute(minute):
    return MARKET_OPEN + timedelta(minutes=minute)


def make_contrarian_model(version, **overrides):
    """Build a model that predicts sell after a rise and buy after a fall."""
    reversed_classifier = replace(
        trend_model().classifier, classes=["sell", "hold", "buy"]
    )
    return replace(
        trend_model(), classifier=reversed_classifier, version=version, **overrides
    )


def make_prediction(action, minute, symbol="AAA", **overrides):
    defaults = {
        "model_name": "m",
        "symbol": symbol,
        "bar_ts": at_minute(minute),
        "logged_at": at_minute(minute),
        "confidence": 0.5,
    }
    return defaults | {"predicted_action": action} | overrides


def make_bars_from_returns(**returns_pct):
    return [
        row
        for symbol, return_pct in returns_pct.items()
        for row in make_bars([100, 100 + return_pct], symbol)
    ]


def make_equal_weights(symbols):
    return [(symbol, 1.0) for symbol in symbols]


@pytest.fixture
def run(spark, tmp_path):
    """Write the input tables and the trend model, run a query, and return its sorted rows with doubles rounded."""

    def run_query(query_name, *columns, indices=None, staging=None, **records_by_table):
        data_dir = tmp_path / uuid.uuid4().hex
        tables = {
            name: table(spark, name, with_ids(rows, ID_COLUMNS.get(name, "id")))
            for name, rows in records_by_table.items()
        }
        models_by_stage = {PRODUCTION: trend_model(), STAGING: staging or trend_model()}
        production_df, staging_df = (
            bundle_to_row(spark, model, stage, MARKET_OPEN)
            for stage, model in models_by_stage.items()
        )
        tables |= {
            "model_bundles": production_df.union(staging_df),
            "index_weights": make_weights_table(spark, indices or {}),
        }
        for name, rows in tables.items():
            rows.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
        result_df = discover_queries()[query_name](spark, str(data_dir)).select(
            *columns or "*"
        )
        rows = result_df.orderBy(result_df.columns).collect()
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def test_change_histogram(run):
    indices = {
        1: make_equal_weights("AaBCD"),
        2: make_equal_weights("B"),
        3: make_equal_weights("Z"),
    }
    bins = run(
        "change_histogram",
        bars=make_bars_from_returns(A=-50, B=-25, C=25, D=50),
        indices=indices,
    )
    assert len(bins) == 20
    non_empty_bins = [row for row in bins if row[-1]]
    assert non_empty_bins[:4] == [
        (1, 1, -50, -40, 1),
        (1, 3, -30, -20, 1),
        (1, 8, 20, 30, 1),
        (1, 10, 40, 50, 1),
    ]
    assert non_empty_bins[4:] == [(2, 1, -25, -25, 1)]


def test_risk_metrics_have_strict_bounds_and_skip_unpriced_symbols(run):
    indices = {
        1: make_equal_weights("AaZ"),
        2: make_equal_weights("B"),
        3: make_equal_weights("CD"),
        4: make_equal_weights("D"),
        5: make_equal_weights("Z"),
    }
    assert run(
        "risk_metrics",
        bars=make_bars_from_returns(A=1, B=-3, C=-8, D=0.5, Z=-100),
        indices=indices,
    ) == [
        (1, 1, 1, 1, None),
        (2, 1, 3, 3, None),
        (3, 2, 4.25, 8, "high"),
        (4, 1, 0.5, 0.5, "low"),
    ]


def test_action_distribution_counts_each_scored_symbol_once(run):
    bars = [
        *make_bars(RISING, "A"),
        *make_bars(RISING, "B"),
        *make_bars(RISING, "C"),
        *make_bars(FALLING, "D"),
        bar(symbol="E"),
    ]
    distribution = run(
        "action_distribution", bars=bars, indices={1: make_equal_weights("AaBCDE")}
    )
    assert distribution == [(1, "buy", 3, 0.75), (1, "sell", 1, 0.25)]


def test_prediction_cards(run):
    bars = make_bars(FALLING, "A") + make_bars([7] * 22, "B")
    weights = [("a", 0.0125), ("B", -0.25), ("C", 1.2375)]
    assert run("formatted_prediction_cards", bars=bars, indices={1: weights}) == [
        (
            1,
            1,
            "A",
            "Sell",
            "negative",
            "100.0%",
            "1.3%",
            "-0.013",
            "2025-01-06T09:53:00-05:00",
        ),
        (
            1,
            2,
            "B",
            "Hold",
            "neutral",
            "33.6%",
            "-25.0%",
            "0.000",
            "2025-01-06T09:50:00-05:00",
        ),
    ]


def test_logged_signals_use_latest_prediction_regardless_of_action(run):
    log = [
        make_prediction("sell", 1, "A", logged_at=at_minute(9)),
        make_prediction("strong_buy", 2, "A"),
    ]
    log += [make_prediction("buy", 1, "B"), make_prediction(None, 1, "B")]
    log += [
        make_prediction("BUY", 1, "C"),
        make_prediction("sell", 1, "d"),
        make_prediction("sell", 1, "A", model_name="n"),
    ]
    signals = run(
        "logged_index_signals",
        prediction_log=log,
        indices={1: make_equal_weights("aBCd")},
    )
    assert signals == [("m", 1, 3, 2, 0.5, "BUY /NQ"), ("n", 1, 1, 0, -0.25, "HOLD")]


def test_shadow_comparison_counts_only_bars_after_longer_warm_up(run):
    staging_model = make_contrarian_model(8, feature_params=FeatureParams(window_bb=22))
    action_pairs = run(
        "staging_shadow_comparison",
        bars=make_bars(VOLATILE_CLOSES, "A") + make_bars(RISING, "B"),
        staging=staging_model,
    )
    assert action_pairs == [("buy", "sell", 3, 2, 0.75), ("hold", "hold", 1, 1, 0.25)]


def test_release_review(spark, run):
    def make_release(release_id, minute, model):
        bundle_record = (
            bundle_to_row(spark, model, STAGING, MARKET_OPEN)
            .first()
            .asDict(recursive=True)
        )
        return bundle_record | {
            "release_id": release_id,
            "released_at": at_minute(minute),
        }

    # A rise of about 1% is labelled strong_buy with the default thresholds, but buy with these.
    custom_label_model = replace(
        trend_model(), version=9, label_params=LabelParams(0.001, 0.5)
    )
    releases = [
        make_release(4, 0, make_contrarian_model(8)),
        make_release(2, 22, custom_label_model),
        make_release(3, 22, custom_label_model),
    ]
    feed = [bar(125.0, at_minute(25), sent_at=MARKET_OPEN, delivery_id=1)]
    assert run(
        "live_release_review",
        bars=make_bars(RISING),
        bar_feed=feed,
        model_releases=releases,
    ) == [
        (2, 9, 8, 0, 0, None, None, False),
        (3, 9, 9, 3, 0, 1, 1, False),
        (4, 8, 7, 2, 2, 0, 0, True),
    ]


def make_volume_spike_bars(symbol, start=MARKET_OPEN):
    """Build a flat series that yields ten labelled bars, the last three with higher volume."""
    return make_bars([5] * 27, symbol, start) + make_bars(
        [5] * 4, symbol, start + timedelta(minutes=27), volume=2000.0
    )


def test_class_balance(run):
    # Most returns are about 1%, so the thresholds are close to that and doublings and halvings get strong labels.
    closes = [*[100, 101] * 10, 100, 200, 400, 800, 400, 400]
    assert run(
        "class_balance", bars=make_bars(closes, "A") + make_bars(closes, "B")
    ) == [
        ("test", "hold", 2, 2, 1, 1),
        ("train", "strong_buy", 6, 2, 0.75, round(2 / 3, 9)),
        ("train", "strong_sell", 2, 2, 0.25, 2),
    ]


def test_freshness_counts_incomplete_bars_and_rounds_down(run):
    bars = [
        bar(symbol="A"),
        bar(None, at_minute(1.01), "B"),
        bar(symbol="B", bar_interval="5m"),
        bar(at=None, symbol="C"),
    ]
    assert run("bar_freshness", bars=bars) == [
        ("A", "1h", at_minute(0), at_minute(1.01), 60, at_minute(60)),
        ("B", "1h", at_minute(1.01), at_minute(1.01), 0, at_minute(61.01)),
        ("B", "5m", at_minute(0), at_minute(0), 0, at_minute(0)),
        ("C", "1h", None, at_minute(1.01), None, None),
    ]


def test_universe_is_limited_to_first_ten_weight_rows_including_nulls_and_duplicates(
    run,
):
    bars = [
        bar(math.nan, symbol="A"),
        bar(symbol="A", bar_interval="5m"),
        bar(symbol="B"),
        bar(symbol="C"),
    ]
    indices = {
        1: make_equal_weights([None, *"a" * 8, "B"]) + [("C", 99.0)],
        2: make_equal_weights("A"),
    }
    universe = run(
        "universe_bars", "bar_id", "close_px", "n_indices", bars=bars, indices=indices
    )
    assert universe == [(1, None, 2), (3, 100, 1)]


def test_missing_symbols(run):
    bars = [bar(None, symbol="A"), bar(symbol="B", bar_interval="5m")]
    weights = [("a", 4.0), ("b", 1.0), ("A ", None), (None, 3.0), ("B", 2.0)]
    assert run("missing_symbols", bars=bars, indices={1: weights}) == [
        (1, "A ", 3, 0),
        (1, "B", 2, 0.3),
    ]


def test_retention_includes_sixtieth_day_and_counts_duplicates(run):
    cutoff = at_minute(899) - timedelta(days=60)
    bars = [
        bar(at=cutoff, symbol="OLD"),
        bar(at=cutoff - timedelta(seconds=1), symbol="OLD"),
        bar(None, at_minute(9999)),
    ]
    bars += [bar(symbol="H")] * 300 + make_bars([1] * 900, "M", bar_interval="5m")
    retained_rows = run("retain_recent_bars", "bar_id", "age_rank", bars=bars)
    assert retained_rows == [
        (1, 1),
        *zip(range(84, 304), range(220, 0, -1)),
        *zip(range(384, 1204), range(820, 0, -1)),
    ]


def test_forecast_newest_bar(run):
    bars = [*make_bars([*FLAT_CLOSES, 110, 99]), *make_bars(FLAT_CLOSES, "SHORT")]
    forecasts = run(
        "forecast_newest_bar", "symbol", "bar_ts", "action", "timestamp_next", bars=bars
    )
    assert forecasts == [("AAA", at_minute(21), "sell", at_minute(81))]


def test_bundle_dataset(run):
    staging_model = make_contrarian_model(
        9,
        feature_params=FeatureParams(2, 3, 3, 3, 3, 3),
        label_params=LabelParams(0.05, 0.5),
    )
    columns = ("bar_id", "model_version", "ma_s", "ma_l", "r_next", "action")
    rows = run(
        "bundle_dataset",
        *columns,
        bars=make_bars([90, 90, 100, 110, 120, 120]),
        staging=staging_model,
    )
    assert rows == [
        (4, 9, 105, 100, round(1 / 11, 9), "buy"),
        (5, 9, 115, 110, 0, "hold"),
    ]


def test_prepare_dataset_from_files(run):
    csv_lines = [
        f"{at_minute(minute)},1,1,1,{close},1"
        for minute, close in enumerate(VOLATILE_CLOSES)
    ]
    csv_file = {
        "file_name": "A_1h.csv",
        "csv_text": "\n".join(
            ["timestamp,open,high,low,close,volume", *csv_lines[::-1]]
        ),
    }
    rows = run(
        "prepare_dataset_from_files", "row_no", "ma_s", "action", bar_files=[csv_file]
    )
    assert rows == [
        (2, 101.6, "hold"),
        (3, 101.6, "strong_buy"),
        (4, 101.8, "hold"),
        (5, 102, "strong_sell"),
    ]


def test_index_constituents(run):
    constituents = run(
        "index_constituents",
        indices={1: [("b", 1.0), ("A", 2.0), ("B", 5.0), (None, 2.0)]},
    )
    assert constituents == [(1, "A", 2, 0.2, 0.2), (1, "B", 1, 0.1, 0.6)]


def test_bollinger_bands(run):
    bands = run(
        "bollinger_bands",
        "bar_id",
        "band_lower",
        "band_mid",
        "band_upper",
        bars=make_bars([98, 102] * 10),
    )
    assert bands[-2:] == [(19, None, None, None), (20, 96, 100, 104)]


def test_pooled_training_set(run):
    bars = [*make_bars(RISING[:23], "b"), *make_bars(RISING[:23], "C")]
    rows = run(
        "pooled_training_set", "row_no", "symbol", "symbol_index", "split", bars=bars
    )
    assert rows == [
        (1, "C", 0, "train"),
        (2, "b", 1, "train"),
        (3, "C", 0, "train"),
        (4, "b", 1, "test"),
    ]
