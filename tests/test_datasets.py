"""Test indicators, labels, thresholds and splits against hand-computed values."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from barloom.operators import datasets, thresholds
from barloom.operators.bars import CHRONOLOGICAL_ORDERING, session_bars
from barloom.operators.indicators import compute_raw_bar_indicators
from barloom.operators.ordered import last_row
from barloom.operators.splits import TrainingSet, split_by_fraction
from barloom.params import FeatureParams
from barloom.sources.reports import from_records
from tests.support import (
    assert_same_rows,
    bar,
    make_bars_table,
    collect_column,
    collect_by_key,
    random_walk,
    make_bars,
    with_ids,
)


def make_rising_bars(length):
    """Build bars whose close starts at 100.5 and rises by 1 per bar."""
    offsets = {"open_px": -1, "high_px": 0.5, "low_px": -1.5}
    base_bars = make_bars(100.5 + np.arange(length))
    records = [
        row | {name: row["close_px"] + offset for name, offset in offsets.items()}
        for row in base_bars
    ]
    return [records[0] | {"open_px": 100.0, "low_px": 99.5}, *records[1:]]


def test_rising_series_features_match_hand_computed_values(spark):
    rows = collect_by_key(
        datasets.feature_rows(make_bars_table(spark, make_rising_bars(25))), "bar_id"
    )
    expected = {
        "log_return": 0.008333382,
        "range_rel": 0.016597510,
        "body_rel": 0.008298755,
        "ma_s": 118.5,
        "ma_l": 111.0,
        "ma_cross": 0.067567568,
        "volatility": 5.766281297,
        "rsi": 99.9999999,
        "atr": 2.0,
        "atr_rel": 0.016597510,
        "bb_width": 0.207793921,
        "r_next": 0.008298755,
    }
    assert {name: rows[21][name] for name in expected} == pytest.approx(
        expected, abs=1e-9
    )
    assert (rows[13].atr, rows[14].atr) == (None, pytest.approx(27.5 / 14))
    assert rows[14].rsi is None and rows[15].rsi is not None
    assert [bar_id for bar_id in sorted(rows) if rows[bar_id].scorable] == [
        21,
        22,
        23,
        24,
        25,
    ]


def test_labelled_dataset_requires_22_bars(spark):
    bars = make_bars_table(
        spark,
        *[
            make_bars(random_walk(length, length), f"S{length}")
            for length in (1, 21, 22, 30)
        ],
    )
    assert dict(
        datasets.labelled_dataset(bars).groupBy("symbol").count().collect()
    ) == {"S22": 1, "S30": 9}


def test_constant_series_has_exactly_neutral_indicators(spark):
    last_bar = collect_by_key(
        datasets.feature_rows(make_bars_table(spark, make_bars([1234.57] * 20))),
        "bar_id",
    )[20]
    assert (last_bar.volatility, last_bar.bb_width, last_bar.rsi) == (0, 0, 50)


def test_nan_close_nulls_raw_windows_but_is_skipped_in_features(spark):
    bars = make_bars_table(
        spark, make_bars([1, 2, 3, 4, 5, float("nan"), 7, 8, 9, 10, 11])
    )
    assert collect_column(compute_raw_bar_indicators(bars), "ma_s", "bar_id") == [
        None
    ] * 4 + [3.0] + [None] * 5 + [9.0]
    assert collect_column(datasets.feature_rows(bars), "ma_s", "bar_id")[4:6] == [
        3.0,
        4.2,
    ]


def test_long_windows_match_numpy_across_slices(spark):
    closes = random_walk(1500, 3)
    params = FeatureParams(
        window_small_ma=90, window_large_ma=3, window_volatility=70, window_bb=1
    )
    rows = (
        datasets.feature_rows(make_bars_table(spark, make_bars(closes)), params)
        .orderBy("bar_id")
        .collect()[89:]
    )
    windows = np.lib.stride_tricks.sliding_window_view(closes, 90)
    assert [row.ma_s for row in rows] == pytest.approx(windows.mean(axis=1))
    assert [row.volatility for row in rows] == pytest.approx(
        windows[:, -70:].std(axis=1)
    )


def test_no_leakage_from_future_bars_or_other_series(spark):
    records = make_bars(random_walk(400, 1))
    baseline_df = datasets.labelled_dataset(make_bars_table(spark, records[:300]))
    combined_df = datasets.labelled_dataset(
        make_bars_table(
            spark, records, make_bars(random_walk(200, 2), bar_interval="5m")
        )
    )
    assert_same_rows(combined_df.filter("bar_id < 300"), baseline_df)


@pytest.mark.parametrize("labelled", [True, False])
def test_scoring_rows_skip_trailing_invalid_bars(spark, labelled):
    zero_padded = [
        make_bars([*random_walk(30, n), *[0.0] * n], f"Z{n}")
        for n in (0, 1, 6, 7, 8, 9, 200)
    ]
    bars = make_bars_table(
        spark,
        *zero_padded,
        make_bars([0.0] * 60, "NEVER"),
        make_bars(random_walk(21, 1), "SHORT"),
    )
    eligible_df = datasets.feature_rows(bars).filter(
        datasets.is_labelled() if labelled else col("scorable")
    )
    expected_df = last_row(eligible_df, CHRONOLOGICAL_ORDERING).select(
        *datasets.ROW_COLUMNS
    )
    assert expected_df.count() == (7 if labelled else 8)
    assert_same_rows(datasets.select_scoring_rows(bars, labelled=labelled), expected_df)


@pytest.mark.parametrize("step", [datasets.feature_rows, session_bars])
def test_error_lists_missing_columns(spark, step):
    with pytest.raises(ValueError, match="low_px, volume"):
        step(make_bars_table(spark, [bar()]).drop("volume", "low_px"))


def test_exact_thresholds_and_fallbacks(spark):
    returns = {
        "spread": [-0.001 * k for k in range(1, 11)],
        "few": [0.5] * 9,
        "equal": [0.002] * 10,
        "flat": [0.0] * 10,
    }
    records = with_ids(
        [
            {"bar_interval": name, "r_next": ret}
            for name in returns
            for ret in [*returns[name], None]
        ]
    )
    returns_df = from_records(
        spark, records, "bar_id long, bar_interval string, r_next double"
    )
    actual_df = thresholds.fill_missing_intervals(
        thresholds.compute_exact_thresholds(returns_df), returns_df
    )
    assert {
        row.bar_interval: (round(row.t1, 12), round(row.t2, 12), row.usable)
        for row in actual_df.collect()
    } == {
        "spread": (0.0046, 0.0082, True),
        "few": (0.001, 0.003, True),
        "equal": (0.002, 0.004, True),
        "flat": (0.0, 0.0, False),
    }


def test_unusable_thresholds_stop_training(spark):
    with pytest.raises(ValueError, match="0 < t1 < t2"):
        TrainingSet.from_bars(make_bars_table(spark, make_bars([100.0] * 40)))


@pytest.mark.parametrize(("length", "older"), [(90, 62), (1, 0), (1000, 700)])
def test_split_size_is_floor_of_floating_point_product(spark, length, older):
    split_df = split_by_fraction(
        make_bars_table(spark, make_bars([1.0] * length, step=timedelta(0))),
        0.7,
        "is_older",
    )
    assert collect_column(split_df, "is_older", "bar_id") == [True] * older + [
        False
    ] * (length - older)
