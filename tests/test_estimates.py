"""Test that approximate queries stay within their stated error bounds of the exact results."""

import math
from datetime import timedelta

import numpy as np
import pytest

from barloom.operators.datasets import compute_forward_returns, labelled_dataset
from barloom.operators.splits import compute_approx_cutoff
from barloom.operators.thresholds import (
    fill_missing_intervals,
    compute_approx_thresholds,
)
from barloom.plans.datasets.queries import approx_thresholds, approx_time_split
from tests.support import (
    MARKET_OPEN,
    bar,
    make_bars_table,
    collect_by_key,
    make_bars,
    run_duckdb_statement,
)


def test_approx_thresholds_are_within_rank_error_bound(spark, data_dir, duck):
    estimates = collect_by_key(approx_thresholds(spark, data_dir), "bar_interval")
    for interval, pdf in (
        run_duckdb_statement(duck, "forward_labels").to_pandas().groupby("bar_interval")
    ):
        abs_returns = np.sort(pdf.r_next.dropna().abs())
        estimate = estimates[interval]
        assert estimate.n_returns == len(abs_returns)
        for threshold, q in ((estimate.t1, 0.4), (estimate.t2, 0.8)):
            low = math.floor((q - 0.001) * len(abs_returns))
            high = math.ceil((q + 0.001) * len(abs_returns)) + 1
            assert abs_returns[low - 1] <= threshold <= abs_returns[high - 1]


def test_approx_cutoff_is_within_rank_error_bound_and_keeps_timestamp_ties_together(
    spark, data_dir, duck
):
    splits = collect_by_key(approx_time_split(spark, data_dir), "bar_interval")
    for interval, pdf in (
        run_duckdb_statement(duck, "labelled_dataset")
        .to_pandas()
        .groupby("bar_interval")
    ):
        split = splits[interval]
        n_before = (pdf.bar_ts < split.cutoff_ts).sum()
        n_train = (pdf.bar_ts <= split.cutoff_ts).sum()
        assert (
            n_before < n_train
            and n_before <= 0.801 * len(pdf) + 1
            and n_train >= 0.799 * len(pdf) - 1
        )
        assert (split.n_rows, split.n_train, split.n_test) == (
            len(pdf),
            n_train,
            len(pdf) - n_train,
        )


def test_approximations_handle_tied_timestamps_equal_returns_and_invalid_bars(spark):
    doubling_bars = make_bars(2.0 ** np.arange(40), step=timedelta(0))
    invalid_bars = [bar(float("nan")), bar(at=None), bar(None, bar_interval="1d")]
    bars = make_bars_table(
        spark, doubling_bars, invalid_bars, make_bars([0, 1, 2], bar_interval="5m")
    )
    assert sorted(
        fill_missing_intervals(
            compute_approx_thresholds(compute_forward_returns(bars)), bars
        ).collect()
    ) == [
        ("1d", 0, 0.001, 0.003, True),
        ("1h", 39, 1.0, 2.0, True),
        ("5m", 1, 0.001, 0.003, True),
    ]
    assert compute_approx_cutoff(labelled_dataset(bars)).collect() == [
        ("1h", 19, MARKET_OPEN, 19, 0)
    ]
