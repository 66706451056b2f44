"""Test that stored daily histograms bound the exact KS statistic and that only changed days are rewritten."""

from datetime import timedelta

import numpy as np

from barloom.jobs.drift_store import DailyHistograms
from barloom.params import FEATURES
from barloom.sources.reports import from_records
from tests.support import MARKET_OPEN, collect_column

DATASET_SCHEMA = "bar_ts timestamp_ntz, " + ", ".join(
    f"{name} double" for name in FEATURES
)


def day(number):
    return MARKET_OPEN.date() + timedelta(number)


def dataset(spark, rows_by_day):
    records = [
        (MARKET_OPEN + timedelta(offset), row)
        for offset, rows in rows_by_day.items()
        for row in rows
    ]
    return from_records(
        spark,
        [{"bar_ts": ts, **dict(zip(FEATURES, row))} for ts, row in records],
        DATASET_SCHEMA,
    )


def sample(seed, shift=0.0):
    """Generate features whose spreads range from wide to narrow enough to occupy only a few histogram bins."""
    scales = np.logspace(1, -2, len(FEATURES))
    return np.round(
        5 + np.random.default_rng(seed).normal(shift, 1, (80, len(FEATURES))) * scales,
        6,
    )


def exact_ks_statistic(reference, current):
    return max(
        abs((reference <= value).mean() - (current <= value).mean())
        for value in [*reference, *current]
    )


def test_update_rewrites_only_changed_days_and_retains_expired_days(spark, out):
    days = {0: sample(0), 1: sample(1), 2: sample(2), 7: sample(3)}
    assert collect_column(
        DailyHistograms(spark, out).update(dataset(spark, days)), "day"
    ) == [*map(day, days)]

    # Day 0 has expired, day 1 is partially expired, day 2 is only reordered, day 7 gains duplicates and day 8 is new.
    changed_days = {
        7: np.vstack([days[7], days[7][:1], days[7][:1]]),
        8: sample(4, shift=1.0),
    }
    retained_df = dataset(spark, {1: days[1][:5], 2: days[2][::-1]} | changed_days)
    assert collect_column(
        DailyHistograms(spark, out).update(retained_df, since=day(2)), "day"
    ) == [day(7), day(8)]

    bounds = {
        (row.run_date, row.feature): row
        for row in DailyHistograms(spark, out).weekly_bounds().collect()
    }
    reference = np.vstack([days[0], days[1], days[2]])
    current = np.vstack(list(changed_days.values()))
    assert len(bounds) == 2 * len(FEATURES)
    for i, name in enumerate(FEATURES):
        assert bounds[day(6), name][2:] == (0, 240, None, None)
        row, exact_ks = bounds[day(13), name], exact_ks_statistic(
            reference[:, i], current[:, i]
        )
        assert (row.n_ref, row.n_cur) == (240, 162)
        assert row.ks_at_least - 1e-12 <= exact_ks <= row.ks_at_most + 1e-12
    high_variance_bounds = bounds[day(13), FEATURES[0]]
    assert high_variance_bounds.ks_at_most - high_variance_bounds.ks_at_least < 0.02


def test_empty_dataset_stores_no_histograms(spark, out):
    histograms = DailyHistograms(spark, out)
    assert histograms.update(dataset(spark, {})).isEmpty()
    assert histograms.weekly_bounds().isEmpty()
