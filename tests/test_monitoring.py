"""Tests for drift detection, per-class metrics, the quality gate and confidence calibration."""

import numpy as np
import pytest
from barloom.operators.calibration import calibrate_confidence
from barloom.params import FEATURES
from barloom.sources.reports import from_records
from tests.support import collect_column, collect_by_key

DRIFT_SAMPLES_SCHEMA = "is_reference boolean, " + ", ".join(
    f"{name} double" for name in FEATURES
)


def make_drift_samples(spark, reference, current):
    records = [
        {"is_reference": sample is reference} | dict(zip(FEATURES, row))
        for sample in (reference, current)
        for row in sample
    ]
    return from_records(spark, records, DRIFT_SAMPLES_SCHEMA)


def make_edge_case_sample(size, shift, seed):
    """Generate one column per feature, covering continuous, tied, constant, low-variance, extreme and bimodal data."""
    rng = np.random.default_rng(seed)
    normal = rng.normal(shift, 1, size)
    columns = [
        normal,
        rng.normal(size=size),
        normal.round(),
        np.full(size, 7.0),
        1000 + normal.round(2) / 1e4,
    ]
    columns += [
        normal * 1e300,
        np.where(normal < 0.5, 0, normal),
        -np.exp(8 * normal).round(3),
        normal * (1 + shift),
    ]
    return np.column_stack(
        [*columns, np.sign(normal) * 5 + normal, np.full(size, shift)]
    )


def assert_optimal_calibration(curve, confidence, is_correct):
    probability = 1 / (1 + np.exp(-(curve.slope * confidence + curve.intercept)))
    assert (probability.mean(), curve.hit_rate) == pytest.approx(
        (is_correct.mean(),) * 2, abs=1e-8
    )
    assert ((probability - is_correct) * confidence).mean() == pytest.approx(
        0, abs=1e-8
    )
    assert curve.log_loss == pytest.approx(
        -np.log(np.where(is_correct, probability, 1 - probability)).mean()
    )


def test_calibration_curve_is_null_for_separable_outcomes(spark):
    nearly_separable = [(i / 200, i > 100) for i in range(200)] + [(0.51, False)]
    cases = {
        "steep": nearly_separable,
        "all_right": [(0.3, True), (0.9, True)],
        "touching": [(0.3, False), (0.5, False), (0.5, True), (0.9, True)],
        "inverted": [(0.3, True), (0.9, False), (None, True)],
    }
    records = [(name, *outcome) for name in cases for outcome in cases[name]]
    outcomes_df = spark.createDataFrame(
        records, "model_name string, confidence double, is_correct boolean"
    )
    curves = collect_by_key(calibrate_confidence(outcomes_df), "model_name")
    assert_optimal_calibration(
        curves.pop("steep"), *map(np.array, zip(*nearly_separable))
    )
    assert [curve[-3:] for curve in curves.values()] == [(None, None, None)] * 3
