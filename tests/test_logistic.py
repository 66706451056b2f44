"""Tests for fitting logistic regression on the feature columns only."""

import pytest

from barloom.models.examples import Examples
from barloom.models.logistic import Logistic, fit_on_features
from barloom.params import FEATURES
from tests.support import get_executed_plan, make_noise_dataset


class NoShuffleLogistic(Logistic):
    def fit(self, examples):
        assert "Exchange" not in get_executed_plan(examples.rows)
        return super().fit(examples)


def test_fit_on_features_avoids_shuffle_and_matches_repartitioned_fit(spark):
    train_df = make_noise_dataset(spark, 600)
    moments, model = fit_on_features(train_df, NoShuffleLogistic())
    with Examples.cache(
        moments.standardise(train_df), moments, len(FEATURES)
    ) as repartitioned_examples:
        expected = Logistic().fit(repartitioned_examples)
    assert model.arrays["weights"] == pytest.approx(
        expected.arrays["weights"], abs=1e-10
    )
