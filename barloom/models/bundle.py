"""Classifier interfaces and the model metadata required for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from barloom.params import FeatureParams, LabelParams

PRODUCTION = "Production"
STAGING = "Staging"


class Classifier(Protocol):
    """Probabilistic classifier interface used by scoring, backtests, serving and monitoring."""

    classes: Sequence[str]

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array, in ``classes`` order. Requires ``symbol`` and the feature columns."""


class VectorClassifier(Classifier, Protocol):
    """A classifier that also accepts precomputed feature vectors, by default in ``feature_columns`` order."""

    feature_columns: Sequence[str]

    def on_vectors(self, names: Sequence[str]) -> Classifier:
        """Adapt the model to score a ``vector`` array column ordered by ``names``. Missing inputs default to 0."""


@dataclass(frozen=True)
class ModelBundle:
    """A classifier and the parameters needed to reproduce its training features and labels exactly."""

    classifier: Classifier
    feature_params: FeatureParams = FeatureParams()
    label_params: LabelParams = LabelParams()
    version: int | None = None
    dataset_info: Mapping[str, object] = field(default_factory=dict)
