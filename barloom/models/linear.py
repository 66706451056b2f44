"""Linear classifiers stored as plain coefficients, as in the ``model_bundles`` table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    try_element_at,
)

from barloom.functions.numbers import constant_array
from barloom.functions.softmax import dot_term, with_softmax
from barloom.models.bundle import PRODUCTION, ModelBundle
from barloom.operators.joins import MAX_BROADCAST_ROWS
from barloom.params import SYMBOL_FLAG_PREFIX, FeatureParams, LabelParams
from barloom.sources.reports import from_records
from barloom.sources.tables import LINEAR_MODEL_FIELDS


@dataclass(frozen=True)
class LinearClassifier:
    """Softmax classifier over unscaled inputs. Each input is a feature, or ``sym_X``, the one-hot flag for symbol X."""

    feature_columns: Sequence[str]
    classes: Sequence[str]
    intercepts: Sequence[float]
    coefficients: Sequence[Sequence[float]]

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add the ``probabilities`` column.

        At most one flag is set per row, so flag coefficients are joined on symbol instead of using one-hot columns.
        """
        weights_by_input = dict(zip(self.feature_columns, zip(*self.coefficients)))
        symbol_offsets = {
            name.removeprefix(SYMBOL_FLAG_PREFIX): weights_by_input[name]
            for name in weights_by_input
            if name.startswith(SYMBOL_FLAG_PREFIX)
        }
        numeric_weights = {"1": self.intercepts} | {
            name: weights_by_input[name] for name in self._features()
        }
        terms = [
            [
                (f"{float(weights[class_idx])!r}D", name)
                for name, weights in numeric_weights.items()
            ]
            for class_idx in range(len(self.classes))
        ]
        if not symbol_offsets:
            return with_softmax(df, terms)
        offsets_df = df.sparkSession.createDataFrame(
            pa.table(
                {
                    "_known": list(symbol_offsets),
                    "_offsets": list(symbol_offsets.values()),
                }
            )
        )
        if len(symbol_offsets) <= MAX_BROADCAST_ROWS:
            offsets_df = broadcast(offsets_df)
        terms_with_offsets = [
            [*class_terms, (f"zeroifnull(_offsets[{class_idx}])", "1")]
            for class_idx, class_terms in enumerate(terms)
        ]
        return with_softmax(
            df.join(offsets_df, expr("symbol = _known"), "left"), terms_with_offsets
        ).drop(*offsets_df.columns)

    def on_vectors(self, names: Sequence[str]) -> _VectorSoftmax:
        """Adapt the model to score a ``vector`` array column ordered by ``names``."""
        coef_maps = [
            dict(zip(self.feature_columns, class_coefs))
            for class_coefs in self.coefficients
        ]
        weights = [
            [float(coef_map.get(name, 0)) for name in names] for coef_map in coef_maps
        ]
        return _VectorSoftmax(self.classes, self.intercepts, weights)

    def aligned_inputs(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per model input, in training order. All flags are 0 for an unknown symbol."""
        feature_map = map_from_arrays(lit(self._features()), array(*self._features()))
        symbol_flag = (
            col("input_name") == concat(lit(SYMBOL_FLAG_PREFIX), "symbol")
        ).cast("double")
        return df.select(
            "*",
            posexplode(lit(list(self.feature_columns))).alias("input_no", "input_name"),
        ).select(
            "symbol",
            "input_no",
            "bar_id",
            "input_name",
            coalesce(try_element_at(feature_map, "input_name"), symbol_flag).alias(
                "input_value"
            ),
        )

    def _features(self) -> list[str]:
        return [
            name
            for name in self.feature_columns
            if not name.startswith(SYMBOL_FLAG_PREFIX)
        ]


@dataclass(frozen=True)
class _VectorSoftmax:
    """Softmax over a ``vector`` column. Weights are a single literal, so the query plan does not grow with input count."""

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: list[list[float]]

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        terms = [
            [
                (f"{float(intercept)!r}D", "1"),
                dot_term(f"_weights[{class_idx}]", "vector"),
            ]
            for class_idx, intercept in enumerate(self.intercepts)
        ]
        return with_softmax(
            df.withColumn("_weights", constant_array(self.weights)), terms
        ).drop("_weights")


def get_latest_stage_row(
    model_bundles_df: DataFrame, stage: str = PRODUCTION
) -> DataFrame:
    """Return the ``model_bundles`` row with the highest model version for the given stage."""
    return (
        model_bundles_df.filter(col("stage") == stage)
        .orderBy(desc("model_version"))
        .limit(1)
    )


def load_stage_bundle(
    model_bundles_df: DataFrame, stage: str = PRODUCTION
) -> ModelBundle:
    """Load the latest model bundle for the given stage, raising ``LookupError`` if there is none."""
    row = get_latest_stage_row(model_bundles_df, stage).first()
    if row is None:
        raise LookupError(f"There is no {stage} model")
    return row_to_bundle(row)


def row_to_bundle(row: Row) -> ModelBundle:
    """Convert a ``model_bundles`` or ``model_releases`` row to a ``ModelBundle``."""
    return ModelBundle(
        LinearClassifier(
            row.feature_columns, row.classes, row.intercepts, row.coefficients
        ),
        FeatureParams(**row.feature_params.asDict()),
        LabelParams(**row.label_params.asDict()),
        row.model_version,
    )


def bundle_to_row(
    spark: SparkSession, bundle: ModelBundle, stage: str, trained_at: datetime
) -> DataFrame:
    """Convert a linear model bundle to a single-row DataFrame with the ``model_bundles`` schema."""
    record = {
        "model_version": bundle.version,
        "stage": stage,
        "trained_at": trained_at,
        **asdict(bundle.classifier),
    }
    record |= {
        "feature_params": asdict(bundle.feature_params),
        "label_params": asdict(bundle.label_params),
    }
    schema = f"model_version bigint, stage string, trained_at timestamp_ntz, {LINEAR_MODEL_FIELDS}"
    return from_records(spark, [record], schema)
