"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from barloom.llm.labelled import (
    MAX_LABELLED_ROWS,
    fit_calibration,
    fold,
    sample_labelled_documents,
    with_calibrated_score,
)
from barloom.llm.lexicon import learn_lexicons
from barloom.llm.toxicity_features import FEATURES, toxicity_features
from barloom.sources.reports import from_records
from barloom.sources.scratch import materialize

FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model: a learned lexicon, a gradient-boosted tree classifier and a calibration curve."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that the full ``text`` is toxic. Does not shuffle.

        Null and empty texts are scored with all-zero features. Identical texts get identical scores. All rows and
        other columns are preserved, so empty input gives an empty result.
        """
        features = array_to_vector(toxicity_features([self.lexicon], lit(0)))
        features_df = documents.select(
            struct("*").alias("document"), features.alias("features")
        )
        return with_calibrated_score(
            _with_raw_score(features_df, self.trees), self.calibration, output_col
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    n_trees: int = 20,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id, label``, 1 for toxic) and the ``text`` of the matching documents.

    At most ``max_rows`` labelled documents are used. All their discriminative words and stems, in any language, extend
    the built-in word lists. The trees are then trained on 80% of them, with the rest held out for calibration. Null
    labels and labels without a matching document are ignored. With no toxic labels, every text scores near 0.
    """
    sample = sample_labelled_documents(documents, labels, max_rows)
    *out_of_fold_lexicons, lexicon = learn_lexicons(sample, FOLDS)
    features_df = materialize(
        sample.select(
            "draw",
            "label",
            toxicity_features(out_of_fold_lexicons, fold(FOLDS)).alias("features"),
        )
    )
    # Add an empty text as a non-toxic example. This also keeps the training set non-empty when there are no labels.
    empty_text_row = {"draw": 0, "label": 0.0, "features": [0.0] * len(FEATURES)}
    train_df = features_df.filter(fold(FOLDS) > 0).union(
        from_records(
            documents.sparkSession,
            [empty_text_row],
            "draw bigint, label double, features array<double>",
        )
    )
    vector_cols = {"features": array_to_vector(col("features"))}
    # Boosting runs many short jobs, which are fastest on a single partition for a bounded sample of narrow rows.
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=3,
        stepSize=0.2,
        maxBins=128,
        minInstancesPerNode=5,
        seed=0,
    )
    examples = (
        train_df.coalesce(1).sortWithinPartitions("draw").withColumns(vector_cols)
    )
    gbt_model = gbt.setCheckpointInterval(-1).fit(examples)
    holdout_df = _with_raw_score(
        features_df.filter(fold(FOLDS) == 0).withColumns(vector_cols), gbt_model
    )
    return ToxicityModel(lexicon, gbt_model, fit_calibration(holdout_df))


def _with_raw_score(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw", vector_to_array(col("probability"))[1]
    )
