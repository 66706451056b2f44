"""Shared helpers for the text classifiers: bounded sampling of labelled documents, and isotonic calibration."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, least, lit, pmod, xxhash64

from barloom.llm.batches import whole_text
from barloom.llm.minhash import jaccard, min_hashes
from barloom.session import get_task_slots
from barloom.sources.reports import from_records
from barloom.sources.scratch import materialize

MAX_LABELLED_ROWS = 10_000
# MinHash signature length and Jaccard threshold for deduplication. Documents that share any hash are compared.
_COPY_SAMPLES, _COPY_SIMILARITY = 4, 0.5
_COPY_SHINGLE_WORDS = 5
# Isotonic curves have long flat regions; blending in the raw score preserves the ranking within them.
_RAW_SCORE_WEIGHT = 0.01


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text, label, draw`` for up to ``max_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id, label``).

    The sample is uniform and deterministic, and ``draw`` is a hash used to assign folds. Exact and near-duplicates
    are removed to avoid overfitting to a repeated text and leakage between training and validation.
    Other labels are ignored; a document with both labels counts as 1.
    """
    valid = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("double").alias("label"))
    )
    sampled_labels = (
        valid.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    labelled = documents.select("doc_id", whole_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    labelled = labelled.groupBy("draw", "label").agg(F.max("text").alias("text"))
    repartitioned = labelled.repartition(get_task_slots(documents.sparkSession))
    sample = materialize(
        repartitioned.withColumn(
            "samples", min_hashes("text", _COPY_SHINGLE_WORDS, _COPY_SAMPLES)
        )
    )

    hashes = sample.select("draw", "label", explode("samples").alias("sample"))
    pivots = hashes.groupBy("label", "sample").agg(F.min("draw").alias("draw"))
    candidates = hashes.join(
        pivots.toDF("label", "sample", "first"), ["label", "sample"]
    ).filter("draw != first")
    texts = sample.select("draw", "text")
    pairs = (
        candidates.select("draw", "first")
        .distinct()
        .join(texts, "draw")
        .join(texts.toDF("first", "other"), "first")
    )
    duplicates = pairs.filter(
        jaccard("text", "other", _COPY_SHINGLE_WORDS) >= _COPY_SIMILARITY
    ).select("draw")
    return materialize(
        sample.join(broadcast(duplicates), "draw", "left_anti").select(
            "text", "label", "draw"
        )
    )


def fold(n_folds: int) -> Column:
    """Return the zero-based fold index of a sampled document."""
    return pmod("draw", lit(n_folds)).cast("int")


def fit_calibration(holdout: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression that maps a ``raw`` score in [0, 1] to the rate of ``label`` 1 on holdout data.

    The endpoints (0, 0) and (1, 1) are added as rows, so the curve rises from 0 to 1 even if a class is missing.
    """
    endpoints = from_records(
        holdout.sparkSession, [{"raw": 0.0}, {"raw": 1.0}], "raw double"
    )
    points = holdout.select("raw", "label").union(endpoints.select("raw", "raw"))
    return IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(points)


def with_calibrated_score(
    df: DataFrame, calibration: IsotonicRegressionModel, output_col: str
) -> DataFrame:
    """Flatten the ``document`` struct, and add or replace ``output_col`` with the calibrated ``raw`` score."""
    score = least(
        (1 - _RAW_SCORE_WEIGHT) * col("calibrated") + _RAW_SCORE_WEIGHT * col("raw"),
        lit(1.0),
    )
    other_fields = [
        field
        for field in df.schema["document"].dataType.names
        if field.lower() != output_col.lower()
    ]
    columns = [col("document")[field].alias(field) for field in other_fields]
    return calibration.transform(df).select(*columns, score.alias(output_col))
