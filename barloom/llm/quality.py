"""A quality classifier that scores a text by which class's Zstandard dictionary compresses it better.

Texts are compressed in short windows. On long inputs the compressor adapts to the text itself and the dictionary
stops mattering, so whole-text compressed sizes would reflect length more than quality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    try_divide,
    xxhash64,
)

from barloom.llm.batches import text_udf, whole_text
from barloom.llm.labelled import (
    MAX_LABELLED_ROWS,
    fit_calibration,
    fold,
    sample_labelled_documents,
    with_calibrated_score,
)
from barloom.sources.scratch import materialize

FOLDS = 4
WINDOW_BYTES = 1024
COMPRESSION_LEVEL = 3
# Short texts give noisy scores, so every score is smoothed with a prior of this many bytes of typical text.
PRIOR_BYTES = 64
# Zstandard's trainer rejects inputs below roughly this size, so smaller samples are repeated to reach it.
_MIN_TRAINING_BYTES = 8 * WINDOW_BYTES


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, the median per-byte saving of the good one over the bad one, and a calibration curve."""

    good: bytes
    bad: bytes
    typical_saving: float
    calibration: IsotonicRegressionModel

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that the full ``text`` is good. Does not shuffle.

        Null and empty texts get the score of a typical text, and identical texts get identical scores. All rows and
        other columns are preserved, so empty input gives empty output.
        """
        savings = _compression_savings([(self.good, self.bad)], lit(0))
        sizes = documents.select(struct("*").alias("document"), savings.alias("sizes"))
        return with_calibrated_score(
            sizes.withColumn("raw", _raw_score(self.typical_saving)),
            self.calibration,
            output_col,
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    dictionary_bytes: int = 64 * 1024,
) -> QualityModel:
    """Fit a quality model on ``labels`` (``doc_id, label``, 1 for good) and the matching documents' ``text``.

    At most ``max_rows`` labelled documents are used, and both dictionaries are trained the same way on full texts.
    Calibration uses out-of-fold scores of the same documents, so the few labels for a rare type of low-quality text
    contribute to both training and calibration. Null labels and labels without a document are ignored. If either class
    is missing, the dictionaries are empty and all texts get the same score: roughly the fraction of good labels, or
    0.5 if there are no labels.
    """
    sample = sample_labelled_documents(documents, labels, max_rows)
    *fold_pairs, (good, bad) = _train_dictionaries(sample, dictionary_bytes)
    out_of_fold = materialize(
        sample.select(
            "label", _compression_savings(fold_pairs, fold(FOLDS)).alias("sizes")
        )
    )
    median = (
        out_of_fold.agg(F.median(try_divide("sizes.saved", "sizes.total"))).first()[0]
        or 0.0
    )
    return QualityModel(
        good,
        bad,
        median,
        fit_calibration(out_of_fold.withColumn("raw", _raw_score(median))),
    )


def _compression_savings(
    dictionaries: Sequence[Sequence[bytes]], pair_index: Column
) -> Column:
    """Return the bytes ``saved`` by the selected pair's good dictionary over its bad one, and the text's ``total``."""

    def compute_savings(texts: pa.Array, pair_indices: pa.Array) -> pa.Array:
        compressors = [
            [_build_compressor(dictionary).compress for dictionary in pair]
            for pair in dictionaries
        ]
        saved, total = [], []
        for text, index in zip(
            texts.cast(pa.large_binary()).to_pylist(), pair_indices.to_pylist()
        ):
            compress_good, compress_bad = compressors[index]
            saved.append(
                sum(
                    len(compress_bad(window)) - len(compress_good(window))
                    for window in _split_windows(text)
                )
            )
            total.append(len(text))
        return pa.StructArray.from_arrays(
            [pa.array(saved), pa.array(total)], ["saved", "total"]
        )

    return text_udf(compute_savings, "saved bigint, total bigint")(
        whole_text(), pair_index
    )


def _raw_score(typical_saving: float) -> Column:
    """Return the smoothed per-byte saving, rescaled from [-1, 1] to [0, 1]."""
    per_byte = (col("sizes.saved") + PRIOR_BYTES * typical_saving) / (
        col("sizes.total") + PRIOR_BYTES
    )
    return greatest(least((per_byte + 1) / 2, lit(1.0)), lit(0.0))


def _split_windows(text: bytes) -> list[bytes]:
    return [
        text[start : start + WINDOW_BYTES]
        for start in range(0, len(text), WINDOW_BYTES)
    ]


def _train_dictionaries(sample: DataFrame, dictionary_bytes: int) -> list[list[bytes]]:
    """Train a good/bad dictionary pair per held-out fold, then one on all folds, using one task per dictionary."""

    def train(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        windows = [
            window
            for text in texts.sort_by("draw")["content"]
            for window in _split_windows(text.as_py())
        ]
        windows *= -(-_MIN_TRAINING_BYTES // sum(map(len, windows)))
        trained = zstandard.train_dictionary(
            dictionary_bytes,
            windows,
            k=256,
            d=8,
            split_point=1.0,
            level=COMPRESSION_LEVEL,
        )
        return pa.table(
            {"number": [key[0].as_py()], "dictionary": [trained.as_bytes()]}
        )

    dictionary_ids_sql = f"transform(array_remove(sequence(0, {FOLDS}), fold), left_out -> int(2 * left_out + label))"
    texts = _remove_boilerplate(sample).withColumn("fold", fold(FOLDS))
    replicated = texts.selectExpr(
        "draw", "content", f"explode({dictionary_ids_sql}) AS number"
    )
    partitioned = replicated.repartitionById(2 * (FOLDS + 1), "number")
    dictionaries = dict(
        partitioned.groupBy("number")
        .applyInArrow(train, "number long, dictionary binary")
        .collect()
    )
    pairs = [
        [bytes(dictionaries.get(2 * held_out + label, b"")) for label in (1, 0)]
        for held_out in range(FOLDS + 1)
    ]
    return [pair if all(pair) else [b"", b""] for pair in pairs]


def _remove_boilerplate(sample: DataFrame) -> DataFrame:
    """Drop lines shared across documents, which would bias scores if only one dictionary contained them."""
    lines = sample.select(
        "draw", "label", posexplode(split("text", "\n")).alias("place", "line")
    )
    lines = lines.filter("line != ''").withColumn("line_hash", xxhash64("line"))
    shared_hashes = (
        lines.groupBy("line_hash")
        .agg(expr("min(draw) < max(draw) AS is_shared"))
        .filter("is_shared")
    )
    joined_text = array_join(
        sort_array(collect_list(struct("place", "line")))["line"], "\n"
    )
    unshared_lines = lines.join(materialize(shared_hashes), "line_hash", "left_anti")
    return unshared_lines.groupBy("draw", "label").agg(
        joined_text.cast("binary").alias("content")
    )


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        dict_data=dict_data,
        write_content_size=False,
        write_dict_id=False,
    )
