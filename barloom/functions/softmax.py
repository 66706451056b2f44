"""The softmax of linear class scores: as generated code for scoring, and on arrays for training."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.barrier import codegen_barrier
from barloom.functions.numbers import dot_sql, sum_sql

# Logits are computed this many times smaller and only their differences are scaled back. A power of two changes
# no digit, but no finite input can overflow any more.
OVERFLOW_SCALE = 2.0**64


def with_softmax(
    rows: DataFrame, terms: Sequence[Sequence[tuple[str, str]]]
) -> DataFrame:
    """Add ``probabilities``, the softmax of one logit per class. A logit sums (weight, input) pairs given as SQL."""
    sums = [
        sum_sql(
            [f"{weight} * {1 / OVERFLOW_SCALE!r}D * {value}" for weight, value in pairs]
        )
        for pairs in terms
    ]
    logits = [f"_logit_{number}" for number in range(len(terms))]
    odds = [
        f"exp(({logit} - greatest({', '.join(logits)}, NULL)) * {OVERFLOW_SCALE!r}D) AS {logit}"
        for logit in logits
    ]
    shares = ", ".join(f"{logit} / {sum_sql(logits)}" for logit in logits)
    others = f"* EXCEPT ({', '.join(logits)})"
    return (
        rows.selectExpr(
            "*",
            *[
                f"{codegen_barrier(total)} AS {logit}"
                for total, logit in zip(sums, logits)
            ],
        )
        .selectExpr(others, *odds)
        .selectExpr(others, f"array({shares}) AS probabilities")
    )


def dot_term(weights: str, values: str) -> tuple[str, str]:
    """One pair for ``with_softmax`` that stands for all the products of two arrays."""
    return f"{OVERFLOW_SCALE!r}D", dot_sql(weights, values, 1 / OVERFLOW_SCALE)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """The logarithms of each row's softmax."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
