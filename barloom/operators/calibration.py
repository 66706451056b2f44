"""Platt scaling: a logistic curve that maps a model's confidence to its probability of being correct (Platt, 1999).

All models are fitted together by Newton's method. Their parameters are held in a DataFrame, and each iteration
takes one join and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop

from barloom.operators.joins import broadcast_if_small
from barloom.sources.scratch import materialize

MAX_STEPS = 200
# Convergence threshold on the expected per-row log-likelihood gain of the next step.
TOLERANCE = 1e-18


def calibrate_confidence(outcomes: DataFrame) -> DataFrame:
    """Return each model's hit rate, mean confidence and maximum-likelihood ``slope``, ``intercept`` and ``log_loss``.

    The last three are null when the confidence ranges of correct and incorrect predictions do not overlap, since no
    finite optimum exists.
    """
    predictions = materialize(
        outcomes.filter("confidence IS NOT NULL").select(
            "model_name", "confidence", "is_correct"
        )
    )
    correct_conf = expr("if(is_correct, confidence, NULL)")
    incorrect_conf = expr("if(is_correct, NULL, confidence)")
    model_stats = predictions.groupBy("model_name").agg(
        count("*").alias("n"),
        avg(col("is_correct").cast("double")).alias("hit_rate"),
        avg("confidence").alias("mean_confidence"),
        stddev_pop("confidence").alias("spread"),
        (
            (F.min(correct_conf) < F.max(incorrect_conf))
            & (F.max(correct_conf) > F.min(incorrect_conf))
        ).alias("overlaps"),
    )
    model_stats = broadcast_if_small(model_stats)
    curves = _fit_curves(predictions, model_stats.filter("overlaps")).selectExpr(
        "model_name",
        "a / spread AS slope",
        "b - a * mean_confidence / spread AS intercept",
        "best_loss AS log_loss",
    )
    return model_stats.drop("spread", "overlaps").join(curves, "model_name", "left")


def _fit_curves(predictions: DataFrame, model_stats: DataFrame) -> DataFrame:
    """Fit logit = a * x + b on the standardised confidence x, starting from the intercept-only optimum."""
    state = model_stats.selectExpr(
        "model_name",
        "mean_confidence",
        "spread",
        "0D AS a",
        "ln(hit_rate / (1 - hit_rate)) AS b",
        "0D AS best_a",
        "0D AS best_b",
        "double('inf') AS best_loss",
    )
    for _ in range(MAX_STEPS):
        state = broadcast_if_small(
            _apply_newton_step(predictions, state.drop("converged"))
        )
        if state.filter("NOT converged").isEmpty():
            return state
    raise RuntimeError(f"Calibration did not converge in {MAX_STEPS} steps")


def _apply_newton_step(predictions: DataFrame, state: DataFrame) -> DataFrame:
    """Take a Newton step from (a, b), or backtrack halfway to the best point if the last step increased the loss."""
    row_terms = (
        predictions.join(state, "model_name")
        .withColumn("x", expr("(confidence - mean_confidence) / spread"))
        .withColumn("margin", expr("if(is_correct, 1, -1) * (a * x + b)"))
        .withColumn("miss", expr("1 / (1 + exp(margin))"))
        .selectExpr(
            "*",
            "if(is_correct, miss, -miss) AS residual",
            "miss * (1 - miss) AS variance",
        )
    )
    term_exprs = {
        "loss": "greatest(-margin, 0) + log1p(exp(-abs(margin)))",
        "g_a": "residual * x",
        "g_b": "residual",
        "h_aa": "variance * x * x",
        "h_ab": "variance * x",
        "h_bb": "variance",
    }
    return (
        row_terms.groupBy(*state.columns)
        .agg(*[expr(f"avg({term}) AS {name}") for name, term in term_exprs.items()])
        .selectExpr(
            "*",
            "try_divide(h_bb * g_a - h_ab * g_b, h_aa * h_bb - h_ab * h_ab) AS step_a",
            "try_divide(h_aa * g_b - h_ab * g_a, h_aa * h_bb - h_ab * h_ab) AS step_b",
        )
        .withColumn(
            "improved", expr("loss <= best_loss + 1e-12 AND step_a IS NOT NULL")
        )
        .selectExpr(
            "model_name",
            "mean_confidence",
            "spread",
            "if(improved, a + step_a, (a + best_a) / 2) AS a",
            "if(improved, b + step_b, (b + best_b) / 2) AS b",
            "if(improved, a, best_a) AS best_a",
            "if(improved, b, best_b) AS best_b",
            "if(improved, loss, best_loss) AS best_loss",
            f"improved AND g_a * step_a + g_b * step_b < {TOLERANCE} AS converged",
        )
    )
