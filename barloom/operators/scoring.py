"""Score stored bars with a model, always using the feature windows it was trained with."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from barloom.functions.actions import ACTIONS
from barloom.functions.barrier import pushdown_barrier
from barloom.functions.times import next_bar_time
from barloom.models.bundle import Classifier, ModelBundle
from barloom.operators.bars import CHRONOLOGICAL_ORDERING, filter_complete_bars
from barloom.operators.datasets import (
    feature_rows,
    features_over,
    is_labelled,
    labelled_dataset,
    select_scoring_rows,
)
from barloom.operators.ordered import apply_rolling_window
from barloom.params import FEATURES
from barloom.sources.tables import SERIES_KEY

PROBABILITY_COLUMNS = tuple(f"p_{action}" for action in ACTIONS)
PREDICTION_COLUMNS = ("action", "confidence", *PROBABILITY_COLUMNS)


def score(rows: DataFrame, classifier: Classifier) -> DataFrame:
    """Add the most probable ``action`` (ties broken alphabetically), its ``confidence`` and all five ``p_`` columns.

    Probabilities are mapped to actions using the classifier's class list. Actions missing from that list get 0.
    """
    prob_exprs = {name: f"_chances[{i}]" for i, name in enumerate(classifier.classes)}
    when_clauses = " ".join(
        f"WHEN {prob_exprs[name]} THEN '{name}'" for name in sorted(prob_exprs)
    )
    return (
        classifier.with_probabilities(rows)
        .withColumn("_chances", pushdown_barrier(col("probabilities")))
        .selectExpr(
            *[f"`{name}`" for name in rows.columns if name not in PREDICTION_COLUMNS],
            f"CASE array_max(_chances) {when_clauses} END AS action",
            "array_max(_chances) AS confidence",
            *[f"{prob_exprs.get(action, '0D')} AS p_{action}" for action in ACTIONS],
        )
    )


def score_labelled(rows: DataFrame, classifier: Classifier) -> DataFrame:
    """Return all feature rows, with null predictions for unlabelled ones. Null features are set to 0 before scoring."""
    scored = score(rows.fillna(0.0, list(FEATURES)), classifier)
    has_label = is_labelled()
    return scored.withColumns(
        {name: when(has_label, col(name)) for name in PREDICTION_COLUMNS}
    )


def probability_map() -> Column:
    """Return a map column from action to probability, or null for rows without a prediction."""
    return when(
        col("action").isNotNull(),
        map_from_arrays(lit(list(ACTIONS)), array(*PROBABILITY_COLUMNS)),
    )


def to_outcomes(scored: DataFrame) -> DataFrame:
    """Convert scored rows that have an ``actual_action`` to the evaluation input schema."""
    return scored.withColumnRenamed("action", "predicted_action")


def score_history(bars: DataFrame, model: ModelBundle) -> DataFrame:
    """Score every labelled row, keeping its true label under the model's thresholds as ``actual_action``."""
    dataset = labelled_dataset(bars, model.feature_params, model.label_params)
    return score(dataset.withColumnRenamed("action", "actual_action"), model.classifier)


def to_backtest_calls(scored: DataFrame, available_at: str = "next_ts") -> DataFrame:
    """Convert scored rows to backtest calls. A labelled row is available at the next bar, which defines its label."""
    return scored.selectExpr(
        "symbol",
        f"{available_at} AS available_at",
        "bar_ts",
        "bar_id",
        "action",
        "confidence",
    )


def forecast_calls(bars: DataFrame, model: ModelBundle) -> DataFrame:
    """Return a backtest call for every scorable bar, available at the bar's timestamp because no label is needed."""
    return to_backtest_calls(
        score(
            feature_rows(bars, model.feature_params).filter("scorable"),
            model.classifier,
        ),
        "bar_ts",
    )


def predict_per_symbol(
    bars: DataFrame, model: ModelBundle, recent: DataFrame | None = None
) -> DataFrame:
    """Score each series' latest labelled row, normally its second-to-last bar. Short series are skipped."""
    scored = score(
        select_scoring_rows(bars, model.feature_params, recent=recent), model.classifier
    )
    return scored.select(*SERIES_KEY, "bar_id", "bar_ts", *PREDICTION_COLUMNS)


def forecast_newest_bar(bars: DataFrame, model: ModelBundle) -> DataFrame:
    """Score each series' latest scorable bar to produce a forecast for ``timestamp_next``."""
    scored = score(
        select_scoring_rows(bars, model.feature_params, labelled=False),
        model.classifier,
    )
    next_bar_ts = next_bar_time(col("bar_ts"), col("bar_interval"))
    return scored.select(
        *SERIES_KEY,
        "bar_id",
        "bar_ts",
        *PREDICTION_COLUMNS,
        next_bar_ts.alias("timestamp_next"),
    )


def predict_actions_by_model(
    bars: DataFrame, models: Mapping[str, ModelBundle]
) -> DataFrame:
    """Return the bars scored by all models, with ``r_next`` and an action column named after each model.

    Each model computes its own features over the same sorted rows, so this needs one shuffle and no join.
    """

    def with_actions(rows: DataFrame, window_sql: str) -> DataFrame:
        passthrough_cols = rows.columns
        for name, model in models.items():
            scored = score_labelled(
                features_over(
                    rows.select(passthrough_cols), window_sql, model.feature_params
                ),
                model.classifier,
            )
            rows = scored.select(
                *passthrough_cols, pushdown_barrier(col("action")).alias(name), "r_next"
            )
            passthrough_cols = [*passthrough_cols, name]
        return rows

    lookback = max(model.feature_params.lookback for model in models.values())
    return apply_rolling_window(
        filter_complete_bars(bars),
        CHRONOLOGICAL_ORDERING,
        with_actions,
        before=lookback,
        after=1,
    ).dropna(subset=list(models))


def compare_shadow_model(
    bars: DataFrame, production: ModelBundle, staging: ModelBundle
) -> DataFrame:
    """Compute the frequency of each (production, staging) action pair over the bars scored by both models."""
    models = {"production_action": production, "staging_action": staging}
    pair_counts = (
        predict_actions_by_model(bars, models)
        .groupBy(*models)
        .agg(count("*").alias("n_bars"), count_distinct("symbol").alias("n_symbols"))
    )
    # There are at most 25 pairs, so it is safe to collect them into a single row with their total.
    pairs_with_total = pair_counts.agg(
        collect_list(struct("*")).alias("pairs"), F.sum("n_bars").alias("total")
    )
    return (
        pairs_with_total.select(inline("pairs"), "total")
        .withColumn("share", expr("n_bars / total"))
        .drop("total")
    )
