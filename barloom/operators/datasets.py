"""Build model-ready datasets from bars: features, forward returns and labels.

Two terms are used throughout the library:

* a row is *scorable* when it is past its series' warm-up period and all its features are non-null;
* a row is *labelled* when it is scorable and its forward return to the next bar is known.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from barloom.functions.actions import action_score, label_action
from barloom.functions.barrier import pushdown_barrier
from barloom.operators.bars import (
    CHRONOLOGICAL_ORDERING,
    BOUNDED_SERIES_ORDERING,
    filter_complete_bars,
)
from barloom.operators.indicators import with_indicators
from barloom.operators.ordered import last_row, latest_n_per_group, apply_rolling_window
from barloom.operators.slices import Ordering
from barloom.params import FEATURES, FeatureParams, LabelParams
from barloom.sources.scratch import materialize
from barloom.sources.tables import SERIES_KEY

ROW_COLUMNS = ("bar_id", *SERIES_KEY, "bar_ts", *FEATURES)
# Number of latest bars per series to search for a scoring row before falling back to the full history.
SCORING_CANDIDATES = 8


def compute_forward_returns(bars: DataFrame) -> DataFrame:
    """Return the complete bars with their forward return ``r_next`` and the next bar's timestamp ``next_ts``."""
    return apply_rolling_window(
        filter_complete_bars(bars), CHRONOLOGICAL_ORDERING, with_next_bar, after=1
    )


def with_labels(
    df: DataFrame, label_params: LabelParams = LabelParams(), output_col: str = "action"
) -> DataFrame:
    """Add the action label derived from each row's ``r_next``."""
    return df.withColumn(output_col, label_action(col("r_next"), label_params))


def forward_labels(
    bars: DataFrame, label_params: LabelParams = LabelParams()
) -> DataFrame:
    """Return all complete bars, including the warm-up period, with ``r_next``, ``action`` and ``score``."""
    action = col("action")
    labelled = with_labels(compute_forward_returns(bars), label_params)
    return labelled.withColumn("score", when(action.isNotNull(), action_score(action)))


def features_over(bars: DataFrame, series: str, params: FeatureParams) -> DataFrame:
    """Add the indicators, ``r_next``, ``next_ts`` and the ``scorable`` flag over the SQL window spec ``series``."""
    past_warmup_expr = f"row_number() OVER ({series}) > {params.warmup} AS _warm"
    scorable = expr(
        " AND ".join(["_warm", *[f"{name} IS NOT NULL" for name in FEATURES]])
    )
    features_df = with_indicators(
        with_next_bar(bars, series, past_warmup_expr), series, params
    )
    return features_df.withColumn("scorable", pushdown_barrier(scorable)).drop("_warm")


def with_features(
    bars: DataFrame, params: FeatureParams, ordering: Ordering
) -> DataFrame:
    """Apply ``features_over`` to series of any length."""
    return apply_rolling_window(
        bars,
        ordering,
        partial(features_over, params=params),
        before=params.lookback,
        after=1,
    )


def feature_rows(
    bars: DataFrame,
    params: FeatureParams = FeatureParams(),
    ordering: Ordering = CHRONOLOGICAL_ORDERING,
) -> DataFrame:
    """Apply ``with_features`` after dropping incomplete bars, so that they do not count towards any window."""
    return with_features(filter_complete_bars(bars), params, ordering)


def is_labelled() -> Column:
    """Return a predicate for feature rows that are scorable and have a forward return."""
    return col("scorable") & col("r_next").isNotNull()


def labelled_dataset(
    bars: DataFrame,
    params: FeatureParams = FeatureParams(),
    label_params: LabelParams = LabelParams(),
    ordering: Ordering = CHRONOLOGICAL_ORDERING,
) -> DataFrame:
    """Return the labelled rows of every series. With the default windows, n clean bars produce n - 21 rows."""
    return with_labels(
        feature_rows(bars, params, ordering).filter(is_labelled()), label_params
    )


def scoring_tail_length(params: FeatureParams) -> int:
    """Return the number of latest complete bars that is almost always enough to compute a series' scoring row."""
    return params.lookback + SCORING_CANDIDATES


def select_scoring_rows(
    bars: DataFrame,
    params: FeatureParams = FeatureParams(),
    labelled: bool = True,
    recent: DataFrame | None = None,
) -> DataFrame:
    """Return each series' latest labelled row, or its latest scorable row if ``labelled=False``, regardless of age.

    Features are computed only for the tail of each series, taken from ``recent`` if provided. In the rare case that
    the tail has no eligible row and older bars may exist, the series is recomputed from its full history.
    """
    is_eligible = is_labelled() if labelled else col("scorable")
    tail_df = latest_n_per_group(
        filter_complete_bars(bars if recent is None else recent),
        CHRONOLOGICAL_ORDERING,
        scoring_tail_length(params),
    )
    is_tail_boundary = col("age_rank") == scoring_tail_length(params)
    candidates_df = last_row(
        with_features(tail_df, params, BOUNDED_SERIES_ORDERING).filter(
            is_eligible | is_tail_boundary
        ),
        BOUNDED_SERIES_ORDERING,
    )
    candidates_df = materialize(
        candidates_df.select(*ROW_COLUMNS, is_eligible.alias("found"))
    )

    resolved_df = candidates_df.filter("found").drop("found")
    unresolved_keys = candidates_df.filter("NOT found").select(*SERIES_KEY)
    if unresolved_keys.isEmpty():
        return resolved_df
    history_df = feature_rows(
        materialize(bars.join(unresolved_keys, list(SERIES_KEY), "left_semi")), params
    )
    return resolved_df.unionByName(
        materialize(
            last_row(history_df.filter(is_eligible), CHRONOLOGICAL_ORDERING).select(
                *ROW_COLUMNS
            )
        )
    )


def with_next_bar(bars: DataFrame, series: str, *further: str) -> DataFrame:
    """Add ``r_next`` and ``next_ts`` over the SQL window spec ``series``, plus any SQL expressions in ``further``."""
    return bars.selectExpr(
        "*",
        f"try_divide(lead(close_px) OVER ({series}) - close_px, close_px) AS r_next",
        f"lead(bar_ts) OVER ({series}) AS next_ts",
        *further,
    )
