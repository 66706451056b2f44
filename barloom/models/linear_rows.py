"""Linear models kept as DataFrame rows, so each bar can be scored by a different model.

Window sizes, coefficients and symbol offsets are all joined in, not embedded in the plan or collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, struct, when

from barloom.functions.actions import label_action
from barloom.functions.barrier import pushdown_barrier
from barloom.functions.numbers import dot_sql
from barloom.functions.softmax import OVERFLOW_SCALE
from barloom.operators.indicators import with_per_row_indicators
from barloom.operators.joins import lookup_join
from barloom.params import FEATURES, SYMBOL_FLAG_PREFIX, WARMUP_WINDOWS
from barloom.session import run_concurrently
from barloom.sources.scratch import materialize

_WARMUP_SQL = (
    f"greatest({', '.join(f'feature_params.{name}' for name in WARMUP_WINDOWS)})"
)


@dataclass(frozen=True)
class ModelRows:
    """Lookup tables keyed by ``model_no``: ``narrow`` has one row per model, ``flags`` one per model and symbol flag."""

    narrow: DataFrame
    flags: DataFrame

    @classmethod
    def of(cls, models_df: DataFrame) -> ModelRows:
        """Build the lookup tables from a DataFrame with ``model_no`` and the stored linear model columns."""

        def align_weights_sql(coefs_sql: str) -> str:
            indices = (
                f"int(array_position(feature_columns, '{name}')) - 1"
                for name in FEATURES
            )
            return f"array({', '.join(f'zeroifnull(get({coefs_sql}, {idx}))' for idx in indices)})"

        weights_sql = (
            f"transform(coefficients, own -> {align_weights_sql('own')}) AS weights"
        )
        params_df = models_df.selectExpr(
            "model_no",
            "classes",
            "intercepts",
            weights_sql,
            "feature_params",
            "label_params",
        )
        input_coefs_sql = "transform(feature_columns, (name, at) -> struct(name, transform(coefficients, own -> own[at])))"
        offsets_df = (
            models_df.selectExpr(
                "model_no", f"inline({input_coefs_sql}) AS (name, offsets)"
            )
            .filter(col("name").startswith(SYMBOL_FLAG_PREFIX))
            .selectExpr(
                "model_no",
                f"substr(name, {len(SYMBOL_FLAG_PREFIX) + 1}) AS symbol",
                "offsets",
            )
        )
        return cls(
            *run_concurrently(
                models_df.sparkSession,
                lambda: materialize(params_df),
                lambda: materialize(offsets_df),
            )
        )

    def lookback(self) -> int:
        """Return the number of preceding rows needed to cover every model's indicators and warm-up."""
        return self.narrow.selectExpr(
            f"max(greatest({_WARMUP_SQL}, feature_params.window_small_ma))"
        ).first()[0]

    def with_call(
        self, bars_df: DataFrame, model_no_sql: str, output_col: str
    ) -> DataFrame:
        """Score each bar with its model, adding ``output_col`` as a struct of ``actual_action`` and ``predicted_action``.

        ``model_no_sql`` is a SQL expression that selects each bar's model, whose label thresholds determine
        ``actual_action``. ``bars_df`` must come from ``with_price_history`` and include ``r_next``. The result is null
        for bars that their model cannot score.
        """
        df = lookup_join(
            bars_df.withColumn("model_no", expr(model_no_sql)),
            self.flags,
            ["model_no", "symbol"],
            "left",
        )
        df = with_per_row_indicators(
            lookup_join(df, self.narrow, "model_no")
        ).withColumn("inputs", array(*FEATURES))
        bias_sql = f"(intercepts[at] + zeroifnull(offsets[at])) / {OVERFLOW_SCALE!r}D"
        logit_sql = (
            f"{bias_sql} + {dot_sql('weights[at]', 'inputs', 1 / OVERFLOW_SCALE)}"
        )
        predicted = expr(
            f"array_min(transform(classes, (name, at) -> struct(-({logit_sql}) AS loss, name))).name"
        )
        actual = label_action(col("r_next"), col("label_params"))
        result = struct(
            actual.alias("actual_action"), predicted.alias("predicted_action")
        )
        is_scorable = expr(
            f"size(past) > {_WARMUP_SQL} AND forall(inputs, input -> input IS NOT NULL)"
        )
        return df.select(
            *bars_df.columns,
            pushdown_barrier(when(is_scorable, result)).alias(output_col),
        )
