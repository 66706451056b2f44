"""Technical indicators.

A single window adds each bar's earlier prices as lag columns, and every indicator is plain arithmetic on those
columns. This runs in generated code and takes half the time of sliding aggregates, which Spark recomputes for each
row. Null propagation also gives the intended semantics: a rolling value is null until its frame is full and while
the frame contains a null. Catalyst prunes the lag columns of indicators that the caller does not select.

When window sizes vary by row, the same formulas are evaluated over an array of earlier prices instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.functions.barrier import codegen_barrier
from barloom.functions.numbers import sum_sql
from barloom.operators.bars import CHRONOLOGICAL_ORDERING, nullify_non_finite
from barloom.operators.ordered import apply_rolling_window
from barloom.params import FeatureParams

BAND_DEVIATIONS = 2

# SQL templates over a bar's {close}, {high} and {low} and the {previous} close.
_GAIN_SQL = "if({close} < {previous}, 0, {close} - {previous})"
_LOSS_SQL = "if({close} > {previous}, 0, {previous} - {close})"
# ``greatest`` skips nulls, so the first bar of a series falls back to its high-low range.
_TRUE_RANGE_SQL = (
    "greatest(abs({high} - {low}), abs({high} - {previous}), abs({low} - {previous}))"
)

# Takes a SQL template and the name of a window size parameter, and returns SQL for the rolling mean.
MeanSqlBuilder = Callable[[str, str], str]


def with_indicators(
    bars: DataFrame, window_spec: str, params: FeatureParams
) -> DataFrame:
    """Add all indicators over the SQL window spec that orders each series. Division by zero returns null.

    ``volatility`` is the population standard deviation of the close price, not of returns, and ``rsi`` and ``atr``
    use simple moving averages rather than smoothing.
    """

    def get_price_columns(lag: int) -> dict[str, str]:
        columns = {
            name: _lag_column_name(f"{name}_px", lag)
            for name in ("close", "high", "low")
        }
        return columns | {"previous": _lag_column_name("close_px", lag + 1)}

    def mean_sql(template: str, window_param: str) -> str:
        size = getattr(params, window_param)
        return f"({sum_sql([template.format(**get_price_columns(lag)) for lag in reversed(range(size))])} / {size})"

    max_lags = {
        "close_px": params.lookback,
        "high_px": params.window_atr - 1,
        "low_px": params.window_atr - 1,
    }
    lag_exprs = {
        _lag_column_name(name, lag): f"lag({name}, {lag}) OVER ({window_spec})"
        for name, max_lag in max_lags.items()
        for lag in range(1, max_lag + 1)
    }
    stat_exprs = _build_statistic_exprs(mean_sql, _lag_column_name("close_px", 1))
    stats_df = bars.selectExpr("*", *_alias_formulas(lag_exprs)).selectExpr(
        f"* EXCEPT ({', '.join(lag_exprs)})", *stat_exprs
    )
    return _with_ratios(stats_df, f"{params.rsi_eps}D")


def with_price_history(bars: DataFrame, window_spec: str, lookback: int) -> DataFrame:
    """Add ``past``, an array of prices for the current bar and up to ``lookback`` preceding bars, newest first."""
    frame = f"{window_spec} ROWS {lookback} PRECEDING"
    return bars.selectExpr(
        "*",
        f"reverse(collect_list(struct(close_px, high_px, low_px)) OVER ({frame})) AS past",
    )


def with_per_row_indicators(df: DataFrame) -> DataFrame:
    """Add the same indicators as ``with_indicators`` from each row's ``open_px``, ``past`` and ``feature_params``."""
    price_exprs = {
        name: f"get(past, back).{name}_px" for name in ("close", "high", "low")
    }

    def mean_sql(template: str, window_param: str) -> str:
        size = f"feature_params.{window_param}"
        term = template.format(**price_exprs, previous="get(past, back + 1).close_px")
        return f"(aggregate(sequence({size} - 1, 0), 0D, (total, back) -> total + {term}) / {size})"

    stat_exprs = _build_statistic_exprs(mean_sql, "get(past, 1).close_px")
    current_prices_df = df.selectExpr(
        "*", *[f"past[0].{name}_px AS {name}_px" for name in price_exprs]
    )
    return _with_ratios(
        current_prices_df.selectExpr("*", *stat_exprs), "feature_params.rsi_eps"
    )


def compute_raw_bar_indicators(
    bars: DataFrame, params: FeatureParams = FeatureParams()
) -> DataFrame:
    """Compute indicators for all timestamped bars, even incomplete ones. Windows with an invalid value return null."""
    timestamped_bars = nullify_non_finite(bars).filter(col("bar_ts").isNotNull())
    return apply_rolling_window(
        timestamped_bars,
        CHRONOLOGICAL_ORDERING,
        lambda df, window_spec: with_indicators(df, window_spec, params),
        params.lookback,
    )


def _build_statistic_exprs(mean_sql: MeanSqlBuilder, previous_close: str) -> list[str]:
    def stddev_sql(window_param: str) -> str:
        """Build SQL for the rolling population standard deviation of the close price.

        Centring on the current close avoids catastrophic cancellation and gives exactly zero for a constant window.
        """
        offset = "({close} - close_px)"
        return f"sqrt({mean_sql(f'{offset} * {offset}', window_param)} - power({mean_sql(offset, window_param)}, 2))"

    formulas = {
        "log_return": codegen_barrier(f"ln(close_px) - ln({previous_close})"),
        "range_rel": "try_divide(high_px - low_px, close_px)",
        "body_rel": "try_divide(close_px - open_px, close_px)",
        "ma_s": mean_sql("{close}", "window_small_ma"),
        "ma_l": mean_sql("{close}", "window_large_ma"),
        "volatility": stddev_sql("window_volatility"),
        "band_mid": mean_sql("{close}", "window_bb"),
        "_band_reach": f"{BAND_DEVIATIONS} * {stddev_sql('window_bb')}",
        "avg_gain": mean_sql(_GAIN_SQL, "window_rsi"),
        "avg_loss": mean_sql(_LOSS_SQL, "window_rsi"),
        "true_range": _TRUE_RANGE_SQL.format(
            high="high_px", low="low_px", previous=previous_close
        ),
        "atr": mean_sql(_TRUE_RANGE_SQL, "window_atr"),
    }
    return _alias_formulas(formulas)


def _with_ratios(stats_df: DataFrame, rsi_eps: str) -> DataFrame:
    formulas = {
        "ma_cross": "try_divide(ma_s - ma_l, ma_l)",
        "band_upper": "band_mid + _band_reach",
        "band_lower": "band_mid - _band_reach",
        "bb_width": "try_divide(2 * _band_reach, band_mid)",
        "rsi": f"100 - 100 / (1 + (avg_gain + {rsi_eps}) / (avg_loss + {rsi_eps}))",
        "atr_rel": "try_divide(atr, close_px)",
    }
    return stats_df.selectExpr("* EXCEPT (_band_reach)", *_alias_formulas(formulas))


def _alias_formulas(formulas: dict[str, str]) -> list[str]:
    return [f"{formula} AS {name}" for name, formula in formulas.items()]


def _lag_column_name(column: str, lag: int) -> str:
    return f"_{column}_{lag}" if lag else column
