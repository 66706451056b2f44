"""Evaluate historical index signals against constituent returns up to the next signal."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr

from barloom.operators.backtest import at_ticks, replay_signals, tick_probes
from barloom.operators.bars import filter_complete_bars
from barloom.operators.ordered import apply_rolling_window
from barloom.operators.slices import Ordering
from barloom.params import SignalParams
from barloom.session import run_concurrently
from barloom.sources.scratch import materialize


def compute_period_returns(
    calls: DataFrame,
    bars: DataFrame,
    index_weights: DataFrame,
    thresholds: SignalParams = SignalParams(),
) -> DataFrame:
    """Return backtest signals with the weighted ``period_return`` up to the next signal, excluding each index's last.

    Prices are forward-filled from the last close with no staleness limit. A constituent contributes 0 unless its
    start and end prices are both positive.
    """
    probes, calls = run_concurrently(
        bars.sparkSession,
        partial(tick_probes, bars, index_weights),
        partial(materialize, calls),
    )
    closes = filter_complete_bars(bars).selectExpr(
        "symbol", "bar_ts AS available_at", "bar_id AS price_id", "close_px AS price"
    )
    snapshots = at_ticks(probes, closes, calls).select(
        "index_id", "symbol", "signal_ts", "weight", "price", "action"
    )
    snapshots = materialize(snapshots)
    price_pairs = apply_rolling_window(
        snapshots.drop("action"),
        Ordering(("index_id", "symbol"), ("signal_ts",)),
        lambda rows, window_sql: rows.selectExpr(
            "*", f"lead(price) OVER ({window_sql}) AS next_price"
        ),
        after=1,
    )
    # Calls never expire, so the tick after a signal also has a signal. The lead symbol has a price at every tick.
    weighted_return = (
        "if(price > 0 AND next_price > 0, weight * (next_price - price) / price, 0)"
    )
    periods = price_pairs.filter("next_price IS NOT NULL").groupBy(
        "index_id", "signal_ts"
    )
    returns = periods.agg(expr(f"round(sum({weighted_return}), 12) AS period_return"))
    signal_history = replay_signals(snapshots.filter("action IS NOT NULL"), thresholds)
    return signal_history.join(returns, ["index_id", "signal_ts"])


def summarize_signal_performance(period_returns: DataFrame) -> DataFrame:
    """Compute the total, up and down period counts, mean return and hit rate per index and signal."""
    summary = period_returns.groupBy("index_id", "signal").agg(
        count("*").alias("n_periods"),
        count_if(col("period_return") > 0).alias("n_up"),
        count_if(col("period_return") < 0).alias("n_down"),
        avg("period_return").alias("mean_return"),
    )
    hits = "CASE signal WHEN 'BUY /NQ' THEN n_up WHEN 'SELL /NQ' THEN n_down END"
    return summary.selectExpr("*", f"{hits} / n_periods AS hit_rate")
