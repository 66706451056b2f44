"""Latest quotes and the model-free index analytics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from barloom.functions import actions
from barloom.operators.bars import (
    CHRONOLOGICAL_ORDERING,
    BOUNDED_SERIES_ORDERING,
    filter_by_interval,
    filter_complete_bars,
)
from barloom.operators.joins import lookup_join
from barloom.operators.ordered import latest_n_per_group, apply_rolling_window
from barloom.operators.weights import aggregate_constituents
from barloom.params import HOURLY, FeatureParams, SignalParams
from barloom.sources.scratch import materialize
from barloom.sources.tables import SERIES_KEY

QUOTE_COLUMNS = (*SERIES_KEY, "bar_ts", "price", "volume", "price_change", "change_pct")
# Low and high volatility thresholds, as mean absolute percentage change.
RISK_BOUNDS = (1.0, 3.0)


def with_change(bars: DataFrame, series: str) -> DataFrame:
    """Add ``price_change`` and ``change_pct`` from the previous close; both are 0 on a series' first bar."""
    return bars.selectExpr(
        "*", f"lag(close_px) OVER ({series}) AS _previous"
    ).selectExpr(
        "* EXCEPT (_previous)",
        "if(_previous IS NULL, 0, close_px - _previous) AS price_change",
        "if(_previous IS NULL, 0, try_divide(close_px - _previous, _previous) * 100) AS change_pct",
    )


def get_last_two_bars(bars: DataFrame) -> DataFrame:
    """Return the quote inputs: each series' latest two complete bars, with ``age_rank`` and price changes."""
    return apply_rolling_window(
        latest_n_per_group(filter_complete_bars(bars), CHRONOLOGICAL_ORDERING, 2),
        BOUNDED_SERIES_ORDERING,
        with_change,
        before=1,
    )


def to_quotes(last_two_bars: DataFrame) -> DataFrame:
    """Convert the output of ``get_last_two_bars`` to one quote per series."""
    return (
        last_two_bars.filter("age_rank = 1")
        .withColumnRenamed("close_px", "price")
        .select(*QUOTE_COLUMNS)
    )


def latest_quotes(bars: DataFrame) -> DataFrame:
    """Return each series' latest price and volume, with the change from the previous bar and its ``polarity``."""
    polarity = when(col("price_change") >= 0, "positive").otherwise("negative")
    return to_quotes(get_last_two_bars(bars)).withColumn("polarity", polarity)


def get_constituent_quotes(
    bars: DataFrame, index_weights: DataFrame, interval: str = HOURLY
) -> DataFrame:
    """Return one row per index and quoted constituent, using the weight from the constituent's first entry."""
    return lookup_join(
        aggregate_constituents(index_weights),
        latest_quotes(filter_by_interval(bars, interval)),
        "symbol",
    )


def with_momentum_actions(quotes: DataFrame) -> DataFrame:
    """Return the momentum rule's action, score and weighted score for each quoted constituent."""
    return (
        quotes.withColumn("action", actions.momentum_action(col("change_pct")))
        .withColumn("score", actions.action_score(col("action")))
        .selectExpr(
            "index_id",
            "symbol",
            "change_pct",
            "action",
            "score",
            "weight",
            "score * weight AS weighted_score",
        )
    )


def compute_momentum_calls(
    bars: DataFrame, warmup: int = FeatureParams().warmup
) -> DataFrame:
    """Compute the momentum action for each complete bar after the warm-up, with its timestamp as ``available_at``."""

    def with_change_and_warmup_flag(rows: DataFrame, series: str) -> DataFrame:
        return with_change(
            rows.selectExpr("*", f"row_number() OVER ({series}) > {warmup} AS _warm"),
            series,
        )

    changes = apply_rolling_window(
        filter_complete_bars(bars),
        CHRONOLOGICAL_ORDERING,
        with_change_and_warmup_flag,
        before=max(warmup, 1),
    ).filter("_warm")
    action = actions.momentum_action(col("change_pct"))
    return changes.select(
        "symbol", col("bar_ts").alias("available_at"), "bar_id", action.alias("action")
    )


def compute_rule_signal(
    quotes: DataFrame, thresholds: SignalParams = SignalParams()
) -> DataFrame:
    """Compute each index's momentum stance and futures signal. Thresholds are exclusive, unlike for model signals."""
    wss, stance = col("wss"), col("stance")
    stance_expr = (
        when(wss > thresholds.buy, "BULLISH")
        .when(wss < thresholds.sell, "BEARISH")
        .otherwise("NEUTRAL")
    )
    signal = (
        when(stance == "BULLISH", "LONG /NQ")
        .when(stance == "BEARISH", "SHORT /NQ")
        .otherwise("HOLD /NQ")
    )
    return (
        with_momentum_actions(quotes)
        .groupBy("index_id")
        .agg(
            count("*").alias("n"),
            actions.weighted_sentiment("weighted_score").alias("wss"),
        )
        .withColumn("stance", stance_expr)
        .withColumns(
            {"signal": signal, "confidence_level": actions.stance_confidence(stance)}
        )
    )


def risk_metrics(quotes: DataFrame) -> DataFrame:
    """Compute each index's mean and maximum absolute change and ``risk_flag`` over positively priced constituents."""
    low_threshold, high_threshold = RISK_BOUNDS
    abs_change = F.abs("change_pct")
    avg_volatility = col("avg_volatility")
    return (
        quotes.filter("price > 0 AND change_pct IS NOT NULL")
        .groupBy("index_id")
        .agg(
            count("*").alias("n_symbols"),
            avg(abs_change).alias("avg_volatility"),
            F.max(abs_change).alias("max_volatility"),
        )
        .withColumn(
            "risk_flag",
            when(avg_volatility > high_threshold, "high").when(
                avg_volatility < low_threshold, "low"
            ),
        )
    )


def change_histogram(quotes: DataFrame, bins: int = 10) -> DataFrame:
    """Count each index's constituents in equal-width bins of ``change_pct``, including empty bins."""
    changes = materialize(
        quotes.select("index_id", "change_pct").filter("change_pct IS NOT NULL")
    )
    ranges = changes.groupBy("index_id").agg(
        F.min("change_pct").alias("low"), F.max("change_pct").alias("high")
    )
    low = col("low")
    range_width = col("high") - col("low")
    bin_no = col("bin_no")
    raw_bin_no = (
        zeroifnull(floor(try_divide(bins * (col("change_pct") - low), range_width))) + 1
    )
    counts = (
        lookup_join(changes, ranges, "index_id")
        .groupBy("index_id", least(raw_bin_no, lit(bins)).cast("int").alias("bin_no"))
        .agg(count("*").alias("n_symbols"))
    )
    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(1), lit(bins)))).select(
        "index_id",
        "bin_no",
        (low + (bin_no - 1) * range_width / bins).alias("bin_low"),
        (low + bin_no * range_width / bins).alias("bin_high"),
    )
    return all_bins.join(counts, ["index_id", "bin_no"], "left").fillna(0, "n_symbols")
