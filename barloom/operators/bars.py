"""Cleaning, filtering and merging of stored bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from barloom.functions import times
from barloom.functions.numbers import finite_or_null
from barloom.operators.ordered import last_row, latest_n_per_group, numbered
from barloom.operators.slices import Ordering
from barloom.params import FIVE_MINUTES
from barloom.sources.tables import OHLCV_COLUMNS, SERIES_KEY, require_columns

BAR_KEY = (*SERIES_KEY, "bar_ts")
BAR_COLUMNS = ("bar_id", *BAR_KEY, *OHLCV_COLUMNS)
CHRONOLOGICAL_ORDERING = Ordering(SERIES_KEY, ("bar_ts", "bar_id"))
# Chronological ordering for series that are already limited to a few rows.
BOUNDED_SERIES_ORDERING = Ordering(
    SERIES_KEY, CHRONOLOGICAL_ORDERING.order, bounded=True
)
STORED_VERSION_ORDERING = Ordering(BAR_KEY, ("bar_id",))
DELIVERY_VERSION_ORDERING = Ordering(BAR_KEY, ("sent_at", "delivery_id"))
# Stored rows have a null sent_at and nulls sort first, so deliveries always take precedence over stored rows.
BAR_VERSION_ORDERING = Ordering(BAR_KEY, ("sent_at", "delivery_id", "bar_id"))

# Retention policy: the minimum lookback in days, and the bars retained per series for five-minute and other intervals.
MIN_LOOKBACK_DAYS = 14
RETAINED_FIVE_MINUTE_BARS = 820
DEFAULT_RETAINED_BARS = 220


def is_complete() -> Column:
    """Return a predicate for bars with a timestamp and finite OHLCV values. Treat a null result as false."""
    return expr(
        " AND ".join(
            [
                "bar_ts IS NOT NULL",
                *[f"abs({name}) < double('inf')" for name in OHLCV_COLUMNS],
            ]
        )
    )


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that have a timestamp and finite OHLCV values."""
    require_columns(bars, ("bar_ts", *OHLCV_COLUMNS), "bars")
    return bars.filter(is_complete())


def filter_by_interval(df: DataFrame, interval: str) -> DataFrame:
    """Return the rows with the given bar interval."""
    return df.filter(col("bar_interval") == interval)


def nullify_non_finite(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite OHLCV values with null, without dropping any bars."""
    require_columns(bars, OHLCV_COLUMNS, "bars")
    return bars.withColumns({name: finite_or_null(col(name)) for name in OHLCV_COLUMNS})


def session_bars(bars: DataFrame) -> DataFrame:
    """Return the complete bars within the trading session."""
    return filter_complete_bars(bars).filter(times.in_session(col("bar_ts")))


def with_local_time(bars: DataFrame) -> DataFrame:
    """Add the timestamp in the exchange's time zone as ``local_ts``."""
    return bars.withColumn("local_ts", times.exchange_time(col("bar_ts")))


def with_sequence_number(bars: DataFrame) -> DataFrame:
    """Add ``seq``, a 1-based row number within each series, ordered by timestamp with nulls last."""
    flagged_df = bars.withColumn("_undated", col("bar_ts").isNull())
    return numbered(
        flagged_df, Ordering(SERIES_KEY, ("_undated", *CHRONOLOGICAL_ORDERING.order))
    ).drop("_undated")


def get_symbol_history(bars: DataFrame, symbol: str, interval: str) -> DataFrame:
    """Return all stored bars for a symbol (case-insensitive) and interval, with ``seq`` and ``local_ts``."""
    series_df = filter_by_interval(bars, interval).filter(
        col("symbol") == symbol.upper()
    )
    return with_local_time(with_sequence_number(nullify_non_finite(series_df)))


def within_lookback(as_of: Column, days: int) -> Column:
    """Return a predicate for bars at most ``max(days, MIN_LOOKBACK_DAYS)`` days older than ``as_of``."""
    return col("bar_ts") >= as_of - times.days(max(days, MIN_LOOKBACK_DAYS))


def apply_retention_limit(
    bars: DataFrame, ordering: Ordering = CHRONOLOGICAL_ORDERING
) -> DataFrame:
    """Keep the latest 820 bars of each five-minute series and 220 of any other series, adding ``age_rank``."""
    limit = when(
        col("bar_interval") == FIVE_MINUTES, RETAINED_FIVE_MINUTE_BARS
    ).otherwise(DEFAULT_RETAINED_BARS)
    return latest_n_per_group(
        bars, ordering, max(RETAINED_FIVE_MINUTE_BARS, DEFAULT_RETAINED_BARS)
    ).filter(col("age_rank") <= limit)


def collect_timestamp_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Collect an aggregate as a nullable timestamp literal, which allows predicate pushdown and file skipping."""
    return lit(df.agg(agg_expr.cast("string")).first()[0]).cast("timestamp_ntz")


def get_latest_timestamp(bars: DataFrame) -> Column:
    """Return the timestamp of the latest complete bar."""
    return collect_timestamp_literal(filter_complete_bars(bars), F.max("bar_ts"))


def apply_retention(bars: DataFrame, days: int = 60) -> DataFrame:
    """Apply the retention policy, measuring the lookback from the latest complete bar across all series."""
    return apply_retention_limit(
        filter_complete_bars(bars).filter(
            within_lookback(get_latest_timestamp(bars), days)
        )
    )


def union_bar_versions(stored_bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union complete stored bars with accepted deliveries, filling each side's missing ID columns with null."""
    return filter_complete_bars(stored_bars).unionByName(
        deliveries, allowMissingColumns=True
    )


def winning_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate bars by series and timestamp, keeping the latest delivery or, if none, the last stored row."""
    return last_row(versions, BAR_VERSION_ORDERING)


def get_latest_bars(deduplicated_bars: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` bars of each series. The input must be unique by series and timestamp."""
    return latest_n_per_group(
        deduplicated_bars, Ordering(SERIES_KEY, ("bar_ts",)), count
    ).drop("age_rank")
