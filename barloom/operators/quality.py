"""Data quality checks for bar series. They only report metrics and never repair or reject a series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from barloom.functions import times
from barloom.operators.bars import is_complete
from barloom.operators.joins import broadcast_if_small
from barloom.params import HOURLY
from barloom.sources.bar_files import (
    BarFileSource,
    audit_files,
    parse_file_rows,
    filter_files_by_interval,
)
from barloom.sources.tables import SERIES_KEY

# 30 trading sessions of 6.5 hours each. The same count is used for every interval.
EXPECTED_BARS = 195
QUALITY_METRICS = (
    "total_bars",
    "coverage_pct",
    "missing_bars",
    "duplicate_timestamps",
    "outside_market_hours",
)

_EMPTY_SERIES_METRICS = dict.fromkeys(QUALITY_METRICS, 0) | {
    "missing_bars": EXPECTED_BARS
}


def compute_series_quality(bars: DataFrame) -> DataFrame:
    """Compute each series' percentage of complete bars and its total, missing, duplicate and off-hours bar counts."""
    return bars.groupBy(*SERIES_KEY).agg(*_build_quality_aggregates())


def compute_symbol_quality(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute quality metrics for each listed symbol from bars of one interval, including symbols with no bars."""
    metrics = bars.groupBy("symbol").agg(*_build_quality_aggregates())
    return (
        symbols.select("symbol")
        .distinct()
        .join(metrics, "symbol", "left")
        .fillna(_EMPTY_SERIES_METRICS)
    )


def file_quality(
    symbols: DataFrame, files: BarFileSource, interval: str = HOURLY
) -> DataFrame:
    """Return a ``status`` for each symbol's CSV file, with quality metrics if it is 'ok' and ``details`` otherwise."""
    files = filter_files_by_interval(files, interval)
    headers = audit_files(files).select(
        "symbol", col("header").isNotNull().alias("has_header"), "missing_columns"
    )
    malformed_row_no = when(
        (col("stamp") != "") & col("bar_ts").isNull(), col("row_no")
    )
    metrics = (
        parse_file_rows(files)
        .groupBy("symbol")
        .agg(
            *_build_quality_aggregates(),
            F.min(malformed_row_no).alias("unreadable_row"),
        )
    )

    def build_outcome(status: str, details: str | Column | None) -> Column:
        return struct(
            lit(status).alias("status"), lit(details).cast("string").alias("details")
        )

    outcome = (
        when(
            col("has_header").isNull(),
            build_outcome("missing_file", "no file of this name"),
        )
        .when(~col("has_header"), build_outcome("error", "no header line"))
        .when(
            col("missing_columns") != "",
            build_outcome(
                "missing_columns", expr("'header lacks ' || missing_columns")
            ),
        )
        .when(
            col("unreadable_row") > 0,
            build_outcome(
                "error", expr("'unreadable timestamp in row ' || unreadable_row")
            ),
        )
        .otherwise(build_outcome("ok", None))
    )
    metrics_if_ok = [
        when(col("outcome.status") == "ok", col(name)).alias(name)
        for name in QUALITY_METRICS
    ]
    return (
        symbols.select("symbol")
        .dropna()
        .distinct()
        .join(headers, "symbol", "left")
        .join(metrics, "symbol", "left")
        .fillna(_EMPTY_SERIES_METRICS)
        .withColumn("outcome", outcome)
        .select("symbol", "outcome.status", *metrics_if_ok, "outcome.details")
    )


def compute_series_extent(bars: DataFrame) -> DataFrame:
    """Return each series' ``newest_ts`` (including incomplete bars), next bar time and whether any bar is complete."""
    return (
        bars.groupBy(*SERIES_KEY)
        .agg(
            F.max("bar_ts").alias("newest_ts"),
            (count_if(is_complete()) > 0).alias("has_complete_bar"),
        )
        .withColumn(
            "timestamp_next", times.next_bar_time(col("newest_ts"), col("bar_interval"))
        )
    )


def compute_freshness(bars: DataFrame) -> DataFrame:
    """Compute how many seconds each series lags behind the latest bar of its interval."""
    latest_by_interval = bars.groupBy("bar_interval").agg(
        F.max("bar_ts").alias("overall_ts")
    )
    lag = (col("overall_ts") - col("newest_ts")).cast("long")
    return (
        compute_series_extent(bars)
        .join(broadcast_if_small(latest_by_interval), "bar_interval")
        .select(
            *SERIES_KEY,
            "newest_ts",
            "overall_ts",
            lag.alias("lag_seconds"),
            "timestamp_next",
        )
    )


def _build_quality_aggregates() -> list[Column]:
    """Build the aggregate expressions for ``QUALITY_METRICS``.

    Spark shuffles a distinct count by the counted value, so a skewed series is distributed by timestamp.
    """
    total = count("*")
    metrics = (
        total,
        F.round(count_if(is_complete()) * 100 / total, 2),
        greatest(EXPECTED_BARS - total, lit(0)),
        total - count_distinct("bar_ts") - F.max(col("bar_ts").isNull().cast("int")),
        count_if(times.outside_market_hours(col("bar_ts"))),
    )
    return [metric.alias(name) for metric, name in zip(metrics, QUALITY_METRICS)]
