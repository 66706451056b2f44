"""Ingest provider downloads into clean bar series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    max_by,
    sort_array,
    struct,
    when,
)

from barloom.operators.bars import (
    filter_by_interval,
    apply_retention_limit,
    session_bars,
    with_local_time,
    within_lookback,
)
from barloom.operators.joins import lookup_join
from barloom.operators.ordered import last_row, numbered
from barloom.operators.slices import Ordering
from barloom.operators.weights import aggregate_constituents
from barloom.sources.provider_frames import (
    audit_frames,
    frame_rows,
    filter_usable_frames,
)
from barloom.sources.tables import OHLCV_COLUMNS, SERIES_KEY

DEFAULT_DAYS = 30
FRAME_VERSION_ORDERING = Ordering(SERIES_KEY, ("fetched_at", "frame_id"))

# Each series here is exploded from a single frame, so its size is bounded by that of one input row.
_FRAME_ROW_ORDERING = Ordering(
    (*SERIES_KEY, "frame_id"), ("bar_ts", "row_no"), bounded=True
)


def normalize_frames(frames: DataFrame) -> DataFrame:
    """Return the complete, in-session bars of every usable frame."""
    return with_local_time(session_bars(frame_rows(filter_usable_frames(frames))))


def get_latest_frames(frames: DataFrame) -> DataFrame:
    """Return the latest usable frame of each series, which fully replaces older frames."""
    return last_row(filter_usable_frames(frames), FRAME_VERSION_ORDERING)


def extract_downloaded_series(
    latest_frames: DataFrame, days: int = DEFAULT_DAYS, enforce_retention: bool = True
) -> DataFrame:
    """Extract the clean bars within each download's lookback period, numbered chronologically as ``seq``.

    Expects the output of ``get_latest_frames``. With ``enforce_retention``, only the latest bars up to the retention
    limit are kept.
    """
    bars = session_bars(frame_rows(latest_frames)).filter(
        within_lookback(col("fetched_at"), days)
    )
    retained_bars = (
        apply_retention_limit(bars, _FRAME_ROW_ORDERING) if enforce_retention else bars
    )
    return numbered(retained_bars, _FRAME_ROW_ORDERING).select(
        *SERIES_KEY, "seq", "frame_id", "bar_ts", *OHLCV_COLUMNS
    )


def frame_status_message() -> Column:
    """Format an audited frame's status, including any missing columns."""
    return concat_ws(
        ": ", "status", when(col("status") == "missing_columns", col("missing_columns"))
    )


def get_download_outcomes(
    constituent_lines: DataFrame, frames: DataFrame, interval: str
) -> DataFrame:
    """Return one row per constituent with a ``saved`` flag and, if false, its latest download's failure ``reason``.

    A usable frame counts as saved even if cleaning drops all of its bars.
    """
    download_status = (
        audit_frames(filter_by_interval(frames, interval))
        .groupBy("symbol")
        .agg(
            bool_or(col("status") == "ok").alias("saved"),
            max_by(frame_status_message(), struct(*FRAME_VERSION_ORDERING.order)).alias(
                "reason"
            ),
        )
    )
    return lookup_join(
        aggregate_constituents(constituent_lines), download_status, "symbol", "left"
    ).selectExpr(
        "index_id",
        "symbol",
        "first_line_no",
        "coalesce(saved, false) AS saved",
        "if(saved, NULL, coalesce(reason, 'no_download')) AS reason",
    )


def count_downloads(constituent_lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count the requested (``total``) and ``saved`` symbols for each index in ``constituent_lines``."""
    counts = outcomes.groupBy("index_id").agg(
        count("*").alias("total"), count_if("saved").alias("saved")
    )
    return (
        constituent_lines.select("index_id")
        .distinct()
        .join(counts, "index_id", "left")
        .fillna(0, ["total", "saved"])
    )


def summarize_ingest(
    constituent_lines: DataFrame, outcomes: DataFrame, saved_bars: DataFrame
) -> DataFrame:
    """Extend ``count_downloads`` with failed symbols in listed order, the saved bar count and an overall ``status``."""
    bar_counts = saved_bars.groupBy("symbol").agg(count("*").alias("n_bars"))
    failures = sort_array(
        collect_list(when(~col("saved"), struct("first_line_no", "symbol")))
    )
    index_details = (
        lookup_join(outcomes, bar_counts, "symbol", "left")
        .groupBy("index_id")
        .agg(
            array_join(failures["symbol"], ",").alias("failed_symbols"),
            F.sum("n_bars").alias("bars_saved"),
        )
    )
    return (
        count_downloads(constituent_lines, outcomes)
        .join(index_details, "index_id", "left")
        .fillna({"failed_symbols": "", "bars_saved": 0})
        .withColumn("status", when(col("saved") == 0, "failed").otherwise("ok"))
    )
