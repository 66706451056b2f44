"""Parsing of price provider downloads, whose header layout and time zone vary between frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    exists,
    get,
    lit,
    nullif,
    nullifzero,
    posexplode,
    transform,
    translate,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from barloom.functions.barrier import pushdown_barrier
from barloom.functions.casing import ascii_lower
from barloom.functions.times import parse_stamp
from barloom.sources.tables import OHLCV_COLUMNS, EXTERNAL_OHLCV_COLUMNS, SERIES_KEY

# Used to detect which header level holds field names rather than symbols.
FIELD_NAMES = ("open", "high", "low", "close", "adj close", "adj_close", "volume")
AUDIT_COLUMNS = (
    "frame_id",
    *SERIES_KEY,
    "n_rows",
    "header_level",
    "close_source",
    "missing_columns",
    "status",
)


def audit_frames(frames_df: DataFrame) -> DataFrame:
    """Add each frame's header validation result and ``cell_at``, the indices of its OHLCV columns.

    The ``status`` is 'empty', 'missing_columns' or 'ok'. The adjusted close is a fallback only for a missing close
    column, never for an individual null close. Already audited frames are returned unchanged.
    """
    if "cell_at" in frames_df.columns:
        return frames_df

    def find_column_index(name: str | Column) -> Column:
        return nullif(array_position("_names", lit(name)), lit(0)).cast("int") - 1

    has_field_names = transform(
        "header_levels",
        lambda level: exists(level, lambda name: ascii_lower(name).isin(*FIELD_NAMES)),
    )
    level = coalesce(
        nullifzero(array_position(has_field_names, True)),
        nullifzero(array_size("header_levels")),
    )
    normalised_names = transform(
        try_element_at("header_levels", "header_level"),
        lambda name: translate(trim(ascii_lower(name)), " ", "_"),
    )
    close_source = when(array_contains("_names", "close"), "close").when(
        array_contains("_names", "adj_close"), "adj_close"
    )
    indices = array(
        *[
            find_column_index(col("close_source") if name == "close" else name)
            for name in EXTERNAL_OHLCV_COLUMNS
        ]
    )
    missing = [
        when(get("cell_at", index).isNull(), name)
        for index, name in enumerate(EXTERNAL_OHLCV_COLUMNS)
    ]
    status = when(col("n_rows") == 0, "empty").when(
        col("missing_columns") != "", "missing_columns"
    )
    return (
        frames_df.withColumns(
            {
                "header_level": level.cast("int"),
                "n_rows": zeroifnull(array_size("frame_rows")),
            }
        )
        .withColumn("_names", normalised_names)
        .withColumn("close_source", close_source)
        .withColumn("cell_at", indices)
        .withColumn("missing_columns", concat_ws(",", *missing))
        .withColumn("status", pushdown_barrier(status.otherwise("ok")))
        .drop("_names")
    )


def filter_usable_frames(frames_df: DataFrame) -> DataFrame:
    """Return the audited frames that are non-empty and have all required columns."""
    return audit_frames(frames_df).filter(col("status") == "ok")


def frame_rows(usable_df: DataFrame) -> DataFrame:
    """Explode usable frames to one typed but uncleaned bar per row, with a 1-based ``row_no``."""
    frame_columns = ("frame_id", *SERIES_KEY, "fetched_at")
    ohlcv = [
        get("row.cells", get("cell_at", index)).alias(name)
        for index, name in enumerate(OHLCV_COLUMNS)
    ]
    return usable_df.select(
        *frame_columns, "cell_at", posexplode("frame_rows").alias("position", "row")
    ).select(
        *frame_columns,
        (col("position") + 1).alias("row_no"),
        pushdown_barrier(parse_stamp(col("row.stamp"))).alias("bar_ts"),
        *ohlcv,
    )
