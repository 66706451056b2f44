"""Schemas and Parquet readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.session import estimate_size_bytes, get_task_slots

SERIES_KEY = ("symbol", "bar_interval")
OHLCV_COLUMNS = ("open_px", "high_px", "low_px", "close_px", "volume")
# OHLCV column names used in files, downloads and requests, in the same order as above.
EXTERNAL_OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")

BAR_FIELDS = "symbol string, bar_interval string, bar_ts timestamp_ntz, " + ", ".join(
    f"{name} double" for name in OHLCV_COLUMNS
)
# Schema of a bar version, which may come from the stored bars or a feed delivery.
VERSION_FIELDS = (
    f"{BAR_FIELDS}, bar_id bigint, sent_at timestamp_ntz, delivery_id bigint"
)
LINEAR_MODEL_FIELDS = (
    "feature_columns array<string>, classes array<string>, "
    "intercepts array<double>, coefficients array<array<double>>, "
    "feature_params struct<window_small_ma: int, window_large_ma: int, window_volatility: int, "
    "window_rsi: int, window_atr: int, window_bb: int, rsi_eps: double>, "
    "label_params struct<threshold_t1: double, threshold_t2: double>"
)
_REQUEST_FIELDS = "request_id bigint, received_at timestamp_ntz"

SCHEMAS = {
    "bars": f"bar_id bigint, {BAR_FIELDS}",
    "bar_feed": f"delivery_id bigint, sent_at timestamp_ntz, {BAR_FIELDS}",
    "provider_frames": (
        "frame_id bigint, symbol string, bar_interval string, fetched_at timestamp_ntz, "
        "header_levels array<array<string>>, frame_rows array<struct<stamp: string, cells: array<double>>>"
    ),
    "bar_files": "file_name string, modified_at timestamp_ntz, csv_text string",
    "holdings_pages": "page_id bigint, index_id bigint, fetched_at timestamp_ntz, http_status int, html string",
    "index_weights": "index_id bigint, line_no bigint, symbol string, weight double",
    "fallback_weights": "line_no bigint, symbol string, weight double",
    "lookup_requests": f"{_REQUEST_FIELDS}, route string, symbol string, index_id bigint, bar_interval string",
    "bar_requests": f"{_REQUEST_FIELDS}, body_json string",
    "vector_requests": f"{_REQUEST_FIELDS}, features_list array<array<double>>, symbols array<string>",
    "prediction_log": (
        "prediction_id bigint, logged_at timestamp_ntz, model_name string, symbol string, bar_ts timestamp_ntz, "
        "predicted_action string, confidence double"
    ),
    "model_bundles": f"model_version bigint, stage string, {LINEAR_MODEL_FIELDS}",
    "model_releases": f"release_id bigint, released_at timestamp_ntz, model_version bigint, {LINEAR_MODEL_FIELDS}",
}
# Tables with a whole document per row are small on disk but expensive to parse. They are repartitioned
# when they are too small to have a Parquet row group for every task slot.
_DOCUMENT_TABLES = ("provider_frames", "bar_files", "holdings_pages")
_ROW_GROUP_BYTES = 128 * 2**20


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    """Raise a ValueError listing any required columns missing from ``df``."""
    actual_columns = df.columns
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise ValueError(
            f"Missing required columns in {source_name}: {', '.join(missing)}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its declared schema. Missing columns raise instead of being null-filled."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(df, schema.names, name)
    if (
        name in _DOCUMENT_TABLES
        and estimate_size_bytes(df) < get_task_slots(spark) * _ROW_GROUP_BYTES
    ):
        df = df.repartition(get_task_slots(spark), schema.names[0])
    return df.to(schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir`` in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
