"""Queries on provider downloads and CSV archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import ingestion
from barloom.operators.ingest import get_download_outcomes, normalize_frames
from barloom.params import HOURLY
from barloom.plans.inputs import read_index_lines
from barloom.sources.bar_files import skipped_files
from barloom.sources.provider_frames import AUDIT_COLUMNS, audit_frames
from barloom.sources.scratch import scratch_path
from barloom.sources.tables import OHLCV_COLUMNS, SERIES_KEY, read_table, read_tables


def audit_provider_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each download's header, reporting the field-name level, close price source and missing fields."""
    return audit_frames(read_table(spark, data_dir, "provider_frames")).select(
        *AUDIT_COLUMNS
    )


def normalize_provider_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, in-session bars from all valid downloads, with UTC and exchange-local timestamps."""
    bars = normalize_frames(read_table(spark, data_dir, "provider_frames"))
    return bars.select(
        "frame_id", "row_no", *SERIES_KEY, "bar_ts", "local_ts", *OHLCV_COLUMNS
    )


def ingest_symbol_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest valid download per series, apply the retention policy and return the stored bars."""
    store = ingestion.ingest_bars(
        read_table(spark, data_dir, "provider_frames"), scratch_path(spark, "ingest")
    )
    return store.read().selectExpr(
        *SERIES_KEY, "bar_id AS seq", "frame_id", "bar_ts", *OHLCV_COLUMNS
    )


def ingest_index_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest hourly constituent bars and report the success count and failed constituents per index."""
    weights, frames = read_tables(spark, data_dir, "index_weights", "provider_frames")
    return ingestion.ingest_components(
        weights, frames, scratch_path(spark, "components")
    )


def failed_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List constituents that have no valid hourly download, with the failure reason."""
    outcomes = get_download_outcomes(
        read_index_lines(spark, data_dir),
        read_table(spark, data_dir, "provider_frames"),
        HOURLY,
    )
    return outcomes.filter("NOT saved").drop("saved")


def skipped_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV files that match the series naming pattern but cannot be read, with their missing columns."""
    return skipped_files(read_table(spark, data_dir, "bar_files"))


def scan_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all per-symbol CSV files into one typed table, parsing the series key from each file name."""
    return ingestion.scan_files(
        read_table(spark, data_dir, "bar_files"), scratch_path(spark, "scan")
    )


def bar_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file presence, columns and data quality metrics for each constituent's hourly CSV file."""
    weights, files = read_tables(spark, data_dir, "index_weights", "bar_files")
    return ingestion.check_files(
        weights, files, scratch_path(spark, "file-quality")
    ).drop("details")


def prepare_dataset_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pooled, labelled feature table directly from the CSV files."""
    return ingestion.prepare_dataset(
        read_table(spark, data_dir, "bar_files"), scratch_path(spark, "dataset")
    )
