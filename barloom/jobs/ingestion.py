"""Ingestion jobs for pages, downloads and files. Every job is idempotent for a given output folder."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barloom.jobs.bar_store import SeriesStore
from barloom.operators import ingest, quality, weights
from barloom.operators.bars import (
    filter_by_interval,
    filter_complete_bars,
    with_sequence_number,
    with_local_time,
)
from barloom.operators.datasets import labelled_dataset
from barloom.operators.slices import Ordering
from barloom.params import FEATURES, HOURLY, FeatureParams, LabelParams
from barloom.sources import bar_files
from barloom.sources.provider_frames import AUDIT_COLUMNS, audit_frames
from barloom.sources.reports import write_json, write_record, write_and_read_parquet
from barloom.sources.scratch import materialize
from barloom.sources.tables import OHLCV_COLUMNS, SERIES_KEY
from barloom.sources.weights_files import (
    read_refreshed_weights,
    write_refreshed_weights,
)


def refresh_weights(pages: DataFrame, fallback: DataFrame, out: str) -> DataFrame:
    """Overwrite ``out/weights`` from each index's latest page, or the fallback, and return the written weights."""
    write_refreshed_weights(
        weights.explode_holdings(weights.get_latest_holdings(pages), fallback),
        f"{out}/weights",
    )
    return read_refreshed_weights(pages.sparkSession, f"{out}/weights")


def ingest_bars(
    frames: DataFrame,
    out: str,
    symbol: str | None = None,
    interval: str | None = None,
    days: int = ingest.DEFAULT_DAYS,
) -> SeriesStore:
    """Replace the downloaded series in ``out/bars``, and list unusable frames in ``out/rejected_frames``."""
    if symbol is not None:
        frames = frames.filter(col("symbol") == symbol.upper())
    if interval is not None:
        frames = filter_by_interval(frames, interval)
    write_json(
        audit_frames(frames).filter("status != 'ok'").select(*AUDIT_COLUMNS),
        f"{out}/rejected_frames",
    )
    store = SeriesStore(frames.sparkSession, f"{out}/bars")
    latest_frames = materialize(ingest.get_latest_frames(frames))
    store.replace_series(
        latest_frames, ingest.extract_downloaded_series(latest_frames, days)
    )
    return store


def refresh_store(
    bars: DataFrame, frames: DataFrame, out: str, days: int = ingest.DEFAULT_DAYS
) -> SeriesStore:
    """Seed the store from ``bars``, then run ``ingest_bars``. A rejected download never removes data."""
    SeriesStore(bars.sparkSession, f"{out}/bars").seed(bars)
    return ingest_bars(frames, out, days=days)


@dataclass(frozen=True)
class LandingResult:
    """The result of ``land_constituents``: the store, the newly saved bars, and each constituent's outcome."""

    store: SeriesStore
    saved_bars: DataFrame
    outcomes: DataFrame


def land_constituents(
    constituents: DataFrame,
    frames: DataFrame,
    out: str,
    interval: str,
    days: int,
    retain: bool = True,
) -> LandingResult:
    """Save each symbol on the ``requested`` lines to ``out/bars`` once, and failures to ``out/failed_symbols``."""
    outcomes = materialize(ingest.get_download_outcomes(constituents, frames, interval))
    write_json(outcomes.filter("NOT saved").drop("saved"), f"{out}/failed_symbols")
    saved_symbols = outcomes.filter("saved").select("symbol").distinct()
    latest_frames = ingest.get_latest_frames(filter_by_interval(frames, interval)).join(
        saved_symbols, "symbol", "left_semi"
    )
    saved_bars = materialize(
        ingest.extract_downloaded_series(latest_frames, days, retain)
    )
    store = SeriesStore(frames.sparkSession, f"{out}/bars")
    store.replace_series(
        saved_symbols.withColumn("bar_interval", lit(interval)), saved_bars
    )
    return LandingResult(store, saved_bars, outcomes)


def ingest_components(
    raw_weights: DataFrame,
    frames: DataFrame,
    out: str,
    interval: str = HOURLY,
    days: int = ingest.DEFAULT_DAYS,
) -> DataFrame:
    """Ingest every constituent's full lookback, write quality checks to ``out/quality``, and summarise each index."""
    constituents = weights.uppercase_symbols(raw_weights)
    landed = land_constituents(constituents, frames, out, interval, days, retain=False)
    write_json(
        quality.compute_symbol_quality(
            landed.outcomes.filter("saved"), landed.saved_bars
        ),
        f"{out}/quality",
    )
    return ingest.summarize_ingest(constituents, landed.outcomes, landed.saved_bars)


def scan_files(files: bar_files.BarFileSource, out: str) -> DataFrame:
    """Parse all readable CSV bar files into typed rows, and list the other files in ``out/skipped_files``."""
    write_json(bar_files.skipped_files(files), f"{out}/skipped_files")
    return with_local_time(bar_files.parse_file_rows(files)).select(
        *SERIES_KEY, "row_no", "bar_ts", "local_ts", *OHLCV_COLUMNS
    )


def check_files(
    raw_weights: DataFrame,
    files: bar_files.BarFileSource,
    out: str,
    interval: str = HOURLY,
) -> DataFrame:
    """Write a quality report for every constituent's CSV file to ``out/file_quality``, with details of any issues."""
    return write_and_read_parquet(
        quality.file_quality(weights.uppercase_symbols(raw_weights), files, interval),
        f"{out}/file_quality",
    )


def prepare_dataset(
    files: bar_files.BarFileSource,
    out: str,
    params: FeatureParams = FeatureParams(),
    label_params: LabelParams = LabelParams(),
) -> DataFrame:
    """Write the labelled rows of all CSV bar files to ``out/dataset``, and metadata to ``out/dataset_metadata``."""
    # A file stored in a DataFrame row is bounded by the row size, but one read from a folder may need slicing.
    file_ordering = Ordering(
        SERIES_KEY, ("bar_ts", "row_no"), bounded=isinstance(files, DataFrame)
    )
    dataset = labelled_dataset(
        scan_files(files, out), params, label_params, file_ordering
    )
    columns = (*SERIES_KEY, "row_no", "bar_ts", *FEATURES, "r_next", "action")
    saved_dataset = write_and_read_parquet(dataset.select(*columns), f"{out}/dataset")
    metadata = {
        "feature_columns": list(FEATURES),
        "feature_params": asdict(params),
        "label_params": asdict(label_params),
    }
    write_record(saved_dataset.sparkSession, metadata, f"{out}/dataset_metadata")
    return saved_dataset


def export_bars(bars: DataFrame, out: str) -> DataFrame:
    """Overwrite ``out/bars_csv`` with the complete bars, then read back and return the export."""
    bar_files.write_export(
        with_sequence_number(filter_complete_bars(bars)), f"{out}/bars_csv"
    )
    return bar_files.read_export(bars.sparkSession, f"{out}/bars_csv")
