"""Queries on index holdings and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.ingestion import refresh_weights
from barloom.operators import weights
from barloom.operators.bars import BAR_COLUMNS
from barloom.plans.inputs import read_all_bars, index_lines, read_index_lines
from barloom.sources.holdings_pages import explode_page_lines
from barloom.sources.scratch import scratch_path
from barloom.sources.tables import read_table, read_tables


def parse_holdings_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols and weights from the first table of each stored page, or the page's failure status."""
    holdings_df = explode_page_lines(read_table(spark, data_dir, "holdings_pages"))
    return holdings_df.select(
        "page_id", "line_no", "index_id", "status", "symbol", "weight"
    )


def refresh_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's normalised weights from its latest page, or the fallback weights if that page failed."""
    pages_df, fallback_df = read_tables(
        spark, data_dir, "holdings_pages", "fallback_weights"
    )
    return refresh_weights(pages_df, fallback_df, scratch_path(spark, "weights"))


def load_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored weights, upper-casing symbols, normalising weights and flagging each symbol's first line."""
    return weights.with_first_flag(index_lines(spark, data_dir))


def index_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's distinct symbols with their first line, that line's weight and their total weight."""
    return weights.aggregate_constituents(index_lines(spark, data_dir))


def universe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly bars for symbols on the first ten lines of any index."""
    universe_df = weights.universe_bars(
        read_all_bars(spark, data_dir), read_index_lines(spark, data_dir)
    )
    return universe_df.select(*BAR_COLUMNS, "n_indices")


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constituents without hourly bars and the unscored share of their index."""
    return weights.missing_symbols(
        index_lines(spark, data_dir), read_all_bars(spark, data_dir)
    )
