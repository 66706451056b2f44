"""Shared input readers for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.models.bundle import PRODUCTION, ModelBundle
from barloom.models.linear import load_stage_bundle
from barloom.operators.bars import filter_by_interval
from barloom.operators.weights import normalize_weights, uppercase_symbols
from barloom.params import HOURLY
from barloom.session import ALLOW_DUPLICATE_KEYS_SETTING
from barloom.sources.tables import read_table


def read_all_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bars for all intervals."""
    return read_table(spark, data_dir, "bars")


def read_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored hourly bars."""
    return filter_by_interval(read_all_bars(spark, data_dir), HOURLY)


def index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the index holdings with uppercased symbols and normalized weights."""
    return normalize_weights(read_table(spark, data_dir, "index_weights"))


def read_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the index holdings with uppercased symbols, skipping normalization for queries that ignore weights."""
    return uppercase_symbols(read_table(spark, data_dir, "index_weights"))


def read_bar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests with bars in their payload, and configure the session to allow their duplicate keys."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    return read_table(spark, data_dir, "bar_requests")


def stored_model(
    spark: SparkSession, data_dir: str, stage: str = PRODUCTION
) -> ModelBundle:
    """Load the linear model bundle registered for ``stage``."""
    return load_stage_bundle(read_table(spark, data_dir, "model_bundles"), stage)
