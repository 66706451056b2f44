"""Queries that monitor feature drift and model performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from barloom.jobs.drift_store import DailyHistograms
from barloom.models.linear import get_latest_stage_row
from barloom.operators import calibration, releases
from barloom.operators.datasets import labelled_dataset
from barloom.plans.inputs import read_all_bars, read_hourly_bars, stored_model
from barloom.sources.scratch import scratch_path
from barloom.sources.tables import read_tables


def weekly_drift_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on each feature's weekly drift relative to prior weeks, using stored daily histograms."""
    histograms = DailyHistograms(spark, scratch_path(spark, "histograms"))
    histograms.update(labelled_dataset(read_hourly_bars(spark, data_dir)))
    return histograms.weekly_bounds()


def live_release_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release (promotion or rollback) with the model it replaced, using bars from its live period."""
    *inputs, bundles = read_tables(
        spark, data_dir, "model_releases", "bars", "bar_feed", "model_bundles"
    )
    return releases.review_releases(*inputs, get_latest_stage_row(bundles))
