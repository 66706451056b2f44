"""Queries that apply the stored models to bars and to logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.serving import publish_index_answers
from barloom.models.bundle import STAGING
from barloom.operators import scoring
from barloom.operators.bars import BAR_KEY
from barloom.operators.datasets import select_scoring_rows
from barloom.plans.inputs import (
    read_all_bars,
    read_hourly_bars,
    index_lines,
    read_bar_requests,
    stored_model,
)
from barloom.sources.bar_requests import explode_request_bars, validate_requests
from barloom.sources.scratch import scratch_path
from barloom.sources.tables import read_table, read_tables


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's probabilities, action and confidence for every dataset row."""
    scored = scoring.score_history(
        read_all_bars(spark, data_dir), stored_model(spark, data_dir)
    )
    return scored.select("bar_id", *BAR_KEY, *scoring.PREDICTION_COLUMNS)


def predict_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current prediction for each series, based on its latest labelled bar."""
    return scoring.predict_per_symbol(
        read_all_bars(spark, data_dir), stored_model(spark, data_dir)
    )


def forecast_newest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next, unobserved bar of each series from its latest bar."""
    return scoring.forecast_newest_bar(
        read_all_bars(spark, data_dir), stored_model(spark, data_dir)
    )


def aligned_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's current hourly features, including one-hot symbol flags, in the production model's order."""
    model = stored_model(spark, data_dir)
    return model.classifier.aligned_inputs(
        select_scoring_rows(read_hourly_bars(spark, data_dir), model.feature_params)
    )


def staging_shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging and production model predictions over the hourly history."""
    production = stored_model(spark, data_dir)
    staging = stored_model(spark, data_dir, STAGING)
    return scoring.compare_shadow_model(
        read_hourly_bars(spark, data_dir), production, staging
    )


def serve_index_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response for each logged index signal request at the requested interval."""
    requests, bars = read_tables(spark, data_dir, "lookup_requests", "bars")
    lines = index_lines(spark, data_dir)
    model = stored_model(spark, data_dir)
    return publish_index_answers(
        requests, lines, bars, model, scratch_path(spark, "answers")
    )
