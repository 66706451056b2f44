"""Queries that fit models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import retraining, schedules
from barloom.models.logistic import compute_softmax_coefficients
from barloom.operators.datasets import labelled_dataset
from barloom.operators.splits import TrainingSet
from barloom.plans.inputs import (
    read_all_bars,
    read_hourly_bars,
    index_lines,
    stored_model,
)
from barloom.sources.scratch import scratch_path
from barloom.sources.tables import read_table, read_tables

_INGEST_TABLES = ("holdings_pages", "fallback_weights", "provider_frames")


def fit_softmax_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized softmax regression on standardized features and return its portable coefficients."""
    return compute_softmax_coefficients(
        TrainingSet.from_bars(read_all_bars(spark, data_dir)).train
    )


def gated_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from an empty store and report each index's new signal, the champion model and the promotion decision."""
    inputs = read_tables(spark, data_dir, *_INGEST_TABLES)
    return retraining.gated_retrain(*inputs, scratch_path(spark, "retraining")).report()


def scheduled_retrain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the champion, gate result and promotion for each hourly, daily and weekly run triggered by new data."""
    return schedules.run_due_schedules(
        *read_tables(spark, data_dir, *_INGEST_TABLES),
        scratch_path(spark, "retraining"),
    )
