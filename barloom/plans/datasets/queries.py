"""Queries that build indicators, labels and training sets from bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barloom.models.bundle import STAGING
from barloom.operators import datasets, thresholds
from barloom.operators.bars import BAR_KEY
from barloom.operators.indicators import compute_raw_bar_indicators
from barloom.operators.splits import TrainingSet, compute_approx_cutoff
from barloom.params import FEATURES
from barloom.plans.inputs import read_all_bars, read_hourly_bars, stored_model
from barloom.sources.scratch import materialize

_BAR_ID_COLUMNS = ("bar_id", *BAR_KEY)


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all indicators for each complete bar."""
    atr_index = FEATURES.index("atr_rel")
    return datasets.feature_rows(read_all_bars(spark, data_dir)).select(
        *_BAR_ID_COLUMNS, *FEATURES[:atr_index], "atr", *FEATURES[atr_index:]
    )


def moving_average_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the short and long moving averages and their relative difference on raw bars."""
    return compute_raw_bar_indicators(read_all_bars(spark, data_dir)).select(
        *_BAR_ID_COLUMNS, "ma_s", "ma_l", "ma_cross"
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price volatility, Bollinger Bands (two standard deviations) and band width on raw bars."""
    indicators = compute_raw_bar_indicators(read_all_bars(spark, data_dir))
    return indicators.select(
        *_BAR_ID_COLUMNS,
        "band_mid",
        "volatility",
        "band_upper",
        "band_lower",
        "bb_width",
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple-average relative strength index (RSI), with average gain and loss, on raw bars."""
    return compute_raw_bar_indicators(read_all_bars(spark, data_dir)).select(
        *_BAR_ID_COLUMNS, "avg_gain", "avg_loss", "rsi"
    )


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and the absolute and relative average true range (ATR) on raw bars."""
    return compute_raw_bar_indicators(read_all_bars(spark, data_dir)).select(
        *_BAR_ID_COLUMNS, "true_range", "atr", "atr_rel"
    )


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-bar return and action label for each complete bar."""
    return datasets.forward_labels(read_all_bars(spark, data_dir)).select(
        *_BAR_ID_COLUMNS, "r_next", "action", "score"
    )


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled dataset for all series, excluding warm-up rows and rows with missing features."""
    return datasets.labelled_dataset(read_all_bars(spark, data_dir)).select(
        *_BAR_ID_COLUMNS, *FEATURES, "r_next", "action"
    )


def bundle_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly dataset using the staging model's indicator windows and label thresholds."""
    model = stored_model(spark, data_dir, STAGING)
    dataset = datasets.labelled_dataset(
        read_hourly_bars(spark, data_dir), model.feature_params, model.label_params
    )
    version = lit(model.version).cast("long").alias("model_version")
    return dataset.select(
        "bar_id", version, "symbol", "bar_ts", *FEATURES, "r_next", "action"
    )


def dynamic_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label thresholds per interval from the exact 40th and 80th percentiles of absolute returns."""
    bars = read_all_bars(spark, data_dir)
    returns = materialize(
        datasets.compute_forward_returns(bars).select(
            "bar_interval", "bar_id", "r_next"
        )
    )
    return thresholds.fill_missing_intervals(
        thresholds.compute_exact_thresholds(returns), bars
    )


def approx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate label thresholds per interval with a single-pass quantile sketch."""
    bars = read_all_bars(spark, data_dir)
    estimates = thresholds.compute_approx_thresholds(
        datasets.compute_forward_returns(bars)
    )
    return thresholds.fill_missing_intervals(estimates, bars).drop("usable")


def pooled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pooled hourly dataset with quantile-based labels, chronological row numbers and an 80/20 split."""
    dataset = TrainingSet.from_bars(read_all_bars(spark, data_dir)).enumerated()
    return dataset.select(
        "bar_id",
        "symbol",
        "bar_ts",
        "row_no",
        "split",
        "symbol_index",
        *FEATURES,
        "r_next",
        "action",
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and balanced class weights for the train and test splits."""
    return TrainingSet.from_bars(read_all_bars(spark, data_dir)).class_balance()


def approx_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate 80/20 train/test cutoff per interval, keeping equal timestamps in the same split."""
    return compute_approx_cutoff(
        datasets.labelled_dataset(read_all_bars(spark, data_dir))
    )
