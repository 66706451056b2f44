"""Shared CLI options and the context that resolves them to job inputs."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.bar_store import SeriesStore
from barloom.models.bundle import PRODUCTION, STAGING, ModelBundle
from barloom.models.candidates import CANDIDATES
from barloom.models.examples import Learner
from barloom.models.linear import load_stage_bundle
from barloom.models.stages import ModelStages
from barloom.operators.bars import BAR_COLUMNS
from barloom.operators.drift import REFERENCE_SHARE
from barloom.operators.ingest import DEFAULT_DAYS
from barloom.operators.splits import TrainingSet
from barloom.operators.weights import normalize_weights
from barloom.params import (
    FIVE_MINUTES,
    HOURLY,
    MODEL_NAMES,
    GateParams,
    SignalParams,
    TrainingParams,
)
from barloom.plans.catalog import discover_queries
from barloom.sources.bar_files import BarFileSource, read_bar_folder
from barloom.sources.tables import read_table
from barloom.sources.weights_files import read_weights_files

OPTIONS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "requests": {"choices": ("component", "index", "bars", "vectors")},
    "table": {
        "choices": (
            "clean-bars",
            "quotes",
            "feed-quality",
            "features",
            "signals",
            "weights",
            "answers",
        )
    },
    "pipeline": {
        "help": "folder of a saved MLlib PipelineModel, with its training.json"
    },
    "--data": {
        "required": True,
        "help": "folder of the input tables, one NAME.parquet each",
    },
    "--out": {"required": True, "help": "folder under which outputs are written"},
    "--store": {
        "help": "take bars from this written bar store, such as OUT/bars, instead of the table"
    },
    "--files": {
        "help": "take bar files from this folder of SYMBOL_interval.csv instead of the table"
    },
    "--weights": {
        "help": "take weights from this symbol,weight CSV file or folder instead of the table"
    },
    "--models": {
        "help": "take the model from this folder of trained models, such as OUT/models, instead of the table"
    },
    "--stage": {"choices": (PRODUCTION, STAGING), "default": PRODUCTION},
    "--symbol": {"help": "only this symbol"},
    "symbol": {},
    "--interval": {"choices": (HOURLY, FIVE_MINUTES), "default": HOURLY},
    "--days": {
        "type": int,
        "default": DEFAULT_DAYS,
        "help": "lookback from each download; at least 14 are kept",
    },
    "--max-symbols": {
        "type": int,
        "help": "refresh only each index's first lines; 0 means all",
    },
    "--buy": {
        "type": float,
        "default": SignalParams.buy,
        "help": "score at or above which to buy",
    },
    "--sell": {
        "type": float,
        "default": SignalParams.sell,
        "help": "score at or below which to sell",
    },
    "--reference-share": {
        "type": float,
        "default": REFERENCE_SHARE,
        "help": "share of rows on the older side",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "leave the stored days before this date as they are",
    },
    "--drift-threshold": {
        "type": int,
        "default": GateParams.drift_threshold,
        "help": "most features that may drift",
    },
    "--f1-threshold": {
        "type": float,
        "default": GateParams.f1_threshold,
        "help": "lowest macro F1 that passes",
    },
    "--candidates": {"nargs": "+", "choices": MODEL_NAMES, "default": MODEL_NAMES},
    "--quantiles": {
        "nargs": 2,
        "type": float,
        "default": TrainingParams.quantiles,
        "help": "of the label thresholds",
    },
    "--test-share": {
        "type": float,
        "default": TrainingParams.test_share,
        "help": "share of the latest rows held out",
    },
    "--symbol-flags": {
        "action": "store_true",
        "help": "fit one flag per symbol beside the features",
    },
    "--own-inputs": {
        "action": "store_true",
        "help": "vectors follow the model's inputs, not the Production row's",
    },
    "--version": {"type": int, "help": "a model version; by default the staged one"},
    "--landing": {"required": True, "help": "folder in which Parquet files arrive"},
    "--every": {
        "help": "keep running at this pace, such as '1 hour'; by default stop when caught up"
    },
    "--files-per-batch": {"type": int},
}


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    args: Namespace

    def table(self, name: str) -> DataFrame:
        """Read an input table from ``--data``."""
        return read_table(self.spark, self.args.data, name)

    def arrivals(self) -> list[DataFrame]:
        """Read the ingestion sources: holdings pages, fallback weights and provider downloads."""
        return [
            self.table(name)
            for name in ("holdings_pages", "fallback_weights", "provider_frames")
        ]

    def bars(self, symbol: str | None = None) -> DataFrame:
        """Read bars from ``--store`` or the ``bars`` table. Pass ``symbol`` to avoid a full scan of the store."""
        if self.args.store:
            return (
                SeriesStore(self.spark, self.args.store)
                .read(symbol)
                .select(*BAR_COLUMNS)
            )
        return self.table("bars")

    def files(self) -> BarFileSource:
        """Read bar files from ``--files`` or the ``bar_files`` table."""
        return (
            read_bar_folder(self.spark, self.args.files)
            if self.args.files
            else self.table("bar_files")
        )

    def raw_weights(self) -> DataFrame:
        """Read raw constituent weights from ``--weights`` or the ``index_weights`` table."""
        return (
            read_weights_files(self.spark, self.args.weights)
            if self.args.weights
            else self.table("index_weights")
        )

    def lines(self) -> DataFrame:
        """Return the index constituents with upper-cased symbols and normalised weights."""
        return normalize_weights(self.raw_weights())

    def model(self) -> ModelBundle:
        """Load the model for ``--stage`` from ``--models`` or the ``model_bundles`` table."""
        if self.args.models:
            return ModelStages(self.spark, self.args.models).load(self.args.stage)
        return load_stage_bundle(self.table("model_bundles"), self.args.stage)

    def training_set(self) -> TrainingSet:
        """Build a training set from ``--interval`` bars, labelled by ``--quantiles`` and split by ``--test-share``."""
        params = TrainingParams(tuple(self.args.quantiles), self.args.test_share)
        return TrainingSet.from_bars(self.bars(), self.args.interval, training=params)

    def vector_names(self) -> Sequence[str] | None:
        """Return the request vector's feature names from the table's Production row, or None with ``--own-inputs``."""
        return (
            None
            if self.args.own_inputs
            else load_stage_bundle(
                self.table("model_bundles")
            ).classifier.feature_columns
        )

    def bounds(self) -> SignalParams:
        """Return the signal thresholds from ``--buy`` and ``--sell``."""
        return SignalParams(self.args.buy, self.args.sell)

    def limits(self) -> GateParams:
        """``--drift-threshold`` and ``--f1-threshold``."""
        return GateParams(self.args.drift_threshold, self.args.f1_threshold)

    def candidates(self) -> dict[str, Learner]:
        """The families of ``--candidates``, in their standard order."""
        return {
            name: learner
            for name, learner in CANDIDATES.items()
            if name in self.args.candidates
        }
