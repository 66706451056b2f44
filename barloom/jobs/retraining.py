"""End-to-end retraining pipeline, from pages and downloads to a promoted model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barloom.jobs.ingestion import land_constituents, refresh_weights
from barloom.jobs.monitoring import monitor_and_gate
from barloom.jobs.signals import publish_signals
from barloom.jobs.training import rank_candidates
from barloom.models.candidates import CANDIDATES
from barloom.models.examples import Learner
from barloom.models.stages import ModelStages
from barloom.operators.drift import REFERENCE_SHARE
from barloom.operators.ingest import DEFAULT_DAYS, count_downloads
from barloom.operators.splits import TrainingSet, split_by_fraction
from barloom.operators.weights import limit_lines_per_index, uppercase_symbols
from barloom.params import HOURLY, GateParams
from barloom.session import run_concurrently

OUTCOME_FIELDS = (
    "dataset_rows bigint, t1 double, t2 double, champion string, "
    "drift_features bigint, macro_f1 double, passed boolean, deployed boolean"
)


@dataclass(frozen=True)
class RetrainingResult:
    """A run's per-index results and overall ``outcome``: dataset size, thresholds, champion and gate decision."""

    indices: DataFrame
    outcome: dict

    def report(self) -> DataFrame:
        """Return one row per index, with the outcome fields added as constant columns."""
        schema = StructType.fromDDL(OUTCOME_FIELDS)
        outcome_columns = {
            field.name: lit(self.outcome[field.name]).cast(field.dataType)
            for field in schema
        }
        return self.indices.withColumns(outcome_columns)


def gated_retrain(
    pages: DataFrame,
    fallback: DataFrame,
    frames: DataFrame,
    out: str,
    interval: str = HOURLY,
    days: int = DEFAULT_DAYS,
    max_symbols: int | None = None,
    candidates: Mapping[str, Learner] = CANDIDATES,
    limits: GateParams = GateParams(),
) -> RetrainingResult:
    """Refresh weights and bars, stage a champion, publish its signals and reports, and promote it if the gate passes.

    Promotion is the last step and is atomic, so a failed gate or an interrupted run leaves the previous production
    model in place. The gate's evaluation rows overlap the training rows, so its F1 is partly in-sample.
    """
    constituents = uppercase_symbols(refresh_weights(pages, fallback, out))
    landed = land_constituents(
        limit_lines_per_index(constituents, max_symbols), frames, out, interval, days
    )
    bars = landed.store.read()
    training_set = TrainingSet.from_bars(bars, interval)
    comparison = rank_candidates(training_set, out, candidates)
    champion = comparison.champion

    signals, gate = run_concurrently(
        frames.sparkSession,
        lambda: publish_signals(bars, constituents, champion, out, interval),
        lambda: monitor_and_gate(
            split_by_fraction(training_set.rows, REFERENCE_SHARE, "is_reference"),
            champion,
            out,
            limits,
        ),
    )
    decision = gate.select("drift_features", "macro_f1", "passed").first()
    indices = count_downloads(constituents, landed.outcomes).join(
        signals.select("index_id", "n", "wss", "signal"), "index_id"
    )
    outcome = {
        "dataset_rows": champion.dataset_info["rows"],
        "t1": champion.label_params.threshold_t1,
        "t2": champion.label_params.threshold_t2,
        "champion": comparison.champion_name,
        **decision.asDict(),
        "deployed": decision.passed,
    }
    ModelStages(frames.sparkSession, f"{out}/models").release(
        comparison.folder_name, decision.passed
    )
    return RetrainingResult(indices, outcome)
