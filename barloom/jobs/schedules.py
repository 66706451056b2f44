"""Retraining on hourly, daily and weekly schedules, with a persistent run history.

A scheduler can safely call ``run_due_schedules`` at any frequency: the history determines which runs are pending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    get,
    lit,
    make_dt_interval,
    posexplode,
)

from barloom.functions.times import instant
from barloom.jobs.backfill import Backfill, RetrainingRun
from barloom.jobs.retraining import OUTCOME_FIELDS
from barloom.models.bundle import PRODUCTION
from barloom.models.candidates import CANDIDATES
from barloom.models.examples import Learner
from barloom.models.stages import ModelStages
from barloom.params import GateParams
from barloom.sources.appended import BatchLog
from barloom.sources.reports import from_records
from barloom.sources.scratch import scratch_scope

# Pending runs share Spark jobs in batches of this size, which limits the number of models held at once.
RUNS_PER_WAVE = 256
_SCHEDULE_ANCHOR = datetime(1970, 1, 4)
_HISTORY_FIELDS = (
    "schedule string, run_at timestamp_ntz, days int, max_symbols int, status string, "
    f"{OUTCOME_FIELDS}, staged_version bigint, production_version bigint"
)


@dataclass(frozen=True)
class Schedule:
    """A schedule that ticks every ``period``, anchored at Sunday 00:00 UTC, with a lookback and symbol limit."""

    name: str
    period: timedelta
    days: int
    max_symbols: int | None

    def next_tick(self, timestamp: Column) -> Column:
        """Return the first scheduled time at or after ``timestamp``."""
        origin = instant(_SCHEDULE_ANCHOR)
        seconds = int(self.period.total_seconds())
        return origin + make_dt_interval(
            secs=ceil((timestamp - origin).cast("decimal(20,6)") / seconds) * seconds
        )


SCHEDULES = (
    Schedule("hourly", timedelta(hours=1), days=7, max_symbols=5),
    Schedule("daily", timedelta(days=1), days=30, max_symbols=10),
    Schedule("weekly", timedelta(weeks=1), days=60, max_symbols=None),
)


def run_due_schedules(
    pages: DataFrame,
    fallback: DataFrame,
    frames: DataFrame,
    out: str,
    now: datetime = datetime.max,
    schedules: Sequence[Schedule] = SCHEDULES,
    candidates: Mapping[str, Learner] = CANDIDATES,
    limits: GateParams = GateParams(),
) -> DataFrame:
    """Execute every run that is due by ``now`` and not yet in ``out/retrain_history``, and return that history.

    A run is due only at ticks with newly arrived data; otherwise it would just repeat the previous run. Pending runs
    are computed together by ``Backfill``. Their champions are then released in chronological order, so a failed gate
    leaves an earlier run's model in production.
    """
    spark = frames.sparkSession
    history = BatchLog(spark, f"{out}/retrain_history", _HISTORY_FIELDS)
    stages = ModelStages(spark, f"{out}/models")
    arrivals = pages.select("fetched_at").unionByName(frames.select("fetched_at"))

    def release_champion(run: RetrainingRun, outcome: dict) -> dict:
        staged_version = (
            stages.release(outcome["bundle"], outcome["passed"])
            if outcome["status"] == "ok"
            else None
        )
        return (
            asdict(run)
            | outcome
            | {
                "staged_version": staged_version,
                "production_version": stages.version(PRODUCTION),
            }
        )

    while pending_runs := _get_pending_runs(arrivals, history.read(), schedules, now):
        batch_number = (history.last_number() or 0) + 1
        with scratch_scope(spark):
            backfill = Backfill(
                spark,
                pending_runs,
                stages.folder,
                f"{out}/runs/{batch_number:010d}",
                candidates,
                limits,
            )
            records = list(
                map(
                    release_champion,
                    pending_runs,
                    backfill.outcomes(pages, fallback, frames),
                )
            )
        history.add(
            batch_number, partial(from_records, spark, records, _HISTORY_FIELDS)
        )
    return history.read()


def read_run_reports(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read the named report for all runs so far, identified by ``schedule`` and ``run_at``.

    The reports are ``weights``, ``downloads``, ``failed_symbols``, ``leaderboard``, ``predictions``, ``index_signals``,
    ``drift`` and ``class_report``. ``bars`` is shared across runs; join it to downloads on ``frame_id`` and ``days``.
    """
    return spark.read.parquet(f"{out}/runs/*/{name}")


def _get_pending_runs(
    arrivals: DataFrame,
    history: DataFrame,
    schedules: Sequence[Schedule],
    now: datetime,
) -> list[RetrainingRun]:
    """Return the earliest batch of due runs missing from the history, breaking ties by the order of ``schedules``."""
    ticks = posexplode(
        array(*[schedule.next_tick(col("fetched_at")) for schedule in schedules])
    )
    due_ticks = (
        arrivals.select(ticks.alias("place", "run_at"))
        .filter(col("run_at") <= instant(now))
        .distinct()
    )
    due_runs = due_ticks.withColumn(
        "schedule", get(lit([schedule.name for schedule in schedules]), "place")
    )
    pending = (
        due_runs.join(history, ["schedule", "run_at"], "left_anti")
        .orderBy("run_at", "place")
        .limit(RUNS_PER_WAVE)
    )
    runs = [(row.run_at, schedules[row.place]) for row in pending.collect()]
    return [
        RetrainingRun(schedule.name, run_at, schedule.days, schedule.max_symbols)
        for run_at, schedule in runs
    ]
