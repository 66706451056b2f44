"""Batch many retraining runs into shared Spark jobs.

Every row carries its ``run`` number through ingestion, training and the quality gate, so the job count does not grow
with the number of runs. Each run still produces the same result as ``gated_retrain`` would from an empty store, using
the data available at its scheduled time. Runs share work where possible: each page is parsed once, each download is
cleaned and featurised once per lookback, and runs with identical labelled rows share their models.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, expr, row_number, when

from barloom.functions.actions import label_action
from barloom.jobs.training import (
    DATASET_SUMMARY,
    LEADERBOARD_FIELDS,
    DatasetIdentity,
    measured_by_fold,
    ranking,
)
from barloom.models.examples import Learner
from barloom.models.trained import (
    TrainedClassifier,
    has_bundle,
    save_fold_bundles,
    trainer,
)
from barloom.operators import ingest, weights
from barloom.operators.bars import filter_by_interval
from barloom.operators.datasets import ROW_COLUMNS, feature_rows, is_labelled
from barloom.operators.drift import REFERENCE_SHARE, grouped_drift
from barloom.operators.evaluation import class_measures
from barloom.operators.gate import passes
from barloom.operators.scoring import PREDICTION_COLUMNS, to_outcomes, score
from barloom.operators.signals import index_signals
from barloom.operators.slices import Ordering
from barloom.operators.splits import POOLED_ORDERING, TRAIN_FRACTION, split_by_fraction
from barloom.operators.thresholds import compute_exact_thresholds
from barloom.operators.validity import get_versions_as_of
from barloom.params import HOURLY, FeatureParams, GateParams, LabelParams
from barloom.session import map_concurrently, get_shuffle_partitions, run_concurrently
from barloom.sources.provider_frames import audit_frames, filter_usable_frames
from barloom.sources.reports import from_records, write_and_read_parquet
from barloom.sources.scratch import materialize

# At or above this many rows per run, computing drift from histograms is faster than sorting all values.
LARGE_RUN_ROWS = 200_000
# Each (download, lookback) group is bounded by the size of its single source row.
_DOWNLOAD_ORDERING = Ordering(("frame_id", "days"), ("bar_ts", "bar_id"), bounded=True)
_POOLED_PER_RUN_ORDERING = Ordering(("run",), POOLED_ORDERING.order)


@dataclass(frozen=True)
class RetrainingRun:
    """One retraining run: its scheduled time, lookback in days, and maximum constituents to refresh per index."""

    schedule: str
    run_at: datetime
    days: int
    max_symbols: int | None


class Backfill:
    """Process a bounded, time-ordered list of runs, writing bundles to ``models`` and report tables to ``reports``."""

    def __init__(
        self,
        spark: SparkSession,
        runs: Sequence[RetrainingRun],
        models: str,
        reports: str,
        candidates: Mapping[str, Learner],
        limits: GateParams,
    ) -> None:
        self._spark = spark
        self._models = models
        self._reports = reports
        self._candidates = candidates
        self._limits = limits
        self._ticks = [run.run_at for run in runs]
        self._lookbacks = sorted({run.days for run in runs})
        run_records = [asdict(run) | {"run": number} for number, run in enumerate(runs)]
        self._runs = self._per_run(
            run_records,
            "schedule string, run_at timestamp_ntz, days int, max_symbols int",
        )

    def outcomes(
        self, pages: DataFrame, fallback: DataFrame, frames: DataFrame
    ) -> list[dict]:
        """Run every step except release. Return each run's ``status`` and, if 'ok', its champion and gate decision."""
        constituents = self._lines(pages, fallback)
        dataset, identities, outcomes = self._datasets(
            self._features(constituents, filter_by_interval(frames, HOURLY))
        )
        # Deduplicate runs with identical labelled rows, using the earliest as the canonical run.
        canonical_runs = {
            identity: run for run, identity in sorted(identities.items(), reverse=True)
        }
        if not canonical_runs:
            return outcomes
        run_mapping = self._per_run(
            [
                {"run": canonical_runs[identity], "copy": run}
                for run, identity in identities.items()
            ],
            "copy int",
        )
        dataset = dataset.filter(col("run").isin(*canonical_runs.values()))
        has_large_run = (
            max(identity.rows for identity in canonical_runs) >= LARGE_RUN_ROWS
        )
        (leaderboards, scored), drift = run_concurrently(
            self._spark,
            partial(self._champions, dataset, canonical_runs),
            lambda: materialize(
                grouped_drift(dataset, ["run"], large_groups=has_large_run)
            ),
        )

        def expand_to_all_runs(df: DataFrame) -> DataFrame:
            return (
                df.join(run_mapping, "run").drop("run").withColumnRenamed("copy", "run")
            )

        metrics = materialize(
            class_measures(
                to_outcomes(scored.filter("NOT is_reference")), ["run"]
            ).drop("hits")
        )
        predictions = expand_to_all_runs(
            scored.filter("is_latest").select(
                "run", "symbol", "bar_ts", *PREDICTION_COLUMNS
            )
        )
        entries = [
            entry | {"run": run}
            for run, leaderboard in leaderboards.items()
            for entry in leaderboard
        ]
        self._publish(
            leaderboard=expand_to_all_runs(self._per_run(entries, LEADERBOARD_FIELDS)),
            predictions=predictions,
            index_signals=index_signals(predictions, constituents, by=["run"]),
            drift=expand_to_all_runs(drift),
            class_report=expand_to_all_runs(metrics),
        )
        decisions = self._decisions(drift, metrics)
        for run, identity in identities.items():
            champion = leaderboards[canonical_runs[identity]][0]
            summary = {
                "status": "ok",
                "dataset_rows": identity.rows,
                "champion": champion["model_name"],
            }
            outcomes[run] = (
                summary
                | {name: champion[name] for name in ("t1", "t2", "bundle")}
                | decisions[canonical_runs[identity]]
            )
        return outcomes

    def _lines(self, pages: DataFrame, fallback: DataFrame) -> DataFrame:
        """Return each run's index constituents, with their position in the index as ``place``."""
        page_versions = materialize(
            get_versions_as_of(
                pages.select(*weights.PAGE_VERSION_ORDERING.columns),
                weights.PAGE_VERSION_ORDERING,
                self._ticks,
            )
        )
        used_pages = pages.join(page_versions, "page_id", "left_semi")
        constituents = weights.explode_holdings(
            weights.extract_page_holdings(used_pages), fallback
        )
        ranked = constituents.withColumn(
            "place", row_number().over(Window.partitionBy("page_id").orderBy("line_no"))
        )
        return materialize(
            weights.uppercase_symbols(
                ranked.join(page_versions.select("page_id", "run"), "page_id"),
                "run",
                "place",
            )
        )

    def _features(self, constituents: DataFrame, frames: DataFrame) -> DataFrame:
        """Compute each run's feature rows from the latest usable download of every requested symbol."""
        version_ordering = ingest.FRAME_VERSION_ORDERING
        audited = materialize(
            audit_frames(frames).select(
                *version_ordering.columns, ingest.frame_status_message().alias("reason")
            )
        )
        latest_usable = get_versions_as_of(
            audited.filter("reason = 'ok'"), version_ordering, self._ticks
        ).select("run", "symbol", "frame_id")
        latest_status = get_versions_as_of(
            audited, version_ordering, self._ticks
        ).select("run", "symbol", "reason")
        requested = constituents.join(self._runs, "run").filter(
            "zeroifnull(max_symbols) = 0 OR place <= max_symbols"
        )
        symbols = requested.select("run", "days", "symbol").distinct()
        downloads = materialize(symbols.join(latest_usable, ["run", "symbol"], "left"))
        failed = downloads.filter("frame_id IS NULL").join(
            latest_status, ["run", "symbol"], "left"
        )

        def extract_bars(days: int) -> DataFrame:
            selected_frames = filter_usable_frames(
                frames.join(
                    downloads.filter(col("days") == days), "frame_id", "left_semi"
                )
            )
            return ingest.extract_downloaded_series(selected_frames, days).selectExpr(
                "* EXCEPT (seq)", "seq AS bar_id", f"{days} days"
            )

        bars = write_and_read_parquet(
            reduce(DataFrame.union, map(extract_bars, self._lookbacks)),
            f"{self._reports}/bars",
        )
        self._publish(
            weights=constituents.drop("place"),
            downloads=downloads.filter("frame_id IS NOT NULL"),
            failed_symbols=failed.selectExpr(
                "run", "symbol", "coalesce(reason, 'no_download') AS reason"
            ),
        )
        # The join below fans rows out per run, so Spark must not coalesce these partitions based on input size.
        features = feature_rows(
            bars.repartition(
                get_shuffle_partitions(self._spark), *_DOWNLOAD_ORDERING.keys
            ),
            ordering=_DOWNLOAD_ORDERING,
        )
        last_labelled = F.max(when(is_labelled(), col("bar_id"))).over(
            Window.partitionBy(*_DOWNLOAD_ORDERING.keys)
        )
        flagged = features.withColumn("is_latest", col("bar_id") == last_labelled)
        run_features = flagged.join(
            downloads.drop("symbol"), list(_DOWNLOAD_ORDERING.keys)
        )
        return materialize(
            run_features.select("run", *ROW_COLUMNS, "r_next", "scorable", "is_latest")
        )

    def _datasets(
        self, features: DataFrame
    ) -> tuple[DataFrame, dict[int, DatasetIdentity], list[dict]]:
        """Return the labelled, split rows, the dataset identities of trainable runs, and other runs' failure status."""

        def split_dataset() -> DataFrame:
            dataset = split_by_fraction(
                features.filter(is_labelled()),
                TRAIN_FRACTION,
                "is_train",
                _POOLED_PER_RUN_ORDERING,
            )
            return split_by_fraction(
                dataset, REFERENCE_SHARE, "is_reference", _POOLED_PER_RUN_ORDERING
            )

        threshold_rows, dataset = run_concurrently(
            self._spark,
            lambda: compute_exact_thresholds(features, by="run").collect(),
            split_dataset,
        )
        label_params = {
            row.run: LabelParams(row.t1, row.t2)
            for row in threshold_rows
            if 0 < row.t1 < row.t2
        }
        thresholds = self._per_run(
            [row.asDict() for row in threshold_rows], "t1 double, t2 double"
        )
        threshold_struct = expr("struct(t1 AS threshold_t1, t2 AS threshold_t2)")
        dataset = dataset.join(thresholds, "run").withColumn(
            "action", label_action(col("r_next"), threshold_struct)
        )
        identities = {}
        outcomes = [
            {"status": "no_training_rows", "deployed": False} for _ in self._ticks
        ]
        for run, *summary in (
            dataset.groupBy("run")
            .agg(*map(expr, DATASET_SUMMARY))
            .filter("n_train > 0")
            .collect()
        ):
            if run in label_params:
                identities[run] = DatasetIdentity(
                    HOURLY, FeatureParams(), label_params[run], *summary
                )
            else:
                outcomes[run]["status"] = "unusable_thresholds"
        return dataset, identities, outcomes

    def _champions(
        self, dataset: DataFrame, canonical_runs: Mapping[DatasetIdentity, int]
    ) -> tuple[dict[int, list], DataFrame]:
        """Return each canonical run's leaderboard and the champion predictions needed for the gate and signals.

        A model's output size depends on its training classes, so the rare runs missing a class are fitted separately.
        """
        runs_by_classes = defaultdict(dict)
        for identity, run in canonical_runs.items():
            runs_by_classes[identity.classes][run] = identity
        leaderboards, predictions = zip(
            *map_concurrently(
                self._spark, partial(self._compare, dataset), runs_by_classes.values()
            )
        )
        return reduce(dict.__or__, leaderboards), materialize(
            reduce(DataFrame.union, predictions)
        )

    def _compare(
        self, dataset: DataFrame, identities: Mapping[int, DatasetIdentity]
    ) -> tuple[dict[int, list], DataFrame]:
        """Fit, save and evaluate every candidate with one fold per run."""
        folds = self._per_run(
            [{"run": run, "fold": fold} for fold, run in enumerate(identities)],
            "fold int",
        )
        dataset = dataset.join(folds, "run")

        def fit_and_save(name: str) -> TrainedClassifier:
            learner = self._candidates[name]
            missing_bundles = {}
            classifier = fit(learner)
            for fold, identity in enumerate(identities.values()):
                if not has_bundle(
                    self._spark,
                    path := f"{self._models}/{identity.folder_name(name, learner)}",
                ):
                    missing_bundles[fold] = identity.bundle(classifier), path
            if missing_bundles:
                save_fold_bundles(missing_bundles)
            return classifier

        with trainer(dataset.filter("is_train"), len(identities)) as fit:
            classifiers = dict(
                zip(
                    self._candidates,
                    map_concurrently(self._spark, fit_and_save, self._candidates),
                )
            )
        dataset = dataset.filter(
            "is_latest OR NOT is_reference OR NOT is_train"
        ).withColumnRenamed("action", "actual_action")
        # Each batch is scored by the model of every fold it contains, so cluster the rows by fold.
        dataset = dataset.repartitionByRange(
            get_shuffle_partitions(self._spark), "fold", "symbol"
        )
        dataset = materialize(dataset.sortWithinPartitions("fold"))
        results = measured_by_fold(
            list(classifiers.values()), dataset.filter("NOT is_train"), len(identities)
        )
        leaderboards = {}
        runs_by_champion = defaultdict(list)
        for (run, identity), fold_metrics in zip(identities.items(), results):
            leaderboards[run] = ranking(identity, self._candidates, fold_metrics)
            runs_by_champion[leaderboards[run][0]["model_name"]].append(run)
        scoring_rows = dataset.filter("is_latest OR NOT is_reference")
        predictions = [
            score(scoring_rows.filter(col("run").isin(runs)), classifiers[name])
            for name, runs in runs_by_champion.items()
        ]
        output_columns = (
            "run",
            "symbol",
            "bar_ts",
            "is_latest",
            "is_reference",
            "actual_action",
            *PREDICTION_COLUMNS,
        )
        return leaderboards, reduce(DataFrame.union, predictions).select(
            *output_columns
        )

    def _decisions(self, drift: DataFrame, metrics: DataFrame) -> dict[int, dict]:
        drift_counts = drift.groupBy("run").agg(
            count_if("drift_flag").alias("drift_features")
        )
        gate_metrics = drift_counts.join(
            metrics.groupBy("run").agg(avg("f1").alias("macro_f1")), "run"
        )
        decisions = gate_metrics.withColumns(
            dict.fromkeys(("passed", "deployed"), passes(self._limits))
        )
        return {
            decision.pop("run"): decision
            for decision in decisions.toArrow().to_pylist()
        }

    def _publish(self, **reports: DataFrame) -> None:
        def write_report(name: str) -> None:
            report = (
                self._runs.select("run", "schedule", "run_at")
                .join(reports[name], "run")
                .drop("run")
            )
            report.write.mode("overwrite").parquet(f"{self._reports}/{name}")

        map_concurrently(self._spark, write_report, reports)

    def _per_run(self, records: list[dict], fields: str) -> DataFrame:
        """Build a lookup table keyed by run. It has only a few rows per run, so it is safe to broadcast."""
        return broadcast(from_records(self._spark, records, f"run int, {fields}"))
