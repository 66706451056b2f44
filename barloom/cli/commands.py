"""CLI command handlers. Each passes its options to a job and returns a DataFrame to preview, or None."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from barloom.cli.options import Invocation
from barloom.jobs import (
    bar_store,
    deployment,
    ingestion,
    monitoring,
    retraining,
    schedules,
    signals,
    training,
)
from barloom.jobs.adoption import adopt_model
from barloom.jobs.drift_store import DailyHistograms
from barloom.jobs.serving import publish_index_answers
from barloom.models.candidates import GRIDS
from barloom.models.stages import ModelStages
from barloom.operators import serving
from barloom.operators.bars import filter_by_interval, get_symbol_history
from barloom.operators.datasets import labelled_dataset
from barloom.operators.weights import LEADING_SYMBOLS
from barloom.plans.catalog import discover_queries
from barloom.sources.reports import write_and_read_parquet
from barloom.streaming.bars import CleanBars, FeedQuality, QuoteBoard
from barloom.streaming.features import BarFeatures
from barloom.streaming.requests import RequestScoring
from barloom.streaming.runner import read_landing_stream
from barloom.streaming.signals import IndexSignals
from barloom.streaming.weights import IndexWeights

Command = Callable[[Invocation], DataFrame | None]

COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}

_PATH_OPTIONS = ("--data", "--out")
_MODEL_OPTIONS = ("--models", "--stage")
_SIGNAL_OPTIONS = (
    *_PATH_OPTIONS,
    *_MODEL_OPTIONS,
    "--store",
    "--weights",
    "--interval",
    "--buy",
    "--sell",
)
_TRAINING_OPTIONS = (
    *_PATH_OPTIONS,
    "--store",
    "--interval",
    "--quantiles",
    "--test-share",
)
_GATE_OPTIONS = ("--drift-threshold", "--f1-threshold")


def command(*options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a command, replacing underscores in its name with hyphens."""

    def register(run: Command) -> Command:
        COMMANDS[run.__name__.replace("_", "-")] = (run, options)
        return run

    return register


@command("name", *_PATH_OPTIONS)
def query(run: Invocation) -> DataFrame:
    """Write the result of a named query as Parquet."""
    return write_and_read_parquet(
        discover_queries()[run.args.name](run.spark, run.args.data),
        f"{run.args.out}/{run.args.name}",
    )


@command(*_PATH_OPTIONS)
def refresh_weights(run: Invocation) -> DataFrame:
    """Write each index's weights from its latest holdings page."""
    return ingestion.refresh_weights(
        run.table("holdings_pages"), run.table("fallback_weights"), run.args.out
    )


@command(*_PATH_OPTIONS, "--symbol", "--interval", "--days")
def ingest_bars(run: Invocation) -> DataFrame:
    """Ingest the provider's downloads into the bar store."""
    args = run.args
    return ingestion.ingest_bars(
        run.table("provider_frames"), args.out, args.symbol, args.interval, args.days
    ).read()


@command(*_PATH_OPTIONS, "--weights", "--interval", "--days")
def ingest_components(run: Invocation) -> DataFrame:
    """Ingest and validate the bars of every index constituent."""
    args = run.args
    provider_df = run.table("provider_frames")
    return ingestion.ingest_components(
        run.raw_weights(), provider_df, args.out, args.interval, args.days
    )


@command(*_PATH_OPTIONS, "--store")
def upsert_feed(run: Invocation) -> DataFrame:
    """Upsert bars from the feed into the stored history."""
    return bar_store.upsert_feed(run.bars(), run.table("bar_feed"), run.args.out)


@command(*_PATH_OPTIONS, "--store")
def export_bars(run: Invocation) -> DataFrame:
    """Write the complete bars as CSV in exchange time."""
    return ingestion.export_bars(run.bars(), run.args.out)


@command(*_PATH_OPTIONS, "--files", "--weights", "--interval")
def check_files(run: Invocation) -> DataFrame:
    """Validate the CSV bar file of every index constituent."""
    return ingestion.check_files(
        run.raw_weights(), run.files(), run.args.out, run.args.interval
    )


@command(*_PATH_OPTIONS, "--files")
def prepare_dataset(run: Invocation) -> DataFrame:
    """Write a labelled feature table from CSV bar files."""
    return ingestion.prepare_dataset(run.files(), run.args.out)


@command("symbol", "--data", "--store", "--interval")
def history(run: Invocation) -> DataFrame:
    """Show the stored history of one symbol."""
    bars_df = get_symbol_history(
        run.bars(run.args.symbol), run.args.symbol, run.args.interval
    )
    if bars_df.isEmpty():
        raise SystemExit(
            f"No {run.args.interval} history is stored for {run.args.symbol.upper()}"
        )
    return bars_df.orderBy("seq")


@command(*_SIGNAL_OPTIONS)
def signal(run: Invocation) -> DataFrame:
    """Publish each index's current signal."""
    return signals.publish_signals(
        run.bars(),
        run.lines(),
        run.model(),
        run.args.out,
        run.args.interval,
        run.bounds(),
    )


@command(*_SIGNAL_OPTIONS)
def backtest(run: Invocation) -> DataFrame:
    """Publish each index's signal for every historical timestamp."""
    inputs = (run.bars(), run.lines(), run.model())
    args = run.args
    return signals.run_backtest(
        *inputs, args.out, args.interval, run.bounds(), details_compression="gzip"
    )


@command(*_PATH_OPTIONS, *_MODEL_OPTIONS, "--max-symbols", "--days")
def hourly(run: Invocation) -> DataFrame:
    """Refresh weights and the leading constituents' bars, then publish signals without retraining."""
    max_symbols = (
        LEADING_SYMBOLS if run.args.max_symbols is None else run.args.max_symbols
    )
    return signals.hourly_refresh(
        *run.arrivals(),
        run.table("bars"),
        run.model(),
        run.args.out,
        max_symbols,
        run.args.days,
    )


@command(*_PATH_OPTIONS, "--store", "--interval")
def dashboard(run: Invocation) -> DataFrame:
    """Summarise the signals that have been published in the output folder."""
    return signals.dashboard_summary(
        run.spark, run.args.out, run.bars(), run.args.interval
    )


@command(
    "requests", *_PATH_OPTIONS, *_MODEL_OPTIONS, "--store", "--weights", "--own-inputs"
)
def answer(run: Invocation) -> DataFrame:
    """Score logged requests of the given type and write the responses as Parquet."""
    model, output_dir = run.model(), run.args.out
    match run.args.requests:
        case "component":
            responses_df = serving.answer_component_requests(
                run.table("lookup_requests"), run.bars(), model
            )
        case "index":
            responses_df = publish_index_answers(
                run.table("lookup_requests"), run.lines(), run.bars(), model, output_dir
            )
        case "bars":
            responses_df = serving.answer_bar_requests(
                serving.once_each(run.table("bar_requests")), model
            )
        case _:
            requests_df = serving.once_each(run.table("vector_requests"))
            responses_df = serving.answer_vector_requests(
                requests_df, model, run.vector_names()
            )
    return write_and_read_parquet(
        responses_df, f"{output_dir}/{run.args.requests}_answers"
    )


@command(*_PATH_OPTIONS, "--store", "--interval", "--reference-share")
def drift(run: Invocation) -> DataFrame:
    """Test every feature for drift and write the report."""
    monitoring_df = monitoring.monitored_rows(
        run.bars(), run.args.interval, reference_share=run.args.reference_share
    )
    return monitoring.report_drift(monitoring_df, run.args.out)


@command(*_PATH_OPTIONS, "--store", "--interval", "--since")
def track_drift(run: Invocation) -> DataFrame:
    """Update the stored daily histograms and write the weekly drift bounds derived from them."""
    args = run.args
    histograms = DailyHistograms(
        run.spark, f"{args.out}/day_histograms_{args.interval}"
    )
    histograms.update(
        labelled_dataset(filter_by_interval(run.bars(), args.interval)), args.since
    )
    return write_and_read_parquet(
        histograms.weekly_bounds(), f"{args.out}/weekly_drift"
    )


@command(*_PATH_OPTIONS, *_MODEL_OPTIONS, "--store", "--interval", "--reference-share")
def class_quality(run: Invocation) -> DataFrame:
    """Write a model's precision, recall and F1 on the rows after the reference period."""
    model = run.model()
    monitoring_df = monitoring.monitored_rows(
        run.bars(), run.args.interval, model.feature_params, run.args.reference_share
    )
    return monitoring.report_class_quality(monitoring_df, model, run.args.out)


@command("--out", *_GATE_OPTIONS)
def gate(run: Invocation) -> DataFrame:
    """Check the saved drift and classification reports to decide whether a model can be promoted."""
    return monitoring.decide_gate(run.spark, run.args.out, run.limits())


@command(*_TRAINING_OPTIONS, "--candidates")
def train(run: Invocation) -> DataFrame:
    """Train and compare the candidates, and stage the champion."""
    return training.compare_candidates(
        run.training_set(), run.args.out, run.candidates()
    ).leaderboard


@command(*_TRAINING_OPTIONS, "--candidates")
def tune(run: Invocation) -> DataFrame:
    """Run a hyperparameter grid search for each candidate on a validation split."""
    return training.tune_candidates(
        run.training_set(),
        run.args.out,
        {name: GRIDS[name] for name in run.candidates()},
    )


@command(*_TRAINING_OPTIONS, "--symbol-flags")
def publish_bundle(run: Invocation) -> DataFrame:
    """Fit a linear model and write its coefficients as a Staging row for the model_bundles table."""
    publish = (
        deployment.publish_flagged_bundle
        if run.args.symbol_flags
        else deployment.publish_linear_bundle
    )
    return publish(run.training_set(), run.table("model_bundles"), run.args.out)


@command(
    "pipeline",
    *_PATH_OPTIONS,
    "--store",
    "--weights",
    "--interval",
    "--buy",
    "--sell",
    *_GATE_OPTIONS,
)
def adopt(run: Invocation) -> DataFrame:
    """Stage a saved MLlib pipeline and write its predictions, backtest and promotion gate result."""
    args = run.args
    return adopt_model(
        args.pipeline,
        run.bars(),
        run.lines(),
        args.out,
        args.interval,
        run.bounds(),
        run.limits(),
    ).gate


@command(
    *_PATH_OPTIONS,
    *_GATE_OPTIONS,
    "--interval",
    "--days",
    "--max-symbols",
    "--candidates",
)
def retrain(run: Invocation) -> DataFrame:
    """Ingest, train, publish signals, monitor, and promote the champion if the gate passes."""
    args = run.args
    ingest_args = (args.interval, args.days, args.max_symbols)
    return retraining.gated_retrain(
        *run.arrivals(), args.out, *ingest_args, run.candidates(), run.limits()
    ).report()


@command(*_PATH_OPTIONS, *_GATE_OPTIONS, "--candidates")
def retrain_due(run: Invocation) -> DataFrame:
    """Run the hourly, daily and weekly retraining jobs that are due."""
    now = datetime.now(UTC).replace(tzinfo=None)
    settings = {"candidates": run.candidates(), "limits": run.limits()}
    return schedules.run_due_schedules(*run.arrivals(), run.args.out, now, **settings)


@command("--out", "--version")
def promote(run: Invocation) -> None:
    """Promote a trained model to production."""
    print(
        "Production is now version",
        ModelStages(run.spark, f"{run.args.out}/models").promote(run.args.version),
    )


@command("--out")
def roll_back(run: Invocation) -> None:
    """Roll back to the previous production model."""
    print(
        "Production is now version",
        ModelStages(run.spark, f"{run.args.out}/models").roll_back(),
    )


@command("table", *_SIGNAL_OPTIONS, "--landing", "--every", "--files-per-batch")
def stream(run: Invocation) -> DataFrame:
    """Update a live table by streaming files from a landing folder."""
    args = run.args
    output_dir = f"{run.args.out}/live-{run.args.table}"
    live_table = {
        "clean-bars": lambda: CleanBars(run.spark, output_dir),
        "quotes": lambda: QuoteBoard(run.spark, output_dir),
        "feed-quality": lambda: FeedQuality(run.spark, output_dir),
        "features": lambda: BarFeatures(run.bars(), output_dir),
        "signals": lambda: IndexSignals(
            run.bars(), run.lines, run.model, output_dir, args.interval, run.bounds()
        ),
        "weights": lambda: IndexWeights(run.table("fallback_weights"), output_dir),
        "answers": lambda: RequestScoring(run.spark, run.model, output_dir),
    }[args.table]()
    stream_df = read_landing_stream(
        run.spark, args.landing, live_table.source, args.files_per_batch
    )
    live_table.start(stream_df, args.every).awaitTermination()
    return live_table.read()
