"""Tests for quality-gated retraining, retraining schedules and model stages."""

from dataclasses import replace
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path

import pytest
from barloom.jobs.retraining import gated_retrain
from barloom.jobs.schedules import SCHEDULES, run_due_schedules
from barloom.models.logistic import Logistic
from barloom.operators.slices import Ordering
from barloom.operators.validity import get_versions_as_of
from barloom.params import GateParams
from barloom.sources.reports import from_records
from barloom.sources.tables import read_tables
from tests.payloads import arrivals, make_provider_frame, make_holdings_html, page
from tests.support import (
    MARKET_OPEN,
    run_and_count_jobs,
    connect_duckdb,
    random_walk,
    run_duckdb_statement,
)

pytestmark = pytest.mark.usefixtures("standard_slices")

SOURCE_TABLES = ("holdings_pages", "fallback_weights", "provider_frames")
FAST_MODELS = {"logreg": Logistic()}
OPEN_GATE = GateParams(11, 0.0)
SHUT_GATE = GateParams(11, 1.1)
VERSION_ORDERING = Ordering(("key",), ("at", "id"))
# Maps each scheduled-run report to the equivalent single-run report and the columns to compare.
SHARED_REPORTS = {
    "leaderboard": ("leaderboard", "model_name", "bundle", "is_champion", "accuracy"),
    "predictions": ("predictions", "symbol", "action"),
    "index_signals": ("index_summaries", "index_id", "wss", "signal", "n"),
    "failed_symbols": ("failed_symbols", "symbol", "reason"),
}


def test_scheduled_runs_use_point_in_time_data_and_are_idempotent(spark, out):
    later = MARKET_OPEN + timedelta(days=2)
    downloads = [
        make_provider_frame(random_walk(121, 1), "A"),
        make_provider_frame(random_walk(71, 2), "B", fetched_at=later),
    ]
    inputs = arrivals(
        spark, [page(make_holdings_html([("A", "1%"), ("B", "1%")]))], downloads
    )
    settings = {
        "schedules": SCHEDULES[1:],
        "candidates": FAST_MODELS,
        "limits": OPEN_GATE,
    }

    assert (
        run_due_schedules(
            *inputs, out, now=datetime(2025, 1, 8, 12), **settings
        ).count()
        == 2
    )
    run_due_schedules(*inputs, out, **settings)
    history_df = run_due_schedules(*inputs, out, **settings).orderBy("run_at")
    assert history_df.select(
        "schedule", "run_at", "status", "dataset_rows", "production_version"
    ).collect() == [
        ("daily", datetime(2025, 1, 7), "no_training_rows", None, None),
        ("daily", datetime(2025, 1, 8), "ok", 100, 1),
        ("daily", datetime(2025, 1, 9), "ok", 150, 2),
        ("weekly", datetime(2025, 1, 12), "ok", 150, 2),
    ]


def test_all_due_runs_are_recorded_and_failed_gate_keeps_production_model(spark, out):
    # A's alternating prices are easy to learn. B's random walk is not, and once it arrives it forms
    # the evaluation set for the quality gate.
    alternating_prices = [100 + i % 2 + i / 1000 for i in range(100)]
    fetch_times = [MARKET_OPEN + timedelta(hours=hours) for hours in (7, 8)]
    downloads = [
        make_provider_frame(alternating_prices, "A", fetched_at=fetch_times[0]),
        make_provider_frame(random_walk(380, 1), "B", fetched_at=fetch_times[1]),
    ]
    inputs = arrivals(
        spark, [page(make_holdings_html([("A", "1%"), ("B", "1%")]))], downloads
    )
    history_df = run_due_schedules(
        *inputs, out, candidates=FAST_MODELS, limits=GateParams(11, 0.3)
    ).orderBy("run_at")
    assert history_df.select(
        "schedule", "passed", "staged_version", "production_version"
    ).collect() == [
        ("hourly", None, None, None),
        ("hourly", True, 1, 1),
        ("hourly", False, 2, 1),
        ("daily", False, 2, 1),
        ("weekly", False, 2, 1),
    ]
    assert len(list(Path(out, "models").glob("logreg-*/model-*"))) == 2


def test_get_versions_as_of_returns_latest_version_at_or_before_each_run(spark):
    run_times = [MARKET_OPEN + timedelta(hours=hours) for hours in (0, 3, 3, 4, 9)]
    versions = [
        {"key": i % 3, "at": MARKET_OPEN + timedelta(hours=i**2 % 11), "id": i}
        for i in range(20)
    ]
    result_df = get_versions_as_of(
        from_records(spark, versions, "key int, at timestamp_ntz, id int"),
        VERSION_ORDERING,
        run_times,
    )
    sorted_versions = sorted(versions, key=lambda version: version["at"])
    expected = {
        (version["key"], run): version["id"]
        for run, run_time in enumerate(run_times)
        for version in sorted_versions
        if version["at"] <= run_time
    }
    assert sorted(
        ((row.key, row.run), row.id) for row in result_df.collect()
    ) == sorted(expected.items())


def make_hourly_batches(spark, n_hours):
    """Build source tables with one download per hour, cycling through three symbols.

    In the final hour, a new holdings page drops B and a download for A comes back empty.
    """
    fetch_times = [
        MARKET_OPEN + timedelta(days=1, hours=hour) for hour in range(n_hours)
    ]
    downloads = [
        make_provider_frame(random_walk(120, hour), "ABC"[hour % 3], fetched_at=ts)
        for hour, ts in enumerate(fetch_times)
    ]
    pages = [
        page(
            make_holdings_html([("A", "1%"), ("B", "2%"), ("C", "3%"), ("GONE", "1%")]),
            fetched_at=fetch_times[0],
        ),
        page(
            make_holdings_html([("c", "5%"), ("A", "1%"), ("GONE", "1%")]),
            fetched_at=fetch_times[-1],
        ),
    ]
    return arrivals(
        spark,
        pages,
        [*downloads, make_provider_frame([], "A", fetched_at=fetch_times[-1])],
    )


def test_each_run_dataset_matches_duckdb_as_of_run_time(spark, data_dir, out):
    inputs = read_tables(spark, data_dir, *SOURCE_TABLES)
    conn = connect_duckdb(data_dir)
    history_df = run_due_schedules(
        *inputs,
        out,
        schedules=[replace(SCHEDULES[1], max_symbols=None)],
        candidates=FAST_MODELS,
    )
    runs = history_df.filter("status = 'ok'").collect()
    assert len({run.dataset_rows for run in runs}) > 1
    for run in runs:
        for name in SOURCE_TABLES[::2]:
            snapshot_sql = (
                f"FROM '{data_dir}/{name}.parquet' WHERE fetched_at <= '{run.run_at}'"
            )
            conn.sql(f"CREATE OR REPLACE VIEW {name} AS {snapshot_sql}")
        expected = (
            run_duckdb_statement(conn, "retraining_inputs")
            .select(["dataset_rows", "t1", "t2"])
            .to_pylist()[0]
        )
        assert {name: run[name] for name in expected} == pytest.approx(expected)


def test_spark_job_count_does_not_scale_with_scheduled_runs(spark, out):
    def backfill(n_hours):
        inputs = make_hourly_batches(spark, n_hours)
        candidates = {"logreg": Logistic(max_iterations=2)}
        return run_and_count_jobs(
            spark,
            lambda: run_due_schedules(
                *inputs, f"{out}{n_hours}", datetime.max, SCHEDULES[:1], candidates
            ),
        )

    (_, small_job_count), (history_df, large_job_count) = backfill(3), backfill(30)
    assert (
        history_df.filter("status = 'ok'").select("staged_version").distinct().count()
        == 30
    )
    # With adaptive query execution (AQE), the job count varies slightly between runs.
    assert large_job_count <= small_job_count + 10


def test_run_with_unusable_thresholds_is_recorded_and_does_not_block_later_batches(
    spark, out, monkeypatch
):
    monkeypatch.setattr("barloom.jobs.schedules.RUNS_PER_WAVE", 2)
    downloads = [
        make_provider_frame([100.0] * 60, "A"),
        make_provider_frame(
            random_walk(60, 1), "A", fetched_at=MARKET_OPEN + timedelta(days=2)
        ),
    ]
    inputs = arrivals(spark, [page(make_holdings_html([("A", "1%")]))], downloads)
    history_df = run_due_schedules(
        *inputs, out, schedules=SCHEDULES[1:2], candidates=FAST_MODELS, limits=OPEN_GATE
    ).orderBy("run_at")
    expected = [("no_training_rows", None), ("unusable_thresholds", None), ("ok", 1)]
    assert history_df.select("status", "production_version").collect() == expected
