"""Test the CLI using the shared test Spark session."""

import pytest

from barloom import cli
from barloom.sources.tables import read_table
from tests.support import assert_same_rows, read_json_report, run_duckdb_statement

pytestmark = pytest.mark.usefixtures("standard_slices")


@pytest.fixture
def run(spark, data_dir, out, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(name, *options):
        paths = {"--data": data_dir, "--out": out}
        path_args = [
            f"{option}={path}"
            for option, path in paths.items()
            if option in cli.COMMANDS[name][1]
        ]
        cli.main([name, *options, *path_args])
        return capsys.readouterr().out

    return run_command


def test_query_writes_named_query_result(spark, run, out, duck):
    run("query", "latest_quotes")
    assert (
        spark.read.parquet(f"{out}/latest_quotes").count()
        == run_duckdb_statement(duck, "latest_quotes").num_rows
    )


def test_drift_is_tracked_from_stored_histograms(spark, run, out, duck):
    run("track-drift", "--since", "2000-01-01")
    assert_same_rows(
        spark.read.parquet(f"{out}/weekly_drift"),
        run_duckdb_statement(duck, "weekly_drift_bounds"),
    )


def test_missing_history_exits_with_error(run):
    with pytest.raises(SystemExit, match="No 5m history is stored for NOBODY"):
        run("history", "nobody", "--interval", "5m")


def test_end_to_end_from_ingestion_through_training_to_signal(run, out, tmp_path):
    path_args = ("--store", f"{out}/bars", "--models", f"{out}/models")
    run("ingest-bars")
    run("train", *path_args[:2], "--candidates", "logreg")
    run("drift", *path_args[:2], "--reference-share", "0.5")
    run("class-quality", *path_args, "--stage", "Staging")
    run("gate", "--drift-threshold", "11", "--f1-threshold", "0.01")
    assert read_json_report(f"{out}/gate")[0]["passed"]
    assert "version 1" in run("promote")
    assert "|ok " in run("answer", "vectors", *path_args[2:])

    (tmp_path / "5.csv").write_text("symbol,weight\nnobody,1\n")
    run("signal", *path_args, "--weights", str(tmp_path / "5.csv"), "--buy", "0")
    assert [
        (row["index_id"], row["signal"])
        for row in read_json_report(f"{out}/index_summaries")
    ] == [(5, "BUY /NQ")]
    assert read_json_report(f"{out}/predictions")
    assert "BULLISH" in run("dashboard", *path_args[:2])


def test_stream_processes_existing_landing_files(spark, run, data_dir, tmp_path):
    read_table(spark, data_dir, "bar_feed").write.parquet(str(tmp_path / "landing"))
    assert "|1h " in run("stream", "quotes", "--landing", str(tmp_path / "landing"))
