"""Splitting large inputs across tasks and pruning partitions do not change the results."""

import re
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom.jobs import ingestion
from barloom.jobs.bar_store import SeriesStore
from barloom.sources.bar_files import parse_file_rows, read_bar_folder, skipped_files
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    make_bars_table,
    get_executed_plan,
    make_bars,
    settings,
    run_duckdb_statement,
    table,
)

pytestmark = pytest.mark.usefixtures("standard_slices")


def test_large_file_is_split_across_tasks_without_changing_rows(spark, tmp_path):
    lines = [
        f"{i},{MARKET_OPEN + timedelta(minutes=i)},1,2,3,{i % 7 or ''}"
        for i in range(3000)
    ]
    text = (
        "\n" * 9000
        + "volume,timestamp,open,high,low,close\r\n"
        + "\r\n\n".join(lines)
        + "\ncut,off"
    )
    (tmp_path / "^A+B C%_1h.csv").write_text(text, newline="")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        folder = read_bar_folder(spark, str(tmp_path))
    assert len(folder.lines.inputFiles()) > len(text) // 8000 - 2
    whole_file_df = table(
        spark, "bar_files", [{"file_name": "^A+B C%_1h.csv", "csv_text": text}]
    )
    assert_same_rows(parse_file_rows(folder), parse_file_rows(whole_file_df))


def test_csv_folder_and_bar_files_table_produce_same_results(
    spark, data_dir, duck, tmp_path, out
):
    (archive_dir := tmp_path / "archive").mkdir()
    for file in pq.read_table(f"{data_dir}/bar_files.parquet").to_pylist():
        (archive_dir / file["file_name"]).write_text(file["csv_text"], newline="")
    folder = read_bar_folder(spark, str(archive_dir))
    assert_same_rows(
        ingestion.scan_files(folder, out), run_duckdb_statement(duck, "scan_bar_files")
    )
    assert_same_rows(
        skipped_files(folder), run_duckdb_statement(duck, "skipped_bar_files")
    )
    assert_same_rows(
        ingestion.prepare_dataset(folder, out),
        run_duckdb_statement(duck, "prepare_dataset_from_files"),
    )


def test_single_symbol_read_prunes_partitions_and_includes_updates(spark, out):
    store = SeriesStore(spark, out)
    store.seed(make_bars_table(spark, *[make_bars([1, 2], f"S{i}") for i in range(40)]))
    updates_df = make_bars_table(spark, make_bars([9], "S7")).selectExpr(
        "* EXCEPT (bar_id)", "1 AS seq", "1 AS frame_id"
    )
    store.replace_series(updates_df, updates_df)
    assert (
        store.read().count(),
        store.read("s3").count(),
        store.read("none").count(),
    ) == (79, 2, 0)
    assert [row.close_px for row in store.read("s7").collect()] == [9]
    assert re.search(
        r"PartitionFilters: \[[^]]*bucket#\d+ = \d+",
        get_executed_plan(store.read("s3")),
    )
