"""Table writes are atomic, incremental and idempotent."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barloom.jobs import ingestion
from barloom.jobs.bar_store import SeriesStore, upsert_feed
from barloom.session import run_concurrently
from barloom.sources.appended import BatchLog, KeyedTable, VersionedTable
from barloom.sources.scratch import materialize, scratch_path, scratch_scope
from barloom.streaming.bars import CleanBars
from tests.payloads import make_provider_frame
from tests.support import (
    MARKET_OPEN,
    bar,
    make_bars_table,
    collect_column,
    read_json_report,
    make_bars,
    table,
    make_weights_table,
    with_ids,
)


def with_note(df, note):
    return df.withColumn("note", lit(note))


def count_rows_on_disk(spark, path):
    return spark.read.option("recursiveFileLookup", True).parquet(path).count()


@pytest.fixture
def numbers(spark, out):
    keyed_table = KeyedTable(spark, out, "id long, note string", ["id"])
    keyed_table.replace(with_note(spark.range(6), "old"), label="first")
    return keyed_table


def test_upsert_preserves_existing_files_and_can_delete_keys(spark, numbers):
    before_df = numbers.read()
    numbers.upsert(
        with_note(spark.range(1, 2), "new"), spark.range(4).filter("id != 2")
    )
    assert dict(numbers.read().collect()) == {1: "new", 2: "old", 4: "old", 5: "old"}
    assert set(before_df.inputFiles()) < set(numbers.read().inputFiles())
    assert before_df.count() == 6


def test_failed_write_leaves_table_unchanged(spark, numbers):
    with pytest.raises(Exception, match="stopped"):
        numbers.replace(
            spark.range(9).selectExpr(
                "id", "if(id = 8, raise_error('stopped'), 'new') AS note"
            )
        )
    assert collect_column(numbers.read(), "note") == ["old"] * 6


@pytest.mark.parametrize(("snapshot_share", "n_superseded"), [(0, 4), (1000, 3)])
def test_compaction_preserves_rows_and_superseded_files(
    spark, numbers, monkeypatch, snapshot_share, n_superseded
):
    monkeypatch.setattr("barloom.sources.appended.MAX_CHANGES", 3)
    monkeypatch.setattr("barloom.sources.appended.SNAPSHOT_SHARE", snapshot_share)
    for start_id, note in enumerate("abc"):
        numbers.upsert(
            with_note(spark.range(start_id, start_id + 1), note),
            spark.range(start_id, start_id + 2),
        )
    assert dict(numbers.read().collect()) == {
        0: "a",
        1: "b",
        2: "c",
        4: "old",
        5: "old",
    }
    assert [Path(folder).exists() for folder in numbers.superseded_folders()] == [
        True
    ] * n_superseded
    assert numbers.label() == "first"


def test_stale_version_does_not_overwrite_snapshot(spark, out, monkeypatch):
    monkeypatch.setattr("barloom.sources.appended.MAX_CHANGES", 2)
    versioned_table = VersionedTable(
        spark,
        out,
        "id long, note string",
        ["id"],
        lambda df: df.groupBy("id").agg(F.max("note").alias("note")),
    )
    for n_rows, note in ((2, "m"), (1, "z"), (3, "a")):
        versioned_table.add(with_note(spark.range(n_rows), note))
    assert collect_column(versioned_table.read(), "note", "id") == ["z", "m", "a"]


def test_batch_log_ignores_replayed_batch(spark, out):
    log = BatchLog(spark, out, "id long")
    assert log.last_number() is None and log.read().isEmpty()
    for batch_id, n_rows in ((0, 1), (1, 2), (1, 5)):
        log.add(batch_id, partial(spark.range, n_rows))
    assert (log.read().count(), log.read(1).count(), log.last_number()) == (3, 2, 1)


def test_series_refresh_and_late_bar_write_only_changed_rows(spark, out):
    history = [
        row
        for i in range(20)
        for row in make_bars([1.0] * 50, f"S{i}", sent_at=MARKET_OPEN)
    ]
    stored_df = make_bars_table(spark, history)
    download_df = table(
        spark,
        "provider_frames",
        with_ids([make_provider_frame([2.0] * 7, "S3")], "frame_id"),
    )
    ingestion.refresh_store(stored_df, download_df, out)
    # Seven new bars, plus one tombstone for the old series.
    assert count_rows_on_disk(spark, f"{out}/bars") == 1000 + 8
    assert SeriesStore(spark, f"{out}/bars").read().count() == 957

    feed_df = table(
        spark,
        "bar_feed",
        with_ids([*history, bar(9.0, symbol="S3", sent_at=MARKET_OPEN)], "delivery_id"),
    )
    live_table = CleanBars(spark, out)
    for batch_id, batch_df in enumerate(
        (feed_df.filter("delivery_id <= 1000"), feed_df.filter("delivery_id > 1000"))
    ):
        live_table.apply(batch_df, batch_id)
        merged_df = upsert_feed(stored_df, batch_df, out)
    assert (
        count_rows_on_disk(spark, f"{out}/clean_bars")
        == count_rows_on_disk(spark, f"{out}/merged_bars")
        == 1001
    )
    assert [
        df.agg(F.sum("close_px")).first()[0] for df in (live_table.read(), merged_df)
    ] == [1008, 1008]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_dir is None or all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        files = [Path(urlparse(file).path) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        applicationId="made-up", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "anything")


def test_refresh_replaces_entire_series_unless_download_is_rejected(spark, out):
    stored_df = make_bars_table(
        spark,
        *[
            make_bars([1.0] * 3, symbol)
            for symbol in ("LONG", "STALE", "REJECTED", "IDLE")
        ],
    )
    downloads = [
        make_provider_frame([3.0] * 5, "LONG"),
        make_provider_frame([2.0] * 300, "LONG"),
        make_provider_frame(
            [2.0], "STALE", fetched_at=MARKET_OPEN + timedelta(days=31)
        ),
        make_provider_frame([2.0], "REJECTED", header_levels=[["Open", "Close"]]),
        make_provider_frame([2.0], "NEW"),
    ]
    frames_df = table(spark, "provider_frames", with_ids(downloads, "frame_id"))
    for _ in range(2):
        refreshed_df = ingestion.refresh_store(stored_df, frames_df, out).read()
        assert sorted(
            refreshed_df.groupBy("symbol", "origin", "close_px").count().collect()
        ) == [
            ("IDLE", "stored", 1, 3),
            ("LONG", "download", 2, 220),
            ("NEW", "download", 2, 1),
            ("REJECTED", "stored", 1, 3),
        ]
        assert [
            row["missing_columns"] for row in read_json_report(f"{out}/rejected_frames")
        ] == ["high,low,volume"]


def test_ingest_components_deduplicates_symbols_and_reports_failure_reasons(spark, out):
    weights_df = make_weights_table(
        spark,
        {
            1: [("zzz", 1.0), ("aaa", 1.0), ("BBB", 1.0)],
            2: [("AAA", 1.0)],
            3: [(None, 1.0)],
        },
    )
    frames_df = table(
        spark,
        "provider_frames",
        with_ids(
            [make_provider_frame([1.0] * 250), make_provider_frame([], "BBB")],
            "frame_id",
        ),
    )
    assert sorted(
        ingestion.ingest_components(weights_df, frames_df, out).collect()
    ) == [
        (1, 3, 1, "ZZZ,BBB", 250, "ok"),
        (2, 1, 1, "", 250, "ok"),
        (3, 0, 0, "", 0, "failed"),
    ]
    reasons = {
        row["symbol"]: row["reason"]
        for row in read_json_report(f"{out}/failed_symbols")
    }
    assert reasons == {"ZZZ": "no_download", "BBB": "empty"}
    assert [
        (row["symbol"], row["total_bars"]) for row in read_json_report(f"{out}/quality")
    ] == [("AAA", 250)]


def test_upsert_feed_is_idempotent_and_order_independent(spark, out):
    stored_df = make_bars_table(
        spark, [bar(1.0), bar(2.0), bar(3.0, MARKET_OPEN - timedelta(days=30))]
    )
    deliveries = [
        bar(4.0, sent_at=MARKET_OPEN + timedelta(hours=2)),
        bar(5.0, sent_at=MARKET_OPEN),
        bar(float("nan"), sent_at=MARKET_OPEN + timedelta(hours=3)),
        bar(6.0, MARKET_OPEN + timedelta(hours=1), sent_at=MARKET_OPEN),
        bar(7.0, MARKET_OPEN - timedelta(hours=1), sent_at=MARKET_OPEN),
    ]
    feed_df = table(spark, "bar_feed", with_ids(deliveries, "delivery_id"))
    for batch_df in (feed_df, feed_df.filter("delivery_id = 2"), feed_df):
        merged_df = (
            upsert_feed(stored_df, batch_df, out)
            .orderBy("bar_ts")
            .select("close_px", "change_type")
        )
        assert merged_df.collect() == [(3, "kept"), (4, "updated"), (6, "inserted")]
