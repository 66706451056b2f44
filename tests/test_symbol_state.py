"""Tests for per-symbol tails (the latest bars) in Spark's state store and the live predictions scored from them."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import concat, lit, raise_error

from barloom.operators.weights import normalize_weights
from barloom.streaming.runner import read_landing_stream
from barloom.streaming.signals import IndexSignals
from barloom.streaming.tails import SymbolTails
from tests.support import (
    MARKET_OPEN,
    bar,
    make_bars_table,
    make_bars,
    settings,
    table,
    trend_model,
    make_weights_table,
    with_ids,
)

STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"


def at_minute(minute):
    return MARKET_OPEN + timedelta(minutes=minute)


@pytest.fixture
def land(spark, tmp_path):
    """Write one file of deliveries per batch and return a stream over the whole landing directory."""

    def write_batches(*batches):
        for records in batches:
            table(spark, "bar_feed", records).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "landing")
            )
        return read_landing_stream(
            spark, str(tmp_path / "landing"), "bar_feed", files_per_batch=1
        )

    return write_batches


@pytest.fixture
def lines(spark):
    return lambda: normalize_weights(make_weights_table(spark, {1: [("AAA", 1.0)]}))


def make_falling_deliveries(start_minute, closes=(120, 110)):
    return with_ids(
        make_bars(closes, start=at_minute(start_minute), sent_at=MARKET_OPEN),
        "delivery_id",
    )


@pytest.mark.parametrize(
    "provider", ["RocksDBStateStoreProvider", "HDFSBackedStateStoreProvider"]
)
def test_tails_keep_latest_deduplicated_bars_regardless_of_arrival_order(
    spark, out, land, provider
):
    rng = random.Random(5)
    stored_bars = [
        bar(float(i), at_minute(i % 12), symbol)
        for symbol in ("HOT", "IDLE")
        for i in range(20)
    ]
    deliveries = [
        bar(
            100.0 + i,
            at_minute(rng.randrange(15)) + timedelta(microseconds=rng.randrange(2)),
            symbol,
        )
        | {"sent_at": at_minute(rng.randrange(3)), "delivery_id": 2**60 + i}
        for i, symbol in enumerate(["HOT"] * 60 + ["NEW"] * 3)
    ]
    stored_bars = with_ids(stored_bars, "bar_id")
    shuffled_deliveries = rng.sample(deliveries * 2, 2 * len(deliveries))
    tails = SymbolTails(table(spark, "bars", stored_bars), "1h", out, length=8)
    arrow_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    state_store_conf = {
        "spark.sql.streaming.stateStore.providerClass": f"{STATE_PACKAGE}.{provider}"
    }
    with settings(spark, arrow_batch_conf | state_store_conf):
        writer = tails.updates(
            land(shuffled_deliveries[:70], shuffled_deliveries[70:])
        ).writeStream.trigger(availableNow=True)
        writer.start(
            format="noop", outputMode="update", checkpointLocation=f"{out}/checkpoint"
        ).awaitTermination()
        state_rows = tails.before_batch(2, f"{out}/checkpoint").collect()

    ordered_versions = stored_bars + sorted(
        deliveries, key=lambda record: (record["sent_at"], record["delivery_id"])
    )
    latest_by_key = {
        (record["symbol"], record["bar_ts"]): record for record in ordered_versions
    }
    for symbol in ("HOT", "IDLE", "NEW"):
        expected = [
            latest_by_key[key] for key in sorted(latest_by_key) if key[0] == symbol
        ][-8:]
        actual = sorted(
            (row.asDict() for row in state_rows if row.symbol == symbol),
            key=lambda record: record["bar_ts"],
        )
        assert actual == [
            {name: record.get(name) for name in actual[0]} for record in expected
        ]
    assert (
        SymbolTails(table(spark, "bars", stored_bars), "1h", out, length=99).length == 8
    )


def test_batch_reads_only_affected_tails_and_model_promotion_skips_history_scan(
    spark, out, land, lines
):
    stored_df = make_bars_table(
        spark, *[make_bars(range(100, 130), symbol) for symbol in ("AAA", "BBB", "CCC")]
    )
    IndexSignals(stored_df, lines, trend_model, out).catch_up(
        land(make_falling_deliveries(30, [130]))
    )

    unreadable_df = stored_df.repartition(1).filter(
        raise_error(concat(lit("read "), "symbol")).isNull()
    )
    live_table = IndexSignals(unreadable_df, lines, trend_model, out)
    query = live_table.start(land(make_falling_deliveries(31)))
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (3, 1)
    predictions_df = live_table.calls().select("symbol", "action", "scored_in")
    assert sorted(predictions_df.collect()) == [
        ("AAA", "sell", 2),
        ("BBB", "buy", 0),
        ("CCC", "buy", 0),
    ]

    promoted_table = IndexSignals(
        unreadable_df, lines, lambda: replace(trend_model(), version=8), out
    )
    promoted_table.catch_up(land(make_falling_deliveries(33, [100])))
    predictions_df = promoted_table.calls().select(
        "symbol", "action", "model_version", "scored_in"
    )
    assert sorted(predictions_df.collect()) == [
        ("AAA", "sell", 8, 3),
        ("BBB", "buy", 8, 3),
        ("CCC", "buy", 8, 3),
    ]
    assert promoted_table.calls(1).filter("symbol = 'AAA'").first().action == "buy"


def test_scoring_falls_back_to_history_when_lookback_exceeds_tail_length(
    spark, out, land, lines
):
    live_table = IndexSignals(
        make_bars_table(spark, make_bars(range(100, 130))),
        lines,
        trend_model,
        out,
        tail_bars=3,
    )
    live_table.catch_up(land(make_falling_deliveries(30)))
    assert [
        row.signal for row in live_table.history().orderBy("refresh_no").collect()
    ] == ["BUY /NQ", "SELL /NQ"]


def test_handles_empty_store_and_empty_batches(spark, out, land, lines):
    live_table = IndexSignals(table(spark, "bars", []), lines, trend_model, out)
    live_table.catch_up(land([], make_falling_deliveries(0, range(130, 100, -1)), []))
    assert [
        row.wss for row in live_table.history().orderBy("refresh_no").collect()
    ] == [0, 0, -1, -1]


def test_predictions_written_before_failure_keep_their_model_version(
    spark, out, land, lines
):
    stored_df = make_bars_table(spark, make_bars(range(100, 130)))
    stream_df = land(make_falling_deliveries(30))
    weights_dfs = [lines()]
    with pytest.raises(StreamingQueryException, match="pop from empty list"):
        IndexSignals(stored_df, weights_dfs.pop, trend_model, out).catch_up(stream_df)
    live_table = IndexSignals(
        stored_df, lines, lambda: replace(trend_model(), version=8), out
    )
    live_table.catch_up(stream_df)
    live_table.catch_up(land(make_falling_deliveries(32)))
    assert [
        row.model_version
        for row in live_table.history().orderBy("refresh_no").collect()
    ] == [7, 7, 8]


def test_unpacks_only_last_n_bars_of_each_tail(spark, out, land):
    stored_df = make_bars_table(
        spark, make_bars(range(1, 7), "LONG"), make_bars([9], "SHORT")
    )
    tails = SymbolTails(stored_df, "1h", out, length=5)
    updates_df = tails.updates(
        land([bar(7.0, at_minute(6), "LONG", delivery_id=1, sent_at=at_minute(7))])
    )
    writer = (
        updates_df.writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    state_rows = (
        tails.before_batch(1, f"{out}/checkpoint", needed=2)
        .select("symbol", "close_px")
        .collect()
    )
    assert sorted(state_rows) == [("LONG", 6.0), ("LONG", 7.0), ("SHORT", 9.0)]
