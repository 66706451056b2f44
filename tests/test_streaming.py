"""Live tables converge to the batch results regardless of arrival order, restarts and replays."""

import json
import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from barloom.jobs.bar_store import upsert_feed
from barloom.models.bundle import STAGING
from barloom.models.linear import bundle_to_row
from barloom.operators.bars import BAR_KEY
from barloom.operators.datasets import feature_rows
from barloom.operators.scoring import predict_per_symbol
from barloom.operators.signals import index_signals
from barloom.operators.weights import normalize_weights
from barloom.params import FEATURES, FeatureParams
from barloom.streaming.bars import CleanBars, FeedQuality, QuoteBoard
from barloom.streaming.features import BarFeatures
from barloom.streaming.requests import RequestScoring
from barloom.streaming.runner import read_landing_stream
from barloom.streaming.signals import IndexSignals, ReleasedSignals
from barloom.streaming.weights import IndexWeights
from tests.payloads import FALLBACK_WEIGHTS, make_holdings_html, page
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    bar,
    make_bars_table,
    random_walk,
    make_bars,
    table,
    trend_model,
    make_weights_table,
    with_ids,
)


def at_minute(minute):
    return MARKET_OPEN + timedelta(minutes=minute)


@pytest.fixture
def consume(spark, tmp_path):
    """Stream the batches, fail after the second is applied but not committed, then restart with a new instance."""

    def run_with_restart(table_factory, batches):
        live_table = table_factory()
        landing_dir = str(tmp_path / "landing")
        for records in batches:
            table(spark, live_table.source, records).coalesce(1).write.mode(
                "append"
            ).parquet(landing_dir)
        stream_df = read_landing_stream(
            spark, landing_dir, live_table.source, files_per_batch=1
        )
        original_apply = live_table.apply

        def apply_then_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped for the test")

        live_table.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            live_table.catch_up(stream_df)
        restarted_table = table_factory()
        restarted_table.catch_up(stream_df)
        return restarted_table

    return run_with_restart


@pytest.fixture
def corrections():
    """Return batches with out-of-order versions, a late previous bar, duplicates and deliveries to filter out."""
    first, latest, stale, late, non_finite, after_hours, null_timestamp = with_ids(
        [
            bar(50.0, at_minute(0), sent_at=at_minute(1)),
            bar(110.0, at_minute(2), sent_at=at_minute(9)),
            bar(999.0, at_minute(2), sent_at=at_minute(3)),
            bar(100.0, at_minute(1), sent_at=at_minute(2)),
            bar(float("inf"), at_minute(2), sent_at=at_minute(20)),
            bar(1.0, at_minute(600), sent_at=at_minute(601)),
            bar(1.0, None, sent_at=at_minute(5)),
        ],
        "delivery_id",
    )
    return [
        [first, latest],
        [stale, late, late, non_finite],
        [after_hours, null_timestamp, first],
    ]


def test_clean_bars(spark, out, consume, corrections):
    bars_df = consume(lambda: CleanBars(spark, out), corrections).read()
    assert bars_df.orderBy("bar_ts").select("delivery_id", "close_px").collect() == [
        (1, 50),
        (4, 100),
        (2, 110),
    ]


def test_late_previous_bar_updates_quote(spark, out, consume, corrections):
    quotes_df = consume(lambda: QuoteBoard(spark, out), corrections).read()
    assert quotes_df.collect() == [("AAA", "1h", at_minute(2), 110, 1000, 10, 10)]


def test_feed_quality_counts_each_delivery_once(spark, out, consume, corrections):
    report_df = consume(lambda: FeedQuality(spark, out), corrections).read()
    assert report_df.collect() == [("AAA", "1h", 7, 5, 2, 1, at_minute(600))]


def test_features_are_recomputed_for_arbitrarily_late_bars(spark, out, consume):
    history = make_bars(random_walk(200, 1))
    stored_df = make_bars_table(
        spark,
        history,
        [row | {"close_px": 90.0} for row in history[::7]],
        make_bars([1.0] * 30, "IDLE"),
    )
    new_bars = make_bars(random_walk(60, 2), start=at_minute(190), sent_at=MARKET_OPEN)
    new_bars += make_bars(range(1, 26), "NEW", sent_at=MARKET_OPEN)
    random.Random(1).shuffle(new_bars)
    late_bars = [
        bar(70.0, at_minute(120), sent_at=MARKET_OPEN),
        bar(80.0, at_minute(40.5), sent_at=MARKET_OPEN),
    ]
    deliveries = with_ids(new_bars + late_bars, "delivery_id")
    live_table = consume(
        lambda: BarFeatures(stored_df, out),
        [deliveries[:40], deliveries[-1:], deliveries[40:-1]],
    )

    merged_df = upsert_feed(
        stored_df, table(spark, "bar_feed", deliveries), out
    ).withColumn("bar_id", lit(0))
    expected_df = feature_rows(merged_df).filter(
        f"symbol = 'NEW' OR bar_ts >= TIMESTAMP_NTZ '{at_minute(40.5)}'"
    )
    assert_same_rows(live_table.read(), expected_df.select(*BAR_KEY, *FEATURES))


def test_every_refresh_is_logged_once(spark, out, consume):
    stored_df = make_bars_table(spark, make_bars(range(100, 130)))
    weights_df = normalize_weights(
        make_weights_table(spark, {1: [("aaa", 1.0)], 2: [("NONE", 1.0)]})
    )
    falling_bars = make_bars([120, 110], start=at_minute(30), sent_at=MARKET_OPEN)
    # Enough zero closes to evict the last labelled bar from the tail state; that bar is then corrected upwards.
    halted_bars = make_bars([0.0] * 40, start=at_minute(32), sent_at=MARKET_OPEN)
    deliveries = with_ids(
        [*falling_bars, *halted_bars, bar(125.0, at_minute(31), sent_at=at_minute(99))],
        "delivery_id",
    )
    batches = [deliveries[:2], deliveries[2:-1], deliveries[-1:]]
    live_table = consume(
        lambda: IndexSignals(stored_df, lambda: weights_df, trend_model, out), batches
    )

    assert sorted(live_table.read().collect()) == [
        (1, 1.0, "BUY /NQ", 1, at_minute(71)),
        (2, 0.0, "HOLD", 0, None),
    ]
    history_df = (
        live_table.history()
        .filter("index_id = 1")
        .select("refresh_no", "signal", "changed", "model_version")
    )
    assert sorted(history_df.collect()) == [
        (0, "BUY /NQ", False, 7),
        (1, "SELL /NQ", True, 7),
        (2, "SELL /NQ", False, 7),
        (3, "BUY /NQ", True, 7),
    ]


def test_every_refresh_is_scored_with_its_logged_model_version(spark, out, tmp_path):
    contrarian = replace(trend_model().classifier, classes=["sell", "hold", "buy"])
    models = {
        7: trend_model(),
        8: replace(
            trend_model(),
            classifier=contrarian,
            feature_params=FeatureParams(window_bb=45),
            version=8,
        ),
    }
    stored_df = make_bars_table(
        spark, make_bars(range(100, 160), "IDLE"), make_bars(range(100, 130), "YOUNG")
    )
    weights_df = normalize_weights(
        make_weights_table(spark, {1: [("IDLE", 3.0), ("YOUNG", 1.0)]})
    )
    deliveries = make_bars(
        [90, 80, 95, 99], "YOUNG", at_minute(30), sent_at=MARKET_OPEN
    )
    feed_df = table(spark, "bar_feed", with_ids(deliveries, "delivery_id"))
    landing_dir = str(tmp_path / "landing")
    production_versions = iter([7, 8, 8, 7, 7])
    # The model changes between the first two refreshes and is rolled back across a restart.
    for delivery_ids in ((1, 2), (3, 4)):
        for delivery_id in delivery_ids:
            feed_df.filter(col("delivery_id") == delivery_id).coalesce(1).write.mode(
                "append"
            ).parquet(landing_dir)
        live_table = IndexSignals(
            stored_df,
            lambda: weights_df,
            lambda: models[next(production_versions)],
            out,
        )
        live_table.catch_up(
            read_landing_stream(
                spark, landing_dir, live_table.source, files_per_batch=1
            )
        )

    history = live_table.history().orderBy("refresh_no").collect()
    assert [(row.model_version, row.wss) for row in history] == [
        (7, 1),
        (8, -0.75),
        (8, -0.75),
        (7, 0.5),
        (7, 1),
    ]
    for row in history:
        delivered_df = feed_df.filter(col("delivery_id") <= row.refresh_no)
        merged_df = upsert_feed(stored_df, delivered_df, out).withColumn(
            "bar_id", lit(0)
        )
        expected = index_signals(
            predict_per_symbol(merged_df, models[row.model_version]), weights_df
        ).first()
        assert (row.wss, row.signal, row.n) == (
            expected.wss,
            expected.signal,
            expected.n,
        )


def test_replay_uses_point_in_time_release_and_late_bar_does_not_revert_it(
    spark, out, consume
):
    contrarian = replace(trend_model().classifier, classes=["sell", "hold", "buy"])
    bundle_df = bundle_to_row(
        spark,
        replace(trend_model(), classifier=contrarian, version=8),
        STAGING,
        at_minute(5),
    )
    releases_df = bundle_df.selectExpr(
        "1L AS release_id", "trained_at AS released_at", "*"
    )
    stored_df = make_bars_table(spark, make_bars(range(100, 130)))
    weights_df = normalize_weights(make_weights_table(spark, {1: [("AAA", 1.0)]}))
    batches = [
        [bar(symbol="OTHER", sent_at=at_minute(sent_minute), delivery_id=i)]
        for i, sent_minute in enumerate((4, 5, 1))
    ]
    live_table = consume(
        lambda: ReleasedSignals(
            stored_df, lambda: weights_df, trend_model(), releases_df, out
        ),
        batches,
    )
    history_df = (
        live_table.history().orderBy("refresh_no").select("model_version", "wss")
    )
    assert history_df.collect() == [(7, 1), (7, 1), (8, -1), (8, -1)]


def test_each_request_batch_is_scored_with_current_model(spark, out):
    versions = iter([7, 8])
    live_table = RequestScoring(
        spark, lambda: replace(trend_model(), version=next(versions)), out
    )
    for batch_id in (0, 1, 1):
        live_table.apply(
            table(
                spark,
                "bar_requests",
                [{"request_id": batch_id, "received_at": MARKET_OPEN}],
            ),
            batch_id,
        )
    assert sorted(
        live_table.answers().select("request_id", "model_version").collect()
    ) == [(0, 7), (1, 8)]


def test_stale_page_does_not_restore_removed_holdings(spark, out, consume):
    old_html = make_holdings_html([("A", "1%"), ("B", "1%")])
    new_html = make_holdings_html([("C", "2%")])
    pages = [
        page(old_html, 1),
        page(make_holdings_html([]), 2, fetched_at=at_minute(5)),
        page(new_html, 1, fetched_at=at_minute(5)),
    ]
    pages = with_ids(
        [*pages, page(None, 3), page(old_html, 2), page(old_html, 1)], "page_id"
    )
    fallback_df = table(spark, "fallback_weights", FALLBACK_WEIGHTS)
    live_table = consume(
        lambda: IndexWeights(fallback_df, out), [pages[:2], pages[2:4], pages[4:]]
    )
    weights_df = live_table.read().select("index_id", "symbol", "weight")
    assert sorted(weights_df.collect()) == [
        (1, "C", 1),
        (3, "FFF", 0.8),
        (3, "GGG", 0.2),
    ]


def test_each_request_is_processed_exactly_once(spark, out, consume):
    bars = [
        dict.fromkeys(("open", "high", "low", "close", "volume"), close)
        for close in range(100, 125)
    ]
    # The last body is deliberately truncated JSON.
    bodies = [
        json.dumps({"symbol": "a", "bars": request_bars})
        for request_bars in (bars, bars, [])
    ] + ['{"symbol": ']
    requests = with_ids(
        [{"body_json": body, "received_at": MARKET_OPEN} for body in bodies],
        "request_id",
    )
    live_table = consume(
        lambda: RequestScoring(spark, trend_model, out),
        [requests[:1], requests[:3] * 2, requests],
    )
    assert sorted(
        live_table.answers().select("request_id", "model_version").collect()
    ) == [(1, 7), (2, 7), (3, 7), (4, 7)]
    counts = sorted(
        live_table.read().select("hour_start", "outcome", "n_requests").collect()
    )
    assert counts == [
        (at_minute(-30), "buy", 2),
        (at_minute(-30), "invalid", 1),
        (at_minute(-30), "too_short", 1),
    ]
