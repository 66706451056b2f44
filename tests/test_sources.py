"""Tests for parsing pages, downloads, files and requests. All payloads, valid or malformed, are synthetic."""

import json
from datetime import timedelta

import pytest

from barloom.jobs import ingestion
from barloom.operators import ingest, quality, weights
from barloom.sources import bar_files
from barloom.sources.bar_requests import explode_request_bars, validate_requests
from barloom.sources.holdings_pages import explode_page_lines
from barloom.sources.provider_frames import audit_frames
from barloom.sources.tables import read_table
from barloom.sources.weights_files import read_weights_files
from tests.payloads import (
    HEADER_ROW,
    arrivals,
    make_provider_frame,
    make_holdings_html,
    page,
)
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    bar,
    make_bars_table,
    collect_column,
    collect_by_key,
    table,
    make_weights_table,
    with_ids,
)

STAMP = "2025-01-06 09:30:00-05:00"


def test_holdings_page_parse_statuses(spark):
    valid_html = make_holdings_html([("AAA", "60%"), ("aaa", " 1.5 %")])
    cases = [
        ("fetch_failed", page(valid_html, http_status=None)),
        ("fetch_failed", page(valid_html, http_status=500)),
        ("fetch_failed", page(None)),
        ("no_table", page(f"<p>none</p><!-- {valid_html} -->")),
        ("bad_header", page(valid_html.replace("th>", "td>"))),
        ("bad_header", page("<table></table>" + valid_html)),
        ("no_rows", page(make_holdings_html([]))),
        ("bad_weight", page(make_holdings_html([("AAA", "1%"), ("BBB", "n/a")]))),
        (
            "bad_weight",
            page(f"<table>{HEADER_ROW}<tr><td>1</td><td>AAA</td></tr></table>"),
        ),
        (
            "ok",
            page(valid_html.replace("<t", "<T") + make_holdings_html([("ZZZ", "1%")])),
        ),
    ]
    lines_df = explode_page_lines(
        table(
            spark,
            "holdings_pages",
            with_ids([record for _, record in cases], "page_id"),
        )
    )
    assert collect_column(lines_df.filter("line_no <= 1"), "status", "page_id") == [
        status for status, _ in cases
    ]
    holdings_df = lines_df.filter("line_no > 0").select("line_no", "symbol", "weight")
    assert holdings_df.collect() == [(1, "AAA", 0.6), (2, "aaa", 0.015)]


def test_refresh_weights_uses_only_latest_page_per_index(spark, out):
    valid_html = make_holdings_html([("AAA", "30%"), ("BBB", "10%")])
    later = MARKET_OPEN + timedelta(hours=1)
    pages = [page(valid_html, index_id) for index_id in (1, 2, 3)]
    pages += [
        page("", 2, fetched_at=later),
        page(make_holdings_html([]), 3),
        page(make_holdings_html([("", "0%")]), 4),
    ]
    inputs = arrivals(spark, pages)[:2]
    ingestion.refresh_weights(*inputs, out)
    rerun_df = ingestion.refresh_weights(*inputs, out)
    assert sorted(
        rerun_df.selectExpr(
            "index_id", "symbol", "round(weight, 9)", "source"
        ).collect()
    ) == [
        (1, "AAA", 0.75, "page"),
        (1, "BBB", 0.25, "page"),
        (2, "FFF", 0.8, "fallback"),
        (2, "GGG", 0.2, "fallback"),
        (4, "", 0.0, "page"),
    ]


def test_explode_holdings_supports_large_fallback_table(spark):
    pages_df, _, _ = arrivals(
        spark, [page(make_holdings_html([("A", "1%")])), page(None, 2)]
    )
    fallback_df = spark.range(60_000).selectExpr(
        "id + 1 AS line_no", "concat('S', id) AS symbol", "2D AS weight"
    )
    holdings_df = weights.explode_holdings(
        weights.get_latest_holdings(pages_df), fallback_df
    )
    assert sorted(holdings_df.groupBy("index_id", "weight").count().collect()) == [
        (1, 1, 1),
        (2, 1 / 60_000, 60_000),
    ]


def test_audit_frames_validates_headers(spark):
    fields = ["Open", "High", "Low", "Close", "Volume"]
    cases = [
        ([["AAA"] * 5, fields], (2, "close", "", "ok")),
        (
            [[" OPEN", "High ", "low", "Adj Close", "VOLUME"]],
            (1, "adj_close", "", "ok"),
        ),
        (
            [[" open "], None, ["x", None]],
            (3, None, "open,high,low,close,volume", "missing_columns"),
        ),
        ([fields[1:4]], (1, "close", "open,volume", "missing_columns")),
        ([], (None, None, "open,high,low,close,volume", "missing_columns")),
    ]
    frames = [
        make_provider_frame([1.0], header_levels=levels) for levels, _ in cases
    ] + [make_provider_frame([])]
    audit_df = audit_frames(
        table(spark, "provider_frames", with_ids(frames, "frame_id"))
    ).orderBy("frame_id")
    actual = audit_df.select(
        "header_level", "close_source", "missing_columns", "status"
    ).collect()
    assert actual == [expected for _, expected in cases] + [(1, "close", "", "empty")]


def test_null_close_is_not_filled_from_adjusted_close(spark):
    cells = [
        [9.0, 1.0, 2.0, 3.0, 4.0, 5.0],
        [9.0, 1.0, 2.0, 3.0, None, 5.0],
        [9.0, 1.0],
        None,
    ]
    download = make_provider_frame(
        [],
        header_levels=[["Adj Close", "Open", "High", "Low", "Close", "Volume"]],
        frame_rows=[None, *[{"stamp": STAMP, "cells": row} for row in cells]],
    )
    bars_df = ingest.normalize_frames(
        table(spark, "provider_frames", with_ids([download], "frame_id"))
    )
    assert bars_df.select("row_no", "bar_ts", "close_px").collect() == [
        (2, MARKET_OPEN, 4.0)
    ]


@pytest.fixture
def csv_folder(tmp_path):
    header = "timestamp,open,high,low,close,volume"
    ragged_lines = [
        f"{STAMP},1,2,3,4,5,surplus",
        "",
        "2025-01-06T14:30:00Z,NaN,,3",
        "2025-01-06 03:00:00,1,2,3,4,5",
    ]
    files = {
        "A_B_1h.csv": "\n".join(["", header, *ragged_lines]),
        "CRLF_1h.csv": f"volume,close,low,high,open,timestamp,close\r\n5,4,3,2,1,{STAMP},9\r\n",
        "BARE_1h.csv": header,
        "BLANK_1h.csv": "\n",
        "CAPS_1h.csv": header.replace("open", "Open"),
        "STAMP_1h.csv": f"{header}\nyesterday,1,2,3,4,5",
        "DAILY_1d.csv": f"{header}\n{STAMP},1,2,3,4,5",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, newline="")
    return str(tmp_path)


def test_each_file_is_parsed_with_its_own_header(spark, csv_folder):
    files = bar_files.read_bar_folder(spark, csv_folder)
    parsed_df = (
        bar_files.parse_file_rows(files)
        .filter("row_no < 3")
        .select("symbol", "row_no", "bar_ts", "open_px", "close_px")
    )
    assert sorted(parsed_df.collect()) == [
        ("A_B", 1, MARKET_OPEN, 1, 4),
        ("A_B", 2, MARKET_OPEN, None, None),
        ("CRLF", 1, MARKET_OPEN, 1, 4),
        ("STAMP", 1, None, 1, 4),
    ]
    assert collect_column(bar_files.skipped_files(files), "file_name") == [
        "BLANK_1h.csv",
        "CAPS_1h.csv",
    ]


def test_file_quality_reports_malformed_and_missing_files(spark, csv_folder):
    symbols = ("A_B", "BARE", "BLANK", "CAPS", "DAILY", "STAMP", None)
    weights_df = make_weights_table(spark, {1: [(symbol, 1.0) for symbol in symbols]})
    report = collect_by_key(
        quality.file_quality(weights_df, bar_files.read_bar_folder(spark, csv_folder)),
        "symbol",
    )
    assert report.pop("A_B")[1:] == ("ok", 3, 66.67, 192, 1, 1, None)
    assert report.pop("BARE")[1:] == ("ok", 0, 0, 195, 0, 0, None)
    statuses = {symbol: row.status for symbol, row in report.items()}
    assert statuses == {
        "BLANK": "error",
        "CAPS": "missing_columns",
        "DAILY": "missing_file",
        "STAMP": "error",
    }
    assert all(row.details and row.total_bars is None for row in report.values())


def test_csv_export_round_trip_is_lossless(spark, out):
    symbols = [
        "",
        " padded ",
        'a,"b"',
        "line\nbreak",
        "#hash",
        "back\\slash",
        "null",
        "é",
    ]
    prices = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -1e-7,
        2e23,
        0.0,
        1.0,
        123456789.125,
    ]
    bar_ts = MARKET_OPEN + timedelta(microseconds=100)
    bars_df = make_bars_table(
        spark, [bar(price, bar_ts, symbol) for symbol, price in zip(symbols, prices)]
    )
    ingestion.export_bars(bars_df, out)
    exported_df = ingestion.export_bars(bars_df, out)
    assert sorted(exported_df.drop("seq", "stamp").collect()) == sorted(
        bars_df.drop("bar_id").collect()
    )
    assert set(collect_column(exported_df, "stamp")) == {
        "2025-01-06 09:30:00.000100-05:00"
    }


def test_weights_files_preserve_line_order(spark, tmp_path):
    text = 'name,weight,symbol\r\n"Zed, Inc.",3,zzz\r\nx,,"A""B"\r\n\r\ny,1,\r\n'
    (tmp_path / "index_7.csv").write_text(text, newline="")
    weights_df = read_weights_files(spark, str(tmp_path))
    assert_same_rows(
        weights_df,
        make_weights_table(spark, {7: [("zzz", 3.0), ('A"B', None), (None, 1.0)]}),
    )
    assert collect_column(
        weights.normalize_weights(weights_df), "weight", "line_no"
    ) == [0.75, None, 0.25]


def test_missing_weights_file_or_column_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No index weights"):
        read_weights_files(spark, str(tmp_path / "absent.csv"))
    (tmp_path / "tickers.csv").write_text("ticker,weight\nAAA,1\n")
    with pytest.raises(
        Exception, match="Missing required column symbol in tickers.csv"
    ):
        read_weights_files(spark, str(tmp_path / "tickers.csv")).collect()
    make_weights_table(spark, {1: [("AAA", 1.0)]}).drop("symbol").write.parquet(
        str(tmp_path / "index_weights.parquet")
    )
    with pytest.raises(ValueError, match="index_weights: symbol"):
        read_table(spark, str(tmp_path), "index_weights")


def test_request_validation(spark):
    valid_bar = {"open": 1, "high": "2.5", "low": 0.5, "close": 2e0, "volume": 10}

    def make_body(bars=(valid_bar,), **fields):
        return json.dumps({"symbol": " aaa", "bars": bars} | fields)

    accepted = [
        make_body(),
        make_body(extra={"x": []}),
        make_body([valid_bar | {"timestamp": None}]),
        make_body([valid_bar | {"timestamp": "?"}]),
    ]
    accepted += [make_body()[:-1] + ', "meta": {"k": 1, "k": 2}, "meta": 3}']
    rejected = [
        None,
        "",
        "[]",
        f"[{make_body()}]",
        make_body()[:-1],
        make_body() + " x",
        make_body() + "]",
        f"{make_body()},{make_body()}",
    ]
    rejected += [make_body(symbol=1), make_body(symbol=None), make_body(interval=None)]
    rejected += [make_body(None), make_body("[]"), make_body([None]), make_body([[1]])]
    rejected += [
        make_body([valid_bar | {"close": close}])
        for close in (None, True, "NaN", "", [1], 1e999)
    ]
    rejected += [
        make_body([valid_bar | {"timestamp": 5}]),
        make_body().replace("open", "Open"),
        make_body().replace('"', "'"),
    ]
    requests = with_ids(
        [
            {"body_json": text}
            for text in [*accepted, make_body([], interval="5m"), *rejected]
        ],
        "request_id",
    )
    rows = (
        explode_request_bars(validate_requests(table(spark, "bar_requests", requests)))
        .orderBy("request_id")
        .collect()
    )
    assert [row.status for row in rows] == ["ok"] * len(accepted) + ["empty"] + [
        "invalid"
    ] * len(rejected)
    assert rows[0][1:11] == (1, "ok", " AAA", "1h", None, 1, 2.5, 0.5, 2, 10)
    assert rows[len(accepted)][1:6] == (0, "empty", " AAA", "5m", None)
    assert rows[-1][1:6] == (0, "invalid", None, None, None)
