"""Builders for synthetic holdings pages and provider downloads."""

from datetime import timedelta

from tests.support import MARKET_OPEN, table, with_ids

HEADER_ROW = "<tr><th>#</th><th>Symbol</th><th>Weight</th></tr>"
FALLBACK_WEIGHTS = [
    {"line_no": 1, "symbol": "FFF", "weight": 0.4},
    {"line_no": 2, "symbol": "GGG", "weight": 0.1},
]


def make_holdings_html(holdings):
    rows = "".join(
        f"<tr><td>0</td><td><a>{symbol}</a></td><td>{weight}</td></tr>"
        for symbol, weight in holdings
    )
    return f"<table>{HEADER_ROW}{rows}</table>"


def page(html, index_id=1, **overrides):
    return {
        "index_id": index_id,
        "fetched_at": MARKET_OPEN,
        "http_status": 200,
        "html": html,
    } | overrides


def make_provider_frame(closes, symbol="AAA", **overrides):
    """Build a provider download with one bar per minute from market open, fetched the next day."""
    rows = [
        {
            "stamp": str(MARKET_OPEN + timedelta(minutes=i)),
            "cells": [float(close)] * 4 + [1000.0],
        }
        for i, close in enumerate(closes)
    ]
    return {
        "symbol": symbol,
        "bar_interval": "1h",
        "fetched_at": MARKET_OPEN + timedelta(days=1),
        "header_levels": [["Open", "High", "Low", "Close", "Volume"]],
        "frame_rows": rows,
    } | overrides


def arrivals(spark, pages, downloads=()):
    """Build the holdings pages, fallback weights and provider frames input tables."""
    return (
        table(spark, "holdings_pages", with_ids(pages, "page_id")),
        table(spark, "fallback_weights", FALLBACK_WEIGHTS),
        table(spark, "provider_frames", with_ids(downloads, "frame_id")),
    )
