"""Judging promotions and rollbacks by what happened while they were live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from barloom.models.linear_rows import ModelRows
from barloom.operators.bars import (
    CHRONOLOGICAL_ORDERING,
    union_bar_versions,
    filter_by_interval,
    collect_timestamp_literal,
    session_bars,
    winning_versions,
)
from barloom.operators.datasets import with_next_bar
from barloom.operators.evaluation import model_metrics
from barloom.operators.indicators import with_price_history
from barloom.operators.joins import lookup_join
from barloom.operators.ordered import as_of_join, numbered, apply_rolling_window
from barloom.operators.slices import Ordering
from barloom.params import HOURLY, GateParams
from barloom.sources.scratch import materialize

_RELEASE_ORDERING = Ordering(("log",), ("released_at", "release_id"))


def review_releases(
    releases: DataFrame,
    bars: DataFrame,
    feed: DataFrame,
    first_model: DataFrame,
    interval: str = HOURLY,
    limits: GateParams = GateParams(),
) -> DataFrame:
    """Per release: its macro F1 beside that of the model it replaced, and an ``alert`` below the gate's floor.

    A release is live until the next one, and the first replaced the one row of ``first_model``. Both models score the
    stored bars with the feed laid over them, each with its own windows and label thresholds, and only bars that both
    score count. Bars find their release by an as-of join and their two models by equi-joins, so each is scored twice
    and the jobs are the same for any number of releases, whatever their windows.
    """
    log = materialize(
        numbered(
            releases.selectExpr("0 AS log", *_RELEASE_ORDERING.order, "model_version"),
            _RELEASE_ORDERING,
            "place",
        )
    )
    placed = releases.join(
        log.selectExpr("release_id", "place AS model_no"), "release_id"
    )
    placed = placed.unionByName(
        first_model.selectExpr("*", "0L AS model_no"), allowMissingColumns=True
    )
    models = ModelRows.of(placed)
    versions = union_bar_versions(
        filter_by_interval(bars, interval),
        session_bars(filter_by_interval(feed, interval)),
    )
    live = _get_post_release_bars(versions, log, models.lookback())
    called = models.with_call(
        models.with_call(live, "place", "released"), "place - 1", "replaced"
    )
    called = materialize(called.select("place", "released", "replaced").dropna())

    changed = count_if(
        col("released.predicted_action") != col("replaced.predicted_action")
    )
    review = called.groupBy("place").agg(
        count("*").alias("n_bars"), changed.alias("n_changed")
    )
    for role, name in {"released": "macro_f1", "replaced": "previous_f1"}.items():
        metrics = model_metrics(called.select("place", f"{role}.*"), ["place"])
        review = review.join(
            metrics.selectExpr("place", f"f1_macro AS {name}"), "place"
        )
    previous = placed.selectExpr(
        "model_no + 1 AS place", "model_version AS previous_version"
    )
    reviews = (
        log.drop("log", "released_at")
        .join(previous, "place")
        .join(review, "place", "left")
        .drop("place")
    )
    alert = coalesce(col("macro_f1") < limits.f1_threshold, lit(False))
    return reviews.fillna(0, ["n_bars", "n_changed"]).withColumn("alert", alert)


def _get_post_release_bars(
    versions: DataFrame, log: DataFrame, lookback: int
) -> DataFrame:
    """The bars with a next bar since the first release, each with its ``past`` and the ``place`` of its release."""

    def with_neighbours(rows: DataFrame, series: str) -> DataFrame:
        return with_price_history(with_next_bar(rows, series), series, lookback)

    recent = materialize(
        winning_versions(
            _filter_since_with_lookback(
                versions, collect_timestamp_literal(log, F.min("released_at")), lookback
            )
        )
    )
    instants = materialize(recent.selectExpr("0 AS log", "bar_ts").distinct())
    periods = materialize(
        as_of_join(
            instants,
            log.select("log", "released_at", "place"),
            ["log"],
            "bar_ts",
            "released_at",
        )
    )
    rows = apply_rolling_window(
        materialize(lookup_join(recent, periods, "bar_ts")),
        CHRONOLOGICAL_ORDERING,
        with_neighbours,
        lookback,
        after=1,
    )
    return rows.select(
        "place", "symbol", "r_next", "open_px", "volume", "past"
    ).dropna()


def _filter_since_with_lookback(
    versions: DataFrame, start: Column, lookback: int
) -> DataFrame:
    """The bars from ``start`` on. History is trimmed to ``lookback`` instants per symbol on the map side."""
    rank = expr("dense_rank() OVER (PARTITION BY symbol ORDER BY bar_ts DESC)")
    context = (
        versions.filter(col("bar_ts") < start)
        .withColumn("_rank", rank)
        .filter(f"_rank <= {lookback}")
    )
    return context.drop("_rank").union(versions.filter(col("bar_ts") >= start))
