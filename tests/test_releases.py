"""Compare release reviews with a baseline that scores the full history separately with each model."""

from datetime import timedelta

import pandas as pd
import pytest

from barloom.models.linear import row_to_bundle, get_latest_stage_row
from barloom.operators.releases import review_releases
from barloom.operators.scoring import score_history
from barloom.sources.scratch import materialize
from barloom.sources.tables import read_table
from tests.support import (
    MARKET_OPEN,
    make_bars_table,
    run_and_count_jobs,
    macro_f1,
    random_walk,
    make_bars,
    table,
)

pytestmark = pytest.mark.usefixtures("standard_slices")


@pytest.fixture(scope="module")
def bars(spark):
    return materialize(
        make_bars_table(
            spark,
            *[make_bars(random_walk(1100, seed), f"S{seed}") for seed in range(3)],
        )
    )


@pytest.fixture(scope="module")
def first_model(spark, data_dir):
    return get_latest_stage_row(read_table(spark, data_dir, "model_bundles"))


def make_release_log(spark, models, count):
    """Build a release log that cycles through the models over 1,000 minutes, with descending IDs.

    Every tenth release is immediately superseded: it shares the next release's timestamp and has a lower ID.
    """
    minutes = [(i + (i % 10 == 9)) * 1000 // count for i in range(count)]
    release_ids = [count - i - (i % 10 == 9) * 1000 for i in range(count)]
    releases = [
        models[i % len(models)].asDict(True)
        | {
            "release_id": release_id,
            "released_at": MARKET_OPEN + timedelta(minutes=minute),
        }
        for i, (release_id, minute) in enumerate(zip(release_ids, minutes))
    ]
    return releases, materialize(table(spark, "model_releases", releases))


def test_review_scores_each_release_with_its_own_model_in_bounded_job_count(
    spark, data_dir, bars, first_model
):
    def run_review(log_df):
        return review_releases(
            log_df, bars, table(spark, "bar_feed", []), first_model
        ).toPandas()

    models = (
        read_table(spark, data_dir, "model_releases")
        .dropDuplicates(["feature_params"])
        .head(3)
    )
    (_, small_log_df), (releases, large_log_df) = make_release_log(
        spark, models, 5
    ), make_release_log(spark, models, 500)
    (_, small_job_count), (reviews, large_job_count) = (
        run_and_count_jobs(spark, lambda: run_review(log_df))
        for log_df in (small_log_df, large_log_df)
    )
    # With adaptive query execution (AQE), the job count varies slightly between runs.
    assert large_job_count <= small_job_count + 4

    columns = ("bar_id", "bar_ts", "actual_action", "action")
    predictions = {
        model.model_version: score_history(bars, row_to_bundle(model))
        .select(*columns)
        .toPandas()
        for model in [*models, first_model.first()]
    }
    versions = [
        first_model.first().model_version,
        *[release["model_version"] for release in releases],
    ]
    end_times = [
        *[release["released_at"] for release in releases[1:]],
        pd.Timestamp.max,
    ]
    for release, previous_version, end_time in zip(releases, versions, end_times):
        merged = predictions[release["model_version"]].merge(
            predictions[previous_version], on=["bar_id", "bar_ts"]
        )
        live_rows = merged[
            merged.bar_ts.between(release["released_at"], end_time, inclusive="left")
        ]
        f1_scores = [
            macro_f1(
                live_rows[f"actual_action_{suffix}"], live_rows[f"action_{suffix}"]
            )
            for suffix in "xy"
            if len(live_rows)
        ]
        expected = [
            previous_version,
            len(live_rows),
            (live_rows.action_x != live_rows.action_y).sum(),
            *f1_scores,
        ]
        actual = reviews.set_index("release_id").loc[release["release_id"]].dropna()
        assert list(actual.drop(["model_version", "alert"])) == pytest.approx(expected)
        assert actual.alert == (len(live_rows) > 0 and actual.macro_f1 < 0.2)


def test_empty_release_log_returns_empty_review(spark, bars, first_model):
    log_df = table(spark, "model_releases", [])
    feed_df = table(spark, "bar_feed", [])
    assert review_releases(log_df, bars, feed_df, first_model).isEmpty()
