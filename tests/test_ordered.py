"""Range-sliced operators match native window functions and split skewed groups across slices."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from barloom.operators import ordered
from barloom.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
    salted_join,
)
from barloom.operators.slices import SLICE, Ordering, RangeSlices
from barloom.sources.reports import from_records
from barloom.sources.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan, settings

ORDERING = Ordering(("key",), ("time", "id"))
WINDOW_SPEC_SQL = "PARTITION BY key ORDER BY time, id"


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: half the rows share one key, and most of those share one time. Some times and values are null."""
    rng = np.random.default_rng(1)
    records = [
        {
            "id": i,
            "key": "hot" if i % 2 else f"cold-{rng.integers(40)}",
            "time": None if i % 97 == 0 else 500 if i % 3 else int(rng.integers(1000)),
            "value": None if i % 11 == 0 else int(rng.integers(-50, 50)),
        }
        for i in range(4000)
    ]
    return materialize(
        from_records(spark, records, "id long, key string, time long, value long")
    )


def test_hot_key_is_split_even_with_tied_timestamps(rows):
    slices = RangeSlices.plan(rows, ORDERING)
    slice_sizes_df = slices.assign(rows).groupBy("key", SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 500
    assert slice_sizes_df.filter("key != 'hot'").count() == 40


def test_split_point_count_is_bounded_by_parallelism(spark):
    df = spark.range(300_000).selectExpr("0 AS key", "id AS time", "id")
    assert (
        8
        <= RangeSlices.plan(df, ORDERING).n_cuts
        <= 4 * max(4, spark.sparkContext.defaultParallelism)
    )


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (20, 1), (70, 3)])
def test_rolling_window_matches_native_window(rows, before, after):
    def add_window_columns(df, window):
        frame_sum = f"sum(value) OVER ({window} ROWS BETWEEN {before} PRECEDING AND {after} FOLLOWING) AS total"
        boundary_exprs = [
            f"lag(id, {before}) OVER ({window}) AS first_id",
            f"lead(id, {after}) OVER ({window}) AS last_id",
        ]
        return df.selectExpr("*", frame_sum, *boundary_exprs)

    assert RangeSlices.plan(rows, ORDERING, before, after).n_cuts > 1
    assert_same_rows(
        ordered.apply_rolling_window(rows, ORDERING, add_window_columns, before, after),
        add_window_columns(rows, WINDOW_SPEC_SQL),
    )


def test_running_and_group_aggregates_match_native_window(rows):
    value = col("value")
    result_df = ordered.accumulate(
        ordered.numbered(rows, ORDERING),
        ORDERING,
        so_far=ordered.running_sum(value),
        top=ordered.running_max(value),
        whole=ordered.group_sum(value),
    )
    expected_df = rows.selectExpr(
        "*",
        f"row_number() OVER ({WINDOW_SPEC_SQL}) AS seq",
        f"sum(value) OVER ({WINDOW_SPEC_SQL}) AS so_far",
        f"max(value) OVER ({WINDOW_SPEC_SQL}) AS top",
        "sum(value) OVER (PARTITION BY key) AS whole",
    )
    assert_same_rows(result_df.select(*expected_df.columns), expected_df)


def test_select_rows_at_ranks_returns_first_middle_and_last(rows):
    result_df = ordered.select_rows_at_ranks(
        rows, ORDERING, lambda size: [lit(1), floor(size / 2), size]
    )
    expected_df = rows.selectExpr(
        "*",
        f"row_number() OVER ({WINDOW_SPEC_SQL}) AS rank",
        "count(*) OVER (PARTITION BY key) AS group_size",
    ).filter("rank IN (1, group_size div 2, group_size)")
    assert_same_rows(result_df, expected_df)


def test_split_points_handle_special_characters_and_extreme_floats(spark):
    values = [float("-inf"), -0.0, 5e-324, 0.1 + 0.2, 1e308, float("inf")]
    records = [
        {"id": i, "key": 'é "x"\n\\', "time": values[i % 6]} for i in range(1500)
    ]
    df = from_records(spark, records, "id long, key string, time double")
    expected_df = df.selectExpr("*", f"row_number() OVER ({WINDOW_SPEC_SQL}) AS seq")
    assert_same_rows(
        ordered.numbered(df, ORDERING).select(*expected_df.columns), expected_df
    )


def test_as_of_join_matches_brute_force_lookup(rows):
    timestamped_df = rows.filter("time IS NOT NULL")
    facts_df = timestamped_df.filter("id % 5 = 0").selectExpr(
        "key", "time AS known_at", "id AS fact_id"
    )
    probes_df = timestamped_df.filter("id % 5 != 0").select("id", "key", "time")
    sorted_facts = sorted(
        (fact.known_at, fact.fact_id, fact.key) for fact in facts_df.collect()
    )
    joined_rows = ordered.as_of_join(
        probes_df, facts_df, ["key"], "time", "known_at"
    ).collect()
    assert len(joined_rows) == probes_df.count()
    for row in joined_rows:
        candidate_ids = [
            fact_id
            for time, fact_id, key in sorted_facts
            if key == row.key and time <= row.time
        ]
        assert row.fact_id == (candidate_ids[-1] if candidate_ids else None)


def test_latest_n_per_group_applies_partial_limit_before_shuffle(rows):
    plan = get_executed_plan(ordered.latest_n_per_group(rows, ORDERING, 3))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_lookup_join_uses_aqe_skew_join_when_broadcast_is_disabled(spark, rows):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(rows, rows.groupBy("key").count(), "key")
        )


@pytest.mark.parametrize("rows_per_salt", [100, 10**6])
def test_salted_join_matches_unsalted_join(rows, monkeypatch, rows_per_salt):
    monkeypatch.setattr("barloom.operators.joins.ROWS_PER_SALT", rows_per_salt)
    small_df = rows.filter("id < 20").selectExpr("key", "id AS other")
    assert_same_rows(salted_join(rows, small_df, "key"), rows.join(small_df, "key"))


@pytest.mark.parametrize(("limit", "is_small"), [(40, True), (39, False)])
def test_broadcast_and_prefilter_apply_only_within_row_limit(
    spark, rows, monkeypatch, limit, is_small
):
    monkeypatch.setattr("barloom.operators.joins.MAX_BROADCAST_ROWS", limit)
    cold_keys_df = rows.select("key").filter("key != 'hot'").distinct()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = rows.join(broadcast_if_small(cold_keys_df), "key")
        assert ("Broadcast" in get_executed_plan(joined_df), joined_df.count()) == (
            is_small,
            2000,
        )
        assert prefilter_by_keys(rows, cold_keys_df).count() == (
            2000 if is_small else 4000
        )


def test_slice_pruning_keeps_only_requested_slices_and_unsplit_groups(rows):
    slices = RangeSlices.plan(rows, ORDERING)
    slice_ids = [0, 2, slices.n_cuts]
    expected_df = (
        slices.assign(rows)
        .filter(col(SLICE).isin(slice_ids) | ~slices.in_cut_group())
        .drop(SLICE)
    )
    assert_same_rows(slices.narrowed(rows, slice_ids), expected_df)
    assert (
        expected_df.count()
        < slices.narrowed(rows, range(slices.n_cuts)).count()
        == rows.count()
    )
