"""Skew-resistant window, ranking and as-of join operators for ordered groups of any size.

Each operator returns exactly the same result as a plain window over the whole group and shuffles the rows once, but
distributes a skewed group across many tasks. Operators that slice groups read their input more than once, so pass a
table scan or a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    struct,
)

from barloom.functions.barrier import pushdown_barrier
from barloom.operators.slices import SLICE, Ordering, RangeSlices
from barloom.sources.scratch import collect_as_local_df


def apply_rolling_window(
    rows: DataFrame,
    ordering: Ordering,
    window_fn: Callable[[DataFrame, str], DataFrame],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Apply ``window_fn`` to add columns that depend on at most ``before`` preceding and ``after`` following rows.

    ``window_fn`` receives the rows and the window specification as the SQL body of an ``OVER`` clause. Rows near a
    slice boundary are replicated into the adjacent slice as context, and the copies are dropped afterwards.
    """
    slices = RangeSlices.plan(rows, ordering, before, after)
    if not slices.n_cuts:
        return window_fn(rows, slices.window_sql)
    replicated = slices.assign(rows).withColumn("_shift", explode(slices.shifts()))
    replicated = replicated.withColumn(SLICE, expr(f"{SLICE} + _shift"))
    windowed = window_fn(replicated, slices.window_sql).withColumn(
        "_shift", pushdown_barrier(col("_shift"))
    )
    return windowed.filter("_shift = 0").drop(SLICE, "_shift")


@dataclass(frozen=True)
class Accumulator:
    """An aggregate computed per slice. ``combine`` merges its partial result with the carry-over from other slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False


def running_sum(value: Column) -> Accumulator:
    """Return an accumulator for the sum from a group's first row through the current row."""
    return Accumulator(value, F.sum, _null_safe_add)


def running_max(value: Column) -> Accumulator:
    """Return an accumulator for the maximum from a group's first row through the current row."""
    return Accumulator(value, F.max, greatest)


def group_sum(value: Column) -> Accumulator:
    """Return an accumulator that adds the group total to every row."""
    return Accumulator(
        value,
        F.sum,
        lambda slice_sum, carried: coalesce(carried, slice_sum),
        whole_group=True,
    )


def accumulate(
    rows: DataFrame, ordering: Ordering, **accumulators: Accumulator
) -> DataFrame:
    """Add one column per named accumulator, merging per-slice partial aggregates for large groups."""
    slices = RangeSlices.plan(rows, ordering)
    partial_cols = {}
    slice_aggs = []
    carry_cols = []
    combined_cols = {}
    for name, accumulator in accumulators.items():
        agg_expr = accumulator.aggregate(accumulator.value)
        frame_end = (
            Window.unboundedFollowing if accumulator.whole_group else Window.currentRow
        )
        partial_cols[name] = agg_expr.over(
            slices.window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        slice_aggs.append(agg_expr.alias(name))
        carry_window = (
            Window.partitionBy(*ordering.keys)
            if accumulator.whole_group
            else _preceding_slices_window(ordering)
        )
        carry_cols.append(
            accumulator.aggregate(col(name)).over(carry_window).alias(name)
        )
        combined_cols[name] = accumulator.combine(col(name), col(f"_carry.{name}"))
    if not slices.n_cuts:
        return rows.withColumns(partial_cols)
    carry_over = _aggregate_slices(rows, slices, slice_aggs).select(
        *ordering.keys, SLICE, struct(*carry_cols).alias("_carry")
    )
    joined = _join_slices(
        slices.assign(rows).withColumns(partial_cols), carry_over, ordering
    )
    return joined.withColumns(combined_cols).drop(SLICE, "_carry")


def numbered(rows: DataFrame, ordering: Ordering, name: str = "seq") -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return accumulate(rows, ordering, **{name: running_sum(lit(1))})


def select_rows_at_ranks(
    rows: DataFrame, ordering: Ordering, ranks_fn: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    """Return exact order statistics: the rows whose 1-based rank is in ``ranks_fn(group_size)``.

    Adds ``rank`` and ``group_size``. For a large group, only slices containing a requested rank are shuffled.
    """
    slices = RangeSlices.plan(rows, ordering)
    full_slice_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = row_number().over(slices.window).cast("long")
    group_size = count("*").over(full_slice_window)
    candidates = rows
    if slices.n_cuts:
        slice_stats = _aggregate_slices(
            rows, slices, [count("*").alias("_rows")]
        ).select(
            "*",
            coalesce(
                F.sum("_rows").over(_preceding_slices_window(ordering)), lit(0)
            ).alias("_earlier"),
            F.sum("_rows").over(Window.partitionBy(*ordering.keys)).alias("_size"),
        )
        rank_in_slice = [
            (target_rank - col("_earlier")).between(1, col("_rows"))
            for target_rank in ranks_fn(col("_size"))
        ]
        slice_stats = slice_stats.withColumn(
            "_wanted", array_contains(array(*rank_in_slice), True)
        )
        arrow_stats = slice_stats.toArrow()
        slice_flags = zip(
            arrow_stats[SLICE].to_pylist(), arrow_stats["_wanted"].to_pylist()
        )
        pruned = slices.narrowed(
            rows,
            {
                slice_id
                for slice_id, has_target in slice_flags
                if has_target is not False
            },
        )
        slice_stats = broadcast(
            rows.sparkSession.createDataFrame(arrow_stats, slice_stats.schema)
        )
        candidates = (
            slices.assign(pruned)
            .join(slice_stats, [*ordering.keys, SLICE], "left")
            .filter("coalesce(_wanted, true)")
        )
        rank = _null_safe_add(rank, col("_earlier"))
        group_size = coalesce("_size", group_size)
    ranked = candidates.select(
        *rows.columns, rank.alias("rank"), group_size.alias("group_size")
    )
    return ranked.filter(col("rank").isin(*ranks_fn(col("group_size"))))


def latest_n_per_group(rows: DataFrame, ordering: Ordering, n: int) -> DataFrame:
    """Return the latest ``n`` rows of each group, with ``age_rank`` 1 for the most recent.

    For ``n`` up to 1,000, Spark applies the group limit on the map side, shrinking skewed groups before the shuffle.
    """
    desc_window = Window.partitionBy(*ordering.keys).orderBy(
        *[desc(name) for name in ordering.order]
    )
    return rows.withColumn("age_rank", row_number().over(desc_window)).filter(
        col("age_rank") <= n
    )


def last_row(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Deduplicate by key, keeping the latest row of each group."""
    return latest_n_per_group(rows, ordering, 1).drop("age_rank")


def as_seen_by(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    **accumulators: Accumulator,
) -> DataFrame:
    """Add point-in-time aggregates to each probe row, over events with the same key at or before its ``time``.

    Both sides are unioned into one timeline, so the work is linear where a range join would be quadratic.
    """

    def tag_and_salt(rows: DataFrame, is_probe: bool) -> DataFrame:
        return rows.withColumns(
            {"_is_probe": lit(is_probe), "_salt": F.hash(*rows.columns)}
        )

    timeline = tag_and_salt(events, False).unionByName(
        tag_and_salt(probes, True), allowMissingColumns=True
    )
    accumulated = accumulate(
        timeline, Ordering(tuple(keys), (time, "_is_probe", "_salt")), **accumulators
    )
    return accumulated.filter("_is_probe").select(*probes.columns, *accumulators)


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    fact_time: str,
) -> DataFrame:
    """Join each probe row to the latest fact with the same key at or before its time, with no staleness limit.

    Timestamp ties are broken by the facts' remaining columns, from left to right. Unmatched probe rows get nulls.
    """
    return as_of_join_many(probes, [facts], keys, probe_time, fact_time)


def as_of_join_many(
    probes: DataFrame,
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    probe_time: str,
    fact_time: str,
) -> DataFrame:
    """As-of join several fact tables with different schemas, shuffling and sorting the probe rows only once."""
    event_dfs, latest_facts, output_cols = [], {}, []
    for i, facts in enumerate(tables):
        payload_cols = [
            name for name in facts.columns if name not in (*keys, fact_time)
        ]
        fact_struct = struct(fact_time, *payload_cols).alias(f"_fact_{i}")
        event_dfs.append(
            facts.select(*keys, col(fact_time).alias(probe_time), fact_struct)
        )
        latest_facts[f"_newest_{i}"] = running_max(col(f"_fact_{i}"))
        output_cols += [f"_newest_{i}.{name}" for name in payload_cols]
    all_events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs
    )
    return as_seen_by(probes, all_events, keys, probe_time, **latest_facts).select(
        *probes.columns, *output_cols
    )


def _null_safe_add(value: Column, carried: Column) -> Column:
    return coalesce(value + carried, value, carried)


def _preceding_slices_window(ordering: Ordering) -> WindowSpec:
    return (
        Window.partitionBy(*ordering.keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_slices(
    rows: DataFrame, slices: RangeSlices, agg_exprs: Sequence[Column]
) -> DataFrame:
    return (
        slices.assign(rows.filter(slices.in_cut_group()))
        .groupBy(*slices.ordering.keys, SLICE)
        .agg(*agg_exprs)
    )


def _join_slices(
    rows: DataFrame, slice_stats: DataFrame, ordering: Ordering
) -> DataFrame:
    """Broadcast-join ``slice_stats``. It has at most two rows per slice boundary, which bounds the broadcast size."""
    return rows.join(
        broadcast(collect_as_local_df(slice_stats)), [*ordering.keys, SLICE], "left"
    )
