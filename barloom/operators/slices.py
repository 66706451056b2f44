"""Range-partition large ordered groups into slices, so a window never sends a hot key to a single task.

A window partitioned by symbol is bottlenecked by its largest symbol. A bounded sample of input rows identifies the
large groups and their slice boundaries (*cuts*), and windows then partition by both group and slice. The sample only
affects how work is distributed: every row is processed, and results do not depend on where the boundaries fall.
Boundaries compare the full sort key, so even rows that share a timestamp can be split across slices.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from barloom.session import estimate_size_bytes, get_shuffle_partitions

SLICE = "_slice"
# Session config key: groups of up to about this many rows are never split.
MIN_SLICE_ROWS_SETTING = "spark.barloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 16_384
SAMPLES_PER_SLICE = 256
SLICES_PER_TASK = 4
MAX_SLICES = 16_384
# For up to this many slices, range predicates are cheaper than looking up each row's slice and joining on it.
MAX_TESTED_SLICES = 4
# Assumed row size. Sampling is skipped if the estimated input size is below this times the minimum slice row count.
BYTES_PER_ROW = 64

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Ordering:
    """Partition keys and the sort columns that define a total ascending order within each group.

    Set ``bounded`` to skip the sampling pass when every group is known to be small, for example because it comes
    from a single document.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    bounded: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """The partition keys followed by the sort columns."""
        return (*self.keys, *self.order)

    @property
    def position(self) -> Column:
        """The row's global sort key, as a comparable struct."""
        return struct(*self.columns)


@dataclass(frozen=True)
class RangeSlices:
    """Slice boundaries for a DataFrame, embedded in the query plan as a literal and capped at ``MAX_SLICES``.

    Slice ``i`` contains the rows from boundary ``i - 1`` (inclusive) to boundary ``i`` (exclusive). Each boundary
    stores its sort key, ``at``, and those of two rows in the same group, ``reach_back`` and ``reach_on``. These
    delimit the overlap needed by windows on the other side of the boundary.
    """

    ordering: Ordering
    n_cuts: int = 0
    cuts: Column | None = None
    cut_groups: frozenset[int] = frozenset()

    @classmethod
    def plan(
        cls, rows: DataFrame, ordering: Ordering, before: int = 0, after: int = 0
    ) -> RangeSlices:
        """Choose boundaries in one narrow pass, for windows of ``before`` preceding and ``after`` following rows."""
        min_rows = int(
            rows.sparkSession.conf.get(
                MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)
            )
        )
        if ordering.bounded or estimate_size_bytes(rows) < min_rows * BYTES_PER_ROW:
            return cls(ordering)
        samples_per_slice = max(min(SAMPLES_PER_SLICE, min_rows), 2 * before, 2 * after)
        n_slices = min(
            MAX_SLICES, SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        )
        samples = _sample_rows(
            rows,
            ordering,
            stride=max(1, min_rows // samples_per_slice),
            limit=samples_per_slice * n_slices,
        )

        # Samples are actual input rows, so an offset of k samples spans at least k rows.
        keys_sql = ", ".join(f"at.{key}" for key in ordering.keys)
        over_clause = f"OVER (PARTITION BY {keys_sql} ORDER BY at)"
        boundaries = samples.selectExpr(
            f"struct(at, lag(at, {before}) {over_clause} AS reach_back, lead(at, {after}) {over_clause} AS reach_on) AS cut",
            f"xxhash64({keys_sql}) AS group_hash",
            f"row_number() {over_clause} AS mark_no",
        ).filter(f"mark_no % {samples_per_slice} = 0 AND cut.reach_on IS NOT NULL")
        # The limit never drops a boundary; it lets Spark sort without an extra shuffle.
        boundary_rows = (
            boundaries.orderBy("cut.at")
            .limit(n_slices)
            .withColumn("cut", to_json("cut", _LOSSLESS_JSON_OPTIONS))
            .collect()
        )
        boundaries_json = "[" + ",".join(row.cut for row in boundary_rows) + "]"
        boundary_array = from_json(
            lit(boundaries_json),
            ArrayType(boundaries.schema["cut"].dataType),
            _LOSSLESS_JSON_OPTIONS,
        )
        return cls(
            ordering,
            len(boundary_rows),
            boundary_array,
            frozenset(row.group_hash for row in boundary_rows),
        )

    @property
    def window(self) -> WindowSpec:
        """The window over one slice of one group, for rows returned by ``assign``."""
        return Window.partitionBy(*self._partition).orderBy(*self.ordering.order)

    @property
    def window_sql(self) -> str:
        """The same window as the SQL body of an ``OVER`` clause."""
        return f"PARTITION BY {', '.join(self._partition)} ORDER BY {', '.join(self.ordering.order)}"

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID using a binary search, unrolled to stay within whole-stage codegen."""
        boundaries = self.cuts["at"]
        sort_key = col("_position")
        slice_id = col(SLICE)
        rows = rows.withColumns({SLICE: lit(0), "_position": self.ordering.position})
        for power in reversed(range(self.n_cuts.bit_length())):
            at_or_after_boundary = (
                get(boundaries, slice_id + (2**power - 1)) <= sort_key
            )
            rows = rows.withColumn(
                SLICE, slice_id + when(at_or_after_boundary, 2**power).otherwise(0)
            )
        return rows.drop("_position")

    def narrowed(self, rows: DataFrame, slice_ids: Collection[int]) -> DataFrame:
        """Prune split groups to ``slice_ids``, or return all rows if there are more than ``MAX_TESTED_SLICES`` IDs."""
        if len(slice_ids) > MAX_TESTED_SLICES:
            return rows
        boundaries = self.cuts["at"]
        sort_key = self.ordering.position
        in_range = lit(False)
        for slice_id in sorted(slice_ids):
            meets_lower_bound = (
                get(boundaries, slice_id - 1) <= sort_key if slice_id else lit(True)
            )
            in_range |= (
                meets_lower_bound & (sort_key < get(boundaries, slice_id))
                if slice_id < self.n_cuts
                else meets_lower_bound
            )
        return rows.filter(in_range | ~self.in_cut_group())

    def shifts(self) -> Column:
        """Return the relative offsets of the slices that read an assigned row: 0, plus -1 or 1 near a boundary."""
        slice_id = col(SLICE)
        sort_key = self.ordering.position
        min_offset = when(
            sort_key < get(self.cuts["reach_on"], slice_id - 1), -1
        ).otherwise(0)
        max_offset = when(
            sort_key >= get(self.cuts["reach_back"], slice_id), 1
        ).otherwise(0)
        return sequence(min_offset, max_offset)

    def in_cut_group(self) -> Column:
        """Return a predicate that is true when a row's group spans multiple slices."""
        hashes = ", ".join(f"{group_hash}L" for group_hash in sorted(self.cut_groups))
        return expr(f"xxhash64({', '.join(self.ordering.keys)}) IN ({hashes})")

    @property
    def _partition(self) -> tuple[str, ...]:
        return (*self.ordering.keys, SLICE) if self.n_cuts else self.ordering.keys


def _sample_rows(
    rows: DataFrame, ordering: Ordering, stride: int, limit: int
) -> DataFrame:
    """Take a deterministic uniform sample of about one in ``stride`` rows, downsampled to at most ``limit`` rows."""
    sort_key_sql = ", ".join([*ordering.keys, *ordering.order])
    samples = rows.selectExpr(
        f"struct({sort_key_sql}) AS at", f"xxhash64({sort_key_sql}) AS draw"
    ).filter(f"pmod(draw, {stride}) = 0")
    return samples.groupBy(expr(f"pmod(xxhash64(draw), {limit})")).agg(
        expr("min_by(at, draw) AS at")
    )
