"""Encoded training examples and the interface for the learners that consume them.

Rows are grouped into *folds*, and every learner fits one model per fold in the same Spark jobs. A fold's model depends
only on its own rows, not on other folds, the partitioning or the cluster.
"""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from barloom.functions.numbers import constant_array
from barloom.models.encoding import Moments
from barloom.session import broadcast_value, get_task_slots
from barloom.sources.scratch import cached

Shared = TypeVar("Shared")
Model = TypeVar("Model")

# Learners make many short passes, so partitions should be neither tiny nor too large to cache.
MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 2_000_000
# Partial sums from up to this many tasks are merged on the driver, which avoids a shuffle on every pass.
MAX_COLLECTED_SUMS = 32
# Logit for a class that is absent from a fold's training data, making its probability exactly 0.
NEVER = -1e6
_PACKED_BATCH_SCHEMA = (
    "fold long, task long, inputs binary, labels binary, shards binary, draws binary"
)


class ExampleBatch(NamedTuple):
    """Consecutive examples from one task, sorted by shard and random draw."""

    inputs: np.ndarray
    labels: np.ndarray
    shards: np.ndarray
    draws: np.ndarray


class Examples:
    """Cached examples, each with its inputs, label (an index into ``classes``), random draw and shard.

    Each row of ``rows`` stores an ``ExampleBatch`` of one ``fold`` as bytes, avoiding per-value conversion on each pass.
    A task holds whole shards of a single fold. ``spans`` is the number of tasks per fold: a single fold is split across
    several tasks, while many small folds get one task each.
    """

    def __init__(self, packed_df: DataFrame, moments: Moments, n_inputs: int) -> None:
        self.rows = packed_df
        self.moments = moments
        self.n_inputs = n_inputs
        self.counts = np.array(moments.counts)
        self.spans = _compute_tasks_per_fold(moments)
        self.spark = packed_df.sparkSession
        self._shared: dict[Hashable, object] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    @classmethod
    @contextmanager
    def cache(
        cls, encoded_df: DataFrame, moments: Moments, n_inputs: int
    ) -> Iterator[Examples]:
        """Partition by a hash of the row key and cache. This avoids skew from hot symbols and is stable across retries."""

        def lookup_by_fold(fold_values: Iterable[int]) -> Column:
            return get(constant_array(list(fold_values)), "fold").cast("int")

        row_hash = xxhash64("symbol", "bar_ts", "bar_id")
        tasks_per_fold = _compute_tasks_per_fold(moments)
        shard = pmod(
            F.hash(row_hash),
            lookup_by_fold(
                compute_task_count(sum(counts)) for counts in moments.counts
            ),
        )
        df = encoded_df.select(
            "fold",
            "inputs",
            _label_index(moments),
            shard.alias("shard"),
            row_hash.alias("draw"),
        )
        df = df.withColumn(
            "task",
            lookup_by_fold(accumulate(tasks_per_fold, initial=0))
            + col("shard") % lookup_by_fold(tasks_per_fold),
        )
        # Spark sorts on a single numeric key without full row comparisons, so omit the shard if each task has only one.
        has_multi_shard_tasks = any(
            0 < n_tasks < compute_task_count(sum(counts))
            for n_tasks, counts in zip(tasks_per_fold, moments.counts)
        )
        sort_cols = ["shard", "draw"] if has_multi_shard_tasks else ["draw"]
        partitioned_df = df.repartitionById(
            sum(tasks_per_fold), "task"
        ).sortWithinPartitions(sort_cols)
        with cached(
            partitioned_df.mapInArrow(_pack_batches, _PACKED_BATCH_SCHEMA)
        ) as packed_df:
            yield cls(packed_df, moments, n_inputs)

    @classmethod
    @contextmanager
    def cache_unordered(
        cls, encoded_df: DataFrame, moments: Moments, n_inputs: int
    ) -> Iterator[Examples]:
        """Cache a single fold without shuffling or assigning shards and draws, for learners that only compute sums."""
        df = encoded_df.select("inputs", _label_index(moments))
        df = df.selectExpr("*", "0 AS fold", "0 AS task", "0 AS shard", "0L AS draw")
        with cached(df.mapInArrow(_pack_batches, _PACKED_BATCH_SCHEMA)) as packed_df:
            yield cls(packed_df, moments, n_inputs)

    @contextmanager
    def with_inputs(
        self, transform_fn: Callable[[int, np.ndarray], np.ndarray], n_inputs: int
    ) -> Iterator[Examples]:
        """Yield a cached copy of the examples with their inputs replaced by ``transform_fn(fold, inputs)``."""

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                batch = _unpack_batch(row)
                batch = batch._replace(inputs=transform_fn(row["fold"], batch.inputs))
                yield to_single_row_batch(
                    fold=row["fold"], task=row["task"], **batch._asdict()
                )

        with cached(
            self.rows.mapInArrow(transform_batches, _PACKED_BATCH_SCHEMA)
        ) as packed_df:
            yield Examples(packed_df, self.moments, n_inputs)

    def compact_folds(self) -> list[int]:
        """Return the folds small enough to train in a single task, largest first. Empty if there is only one fold.

        A fold qualifies if it already occupies one task, or if it exceeds neither ``MAX_ROWS_PER_TASK`` nor one task
        slot's share of all rows.
        """
        fold_sizes = self.counts.sum(axis=1)
        max_rows = min(
            MAX_ROWS_PER_TASK, fold_sizes.sum() / max(2, get_task_slots(self.spark))
        )
        folds = [
            fold
            for fold, n_tasks in enumerate(self.spans)
            if n_tasks == 1 or 0 < fold_sizes[fold] <= max_rows
        ]
        return sorted(folds, key=lambda fold: -fold_sizes[fold])

    def shared(self, key: Hashable, compute_fn: Callable[[], Shared]) -> Shared:
        """Memoize a result by ``key`` for reuse across learners, such as the first trees of a larger forest."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._shared:
                self._shared[key] = compute_fn()
            return self._shared[key]

    def mapped(
        self,
        map_fn: Callable[[int, Iterator[ExampleBatch]], Iterable[pa.RecordBatch]],
        schema: str,
        folds: Iterable[int],
        is_brief: bool = False,
    ) -> DataFrame:
        """Apply ``map_fn(fold, batches)`` to the examples of each task in the given folds.

        Set ``is_brief`` when task startup overhead would dominate the work, to coalesce small folds into fewer tasks.
        """

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (fold, _), task_rows in groupby(
                iter_rows(batches), lambda row: (row["fold"], row["task"])
            ):
                yield from map_fn(fold, map(_unpack_batch, task_rows))

        df = self.rows.filter(f"fold IN ({', '.join(map(str, folds))})")
        if is_brief:
            df = df.coalesce(
                max(get_task_slots(self.spark), compute_task_count(self.counts.sum()))
            )
        return df.mapInArrow(map_partition, schema)

    def summed(
        self,
        map_fn: Callable[
            [int, Iterator[ExampleBatch]], Iterable[tuple[int, np.ndarray]]
        ],
        folds: Iterable[int],
    ) -> dict[tuple[int, int], np.ndarray]:
        """Map each task's examples to ``(key, vector)`` pairs and sum the vectors by fold and key, in one pass."""

        def compute_partial_sums(
            fold: int, batches: Iterator[ExampleBatch]
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_vectors(
                _added(((fold, key), vector) for key, vector in map_fn(fold, batches))
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_vectors(_added(_deserialize_vectors(batches)))

        folds, schema = list(folds), "fold long, key long, vector binary"
        partials_df = self.mapped(compute_partial_sums, schema, folds, is_brief=True)
        if sum(self.spans[fold] for fold in folds) > max(
            MAX_COLLECTED_SUMS, len(folds)
        ):
            salted_df = partials_df.withColumn(
                "way", spark_partition_id() % math.ceil(MAX_COLLECTED_SUMS / len(folds))
            )
            partials_df = salted_df.groupBy("fold", "key", "way").applyInArrow(
                merge_partial_sums, schema
            )
        return _added(_deserialize_vectors(partials_df.toArrow().to_batches()))


@dataclass(frozen=True)
class Fit:
    """Fitted model parameters: bounded-size ``arrays`` indexed by fold, and ``tables`` with a ``fold`` column."""

    arrays: Mapping[str, np.ndarray]
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def by_fold(self) -> list[dict[str, np.ndarray]]:
        """Split ``arrays`` into one dict per fold."""
        return [
            dict(zip(self.arrays, fold_arrays))
            for fold_arrays in zip(*self.arrays.values())
        ]


class Learner(Protocol):
    """A classification algorithm and its hyperparameters, implemented as a frozen dataclass."""

    def fit(self, examples: Examples) -> Fit:
        """Fit on all examples, which must contain at least two classes."""

    def with_probabilities(self, fit_result: Fit, encoded_df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array indexed by label. Requires the ``fold`` and ``inputs`` columns."""


def map_inputs_by_fold(
    df: DataFrame,
    models: Sequence[Model],
    transform_fn: Callable[[Model, np.ndarray], np.ndarray],
    element_type: str = "double",
) -> Column:
    """Build an array column by applying ``transform_fn`` to each fold's broadcast model and ``inputs`` matrix."""
    broadcast_models = broadcast_value(df.sparkSession, models)

    def apply(folds: pa.Array, inputs: pa.Array) -> pa.Array:
        order = np.argsort(folds.to_numpy(), kind="stable")
        unique_folds, start_indices = np.unique(
            folds.to_numpy()[order], return_index=True
        )
        groups = zip(
            unique_folds, np.split(arrow_to_matrix(inputs)[order], start_indices[1:])
        )
        return matrix_to_arrow(
            np.concatenate(
                [
                    transform_fn(broadcast_models.value[fold], fold_inputs)
                    for fold, fold_inputs in groups
                ]
            )[order.argsort()]
        )

    return arrow_udf(apply, f"array<{element_type}>")("fold", "inputs")


def arrow_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_single_row_batch(**fields: int | np.ndarray) -> pa.RecordBatch:
    """Build a one-row batch of bigints and arrays. Arrays are serialized to bytes to avoid per-element work in Spark."""
    values = [
        value.tobytes() if isinstance(value, np.ndarray) else int(value)
        for value in fields.values()
    ]
    return pa.record_batch([[value] for value in values], list(fields))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over batch rows as dicts, one at a time. Use only for large rows, as per-row overhead is high."""
    return (
        batch.slice(idx, 1).to_pylist()[0]
        for batch in batches
        for idx in range(len(batch))
    )


def compute_task_count(n_rows: int) -> int:
    """Return a task count that scales with the square root of ``n_rows`` until tasks reach ``MAX_ROWS_PER_TASK``."""
    return max(
        2,
        math.ceil(math.sqrt(n_rows / MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def _label_index(moments: Moments) -> Column:
    return (
        (array_position(lit(moments.classes), col("action")) - 1)
        .cast("int")
        .alias("label")
    )


def _compute_tasks_per_fold(moments: Moments) -> list[int]:
    fold_sizes = list(map(sum, moments.counts))
    rows_per_task = sum(fold_sizes) / compute_task_count(sum(fold_sizes))
    return [
        (
            min(max(1, round(size / rows_per_task)), compute_task_count(size))
            if size
            else 0
        )
        for size in fold_sizes
    ]


def _split_by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = np.flatnonzero(np.diff(batch["task"], prepend=-1, append=-1))
        yield from (batch[start:end] for start, end in pairwise(bounds))


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for task_rows in _split_by_task(batches):
        batch = ExampleBatch(
            arrow_to_matrix(task_rows["inputs"]),
            *[task_rows[name].to_numpy() for name in ("label", "shard", "draw")],
        )
        yield to_single_row_batch(
            fold=task_rows["fold"][0].as_py(),
            task=task_rows["task"][0].as_py(),
            **batch._asdict(),
        )


def _unpack_batch(row: dict) -> ExampleBatch:
    labels, shards = (
        np.frombuffer(row[name], np.int32) for name in ("labels", "shards")
    )
    inputs = np.frombuffer(row["inputs"]).reshape(len(labels), -1)
    return ExampleBatch(inputs, labels, shards, np.frombuffer(row["draws"], np.int64))


def _added(
    keyed_vectors: Iterable[tuple[tuple[int, int], np.ndarray]],
) -> dict[tuple[int, int], np.ndarray]:
    sums = defaultdict(float)
    for key, vector in keyed_vectors:
        sums[key] = sums[key] + vector
    return dict(sums)


def _serialize_vectors(
    sums: Mapping[tuple[int, int], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    return (
        to_single_row_batch(fold=fold, key=key, vector=vector)
        for (fold, key), vector in sums.items()
    )


def _deserialize_vectors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    return (
        ((row["fold"], row["key"]), np.frombuffer(row["vector"]))
        for row in iter_rows(batches)
    )
