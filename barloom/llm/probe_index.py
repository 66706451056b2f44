"""A distributed multi-probe LSH index whose buckets store only vector ids.

The buckets of all tables are partitioned into *cells*, and each vector is stored once in a *shard* (the ``shelf``
column). A query is routed to the cells of the buckets it probes, and then to the shards of the candidate ids found
there. Candidates from different tables are deduplicated per shard, so no distance is computed twice, and adding a
table does not replicate any vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from barloom.llm.batches import (
    to_list_array,
    to_matrix,
    chunk_slices,
    lengths_to_offsets,
    expand_ranges,
    iter_groups,
)
from barloom.llm.pstable import HashTables
from barloom.session import get_shuffle_partitions
from barloom.sources.scratch import materialize

DISTANCE_FIELDS = "query_id bigint, vec_id bigint, distance double"
# Bucket entries are much smaller than vectors, so a cell holds this many times as many rows as a shard.
_ENTRIES_PER_VECTOR = 32
_QUERIES_PER_STEP = 64
# Longer candidate lists are split across rows to bound the byte size of a batch.
_IDS_PER_ROW = 512

Batches = Iterator[pa.RecordBatch]


class ProbeIndex:
    """An index of about ``n_rows`` rows of ``vec_id, embedding`` in every table, with ``shelf_rows`` rows per shard.

    To handle skew from hot buckets, oversized cells are split into parts and their queries are replicated to each.
    """

    def __init__(
        self, rows: DataFrame, n_rows: int, tables: HashTables, shelf_rows: int
    ) -> None:
        cell_capacity = shelf_rows * _ENTRIES_PER_VECTOR
        self._tables = tables
        self._n_shelves = -(-n_rows // shelf_rows)
        self._n_cells = -(-2 * n_rows * tables.n_tables // cell_capacity)
        self._rows = rows.withColumn(
            "shelf", pmod(xxhash64("vec_id"), lit(self._n_shelves))
        )

        def get_keys(vectors: pa.Array) -> pa.Array:
            return to_list_array(tables.buckets(to_matrix(vectors)))

        hashed = self._rows.select(
            "vec_id",
            "shelf",
            arrow_udf(get_keys, "array<bigint>")("embedding").alias("keys"),
        )
        entries = hashed.select("vec_id", "shelf", explode("keys").alias("bucket"))
        entries = entries.withColumn("cell", pmod("bucket", lit(self._n_cells)))
        self._parts = materialize(
            entries.groupBy("cell").agg(
                ceil(count("*") / cell_capacity).alias("n_parts")
            )
        )
        self._entries = entries.join(self._parts, "cell").withColumn(
            "part", pmod(xxhash64("vec_id"), "n_parts")
        )

    def candidates(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id, embedding, shelf, ids`` with the ids in each query's probed buckets, per cell."""
        repartitioned = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "vec_id"
        )
        requests = repartitioned.selectExpr("vec_id AS query_id", "embedding")
        ddl = requests.schema.toDDL()
        route = partial(_route_queries, tables=self._tables, n_cells=self._n_cells)
        routed = requests.mapInArrow(
            route, f"{ddl}, cell bigint, probes array<bigint>"
        ).join(self._parts, "cell")
        routed = routed.selectExpr("*", "explode(sequence(0L, n_parts - 1)) AS part")
        partition_key = expr(f"part * {self._n_cells} + cell AS place")
        entries = self._entries.select(partition_key, "vec_id", "shelf", "bucket")
        routed = routed.select(partition_key, *requests.columns, "probes")
        return _cogroup_streaming(
            entries,
            routed,
            ["bucket"],
            _look_up,
            f"{ddl}, shelf bigint, ids array<bigint>",
        )

    def all_rows(self, queries: DataFrame) -> DataFrame:
        """Return every row as a candidate for each query. Empty ``ids`` mean a full scan of the shard."""
        shards_sql = f"explode(sequence(0L, {self._n_shelves - 1}L)) AS shelf"
        return queries.selectExpr(
            "vec_id AS query_id",
            "embedding",
            shards_sql,
            "CAST(array() AS array<bigint>) AS ids",
        )

    def rerank(self, candidates: DataFrame, k: int) -> DataFrame:
        """Return ``query_id, vec_id, distance`` for each query's ``k`` nearest candidates in each shard."""
        requests = candidates.withColumn("asker", xxhash64("query_id", "embedding"))
        rows, requests = (
            side.withColumnRenamed("shelf", "place") for side in (self._rows, requests)
        )
        return _cogroup_streaming(
            rows, requests, ["asker"], partial(_rerank, k=k), DISTANCE_FIELDS
        )


class VectorShard:
    """One task's in-memory vectors, stored in double precision."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        rows = rows.select(["vec_id", "embedding"]).sort_by("vec_id")
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = to_matrix(rows["embedding"]).astype(np.float64)

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, ids: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Return the ``k`` nearest rows, optionally restricted to ``ids``. Each distance is computed once."""
        indices = (
            np.arange(len(self._ids))
            if ids is None
            else expand_ranges(*_find_equal_ranges(self._ids, _sorted_unique(ids)))
        )
        indices = indices[self._ids[indices] != query_id]
        diffs = self._vectors[indices]
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        cutoff = np.partition(distances, k)[k] if k < len(distances) else np.inf
        top_k = np.flatnonzero(distances <= cutoff)
        top_k = top_k[np.argsort(distances[top_k], kind="stable")[:k]]
        columns = [
            np.full(len(top_k), query_id),
            self._ids[indices[top_k]],
            distances[top_k],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "distance"])


def _cogroup_streaming(
    build_df: DataFrame,
    stream_df: DataFrame,
    sort_cols: list[str],
    process_group: Callable[[pa.RecordBatch, Batches], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by ``place``, buffering each group of ``build_df`` in memory and streaming ``stream_df``."""

    def process_partition(batches: Batches) -> Batches:
        for _, slices in iter_groups(batches, "place"):
            build_rows = None
            for is_stream_side, rows in iter_groups(slices, "is_visitor"):
                if not is_stream_side:
                    build_rows = pa.concat_batches(list(rows))
                elif build_rows is not None:
                    yield from process_group(build_rows, rows)

    # Pad with empty arrays: Spark converts a run of null arrays to Arrow many times more slowly.
    array_cols = [
        name
        for name, dtype in stream_df.dtypes
        if dtype.startswith("array") and name not in build_df.columns
    ]
    build_df = build_df.withColumns(
        {"is_visitor": lit(False)} | dict.fromkeys(array_cols, array())
    )
    stream_df = stream_df.withColumn("is_visitor", lit(True))
    combined = build_df.unionByName(stream_df, allowMissingColumns=True).repartition(
        get_shuffle_partitions(build_df.sparkSession), "place"
    )
    return combined.sortWithinPartitions("place", "is_visitor", *sort_cols).mapInArrow(
        process_partition, schema
    )


def _route_queries(batches: Batches, tables: HashTables, n_cells: int) -> Batches:
    """Yield one row per query and target cell, with the bucket keys in ``probes`` ordered most likely first."""
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_STEP):
            queries = batch[start : start + _QUERIES_PER_STEP]
            keys = (
                tables.probes(to_matrix(queries["embedding"]))
                .swapaxes(1, 2)
                .reshape(len(queries), -1)
            )
            keys = np.take_along_axis(
                keys, np.argsort(keys % n_cells, axis=1, kind="stable"), 1
            )
            cells = keys % n_cells
            offsets = np.flatnonzero(np.diff(cells, axis=1, prepend=-1))
            routed = queries.take(offsets // keys.shape[1]).append_column(
                "cell", pa.array(cells.ravel()[offsets])
            )
            yield routed.append_column("probes", _to_list_array(keys.ravel(), offsets))


def _look_up(entries: pa.RecordBatch, visits: Batches) -> Batches:
    """Yield the distinct ids in one cell's probed buckets, grouped by query and shard."""
    buckets, ids, shards = (
        entries[name].to_numpy() for name in ("bucket", "vec_id", "shelf")
    )
    order = np.lexsort((ids, shards))
    is_new_id = np.append(True, np.diff(ids[order]) != 0)
    entry_to_row = np.empty(len(ids), np.int64)
    entry_to_row[order] = np.cumsum(is_new_id) - 1
    ids = ids[order[is_new_id]]
    shards = shards[order[is_new_id]]
    for batch in visits:
        starts, sizes = _find_equal_ranges(
            buckets, batch["probes"].flatten().to_numpy()
        )
        probe_offsets = lengths_to_offsets(
            pc.list_value_length(batch["probes"]).to_numpy()
        )
        n_matches = np.diff(lengths_to_offsets(sizes)[probe_offsets])
        for chunk in chunk_slices(n_matches * entry_to_row.itemsize):
            probes = slice(probe_offsets[chunk.start], probe_offsets[chunk.stop])
            query_rows = np.arange(chunk.start, chunk.stop).repeat(n_matches[chunk])
            pairs = _sorted_unique(
                query_rows * len(ids)
                + entry_to_row[expand_ranges(starts[probes], sizes[probes])]
            )
            query_rows, matches = np.divmod(pairs, len(ids))
            is_row_start = (np.diff(query_rows, prepend=-1) != 0) | (
                np.diff(shards[matches], prepend=-1) != 0
            )
            is_row_start[::_IDS_PER_ROW] = True
            requests = batch.select(["query_id", "embedding"]).take(
                query_rows[is_row_start]
            )
            requests = requests.append_column(
                "shelf", pa.array(shards[matches[is_row_start]])
            )
            yield requests.append_column(
                "ids", _to_list_array(ids[matches], np.flatnonzero(is_row_start))
            )


def _rerank(rows: pa.RecordBatch, candidates: Batches, k: int) -> Batches:
    shard = VectorShard(rows)

    def rerank_query(group: pa.RecordBatch) -> pa.RecordBatch:
        query = group["embedding"][0].values.to_numpy()
        ids = group["ids"].flatten().to_numpy()
        return shard.nearest(
            group["query_id"][0].as_py(), query, k, ids if len(ids) else None
        )

    results = (
        rerank_query(pa.concat_batches(list(group)))
        for _, group in iter_groups(candidates, "asker")
    )
    for _, chunk in groupby(
        enumerate(results), lambda item: item[0] // _QUERIES_PER_STEP
    ):
        yield pa.concat_batches([result for _, result in chunk])


def _find_equal_ranges(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = sorted_values.searchsorted(targets)
    return starts, sorted_values.searchsorted(targets, "right") - starts


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
