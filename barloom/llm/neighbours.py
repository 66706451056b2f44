"""Approximate nearest neighbour search using multiprobe p-stable LSH, reranked by exact distance.

The hash tables are tuned on a sample to reach a target recall at minimum cost. Each query then looks up the ids in the
buckets it probes, and the merged candidates from all tables are scored on the shards that hold their vectors. Neither
the rows nor the queries are broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    dense_rank,
    desc,
    lit,
    size,
    xxhash64,
)

from barloom.llm.batches import to_matrix
from barloom.llm.probe_index import DISTANCE_FIELDS, ProbeIndex, VectorShard
from barloom.llm.pstable import HashTables, tune_tables
from barloom.session import run_concurrently
from barloom.sources.reports import no_rows
from barloom.sources.scratch import materialize


@dataclass(frozen=True)
class SearchSettings:
    """Settings for index tuning and sharding.

    Up to ``sample_size`` queries are evaluated by brute force, and as many rows are sampled, to choose the bucket
    width and the numbers of hashes and probes that reach ``recall`` on the sample. More tables yield fewer candidates,
    but each stores one id per row. A task holds a shard of about ``shelf_rows`` vectors at a time.
    """

    recall: float = 0.96
    n_tables: int = 16
    sample_size: int = 200
    shelf_rows: int = 8192
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours: ``query_id, rank, vec_id, distance``.

    Both DataFrames have ``vec_id, embedding``. Every vector is indexed, and a query never matches its own id.
    Distances are exact, in double precision, with ties broken by the smaller id. A query whose buckets hold fewer than
    ``k`` rows falls back to a full scan. A duplicated vector is indexed only under its ``k + 1`` smallest ids, since
    no result can contain the others.

    Vectors are skipped if they are null, empty or all zeros, contain a null or non-finite component, have a null id,
    or do not have the most common dimension in ``corpus``. Identical rows are deduplicated. Other columns are ignored,
    and the result is empty if there are no valid rows or no valid queries.
    """
    if k < 1 or not 0 < settings.recall <= 1:
        raise ValueError("k must be at least 1, and the recall above 0 and at most 1")
    queries, corpus = _filter_valid_vectors(queries), _filter_valid_vectors(corpus)
    dimension_counts = corpus.groupBy(size("embedding").alias("dimensions")).count()
    dimensions, _ = dimension_counts.orderBy(desc("count"), "dimensions").first() or (
        0,
        0,
    )
    queries, corpus = (
        vectors.filter(size("embedding") == dimensions) for vectors in (queries, corpus)
    )
    queries, corpus = run_concurrently(
        corpus.sparkSession,
        lambda: materialize(queries.distinct()),
        lambda: materialize(_limit_duplicate_vectors(corpus, k + 1)),
    )
    n_rows = corpus.count()
    tables = _fit_tables(queries, corpus, n_rows, k, settings)
    if tables is None:
        return _merge_top_k(no_rows(corpus.sparkSession, DISTANCE_FIELDS), k)

    index = ProbeIndex(corpus, n_rows, tables, settings.shelf_rows)
    top_k = materialize(_merge_top_k(index.rerank(index.candidates(queries), k), k))
    complete_ids = top_k.filter(col("rank") == k).select("query_id")
    fallback_queries = materialize(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return top_k
    return top_k.join(complete_ids, "query_id", "left_semi").union(
        _merge_top_k(index.rerank(index.all_rows(fallback_queries), k), k)
    )


def _fit_tables(
    queries: DataFrame, corpus: DataFrame, n_rows: int, k: int, settings: SearchSettings
) -> HashTables | None:
    """Tune the hash tables on the exact neighbours of sampled queries. Return None if there are no neighbours."""
    spark = corpus.sparkSession
    query_sample, corpus_sample = (
        vectors.orderBy(xxhash64(lit(settings.seed), "vec_id"), "embedding")
        .limit(settings.sample_size)
        .toArrow()
        for vectors in (queries, corpus)
    )
    if not query_sample.num_rows:
        return None
    query_ids = query_sample["vec_id"].to_pylist()
    points = to_matrix(query_sample["embedding"]).astype(np.float64)

    def brute_force_knn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in map(VectorShard, batches):
            yield pa.concat_batches(
                [
                    shard.nearest(query_id, point, k)
                    for query_id, point in zip(query_ids, points)
                ]
            )

    # Safe to collect: at most k rows per sampled query.
    ground_truth = spark.createDataFrame(
        _merge_top_k(corpus.mapInArrow(brute_force_knn, DISTANCE_FIELDS), k).toArrow()
    )
    ground_truth = (
        corpus.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "vec_id", "embedding")
        .distinct()
        .toArrow()
    )
    if not ground_truth.num_rows:
        return None
    targets, background = (
        to_matrix(table["embedding"]).astype(np.float64)
        for table in (ground_truth, corpus_sample)
    )
    neighbours = [
        targets[ground_truth["query_id"].to_numpy() == query_id]
        for query_id in query_ids
    ]
    return tune_tables(
        points,
        neighbours,
        background,
        n_rows,
        settings.n_tables,
        settings.recall,
        settings.seed,
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_ids: int) -> DataFrame:
    """Keep the ``max_ids`` smallest ids per distinct vector. Spark trims heavily duplicated vectors map-side."""
    rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", rank)
        .filter(col("place") <= max_ids)
        .drop("place")
        .distinct()
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN sorts above infinity, and array_min and array_max ignore nulls.
    minimum = array_min("embedding")
    maximum = array_max("embedding")
    is_finite = (
        (minimum > -np.inf)
        & (maximum < np.inf)
        & (size(array_compact("embedding")) == size("embedding"))
    )
    with_ids = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    return with_ids.filter(is_finite & ((minimum != 0) | (maximum != 0)))


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge the per-shard results into the top ``k`` for each query. Candidates are trimmed map-side."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
        .filter(col("rank") <= k)
        .distinct()
    )
