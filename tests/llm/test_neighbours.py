"""Tests that check approximate nearest neighbour search against brute force."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from barloom.llm.neighbours import SearchSettings, nearest_neighbours
from barloom.llm.probe_index import ProbeIndex
from barloom.llm.pstable import HashTables, tune_tables
from barloom.llm.queries import nearest_embeddings
from tests.llm.corpus import with_conflicting_columns, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(matrix, query_id, k=10):
    distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
    return [
        int(vec_id)
        for vec_id in np.argsort(distances, kind="stable")
        if vec_id != query_id
    ][:k]


def answers(df):
    ids_by_query = {}
    for row in df.orderBy("query_id", "rank").collect():
        ids_by_query.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(ids_by_query[row.query_id])
    return ids_by_query


def recall(ids_by_query, matrix):
    return np.mean(
        [
            len({*ids} & {*brute_force_knn(matrix, query_id)}) / 10
            for query_id, ids in ids_by_query.items()
        ]
    )


def make_clustered_vectors(size, seed):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(60, 16))[rng.integers(60, size=size)] + rng.normal(
        0, 0.1, (size, 16)
    )


def test_recall_beyond_tuning_sample_with_hot_vector_and_outlier(spark):
    matrix = make_clustered_vectors(3000, 1)
    matrix[1::3], matrix[0] = matrix[1], 1000
    vectors = rows(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    settings = SearchSettings(sample_size=100, shelf_rows=300)
    result = nearest_neighbours(
        vectors.where("vec_id % 5 = 0"), vectors, settings=settings
    )
    ids_by_query = answers(result)
    assert len(ids_by_query) == 600 and {len(ids) for ids in ids_by_query.values()} == {
        10
    }
    assert (
        recall(
            {
                query_id: ids
                for query_id, ids in ids_by_query.items()
                if query_id % 3 != 1
            },
            matrix,
        )
        >= 0.9
    )
    assert (ids_by_query[0], ids_by_query[10]) == (
        brute_force_knn(matrix, 0),
        brute_force_knn(matrix, 10),
    )
    pairs = result.toPandas()
    exact = np.linalg.norm(matrix[pairs.query_id] - matrix[pairs.vec_id], axis=1)
    assert pairs.distance.to_numpy() == pytest.approx(exact, rel=1e-14)


def test_probes_are_ordered_by_cost():
    tables = replace(
        HashTables.draw(n_tables=1, dimensions=8, width=1.0, seed=3).first(4),
        n_probes=30,
    )
    query = np.random.default_rng(4).normal(size=(1, 8))
    fractions = tables.positions(query)[0, :, 0] % 1

    def compute_cost(steps):
        return sum(
            {-1: fraction, 0: 0, 1: 1 - fraction}[step] ** 2
            for step, fraction in zip(steps, fractions)
        )

    best_perturbations = np.array(
        sorted(product((-1, 0, 1), repeat=4), key=compute_cost)[:30]
    )
    assert list(tables.probes(query)[0, 0]) == list(
        tables.buckets(query)[0] + best_perturbations @ tables.factors[:, 0]
    )


def test_clustered_vectors_yield_few_candidates():
    matrix = make_clustered_vectors(6000, 2)
    neighbours = [matrix[brute_force_knn(matrix, query_id)] for query_id in range(50)]
    tables = tune_tables(
        matrix[:50], neighbours, matrix[50:250], 6000, n_tables=3, recall=0.96, seed=0
    )
    candidate_rates = [
        np.isin(tables.buckets(matrix), probes).any(axis=1).mean()
        for probes in tables.probes(matrix[:50])
    ]
    assert np.mean(candidate_rates) < 0.15


def test_candidates_are_deduplicated_across_tables_including_hot_buckets(spark):
    matrix = make_clustered_vectors(600, 3)
    matrix[::3] = matrix[0]
    tables = replace(
        HashTables.draw(n_tables=6, dimensions=16, width=6.0, seed=1).first(5),
        n_probes=9,
    )
    vectors = rows(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    index = ProbeIndex(vectors, len(matrix), tables, shelf_rows=4)
    reranked = index.rerank(
        index.candidates(vectors.where("vec_id < 20")), k=len(matrix)
    )

    hit_counts = (
        tables.probes(matrix[:20])[:, None] == tables.buckets(matrix)[..., None]
    ).sum(axis=(2, 3))
    expected = [
        (query_id, vec_id)
        for query_id, vec_id in np.argwhere(hit_counts).tolist()
        if query_id != vec_id
    ]
    assert sorted(reranked.select("query_id", "vec_id").collect()) == expected
    assert hit_counts.sum() > 2 * len(expected)


def test_candidate_rate_falls_as_unclustered_data_grows_without_losing_held_out_recall():
    candidate_rates, n_hashes = [], []
    for size in (2_000, 10_000, 50_000):
        matrix = np.random.default_rng(size).normal(size=(size, 16))
        ground_truth = [brute_force_knn(matrix, query_id) for query_id in range(200)]
        neighbours = [matrix[ids] for ids in ground_truth[:100]]
        tables = tune_tables(
            matrix[:100],
            neighbours,
            matrix[-200:],
            size,
            n_tables=16,
            recall=0.96,
            seed=0,
        )
        buckets = tables.buckets(matrix)
        held_out = list(zip(tables.probes(matrix[100:200]), ground_truth[100:]))
        assert (
            np.mean(
                [np.isin(buckets[ids], probes).any(axis=1) for probes, ids in held_out]
            )
            >= 0.9
        )
        candidate_rates.append(
            np.mean(
                [
                    np.isin(buckets[200:700], probes).any(axis=1)
                    for probes, _ in held_out
                ]
            )
        )
        n_hashes.append(len(tables.factors))
        assert tables.n_tables == 16
    assert (
        candidate_rates == sorted(candidate_rates, reverse=True)
        and candidate_rates[-1] < candidate_rates[0] / 2
    )
    assert n_hashes[0] < n_hashes[-1]


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_records = [
        (20, [1.0, 1.0]),
        (22, [0.0, 1.0]),
        (21, [1.0, 0.0]),
        (21, [1.0, 0.0]),
        (23, [-50.0, 90.0]),
    ]
    vectors = with_conflicting_columns(
        rows(
            spark,
            VECTORS_SCHEMA,
            [*enumerate(invalid_vectors), *valid_records, (None, [1.0, 1.0])],
        )
    )
    expected = {20: [21, 22, 23], 21: [20, 22, 23], 22: [20, 21, 23], 23: [22, 20, 21]}
    assert answers(nearest_neighbours(vectors, vectors)) == expected


@pytest.mark.parametrize("listed", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_returns_no_rows(spark, listed):
    vectors = rows(spark, VECTORS_SCHEMA, listed)
    result = nearest_neighbours(vectors, vectors)
    assert result.isEmpty() and result.columns == [
        "query_id",
        "rank",
        "vec_id",
        "distance",
    ]


def test_production_query_meets_recall_target(spark, data_dir):
    embeddings = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    ids_by_query = answers(nearest_embeddings(spark, data_dir))
    assert list(ids_by_query) == [row.vec_id for row in embeddings[::100]]
    assert recall(ids_by_query, np.array([row.embedding for row in embeddings])) >= 0.9
