"""Tests that check ranked search against brute-force scoring of every query-document pair."""

import math
import re
import string
import tracemalloc
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from barloom.llm import best_position, queries
from barloom.llm.best_position import ImpactLists, TopKDocuments
from barloom.llm.search import search
from tests.llm.corpus import with_conflicting_columns, documents, prose, rows
from tests.support import assert_same_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def brute_force_search(corpus, query_records, k):
    term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in corpus
        if extract_terms(text)
    ]
    n_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_frequencies = Counter(term for _, counts in term_counts for term in counts)

    def compute_bm25(text, counts):
        length_norm = 75 + 25 * counts.total() * n_docs // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_frequencies[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
            for term in extract_terms(text)
        )

    ranked = Counter()
    for query_id, text in set(query_records):
        scores = sorted(
            (-compute_bm25(text, counts), doc_id)
            for doc_id, counts in term_counts
            if doc_id is not None
        )
        ranked.update(
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:k], 1)
            if neg_score < 0
        )
    return ranked


def build_impact_lists(impacts, ids=None):
    """Build impact lists from a document-term matrix."""
    doc_indices, terms = np.nonzero(impacts)
    ids = np.arange(len(impacts)) if ids is None else ids
    return ImpactLists(
        ids,
        np.count_nonzero(impacts, axis=1),
        terms,
        impacts[doc_indices, terms],
        impacts.shape[1],
    )


@settings(deadline=None)
@given(
    arrays(np.int64, (120, 4), elements=st.integers(0, 3), fill=st.nothing()),
    st.integers(1, 9),
    st.randoms(),
)
def test_best_position_search_returns_exact_top_k_with_many_ties(impacts, k, rng):
    ids = np.array(rng.sample(range(120), 120))
    weights = np.array(rng.choices(range(4), k=4))
    top_k = TopKDocuments(k)
    for shard in (slice(0, 50), slice(50, None)):
        build_impact_lists(impacts[shard], ids[shard]).search(
            np.arange(4), weights, top_k
        )
    expected = sorted(
        (-score, doc_id) for score, doc_id in zip(impacts @ weights, ids) if score
    )[:k]
    assert list(zip(-top_k.scores, top_k.ids)) == expected


def test_search_continues_when_threshold_equals_kth_score():
    top_k = TopKDocuments(1)
    build_impact_lists(
        np.ones((500, 1), np.int64), np.roll(np.arange(500), 250)
    ).search(np.array([0]), np.array([1]), top_k)
    assert top_k.ids.tolist() == [0]


def test_best_position_search_stops_earlier_than_threshold_algorithm(monkeypatch):
    monkeypatch.setattr(best_position, "FIRST_ACCESSES", 1)
    # Each list's top document ranks second or third in the others. The second entries sum to 27, above all scores.
    impacts = np.array([[10, 9, 5], [5, 10, 9], [9, 5, 10], *[[1, 1, 1]] * 1000])
    top_k = TopKDocuments(3)
    assert (
        build_impact_lists(impacts).search(np.arange(3), np.ones(3, np.int64), top_k)
        == 3
    )
    assert top_k.scores.tolist() == [24, 24, 24]


def test_long_query_memory_scales_with_postings_not_document_term_matrix():
    size = 20_000
    indices, top_k = np.arange(size), TopKDocuments(2)
    impact_lists = ImpactLists(
        indices, np.ones(size, np.int64), indices, indices + 1, size
    )
    tracemalloc.start()
    impact_lists.search(indices, np.full(size, 3), top_k)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (top_k.ids.tolist(), top_k.scores.tolist()) == (
        [size - 1, size - 2],
        [3 * size, 3 * size - 3],
    )
    assert peak_bytes < 500 * size


@pytest.mark.parametrize(
    "plan",
    [{}, {"block_bytes": 400, "shard_postings": 300}],
    ids=["whole", "in pieces"],
)
def test_edge_case_rankings_match_brute_force(spark, plan):
    corpus = [(i, prose(5 + i % 90, i)) for i in range(200)]
    corpus += [(300 + i, "twin Twin, TWIN") for i in range(30)]
    corpus += [
        (400, None),
        (401, ""),
        (402, "?! --"),
        (403, "ÉCOLE école_1 x\x00y 你好，世界"),
        (None, "twin orphan"),
    ]
    corpus += [
        (404, "same row"),
        (404, "same row"),
        (404, "same id"),
        (405, prose(300_000, 1) + " needle"),
    ]
    query_records = [(i, prose(12, 1000 + i)) for i in range(10)]
    query_records += [
        (20, "twin twin ba"),
        (21, None),
        (22, ""),
        (23, "unheard"),
        (24, "École 1 Y 你好，世界"),
        (None, "needle"),
    ]
    query_records += [(25, "same"), (25, "same"), (25, "orphan row")]
    result = search(
        with_conflicting_columns(
            rows(spark, "doc_id long, text string", corpus)
        ).repartition(3),
        with_conflicting_columns(
            rows(spark, "query_id long, text string", query_records)
        ),
        k=7,
        **plan,
    )
    assert Counter(map(tuple, result.collect())) == brute_force_search(
        corpus, query_records, 7
    )


def test_returns_no_rows_without_documents_queries_or_terms(spark):
    docs_df = documents(spark, ["ba ce", "di"])
    queries_df = rows(spark, "query_id long, text string", [(1, "ba"), (2, "")])
    for corpus, query_subset in [
        (docs_df.limit(0), queries_df),
        (docs_df, queries_df.limit(0)),
        (docs_df, queries_df.filter("query_id = 2")),
    ]:
        result = search(corpus, query_subset)
        assert (
            result.columns == ["query_id", "rank", "doc_id", "score"]
            and result.isEmpty()
        )


def test_benchmark_matches_agree_with_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    assert_same_rows(
        queries.benchmark_matches(spark, data_dir),
        pa.table(connection.sql(queries.BENCHMARK_MATCHES_SQL)),
    )
