"""Tests that check near-duplicate components against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from barloom.llm import near_duplicates as module
from barloom.llm.components import connected_components
from barloom.llm.minhash import (
    estimated_similarity,
    jaccard,
    max_sketch_distance,
    signature,
    sketch_distance,
)
from barloom.llm.near_duplicates import drop_near_duplicates, near_duplicates
from barloom.llm.queries import near_duplicate_components
from barloom.llm.tables import read_corpus_table
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    prose,
    rows,
    random_words,
)


def brute_force_components(texts, shingle_size):
    """Return ``{doc_id: (n_shingles, component_id)}`` by comparing all document pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    }


def found(df):
    results = df.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in results)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in results}


def replace_random_words(words, n_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}-{i}" if i in positions else word for i, word in enumerate(words)
    )


@pytest.mark.parametrize("block_rows", [256, 6])
def test_chains_clusters_and_borderline_duplicates_match_brute_force(spark, block_rows):
    chain_words = random_words(700, 1)
    base_words = random_words(150, 2)
    passage = prose(90, 3)
    texts = [" ".join(chain_words[start : start + 200]) for start in range(0, 500, 20)]
    texts += [
        replace_random_words(base_words, 1 + seed % 5, seed) for seed in range(60)
    ]
    texts += [f"{passage} {prose(5 + seed, 100 + seed)}" for seed in range(60)]
    texts += [texts[3].upper(), texts[40]] * 10
    random.Random(4).shuffle(texts)
    expected = brute_force_components(dict(enumerate(texts)), 4)
    assert 10 < len({component for _, component in expected.values()}) < 100
    assert (
        found(near_duplicates(documents(spark, texts), 4, block_rows=block_rows))
        == expected
    )


def test_large_cluster_avoids_quadratic_edge_count(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(module, "connected_components", connected_components_spy)
    duplicates = documents(
        spark,
        [replace_random_words(random_words(200, 5), 1, seed) for seed in range(1500)],
    )
    assert near_duplicates(duplicates).filter("kept").count() == 1
    assert sum(edge_counts) < 10 * 1500


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    words = [f"w{i}" for i in range(103)]
    long_text = prose(200_000, 6)
    texts = [
        None,
        "",
        " \n",
        "",
        "A b",
        "a\tB ",
        "É x",
        "é x",
        " ".join(words),
        " ".join(words[:83]),
    ]
    texts += [" ".join(words[21:]), long_text, f"{long_text} more"]
    expected = brute_force_components(dict(enumerate(texts)), 4)
    assert [component for _, component in expected.values()] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        11,
        11,
    ]
    assert (
        found(near_duplicates(with_conflicting_columns(documents(spark, texts)), 4))
        == expected
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(
    spark, monkeypatch
):
    monkeypatch.setattr("barloom.llm.tables.MAX_BROADCAST_IDS", 0)
    records = [
        (5, "same"),
        (3, "same"),
        (3, "same"),
        (7, None),
        (None, "unnamed"),
        (8, "other"),
    ]
    corpus = with_conflicting_columns(rows(spark, "doc_id long, text string", records))
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.columns == corpus.columns
    actual = [
        row[:2]
        for row in deduplicated.filter("kept = 'extra'").orderBy("doc_id").collect()
    ]
    assert actual == [(None, "unnamed"), (3, "same"), (7, None), (8, "other")]


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    first, second, third = sorted(prose(100, seed) for seed in range(3))
    records = [
        (3, first),
        (5, first),
        (5, second),
        (9, f"{second} too"),
        (None, second),
        (None, third),
    ]
    corpus = rows(spark, "doc_id long, text string", records + records[3:4] * 500)
    counts = near_duplicates(corpus).groupBy("doc_id", "component_id", "kept").count()
    assert counts.orderBy("doc_id", "component_id").collect() == [
        (None, None, True, 1),
        (None, 5, False, 1),
        (3, 3, True, 1),
        (5, 3, False, 1),
        (5, 5, True, 1),
        (9, 5, False, 501),
    ]
    assert drop_near_duplicates(corpus).orderBy("doc_id").collect() == [
        (None, third),
        (3, first),
        (5, second),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_odd_sketches_estimate_high_similarities(spark):
    pairs = [
        (
            prose(400, seed),
            replace_random_words(random_words(400, seed), seed % 10, seed),
        )
        for seed in range(200)
    ]
    sketches = rows(spark, "one string, other string", pairs).select(
        jaccard("one", "other", 5),
        *[
            signature(column, 5, 6)["sketch"].alias(column)
            for column in ("one", "other")
        ],
    )
    exact, distances = np.array(
        sketches.select(
            sketches[0], sketch_distance(col("one"), col("other"))
        ).collect()
    ).T
    errors = (
        np.array([estimated_similarity(distance) for distance in distances]) - exact
    )
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.025
    assert distances[exact >= 0.8].max() <= max_sketch_distance(0.8)


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(7).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(1, 40)],
        (70, 70),
        (71, None),
        (2, 50),
    ]
    components = dict(
        connected_components(rows(spark, "one long, other long", edges)).collect()
    )
    assert components == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(2, 40), 50], 1
    )


def test_production_query_matches_brute_force(spark, data_dir):
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert found(near_duplicate_components(spark, data_dir)) == brute_force_components(
        texts, 4
    )
