"""Test SimHash components against a brute-force comparison of all fingerprint pairs."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from barloom.llm import queries
from barloom.llm.byte_index import find_close_pairs, find_spanning_edges
from barloom.llm.simhash import simhash, simhash_duplicates
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    prose,
    rows,
    random_words,
)


def signed(value):
    return value - (value >> 63 << 64)


def compute_fingerprint(text, size=3):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def brute_force_close_pairs(values, max_distance):
    values = np.array([value % 2**64 for value in values], np.uint64)
    return set(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
            )
        )
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_components(corpus, max_distance=2):
    fingerprints = [compute_fingerprint(text) for _, text in corpus]
    components = find_connected_components(
        range(len(corpus)), brute_force_close_pairs(fingerprints, max_distance)
    )
    min_ids = [
        min({corpus[j][0] for j in components[i]} - {None}, default=None)
        for i in range(len(corpus))
    ]
    return [
        (doc_id, value, component_id)
        for (doc_id, _), value, component_id in zip(corpus, fingerprints, min_ids)
    ]


def crowd(seed):
    """Generate distinct fingerprints clustered around a few centres. One cluster varies only within a single byte."""
    rng, fingerprints = random.Random(seed), set()
    for variable_bits in (range(64), range(0, 64, 3), range(56, 64), range(12)):
        centre = rng.getrandbits(64)
        for _ in range(150):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6)))
            )
    return sorted(map(signed, fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 7])
def test_close_pairs_match_brute_force(distance):
    fingerprints = np.array(crowd(distance))
    actual = find_close_pairs(
        fingerprints, np.zeros(len(fingerprints), np.int64), np.array([0]), distance
    )
    assert set(zip(*actual)) == brute_force_close_pairs(fingerprints.tolist(), distance)


@pytest.mark.parametrize("distance, cell_rows", [(2, 512), (2, 24), (3, 100)])
def test_splitting_oversized_cells_preserves_components(spark, distance, cell_rows):
    fingerprints = crowd(1)
    edges = find_spanning_edges(
        rows(spark, "fingerprint long", zip(fingerprints)), distance, cell_rows
    ).collect()
    expected = [
        (fingerprints[i], fingerprints[j])
        for i, j in brute_force_close_pairs(fingerprints, distance)
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_short_text_is_hashed_as_single_shingle(spark):
    actual, expected = (
        documents(spark, [" Two\tWords\n"])
        .select(simhash("text", 3), xxhash64(lit("two words")))
        .first()
    )
    assert actual == expected


def test_edge_case_components_match_brute_force(spark):
    base_words = random_words(600, 0)
    corpus = [
        (100 - offset, " ".join(base_words[offset:] + ["new"] * (offset % 3)))
        for offset in range(0, 60, 2)
    ]
    corpus += [(200 + i, prose(i, i)) for i in range(40)] + [(300, "copy " * 9)] * 3
    corpus += [
        (400, None),
        (401, " \n"),
        (402, "É É é"),
        (402, "A b C d"),
        (403, "a B  c\rD"),
        (None, "no id"),
    ]
    corpus += [(None, prose(30, 30)), (404, prose(300_000, 2))]
    df = with_conflicting_columns(rows(spark, "doc_id long, text string", corpus))
    actual = simhash_duplicates(df, shingle_words=3, max_distance=2).collect()
    expected = [
        (doc_id, signed(fp), min_id, doc_id == min_id)
        for doc_id, fp, min_id in brute_force_components(corpus)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert len({row.fingerprint for row in actual}) > len(
        {row.component_id for row in actual}
    )


def test_empty_input_returns_no_components(spark):
    assert simhash_duplicates(documents(spark, [])).isEmpty()


def test_full_table_components_match_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = brute_force_components(list(zip(table["doc_id"], table["text"])))
    actual = queries.simhash_components(spark, data_dir).drop("kept").collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected
    )
