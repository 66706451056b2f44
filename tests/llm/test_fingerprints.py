"""Tests that check prefix hashes against direct character comparison."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from barloom.llm.fingerprints import (
    HASH_PARAMS,
    PrefixHashes,
    common_extension,
    compare_texts,
    fingerprint,
    likeness,
    spans_equal,
)
from barloom.llm.ring import with_next_text
from tests.llm.corpus import with_conflicting_columns, prose, rows


@settings(database=None, deadline=None)
@given(st.text(), st.text(), st.text(), st.integers(0, 3000))
def test_span_hash_matches_polynomial_hash_at_any_offset(prefix, span, suffix, padding):
    hashes = PrefixHashes(pa.array(["x" * padding, prefix + span + suffix]))
    high, low = (
        sum((ord(char) + 1) * base**i for i, char in enumerate(span)) % prime
        for prime, base in HASH_PARAMS
    )
    assert (
        hashes.span(np.array([0, len(prefix)]), np.array([0, len(span)]))[1]
        == high << 32 | low
    )


def test_common_extension_matches_brute_force(spark):
    rng = random.Random(1)

    def make_text_and_offset():
        return "".join(rng.choices("a🙂", (30, 1), k=rng.randrange(60))), rng.randrange(
            -2, 40
        )

    cases = [(*make_text_and_offset(), *make_text_and_offset()) for _ in range(500)] + [
        (None, 0, "a", 0),
        ("a", None, "a", 0),
    ]
    spans = ("one", col("start"), "other", col("other_start"))
    pairs = rows(spark, "one string, start int, other string, other_start int", cases)
    for (left, left_start, right, right_start), actual in zip(
        cases,
        pairs.select(common_extension(*spans), spans_equal(*spans, lit(5))).collect(),
        strict=True,
    ):
        is_valid = None not in (left, left_start) and min(left_start, right_start) >= 0
        expected = (
            len(commonprefix([left[left_start:], right[right_start:]]))
            if is_valid
            else 0
        )
        assert actual == (expected, expected >= 5)


def test_compare_texts_handles_edge_cases(spark):
    long_text = prose(400_000, 1)
    # These two strings collide for every odd base if the modulus is 2**64.
    thue_morse, inverted = (
        "".join(letters[i.bit_count() % 2] for i in range(4096))
        for letters in ("ab", "ba")
    )
    cases = {
        (None, ""): (0, 0, 1.0),
        ("", "a"): (0, 0, 0.0),
        ("aaaa", "aa"): (2, 0, 0.5),
        ("a", "a\0"): (1, 0, 0.5),
        ("né🙂xyz", "né🙂-yz"): (3, 2, 5 / 6),
        (thue_morse, inverted): (0, 0, 0.0),
        (long_text, long_text): (len(long_text), 0, 1.0),
        (f"a{long_text}", f"b{long_text}"): (
            0,
            len(long_text),
            len(long_text) / (len(long_text) + 1),
        ),
    }
    pairs = with_conflicting_columns(
        rows(spark, "one string, other string", [*cases] * 2)
    )
    results = pairs.select(
        "one", "other", compare_texts("one", "other"), fingerprint("other")
    ).collect()
    for left, right, comparison, right_fingerprint in results:
        assert comparison[2:] == cases[left, right]
        assert comparison.other_fingerprint == right_fingerprint
        assert (comparison.fingerprint == right_fingerprint) == ((left or "") == right)
    assert pairs.limit(0).select(compare_texts("one", "other")).collect() == []


def test_fingerprint_similarity_is_within_error_bounds(spark):
    rng = random.Random(2)
    cases = [("", ""), ("", "a"), ("aaaa", "aa"), ("same", "same")]
    for seed in range(200):
        text = prose(rng.randrange(1, 2000), seed)
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        cases.append((text, text[:start] + "🙂" * rng.randrange(50) + text[end:]))
    pairs = rows(spark, "one string, other string", cases)
    fingerprints = rows(
        spark,
        "one string, other string",
        pairs.select(fingerprint("one"), fingerprint("other")).collect(),
    )
    for (left, right), (estimate,) in zip(
        cases, fingerprints.select(likeness("one", "other")).collect(), strict=True
    ):
        prefix_length = len(commonprefix([left, right]))
        shared_length = prefix_length + len(
            commonprefix([left[prefix_length:][::-1], right[prefix_length:][::-1]])
        )
        exact = shared_length / max(len(left), len(right)) if left or right else 1
        assert exact * 8 / 9 <= estimate <= exact and (estimate == 1) == (left == right)


@pytest.mark.parametrize(
    "listed",
    [
        [],
        [(4, "alone")],
        [
            *[(7 * i % 50 - 9, prose(i, i)) for i in range(60)],
            (None, "b"),
            (None, "a"),
            (40, None),
        ],
    ],
    ids=["empty", "alone", "null and repeated ids"],
)
def test_pairs_adjacent_rows_across_tasks_with_wraparound(spark, listed):
    paired = with_next_text(
        with_conflicting_columns(rows(spark, "doc_id long, text string", listed)),
        task_bytes=900,
    )
    ordered = sorted(
        ((doc_id, text or "") for doc_id, text in listed),
        key=lambda row: (row[0] is not None, row),
    )
    expected = [(*row, ordered[i - 1][1]) for i, row in enumerate(ordered)]
    assert sorted(map(tuple, paired.collect()), key=repr) == sorted(expected, key=repr)
