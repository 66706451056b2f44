"""Shingle sets and their signatures: MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham 2014).

An odd sketch flips one bit of a bitmap per MinHash sample. Samples that two documents share cancel in the XOR of
their bitmaps, so its population count reflects only the few that differ. That makes 128 bytes nearly as precise on
similar documents as the 1,024 bytes of the samples themselves.

An odd sketch of all shingles, the *parity*, gives a guaranteed lower bound: two sets differ in at least as many
shingles as their parities do in bits. It prunes pairs just below the threshold that the samples cannot rule out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_count

from barloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    split_words,
    text_udf,
    whole_text,
)

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024
PARITY_BITS = 2048
# Allowed false negative rate of LSH banding for pairs exactly at the threshold; it is far lower for more similar pairs.
BANDING_MISS_RATE = 1e-5
# Tolerance of the sketch filter, in standard deviations of the similarity estimate at the threshold.
SKETCH_DEVIATIONS = 5
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def band_rows(threshold: float) -> int:
    """Return the most rows per band that keep the miss rate at the threshold within ``BANDING_MISS_RATE``."""
    feasible = [
        rows
        for rows in range(1, 17)
        if (1 - threshold**rows) ** (NUM_PERMUTATIONS // rows) <= BANDING_MISS_RATE
    ]
    return max(feasible, default=1)


def signature(text: Column | str, shingle_words: int, rows_per_band: int) -> Column:
    """Compute a shingle set's ``n_shingles``, 128-bit ``digest``, ``sketch``, ``parity`` and LSH ``bands``."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        samples = _min_hashes(sets, NUM_PERMUTATIONS)
        banded = samples[
            :, : NUM_PERMUTATIONS - NUM_PERMUTATIONS % rows_per_band
        ].reshape(len(sets), -1, rows_per_band)
        fields = {
            "n_shingles": pa.array(
                [len(shingle_set) for shingle_set in sets], pa.int64()
            ),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
                pa.binary(),
            ),
            "sketch": to_list_array(_odd_sketches(samples, SKETCH_BITS)),
            "parity": to_list_array(_odd_sketches(sets, PARITY_BITS)),
            "bands": to_list_array(banded.sum(axis=2).view(np.int64)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "n_shingles bigint, digest binary, sketch array<bigint>, parity array<bigint>, bands array<bigint>"
    return text_udf(compute_signatures, schema)(whole_text(text))


def min_hashes(text: Column | str, shingle_words: int, n_hashes: int) -> Column:
    """Return the first ``n_hashes`` MinHash samples of a text."""

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _min_hashes(shingle_sets(texts, shingle_words), n_hashes).view(np.int64)
        )

    return text_udf(compute_min_hashes, "array<bigint>")(whole_text(text))


def shingles(text: Column | str, shingle_words: int) -> Column:
    """Return the distinct shingles of a text as 64-bit hashes."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        return pa.array(
            [shingle_set.view(np.int64) for shingle_set in sets], pa.list_(pa.int64())
        )

    return text_udf(compute_shingles, "array<bigint>")(whole_text(text))


def jaccard(left: Column | str, right: Column | str, shingle_words: int) -> Column:
    """Return the Jaccard similarity of the full shingle sets of two texts, or 0 if both are empty."""

    def compute_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        similarities = []
        for left_set, right_set in zip(
            shingle_sets(left_texts, shingle_words),
            shingle_sets(right_texts, shingle_words),
        ):
            n_shared = len(np.intersect1d(left_set, right_set, assume_unique=True))
            similarities.append(
                n_shared / max(len(left_set) + len(right_set) - n_shared, 1)
            )
        return pa.array(similarities, pa.float64())

    return text_udf(compute_jaccard, "double")(whole_text(left), whole_text(right))


def sketch_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two odd sketches."""
    return sum(
        bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_BITS // 64)
    )


def estimated_similarity(distance: float) -> float:
    """Estimate the Jaccard similarity from a sketch distance."""
    bit_correlation = 1 - 2 * distance / SKETCH_BITS
    return (
        max(0.0, 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * math.log(bit_correlation))
        if bit_correlation > 0
        else 0.0
    )


def max_sketch_distance(threshold: float) -> int:
    """Return the largest sketch distance at which a pair may still reach the threshold."""
    lower_bound = threshold - SKETCH_DEVIATIONS * math.sqrt(
        threshold * (1 - threshold) / NUM_PERMUTATIONS
    )
    return max(
        distance
        for distance in range(SKETCH_BITS + 1)
        if estimated_similarity(distance) >= lower_bound
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle of all its words; one without words yields none.
    """
    vocabulary, indices, word_offsets = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[indices]
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = expand_ranges(word_offsets[:-1], n_shingles)
    ends = np.repeat(word_offsets[1:], n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = hashes * _ODD_MULTIPLIER + word_hashes.take(
            starts + offset, mode="clip"
        ) * (starts + offset < ends)
    return [
        _deduplicate_hashes(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(n_shingles))
    ]


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _min_hashes(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """For each set and permutation, return a 64-bit hash of the permutation id and the minimum permuted element."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    elements = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    permutation_ids = np.arange(1, n_hashes + 1, dtype=np.uint64)
    multipliers = _splitmix64(permutation_ids).astype(np.uint32) | np.uint32(1)
    minima = np.zeros((len(sets), n_hashes), np.uint64)
    minima[sizes > 0] = np.column_stack(
        [np.minimum.reduceat(elements * factor, starts) for factor in multipliers]
    )
    return _splitmix64(minima | permutation_ids << np.uint64(32))


def _odd_sketches(sets: Sequence[np.ndarray], n_bits: int) -> np.ndarray:
    set_indices = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    bit_indices = (_splitmix64(np.concatenate(sets)) % n_bits).astype(
        np.int64
    ) + set_indices * n_bits
    parities = np.bincount(bit_indices, minlength=len(sets) * n_bits) & 1
    return np.packbits(parities.astype(np.uint8)).view(np.int64).reshape(len(sets), -1)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
