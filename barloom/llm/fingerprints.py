"""Document fingerprints from prefix polynomial hashes (Karp and Rabin 1987).

The prefix hashes of a text give the hash of any span in constant time. Two spans can therefore be compared without
scanning them, and a binary search finds the longest common extension of two texts from any two positions.

A fingerprint holds the text's length, its full hash, and truncated hashes ("marks") of its prefixes and suffixes at
a fixed series of lengths. The same binary search over the marks estimates similarity without the original texts.

Positions are zero-based code point offsets, and null text is treated as empty. All functions are row-wise and need
no shuffle. Equal spans always compare equal; unequal spans collide with a probability of about 2**-64 on
non-adversarial input.
"""

from __future__ import annotations

from base64 import b64encode
from bisect import bisect_left
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from barloom.llm.batches import (
    byte_view,
    lengths_to_offsets,
    expand_ranges,
    text_udf,
    whole_text,
)

# The two largest primes below 2**32, so that a product of residues fits in 64 bits, each with an arbitrary base.
HASH_PARAMS = ((4_294_967_291, 2_654_435_761), (4_294_967_279, 2_246_822_519))
# The prefix and suffix lengths hashed in a fingerprint: 1 to 16, and then eight steps per doubling.
LENGTH_STEPS = np.array(
    [
        *range(1, 8),
        *[step << doublings for doublings in range(28) for step in range(8, 16)],
    ]
)
# A mark is a hash truncated to 3 bytes, or 4 base64 characters.
_MARK_BYTES, _MARK_CHARS = 3, 4
_LOW_EXPONENTS = 1024


class PrefixHashes:
    """Prefix hash arrays over a concatenated batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._firsts = lengths_to_offsets(self.lengths)[:-1]
        # Add 1 to each code point so that trailing U+0000 characters affect the hash.
        symbols = np.frombuffer(
            byte_view(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ) + np.uint64(1)
        self._prefixes = [
            _prefix_sums(symbols, base, prime) for prime, base in HASH_PARAMS
        ]
        self._inverses = [
            _power_tables(pow(base, -1, prime), prime, len(symbols))
            for prime, base in HASH_PARAMS
        ]

    def span(
        self,
        starts: np.ndarray | int,
        lengths: np.ndarray,
        rows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return the position-independent 64-bit hash of one span per text, or per text selected by ``rows``."""
        offsets = self._firsts[rows] + starts
        combined = np.uint64(0)
        for (prime, _), prefixes, (high, low) in zip(
            HASH_PARAMS, self._prefixes, self._inverses
        ):
            shift = (
                high[offsets // _LOW_EXPONENTS] * low[offsets % _LOW_EXPONENTS] % prime
            )
            residue = (
                (prefixes[offsets + lengths] - prefixes[offsets])
                % prime
                * shift
                % prime
            )
            combined = combined << np.uint64(32) | residue
        return combined

    def fingerprints(self) -> pa.Array:
        """Return ``length:hash:prefix marks:suffix marks`` for each text, with length and hash in hexadecimal."""
        n_marks = LENGTH_STEPS.searchsorted(self.lengths, "right")
        rows = np.repeat(np.arange(len(n_marks)), n_marks)
        sizes = LENGTH_STEPS[expand_ranges(0, n_marks)]
        prefixes, suffixes = (
            b64encode(
                hashes.view(np.uint8).reshape(-1, 8)[:, :_MARK_BYTES].tobytes()
            ).decode()
            for hashes in (
                self.span(0, sizes, rows),
                self.span(self.lengths[rows] - sizes, sizes, rows),
            )
        )
        mark_slices = (
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(n_marks * _MARK_CHARS).tolist())
        )
        parts = zip(
            self.lengths.tolist(), self.span(0, self.lengths).tolist(), mark_slices
        )
        return pa.array(
            [
                f"{size:x}:{digest:016x}:{prefixes[span]}:{suffixes[span]}"
                for size, digest, span in parts
            ]
        )


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic fingerprint string whose size is logarithmic in the text length."""
    return fingerprints(text)[0]


def fingerprints(*texts: Column | str) -> Column:
    """Return an array with the ``fingerprint`` of each text column. Duplicate texts in a batch are hashed once."""

    def fingerprint_batch(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        indices = encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        values = PrefixHashes(encoded.dictionary).fingerprints().take(indices)
        return pa.ListArray.from_arrays(
            range(0, len(indices) + 1, len(columns)), values
        )

    return text_udf(fingerprint_batch, "array<string>")(*map(whole_text, texts))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by the common prefix and suffix.

    The result is 1 if and only if the texts are equal, and otherwise at least 8/9 of the ``compare_texts`` score.
    Returns null if either input is null.
    """

    def estimate_similarity(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        return pa.array(
            [None if None in pair else _similarity(*pair) for pair in pairs],
            pa.float64(),
        )

    return arrow_udf(estimate_similarity, "double")(left, right)


def compare_texts(text: Column | str, other: Column | str) -> Column:
    """Return a struct of ``fingerprint, other_fingerprint, common_prefix, common_suffix, likeness``.

    The common suffix never overlaps the common prefix, and the texts differ only between the two. ``likeness`` is
    the fraction of the longer text that they cover: 1 if and only if the texts are equal, including empty texts.
    This detects truncations, continuations and single edits; use ``near_duplicates`` for scattered edits.
    """

    def compare_batch(texts: pa.Array, others: pa.Array) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(others)
        min_length = np.minimum(left.lengths, right.lengths)
        max_length = np.maximum(left.lengths, right.lengths)
        prefix = _longest_match_length(
            min_length, lambda size: left.span(0, size) == right.span(0, size)
        )
        suffix = _longest_match_length(
            min_length - prefix,
            lambda size: left.span(left.lengths - size, size)
            == right.span(right.lengths - size, size),
        )
        similarity = np.where(
            max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
        )
        return pa.StructArray.from_arrays(
            [left.fingerprints(), right.fingerprints(), prefix, suffix, similarity],
            [
                "fingerprint",
                "other_fingerprint",
                "common_prefix",
                "common_suffix",
                "likeness",
            ],
        )

    schema = "fingerprint string, other_fingerprint string, common_prefix bigint, common_suffix bigint, likeness double"
    return text_udf(compare_batch, schema)(whole_text(text), whole_text(other))


def common_extension(
    text: Column | str, start: Column, other: Column | str, other_start: Column
) -> Column:
    """Return the match length in code points from the given positions, or 0 if either is null or out of bounds."""

    def extend(
        texts: pa.Array, starts: pa.Array, others: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(others)
        left_pos = _clamp_positions(starts, left.lengths)
        right_pos = _clamp_positions(other_starts, right.lengths)
        limit = np.minimum(left.lengths - left_pos, right.lengths - right_pos)
        return pa.array(
            _longest_match_length(
                limit, lambda n: left.span(left_pos, n) == right.span(right_pos, n)
            )
        )

    return text_udf(extend, "bigint")(
        whole_text(text),
        start.cast("long"),
        whole_text(other),
        other_start.cast("long"),
    )


def spans_equal(
    text: Column | str,
    start: Column,
    other: Column | str,
    other_start: Column,
    length: Column,
) -> Column:
    """Return whether the texts match for ``length`` code points from the given positions. Empty spans are equal."""
    return coalesce(
        common_extension(text, start, other, other_start) >= length, lit(False)
    )


def _similarity(left: str, right: str) -> float:
    def match_length(left_marks: str, right_marks: str) -> int:
        def differs_at(offset: int) -> bool:
            return (
                left_marks[offset : offset + _MARK_CHARS]
                != right_marks[offset : offset + _MARK_CHARS]
            )

        n_equal = bisect_left(
            range(0, min(len(left_marks), len(right_marks)), _MARK_CHARS),
            True,
            key=differs_at,
        )
        return int(LENGTH_STEPS[n_equal - 1]) if n_equal else 0

    if left == right:
        return 1.0
    lengths, _, prefixes, suffixes = zip(left.split(":"), right.split(":"))
    min_length, max_length = sorted(int(length, 16) for length in lengths)
    return (
        min(
            match_length(*prefixes) + match_length(*suffixes),
            min_length,
            max_length - 1,
        )
        / max_length
    )


def _longest_match_length(
    upper: np.ndarray, matches: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run a vectorized binary search for each row's greatest length, up to ``upper``, where ``matches`` is true."""
    lower = np.zeros_like(upper)
    while (lower < upper).any():
        middle = (lower + upper + 1) // 2
        is_match = matches(middle)
        lower = np.where(is_match, middle, lower)
        upper = np.where(is_match, upper, middle - 1)
    return lower


def _clamp_positions(positions: pa.Array, lengths: np.ndarray) -> np.ndarray:
    positions = positions.fill_null(-1).to_numpy()
    return np.where(positions < 0, lengths, np.minimum(positions, lengths))


def _prefix_sums(symbols: np.ndarray, base: int, prime: int) -> np.ndarray:
    """Return cumulative sums of ``symbol * base ** position % prime``. Up to 2**32 terms fit without overflow."""
    powers = (
        np.outer(*_power_tables(base, prime, len(symbols))).ravel()[: len(symbols)]
        % prime
    )
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers % prime, out=sums[1:])
    return sums


def _power_tables(base: int, prime: int, max_exp: int) -> tuple[np.ndarray, np.ndarray]:
    """Build two small lookup tables whose products give the powers of ``base`` modulo ``prime``, up to ``max_exp``."""

    def powers(factor: int, count: int) -> np.ndarray:
        table = np.ones(1, np.uint64)
        while len(table) < count:
            table = np.concatenate(
                [table, table * pow(factor, len(table), prime) % prime]
            )
        return table[:count]

    return powers(
        pow(base, _LOW_EXPONENTS, prime), max_exp // _LOW_EXPONENTS + 1
    ), powers(base, _LOW_EXPONENTS)
