"""Utilities for processing Arrow text batches with NumPy in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays are tens of times larger than their input text.
CHUNK_BYTES = 2**20
# Assumed per-row overhead, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64


def whole_text(column: Column | str = "text") -> Column:
    """Sanitise text for all operators: null becomes an empty string, and invalid UTF-8 bytes become U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_udf(func: Callable[..., pa.Array], result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of whole rows, each with about ``CHUNK_BYTES`` of text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        text_columns = [
            column
            for column in columns
            if column.type in (pa.string(), pa.large_string())
        ]
        sizes = sum(
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            for column in text_columns
        )
        return pa.concat_arrays(
            [
                func(*[column[rows] for column in columns])
                for rows in chunk_slices(sizes)
            ]
        )

    return arrow_udf(apply_in_chunks, result_type)


def chunk_slices(sizes: np.ndarray) -> list[slice]:
    """Split rows of the given byte sizes into slices that exceed ``CHUNK_BYTES`` by at most their last row."""
    chunk_ids = lengths_to_offsets(sizes + _ROW_BYTES)[:-1] // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def chunked(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split batches with ``chunk_slices``, using the byte lengths of a non-null column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(pc.binary_length(batch[column]).to_numpy())
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, ..., start + length - 1`` of every range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and the texts' offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(content: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy string array from UTF-8 bytes and 64-bit offsets. The inverse of ``byte_view``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index in it, and per-text word offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Stream the groups of a partition sorted by ``key``, without loading a whole group into memory."""

    def iter_slices() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch[key])
            for value, (start, end) in zip(
                encoded.values.to_pylist(), pairwise([0, *encoded.run_ends.to_pylist()])
            ):
                yield value, batch[start:end]

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(iter_slices(), itemgetter(0))
    )
