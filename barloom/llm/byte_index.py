"""Hamming distance search over 64-bit fingerprints, using a byte-position inverted index with a count filter.

Fingerprints within ``d`` bits of each other match in at least ``8 - d`` of their eight bytes. The index keeps a
posting list per (position, byte), and only pairs that share at least that many posting lists are verified.

Over a whole corpus each posting list would hold 1/256 of all fingerprints, so the index is sharded into *cells*:
groups of fingerprints that are equal under a bit mask. The positions outside a mask are split into ``d + 1`` parts,
each of which gives a finer mask, and a close pair must match on at least one. Oversized cells are split recursively,
which loses no pairs and bounds every posting list, regardless of the size of the corpus or of a near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from barloom.llm.batches import chunk_slices, expand_ranges
from barloom.operators.joins import lookup_join
from barloom.sources.scratch import materialize

MAX_CELL_ROWS = 512
FINGERPRINT_BYTES = 8


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return ``one, other`` edges that connect the distinct ``fingerprint`` values exactly as all close pairs would.

    Each cell emits fewer edges than it has members, regardless of how many of its pairs are close.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES or cell_rows < 2**max_distance:
        raise ValueError(
            "The distance must lie from 0 to 7 bits, and a cell must hold 2 ** distance fingerprints"
        )
    cells = _build_cells(fingerprints.select("fingerprint"), max_distance, cell_rows)
    return cells.mapInArrow(
        partial(_iter_edges, max_distance), "one bigint, other bigint"
    )


def find_close_pairs(
    members: np.ndarray, cell_ids: np.ndarray, masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return close pairs within cells as two rows of indices into ``members``. ``cell_ids`` maps members to cells."""
    min_matches = FINGERPRINT_BYTES - max_distance
    is_fixed = _to_byte_matrix(masks) == 0xFF
    # Skip indexing bytes shared by the whole cell, as long as a close pair must still share one posting list.
    is_skipped = is_fixed & (is_fixed.cumsum(axis=1) < min_matches)
    postings, positions = np.nonzero(~is_skipped[cell_ids])
    keys = (cell_ids[postings] * FINGERPRINT_BYTES + positions) * 256 + _to_byte_matrix(
        members
    )[postings, positions]
    order = np.argsort(keys, kind="stable")
    keys, postings, next_indices = (
        keys[order],
        postings[order],
        np.arange(1, len(keys) + 1),
    )
    n_remaining = keys.searchsorted(keys, "right") - next_indices
    pair_ids = (
        np.repeat(postings, n_remaining) * len(members)
        + postings[expand_ranges(next_indices, n_remaining)]
    )
    unique_pair_ids, match_counts = np.unique(pair_ids, return_counts=True)
    pairs = np.array(np.divmod(unique_pair_ids, len(members)))
    pairs = pairs[
        :, match_counts + is_skipped.sum(axis=1)[cell_ids[pairs[0]]] >= min_matches
    ]
    return pairs[
        :,
        np.bitwise_count((members[pairs[0]] ^ members[pairs[1]]).view(np.uint64))
        <= max_distance,
    ]


def _build_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Build ``mask, members`` cells of 2 to ``cell_rows`` fingerprints, such that every close pair shares a cell."""
    oversized, masks, cells = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        split = oversized.select(
            "fingerprint", explode(_refine_masks(masks, max_distance)).alias("mask")
        )
        split = (split.distinct() if cells else split).withColumn(
            "fixed", expr("fingerprint & mask")
        )
        sized = materialize(
            lookup_join(
                split,
                split.groupBy("mask", "fixed").count().filter("count > 1"),
                ["mask", "fixed"],
            )
        )
        oversized, small = sized.filter(f"count > {cell_rows}"), sized.filter(
            f"count <= {cell_rows}"
        )
        cells.append(
            small.groupBy("mask", "fixed").agg(
                collect_list("fingerprint").alias("members")
            )
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    return reduce(DataFrame.union, cells).select("mask", "members")


def _refine_masks(masks: list[int], max_distance: int) -> Column:
    """Split each row's ``mask`` into finer masks: by whole bytes while enough remain, and then by bits."""

    def split_mask(mask: int) -> Column:
        free_bits = np.int64(0xFF) << np.arange(0, 64, 8) & ~mask
        if np.count_nonzero(free_bits) <= max_distance:
            free_bits = np.int64(1) << np.arange(64) & ~mask
        parts = np.array_split(free_bits[free_bits != 0], max_distance + 1)
        return lit([mask | int(np.bitwise_or.reduce(part)) for part in parts]).cast(
            "array<bigint>"
        )

    return map_from_arrays(
        lit(masks).cast("array<bigint>"), array(*map(split_mask, masks))
    )[col("mask")]


def _iter_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
        for rows in chunk_slices(sizes**2):
            members = batch["members"][rows].flatten().to_numpy()
            masks = batch["mask"][rows].to_numpy()
            pairs = find_close_pairs(
                members,
                np.repeat(np.arange(len(masks)), sizes[rows]),
                masks,
                max_distance,
            )
            roots = members[_find_roots(pairs, len(members))]
            yield pa.record_batch(
                {"one": members[members != roots], "other": roots[members != roots]}
            )


def _find_roots(pairs: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's connected component, with ``pairs`` as the edges."""
    roots = np.arange(n_nodes)
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
    return roots


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
