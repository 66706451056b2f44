"""An inverted index from token pairs to the documents that link them, stored as bit-sliced bitmaps.

Documents are grouped into blocks of 64, and a pair's bitmap stores only the 64-bit words of the blocks it occurs in.
Per-document link counts are encoded across *bit planes*: bit ``i`` of plane ``p`` is bit ``p`` of document ``i``'s
count (O'Neil and Quass 1997). The OR of the planes is the plain document bitmap.

Postings are stored by block rather than by pair. Frequent pairs are therefore partitioned like the documents and
cause no skew, and document scores can be computed from the postings without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, inline

from barloom.llm.batches import lengths_to_offsets, expand_ranges
from barloom.llm.token_groups import ID_BITS
from barloom.session import broadcast_value

BLOCK_DOCUMENTS = 64
POSTINGS = "array<struct<pair: bigint, planes: array<bigint>>>"
SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


def inverted(links: pa.LargeListArray) -> pa.ListArray:
    """Build the ``POSTINGS`` of each block from the links of consecutive documents."""
    starts = range(0, len(links), BLOCK_DOCUMENTS)
    blocks = [
        _build_block_postings(links[start : start + BLOCK_DOCUMENTS])
        for start in starts
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, blocks))), pa.concat_arrays(blocks)
    )


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Aggregate all blocks' ``postings`` into ``a_id, b_id, n_documents, n_links, is_best`` using popcounts.

    ``is_best`` is true if no pair with the same ``b_id`` has more links.
    """
    postings = blocks.select(inline("postings"))
    bitmap_sql = "aggregate(planes, 0L, (documents, plane) -> documents | plane)"
    link_count_sql = (
        "aggregate(reverse(planes), 0L, (total, plane) -> 2 * total + bit_count(plane))"
    )
    counts = postings.groupBy("pair").agg(
        expr(f"sum(bit_count({bitmap_sql})) AS n_documents"),
        expr(f"sum({link_count_sql}) AS n_links"),
    )
    decoded = counts.selectExpr(
        f"int(pair >> {ID_BITS}) a_id",
        f"int(pair % {2**ID_BITS}) b_id",
        "* EXCEPT (pair)",
    )
    return decoded.withColumn(
        "is_best", col("n_links") == F.max("n_links").over(Window.partitionBy("b_id"))
    )


def document_scores(pairs: DataFrame) -> Column:
    """Compute ``SCORE_COLUMNS`` for each of a block's 64 positions from its ``postings`` and the ``pair_counts``.

    The counts are small enough to broadcast. When two tokens end at the same offset, one is a suffix of the other, so
    the number of pairs is roughly bounded by the byte size of both vocabularies, regardless of corpus size.
    """
    counts = pairs.selectExpr(
        f"bigint(a_id) << {ID_BITS} | b_id AS pair", "bigint(is_best)", "n_links"
    ).toArrow()
    pair_keys, *metrics = (
        column.to_numpy() for column in counts.sort_by("pair").columns
    )
    lookup = broadcast_value(
        pairs.sparkSession, (pair_keys, np.array([np.ones_like(pair_keys), *metrics]))
    )

    def score(blocks: pa.Array) -> pa.Array:
        sums = np.hstack(
            [_score_block(postings.values, *lookup.value) for postings in blocks]
        )
        offsets = np.arange(len(blocks) + 1) * BLOCK_DOCUMENTS
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(sums), SCORE_COLUMNS)
        )

    return arrow_udf(
        score,
        f"array<struct<{', '.join(f'{name}: bigint' for name in SCORE_COLUMNS)}>>",
    )("postings")


def _build_block_postings(links: pa.LargeListArray) -> pa.StructArray:
    doc_indices = np.repeat(
        np.arange(len(links)), pc.list_value_length(links).to_numpy()
    )
    occurrences, counts = np.unique(
        links.flatten().to_numpy() * BLOCK_DOCUMENTS + doc_indices, return_counts=True
    )
    pairs, bit_positions = np.divmod(occurrences, BLOCK_DOCUMENTS)
    pair_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    plane_indices = np.arange(int(counts.max(initial=0)).bit_length())[:, None]
    planes = np.bitwise_or.reduceat(
        (counts >> plane_indices & 1) << bit_positions, pair_starts, axis=1
    )
    is_needed = np.maximum.reduceat(counts, pair_starts) >> plane_indices > 0
    plane_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(is_needed.sum(axis=0)), planes.T[is_needed.T]
    )
    return pa.StructArray.from_arrays(
        [pa.array(pairs[pair_starts]), plane_lists], ["pair", "planes"]
    )


def _score_block(
    postings: pa.StructArray, pair_keys: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    pairs, planes = postings.flatten()
    n_planes = pc.list_value_length(planes).to_numpy()
    bit_weights = weights[
        :, pair_keys.searchsorted(pairs.to_numpy()).repeat(n_planes)
    ] << expand_ranges(0, n_planes)
    bits = np.unpackbits(planes.flatten().to_numpy().view(np.uint8), bitorder="little")
    return np.einsum("sw,wd->sd", bit_weights, bits.reshape(-1, BLOCK_DOCUMENTS))
