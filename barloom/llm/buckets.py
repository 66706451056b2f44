"""Generate candidate pairs from buckets of any size, without enumerating all pairs in a bucket.

Members are rows of ``bucket, set_id``. The first pass pairs each member with a pivot, which connects a duplicate
cluster with a linear number of pairs. The second pass compares the members that are still unconnected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from barloom.llm.batches import to_matrix, iter_groups
from barloom.llm.minhash import max_sketch_distance, shingles, sketch_distance
from barloom.operators.joins import lookup_join
from barloom.sources.scratch import materialize

# Absorbs floating-point error in bounds that are integers in exact arithmetic.
_TOLERANCE = 1e-6
_TILE_NUMERIC_COLUMNS = (
    "block",
    "partner",
    "set_id",
    "component",
    "n_shingles",
    "rarer",
)


def find_shared_buckets(members: DataFrame) -> DataFrame:
    """Drop singleton buckets and add the bucket size as ``crowd``."""
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return lookup_join(members, bucket_sizes, "bucket")


def find_pivot_pairs(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Pair the members of shared buckets with their pivots, and keep the pairs whose odd sketches are close.

    The pivot is the member whose buckets have the largest total size. In a cluster of near-duplicates that is the
    least edited document, which is the most likely to be similar to all the others.
    """
    pivot_scores = members.groupBy("set_id").agg(F.sum("crowd").alias("company"))
    pivot_id = F.max(struct("company", "set_id"))["set_id"]
    pivots = (
        members.join(pivot_scores, "set_id")
        .groupBy("bucket")
        .agg(pivot_id.alias("other_id"))
    )
    pairs = (
        lookup_join(members, pivots, "bucket")
        .filter("set_id != other_id")
        .select("set_id", "other_id")
        .distinct()
    )
    sketches = sets.select("set_id", "sketch")
    with_sketches = pairs.join(sketches, "set_id").join(
        sketches.toDF("other_id", "other_sketch"), "other_id"
    )
    is_close = sketch_distance(
        col("sketch"), col("other_sketch")
    ) <= max_sketch_distance(threshold)
    return with_sketches.filter(is_close).select("set_id", "other_id")


def find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple connected components.

    A bucket's largest component is its core, with ``n_core`` members. The other ``n_strays`` members are flagged
    with ``is_stray``.
    """
    assigned = members.join(components.toDF("set_id", "component"), "set_id", "left")
    assigned = assigned.withColumn("component", coalesce("component", "set_id"))
    component_sizes = assigned.groupBy("bucket", "component").agg(
        count("*").alias("size")
    )
    cores = component_sizes.groupBy("bucket").agg(
        F.max(struct("size", "component"))["component"].alias("core"),
        F.max("size").alias("n_core"),
        (F.sum("size") - F.max("size")).alias("n_strays"),
    )
    unresolved = lookup_join(assigned, cores.filter("n_strays > 0"), "bucket")
    return unresolved.withColumn("is_stray", col("component") != col("core")).drop(
        "core"
    )


def build_prefix_filter_buckets(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Build exact buckets for documents in oversized LSH buckets, using prefix filtering (Xiao et al. 2008).

    With shingles sorted by ascending frequency, two similar sets share a shingle within the first ``1 - threshold``
    of each. Boilerplate shared by many documents sorts last, so it no longer generates candidates. ``rarer`` is the
    number of shingles in a set that sort before the bucket's shingle.
    """
    sets = texts.select(
        col("doc_id").alias("set_id"), shingles("text", shingle_words).alias("shingles")
    )
    members = materialize(sets).select(
        "set_id", F.size("shingles").alias("size"), expr("explode(shingles) bucket")
    )
    reverse_rank = "row_number() OVER (PARTITION BY set_id ORDER BY crowd DESC, bucket)"
    ranked = find_shared_buckets(members).withColumn(
        "rarer", expr(f"size - {reverse_rank}")
    )
    return ranked.filter(
        col("rarer") <= col("size") * (1 - threshold) + _TOLERANCE
    ).drop("size")


def find_non_core_pairs(
    unresolved: DataFrame, sets: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Compare each non-core member's odd sketch with the rest of its bucket, and return close, unconnected pairs.

    Core and non-core members are hashed into separate blocks of about ``block_rows``, and a task holds one tile (a
    pair of blocks) at a time. Core blocks are never compared with each other, so the cost of a large duplicate
    cluster is linear in its size.
    """
    non_core_blocks, core_blocks = (
        ceil(col(name) / block_rows) for name in ("n_strays", "n_core")
    )
    salt = xxhash64("set_id")
    is_non_core = col("is_stray")
    block = when(is_non_core, pmod(salt, non_core_blocks)).otherwise(
        non_core_blocks + pmod(salt, core_blocks)
    )
    last_partner = non_core_blocks + when(is_non_core, core_blocks).otherwise(0) - 1
    tile = concat_ws(
        ":", "bucket", least("block", "partner"), greatest("block", "partner")
    )
    tiled = (
        unresolved.join(
            sets.select("set_id", "n_shingles", "sketch", "parity"), "set_id"
        )
        .withColumns(
            {"block": block, "partner": explode(sequence(lit(0), last_partner))}
        )
        .select(tile.alias("tile"), *_TILE_NUMERIC_COLUMNS, "sketch", "parity")
    )
    max_distance = max_sketch_distance(threshold)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, slices in iter_groups(batches, "tile"):
            pairs = _find_close_pairs(
                pa.concat_batches(list(slices)), threshold, max_distance
            )
            if pairs.size:
                yield pa.record_batch(
                    {"set_id": pairs.max(axis=0), "other_id": pairs.min(axis=0)}
                )

    partitioned = tiled.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        compare_tiles, "set_id bigint, other_id bigint"
    ).distinct()


def _find_close_pairs(
    tile: pa.RecordBatch, threshold: float, max_distance: int
) -> np.ndarray:
    block, partner, ids, component, size, n_rarer = (
        tile[name].to_numpy() for name in _TILE_NUMERIC_COLUMNS
    )
    within_block = (block == partner)[:, None] & (ids[:, None] < ids)
    pairs = np.array(
        np.nonzero(
            (within_block | (block[:, None] < block))
            & (component[:, None] != component)
        )
    )

    def hamming_distance(name: str) -> np.ndarray:
        left, right = to_matrix(tile[name]).view(np.uint64)[pairs]
        return np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)

    def meets_threshold(overlap: np.ndarray) -> np.ndarray:
        return overlap + _TOLERANCE >= threshold * (size[pairs].sum(axis=0) - overlap)

    # Positional filter: in the first bucket that two sets have in common, none of their rarer shingles overlap.
    pairs = pairs[:, meets_threshold((size - n_rarer)[pairs].min(axis=0))]
    pairs = pairs[:, hamming_distance("sketch") <= max_distance]
    pairs = pairs[
        :, meets_threshold((size[pairs].sum(axis=0) - hamming_distance("parity")) / 2)
    ]
    return ids[pairs]
