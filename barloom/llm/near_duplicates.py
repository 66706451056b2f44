"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches and verified on full shingle sets.

Documents with identical shingle sets are deduplicated first. Texts are shuffled only for pairs that pass the sketch
filter, and neither duplicate groups nor buckets are ever expanded into all their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from barloom.llm.buckets import (
    find_pivot_pairs,
    build_prefix_filter_buckets,
    find_shared_buckets,
    find_non_core_pairs,
    find_unresolved_buckets,
)
from barloom.llm.components import connected_components
from barloom.llm.minhash import band_rows, jaccard, signature
from barloom.llm.tables import filter_by_ids
from barloom.operators.joins import lookup_join
from barloom.sources.scratch import materialize

BLOCK_ROWS = 256


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate documents into connected components: ``doc_id, n_shingles, component_id, kept``.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at least ``threshold``.
    ``component_id`` is the smallest ``doc_id`` in the component, and that document is marked ``kept``. There are no
    false positive edges. Banding and sketch filtering each miss about one in 100,000 edges exactly at the threshold,
    and fewer above it. ``block_rows`` limits how many rows a task compares at once and only affects the query plan.

    Texts are never truncated, and one with fewer than ``shingle_words`` words has one shingle. Texts that are null or
    have no words have no shingles, match nothing and are kept. Every input row yields an output row based on its own
    text, even with a null or duplicate ``doc_id``; null ids sort last. Other columns are ignored, and empty input
    gives an empty result.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    if _has_unique_ids(texts):
        components = _find_components(texts, shingle_words, threshold, block_rows)
    else:
        rows = _assign_surrogate_ids(texts)
        members = _find_components(
            rows.select("doc_id", "document.text"), shingle_words, threshold, block_rows
        )
        members = materialize(
            members.join(
                rows.selectExpr("doc_id", "document.doc_id AS given_id"), "doc_id"
            )
        )
        min_ids = members.groupBy("component_id").agg(
            F.min("given_id").alias("least_id")
        )
        with_min_ids = lookup_join(members, min_ids, "component_id")
        components = with_min_ids.selectExpr(
            "given_id AS doc_id", "n_shingles", "least_id AS component_id"
        )
    return components.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each ``near_duplicates`` component, preserving all columns.

    Ties between duplicate or null ids are broken by a hash of the row's columns.
    """
    if _has_unique_ids(documents):
        texts = documents.select(col("doc_id").cast("long"), "text")
        duplicates = _find_components(
            texts, shingle_words, threshold, BLOCK_ROWS
        ).filter("doc_id != component_id")
        rows = documents.select("doc_id", struct("*").alias("document"))
        return filter_by_ids(rows, duplicates.select("doc_id"), "left_anti").select(
            "document.*"
        )
    rows = _assign_surrogate_ids(documents)
    members = _find_components(
        rows.select("doc_id", "document.text"), shingle_words, threshold, BLOCK_ROWS
    )
    precedence = "struct(document.doc_id IS NULL, document.doc_id AS given_id, xxhash64(string(document)), doc_id)"
    ranked = members.join(
        rows.selectExpr("doc_id", f"{precedence} AS precedence"), "doc_id"
    )
    representatives = ranked.groupBy("component_id").agg(
        min_by("doc_id", "precedence").alias("doc_id")
    )
    return filter_by_ids(rows, representatives.select("doc_id")).select("document.*")


def _has_unique_ids(documents: DataFrame) -> bool:
    return (
        documents.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .isEmpty()
    )


def _assign_surrogate_ids(documents: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct with a unique ``doc_id``, materialized so retries cannot change ids."""
    return materialize(
        documents.select(
            monotonically_increasing_id().alias("doc_id"), expr("struct(*) document")
        )
    )


def _find_components(
    texts: DataFrame, shingle_words: int, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each text. Ids must be unique."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    signatures = texts.select(
        "doc_id",
        signature("text", shingle_words, band_rows(threshold)).alias("signature"),
    )
    signatures = materialize(signatures.select("doc_id", "signature.*"))
    aggregations = [
        first(name).alias(name) for name in ("n_shingles", "sketch", "parity", "bands")
    ]
    sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), *aggregations)
    )
    sets = materialize(sets)

    components = _find_set_components(
        sets, texts, shingle_words, threshold, block_rows
    ).toDF("set_id", "component")
    digest_components = sets.select("digest", "set_id").join(
        components, "set_id", "left"
    )
    component_id = coalesce("component", "set_id", "doc_id").alias("component_id")
    return signatures.join(digest_components, "digest", "left").select(
        "doc_id", "n_shingles", component_id
    )


def _find_set_components(
    sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs)
        if pairs.isEmpty():
            return pairs
        pair_texts = materialize(
            filter_by_ids(texts, pairs.select(explode(array("set_id", "other_id"))))
        )
        joined = pairs.join(pair_texts.toDF("set_id", "text"), "set_id").join(
            pair_texts.toDF("other_id", "other_text"), "other_id"
        )
        return materialize(
            joined.filter(
                jaccard("text", "other_text", shingle_words) >= threshold
            ).select(pairs.columns)
        )

    bucket_members = materialize(
        find_shared_buckets(sets.select("set_id", explode("bands").alias("bucket")))
    )
    components = connected_components(
        verify_pairs(find_pivot_pairs(bucket_members, sets, threshold))
    )

    unresolved = materialize(
        find_unresolved_buckets(bucket_members, components)
    ).withColumn("rarer", lit(0))
    # Comparing non-core members pairwise is quadratic, so replace oversized buckets with finer prefix-filter buckets.
    is_oversized = col("n_strays") > block_rows
    if not unresolved.filter(is_oversized).isEmpty():
        texts_to_rebucket = filter_by_ids(
            texts, unresolved.filter(is_oversized).select("set_id")
        )
        prefix_buckets = materialize(
            build_prefix_filter_buckets(texts_to_rebucket, shingle_words, threshold)
        )
        unresolved = unresolved.filter(~is_oversized).unionByName(
            find_unresolved_buckets(prefix_buckets, components)
        )
    edges = verify_pairs(find_non_core_pairs(unresolved, sets, threshold, block_rows))
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )
