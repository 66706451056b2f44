"""Ranked lexical search: integer BM25 scoring with exact top-k retrieval by the Best Position Algorithm.

The index is partitioned by document, so frequent terms cause no skew, and neither texts nor postings are shuffled.
A single pass counts the query terms in every document. After the corpus statistics are aggregated, each task builds
an inverted index of impact lists for one shard at a time and searches it, keeping a running top-k across shards.
Only these per-task top-k results are merged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, octet_length, row_number

from barloom.llm.batches import to_string_array, byte_view, chunked, whole_text
from barloom.llm.best_position import ImpactLists, TopKDocuments
from barloom.operators.ordered import accumulate, running_sum
from barloom.operators.slices import Ordering
from barloom.session import broadcast_value, run_concurrently
from barloom.sources.reports import no_rows
from barloom.sources.scratch import materialize

# BM25 parameters: k1 scaled by 10 and b scaled by 100.
K1, B = 12, 25
# Byte lookup table that maps term separators (non-alphanumeric ASCII) to a space, and A-Z to a-z.
_TERM_BYTES = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)
_RESULT_FIELDS = "query_id bigint, rank int, doc_id bigint, score bigint"


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    block_bytes: int = 2**20,
    shard_postings: int = 2**21,
) -> DataFrame:
    """Return the top ``k`` documents for each query's ``text`` as ``query_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Let N be the number of
    documents with at least one term and L their total term count. A term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). In a document of n terms where its frequency is tf, its impact is
    10^9 tf div (1000 tf + K1 m), where m = 100 - B + (B n N div L). The score is the sum of weight times impact over
    the query's terms, including repeats. Only positive scores are ranked, with ties broken by ascending ``doc_id``.

    Queries are broadcast in blocks that exceed ``block_bytes`` by at most one text, and each block scans the documents
    once. A task holds about ``shard_postings`` postings in memory at a time. Neither setting affects the result.

    Texts are never truncated. Null and empty texts have no terms: such queries match nothing, and such documents are
    excluded from the statistics. Document rows with duplicate ids all count; a row with a null id contributes to the
    statistics but is never returned. Identical query rows are deduplicated, while different texts with the same id are
    searched separately. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for")
    texts = documents.select(col("doc_id").cast("long"), whole_text().alias("text"))
    results = [
        _search_block(texts, block, k, shard_postings)
        for block in _iter_query_blocks(queries, block_bytes)
    ]
    return reduce(
        DataFrame.union, results or [no_rows(documents.sparkSession, _RESULT_FIELDS)]
    )


def _iter_query_blocks(
    queries: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    distinct_queries = queries.select(
        col("query_id").cast("long"), whole_text().alias("text")
    ).distinct()
    hashed = materialize(
        distinct_queries.selectExpr("*", "0 AS everything", "xxhash64(*) AS draw")
    )
    bucketed = accumulate(
        hashed,
        Ordering(("everything",), ("draw",)),
        end=running_sum(octet_length("text") + 1),
    )
    bucketed = bucketed.selectExpr(
        "query_id", "text", f"end div {block_bytes} AS block"
    )
    for (block_id,) in bucketed.select("block").distinct().collect():
        yield pa.concat_batches(
            bucketed.filter(col("block") == block_id).toArrow().to_batches()
        )


def _search_block(
    texts: DataFrame, block: pa.RecordBatch, k: int, shard_postings: int
) -> DataFrame:
    spark = texts.sparkSession
    vocabulary = pc.unique(_terms(block["text"])[0])
    postings = _build_postings(texts, vocabulary)
    (n_documents, total_terms), doc_freqs = run_concurrently(
        spark,
        postings.agg(count("*"), F.sum("n_terms")).first,
        postings.select(explode("terms").alias("term")).groupBy("term").count().collect,
    )
    idf = np.zeros(len(vocabulary), np.int64)
    for term_id, doc_freq in doc_freqs:
        idf[term_id] = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1))
        )
    _, offsets, term_ids, counts = _count_terms(block["text"], vocabulary)
    queries_bc = broadcast_value(
        spark,
        (block["query_id"], offsets, term_ids, counts * idf[term_ids], len(vocabulary)),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _search_shards(
            _iter_shards(batches, shard_postings), *queries_bc.value, k
        )

    norm = f"{100 - B} + {B} * CAST(n_terms AS decimal(19)) * {n_documents}L div {total_terms or 1}L AS norm"
    candidates = postings.filter("doc_id IS NOT NULL AND size(terms) > 0").selectExpr(
        "doc_id", norm, "terms", "counts"
    )
    local_top_k = candidates.mapInArrow(
        search_partition,
        "query_no bigint, query_id bigint, doc_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "doc_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def _build_postings(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return ``n_terms``, the matching vocabulary ``terms`` and their ``counts`` for each document with any term."""
    vocabulary_bc = broadcast_value(texts.sparkSession, vocabulary)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunked(batches, "text"):
            n_terms, offsets, *columns = _count_terms(
                chunk["text"], vocabulary_bc.value
            )
            terms, counts = (
                pa.ListArray.from_arrays(offsets, column.astype(np.int32))
                for column in columns
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_terms": n_terms,
                    "terms": terms,
                    "counts": counts,
                }
            )

    postings = texts.mapInArrow(
        count_partition_terms,
        "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>",
    )
    return materialize(postings.filter("n_terms > 0"))


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts, returning the flattened terms and the text index of each term."""
    content, offsets = byte_view(texts)
    tokens = pc.ascii_split_whitespace(to_string_array(_TERM_BYTES[content], offsets))
    is_term = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_term),
        pc.list_parent_indices(tokens).to_numpy()[is_term],
    )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's term count, then its vocabulary term frequencies in CSR form: offsets, term ids, counts."""
    terms, text_idx = _terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    postings, counts = np.unique(
        (text_idx * len(vocabulary) + term_ids)[term_ids >= 0], return_counts=True
    )
    row_idx, term_ids = np.divmod(postings, max(1, len(vocabulary)))
    return (
        np.bincount(text_idx, minlength=len(texts)),
        row_idx.searchsorted(np.arange(len(texts) + 1)),
        term_ids,
        counts,
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_postings: int
) -> Iterator[pa.RecordBatch]:
    """Yield shards of consecutive documents that exceed ``shard_postings`` by at most the last document's postings."""
    buffer, remaining = [], shard_postings
    for batch in batches:
        while len(batch):
            cum_postings = np.cumsum(pc.list_value_length(batch["terms"]).to_numpy())
            n_rows = min(len(batch), int(cum_postings.searchsorted(remaining)) + 1)
            buffer = [*buffer, batch[:n_rows]]
            remaining = remaining - cum_postings[n_rows - 1]
            batch = batch[n_rows:]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], shard_postings
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shards(
    shards: Iterator[pa.RecordBatch],
    query_ids: pa.Array,
    offsets: np.ndarray,
    query_terms: np.ndarray,
    weights: np.ndarray,
    vocabulary_size: int,
    k: int,
) -> pa.RecordBatch:
    results = [TopKDocuments(k) for _ in range(len(query_ids))]
    for shard in shards:
        sizes = pc.list_value_length(shard["terms"]).to_numpy()
        doc_terms, counts = (
            shard[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        impacts = (
            10**9
            * counts
            // (1000 * counts + K1 * np.repeat(shard["norm"].to_numpy(), sizes))
        )
        impact_lists = ImpactLists(
            shard["doc_id"].to_numpy(), sizes, doc_terms, impacts, vocabulary_size
        )
        for top_k, (start, end) in zip(results, pairwise(offsets)):
            impact_lists.search(query_terms[start:end], weights[start:end], top_k)
    query_idx = np.repeat(
        np.arange(len(results)), [len(top_k.ids) for top_k in results]
    )
    ids, scores = np.concatenate(
        [(top_k.ids, top_k.scores) for top_k in results], axis=1
    )
    return pa.record_batch(
        {
            "query_no": query_idx,
            "query_id": query_ids.take(query_idx),
            "doc_id": ids,
            "score": scores,
        }
    )
