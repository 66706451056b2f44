"""Cross-tokenizer alignment: map tokens between two vocabularies and measure how reliable each mapping is.

Distilling a model into one with a different tokenizer requires both: the token groups that cover the same bytes in
each document, and corpus-wide counts of how often each pair of ids ends at the same byte offset. Texts are tokenised
once and never shuffled. Only per-pair sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, size, transform

from barloom.llm.batches import chunked, whole_text
from barloom.llm.pair_bitmaps import (
    BLOCK_DOCUMENTS,
    POSTINGS,
    SCORE_COLUMNS,
    document_scores,
    inverted,
    pair_counts,
)
from barloom.llm.token_groups import TextAligner, TokenizerPair
from barloom.session import broadcast_value
from barloom.sources.scratch import materialize

_COUNT_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups")
_BLOCK_FIELDS = (
    "documents array<struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint>>, "
    f"groups array<string>, postings {POSTINGS}"
)


@dataclass(frozen=True)
class TokenizerAlignment:
    """The result of aligning two tokenizers over a corpus.

    ``pairs`` has ``a_id, b_id, n_documents, n_links, is_best``: how often two ids are linked, and whether this A id
    is a most frequent match for the B id. ``documents`` has ``doc_id``, the token counts ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is best), ``count_sum`` (the sum of the linked pairs'
    corpus-wide link counts), and ``groups`` serialised as token ids: ``a1,a2|b1;a3|b2,b3``.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    documents: DataFrame,
    byte_bpe_path: str,
    sentencepiece_path: str,
    keep: Callable[[Column], Column] | None = None,
) -> TokenizerAlignment:
    """Align every ``text``, prefixed with a space, between a ``tokenizers`` file (A) and a SentencePiece model (B).

    No special tokens are added, and any that appear in a text are treated as plain text. ``groups`` is about four
    times the size of the text; if the full value is not needed, pass ``keep`` to transform it before it is stored.

    Texts are never truncated. Null and empty texts, and those that do not round-trip through a tokenizer byte for
    byte, have no tokens: all their counts are 0 and their groups are empty. Pairs that tie for the most links are
    all marked best. Every row is returned and counted, even with a null or duplicate ``doc_id``. Other columns are
    ignored, and empty input produces no rows.
    """
    tokenizers = broadcast_value(
        documents.sparkSession, TokenizerPair(byte_bpe_path, sentencepiece_path)
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TextAligner(tokenizers.value)
        for chunk in chunked(batches, "text"):
            yield _to_blocks(chunk["doc_id"], aligner.align(chunk["text"]))

    blocks = documents.select(
        col("doc_id").cast("long"), whole_text().alias("text")
    ).mapInArrow(align_partition, _BLOCK_FIELDS)
    blocks = materialize(
        blocks.withColumn("groups", transform("groups", keep)) if keep else blocks
    )
    pairs = materialize(pair_counts(blocks))
    scores = F.slice(document_scores(pairs), 1, size("documents")).alias("scores")
    exploded = blocks.select("documents", scores, "groups").select(
        inline(arrays_zip("documents", "scores", "groups"))
    )
    return TokenizerAlignment(
        exploded.select(
            "documents.*", *[f"scores.{name}" for name in SCORE_COLUMNS], "groups"
        ),
        pairs,
    )


def _to_blocks(doc_ids: pa.Array, aligned: pa.RecordBatch) -> pa.RecordBatch:
    offsets = [*range(0, len(doc_ids), BLOCK_DOCUMENTS), len(doc_ids)]
    counts = [
        doc_ids,
        aligned["n_a"],
        aligned["n_b"],
        pc.list_value_length(aligned["links"]),
    ]
    columns = {
        "documents": pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(counts, _COUNT_COLUMNS)
        ),
        "groups": pa.ListArray.from_arrays(
            offsets, aligned["groups"].cast(pa.string())
        ),
        "postings": inverted(aligned["links"]),
    }
    return pa.record_batch(columns)
