"""Packing tokenised documents into training sequences by first-fit decreasing (Johnson 1974).

Documents are hash-partitioned into groups of a few megabytes, which are tokenised and packed independently. Every
group has the length distribution of the whole corpus, so the result is almost as tight as a global packing, and the
single shuffle also mixes the sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from barloom.llm.batches import lengths_to_offsets, expand_ranges, whole_text
from barloom.llm.tables import expand_repeats
from barloom.llm.tokens import Encoder
from barloom.session import broadcast_value

ID_BYTES = 4
_PIECE_FIELDS = (
    "doc_id bigint, copy bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_id: int = 0,
    group_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document piece.

    The output columns are ``doc_id, copy, start, length, token_ids, doc_tokens, sequence_id, offset``.

    Each document is encoded as its token ids followed by ``eos_id``. It is split only if it exceeds ``capacity``, into
    full sequences and a remainder. A piece stores ``length`` tokens from position ``start`` as little-endian 32-bit
    ``token_ids``, and is placed at ``offset`` in its sequence, which has no gaps. A task holds about ``group_bytes``
    of text at a time. The result depends on ``seed``, but not on row order or partitioning.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, even with a null or duplicate ``doc_id``;
    identical rows get a zero-based ``copy`` index and are assigned to groups independently. Pieces of equal length are
    placed in ``doc_id`` order. Other columns are ignored, and empty input gives an empty result.
    """
    texts = documents.select(col("doc_id").cast("long"), whole_text().alias("text"))
    per_id = texts.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.sum(octet_length("text")).alias("n_bytes")
    )
    max_repeats, total_bytes = per_id.agg(
        F.max("n_rows"), F.sum(col("n_bytes") + col("n_rows") * 16 * ID_BYTES)
    ).first()
    if (max_repeats or 0) > 1:
        texts = expand_repeats(
            texts.groupBy("doc_id", "text").count(), max_repeats
        ).drop("count")
    else:
        texts = texts.withColumn("copy", lit(0).cast("long"))
    n_groups = (total_bytes or 0) // group_bytes + 1
    encoder = broadcast_value(documents.sparkSession, Encoder(tokenizer_path))

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "copy", "text")]
        )
        pieces = _pack_group(sorted_group, encoder.value, capacity, eos_id)
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), capacity)
        sequence_ids = bins * n_groups + key[0].as_py()
        return pieces.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    bucketed = texts.withColumn(
        "group", pmod(xxhash64(lit(seed), "doc_id", "copy", "text"), lit(n_groups))
    )
    return bucketed.groupBy("group").applyInArrow(pack, _PIECE_FIELDS)


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences: ``sequence_id, n_tokens, boundaries, token_ids``.

    ``boundaries`` are the offsets at which the attention mask should reset. A sequence is padded to ``capacity`` with
    ``pad_id``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "token_ids"))).alias("parts"),
    )
    token_bytes = aggregate(
        "parts.token_ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    padded_size = expr(
        f"CAST(IF(bit_count(n_tokens) = 1, n_tokens, {capacity}) * {ID_BYTES} AS int)"
    )
    padded = rpad(
        token_bytes, padded_size, lit(pad_id.to_bytes(ID_BYTES, "little"))
    ).alias("token_ids")
    return sequences.select(
        "sequence_id", "n_tokens", col("parts.offset").alias("boundaries"), padded
    )


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first into the first bin they fit in.

    Each node of a tournament tree stores the maximum free space of the bins below it, so one descent finds that bin.
    """
    first_leaf = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * first_leaf)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < first_leaf:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins[item], offsets[item] = node - first_leaf, capacity - free_space[node]
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _pack_group(
    group: pa.Table, encoder: Encoder, capacity: int, eos_id: int
) -> pa.Table:
    token_ids, offsets = encoder.encode(group["text"].combine_chunks())
    token_ids = np.insert(token_ids, offsets[1:], eos_id).astype("<u4", copy=False)
    doc_tokens = np.diff(offsets) + 1
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(group)), n_pieces)
    starts = expand_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ID_BYTES),
        pa.py_buffer(token_ids),
    ]
    return pa.table(
        {
            "doc_id": group["doc_id"].take(doc_indices),
            "copy": group["copy"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
            "doc_tokens": doc_tokens[doc_indices],
        }
    )
