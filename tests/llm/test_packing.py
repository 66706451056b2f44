"""Tests that sequence packing preserves every token and that token IDs match the tokenizer's output."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm.packing import (
    first_fit_decreasing,
    pack_documents,
    build_padded_sequences,
)
from barloom.llm.queries import packed_pieces
from barloom.llm.tables import expand_repeats
from barloom.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpus import with_conflicting_columns, documents, prose, rows
from tests.support import assert_same_rows, get_executed_plan

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "'s",
    "'",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.text(st.characters(max_codepoint=0x24F))
    | st.text()
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    encoder = Encoder(tokenizer_file(name=name))
    reference = Tokenizer.from_file(tokenizer_file(name=name))

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.lists(TEXTS, min_size=1))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            get_token_ids(reference, text) for text in texts
        ]

    assert_ids_match()


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    records = [(i, prose(i * 7 % 90, i)) for i in range(150)]
    records += [
        (200, None),
        (None, "unnamed"),
        (201, prose(30_000, 1)),
        (202, " a" * 63),
        *[(203, "again")] * 40,
    ]
    pieces = pack_documents(
        with_conflicting_columns(rows(spark, "doc_id long, text string", records)),
        tokenizer_file(),
        64,
        0,
        20_000,
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(pieces, 64, pad_id=9).collect()
    }
    reconstructed, texts = {}, dict(records)
    for piece in pieces.orderBy("start").collect():
        token_ids = reconstructed.setdefault(
            (piece.doc_id, piece.copy, piece.doc_tokens), []
        )
        assert (
            piece.start == len(token_ids)
            and piece.offset in sequences[piece.sequence_id].boundaries
        )
        token_ids += np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")[
            piece.offset :
        ][: piece.length].tolist()
    assert len(reconstructed) == len(records)
    for (doc_id, _, doc_tokens), token_ids in reconstructed.items():
        assert (
            token_ids == [*get_token_ids(tokenizer, texts[doc_id]), 0]
            and len(token_ids) == doc_tokens
        )
    for row in sequences.values():
        padding = np.frombuffer(row.token_ids, "<u4")[row.n_tokens :].tolist()
        assert row.n_tokens <= 64 and padding == [9] * (
            0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        )


def test_packing_shuffles_once_and_is_independent_of_partitioning(spark):
    corpus = documents(spark, [prose(40, seed % 9) for seed in range(100)])
    pieces = pack_documents(corpus, tokenizer_file(), group_bytes=5_000)
    assert get_executed_plan(pieces).count("- Exchange") == 1
    assert_same_rows(
        pack_documents(
            corpus.repartition(3, "text"), tokenizer_file(), group_bytes=5_000
        ),
        pieces,
    )
    assert pack_documents(corpus.limit(0), tokenizer_file()).isEmpty()


def test_expand_repeats_distributes_copies_of_one_row_across_tasks(spark):
    copies = expand_repeats(
        rows(spark, "doc_id long, count long", [(1, 200_000), (2, 1)]), 200_000
    )
    stats = copies.selectExpr(
        "count(*)", "count(DISTINCT doc_id, copy)", "min(copy)", "max(copy)"
    ).first()
    assert stats == (200_001, 200_001, 0, 199_999)
    rows_per_task = (
        copies.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert rows_per_task.filter("count > 100000").isEmpty()


def test_production_query_has_low_padding_overhead(spark, data_dir, tokenizer):
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids = {
        doc_id: np.array([*get_token_ids(tokenizer, text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = packed_pieces(spark, data_dir).collect()
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert sum(map(len, ids.values())) > 0.98 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )
