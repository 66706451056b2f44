"""Test cross-tokenizer alignment against a reference that encodes each full text with both libraries."""

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barloom.llm import queries, token_groups
from barloom.llm.alignment import align_tokenizers
from barloom.llm.pair_bitmaps import inverted
from barloom.llm.token_groups import TextAligner, TokenizerPair
from barloom.llm.tokens import tokenizer_file
from tests.llm.corpus import with_conflicting_columns, documents, prose, rows

FRAGMENTS = [*" \n\t\xa0\u3000\x00.é你🙂▁", "  ", "the", "ing", "'s", "12"]
SPECIAL_TOKEN_STRINGS = ["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"]


def get_tokenizer_paths():
    return tokenizer_file(), tokenizer_file(name=queries.SENTENCEPIECE_MODEL)


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(get_tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=get_tokenizer_paths()[1])


@cache
def tokenizer_pair():
    return TokenizerPair(*get_tokenizer_paths())


def get_alignment_groups(text):
    """Return a text's alignment groups as (tokenizer A IDs, tokenizer B IDs) pairs."""
    tokenizer_a, tokenizer_b = libraries()
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(tokenizer_b.id_to_piece, b_ids)
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return []
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    offset_maps = [
        dict(zip(accumulate(map(len, tokens)), ids))
        for tokens, ids in [(encoded.tokens, encoded.ids), (pieces, b_ids)]
    ]
    groups = [([], [])]
    for end in sorted(offset_maps[0] | offset_maps[1]):
        for token_ids, id_by_end in zip(groups[-1], offset_maps):
            token_ids += [id_by_end[end]] if end in id_by_end else []
        groups += (
            [([], [])] if all(end in id_by_end for id_by_end in offset_maps) else []
        )
    return groups[:-1]


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def brute_force_alignment(corpus):
    """Compute the expected document rows and token pair rows."""
    aligned = [get_alignment_groups(text) for _, text in corpus]
    pairs_by_doc = [
        [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups] for groups in aligned
    ]
    pair_counts = Counter(pair for doc_pairs in pairs_by_doc for pair in doc_pairs)
    doc_frequencies = Counter(
        pair for doc_pairs in pairs_by_doc for pair in set(doc_pairs)
    )
    max_counts = {
        b_id: count for (_, b_id), count in reversed(pair_counts.most_common())
    }
    is_best = {
        pair: count == max_counts[pair[1]] for pair, count in pair_counts.items()
    }
    expected = [
        (
            doc_id,
            *[sum(len(group[side]) for group in groups) for side in (0, 1)],
            len(groups),
            len(doc_pairs),
        )
        + (
            sum(map(is_best.get, doc_pairs)),
            sum(map(pair_counts.get, doc_pairs)),
            serialize_groups(groups),
        )
        for (doc_id, _), groups, doc_pairs in zip(corpus, aligned, pairs_by_doc)
    ]
    return expected, {
        (*pair, doc_frequencies[pair], count, is_best[pair])
        for pair, count in pair_counts.items()
    }


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + SPECIAL_TOKEN_STRINGS) | st.text()).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_level_alignment_matches_full_text_alignment(texts):
    aligned = TextAligner(tokenizer_pair()).align(pa.array(texts))
    assert aligned["groups"].to_pylist() == [
        serialize_groups(get_alignment_groups(text)) for text in texts
    ]


def test_word_caching_and_eviction_do_not_affect_alignment(monkeypatch):
    monkeypatch.setattr(token_groups, "MAX_REMEMBERED_BYTES", 10_000)
    aligner = TextAligner(tokenizer_pair())
    for text in [prose(60, seed // 2) for seed in range(12)]:
        assert aligner.align(pa.array([text]))["groups"].to_pylist() == [
            serialize_groups(get_alignment_groups(text))
        ]


def test_bit_planes_encode_pair_counts_per_document():
    pairs_by_doc = [[7] * 5, [9], [7, 9, 7], *[[]] * 60, [9], [7]]
    assert inverted(pa.array(pairs_by_doc, pa.large_list(pa.int64()))).to_pylist() == [
        [
            {"pair": 7, "planes": [0b001, 0b100, 0b001]},
            {"pair": 9, "planes": [0b110 - 2**63]},
        ],
        [{"pair": 7, "planes": [1]}],
    ]


def test_edge_case_alignment_matches_brute_force(spark):
    corpus = [(doc_id, prose(3 + doc_id % 40, doc_id)) for doc_id in range(300)]
    corpus += [
        (400, None),
        (401, ""),
        (402, " "),
        (403, "a▁b c"),
        (404, " ".join(SPECIAL_TOKEN_STRINGS)),
        (None, "no id"),
    ]
    corpus += [
        (405, "twice 🙂"),
        (405, "twice 🙂"),
        (406, "the " * 70_000),
        (407, "x" * 5_000),
        (408, "  a   b \n"),
    ]
    aligned = align_tokenizers(
        with_conflicting_columns(
            rows(spark, "doc_id long, text string", corpus)
        ).repartition(2),
        *get_tokenizer_paths(),
    )
    expected_docs, expected_pairs = brute_force_alignment(corpus)
    assert Counter(map(tuple, aligned.documents.collect())) == Counter(expected_docs)
    assert set(map(tuple, aligned.pairs.collect())) == expected_pairs


def test_corpus_without_tokens_has_no_pairs(spark):
    for texts in ([], [None, "▁"]):
        aligned = align_tokenizers(documents(spark, texts), *get_tokenizer_paths())
        assert sorted(aligned.documents.collect()) == [
            (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))
        ]
        assert aligned.pairs.isEmpty()


def test_full_table_alignment_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected_docs, _ = brute_force_alignment(list(zip(table["doc_id"], table["text"])))
    expected_rows = [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in expected_docs
    ]
    assert sorted(queries.token_alignments(spark, data_dir).collect()) == sorted(
        expected_rows
    )
