"""Token alignment between a byte-level BPE (A) and a SentencePiece model (B) on the same text.

Both tokenize the text with one leading space. The byte offsets where an A token and a B token both end split the
tokens into *groups*, and the last A and B tokens of a group form a *link*. If neither tokenizer merges across the
space before a word, no group spans it either, so each distinct word is aligned once and cached.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from barloom.llm.batches import to_string_array, byte_view, lengths_to_offsets
from barloom.llm.tokens import Encoder, find_word_boundaries

# A link is packed into one integer: its A id shifted left by this many bits, plus its B id.
ID_BITS = 24
# A task clears its word alignment cache once it exceeds this size.
MAX_REMEMBERED_BYTES = 32 * 2**20
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class TokenizerPair:
    """Both tokenizers and their token bytes. Once it is broadcast, executors do not need the tokenizer files."""

    def __init__(self, byte_bpe_path: str, sentencepiece_path: str) -> None:
        self._a = Encoder(byte_bpe_path, specials_as_text=True)
        self._b = SentencePieceProcessor(model_file=sentencepiece_path)
        pieces = [
            self._piece_bytes(piece_id) for piece_id in range(self._b.get_piece_size())
        ]
        self._spellings = [
            pa.array(vocab, pa.large_binary())
            for vocab in (self._a.spellings(), pieces)
        ]
        self._by_words = self._a.splits_at_words and not any(
            re.search(rb"[^ ] ", piece) for piece in pieces
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the space-prefixed words that can be aligned independently, and each text's offset into them."""
        content, offsets = byte_view(pc.binary_replace_slice(texts, 0, 0, " "))
        boundaries = offsets
        if self._by_words:
            boundaries = find_word_boundaries(content, offsets)
            # Don't split inside a run of spaces, since B has multi-space pieces.
            is_safe = content[boundaries - 1] != ord(" ")
            is_safe[boundaries.searchsorted(offsets)] = True
            boundaries = boundaries[is_safe]
        return to_string_array(content, boundaries), boundaries.searchsorted(offsets)

    def align(self, words: pa.Array) -> pa.RecordBatch:
        """Return ``n_a, n_b, links, groups`` for each word, with every group terminated by a semicolon.

        A word that does not round-trip byte for byte through both tokenizers gets no tokens.
        """
        a_ids, a_offsets = self._a.encode(words)
        # B adds the leading space itself.
        b_lists = self._b.encode(
            pc.utf8_slice_codeunits(words, 1).to_pylist(), num_threads=1
        )
        encodings = [
            _to_list_array(a_offsets, a_ids.astype(np.int64)),
            _to_list_array(
                lengths_to_offsets(list(map(len, b_lists))),
                np.fromiter(chain.from_iterable(b_lists), np.int64),
            ),
        ]
        decoded = [
            _join_parts(enc.offsets, vocab.take(enc.values), "")
            for enc, vocab in zip(encodings, self._spellings)
        ]
        is_lossless = pc.and_(
            *[
                pc.equal(word_bytes, words.cast(pa.large_binary()))
                for word_bytes in decoded
            ]
        )

        counts = [np.diff(enc.offsets) * np.asarray(is_lossless) for enc in encodings]
        ids = [enc.filter(is_lossless).flatten().to_numpy() for enc in encodings]
        ends = [
            np.cumsum(pc.binary_length(vocab).to_numpy()[tokens])
            for tokens, vocab in zip(ids, self._spellings)
        ]
        link_idx = [
            np.flatnonzero(np.isin(left, right, kind="table"))
            for left, right in zip(ends, reversed(ends))
        ]
        id_strings = [pc.cast(tokens, pa.large_string()) for tokens in ids]
        joined_ids = [
            _join_parts(np.append(0, idx + 1), strings, ",")
            for strings, idx in zip(id_strings, link_idx)
        ]
        pipe, semicolon, empty = (
            pa.scalar(delimiter, pa.large_string()) for delimiter in ("|", ";", "")
        )
        groups = pc.binary_join_element_wise(
            joined_ids[0], pipe, joined_ids[1], semicolon, empty
        )
        offsets = link_idx[0].searchsorted(lengths_to_offsets(counts[0]))
        links = _to_list_array(
            offsets, ids[0][link_idx[0]] << ID_BITS | ids[1][link_idx[1]]
        )
        return pa.record_batch(
            [*counts, links, _join_parts(offsets, groups, "")],
            ["n_a", "n_b", "links", "groups"],
        )

    def _piece_bytes(self, number: int) -> bytes:
        piece = self._b.id_to_piece(number)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(number)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )


class TextAligner:
    """Aligns the texts of one task chunk by chunk, caching word alignments."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._pair = pair
        self._known: pa.RecordBatch | None = None

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Return ``n_a, n_b, links, groups`` per non-null text. A text gets no tokens if any of its words has none."""
        words, offsets = self._pair.split(texts)
        cache_idx = self._places(words)
        n_a, n_b = (self._known[name].to_numpy() for name in ("n_a", "n_b"))
        is_lossless = np.minimum.reduceat(n_a[cache_idx], offsets[:-1]) > 0
        cache_idx = cache_idx[np.repeat(is_lossless, np.diff(offsets))]
        offsets = lengths_to_offsets(np.diff(offsets) * is_lossless)
        links = self._known["links"].take(cache_idx)
        content, starts = byte_view(self._known["groups"].take(cache_idx))
        columns = {
            "n_a": np.diff(lengths_to_offsets(n_a[cache_idx])[offsets]),
            "n_b": np.diff(lengths_to_offsets(n_b[cache_idx])[offsets]),
            "links": _to_list_array(links.offsets.take(offsets), links.values),
            "groups": pc.ascii_rtrim(to_string_array(content, starts[offsets]), ";"),
        }
        return pa.record_batch(columns)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Align and cache any uncached words, then return each word's row index in the cache."""
        cached_batches = (
            []
            if self._known is None or self._known.nbytes > MAX_REMEMBERED_BYTES
            else [self._known]
        )
        encoded = words.dictionary_encode()
        cache_idx = np.full(len(encoded.dictionary), -1)
        for batch in cached_batches:
            # It is faster to build the hash table on the chunk's few words and probe it with the larger cache.
            matches = pc.index_in(batch["word"], encoded.dictionary)
            cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(
                np.asarray(matches.is_valid())
            )
        if len(misses := encoded.dictionary.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = sum(map(len, cached_batches)) + np.arange(
                len(misses)
            )
            self._known = pa.concat_batches(
                [
                    *cached_batches,
                    self._pair.align(misses).append_column("word", misses),
                ]
            )
        return cache_idx[encoded.indices.to_numpy()]


def _to_list_array(
    offsets: np.ndarray | pa.Array, values: np.ndarray | pa.Array
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(offsets, values)


def _join_parts(
    offsets: np.ndarray | pa.Array, parts: pa.Array, separator: str
) -> pa.Array:
    return pc.binary_join(
        _to_list_array(offsets, parts), pa.scalar(separator, parts.type)
    )
