"""Fast, corpus-scale tokenization using a ``tokenizers`` file.

A byte-level BPE never merges across the space before a word, so each distinct word in a batch is encoded once and
its ids are reused for every occurrence. Short Latin-script words, for which the two libraries are known to agree,
use ``tiktoken``'s faster merge loop with the same vocabulary. The ids always match those of ``tokenizers``.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from barloom.llm.batches import (
    byte_view,
    chunk_slices,
    lengths_to_offsets,
    expand_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The pre-tokenization pattern of byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LATIN_WORD_PATTERN = r"^ [!-~\x{C0}-\x{24F}][\n -~\x{C0}-\x{24F}]{0,63}$"
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_file(directory: str | None = None, name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class Encoder:
    """Encodes full texts without adding special tokens. Once it is broadcast, executors do not need the tokenizer file.

    With ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, specials_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        if specials_as_text:
            config["added_tokens"] = [
                token for token in config["added_tokens"] if not token["special"]
            ]
            self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger = None
        if _is_plain_byte_bpe(config):
            ranks = _byte_ranks(config)
            self._merger = tiktoken.Encoding(
                path, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    @property
    def splits_at_words(self) -> bool:
        """Whether tokens are guaranteed not to cross the boundaries from ``find_word_boundaries``."""
        return self._merger is not None

    def spellings(self) -> list[bytes]:
        """Return the raw bytes of each token in a byte-level vocabulary, indexed by token id."""
        to_bytes = _byte_alphabet()
        ids = range(self._tokenizer.get_vocab_size())
        return [
            self._tokenizer.id_to_token(i)
            .translate(to_bytes)
            .encode("latin-1", "replace")
            for i in ids
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the flattened token ids and each text's offset into them."""
        if self._merger is None:
            ids, counts = self._encode_each(texts)
            return ids, lengths_to_offsets(counts)
        content, text_offsets = byte_view(texts)
        bounds = find_word_boundaries(content, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(content)
        )
        words = words.dictionary_encode()
        ids, starts, counts = self._encode_words(words.dictionary)
        indices = words.indices.to_numpy()
        counts = counts[indices]
        return (
            ids[expand_ranges(starts[indices], counts)],
            lengths_to_offsets(counts)[bounds.searchsorted(text_offsets)],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, plus each word's start offset and token count."""
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        for added_token in self._added:
            is_latin = pc.and_not(is_latin, pc.match_substring(words, added_token))
        is_latin = is_latin.to_numpy(zero_copy_only=False)
        content, offsets = byte_view(words.filter(is_latin))
        latin_ids = self._merger.encode_to_numpy(
            content.tobytes().decode(), disallowed_special=()
        )
        latin_offsets = lengths_to_offsets(self._token_bytes[latin_ids]).searchsorted(
            offsets
        )
        other_ids, other_counts = self._encode_each(words.filter(~is_latin))
        starts, counts = np.empty((2, len(words)), np.int64)
        starts[is_latin], counts[is_latin] = latin_offsets[:-1], np.diff(latin_offsets)
        starts[~is_latin], counts[~is_latin] = (
            len(latin_ids) + lengths_to_offsets(other_counts)[:-1],
            other_counts,
        )
        return np.concatenate([latin_ids, other_ids]), starts, counts

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, counts = [np.empty(0, np.uint32)], []
        for chunk in chunk_slices(pc.binary_length(texts).to_numpy()):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            counts.extend(map(len, encodings))
        return np.concatenate(ids), np.array(counts, np.int64)


def find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces guaranteed to be followed by non-whitespace."""
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    next_bytes = content[spaces + 1]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[
        spaces[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether a tokenizer only splits by ``_SPLIT_PATTERN`` and then merges bytes in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if config["normalizer"] or (model["type"], pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ):
        return False
    bpe_options = [
        model[name]
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    matches_space = [
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    ]
    if (
        pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(bpe_options)
        or any(matches_space)
    ):
        return False
    merge_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return merge_ids == sorted(set(merge_ids))


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 on to the bytes they encode in a vocabulary file. Printable bytes are stored as is."""
    return dict(
        enumerate(
            [
                byte
                for byte in range(256)
                if byte == ord(" ") or not chr(byte).isprintable()
            ],
            start=256,
        )
    )


def _byte_ranks(config: dict) -> dict[bytes, int]:
    """Return the vocabulary as a mapping from token bytes to token id."""
    to_bytes = _byte_alphabet()
    model = config["model"]
    tokens = [token for token in model["vocab"] if len(token) == 1] + [
        left + right for left, right in model["merges"]
    ]
    return {
        token.translate(to_bytes).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
