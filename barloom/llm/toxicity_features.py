"""Dense toxicity features over a full text: lexicon match rates, targeted abuse, all-caps and obfuscated spelling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from barloom.llm.batches import to_list_array, split_words, text_udf, whole_text
from barloom.llm.lexicon import (
    INSULTS,
    LIKELY,
    PROFANITIES,
    SECOND_PERSON,
    SURE,
    THREATS,
    normalize_words,
    stem_words,
)

# An abusive word within this many words of a second-person pronoun counts as targeted.
SECOND_PERSON_WINDOW_WORDS = 4
# Sliding window size for the peak abusive word count, which captures bursts that a long text would otherwise dilute.
OUTBURST_WINDOW_WORDS = 100

_WORD_CATEGORIES = (
    "insult profanity threat likely_word sure_word likely_stem sure_stem abusive suspect second_person aimed "
    "capitals exclaimed questioned disguised disguised_abuse"
).split()
FEATURES = (
    "n_words",
    "outburst",
    *[
        f"{category}_{metric}"
        for category in _WORD_CATEGORIES
        for metric in ("count", "rate")
    ],
)


def toxicity_features(
    lexicons: Sequence[Mapping[str, float]], lexicon_index: Column
) -> Column:
    """Compute the ``FEATURES`` of ``text`` as an array, using the learned lexicon at each row's ``lexicon_index``."""

    def extract_features(texts: pa.Array, indices: pa.Array) -> pa.Array:
        indices = indices.to_numpy()
        matrix = np.empty((len(texts), len(FEATURES)))
        for index in np.unique(indices):
            matrix[indices == index] = feature_matrix(
                texts.filter(indices == index), lexicons[index]
            )
        return to_list_array(matrix)

    return text_udf(extract_features, "array<double>")(whole_text(), lexicon_index)


def feature_matrix(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Texts without words get all zeros."""
    vocabulary, indices, offsets = split_words(texts)
    n_words = np.diff(offsets)
    text_idx = np.repeat(np.arange(len(texts)), n_words)
    # Pad the positions between texts so that no window spans two of them.
    positions = np.arange(len(indices)) + text_idx * OUTBURST_WINDOW_WORDS
    hits = {
        category: np.flatnonzero(mask[indices])
        for category, mask in _categorize_words(vocabulary, lexicon).items()
    }

    abuse_pos = positions[hits["abusive"]]
    pronoun_pos = positions[hits["second_person"]]
    n_nearby = pronoun_pos.searchsorted(
        abuse_pos + SECOND_PERSON_WINDOW_WORDS, "right"
    ) - pronoun_pos.searchsorted(abuse_pos - SECOND_PERSON_WINDOW_WORDS)
    hits["aimed"] = hits["abusive"][n_nearby > 0]
    peak_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        peak_counts,
        text_idx[hits["abusive"]],
        abuse_pos.searchsorted(abuse_pos + OUTBURST_WINDOW_WORDS)
        - np.arange(len(abuse_pos)),
    )

    counts = [
        np.bincount(text_idx[hits[category]], minlength=len(texts))
        for category in _WORD_CATEGORIES
    ]
    metrics = [
        metric for count in counts for metric in (count, count / np.maximum(n_words, 1))
    ]
    return np.column_stack([n_words, peak_counts, *metrics])


def _categorize_words(
    vocabulary: pa.Array, lexicon: Mapping[str, float]
) -> dict[str, np.ndarray]:
    normalized, is_obfuscated = normalize_words(vocabulary)
    masks = {
        "insult": _is_in(normalized, INSULTS),
        "profanity": _is_in(normalized, PROFANITIES),
        "threat": _is_in(normalized, THREATS),
        "second_person": _is_in(normalized, SECOND_PERSON),
        "capitals": _to_numpy_mask(pc.utf8_is_upper(vocabulary))
        & (pc.utf8_length(normalized).to_numpy() > 1),
        "exclaimed": _to_numpy_mask(pc.ends_with(vocabulary, "!")),
        "questioned": _to_numpy_mask(pc.ends_with(vocabulary, "?")),
        "disguised": is_obfuscated,
    }
    lexicon_terms = pa.array(lexicon.keys(), normalized.type)
    lexicon_scores = np.array([*lexicon.values(), 0.0])
    for form, terms in (("word", normalized), ("stem", stem_words(normalized))):
        scores = lexicon_scores[
            pc.index_in(terms, lexicon_terms).fill_null(len(lexicon_terms)).to_numpy()
        ]
        masks |= {f"likely_{form}": scores >= LIKELY, f"sure_{form}": scores >= SURE}
    is_abusive = (
        masks["insult"] | masks["profanity"] | masks["sure_word"] | masks["sure_stem"]
    )
    is_suspect = (
        is_abusive | masks["threat"] | masks["likely_word"] | masks["likely_stem"]
    )
    return masks | {
        "abusive": is_abusive,
        "suspect": is_suspect,
        "disguised_abuse": is_abusive & is_obfuscated,
    }


def _is_in(words: pa.Array, word_list: Iterable[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(words, pa.array(word_list, words.type)))


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
