"""Toxicity lexicons: short built-in word lists, plus words and stems learned from labelled documents."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    lit,
    log,
    posexplode,
    try_divide,
    zeroifnull,
)

from barloom.llm.batches import chunked, split_words
from barloom.llm.labelled import fold

# Common English insults, profanities and violent terms.
INSULTS = (
    "clown creep cretin disgusting dumb fool freak garbage idiot idiots idiotic ignorant imbecile jerk liar loser "
    "losers moron morons pathetic scum scumbag stupid trash ugly useless vile worthless"
).split()
PROFANITIES = "ass asshole bastard bitch bullshit crap damn dick fuck fucked fucking piss prick shit shitty".split()
THREATS = (
    "choke destroy die hang hurt kill murder punch shoot slap stab strangle".split()
)
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves youre u ur tu toi vous votre du dich dir dein deine euch tú usted ustedes"
).split()

STEM_LENGTH = 5
# Suffix that distinguishes stems from words; it never appears in a normalized word.
STEM_MARKER = "-"
# Log-likelihood ratio thresholds for a term to count as a likely or high-confidence indicator of toxicity.
LIKELY, SURE = 4.0, 10.0

# Leetspeak substitutions, and the punctuation to trim from both ends of a word.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase, letters-only words and a mask of the obfuscated ones, such as ``1d!ot`` or ``stuuupid``."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    needs_cleanup = pc.or_(
        pc.invert(pc.utf8_is_alpha(trimmed)),
        pc.match_substring_regex(trimmed, _REPEATED_LETTER_PATTERN),
    )
    candidates = [
        word.replace("'", "").replace("’", "")
        for word in trimmed.filter(needs_cleanup).to_pylist()
    ]
    deobfuscated = [_deobfuscate_word(word) for word in candidates]
    is_obfuscated = np.zeros(len(words), bool)
    is_obfuscated[np.asarray(needs_cleanup)] = [
        new not in ("", old) for old, new in zip(candidates, deobfuscated)
    ]
    return (
        pc.replace_with_mask(
            trimmed, needs_cleanup, pa.array(deobfuscated, trimmed.type)
        ),
        is_obfuscated,
    )


def stem_words(words: pa.Array) -> pa.Array:
    """Stem each word to a fixed-length prefix, a language-agnostic way to match inflected and compound forms."""
    marker = pa.scalar(STEM_MARKER, words.type)
    separator = pa.scalar("", words.type)
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), marker, separator
    )


def learn_lexicons(sample: DataFrame, folds: int) -> list[dict[str, float]]:
    """Learn the terms that occur mostly in the toxic documents of a bounded sample, with their log-likelihood ratios.

    Lexicon ``i`` holds out fold ``i``, and the last one uses all folds. Computing each document's features with its
    out-of-fold lexicon lets a model learn how well the terms generalize to unseen text.
    """

    def out_of_fold_sums(label: int, value_expr: str) -> Column:
        sums = [
            f"sum(if(label = {label} AND fold != {held_out}, {value_expr}, 0))"
            for held_out in range(folds + 1)
        ]
        return array(*[zeroifnull(expr(sum_expr)) for sum_expr in sums])

    documents = sample.select("text", "label", fold(folds).alias("fold"))
    totals = documents.agg(out_of_fold_sums(1, "1"), out_of_fold_sums(0, "1")).first()
    priors = lit([(toxic + 1) / (toxic + clean + 2) for toxic, clean in zip(*totals)])
    term_counts = (
        documents.mapInArrow(
            _count_terms,
            "term string, fold int, label double, uses bigint, texts bigint",
        )
        .groupBy("term")
        .agg(
            out_of_fold_sums(1, "uses").alias("toxic"),
            out_of_fold_sums(0, "uses").alias("clean"),
            out_of_fold_sums(1, "texts").alias("texts"),
        )
    )
    counts = posexplode(arrays_zip("toxic", "clean", "texts")).alias(
        "lexicon", "counts"
    )
    per_lexicon = term_counts.select("term", counts).filter("counts.texts > 1")

    toxic = col("counts.toxic")
    clean = col("counts.clean")
    expected = priors[col("lexicon")]
    observed = try_divide(toxic, toxic + clean)
    clean_llr = coalesce(clean * log((1 - observed) / (1 - expected)), lit(0.0))
    scored = per_lexicon.withColumn(
        "evidence", toxic * log(observed / expected) + clean_llr
    )
    significant = scored.filter(
        (observed >= (1 + expected) / 2) & (col("evidence") >= LIKELY)
    )
    terms = significant.select("lexicon", "term", "evidence").collect()
    return [
        {row.term: row.evidence for row in terms if row.lexicon == index}
        for index in range(folds + 1)
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term uses and texts by fold and label. Per text, a word counts once and a stem once per distinct word."""
    for chunk in chunked(batches, "text"):
        vocabulary, indices, offsets = split_words(chunk["text"])
        normalized = normalize_words(vocabulary)[0].dictionary_encode()
        row_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        words = pa.table(
            {"text": row_indices, "word": normalized.indices.take(indices)}
        )
        text_ids, words = (
            words.group_by(["text", "word"], use_threads=False).aggregate([]).columns
        )
        doc_columns = {
            "fold": chunk["fold"].take(text_ids),
            "label": chunk["label"].take(text_ids),
            "text": text_ids,
        }
        for terms in (normalized.dictionary, stem_words(normalized.dictionary)):
            occurrences = pa.table({"term": terms.take(words), **doc_columns})
            grouped = occurrences.group_by(["term", "fold", "label"], use_threads=False)
            counts = grouped.aggregate([("text", "count"), ("text", "count_distinct")])
            yield from counts.rename_columns(
                {"text_count": "uses", "text_count_distinct": "texts"}
            ).to_batches()


def _deobfuscate_word(word: str) -> str:
    if not any(map(str.isalpha, word)):
        return ""
    return re.sub(
        r"(.)\1{2,}",
        r"\1",
        "".join(filter(str.isalpha, word.translate(_LEETSPEAK_TABLE))),
    )
