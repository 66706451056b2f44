"""Tests for the quality and toxicity classifiers on held-out texts. All abusive text here is synthetic."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.labelled import sample_labelled_documents
from barloom.llm.lexicon import learn_lexicons
from barloom.llm.quality import WINDOW_BYTES, fit_quality
from barloom.llm.queries import quality_scores, toxicity_scores
from barloom.llm.toxicity import fit_toxicity
from barloom.llm.toxicity_features import FEATURES, feature_matrix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    VOCABULARY,
    abusive,
    with_conflicting_columns,
    documents,
    junk,
    labels,
    prose,
    rows,
)
from tests.support import collect_column, get_executed_plan


def make_labelled_texts(make_bad_text, label, seeds):
    """Return texts and labels, where every fifth text comes from ``make_bad_text`` and has ``label``."""
    texts = [
        (prose if seed % 5 else make_bad_text)(40 + seed % 7 * 50, seed)
        for seed in seeds
    ]
    return texts, [1 - label if seed % 5 else label for seed in seeds]


def scores(spark, model, texts):
    return np.array(
        collect_column(model.score(documents(spark, texts)), "score", "doc_id")
    )


@pytest.fixture(
    scope="module",
    params=[(fit_quality, junk, 0), (fit_toxicity, abusive, 1)],
    ids=["quality", "toxic"],
)
def task(request):
    return request.param


@pytest.fixture(scope="module")
def model(spark, task):
    fit, make_bad_text, label = task
    texts, targets = make_labelled_texts(make_bad_text, label, range(1200))
    # Include a null text, a null label, an unknown label and a label with no matching document.
    return fit(
        with_conflicting_columns(documents(spark, [*texts, None, "a", "b"])),
        labels(spark, [*targets, 1 - label, None, 7, 1]),
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, task, model):
    texts, targets = make_labelled_texts(*task[1:], range(5000, 5400))
    probabilities = scores(spark, model, texts)
    assert ((probabilities >= 0.3) == targets).mean() > 0.97
    assert probabilities.mean() == pytest.approx(np.mean(targets), abs=0.03)


def test_long_text_is_scored_in_full(spark, task, model):
    _, make_bad_text, label = task
    clean_score, bad_score = scores(
        spark,
        model,
        [prose(300_000, 1), f"{prose(5_000, 1)} {make_bad_text(295_000, 3)}"],
    )
    assert (clean_score >= 0.3, bad_score >= 0.3) == (label == 0, label == 1)


def test_edge_case_rows_score_as_clean_and_preserve_columns(spark, task, model):
    corpus = with_conflicting_columns(
        rows(
            spark,
            "doc_id long, text string",
            [(1, None), (None, ""), (2, "ba ce"), (2, "ba ce")],
        )
    )
    scored = model.score(corpus)
    results = scored.collect()
    assert sorted(scored.columns) == sorted(corpus.columns)
    assert {
        row[name] for row in results for name in CONFLICTING_COLUMNS if name != "score"
    } == {"extra"}
    assert results[0].score == results[1].score and results[2].score == results[3].score
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.3) == (task[2] == 0) for row in results
    )
    assert "Exchange" not in get_executed_plan(scored)
    assert model.score(documents(spark, [])).isEmpty()


def test_model_fitted_without_labels_rejects_nothing(spark, task):
    fit, make_bad_text, label = task
    (score,) = scores(
        spark, fit(documents(spark, []), labels(spark, [])), [make_bad_text(100, 1)]
    )
    assert score == pytest.approx(0.5 if label == 0 else 0, abs=0.05)


def test_detects_all_junk_types_from_few_negative_examples(spark):
    texts, targets = make_labelled_texts(junk, 0, range(75))
    model = fit_quality(documents(spark, texts), labels(spark, targets))
    texts, targets = make_labelled_texts(junk, 0, range(5000, 5400))
    assert ((scores(spark, model, texts) >= 0.3) == targets).mean() > 0.97


def test_dictionary_includes_junk_after_clean_prefix(spark):
    def make_text(seed):
        return f"{prose(250, seed)} {prose(250, 9000 + seed) if seed % 2 else junk(250, 3 * seed + 2)}"

    targets = [seed % 2 for seed in range(200)]
    model = fit_quality(
        documents(spark, map(make_text, range(200))), labels(spark, targets)
    )
    assert b"###" in model.bad and b"###" not in model.good
    assert (
        (scores(spark, model, map(make_text, range(5000, 5200))) >= 0.3) == targets
    ).mean() > 0.97


def test_dictionary_includes_end_of_very_long_text(spark):
    texts = [prose(500, 0), f"{prose(700_000, 1)} {'CLICK HERE NOW ' * 400}"]
    assert (
        b"CLICK HERE NOW"
        in fit_quality(documents(spark, texts), labels(spark, [1, 0])).bad
    )


def test_lexicon_includes_all_qualifying_terms(spark):
    insults = [first + second for first in VOCABULARY[:4] for second in VOCABULARY]
    records = [
        (" ".join(insults), 1.0, draw) if draw < 9 else ("kind words", 0.0, draw)
        for draw in range(60)
    ]
    *_, lexicon = learn_lexicons(
        rows(spark, "text string, label double, draw long", records), folds=2
    )
    assert len(set(insults)) > 1500 and set(insults) <= lexicon.keys()


def test_dictionaries_exclude_boilerplate_split_across_windows(spark):
    notice = "ALL RIGHTS ARE RESERVED BY THE PUBLISHER"
    boundary_text = (
        f"{junk(300, 2)[: WINDOW_BYTES - len(notice) // 2]}\n{notice}\n{junk(30, 5)}"
    )
    texts = [boundary_text, *[f"{prose(90, seed)}\n{notice}" for seed in range(3)]]
    model = fit_quality(documents(spark, texts), labels(spark, [0, 1, 1, 1]))
    assert (
        b"###" in model.bad
        and b"RIGHTS" not in model.bad
        and b"PUBLISHER" not in model.bad
    )


def test_sample_is_bounded_and_deduplicated(spark):
    texts = [prose(200, seed) for seed in range(50)] + [
        f"{prose(200, 0)} copy{i}" for i in range(50)
    ]
    corpus = documents(spark, texts)
    labels_df = labels(spark, [1] * 100)
    assert sample_labelled_documents(corpus, labels_df, 1000).count() == 50
    assert (
        sample_labelled_documents(corpus, labels_df.filter("doc_id < 50"), 10).count()
        == 10
    )


def test_texts_sharing_only_a_passage_are_not_duplicates(spark):
    texts = [f"{prose(100, 0)} {prose(120, seed)}" for seed in range(1, 41)]
    assert (
        sample_labelled_documents(
            documents(spark, texts), labels(spark, [1] * 40), 1000
        ).count()
        == 40
    )


def test_toxicity_features_match_expected_values():
    texts = [
        "YOU are an 1d!ot! why? stuuupid",
        "moron",
        "you",
        "",
        "moron " + "a " * 100 + "Grozkel, you",
    ]
    matrix = feature_matrix(pa.array(texts), {"grozk-": 20})
    rude, insult_only, polite, empty, sparse = (
        dict(zip(FEATURES, row)) for row in matrix
    )
    counts = {
        kind: rude[f"{kind}_count"]
        for kind in ("insult", "aimed", "capitals", "exclaimed", "questioned")
    }
    assert counts == {
        "insult": 2,
        "aimed": 1,
        "capitals": 1,
        "exclaimed": 1,
        "questioned": 1,
    }
    assert (rude["disguised_abuse_rate"], rude["outburst"]) == (2 / 6, 2)
    assert (
        insult_only["aimed_count"],
        polite["second_person_rate"],
        set(empty.values()),
    ) == (0, 1, {0})
    assert [
        sparse[name]
        for name in ("sure_stem_count", "abusive_count", "aimed_count", "outburst")
    ] == [1, 2, 1, 1]


@pytest.mark.parametrize(
    "query, label, modulus, remainder",
    [(quality_scores, "quality", 5, 0), (toxicity_scores, "toxic", 4, 2)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, label, modulus, remainder
):
    corpus = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = query(spark, data_dir).orderBy("doc_id").collect()
    held_out = [
        doc_id
        for doc_id in collect_column(corpus, "doc_id")
        if crc32(str(doc_id).encode()) % modulus == remainder
    ]
    assert [row.doc_id for row in scored if row.held_out] == held_out and len(
        scored
    ) == corpus.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        label, (labels_df[label] + labels_df.doc_id.isin(held_out).cast("int")) % 2
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        held_out and query(spark, str(tmp_path)).orderBy("doc_id").collect() == scored
    )
