"""Tests that source mixing meets its targets deterministically and without bias."""

import numpy as np
import pandas as pd
import pytest

from barloom.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    pivotal_round,
    apply_mix,
)
from barloom.llm.queries import source_mix
from tests.llm.corpus import with_conflicting_columns, rows
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def make_sized_documents(spark, sizes_by_source):
    records = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return rows(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(records)
        ],
    )


def weights(spark, **weights_by_source):
    return rows(spark, "source string, weight double", weights_by_source.items())


def test_pivotal_rounding_preserves_total_and_is_unbiased():
    fractions = np.array([0.1, 0.5, 0.9, 0.0, 0.3, 0.7, 0.25])
    sizes = np.array([5, 100, 1, 7, 20, 20, 300])
    outcomes = np.array(
        [
            pivotal_round(fractions, sizes, np.random.default_rng(seed))
            for seed in range(3000)
        ]
    )
    assert outcomes @ sizes == pytest.approx(fractions @ sizes)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(fractions, abs=0.03)


def test_unrounded_document_is_usually_small():
    sizes = np.random.default_rng(0).lognormal(5.5, 1, 200).astype(int) + 1
    outcomes = [
        pivotal_round(np.full(200, 0.3), sizes, np.random.default_rng(seed))
        for seed in range(100)
    ]
    assert np.median(
        [sizes[outcome % 1 > 0].sum() for outcome in outcomes]
    ) < np.quantile(sizes, 0.25)


def test_redistributes_excess_until_targets_are_within_caps(spark):
    corpus = make_sized_documents(
        spark, {"a": [10], "b": [100], "c": [445], "d": [445], "unweighted": [0]}
    )
    mix = mix_sources(corpus, weights(spark, a=10.0, b=4.0, c=1.0, d=1.0))
    # b's initial allocation of 250 is below its cap, which it only reaches after receiving part of a's excess.
    expected = {"a": 30, "b": 300, "c": 335, "d": 335, "unweighted": 0}
    assert dict(mix.select("source", "target").collect()) == pytest.approx(expected)


def test_deep_tree_error_is_at_most_half_a_document_for_any_partitioning(spark):
    sizes = np.random.default_rng(1).integers(1, 21, 400).tolist()
    corpus = make_sized_documents(spark, {"hot": sizes[:300], "cold": sizes[300:]})
    weights_df = weights(spark, hot=1.0, cold=1.3)
    mix = mix_sources(corpus, weights_df, fan_in=8).toArrow()
    for _, group in mix.to_pandas().groupby("source"):
        ratio = group.target.max() / group.source_size.max()
        assert abs(group.taken.sum() - group.target.max()) <= 10
        assert set(group.copies) == {int(ratio), int(ratio) + 1}
    assert mix.num_rows == 400
    assert_same_rows(
        mix_sources(corpus.repartition(5, "text"), weights_df, fan_in=8), mix
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None, "é"),
        (2, " \t\x0b", "Z"),
        (3, "a b c", None),
        (4, "x y", "a"),
        (4, "x y", "a"),
    ]
    corpus = with_conflicting_columns(
        rows(spark, DOCUMENTS_SCHEMA, [*edge_cases, (None, "word " * 200_000, "b")])
    )
    weights_df = assign_cyclic_weights(corpus, (5, 2, 1))
    assert dict(weights_df.collect()) == {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}
    mix = mix_sources(corpus, weights_df)
    copy_counts = mix.select("doc_id", "size", "copies").orderBy("doc_id").collect()
    assert copy_counts == [
        (None, 200_000, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 3),
        (4, 2, 3),
        (4, 2, 3),
    ]
    mixed = apply_mix(corpus, mix)
    assert mixed.columns == corpus.columns
    assert dict(mixed.groupBy("doc_id").count().collect()) == {3: 3, 4: 6, None: 1}


def test_sources_with_null_ids_or_duplicate_rows_meet_targets(spark):
    records = [(None, f"text {i}", "unnamed") for i in range(5000)] + [
        (1, "same text", "identical")
    ] * 5000
    corpus = rows(spark, DOCUMENTS_SCHEMA, records)
    mix = mix_sources(corpus, weights(spark, unnamed=3.0, identical=7.0))
    assert sorted(mix.groupBy("source", "size", "copies").count().collect()) == [
        ("identical", 2, 1, 3000),
        ("identical", 2, 2, 2000),
        ("unnamed", 2, 0, 2000),
        ("unnamed", 2, 1, 3000),
    ]
    assert dict(apply_mix(corpus, mix).groupBy("source").count().collect()) == {
        "unnamed": 3000,
        "identical": 7000,
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = rows(spark, DOCUMENTS_SCHEMA, [])
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, (1,))).isEmpty()


def test_production_mix_allocates_full_corpus_size(spark, data_dir):
    mix = source_mix(spark, data_dir).toPandas()
    sources = mix.groupby("source").agg(
        {"size": "max", "taken": "sum", "target": "first"}
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (mix.taken <= 3 * mix["size"]).all()

    corpus = pd.read_parquet(f"{data_dir}/documents.parquet")
    corpus["size"] = [len((text or "").encode().split()) for text in corpus.text]
    assert dict(zip(mix.doc_id, mix["size"])) == dict(
        zip(corpus.doc_id, corpus["size"])
    )
    sizes = corpus.groupby("source")["size"].sum()
    source_weights = np.resize([5, 2, 1], len(sizes))
    low = 0
    high = sizes.sum()
    for _ in range(60):
        targets = np.minimum(source_weights * (low + high) / 2, 3 * sizes)
        low, high = (
            ((low + high) / 2, high)
            if targets.sum() < sizes.sum()
            else (low, (low + high) / 2)
        )
    assert dict(sources.target) == pytest.approx(dict(targets))
