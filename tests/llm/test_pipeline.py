"""Integration tests that run the corpus pipeline stages in sequence."""

import pytest

import corpus_pipeline
from barloom.sources.scratch import materialize
from tests.llm.corpus import abusive, with_conflicting_columns, junk, prose, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic labelled corpus (25% junk, 25% abusive) and return its directory."""
    path = tmp_path_factory.mktemp("corpus")
    texts = [(prose, abusive, prose, junk)[seed % 4](150, seed) for seed in range(400)]
    records = [
        (doc_id, text, "xx", f"source{doc_id % 3}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    rows(spark, DOCUMENTS_SCHEMA, records).write.parquet(
        str(path / "documents.parquet")
    )
    labels = [
        (doc_id, int(doc_id % 4 != 3), int(doc_id % 4 == 1)) for doc_id in range(400)
    ]
    rows(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = {
        1: prose(300, 901),
        2: junk(300, 902),
        3: abusive(300, 903),
        4: f"{prose(300, 901)} too",
        5: None,
    }
    texts |= {6: prose(100_000, 904), None: prose(300, 905), 7: ""}
    records = [
        (doc_id, text, None, "big" if doc_id == 6 else None, None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        rows(spark, DOCUMENTS_SCHEMA, records + records[:1])
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        assert stage(spark, docs.limit(0), folder).isEmpty()
        docs = materialize(stage(spark, docs, folder))
        doc_starts = docs.filter("start = 0") if name == "packing" else docs
        ids_by_stage[name] = sorted(
            row.doc_id or 0 for row in doc_starts.select("doc_id").collect()
        )
    assert ids_by_stage == {
        "quality": [0, 1, 1, 3, 4, 5, 6, 7],
        "toxicity": [0, 1, 1, 4, 5, 6, 7],
        "near_duplicates": [0, 1, 5, 6, 7],
        "mixing": [0, 0, 0, 1, 1, 1, 6],
        "packing": [0, 0, 0, 1, 1, 1, 6],
    }


def test_end_to_end_run_packs_only_clean_documents(spark, folder):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).select("doc_id").collect()
    }
    assert len(packed_ids) > 100 and all(doc_id % 2 == 0 for doc_id in packed_ids)
