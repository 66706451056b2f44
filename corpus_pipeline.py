"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a Spark session, the previous stage's output and the data directory, which holds the labelled documents
used to train the classifiers. Every stage except the last preserves its input columns, and empty input produces empty
output. Texts are processed in full, regardless of length. The filters treat duplicate rows identically, and a score
equal to the threshold is assigned to the positive class (good or toxic).

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from barloom.llm import queries
from barloom.llm.mixing import apply_mix
from barloom.llm.near_duplicates import drop_near_duplicates
from barloom.llm.tables import read_corpus_table
from barloom.session import build_session
from barloom.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality classifier rejects. Null and empty texts score like a typical text."""
    scored_df = queries.quality_model(spark, sf_dir).score(_nest_input_columns(docs))
    return scored_df.filter(col("score") >= queries.DECISION_THRESHOLD).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the toxicity classifier rejects. Null and empty texts are kept."""
    scored_df = queries.toxicity_model(spark, sf_dir).score(_nest_input_columns(docs))
    return scored_df.filter(col("score") < queries.DECISION_THRESHOLD).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at 80% similarity over five-word shingles. Texts with no words are always kept.

    Each group keeps the row with the smallest ID, with ties broken by a hash of the row's columns.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the target source weights. Texts with no words are dropped."""
    return apply_mix(docs, queries.production_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the resulting chunks into sequences of 1,024 tokens.

    Null or empty texts produce only the end token, long texts are split, and chunks of equal length are ordered by ID.
    """
    return queries.packing_manifest(docs, "copy", "token_ids")


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that an existing ``score`` column is not overwritten."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)
