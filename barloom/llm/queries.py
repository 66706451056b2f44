"""Entry points that run the corpus operators with production settings, given a SparkSession and a data directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, when

from barloom.llm.alignment import align_tokenizers
from barloom.llm.mixing import assign_cyclic_weights, mix_sources
from barloom.llm.near_duplicates import near_duplicates
from barloom.llm.neighbours import nearest_neighbours
from barloom.llm.packing import pack_documents
from barloom.llm.quality import QualityModel, fit_quality
from barloom.llm.search import search
from barloom.llm.simhash import simhash_duplicates
from barloom.llm.style_tree import extract_main_text
from barloom.llm.tables import read_corpus_table
from barloom.llm.tokens import tokenizer_file
from barloom.llm.toxicity import ToxicityModel, fit_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
# Minimum score for classifying a document as good or as toxic.
DECISION_THRESHOLD = 0.3
# (modulus, remainder) per label. A document is held out of training if crc32(doc_id) % modulus == remainder.
HOLDOUT_SPLITS = {"quality": (5, 0), "toxic": (4, 2)}
# Rows whose id is divisible by this are used as queries.
QUERY_STRIDE = 100
# The tokenizer to align with the production tokenizer.
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BENCHMARK_MATCHES_SQL = (
    files(__package__).joinpath("benchmark_matches.sql").read_text("utf-8")
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count to take from each document for a same-size corpus with cyclic source weights 5, 2, 1."""
    return production_mix(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out of training."""
    return _decisions(
        toxicity_model(spark, data_dir),
        read_corpus_table(spark, data_dir, "documents"),
        "toxic",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether its label was held out of training."""
    return _decisions(
        quality_model(spark, data_dir),
        read_corpus_table(spark, data_dir, "documents"),
        "quality",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding, with the Euclidean distance as ``score``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(queries, embeddings, k=10).withColumnRenamed(
        "distance", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 80% of their four-word shingles."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by the relevance of their shared terms."""
    items = read_corpus_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    return search(
        read_corpus_table(spark, data_dir, "documents"), items, k=20
    ).withColumnRenamed("query_id", "item_id")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by corpus frequency."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    documents = read_corpus_table(spark, data_dir, "documents")
    aligned = align_tokenizers(
        documents,
        tokenizer_file(),
        tokenizer_file(name=SENTENCEPIECE_MODEL),
        keep=hash_groups,
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and cluster fingerprints within Hamming distance 2."""
    clusters = simhash_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def production_mix(documents: DataFrame) -> DataFrame:
    """Mix the given documents using ``SOURCE_WEIGHTS``."""
    return mix_sources(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def packing_manifest(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Pack the given documents with the production tokenizer, replacing each piece's token ids with a checksum."""
    pieces = pack_documents(documents, tokenizer_file()).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    manifest_columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return pieces.select(*manifest_columns, *extra_columns)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labelled documents in ``data_dir``."""
    return fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        _training_labels(spark, data_dir, "toxic"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``."""
    return fit_quality(
        read_corpus_table(spark, data_dir, "documents"),
        _training_labels(spark, data_dir, "quality"),
    )


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label_col)).select(
        "doc_id", col(label_col).alias("label")
    )


def _is_held_out(label_col: str) -> Column:
    modulus, remainder = HOLDOUT_SPLITS[label_col]
    return crc32(col("doc_id").cast("string").cast("binary")) % modulus == remainder


def _decisions(
    model: QualityModel | ToxicityModel, documents: DataFrame, label_col: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    scored = model.score(documents.select("doc_id", "text"))
    return scored.select(
        "doc_id",
        _is_held_out(label_col).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
