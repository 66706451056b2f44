"""Helpers to read corpus tables, filter documents by id and expand rows by their repeat counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from barloom.session import estimate_size_bytes, get_shuffle_partitions, get_task_slots
from barloom.sources.scratch import materialize
from barloom.sources.tables import require_columns

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "benchmark": ("item_id", "text"),
}
MAX_BROADCAST_IDS = 1_000_000
REPEATS_PER_BLOCK = 4096
_TEXT_TABLES = ("documents", "pages")
# A single file of this size is worth parallelizing, but has one row group and would be read by a single task.
_REPARTITION_BYTE_RANGE = range(4 * 2**20, 128 * 2**20)


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the declared columns of ``directory/name.parquet``, raising an error if any is missing."""
    df = spark.read.parquet(f"{directory}/{name}.parquet")
    require_columns(df, TABLE_COLUMNS[name], name)
    if (
        name in _TEXT_TABLES
        and estimate_size_bytes(df) in _REPARTITION_BYTE_RANGE
        and len(df.inputFiles()) == 1
    ):
        df = df.repartition(get_task_slots(spark), TABLE_COLUMNS[name][0])
    return df.select(*TABLE_COLUMNS[name])


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose ``doc_id`` is in the single-column ``ids``, or exclude them with ``left_anti``.

    The ids are counted first. A small set is broadcast to avoid shuffling the texts; a large one uses a shuffle join.
    """
    ids = materialize(ids.toDF("doc_id").distinct().hint("rebalance"))
    return documents.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def expand_repeats(documents: DataFrame, max_count: int) -> DataFrame:
    """Replicate each document ``count`` times, adding a zero-based ``copy`` index.

    If any count exceeds ``REPEATS_PER_BLOCK``, blocks of copies are repartitioned first to avoid skew.
    """
    blocks = documents.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {REPEATS_PER_BLOCK}L)) AS first_copy"
    )
    if max_count > REPEATS_PER_BLOCK:
        blocks = blocks.repartition(
            get_shuffle_partitions(documents.sparkSession), "doc_id", "first_copy"
        )
    copy_indices = (
        f"sequence(first_copy, least(first_copy + {REPEATS_PER_BLOCK}, count) - 1)"
    )
    return blocks.selectExpr("*", f"explode({copy_indices}) AS copy").drop("first_copy")
