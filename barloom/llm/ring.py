"""Pair each document with its neighbour in id order, using size-bounded range partitions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    octet_length,
)

from barloom.llm.batches import whole_text
from barloom.operators.ordered import accumulate, running_sum
from barloom.operators.slices import Ordering
from barloom.session import broadcast_value, get_task_slots
from barloom.sources.scratch import materialize

TASK_BYTES = 32 * 2**20
# Range bounds are broadcast, so cap the partition count and let partitions grow instead.
MAX_TASKS = 2**21
_MIN_ID = -(2**63)
# Estimated per-row overhead in addition to the text.
_ROW_BYTES = 64


def with_next_text(documents: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Return ``doc_id, text, next_text``, taking ``next_text`` from the next smaller id and wrapping around.

    Documents are range-partitioned by id into about ``task_bytes`` of text each. Each text is shuffled once to its
    partition, and the text at a partition's upper bound is also replicated to the following partition.

    Null texts are treated as empty and null ids as the smallest. Every input row produces an output row. Rows with the
    same id share a partition and follow each other in descending text order. A single document is paired with itself.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), whole_text().alias("text"))
    texts = texts.withColumn("key", coalesce("doc_id", lit(_MIN_ID)))
    bounds = _compute_range_bounds(texts, task_bytes)
    bounds_bc = broadcast_value(documents.sparkSession, bounds)
    n_tasks = max(1, len(bounds))

    def assign_partitions(keys: pa.Array) -> pa.Array:
        indices = bounds_bc.value.searchsorted(keys.to_numpy())
        return pa.StructArray.from_arrays(
            [indices, bounds_bc.value[indices] == keys.to_numpy()], ["home", "is_end"]
        )

    assigned = texts.withColumn(
        "at", arrow_udf(assign_partitions, "home bigint, is_end boolean")("key")
    )
    replicated = assigned.selectExpr(
        "*", "explode(sequence(0, int(at.is_end))) AS lent"
    )
    routed = replicated.selectExpr(
        "doc_id", "text", "lent", f"int((at.home + lent) % {n_tasks}) AS task"
    )
    previous_text = lag("text").over(
        Window.partitionBy("task").orderBy(desc("lent"), "doc_id", "text")
    )
    paired = routed.repartitionById(n_tasks, "task").withColumn(
        "next_text", previous_text
    )
    return paired.filter("lent = 0").select("doc_id", "text", "next_text")


def _compute_range_bounds(texts: DataFrame, task_bytes: int) -> np.ndarray:
    size_bytes = F.sum(octet_length("text") + _ROW_BYTES).alias("weight")
    sizes = materialize(
        texts.groupBy("key").agg(size_bytes).withColumn("corpus", lit(0))
    )
    total = sizes.agg(F.sum("weight")).first()[0] or 0
    range_bytes = (
        max(
            min(task_bytes, total // get_task_slots(texts.sparkSession)),
            total // MAX_TASKS,
        )
        + 1
    )
    offsets = accumulate(
        sizes, Ordering(("corpus",), ("key",)), end=running_sum(col("weight"))
    )
    return np.sort(
        offsets.groupBy(expr(f"end div {range_bytes}"))
        .agg(F.max("key").alias("key"))
        .toArrow()["key"]
    )
