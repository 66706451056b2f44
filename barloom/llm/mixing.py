"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé 1998, Srinivasan 2001).

A source whose target is 1.4 times its size should contribute 1.4 copies of each document. Independent Bernoulli
sampling would miss the target by the square root of the source's size. Instead, pairs of documents exchange fractional
copies, weighted by word count, until one has an integer number of copies, which preserves the source's total. The
document left unrounded in each node of a reduction tree is passed up to the parent node.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from barloom.llm.tables import expand_repeats
from barloom.operators.joins import lookup_join, salted_join
from barloom.operators.ordered import numbered
from barloom.operators.slices import Ordering
from barloom.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_FLOAT_TOLERANCE = 1e-12


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    sources = materialize(documents.select("source").distinct())
    with_sort_keys = sources.withColumns(
        {"corpus": lit(0), "unnamed": isnull("source")}
    )
    ranked = numbered(
        with_sort_keys, Ordering(("corpus",), ("unnamed", "source")), "place"
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute each row's copy count: ``doc_id, size, source_size, target, taken, source, copies, text_hash``.

    Sizes are word counts of the full texts, and documents are never truncated or split.

    A total of ``budget`` times the corpus size is allocated to the sources by ``weight``. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed. A document's copy count is its source's
    target-to-size ratio, rounded up or down, and a source misses its target by at most half of one document. The
    result depends on ``seed``, but not on row order or partitioning. A task holds about ``fan_in`` documents at a
    time, regardless of source size.

    A null source is treated as a regular source, and a source missing from ``weights`` has a target of 0. Documents
    without words, including null texts, get no copies. Every input row yields an output row, even with a null or
    duplicate ``doc_id``. Rows with the same id, source and text are rounded as one record and split its copies
    evenly. Other columns are ignored, and empty input gives an empty result.
    """
    word_counts = documents.select(
        "doc_id", "source", _text_hash(), word_count().alias("size")
    )
    sizes = materialize(word_counts.groupBy(word_counts.columns).count())
    sources = _compute_source_targets(sizes, weights, budget, max_copies)
    n_leaves = ceil(col("n_documents") / fan_in)
    row_hash = xxhash64(lit(seed), "doc_id", "source", "text_hash")
    expected = when(
        col("size") > 0, col("target") / col("source_size") * col("count")
    ).otherwise(0.0)
    pending = lookup_join(_with_join_key(sizes), sources, "source_key").select(
        *sizes.columns,
        "source_size",
        "target",
        row_hash.alias("draw"),
        pmod(row_hash, n_leaves).alias("node"),
        expected.alias("copies"),
    )

    resolved = []
    is_integer = col("copies") == floor("copies")
    max_nodes, max_repeats = (
        value or 1
        for value in sources.agg(F.max(n_leaves), F.max("most_repeats")).first()
    )
    while max_nodes > 1:
        level_df = materialize(_round_nodes(pending, len(resolved)))
        resolved.append(level_df.filter(is_integer))
        pending = level_df.filter(~is_integer).withColumn(
            "node", expr(f"node div {fan_in}")
        )
        max_nodes = -(-max_nodes // fan_in)
    rounded = reduce(
        DataFrame.unionByName, resolved, _round_nodes(pending, len(resolved))
    )
    copies = expr("(bigint(round(copies)) + copy) div count")
    sampled_words = (copies * col("size")).alias("taken")
    return expand_repeats(rounded, max_repeats).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
        "text_hash",
    )


def apply_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``documents``, with all columns, by its copy count in ``mix``.

    Rows with the same id, source and text share one representative row, chosen by a hash of their columns.
    """
    copy_counts = materialize(
        mix.select(struct("doc_id", "source", "text_hash").alias("key"), "copies")
    )
    rows = documents.select(
        struct("doc_id", "source", _text_hash()).alias("key"),
        struct("*").alias("document"),
    )
    if copy_counts.groupBy("key").count().filter("count > 1").isEmpty():
        rows = rows.join(copy_counts.filter("copies > 0"), "key")
    else:
        deduplicated = rows.groupBy("key").agg(
            expr("min_by(document, xxhash64(string(document))) AS document")
        )
        rows = salted_join(
            copy_counts.filter("copies > 0"), materialize(deduplicated), "key"
        )
    return rows.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def pivotal_round(
    fractions: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one fraction to 0 or 1, preserving each expected value and the exact size-weighted sum.

    The largest documents are paired first, so the unrounded one, which causes the source's error, tends to be small.
    """
    order = np.argsort(-sizes, kind="stable")
    order = order[fractions[order] > 0].tolist()
    probs = fractions.tolist()
    n_words = sizes.tolist()
    pivot = None
    for other, random_value in zip(order, rng.random(len(order)).tolist()):
        if pivot is None:
            pivot = other
            continue
        gain = min((1 - probs[pivot]) * n_words[pivot], probs[other] * n_words[other])
        loss = min(probs[pivot] * n_words[pivot], (1 - probs[other]) * n_words[other])
        transfer = gain if random_value * (gain + loss) < loss else -loss
        updates = ((pivot, transfer), (other, -transfer))
        pivot = None
        for index, delta in updates:
            probs[index] += delta / n_words[index]
            if _FLOAT_TOLERANCE < probs[index] < 1 - _FLOAT_TOLERANCE:
                pivot = index
            else:
                probs[index] = round(probs[index])
    return np.array(probs, float)


def _round_nodes(pending: DataFrame, level: int) -> DataFrame:
    def round_node(node: pa.Table) -> pa.Table:
        node = node.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        rng = np.random.default_rng([node["draw"][0].as_py() % 2**64, level])
        fractions, integer_parts = np.modf(node["copies"].to_numpy())
        copies = integer_parts + pivotal_round(fractions, node["size"].to_numpy(), rng)
        return node.drop_columns("copies").append_column(node.field("copies"), [copies])

    return pending.groupBy("source", "node").applyInArrow(round_node, pending.schema)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Raise the words per unit of weight until no more sources hit their cap. Only sums are collected to the driver."""
    aggregations = (
        "sum(size * count) AS source_size",
        "count(*) AS n_documents",
        "max(count) AS most_repeats",
    )
    totals = _with_join_key(sizes).groupBy("source_key").agg(*map(expr, aggregations))
    source_weights = (
        _with_join_key(weights)
        .groupBy("source_key")
        .agg(F.max("weight").alias("weight"))
    )
    # Decimal sums are order-independent, which keeps reruns deterministic.
    weight = greatest(col("weight").try_cast("decimal(28, 12)"), lit(0))
    sources = materialize(
        totals.join(source_weights, "source_key", "left").withColumn("weight", weight)
    )
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        corpus_size, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        updated = (
            (budget * corpus_size - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if updated <= words_per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), col("weight") * words_per_weight)
            )
        words_per_weight = updated


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _with_join_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key by wrapping ``source`` in a struct."""
    return df.withColumn("source_key", struct("source"))
