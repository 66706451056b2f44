"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from barloom.operators.joins import lookup_join
from barloom.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, component`` for every non-root node, where ``component`` is the smallest reachable node.

    ``pairs`` is a two-column edge list. Direction, duplicates, self-loops and nulls are ignored. The number of
    iterations is logarithmic in the longest path, and no task collects a node's neighbours, so high-degree nodes
    are safe.
    """
    valid = pairs.toDF("one", "other").filter("one != other")
    edges = _stored(
        valid.select(
            greatest("one", "other").alias("node"),
            least("one", "other").alias("parent"),
        )
    )
    while not _is_star_forest(edges):
        edges = _stored(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined = lookup_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return lookup_join(edges, _min_parents(edges), "node").select(
        child.alias("node"), col("least").alias("parent")
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    nodes = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        nodes.groupBy("node")
        .agg(expr("bool_or(has_parent) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges.distinct())
