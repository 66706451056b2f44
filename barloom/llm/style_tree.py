"""Main-text extraction with site style trees (Yi, Liu and Li 2003).

The pages of a host are merged into one tree. Branches with the same layout and text across pages are boilerplate;
those that vary are content. Both kinds of variation are measured by entropy. The merge is two aggregations over
counts, so a host of any size is distributed across the cluster and no task holds its tree. Each page is parsed once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    lower,
    md5,
    nullif,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barloom.llm.batches import text_udf, whole_text
from barloom.llm.page_layout import OUTLINE_FIELDS, outline
from barloom.llm.pruning import Node, flag_content_nodes
from barloom.operators.joins import broadcast_if_small
from barloom.sources.scratch import materialize

# Pseudo-count added to a node's page count when normalizing entropy, so two or three similar pages are weak evidence.
PRIOR_PAGES = 2
# Target number of pages per salt bucket when joining a layout's pages to its keep flags.
PAGES_PER_TASK = 20_000


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(
        lower(regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1)),
        lit(""),
    )


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Build each host's style tree from ``url`` and ``html``: one row per ``host`` and ``node``, with its ``parent``.

    The node occurs on ``n_pages`` distinct pages, ``repeats`` times on average. ``presentation`` is the entropy of its
    child layouts. ``chars`` is the length of its own text per page, and ``informative`` is that length after excluding
    link text and down-weighting blocks repeated across pages. ``prior`` is the fraction of its pages that do not mark
    it as boilerplate. Entropies are normalized by the node's page count, so a section's score is independent of host
    size.
    """
    return _merge_outlines(_materialize_outlines(pages.select("url", "html")))


def extract_main_text(
    pages: DataFrame, tree: DataFrame | None = None, threshold: float = 0.5
) -> DataFrame:
    """Remove boilerplate and return ``page_id, url, text``, with the remaining blocks in page order, one per line.

    The style ``tree`` is built from ``pages`` unless one is given. Pruning depends only on the tree and follows
    ``flag_content_nodes``. Pages of a host with the same nodes share a layout, which is joined to the tree by node and
    classified once. Each page is therefore joined only to the flags for its own nodes, however many its host has.

    Pages are parsed in full regardless of length or depth, and null or empty ``html`` gives empty text. A page whose
    URL is null or has no host is treated as its own site. Every input row is returned and duplicates get the same
    text, but duplicate pages count once in the tree. Other columns are ignored, and empty input gives an empty result.
    """
    outlines = _materialize_outlines(pages.select("page_id", "url", "html"))
    n_tasks = ceil(count("*") / PAGES_PER_TASK).alias("n_tasks")
    layouts = materialize(outlines.groupBy("layout", "host", "nodes").agg(n_tasks))
    keep_flags = _compute_keep_flags(
        layouts, _merge_outlines(outlines) if tree is None else tree, threshold
    )
    flagged = _with_keep_flags(outlines, keep_flags)
    text = array_join(
        F.filter("blocks", lambda block: col("kept")[block.place])["text"], "\n"
    )
    return flagged.select("page_id", "url", text.alias("text"))


def _materialize_outlines(pages: DataFrame) -> DataFrame:
    """Parse pages into ``OUTLINE_FIELDS``, add ``host`` and the ``layout`` and ``content`` hashes, and materialize."""
    outline_type = to_arrow_type(StructType.fromDDL(OUTLINE_FIELDS))
    parse_udf = text_udf(
        lambda htmls: pa.array(list(map(outline, htmls.to_pylist())), outline_type),
        OUTLINE_FIELDS,
    )
    parsed = pages.withColumn("html", parse_udf(whole_text("html"))).selectExpr(
        "* EXCEPT (html)", "html.*"
    )
    hashed = parsed.withColumn("content", xxhash64("nodes", "blocks"))
    with_host = hashed.withColumn(
        "host", coalesce(extract_host("url"), F.hex("content"))
    )
    return materialize(
        with_host.withColumn(
            "layout", md5(to_json(struct("host", "nodes.node", "nodes.end")))
        )
    )


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    """Aggregate outlines into per-node statistics. A node's features are its styles (one per page) and block hashes."""
    metrics = ("present", "elements", "marked", "chars", "plain")

    def build_feature(node_idx: Column, value: Column, **counts: Column) -> Column:
        node = [col("nodes")[node_idx][name].alias(name) for name in ("node", "parent")]
        return struct(
            *node,
            value.alias("feature"),
            *[counts.get(name, lit(0)).alias(name) for name in metrics],
        )

    def build_style_feature(info: Column, node_idx: Column) -> Column:
        return build_feature(
            node_idx,
            info.style,
            present=lit(1),
            elements=info.elements,
            marked=info.marked,
        )

    def build_block_feature(block: Column) -> Column:
        return build_feature(
            block.place,
            block.text,
            chars=block.chars,
            plain=block.chars - block.link_chars,
        )

    def hash_block(block: Column) -> Column:
        return block.withField("chars", length(block.text)).withField(
            "text", xxhash64(block.text)
        )

    blocks = array_distinct(transform("blocks", hash_block)).alias("blocks")
    pages = outlines.select("host", "nodes", "looks", blocks).distinct()
    features = pages.select(
        "host",
        inline(
            concat(
                transform("looks", build_style_feature),
                transform("blocks", build_block_feature),
            )
        ),
    )
    sums = [F.sum(name).alias(name) for name in metrics]
    group_keys = ("host", "node", "parent")
    feature_counts = features.groupBy(*group_keys, "feature").agg(
        count("*").alias("uses"), *sums
    )
    entropy_terms = expr("sum(present * ln(uses)) AS style_mass"), expr(
        "sum(plain * ln(uses)) AS repetition"
    )
    scale = f"ln(present + {PRIOR_PAGES})"
    return (
        feature_counts.groupBy(*group_keys)
        .agg(*sums, *entropy_terms)
        .selectExpr(
            *group_keys,
            "present AS n_pages",
            "elements / present AS repeats",
            "1 - marked / present AS prior",
            f"round(greatest(ln(present) - style_mass / present, 0D) / {scale}, 9) AS presentation",
            "chars / present AS chars",
            f"round(greatest(plain - repetition / {scale}, 0D) / present, 6) AS informative",
        )
    )


def _compute_keep_flags(
    layouts: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Compute each layout's per-node ``kept`` flags. The list collected per layout is no larger than one page."""

    def to_node(fields: dict) -> Node:
        return Node(
            **{name: value for name, value in fields.items() if value is not None}
        )

    def classify_nodes(batch: pa.Array) -> pa.Array:
        node_lists = (list(map(to_node, nodes.as_py())) for nodes in batch)
        return pa.array(
            [flag_content_nodes(nodes, threshold) for nodes in node_lists],
            pa.list_(pa.bool_()),
        )

    exploded = layouts.selectExpr(
        "layout", "n_tasks", "host", "posexplode(nodes)"
    ).select("*", "col.*")
    node_stats = exploded.join(tree, ["host", "node"], "left")
    sorted_nodes = sort_array(
        collect_list(struct("pos", struct(*Node._fields).alias("rated")))
    )["rated"]
    grouped = node_stats.groupBy("layout", "n_tasks").agg(sorted_nodes.alias("rated"))
    return materialize(
        grouped.withColumn(
            "kept", arrow_udf(classify_nodes, "array<boolean>")("rated")
        ).drop("rated")
    )


def _with_keep_flags(outlines: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Join pages to their keep flags. Spark broadcasts a small flag table; otherwise salting spreads skewed layouts."""
    skewed_layouts = broadcast_if_small(
        keep_flags.where("n_tasks > 1").select("layout", "n_tasks")
    )
    salt = zeroifnull(pmod(xxhash64("page_id", "url", "content"), col("n_tasks")))
    salted = outlines.join(skewed_layouts, "layout", "left").withColumn("turn", salt)
    replicated_flags = keep_flags.selectExpr(
        "layout", "kept", "explode(sequence(0, n_tasks - 1)) AS turn"
    )
    return salted.join(replicated_flags, ["layout", "turn"])
