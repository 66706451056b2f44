"""Near-duplicate detection with SimHash (Charikar 2002): similar texts get fingerprints that differ in few bits.

Texts are read once and never shuffled. All later steps work on the distinct fingerprints, so any number of exact
duplicates is processed as a single row.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from barloom.llm.batches import (
    byte_view,
    expand_ranges,
    split_words,
    text_udf,
    whole_text,
)
from barloom.llm.byte_index import MAX_CELL_ROWS, find_spanning_edges
from barloom.llm.components import connected_components
from barloom.operators.joins import lookup_join
from barloom.sources.scratch import materialize

SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    max_distance: int = 3,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Cluster near-duplicate documents by ``simhash``, returning ``doc_id, fingerprint, component_id, kept``.

    Two documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``, with no
    false negatives. ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    flagged as ``kept``. ``max_cell_rows`` limits how many rows a task compares at once and only affects the plan.

    Null texts and texts without words have fingerprint 0 and are clustered like any other. Every input row is returned
    and fingerprinted from its own full text, even if its ``doc_id`` is null or duplicated; null ids sort last. Other
    columns are ignored, and empty input gives an empty result.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        documents.select(F.col("doc_id").cast("long"), fingerprint)
    )
    vertices = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots = connected_components(
        find_spanning_edges(vertices, max_distance, max_cell_rows)
    ).toDF("fingerprint", "root")
    members = roots.union(roots.select("root", "root").distinct()).join(
        vertices, "fingerprint"
    )
    component_ids = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labelled = vertices.join(
        lookup_join(members.drop("least_id"), component_ids, "root"),
        "fingerprint",
        "left",
    )
    component_lookup = labelled.select(
        "fingerprint", coalesce("component_id", "least_id").alias("component_id")
    )
    clustered = lookup_join(hashed_docs, component_lookup, "fingerprint")
    return clustered.selectExpr(
        "doc_id", "fingerprint", "component_id", "doc_id <=> component_id AS kept"
    )


def simhash(text: Column | str, shingle_words: int = 5) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` words joined by spaces, with A-Z lowercased. Repeated shingles count every time.
    A text with fewer words has a single shingle made of all its words.
    """
    if shingle_words < 1:
        raise ValueError("Shingles need at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, counts = _shingle_hashes(texts, shingle_words)
        offsets = np.repeat(np.arange(len(texts)) * 256, counts)
        byte_cols = hashes.view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(offsets + col, minlength=256 * len(texts)).reshape(-1, 256)
            for col in byte_cols
        )
        bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
        return pa.array(
            np.packbits(2 * bit_counts > counts[:, None], bitorder="little").view(
                np.int64
            )
        )

    return text_udf(compute_fingerprints, "bigint")(whole_text(text))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the count per text. Shingles are sliced from one buffer of space-joined words."""
    vocabulary, indices, offsets = split_words(pc.ascii_lower(texts))
    content, byte_offsets = byte_view(
        pc.binary_replace_slice(vocabulary, 0, 0, " ").take(indices)
    )
    n_words = np.diff(offsets)
    buffer = content.tobytes()
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = expand_ranges(offsets[:-1], counts)
    ends = np.minimum(starts + shingle_words, np.repeat(offsets[1:], counts))
    shingles = [
        buffer[start:end]
        for start, end in zip(
            (byte_offsets[starts] + 1).tolist(), byte_offsets[ends].tolist()
        )
    ]
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
            np.uint64,
            len(shingles),
        ),
        counts,
    )
