"""Derive a metadata record and a plain-text conversion record from each response in a web archive."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.batches import chunked
from barloom.llm.dom import parse_page
from barloom.llm.messages import (
    headers_to_dict,
    content_length,
    decode_body,
    digest_matches,
    split_message,
)
from barloom.llm.warc import labelled_digest, record_id, warc_record

# WARC-Date is mandatory, so this is the fallback when the source record has no date.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_HEADERS_TYPE = "array<struct<name: string, value: string>>"
# Schema of the JSON body of a metadata record.
METADATA_FIELDS = (
    "refers_to string, target_uri string, date string, problem string, source_block_digest string, "
    "source_payload_digest string, digests_match boolean, payload_length bigint, http_status int, "
    f"warc_headers {_HEADERS_TYPE}, http_headers {_HEADERS_TYPE}, title string, links array<string>"
)
_STATUS_LINE_PATTERN = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})\b")


def build_derivatives(
    records_df: DataFrame, max_decompressed_bytes: int | None = None
) -> DataFrame:
    """Convert the responses in the binary column ``record`` into derived records, without a shuffle.

    Each response produces a ``metadata`` record: JSON with its original WARC and HTTP headers, its digests and whether
    they match, its title and its links. An HTML or plain-text response also produces a ``conversion`` record with all
    its visible text. Both reference the response's id, URI and date, and the metadata links to the conversion through
    ``WARC-Concurrent-To``. The output columns are ``record_type, record_id, refers_to, concurrent_to, target_uri, date,
    content_length, block_digest, source_block_digest, source_payload_digest, problem`` and the serialized ``record``.

    Bodies are converted in full, whatever their length. To guard against decompression bombs in an untrusted archive,
    set ``max_decompressed_bytes``; a body that exceeds the limit is reported in ``problem``.

    Other record types are skipped. A null, malformed or truncated record, or a body that cannot be decoded, produces
    only metadata, with ``problem`` set. An empty page produces an empty conversion. Ids are derived from the source
    bytes, so duplicate records produce identical derivatives. Other columns are ignored, and empty input returns no rows.
    """
    schema_ddl = f"{METADATA_FIELDS}, source_hash string, text string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunked(batches, "record"):
            parsed = (
                _describe_record(record, max_decompressed_bytes)
                for record in chunk["record"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(list(filter(None, parsed)), arrow_schema)

    responses_df = records_df.select(
        coalesce("record", lit(b"")).alias("record")
    ).mapInArrow(parse_batches, schema_ddl)
    metadata = to_json(struct(*StructType.fromDDL(METADATA_FIELDS).names))
    conversion_id = when(
        isnotnull("text"), record_id(lit("conversion"), col("source_hash"))
    )
    derivatives = array(
        _build_derivative("metadata", "application/json", metadata, conversion_id),
        _build_derivative(
            "conversion", "text/plain; charset=utf-8", col("text"), lit(None)
        ),
    )
    source_cols = ["source_block_digest", "source_payload_digest", "problem"]
    derived_df = responses_df.select(
        "refers_to", "target_uri", "date", *source_cols, inline(derivatives)
    ).where("block IS NOT NULL")
    headers = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": coalesce("date", lit(UNKNOWN_DATE)),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": col("concurrent_to"),
        "WARC-Block-Digest": col("block_digest"),
        "WARC-Source-Payload-Digest": col("source_payload_digest"),
        "Content-Type": col("content_type"),
    }
    return derived_df.withColumn("block_digest", labelled_digest(col("block"))).select(
        *(
            "record_type",
            "record_id",
            "refers_to",
            "concurrent_to",
            "target_uri",
            "date",
        ),
        F.length("block").cast("long").alias("content_length"),
        "block_digest",
        *source_cols,
        warc_record(headers, col("block")).alias("record"),
    )


def _build_derivative(
    record_type: str, content_type: str, content: Column, concurrent_to: Column
) -> Column:
    return struct(
        lit(record_type).alias("record_type"),
        record_id(lit(record_type), col("source_hash")).alias("record_id"),
        concurrent_to.cast("string").alias("concurrent_to"),
        lit(content_type).alias("content_type"),
        content.cast("binary").alias("block"),
    )


def _describe_record(record: bytes, max_bytes: int | None) -> dict | None:
    version, headers, body = split_message(record)
    header_map = headers_to_dict(headers)
    length = content_length(headers)
    metadata = {
        "source_hash": hashlib.sha256(record).hexdigest(),
        "refers_to": header_map.get("warc-record-id"),
        "target_uri": header_map.get("warc-target-uri"),
        "date": header_map.get("warc-date"),
        "source_block_digest": header_map.get("warc-block-digest"),
        "source_payload_digest": header_map.get("warc-payload-digest"),
        "warc_headers": headers,
    }
    if (
        not version.startswith("WARC/")
        or length is None
        or "warc-type" not in header_map
    ):
        return metadata | {"problem": "malformed record"}
    if header_map["warc-type"].lower() != "response":
        return None
    if len(body) < length:
        return metadata | {"problem": "truncated record"}
    block = body[:length]
    status_line, http_headers, payload = split_message(block)
    if not (status_match := _STATUS_LINE_PATTERN.match(status_line)):
        return metadata | {"problem": "not an HTTP response"}
    digest_inputs = {"warc-block-digest": block, "warc-payload-digest": payload}
    checks = tuple(
        digest_matches(header_map.get(header), content)
        for header, content in digest_inputs.items()
    )
    metadata |= {
        "digests_match": None if checks == (None, None) else False not in checks,
        "payload_length": len(payload),
        "http_status": int(status_match[1]),
        "http_headers": http_headers,
    }
    return metadata | _parse_payload(payload, headers_to_dict(http_headers), max_bytes)


def _parse_payload(
    payload: bytes, headers: dict[str, str], max_bytes: int | None
) -> dict:
    media_type = (
        headers.get("content-type", "text/html").partition(";")[0].strip().lower()
    )
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return {}
    try:
        content = decode_body(payload, headers, max_bytes)
    except ValueError as error:
        return {"problem": str(error)}
    if media_type == "text/plain":
        return {"text": content}
    page = parse_page(content)
    return {
        "title": page.title,
        "links": page.links,
        "text": "\n".join(block.text for block in page.blocks),
    }
