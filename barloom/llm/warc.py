"""Build WARC 1.1 records as a binary ``record`` column, and read and write WARC files."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha2,
)

from barloom.llm.batches import CHUNK_BYTES
from barloom.llm.messages import content_length, split_message

RECORD_END = "\r\n\r\n"


def labelled_digest(content: Column) -> Column:
    """Return the SHA-256 digest of binary content in WARC header format, ``sha256:<hex>``."""
    return concat(lit("sha256:"), sha2(content, 256))


def record_id(*name_parts: Column) -> Column:
    """Build a record id from a name-based UUID, so it is deterministic across reruns and task retries."""
    hex_digest = md5(concat_ws("\n", *name_parts))
    return regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def warc_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialize a record, adding ``Content-Length``, omitting null headers and removing line breaks from values."""
    fields = {**headers, "Content-Length": length(block).cast("string")}
    lines = [
        concat(lit(f"{name}: "), _remove_line_breaks(value))
        for name, value in fields.items()
    ]
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))
    return concat(header.cast("binary"), block, lit(RECORD_END.encode()))


def write_warc(records_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null records to a new directory, one archive per task. Compression is per file, not per record."""
    # The text writer does not validate string bytes and appends lineSep, which restores the stripped terminator.
    content = expr(
        f"CAST(substring(record, 1, length(record) - {len(RECORD_END)}) AS string)"
    )
    records_df.filter("record IS NOT NULL").select(content).write.text(
        path, compression, lineSep=RECORD_END
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives under ``path`` as ``file, record_no, record`` rows.

    Archives may be uncompressed, or gzipped per file or per record. A task loads one whole file (at most 2 GB on disk)
    and decompresses it record by record. Bytes between records are skipped. For a truncated or corrupt file, the
    partially read last record is returned as is.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            rows, n_bytes = [], 0
            for record_no, record in enumerate(_iter_records(content.as_buffer())):
                rows.append(
                    {
                        "file": file_path.as_py(),
                        "record_no": record_no,
                        "record": record,
                    }
                )
                n_bytes += len(record)
                if n_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, n_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        extract_records, "file string, record_no bigint, record binary"
    )


def _remove_line_breaks(value: Column) -> Column:
    return replace(replace(value, lit("\r")), lit("\n"))


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    record = bytearray()
    try:
        for line in stream:
            if record or line.startswith(b"WARC/"):
                record += line
            if record and not line.strip():
                end = len(record) + (
                    content_length(split_message(bytes(record)).headers) or 0
                )
                while chunk := stream.read1(min(end - len(record), CHUNK_BYTES)):
                    record += chunk
                yield bytes(record) + (
                    RECORD_END.encode() if len(record) == end else b""
                )
                record.clear()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        # Yield even if the buffer is empty, so corruption between two records still surfaces as a row.
        yield bytes(record)
        return
    if record:
        yield bytes(record)
