"""Test WARC files and their derivatives. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from barloom.llm.messages import headers_to_dict, decode_body, split_message
from barloom.llm.warc import read_warc, write_warc
from barloom.llm.warc_derivatives import build_derivatives
from tests.llm.corpus import with_conflicting_columns, prose, rows
from tests.support import get_executed_plan

PAGE = "<title>T</title><nav><a href='/a?b&amp;c'>Menu</a></nav><p>Café\r\n\r\nWARC/1.1<script>x</script>"


def record(block, kind="response", **headers):
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Target-URI": "http://a.example/",
    }
    fields |= {
        "WARC-Date": "2024-05-06T07:08:09Z",
        "Content-Length": len(block),
    } | headers
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def response(payload, content_type="text/html", digested=None):
    digest = base64.b32encode(hashlib.sha1(digested or payload).digest()).decode()
    header_text = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n c\r\n\r\n"
    return record(
        header_text.encode() + payload, **{"WARC-Payload-Digest": f"sha1:{digest}"}
    )


def make_records_df(spark, records):
    return rows(spark, "record binary", [(content,) for content in records])


def get_content_block(row):
    _, headers, body = split_message(row.record)
    header_map = headers_to_dict(headers)
    block = body.removesuffix(b"\r\n\r\n")
    assert int(header_map["content-length"]) == row.content_length == len(block)
    assert (
        header_map["warc-block-digest"]
        == row.block_digest
        == f"sha256:{hashlib.sha256(block).hexdigest()}"
    )
    assert (header_map["warc-record-id"], header_map.get("warc-refers-to")) == (
        row.record_id,
        row.refers_to,
    )
    return block.decode()


def test_response_produces_linked_metadata_and_conversion_records(spark):
    source = response(PAGE.encode())
    derived_df = build_derivatives(make_records_df(spark, [source]))
    metadata, conversion = derived_df.collect()
    assert (metadata.record_type, conversion.record_type) == ("metadata", "conversion")
    assert metadata.refers_to == conversion.refers_to == "<urn:test:1>"
    assert metadata.concurrent_to == conversion.record_id != metadata.record_id
    assert uuid.UUID(conversion.record_id.strip("<>")).version == 3
    assert (conversion.target_uri, conversion.date) == (
        "http://a.example/",
        "2024-05-06T07:08:09Z",
    )
    assert get_content_block(conversion) == "Menu\nCafé WARC/1.1"

    meta = json.loads(get_content_block(metadata))
    assert [tuple(header.values()) for header in meta["warc_headers"]] == split_message(
        source
    ).headers
    assert [header["value"] for header in meta["http_headers"]] == [
        "text/html",
        "a",
        "b c",
    ]
    assert (meta["title"], meta["links"], meta["http_status"]) == (
        "T",
        ["/a?b&c"],
        200,
    ) and meta["digests_match"]
    assert meta["source_payload_digest"] == conversion.source_payload_digest
    assert "Exchange" not in get_executed_plan(derived_df)


def test_handles_malformed_and_edge_case_records(spark):
    long_text = prose(400_000, 1)
    records = [
        None,
        b"junk",
        response(b"cut off here")[:-9],
        record(b"dns data"),
        record(b"GET /", "request"),
    ]
    records += [
        response(b"\x89PNG", "image/png", digested=b"other"),
        response(b""),
        response(b""),
    ]
    records += [response(long_text.encode(), "text/plain")]
    derived_rows = build_derivatives(
        with_conflicting_columns(make_records_df(spark, records))
    ).collect()
    metadata = [
        json.loads(get_content_block(row))
        for row in derived_rows
        if row.record_type == "metadata"
    ]
    expected_problems = [
        "malformed record",
        "malformed record",
        "truncated record",
        "not an HTTP response",
    ]
    assert [entry.get("problem") for entry in metadata] == expected_problems + [
        None
    ] * 4
    assert metadata[4]["digests_match"] is False
    assert [
        get_content_block(row)
        for row in derived_rows
        if row.record_type == "conversion"
    ] == ["", "", long_text]
    assert derived_rows[5:7] == derived_rows[7:9]
    assert build_derivatives(make_records_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (b"2\r\nca\r\n3;x\r\nf\xc3\xa9\r\n0\r\n\r\n", {"transfer-encoding": "chunked"}),
        (
            "café".encode(),
            {
                "transfer-encoding": "chunked",
                "content-type": "text/html; charset=unheard-of",
            },
        ),
        (gzip.compress("café".encode(), mtime=0), {"content-encoding": "gzip"}),
        (zlib.compress("café".encode(), wbits=-15), {"content-encoding": "deflate"}),
        ("café".encode("latin-1"), {"content-type": "text/html; Charset=ISO-8859-1"}),
        ("café".encode("utf-16"), {}),
    ],
    ids=range(6),
)
def test_bodies_are_decoded(body, headers):
    assert decode_body(body, headers) == "café"


def test_large_body_is_fully_decompressed_unless_max_bytes_is_set():
    body = gzip.compress(b"x" * (2**28 + 1), 1)
    headers = {"content-encoding": "gzip"}
    assert len(decode_body(body, headers)) == 2**28 + 1
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        decode_body(body, headers, max_bytes=1000)


def test_corrupt_body_raises():
    with pytest.raises(ValueError, match="corrupt"):
        decode_body(gzip.compress(b"x" * 999)[:-12], {"content-encoding": "gzip"})


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_round_trip_byte_for_byte(spark, out, compression):
    records = [
        response(bytes(range(256)) * 5000),
        record(response(b"inside"), "resource"),
        record(b""),
    ]
    write_warc(make_records_df(spark, [*records, None]).coalesce(1), out, compression)
    assert [
        row.record for row in read_warc(spark, out).orderBy("record_no").collect()
    ] == records


def test_per_record_gzip_file_is_read_up_to_truncation(spark, tmp_path):
    records = [response(prose(2000, seed).encode()) for seed in range(3)]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-500])
    metadata_df = build_derivatives(read_warc(spark, str(tmp_path))).filter(
        "record_type = 'metadata'"
    )
    assert [row.problem for row in metadata_df.collect()] == [
        None,
        None,
        "truncated record",
    ]


class VisibleTextParser(HTMLParser):
    """Extract a page's visible text, with whitespace removed, using the standard library parser."""

    def __init__(self, html):
        super().__init__()
        self.text, self._is_shown = "", True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self._is_shown = tag not in ("script", "style", "title")

    def handle_endtag(self, tag):
        self._is_shown = True

    def handle_data(self, data):
        self.text += "".join(data.split()) * self._is_shown


def test_conversion_preserves_all_visible_text_of_every_page(spark, data_dir):
    htmls = pq.read_table(f"{data_dir}/pages.parquet")["html"].drop_null().to_pylist()
    derived_df = build_derivatives(
        make_records_df(spark, [response(html.encode()) for html in htmls])
    )
    converted = [
        get_content_block(row)
        for row in derived_df.filter("record_type = 'conversion'").collect()
    ]
    assert sorted("".join(text.split()) for text in converted) == sorted(
        VisibleTextParser(html).text for html in htmls
    )
