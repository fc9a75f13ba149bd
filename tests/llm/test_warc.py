"""Test WARC I/O and derivatives. All records are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from playtally.llm.derivatives import build_derivatives, derive_records
from playtally.llm.warc import parse_headers, read_warc, write_warc
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns
from tests.support import setting

PAGE = (
    '<title>Caf\xe9</title><p>Cr\xe8me <a href="/a?b&amp;c">here</a><p>Second'.encode(
        "latin-1"
    )
)
PAGE_DIGEST = "sha1:" + base64.b32encode(hashlib.sha1(PAGE).digest()).decode()
RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"


def make_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def make_warc_record(
    name: str, block: bytes, *extra_headers: tuple, kind: str = "response"
) -> tuple:
    base_headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:test:{name}>"),
        ("WARC-Date", "2024-03-01T00:00:00Z"),
    ]
    return [
        *base_headers,
        ("warc-target-uri", f"http://example.com/{name}"),
        *extra_headers,
        ("Content-Length", str(len(block))),
    ], block


def serialize_record(headers: list, block: bytes) -> bytes:
    return (
        "\r\n".join(["WARC/1.1", *map(": ".join, headers), "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def collect_warc_records(records_df) -> list:
    return to_sorted_tuples(
        (list(map(tuple, row.headers)), row.block) for row in records_df.collect()
    )


@pytest.fixture(scope="module")
def entries():
    compressed = gzip.compress(b"packed text")
    chunked_body = b"3\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    text_header = "Content-Type: text/plain"
    latin1_header = "Content-Type: text/html; charset=ISO-8859-1"
    return [
        make_warc_record(
            "page",
            make_http_response(PAGE, latin1_header, "Set-Cookie: a", "Set-Cookie: b"),
            ("WARC-Payload-Digest", PAGE_DIGEST),
        ),
        make_warc_record(
            "packed",
            make_http_response(
                chunked_body,
                text_header,
                "Transfer-Encoding: chunked",
                "Content-Encoding: gzip",
            ),
        ),
        make_warc_record(
            "nested",
            make_http_response(
                serialize_record(*make_warc_record("inner", bytes(range(256)))) * 2,
                "Content-Type: application/warc",
            ),
        ),
        make_warc_record(
            "forged",
            make_http_response(b"long " * 300_000, text_header),
            ("WARC-Block-Digest", PAGE_DIGEST),
        ),
        make_warc_record(
            "broken",
            make_http_response(
                b"\x1f\x8bnot gzip at all", text_header, "Content-Encoding: gzip"
            ),
        ),
        make_warc_record("empty", b""),
        make_warc_record("request", b"GET / HTTP/1.1\r\n\r\n", kind="request"),
    ]


def test_round_trip_preserves_records(spark, entries, tmp_path):
    write_warc(
        spark.createDataFrame(entries, RECORD_SCHEMA).coalesce(1), str(tmp_path / "out")
    )
    [request_file] = (tmp_path / "out" / "record_type=request").glob("*.warc.gz")
    assert gzip.decompress(request_file.read_bytes()) == serialize_record(*entries[-1])
    assert collect_warc_records(
        read_warc(spark, str(tmp_path / "out")).filter("is_complete")
    ) == to_sorted_tuples(entries)


def test_multiline_header_values_are_normalized_to_one_line(spark, tmp_path):
    assert (
        parse_headers(b"A: one\r\n two")
        == parse_headers(b"A: one\n\ttwo")
        == [("A", "one two")]
    )
    write_warc(
        spark.createDataFrame(
            [make_warc_record("a", b"x", ("Note", "b\rc\nd"))], RECORD_SCHEMA
        ),
        str(tmp_path / "out"),
    )
    assert collect_warc_records(read_warc(spark, str(tmp_path / "out"))) == [
        make_warc_record("a", b"x", ("Note", "b c d"))
    ]


def test_seekable_output_has_one_gzip_member_per_record(spark, tmp_path):
    # At 16 MiB and above, the last byte of a gzip member's trailing size field (ISIZE) is nonzero.
    records = [
        make_warc_record("small", bytes(range(256))),
        make_warc_record("huge", b"x" * (17 << 20)),
        make_warc_record("empty", b""),
    ]
    rows = [(headers, block or None) for headers, block in records]
    write_warc(
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        seekable=True,
    )
    [warc_file] = (tmp_path / "out").rglob("*.warc.gz")
    remaining, members = warc_file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted(
        serialize_record(*record) for record in records
    )
    assert read_warc(spark, str(tmp_path / "out")).filter("is_complete").count() == len(
        records
    )


def test_reads_multi_member_gzip_split_files_and_truncated_records(
    spark, entries, tmp_path
):
    plain_records = [make_warc_record(str(i), b"x" * i) for i in range(300)]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(serialize_record(*record)) for record in entries)
    )
    (tmp_path / "plain.warc").write_bytes(
        b"".join(serialize_record(*record) for record in plain_records)[:-14]
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20k"):
        records_df = read_warc(spark, str(tmp_path))
        assert collect_warc_records(
            records_df.filter("is_complete")
        ) == to_sorted_tuples(entries + plain_records[:-1])
        assert collect_warc_records(records_df.filter("not is_complete")) == [
            (plain_records[-1][0], b"x" * 289)
        ]


def test_derivatives_link_to_source_and_preserve_headers_and_digests(
    spark, entries, tmp_path
):
    rows = build_derivatives(
        with_conflicting_columns(spark.createDataFrame(entries, RECORD_SCHEMA)),
        str(tmp_path / "out"),
    ).collect()
    rows_by_key = {(row.record_type, row.url.rpartition("/")[2]): row for row in rows}
    texts = {
        name: row.content
        for (record_type, name), row in rows_by_key.items()
        if record_type == "conversion"
    }
    metadata_by_name = {
        name: json.loads(row.content)
        for (record_type, name), row in rows_by_key.items()
        if record_type == "metadata"
    }
    assert texts == {
        "page": "Crème here\nSecond",
        "packed": "packed text",
        "forged": "long " * 300_000,
    }
    problems = {
        name: metadata["response"]["problem"]
        for name, metadata in metadata_by_name.items()
        if name not in texts
    }
    assert problems == {
        "nested": "not_text",
        "broken": "unreadable_encoding",
        "empty": "not_http",
    }
    assert len({row.record_id for row in rows}) == len(rows) == 9
    for (record_type, name), row in rows_by_key.items():
        assert row.refers_to == f"<urn:test:{name}>"
        assert (
            row.block_digest
            == "sha256:" + hashlib.sha256(row.content.encode()).hexdigest()
        )
        has_conversion = record_type == "metadata" and name in texts
        assert row.concurrent_to == (
            rows_by_key["conversion", name].record_id if has_conversion else None
        )
    page_response = metadata_by_name["page"]["response"]
    assert [
        tuple(field.values()) for field in metadata_by_name["page"]["warc_headers"]
    ] == entries[0][0]
    assert [field["value"] for field in page_response["http_headers"][1:]] == ["a", "b"]
    assert (
        page_response["title"],
        page_response["links"],
        page_response["http_status"],
    ) == ("Café", ["/a?b&c"], 200)
    assert page_response["payload_digest"] == {
        "value": PAGE_DIGEST,
        "is_verified": True,
    }
    assert rows_by_key["conversion", "page"].source_payload_digest == PAGE_DIGEST
    assert metadata_by_name["forged"]["response"]["block_digest"] == {
        "value": PAGE_DIGEST,
        "is_verified": False,
    }


def test_derive_records_handles_nulls_and_duplicates(spark, entries):
    rows = [
        entries[0],
        entries[0],
        (None, b"no headers"),
        ([("WARC-Type", "response"), (None, None), None], None),
    ]
    derived = collect_warc_records(
        derive_records(spark.createDataFrame(rows, RECORD_SCHEMA))
    )
    assert len(derived) == 5 and len(set(map(repr, derived))) == 3


def test_build_derivatives_handles_empty_input(spark, tmp_path):
    assert (
        build_derivatives(
            spark.createDataFrame([], RECORD_SCHEMA), str(tmp_path / "out")
        ).collect()
        == []
    )
