"""Derive linked metadata and plain-text records from the responses in a web archive."""

import base64
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.markup import parse_page
from playtally.llm.tasks import apply_arrow_udf
from playtally.llm.warc import (
    HEADERS_SCHEMA,
    get_header,
    parse_headers,
    read_warc,
    build_record,
    record_id,
    write_warc,
)

# A body that decompresses beyond this limit is treated as a decompression bomb and yields no text.
MAX_DECOMPRESSED_BYTES = 256 << 20

_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DIGEST_SCHEMA = pa.struct({"value": pa.string(), "is_verified": pa.bool_()})
_INSPECTION_SCHEMA = pa.struct(
    {
        "block_digest": _DIGEST_SCHEMA,
        "payload_digest": _DIGEST_SCHEMA,
        "payload_bytes": pa.int64(),
        "http_status": pa.int32(),
        "http_headers": HEADERS_SCHEMA,
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "problem": pa.string(),
        "text": pa.string(),
    }
)


def _verify_or_compute_digest(
    declared: str | None, *candidates: bytes
) -> tuple[str, bool | None]:
    """Return the declared digest and whether any candidate matches it, or compute one if none is declared."""
    if not declared:
        return f"sha256:{hashlib.sha256(candidates[0]).hexdigest()}", None
    algorithm, _, expected = declared.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return declared, None
    digests = (hashlib.new(algorithm, content).digest() for content in candidates)
    encoded_digests = (
        encode(digest)
        for digest in digests
        for encode in (base64.b16encode, base64.b32encode)
    )
    return declared, any(
        encoded.decode().lower().rstrip("=") == expected.rstrip("=")
        for encoded in encoded_digests
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning a non-chunked body unchanged.

    Crawlers often store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, position):
        position = chunk_header.end() + int(chunk_header[1], 16)
        if position == chunk_header.end():
            return b"".join(chunks)
        chunks.append(body[chunk_header.end() : position])
    return body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if (
        encoding in ("", "identity")
        or "gzip" in encoding
        and not body.startswith(b"\x1f\x8b")
    ):
        return body
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    content = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise zlib.error("too large")
    return content


def _decode_text(body: bytes, content_type: str) -> str:
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, ValueError):
        return body.decode(errors="replace")
    return text.encode(errors="replace").decode()


def _extract_content(payload: bytes, headers: dict[str, str]) -> dict:
    content_type = headers.get(
        "content-type", "text/html" if payload.lstrip().startswith(b"<") else ""
    )
    if not content_type.startswith((*_HTML_TYPES, "text/plain")):
        return {"problem": "not_text"}
    try:
        text = _decode_text(
            _decompress_body(payload, headers.get("content-encoding", "")), content_type
        )
    except zlib.error:
        return {"problem": "unreadable_encoding"}
    if not content_type.startswith(_HTML_TYPES):
        return {"text": text}
    page = parse_page(text)
    return {
        "title": page.title,
        "links": page.links,
        "text": "\n".join(block.text for block in page.blocks),
    }


def _inspect_response(
    block: bytes, block_digest: str | None, payload_digest: str | None
) -> dict:
    inspection = {"block_digest": _verify_or_compute_digest(block_digest, block)}
    status_match = _STATUS_LINE.match(block)
    header_end = _HEADER_END.search(block)
    if not status_match:
        return inspection | {
            "payload_digest": payload_digest and (payload_digest, None),
            "problem": "not_http",
        }
    headers = parse_headers(block[: header_end.start()])
    body = block[header_end.end() :]
    header_map = {name.lower(): value.lower() for name, value in headers}
    payload = (
        _decode_chunked_body(body)
        if "chunked" in header_map.get("transfer-encoding", "")
        else body
    )
    inspection["payload_digest"] = _verify_or_compute_digest(
        payload_digest, payload, body
    )
    inspection |= {
        "payload_bytes": len(payload),
        "http_status": int(status_match[1]),
        "http_headers": headers,
    }
    return inspection | _extract_content(payload, header_map)


def _inspect_responses(*columns: pa.Array) -> pa.Array:
    return pa.array(
        map(_inspect_response, *(column.to_pylist() for column in columns)),
        _INSPECTION_SCHEMA,
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for every response, and a ``conversion`` record for each one with text.

    Both reference the response by ID and copy its target URI, date and digests. The metadata is JSON
    with all WARC and HTTP headers, digest verification results, title and links. It also references
    the conversion record, which holds the visible text. A null, empty or undecodable block produces
    metadata with a ``problem``. Other record types and columns are ignored. IDs are derived from the
    source, so duplicate responses produce duplicate records. No shuffle is required.
    """
    responses = records.filter(F.lower(get_header("WARC-Type")) == "response")
    inputs = (
        F.coalesce("block", F.lit(b"")),
        get_header("WARC-Block-Digest"),
        get_header("WARC-Payload-Digest"),
    )
    inspected = responses.select(
        "headers",
        apply_arrow_udf(records, _inspect_responses, _INSPECTION_SCHEMA, *inputs).alias(
            "found"
        ),
    )
    inspection = F.col("found")
    source_headers = {
        "WARC-Refers-To": get_header("WARC-Record-ID"),
        "WARC-Target-URI": get_header("WARC-Target-URI"),
        "WARC-Date": get_header("WARC-Date"),
        "WARC-Source-Block-Digest": inspection["block_digest"]["value"],
        "WARC-Source-Payload-Digest": inspection["payload_digest"]["value"],
    }
    envelope = F.struct(
        F.col("headers").alias("warc_headers"),
        inspection.dropFields("text").alias("response"),
    )
    prepared = inspected.withColumns(source_headers).select(
        *source_headers,
        F.to_json(envelope).cast("binary").alias("metadata"),
        inspection["text"].cast("binary").alias("conversion"),
        *(
            record_id(F.lit(record_type), *source_headers).alias(f"{record_type}_id")
            for record_type in ("metadata", "conversion")
        ),
    )

    def build_derived_record(
        record_type: str, content_type: str, link_headers: dict[str, Column]
    ) -> Column:
        base_headers = {
            "WARC-Type": F.lit(record_type),
            "WARC-Record-ID": F.col(f"{record_type}_id"),
        }
        inherited_headers = {name: F.col(name) for name in source_headers}
        return build_record(
            base_headers
            | inherited_headers
            | link_headers
            | {"Content-Type": F.lit(content_type)},
            F.col(record_type),
        )

    conversion_link = {
        "WARC-Concurrent-To": F.when(
            F.col("conversion").isNotNull(), F.col("conversion_id")
        )
    }
    derived_records = build_derived_record(
        "metadata", "application/json", conversion_link
    ), build_derived_record("conversion", "text/plain; charset=utf-8", {})
    return prepared.select(F.inline(F.array(*derived_records))).filter(
        F.col("block").isNotNull()
    )


def build_derivatives(
    records: DataFrame, path: str, seekable: bool = False
) -> DataFrame:
    """Write the output of :func:`derive_records` as WARC files in a new folder and read the records back."""
    write_warc(derive_records(records), path, seekable)
    return read_warc(records.sparkSession, path).select(
        get_header("WARC-Type").alias("record_type"),
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Refers-To").alias("refers_to"),
        get_header("WARC-Concurrent-To").alias("concurrent_to"),
        get_header("WARC-Target-URI").alias("url"),
        get_header("WARC-Block-Digest").alias("block_digest"),
        get_header("WARC-Source-Payload-Digest").alias("source_payload_digest"),
        F.col("block").cast("string").alias("content"),
    )
