"""Read and write WARC files as DataFrames of records, each with ordered ``headers`` and a content ``block``."""

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.tasks import BATCH_BYTES, apply_arrow_udf, map_batches
from playtally.sources.folder import Folder

HEADERS_SCHEMA = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
_RECORD_SCHEMA = pa.struct(
    {
        "headers": HEADERS_SCHEMA,
        "block": pa.binary(),
        "is_complete": pa.bool_(),
        "file": pa.string(),
    }
)

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_BLANK_LINE = b"\r\n\r\n"
_RECORD_DELIMITER = _BLANK_LINE + b"WARC/"
_LINE_FOLDING = re.compile(r"\r?\n[ \t]+")
_HEADER_FIELD = re.compile(r"^([^\s:]+)[ \t]*:[ \t]*([^\r\n]*)", re.MULTILINE)
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)


def parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    """Parse WARC or HTTP headers into (name, value) pairs, preserving order and duplicates."""
    text = raw_headers.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _LINE_FOLDING.sub(" ", text)
    return [(name, value.strip()) for name, value in _HEADER_FIELD.findall(text)]


def get_header(name: str) -> Column:
    """Return the first value of a record's header, matching ``name`` case-insensitively."""

    def matches_name(field: Column) -> Column:
        return (F.octet_length(field["name"]) == len(name.encode())) & (
            F.lower(field["name"]) == name.lower()
        )

    return F.get(F.filter("headers", matches_name), 0)["value"]


def labelled_digest(content: Column) -> Column:
    """Return a digest header value in the form ``sha256:<hex>``."""
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def record_id(*key_cols: Column) -> Column:
    """Return a name-based UUID, so that record ids are stable across reruns and task retries."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha1(F.concat_ws("\n", *key_cols)),
        uuid_pattern,
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def build_record(fields: dict[str, Column], block: Column) -> Column:
    """Build a record from the non-null ``fields``, adding headers for the block's digest and length."""
    fields = fields | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": F.octet_length(block),
    }
    headers = (
        F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in fields.items()
    )
    non_null_headers = F.filter(
        F.array(*headers), lambda field: field["value"].isNotNull()
    )
    return F.struct(non_null_headers.alias("headers"), block.alias("block"))


def _format_header_line(field: Column) -> Column:
    value = F.replace(
        F.replace(field["value"], F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    return F.concat(field["name"], F.lit(": "), value)


def _compress_gzip_member(content: bytes) -> bytes:
    """Compress to a gzip member ending in a zero byte, appending an empty member if ISIZE's high byte is nonzero."""
    member = zlib.compress(content, zlib.Z_BEST_SPEED, zlib.MAX_WBITS | 16)
    return member + _compress_gzip_member(b"") if member[-1] else member


def _members(records: pa.Array) -> pa.Array:
    return pa.array(
        [_compress_gzip_member(content)[:-1] for content in records.to_pylist()],
        pa.binary(),
    )


def write_warc(records: DataFrame, path: str, seekable: bool = False) -> None:
    """Write records to a new folder as ``record_type=<type>/*.warc.gz``.

    By default, each file is a single gzip stream. With ``seekable``, each record is a separate gzip
    member, which archive indexers require but which takes more time and space.
    Line breaks in header values are replaced with spaces, and null blocks are written as empty.
    """
    raw_headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.transform("headers", _format_header_line)
    ).cast("binary")
    content = F.concat(raw_headers, F.lit(_BLANK_LINE), F.coalesce("block", F.lit(b"")))
    # The text writer copies bytes unchanged. Its line separator terminates each record or gzip member.
    if seekable:
        content = apply_arrow_udf(
            records, _members, "binary", F.concat(content, F.lit(_BLANK_LINE))
        )
        options = {"compression": "none", "lineSep": "\0"}
    else:
        options = _FAST_GZIP_OPTIONS | {"lineSep": _BLANK_LINE.decode()}
    output_df = records.select(
        get_header("WARC-Type").alias("record_type"),
        content.cast("string").alias("content"),
    )
    output_df.write.partitionBy("record_type").options(**options).text(path)
    for folder in Folder(records.sparkSession, path).descendants(1):
        for name in folder.names():
            folder.rename(name, name.partition(".txt")[0] + ".warc.gz")


def _join_fragments(fragments: Iterator[bytes]) -> Iterator[tuple[list, bytes, bool]]:
    """Reassemble records up to their Content-Length, since a block can contain the record delimiter."""
    for fragment in fragments:
        raw_headers, _, content = fragment.partition(_BLANK_LINE)
        length_match = _CONTENT_LENGTH.search(raw_headers)
        length = int(length_match[1]) if length_match else len(content)
        parts = [content]
        remaining = length - len(content)
        while remaining > 0 and (part := next(fragments, None)) is not None:
            parts.append(part)
            remaining -= len(_RECORD_DELIMITER) + len(part)
        yield parse_headers(raw_headers), _RECORD_DELIMITER.join(parts)[
            :length
        ], length_match is not None and remaining <= 0


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffer, buffer_bytes = [], 0
    for file, fragments in groupby(rows, itemgetter(0)):
        for headers, block, is_complete in _join_fragments(
            map(itemgetter(1), fragments)
        ):
            buffer.append((headers, block, is_complete, file))
            buffer_bytes += len(block) + 100 * len(headers)
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, _RECORD_SCHEMA))
                buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, _RECORD_SCHEMA))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC files under ``path``, whether uncompressed, gzipped per file or gzipped per record.

    Files are streamed rather than loaded into memory, and uncompressed files are split across tasks.
    Records that are truncated or have no Content-Length are kept with ``is_complete`` set to false.
    The same applies to an uncompressed record that contains nested WARC records and spans a split.
    """
    fragments = spark.read.text(
        path, lineSep=_RECORD_DELIMITER.decode(), recursiveFileLookup=True
    )
    ordered_fragments = fragments.select(
        "_metadata.file_path", F.col("value").cast("binary")
    )
    return map_batches(ordered_fragments, _parse_files, _RECORD_SCHEMA)
