"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from playtally.llm.bins import pack_bins
from playtally.llm.frames import replicate_rows, materialize, sanitize_text
from playtally.llm.tasks import apply_buffered_arrow_udf, map_large_groups, rebatch
from playtally.llm.tokenizer import encoder_for, read_tokenizer_definition

_BULK_BYTES = 32 << 20
_OUTPUT_BATCH_ROWS = 512
_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def _split_token_ids(
    ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.Array:
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    doc_idx = offsets_to_row_indices(piece_offsets)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    piece_tokens = to_binary_array(ids, ids.itemsize * lengths_to_offsets(lengths))
    return to_list_array(
        to_struct_array(
            piece=piece_idx, start=ends - lengths, length=lengths, ids=piece_tokens
        ),
        piece_offsets,
    )


def _salt_skewed_ids(docs: DataFrame, skew_threshold: int) -> tuple[DataFrame, int]:
    """Return the documents and their count, with a per-row ``salt`` for ids with over ``skew_threshold`` rows.

    Duplicate rows are counted and then numbered, so salts do not depend on input order.
    """
    docs = docs.select("doc_id", "text", F.lit(None).cast("long").alias("salt"))
    id_counts = docs.groupBy(F.col("doc_id").alias("hot_id")).count()
    num_docs, max_count = (
        id_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_count <= skew_threshold:
        return docs, num_docs
    hot_ids = materialize(id_counts.filter(F.col("count") > skew_threshold))
    is_hot = F.col("doc_id").eqNullSafe(F.col("hot_id"))
    copies = replicate_rows(
        docs.join(hot_ids, is_hot, "semi").groupBy("doc_id", "text").count(),
        "count",
        "copy",
    )
    salted = copies.select("doc_id", "text", F.xxhash64("text", "copy").alias("salt"))
    return docs.join(hot_ids, is_hot, "anti").union(salted), num_docs


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer: str | Path, capacity: int, end_id: int
) -> DataFrame:
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer)
    )

    def tokenize(texts: list[pa.Array]) -> Iterator[pa.Array]:
        return (
            _split_token_ids(*encoded, capacity, end_id)
            for encoded in encoder_for(definition.value).encode(texts)
        )

    pieces = apply_buffered_arrow_udf(
        docs, tokenize, _PIECES_SCHEMA, sanitize_text(), _BULK_BYTES
    )
    return docs.select("doc_id", "salt", pieces.alias("pieces")).select(
        "doc_id", "salt", F.inline("pieces")
    )


def _pack_shard(
    capacity: int, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_sequences = 0
    for pieces in rebatch(batches, at_once):
        row_idx, bin_ids, offsets = pack_bins(pieces["length"].to_numpy(), capacity)
        sequence_ids = (pieces["shard"][0].as_py() << 32) + num_sequences + bin_ids
        num_sequences += int(bin_ids[-1]) + 1
        for start in range(0, len(row_idx), _OUTPUT_BATCH_ROWS):
            batch_slice = slice(start, start + _OUTPUT_BATCH_ROWS)
            packed = pieces.drop_columns("shard").take(row_idx[batch_slice])
            packed = packed.append_column(
                "sequence_id", pa.array(sequence_ids[batch_slice])
            )
            yield packed.append_column("offset", pa.array(offsets[batch_slice]))


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    shard_documents: int = 10_000,
) -> DataFrame:
    """Tokenize documents and bin-pack them into a near-minimal number of sequences of ``capacity`` tokens.

    ``end_id`` is appended to each document, so a null or empty text yields just that token. Documents
    longer than ``capacity`` are split into full-length pieces, except that the first may be shorter.
    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (unsigned 32-bit,
    little-endian), ``sequence_id`` and ``offset``. Other columns are dropped. Null and duplicate
    document ids are packed like any other, and empty input yields no rows.

    Pieces are hash-partitioned into shards that are packed independently, which costs about one extra
    sequence per ``shard_documents``. Skewed ids are salted across all shards, even for identical rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    docs, num_docs = _salt_skewed_ids(docs, shard_documents // 2)
    num_shards = max(-(-num_docs // shard_documents), 1)
    pieces = _tokenize_into_pieces(docs, tokenizer, capacity, end_id)
    output_schema = (
        StructType(list(pieces.drop("salt").schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    key_columns = ("doc_id", "piece", "length")
    return map_large_groups(
        pieces.withColumn(
            "shard", F.pmod(F.xxhash64(*key_columns, "salt"), F.lit(num_shards))
        ).drop("salt"),
        "shard",
        partial(_pack_shard, capacity, shard_documents * 3 // 2),
        output_schema,
        order=[F.col("length") == capacity, F.xxhash64(*key_columns), "ids"],
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``ids`` and each piece's ``doc_id`` and ``length``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )
