"""Find and remove long duplicate word sequences, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. Each
window of ``min_words`` words has an *anchor* (its minimizer, the n-gram with the smallest hash), and
consecutive windows sharing an anchor form a *passage*. Identical windows have identical anchors, so only
passages with the same anchor need comparing. Each shard indexes its passages and queries the index with
them; matches of ``min_words`` or more are then joined back to every location of the passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from playtally.llm.fm_index import FMIndex
from playtally.llm.frames import (
    Workspace,
    digest,
    hint_merge_join,
    join_on_text_digest,
    materialize,
    sanitize_text,
    with_struct_fields,
)
from playtally.llm.tasks import apply_arrow_udf, map_small_groups
from playtally.llm.words import Words

ANCHOR_WORDS = 10
SHARD_BYTES = 6 << 20

_PASSAGES_SCHEMA = "array<struct<anchor: long, content: long, start: int, end: int>>"
_MATCHES_SCHEMA = "anchor long, content long, match_start long, match_end long"


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` values."""
    positions = np.arange(len(values), dtype=np.int32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return positions


def _find_passages(min_words: int, anchor_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    window_counts = np.maximum(words.counts - min_words + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    text_idx = offsets_to_row_indices(lengths_to_offsets(window_counts))
    ngram_starts = np.arange(len(words) - anchor_words + 1)
    hashes = words.run_hashes(ngram_starts, ngram_starts + anchor_words)
    anchors = _sliding_argmin(hashes, min_words - anchor_words + 1)[window_starts]
    first_windows = np.flatnonzero(run_start_mask(anchors))
    starts = window_starts[first_windows]
    text_idx = text_idx[first_windows]
    ends = starts + np.diff(first_windows, append=len(window_starts)) + min_words - 1
    passages = to_struct_array(
        anchor=hashes[anchors[first_windows]].view(np.int64),
        content=words.run_hashes(starts, ends).view(np.int64),
        start=starts - words.offsets[text_idx],
        end=ends - words.offsets[text_idx],
    )
    return to_list_array(passages, np.searchsorted(text_idx, np.arange(len(texts) + 1)))


def _word_spans(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return span starts and ends as indices into ``words``, plus the offsets of each text's spans."""
    spans, offsets = flatten_lists(spans)
    first_word = words.offsets[offsets_to_row_indices(offsets)]
    return (
        first_word + spans.field("start").to_numpy(),
        first_word + spans.field("end").to_numpy(),
        offsets,
    )


def _extract_span_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    starts, ends, offsets = _word_spans(words, spans)
    data = words.data.tobytes()
    span_texts = [
        data[start:end]
        for start, end in zip(
            words.starts[starts].tolist(), words.ends[ends - 1].tolist()
        )
    ]
    return to_list_array(pa.array(span_texts, pa.string()), offsets)


def _search_shard(min_words: int, passages: pa.RecordBatch) -> pa.RecordBatch:
    """Return the maximal repeated spans of at least ``min_words`` words in each passage."""
    words = Words(passages["text"])
    symbols = pa.array(words.hashes).dictionary_encode().indices.to_numpy() + 1
    # A passage always matches itself, which counts as a repeat only if it has multiple copies.
    min_occurrences = np.where(passages["copies"].to_numpy() > 1, 1, 2)
    lengths = FMIndex(symbols, words.offsets).matching_statistics(
        symbols, words.offsets, min_occurrences
    )
    last_word_idx = np.flatnonzero(
        (lengths >= min_words) & (np.roll(lengths, -1) <= lengths)
    )
    passage_idx = np.searchsorted(words.offsets, last_word_idx, "right") - 1
    ends = last_word_idx + 1 - words.offsets[passage_idx]
    matches = passages.select(["anchor", "content"]).take(passage_idx)
    return matches.append_column(
        "match_start", pa.array(ends - lengths[last_word_idx])
    ).append_column("match_end", pa.array(ends))


def _find_candidate_locations(
    texts: DataFrame,
    min_words: int,
    anchor_words: int,
    crowd: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the locations of passages whose anchor occurs more than once."""
    passages = apply_arrow_udf(
        texts,
        partial(_find_passages, min_words, anchor_words),
        _PASSAGES_SCHEMA,
        "text",
    )
    with Workspace() as staging:
        per_text = staging.table(
            texts.select("key", "copies", passages.alias("passages"))
            .groupBy("key")
            .agg(F.sum("copies").alias("copies"), F.first("passages").alias("passages"))
        )
        locations = per_text.select("key", "copies", F.inline("passages"))
        anchor_stats = locations.groupBy("anchor").agg(
            F.sum("copies").alias("seen"), (F.count("*") > crowd).alias("crowded")
        )
        repeated_anchors = staging.table(
            anchor_stats.filter(F.col("seen") > 1).drop("seen")
        )
        return workspace.table(
            locations.join(hint_merge_join(repeated_anchors), "anchor")
        )


def _distinct_passages(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Deduplicate passages, counting their copies and extracting each one's text from a single location."""
    distinct = locations.groupBy("anchor", "content", "crowded").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "end")).alias("place"),
    )
    passage = F.struct(
        "anchor", "content", "crowded", "copies", "place.start", "place.end"
    )
    per_text = distinct.groupBy("place.key").agg(
        F.collect_list(passage).alias("passage")
    )
    sources = (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(hint_merge_join(per_text), "key")
    )
    extracted = sources.withColumn(
        "text",
        apply_arrow_udf(texts, _extract_span_texts, "array<string>", "text", "passage"),
    )
    passages = extracted.select(F.inline(F.arrays_zip("passage", "text"))).select(
        "passage.*", "text"
    )
    return passages.drop("start", "end")


def _find_repeated_spans(
    texts: DataFrame,
    min_words: int,
    anchor_words: int,
    crowd: int,
    workspace: Workspace,
) -> DataFrame:
    """Return possibly overlapping spans (``key``, ``start``, ``end``) that cover all repeated windows."""
    locations = _find_candidate_locations(
        texts, min_words, anchor_words, crowd, workspace
    )
    passages = workspace.table(_distinct_passages(texts, locations))
    is_skewed = F.col("crowded") & F.lit(anchor_words < min_words)
    search = partial(_search_shard, min_words)
    matches = map_small_groups(
        passages.filter(~is_skewed),
        ["anchor"],
        search,
        _MATCHES_SCHEMA,
        size=SHARD_BYTES,
    )
    if not passages.filter(is_skewed).isEmpty():
        # A common phrase anchors too many distinct passages for one shard. Reshard them as standalone
        # texts, using whole windows as anchors so that each anchor has only one distinct passage.
        skewed_texts = passages.filter(is_skewed).select(
            F.struct("anchor", "content").alias("key"), "copies", "text"
        )
        matches = matches.union(
            _find_repeated_spans(
                skewed_texts, min_words, min_words, crowd, workspace
            ).select("key.*", "start", "end")
        )
    return locations.join(hint_merge_join(matches), ["anchor", "content"]).select(
        "key",
        (F.col("start") + F.col("match_start")).alias("start"),
        (F.col("start") + F.col("match_end")).alias("end"),
    )


def _merge_spans(rows: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each row."""
    spans, offsets = flatten_lists(rows)
    row_idx = offsets_to_row_indices(offsets)
    starts, ends = (
        np.sort(row_idx << 32 | spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_new_span = np.append(True, starts[1:] > ends[:-1])
    merged = to_struct_array(
        start=starts[is_new_span] & 0xFFFFFFFF,
        end=ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )
    return to_list_array(
        merged, np.searchsorted(row_idx[is_new_span], np.arange(len(rows) + 1))
    )


def with_repeated_spans(
    docs: DataFrame, min_words: int = 35, crowd: int = 1000
) -> DataFrame:
    """Add ``repeated_spans``: the word ranges [``start``, ``end``) covered by repeated windows.

    A window of ``min_words`` words is repeated if the same words occur at any other position, in the
    same row or another. Duplicate rows therefore match in full, while null, empty and short texts
    have no spans. Document ids are ignored. ``crowd`` is the maximum number of passages per anchor
    sent to one shard; it does not affect the result. Empty input yields no rows.
    """
    if min_words < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select(
        digest(sanitize_text()).alias("key"),
        F.lit(1).alias("copies"),
        sanitize_text().alias("text"),
    )
    with Workspace() as workspace:
        spans = _find_repeated_spans(
            texts, min_words, min(ANCHOR_WORDS, (min_words + 1) // 2), crowd, workspace
        )
        per_text = spans.groupBy("key").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        merged = apply_arrow_udf(
            docs, _merge_spans, "array<struct<start: long, end: long>>", "spans"
        )
        repeated_spans = materialize(
            per_text.select("key", merged.alias("repeated_spans"))
        )
    return join_on_text_digest(docs, repeated_spans).withColumn(
        "repeated_spans", F.coalesce("repeated_spans", F.array())
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    starts, ends, offsets = _word_spans(words, spans)
    text_idx = offsets_to_row_indices(offsets)
    # Also remove the whitespace after each span, or before it if the span ends the text.
    is_prefix = starts == words.offsets[text_idx]
    is_suffix = ends == words.offsets[text_idx + 1]
    byte_starts = np.where(
        is_prefix,
        words.bounds[text_idx],
        np.where(is_suffix, words.ends[starts - 1], words.starts[starts]),
    )
    byte_ends = np.where(
        is_suffix, words.bounds[text_idx + 1], words.starts.take(ends, mode="clip")
    )
    cleaned_texts = to_binary_array(
        np.delete(words.data, concat_ranges(byte_starts, byte_ends - byte_starts)),
        words.bounds - lengths_to_offsets(byte_ends - byte_starts)[offsets],
    )
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts.cast(pa.string()), None),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(ends - starts)[offsets]),
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 35, crowd: int = 1000
) -> DataFrame:
    """Remove every occurrence of the spans found by :func:`with_repeated_spans` from ``text``.

    Adds ``n_words`` (the word count before removal) and ``n_removed``. All rows are kept, even if their
    text becomes empty. Whitespace in the remaining text is preserved, and null text stays null.
    """
    docs_with_spans = with_repeated_spans(docs, min_words, crowd)
    output_schema = "text string, n_words long, n_removed long"
    return with_struct_fields(
        docs_with_spans,
        apply_arrow_udf(
            docs,
            _remove_spans,
            output_schema,
            F.make_valid_utf8("text"),
            "repeated_spans",
        ),
    )
