"""Weighted source mixing, interleaved so that every prefix of the mix tracks the target weights.

Each source's documents are reshuffled every epoch, concatenated and split into blocks of equal word
count. Slot ``k`` of the mix is assigned the ``k``-th van der Corput point. The cumulative targets
map that point to a source, and a source's ``r``-th slot receives its ``r``-th block.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.frames import (
    replicate_rows,
    hint_merge_join,
    temp_column_name,
    row_digest,
    materialize,
    sanitize_text,
    with_prefix_sum,
)
from playtally.llm.words import WORD_PATTERN

_DOCUMENT_KEYS = ["row_key", "copy"]


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's keys and word count. Duplicate rows are distinguished by their ``copy`` number."""
    sizes = docs.select(
        row_digest(docs).alias("row_key"),
        F.xxhash64("doc_id", "text").alias("draw"),
        "doc_id",
        "source",
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    return replicate_rows(sizes.groupBy(*sizes.columns).count(), "count", "copy").drop(
        "count"
    )


def _join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    other = per_source.withColumnRenamed("source", "other_source")
    return df.join(other, F.col("source").eqNullSafe(F.col("other_source")), how).drop(
        "other_source"
    )


def _allocate_word_targets(
    documents: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity (water-filling).

    Sources saturate in order of capacity per unit weight. Assuming any prefix of them is saturated gives
    a lower bound on the words per unit weight for the rest, and the bound is exact for the correct prefix.
    """
    sizes = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    saturation_order = Window.orderBy((capacity / weight).asc_nulls_last(), "source")
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_words = F.coalesce(
        F.sum(capacity).over(
            saturation_order.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    # A running sum in reverse order takes linear time, unlike an unbounded-following window frame.
    remaining_weight = F.sum(weight).over(
        Window.orderBy((capacity / weight).desc_nulls_first(), F.desc("source"))
    )
    words_per_weight = F.try_divide(
        F.sum("source_size").over(full_window) * float(volume) - saturated_words,
        remaining_weight,
    )
    target = F.when(weight.isNull(), 0.0).otherwise(
        F.least(capacity, weight * F.max("level").over(full_window))
    )
    return (
        _join_on_source(sizes, source_weights, "left")
        .withColumn("level", words_per_weight)
        .withColumn("target", target)
        .withColumn("quota", F.least(F.round("target").cast("long"), F.floor(capacity)))
        .withColumn(
            "source_id", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
        )
        .drop("level")
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    The first ``2**bits`` van der Corput points are the bit-reversed slot numbers, so a source's slot
    count equals the length of its range in the cumulative targets. Bit reversal is its own inverse, so
    slots are computed directly from points. Points beyond the last source leave their slots unused.
    """
    block_counts = sources.select(
        "source_id",
        _int_div(F.col("quota") + block_words - 1, block_words).alias("blocks"),
    )
    bits = max((block_counts.agg(F.sum("blocks")).first()[0] or 0) - 1, 1).bit_length()
    first_point = F.sum("blocks").over(Window.orderBy("source_id")) - F.col("blocks")
    points = replicate_rows(
        block_counts.withColumn("first_point", first_point), "blocks", "step"
    )
    point = F.col("first_point") + F.col("step")
    reversed_bits = (
        F.shiftleft(F.shiftright(point, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    slots = points.select(
        "source_id", reduce(lambda acc, bit: acc + bit, reversed_bits).alias("slot")
    )
    return with_prefix_sum(
        slots,
        "block",
        F.lit(1),
        ["source_id"],
        ["slot"],
        F.shiftright("slot", bits // 2),
    )


def _blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's shuffled documents into per-block spans, up to its quota."""
    epochs = F.sequence(F.lit(0), _int_div(F.col("quota") - 1, F.col("source_size")))
    shuffled = (
        _join_on_source(
            documents.filter(F.col("size") > 0), sources.filter(F.col("quota") > 0)
        )
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64("draw", "copy", "epoch", F.lit(seed)))
    )
    bucket = F.floor(F.col("draw") / 2.0**64 * F.sqrt("members"))
    with_offsets = with_prefix_sum(
        shuffled,
        "before",
        F.col("size"),
        ["source_id", "epoch"],
        ["draw", *_DOCUMENT_KEYS],
        bucket,
    )
    doc_start = F.col("epoch") * F.col("source_size") + F.col("before")
    doc_end = F.least(doc_start + F.col("size"), "quota")
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_end, block_start + block_words)
    return (
        with_offsets.filter(doc_start < doc_end)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    _int_div(doc_start, block_words), _int_div(doc_end - 1, block_words)
                )
            ),
        )
        .withColumns(
            {
                "offset": span_start - block_start,
                "start": span_start - doc_start,
                "length": span_end - span_start,
            }
        )
    )


@dataclass(frozen=True)
class Mix:
    """A source mixing plan.

    ``spans`` defines the training order. Each row places ``length`` words of a document, beginning at
    word ``start``, at ``offset`` in the block for ``slot``. Slot numbers have gaps, as unused slots have no rows.
    """

    docs: DataFrame
    documents: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        words_used = self.spans.groupBy(*_DOCUMENT_KEYS).agg(
            F.sum("length").alias("taken")
        )
        rows = _join_on_source(
            self.documents.join(hint_merge_join(words_used), _DOCUMENT_KEYS, "left"),
            self.sources,
        )
        return rows.fillna({"taken": 0}).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _with_rows(self, samples: DataFrame, crowd: int) -> DataFrame:
        """Join each sample to its input ``row``. Skewed keys are salted, with one salt per ``crowd`` duplicates."""
        keyed = self.docs.select(
            row_digest(self.docs).alias("row_key"), F.struct("*").alias("row")
        )
        rows = keyed.dropDuplicates(["row_key"])
        copy_index = F.col("copy")
        salt = _int_div(copy_index, crowd).alias("salt")
        extra_salts = self.documents.filter(
            (copy_index >= crowd) & (copy_index % crowd == 0)
        ).select("row_key", salt)
        unsalted_matches = rows.join(
            hint_merge_join(samples.filter(copy_index < crowd)), "row_key"
        )
        if extra_salts.isEmpty():
            return unsalted_matches
        salted = rows.join(hint_merge_join(extra_salts), "row_key")
        salted_matches = salted.join(
            hint_merge_join(samples.filter(copy_index >= crowd).select("*", salt)),
            ["row_key", "salt"],
        )
        return unsalted_matches.unionByName(salted_matches.drop("salt"))

    def texts(self, crowd: int = 10_000) -> DataFrame:
        """Return each input row once per ``epoch`` that samples it, with its starting ``slot``.

        The document in which a source reaches its quota is truncated after that word. ``crowd`` is the
        maximum number of duplicates of a row that share a join key; it does not affect the result.
        """
        samples = self.spans.groupBy(*_DOCUMENT_KEYS, "epoch", "size").agg(
            F.min("slot").alias("slot"),
            F.nullif(F.sum("length"), F.col("size")).alias("cut"),
        )
        temp_name = temp_column_name()
        sample = F.col(temp_name)
        joined = self._with_rows(samples, crowd)
        words = F.slice(
            F.regexp_extract_all("text", F.lit(rf"\s*+{WORD_PATTERN}"), 0),
            1,
            sample["cut"].cast("int"),
        )
        text = F.when(sample["cut"].isNull(), F.col("text")).otherwise(
            F.array_join(words, "")
        )
        return (
            joined.select("row.*", F.struct("epoch", "slot", "cut").alias(temp_name))
            .withColumns(
                {"text": text, "epoch": sample["epoch"], "slot": sample["slot"]}
            )
            .drop(temp_name)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``volume`` times the word count of ``docs``, allocated by each ``source``'s ``weight``.

    Each source is capped at ``max_epochs`` times its word count and meets its target to the word.
    A null source is treated like any other. Sources without a positive weight contribute nothing, nor do
    null or empty texts. Multiple weights for a source are summed, and duplicate rows are separate documents.
    The plan depends only on the rows and the seed, not on row order. Empty input gives an empty plan.

    Prefix sums are computed in buckets, so a skewed source is distributed across tasks like the rest.
    Only the table with one row per source passes through a single task.
    """
    documents = materialize(_document_sizes(docs))
    sources = materialize(
        _allocate_word_targets(documents, weights, volume, max_epochs)
    )
    blocks = _blocks(documents, sources, block_words, seed)
    spans = blocks.join(
        hint_merge_join(_schedule_blocks(sources, block_words)), ["source_id", "block"]
    )
    columns = [
        "slot",
        "offset",
        "source",
        "doc_id",
        "epoch",
        "start",
        "length",
        "size",
        *_DOCUMENT_KEYS,
    ]
    return Mix(docs, documents, sources, spans.select(*columns))
