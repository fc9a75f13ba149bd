"""Count tokens in texts and all their prefixes, so token budgets can be applied without re-encoding."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import to_list_array
from playtally.llm.frames import sanitize_text
from playtally.llm.prefix_bpe import counter_for
from playtally.llm.tasks import apply_buffered_arrow_udf
from playtally.llm.tokenizer import read_tokenizer_definition

_BULK_BYTES = 16 << 20


def with_prefix_counts(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, the token count of every non-empty character prefix.

    Each count matches encoding that prefix alone with the byte-level BPE ``tokenizer``. Special tokens
    in the text count as one token each, and none are added. Null or empty text has no prefixes and 0 tokens.
    Each row is processed independently, without a shuffle, in time linear in its length.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer)
    )

    def count_prefix_tokens(texts: list[pa.Array]) -> Iterator[pa.Array]:
        return (
            to_list_array(*counts)
            for counts in counter_for(definition.value).count(texts)
        )

    prefix_counts = apply_buffered_arrow_udf(
        docs, count_prefix_tokens, "array<int>", sanitize_text(), _BULK_BYTES
    )
    total_tokens = F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0))
    return docs.withColumn("prefix_tokens", prefix_counts).withColumn(
        "n_tokens", total_tokens.cast("long")
    )


def tokens_in_prefix(characters: int | Column) -> Column:
    """Return the token count of the prefix of length ``characters``, or of the whole text if it is shorter."""
    last_idx = F.least(F.lit(characters).cast("int"), F.size("prefix_tokens")) - 1
    return F.coalesce(F.get("prefix_tokens", last_idx), F.lit(0))


def longest_prefix_length(budget: int | Column) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    An extra character can merge two tokens, so the result may lie past where the budget is first exceeded.
    """
    valid_lengths = F.transform(
        "prefix_tokens",
        lambda count, idx: F.when(count <= budget, idx + 1).otherwise(0),
    )
    return F.when(F.col("n_tokens") <= budget, F.size("prefix_tokens")).otherwise(
        F.array_max(valid_lengths)
    )


def truncate_to_budget(budget: int | Column) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return F.left("text", longest_prefix_length(budget))
