"""Test prefix token counts and token IDs against the tokenizers library."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playtally.llm import jobs
from playtally.llm.prefix_bpe import counter_for
from playtally.llm.token_counts import (
    longest_prefix_length,
    tokens_in_prefix,
    truncate_to_budget,
    with_prefix_counts,
)
from playtally.llm.tokenizer import (
    encoder_for,
    read_tokenizer_definition,
    tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_tokenizer_path,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"  ''\n\t\xa0　\x1c\0stmdrevl19.!é中😀²́\U00016d43",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|end",
    "aaaa",
]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def batches():
    rng = random.Random(5)
    fuzzed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)
    ]
    unicode_texts = [
        f"a{chr(code_point)}'s"
        for code_point in rng.sample([*range(0xD800), *range(0xE000, 0x20000)], 1500)
    ]
    return [
        fuzzed_texts,
        [None, ""],
        [],
        unicode_texts,
        ["=" * 300, " " * 40 + "x", "Unbelievably antidisestablishmentarian"],
    ]


def test_prefix_counts_match_reference_tokenizer(ids, batches):
    batch_counts = counter_for(read_tokenizer_definition(get_tokenizer_path())).count(
        [pa.array(texts, pa.string()) for texts in batches]
    )
    for texts, (counts, offsets) in zip(batches, batch_counts, strict=True):
        for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
            assert counts[start:end].tolist() == [
                len(ids(text[: i + 1])) for i in range(len(text or ""))
            ], text


def test_token_ids_match_reference_tokenizer(ids, batches):
    encoded = encoder_for(read_tokenizer_definition(get_tokenizer_path())).encode(
        [pa.array(texts, pa.string()) for texts in batches]
    )
    for texts, (values, offsets) in zip(batches, encoded, strict=True):
        assert [
            values[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(ids, texts))


def test_prefix_counts_handle_edge_cases_and_long_words(spark, ids):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "".join(random.Random(6).choices("abcdefghé", k=200_000))),
    ]
    counts_df = with_prefix_counts(
        with_conflicting_columns(documents(spark, rows)), get_tokenizer_path()
    )
    expected = [(doc_id, len(ids(text)), "mine") for doc_id, text in rows]
    assert to_sorted_tuples(
        counts_df.select("doc_id", "n_tokens", "key")
    ) == to_sorted_tuples(expected)
    assert (
        with_prefix_counts(documents(spark, []), get_tokenizer_path()).collect() == []
    )


def test_token_budget_expressions_use_stored_prefix_counts(spark, ids):
    text = "The international community understands"
    assert len(ids(text[:14])) > len(ids(text[:17])) == 2
    counts_df = with_prefix_counts(
        documents(spark, [(1, text), (2, None)]), get_tokenizer_path()
    )
    exprs = (
        truncate_to_budget(2),
        longest_prefix_length(0),
        longest_prefix_length(9),
        *map(tokens_in_prefix, (0, 17, 99)),
    )
    assert to_sorted_tuples(counts_df.select(*exprs)) == [
        ("The international", 0, 39, 0, 2, 4),
        (None, 0, 0, 0, 0, 0),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(tokenizer_path("word_bpe_49k.json"))


def test_document_tokens_job_matches_reference_tokenizer(spark, sample_dir, ids):
    rows = (
        jobs.read_corpus(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()), count := len(ids(text)), count > 512)
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        jobs.document_tokens(spark, sample_dir).drop("chars_within_limit")
    ) == to_sorted_tuples(expected)
