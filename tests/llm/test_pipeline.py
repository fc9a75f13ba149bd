"""End-to-end pipeline tests on a corpus with one test case for each stage."""

import random

import pytest

import corpus_pipeline
from playtally.llm.jobs import TABLE_SCHEMAS
from playtally.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    split_words,
)

# Synthetic placeholder for toxic content.
TOXIC_TEXT = "grobnik snarvle plonkus"


def run(spark, data_dir, rows, labels):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        table_path(str(data_dir), "documents")
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        table_path(str(data_dir), "labels")
    )
    chunks = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == list(TABLE_SCHEMAS["documents"]) for df in stage_dfs)
    return *(df.collect() for df in stage_dfs), chunks


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(13)
    texts = {
        doc_id: prose(rng, 100, 400) + f" {TOXIC_TEXT}" * (doc_id < 30)
        for doc_id in range(150)
    }
    passage = prose(rng, 60)
    prefix = prose(rng, 50)
    suffix = prose(rng, 50)
    texts |= {200: texts[40], 201: replace_random_words(rng, texts[41], 1)}
    texts |= {300: f"{prefix}\n{passage}", 301: f"{passage} {suffix}", 302: passage}
    rows = [
        (doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()
    ] + EDGE_CASE_ROWS
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(5, 140)]
    non_toxic, deduplicated, repeats_removed, mixed, chunks = run(
        spark, tmp_path, rows, labels
    )

    assert len(non_toxic) == len(rows) - 30 and not {
        row.doc_id for row in non_toxic
    } & set(range(30))
    assert {row.doc_id for row in non_toxic} - {row.doc_id for row in deduplicated} == {
        200,
        201,
        902,
        903,
    }
    assert len(deduplicated) == len(non_toxic) - 5
    assert {row[:2] for row in repeats_removed} - {row[:2] for row in deduplicated} == {
        (300, prefix),
        (301, suffix),
    }
    assert len(repeats_removed) == len(deduplicated) - 1
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage)
        for stage in (repeats_removed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(row.n_chars == len(row.text or "") for row in repeats_removed + mixed)
    assert sorted(str(row.doc_id) for row in chunks) == sorted(
        str(row.doc_id) for row in mixed
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == ([],) * 5
