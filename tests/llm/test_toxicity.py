"""Test maximal segments against a brute-force reference and the toxicity model on held-out documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import jobs
from playtally.llm.segments import ExtremeValues, maximal_segments
from playtally.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

# Insults made up for the test.
TOXIC_WORDS = ["grobnik", "snarvle", "plonkus", "zurgal", "zurgash", "zurgaxe"]


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties) by brute force, then recurse on both sides."""
    spans = [
        (sum(scores[lo:hi]), lo - hi, lo, hi)
        for lo in range(start, end)
        for hi in range(lo + 1, end + 1)
    ]
    score, _, lo, hi = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *reference_segments(scores, start, lo),
            (lo, hi, score),
            *reference_segments(scores, hi, end),
        ]
        if score > 0
        else []
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(hits, 2) == reference_segments(scores, 0, len(scores))


def test_p_values_are_uniform_under_null_hypothesis():
    rng = np.random.default_rng(1)
    scores_per_doc = [rng.exponential(3, rng.poisson(8)) for _ in range(4000)]
    null_model = ExtremeValues.fit(
        sum(map(len, scores_per_doc)), sum(map(sum, scores_per_doc)), 4000 * 500
    )
    p_values = np.exp(
        -null_model.surprise(
            np.array([max(scores, default=0) for scores in scores_per_doc]), 500
        )
    )
    assert np.quantile(p_values, [0.05, 0.5]) == pytest.approx([0.05, 0.5], abs=0.02)
    assert np.isfinite(null_model.surprise(np.array([1e6]), 500))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    insults = [
        " ".join(rng.sample(TOXIC_WORDS, 3)) if doc_id % 5 == 0 else ""
        for doc_id in range(400)
    ]
    rows = [
        (doc_id, f"{prose(rng, 40, 300)} {insult} {prose(rng, 40, 300)}")
        for doc_id, insult in enumerate(insults)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (None, 1),
        (901, 0),
        (902, None),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int"), max_labels=300
    )


def test_detects_toxic_passages_at_both_ends_of_long_document(spark, model):
    filler = prose(random.Random(10), 30_000, 300)
    text = f"İ «GROBNIK», you snarvle plonkus! {filler} zurganew, plonkus grobnik…"
    toxic, clean = (
        with_toxicity(documents(spark, [(1, text), (2, filler)]), model)
        .orderBy("doc_id")
        .collect()
    )
    passage_texts = [text[passage.start : passage.end] for passage in toxic.passages]
    assert passage_texts == [
        "GROBNIK», you snarvle plonkus",
        "zurganew, plonkus grobnik",
    ]
    assert toxic.score > 0.9 and clean.score < 0.1 and clean.passages == []


def test_edge_case_rows_get_baseline_score(spark, model):
    scored_rows = with_toxicity(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert (
        len(scored_rows) == len(EDGE_CASE_ROWS)
        and len({row.score for row in scored_rows}) == 1
    )
    assert all(0 < row.score < 0.1 and row.passages == [] for row in scored_rows)
    assert with_toxicity(documents(spark, []), model).collect() == []


def test_model_fit_without_labels_scores_below_threshold(spark):
    docs_df = documents(spark, [(1, "grobnik")])
    model = fit_toxicity(docs_df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert with_toxicity(docs_df, model).first().score < jobs.TOXICITY_THRESHOLD


def test_toxicity_job_has_high_precision_and_recall_on_held_out_labels(
    spark, large_dir
):
    labels_df = jobs.read_corpus(spark, large_dir, "labels")
    rows = (
        jobs.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.95 * sum(row.predicted for row in rows)
