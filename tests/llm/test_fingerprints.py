"""Tests for Merkle tree hashing, checked against a recursive reference implementation, and tree diffs."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from playtally.llm.fingerprints import merkle_tree, diff_trees
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
)

# Boundary regexes by tree level: section (3), paragraph (2) and sentence (1).
BOUNDARY_PATTERNS = {
    3: r"\S[^\S\n]*\n[^\S\n]*\n\s*+(?=\S)",
    2: r"\S[^\S\n]*\n\s*+(?=\S)",
    1: r"[.!?]\s++(?=\S)",
}


def reference_digest(text: str, depth: int = 3) -> bytes:
    if depth == 0:
        return sha256(b"\0" + text.encode()).digest()
    offsets = [
        0,
        *(
            boundary.end()
            for boundary in re.finditer(BOUNDARY_PATTERNS[depth], text, re.ASCII)
        ),
        len(text),
    ]
    children = [
        reference_digest(text[start:end], depth - 1)
        for start, end in zip(offsets, offsets[1:])
        if text
    ]
    return sha256(bytes([depth]) + b"".join(children)).digest()


def compute_diffs(spark, *pairs):
    pairs_df = spark.createDataFrame(pairs, "old string, new string").coalesce(1)
    trees_df = pairs_df.select(
        merkle_tree(pairs_df, "old").alias("old"),
        merkle_tree(pairs_df, "new").alias("new"),
    )
    diffs = [
        row[0] for row in trees_df.select(diff_trees(trees_df, "old", "new")).collect()
    ]
    return [
        (
            round(diff.likeness, 4),
            [old[start:end] for start, end in diff.removed],
            [new[start:end] for start, end in diff.added],
        )
        for (old, new), diff in zip(pairs, diffs)
    ]


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aé😀.! \n\r", k=rng.randrange(25))) for _ in range(500)
    ]
    rows = [
        *enumerate([*texts, prose(rng, 200_000).replace("7é ", ".\n")]),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    roots = to_sorted_tuples(docs.select("doc_id", merkle_tree(docs)["root"]))
    assert roots == to_sorted_tuples(
        (doc_id, reference_digest(text or "").hex()) for doc_id, text in rows
    )
    assert len({root for _, root in roots}) == len({text or "" for _, text in rows})


def test_diff_trees_locates_edited_sentences(spark):
    assert compute_diffs(
        spark,
        ("Één. Two.\nThree. Four.\n\nFive.", "Één. Two.\nThree. Vier.\n\nFive."),
        ("A.\nB.\nC.", "B.\nA.\nC."),
        ("Ha. Ha. Ha. End", "Ha. End"),
        ("A. B. C. D. E.", "X. Y. C. D. Z."),
        ("same", "same"),
        (None, ""),
        ("", "new"),
    ) == [
        (round(1 - 14 / 58, 4), ["Four.\n\n"], ["Vier.\n\n"]),
        (1, [], []),
        (round(1 - 8 / 22, 4), ["Ha. Ha. "], []),
        (round(12 / 28, 4), ["A. B. ", "E."], ["X. Y. ", "Z."]),
        (1, [], []),
        (1, [], []),
        (0, [], ["new"]),
    ]


def test_diff_trees_handles_null_texts_null_trees_and_empty_input(spark):
    assert compute_diffs(spark, (None, None)) == [(1, [], [])]
    assert compute_diffs(spark) == []
    docs = documents(spark, [(1, "text")])
    trees_df = docs.withColumn("tree", merkle_tree(docs))
    assert (
        trees_df.select(
            diff_trees(trees_df, "tree", F.when(F.col("doc_id") > 1, F.col("tree")))
        ).first()[0]
        is None
    )
