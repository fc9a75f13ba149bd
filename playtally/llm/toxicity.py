"""Detect toxic passages as maximal scoring segments of token log-odds, and use them to score documents.

A token is a lowercased alphanumeric sequence. Its score is the highest toxic-to-clean log-odds of
the token itself or any of its stems. Stems let the model generalize to unseen suffixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    positions_in_runs,
    splitmix64,
)
from playtally.llm.frames import (
    Workspace,
    bounded_sample,
    sanitize_text,
    with_struct_fields,
)
from playtally.llm.minhash import Banding
from playtally.llm.segments import ExtremeValues, maximal_segments
from playtally.llm.tasks import apply_arrow_udf
from playtally.llm.words import Words, byte_to_char_positions, span_hashes

NUM_FOLDS = 4
STEM_BYTES = (5, 6, 7)
# Maximum count that one document contributes to a stem. Each word counts once per document.
STEM_VOTES = 3
# Dirichlet prior pseudo-count per feature, split between the classes in proportion to their size.
PRIOR = 2.0
MIN_LOG_ODDS = 2.0
# Penalty for each non-scoring token, so that passages do not extend past the toxic content.
TOKEN_COST = 0.02

_PREDICTION_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


def _tokens(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), str.isalnum)


def _hash_features(
    words: Words, tokens: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (token indices, hashes) for whole words, then for the stems of tokens longer than each stem size."""
    yield tokens, words.hashes[tokens]
    for stem_size in STEM_BYTES:
        tokens = tokens[words.ends[tokens] - words.starts[tokens] > stem_size]
        yield tokens, ~span_hashes(
            words.data, words.starts[tokens], np.full(len(tokens), stem_size)
        )


@dataclass(frozen=True)
class Lexicon:
    """Hashes of predictive words and stems. Row ``k`` of ``log_odds`` holds out fold ``k``; the last uses all folds."""

    features: pa.Array
    log_odds: np.ndarray

    def segments(
        self, texts: pa.Array, folds: np.ndarray
    ) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the tokens, the maximal segments as (start, end, score) rows, and each text's segment offsets."""
        words = _tokens(texts)
        token_folds = folds[offsets_to_row_indices(words.offsets)]
        scores = np.zeros(len(words))
        for tokens, hashes in _hash_features(words, np.arange(len(words))):
            indices = (
                pc.index_in(pa.array(hashes.view(np.int64)), self.features)
                .fill_null(-1)
                .to_numpy()
            )
            matched = tokens[indices >= 0]
            scores[matched] = np.maximum(
                scores[matched],
                self.log_odds[token_folds[matched], indices[indices >= 0]],
            )
        positions = np.flatnonzero(scores)
        hits = list(zip(positions.tolist(), scores[positions].tolist()))
        hit_ranges = pairwise(np.searchsorted(positions, words.offsets))
        segments_by_text = [
            maximal_segments(hits[start:end], TOKEN_COST) for start, end in hit_ranges
        ]
        rows = np.array(
            [segment for segments in segments_by_text for segment in segments]
        ).reshape(-1, 3)
        return (
            words,
            rows,
            lengths_to_offsets([len(segments) for segments in segments_by_text]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its scores on clean text, and logistic calibration coefficients."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float


def _near_duplicate_hashes(texts: pa.Array) -> pa.Array:
    """Return a MinHash bucket for each text. Near-duplicates are likely to share a bucket."""
    return pa.array(Banding(bands=1, rows=2).buckets(*Words(texts).ngrams(5))[:, 0])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample labelled documents and drop near-duplicates, which would make all of their words look toxic."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sample = F.broadcast(bounded_sample(doc_labels, doc_labels.count(), max_labels))
    texts = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .withColumn("text", sanitize_text())
    )
    clusters = texts.withColumn(
        "family", apply_arrow_udf(docs, _near_duplicate_hashes, "long", "text")
    ).groupBy("family", "toxic")
    return clusters.agg(F.min("text").alias("text")).withColumn(
        "fold", F.pmod("family", F.lit(NUM_FOLDS))
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return the hashes of each text's distinct words and their stems."""
    words = _tokens(texts)
    salt = splitmix64(offsets_to_row_indices(words.offsets))
    _, distinct_tokens = np.unique(words.hashes + salt, return_index=True)
    tokens, features = map(np.concatenate, zip(*_hash_features(words, distinct_tokens)))
    order = np.argsort(features + salt[tokens])
    selected = order[positions_in_runs((features + salt[tokens])[order]) < STEM_VOTES]
    selected = selected[np.argsort(tokens[selected])]
    return to_list_array(
        features[selected].view(np.int64),
        np.searchsorted(tokens[selected], words.offsets),
    )


def _feature_counts(examples: DataFrame) -> DataFrame:
    """Count each feature by class, with each fold held out in turn and then over all folds."""
    featurized = examples.select(
        "toxic",
        "fold",
        apply_arrow_udf(examples, _extract_features, "array<long>", "text").alias(
            "votes"
        ),
    )
    counts = [
        F.array(
            *(
                F.count_if((F.col("toxic") == label) & (F.col("fold") != fold))
                for fold in range(NUM_FOLDS + 1)
            )
        )
        for label in (0, 1)
    ]
    by_feature = featurized.withColumn("feature", F.explode("votes")).groupBy("feature")
    return by_feature.agg(counts[0].alias("clean"), counts[1].alias("toxic"))


def _fit_lexicon(counts: DataFrame, max_features: int) -> Lexicon:
    """Select features with high toxic log-odds that are significant after multiple-testing correction."""
    folds = range(NUM_FOLDS + 1)
    class_totals = [
        F.array(*(F.sum(F.col(name)[fold]) for fold in folds))
        for name in ("toxic", "clean")
    ]
    repeated_count = F.count_if(
        F.col("toxic")[NUM_FOLDS] + F.col("clean")[NUM_FOLDS] > 1
    )
    toxic_totals, clean_totals, num_tests = counts.agg(
        *class_totals, repeated_count
    ).first()

    def score_features(fold: int) -> tuple[Column, Column]:
        toxic = F.col("toxic")[fold]
        clean = F.col("clean")[fold]
        toxic_share = ((toxic_totals[fold] or 0) + 1) / (
            (toxic_totals[fold] or 0) + (clean_totals[fold] or 0) + 2
        )
        log_odds = F.log(toxic / toxic_share + PRIOR) - F.log(
            clean / (1 - toxic_share) + PRIOR
        )
        llr = sum(
            F.when(
                count > 0, count * F.log(count / (toxic + clean) / expected)
            ).otherwise(0)
            for count, expected in ((toxic, toxic_share), (clean, 1 - toxic_share))
        )
        return (
            F.when(
                (log_odds >= MIN_LOG_ODDS) & (llr >= log(num_tests + 1)), log_odds
            ).otherwise(0),
            llr,
        )

    weights, log_likelihood_ratios = zip(*map(score_features, folds))
    selected = counts.filter(F.greatest(*weights) > 0).orderBy(
        log_likelihood_ratios[NUM_FOLDS].desc(), "feature"
    )
    entries = (
        selected.limit(max_features).select("feature", F.array(*weights)).collect()
    )
    log_odds = np.array([entry[1] for entry in entries]).reshape(-1, NUM_FOLDS + 1)
    return Lexicon(pa.array([entry[0] for entry in entries], pa.int64()), log_odds.T)


def _held_out_scores(lexicon: Lexicon, texts: pa.Array, folds: pa.Array) -> pa.Array:
    words, segments, offsets = lexicon.segments(texts, folds.to_numpy())
    return to_struct_array(
        tokens=words.counts, scores=to_list_array(segments[:, 2], offsets)
    )


def _fisher_statistic(surprisals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the negative log p-values of each text's passages (Fisher's method)."""
    return np.bincount(
        offsets_to_row_indices(offsets), surprisals, len(offsets) - 1
    ).astype(float)


def _held_out_evidence(
    chance: ExtremeValues, scores: pa.Array, tokens: pa.Array
) -> pa.Array:
    scores, offsets = flatten_lists(scores)
    return pa.array(
        _fisher_statistic(
            chance.surprise(
                scores.to_numpy(), tokens.to_numpy()[offsets_to_row_indices(offsets)]
            ),
            offsets,
        )
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    evidence: np.ndarray, toxic_counts: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, with a small L2 penalty to handle perfect separation."""
    design, weights, ridge = (
        np.column_stack([np.ones_like(evidence), evidence]),
        np.zeros(2),
        0.1,
    )

    def loss(coefs: np.ndarray) -> float:
        return (
            doc_counts @ np.logaddexp(0, design @ coefs)
            - toxic_counts @ design @ coefs
            + ridge * coefs @ coefs / 2
        )

    for _ in range(50):
        probabilities = _sigmoid(design @ weights)
        gradient = (
            design.T @ (doc_counts * probabilities - toxic_counts) + ridge * weights
        )
        hessian = design.T * (
            doc_counts * probabilities * (1 - probabilities)
        ) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 50_000,
    max_features: int = 50_000,
) -> ToxicityModel:
    """Train a model on the documents for at most ``max_labels`` rows of ``labels`` (``doc_id``, ``toxic``).

    Labels that are null, not 0 or 1, or have no matching document are ignored. Conflicting labels
    resolve to toxic. The null distribution and calibration are fitted on out-of-fold scores. With no
    labels, the model detects no passages and gives every text the same low score.
    """
    with Workspace() as workspace:
        examples = workspace.table(_sample_training_examples(docs, labels, max_labels))
        lexicon = _fit_lexicon(workspace.table(_feature_counts(examples)), max_features)
        scores = apply_arrow_udf(
            docs,
            partial(_held_out_scores, lexicon),
            "tokens long, scores array<double>",
            "text",
            "fold",
        )
        scored = workspace.table(
            with_struct_fields(examples, scores).select("toxic", "tokens", "scores")
        )
        metrics = (
            F.size("scores"),
            F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x),
            "tokens",
        )
        clean_stats = scored.filter(F.col("toxic") == 0).agg(
            *(F.coalesce(F.sum(col), F.lit(0)) for col in metrics)
        )
        null_dist = ExtremeValues.fit(*clean_stats.first(), least=MIN_LOG_ODDS)
        evidence = apply_arrow_udf(
            docs, partial(_held_out_evidence, null_dist), "double", "scores", "tokens"
        )
        bins = scored.withColumn("evidence", F.round(evidence, 2)).groupBy("evidence")
        histogram = sorted(bins.agg(F.sum("toxic"), F.count("*")).collect())
    # Add one clean pseudo-observation with zero evidence so that the model defaults to clean.
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_logistic_regression(*np.array([(0.0, 0, 1), *histogram]).T),
    )


def _predict_toxicity(
    model: ToxicityModel, significance: float, texts: pa.Array
) -> pa.Array:
    words, segments, offsets = model.lexicon.segments(
        texts, np.full(len(texts), NUM_FOLDS)
    )
    text_indices, (first_tokens, ends) = (
        offsets_to_row_indices(offsets),
        segments[:, :2].astype(np.int64).T,
    )
    surprisals = model.chance.surprise(segments[:, 2], words.counts[text_indices])
    text_starts, starts, ends = byte_to_char_positions(
        words.data,
        np.array(
            [
                words.bounds[text_indices],
                words.starts[first_tokens],
                words.ends[ends - 1],
            ]
        ),
    )
    p_values = np.exp(-surprisals)
    passages = to_struct_array(
        start=starts - text_starts,
        end=ends - text_starts,
        log_odds=segments[:, 2],
        p_value=p_values,
    )
    is_significant = p_values <= significance
    return to_struct_array(
        score=_sigmoid(
            model.intercept + model.slope * _fisher_statistic(surprisals, offsets)
        ),
        passages=to_list_array(
            passages.filter(is_significant), lengths_to_offsets(is_significant)[offsets]
        ),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``passages``, with code point offsets.

    A passage is included if its ``p_value`` is at most ``significance``. The p-value is the probability
    that clean text of the same length has a passage scoring at least as high. Scoring uses only the
    full text of each row and needs no shuffle, so identical texts get identical scores. A null or
    empty text has no passages and gets the baseline score.
    """
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            docs,
            partial(_predict_toxicity, model, significance),
            _PREDICTION_SCHEMA,
            sanitize_text(),
        ),
    )
