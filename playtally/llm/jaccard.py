"""Near-duplicate detection by Jaccard similarity of word n-grams, using MinHash LSH.

Exact duplicates are collapsed first. Distinct texts are shuffled by band hash, and each bucket of two
or more is assigned a *hub*, its smallest member. Buckets with the same hub are merged, so a text is
replicated to a few hubs instead of to every band. Candidates are then verified on their full n-gram sets.
A large hub is split into bounded *tiles* (block pairs) compared in separate tasks, so no bucket is capped.
Pairs within its *core* (see :mod:`.cores`) need no tiles; only the non-core members, its *rim*, are
compared with all members.
"""

import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    pairwise_intersection_sizes,
)
from playtally.llm.components import connected_components
from playtally.llm.cores import core_star_edges, find_cores
from playtally.llm.frames import (
    Workspace,
    digest,
    hint_merge_join,
    join_on_text_digest,
    row_digest,
    materialize,
    sanitize_text,
)
from playtally.llm.minhash import Banding
from playtally.llm.tasks import apply_arrow_udf, group_offsets, map_small_groups
from playtally.llm.words import Words

_TILE_KEYS = ("hub", "low_block", "high_block")
_BLOCK_WORDS = 250_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A text of fewer than ``n`` words is a single n-gram, so null, empty and blank texts all match.
    ``recall`` is the probability of finding a pair exactly at the threshold; more similar pairs are
    missed far less often. ``block_texts`` only controls tile size and does not affect the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 256

    @property
    def banding(self) -> Banding:
        """The LSH band and row counts that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)

    @property
    def halfway(self) -> float:
        """The similarity to a third text that guarantees two texts match, with a margin for rounding."""
        return min((1 + self.threshold) / 2 + 1e-9, 1.0)


def _compute_lsh_buckets(n: int, banding: Banding, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    buckets = banding.buckets(*words.ngrams(n)).ravel()
    offsets = np.arange(len(texts) + 1) * banding.bands
    return to_struct_array(
        n_words=words.counts, buckets=to_list_array(buckets, offsets)
    )


def _build_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one signature row per distinct text. ``node`` sorts by the text's smallest id, nulls last."""
    signature_fn = partial(_compute_lsh_buckets, similarity.n, similarity.banding)
    signature = apply_arrow_udf(
        docs, signature_fn, "n_words long, buckets array<long>", sanitize_text()
    )
    doc_signatures = docs.select(
        "doc_id", digest(sanitize_text()).alias("key"), signature.alias("signature")
    )
    texts = doc_signatures.groupBy("key", "signature.n_words", "signature.buckets").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    node = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
    return texts.select("key", node.alias("node"), "copies", "n_words", "buckets")


def _find_candidates(
    docs: DataFrame, signatures: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each text that shares an LSH bucket with another, with its ``hubs`` and a null ``core``."""
    members = signatures.select("key", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min(F.xxhash64("key")).alias("hub")
    )
    shared_buckets = workspace.table(buckets.filter(F.col("size") > 1).drop("size"))
    text_hubs = (
        members.join(hint_merge_join(shared_buckets), "bucket")
        .groupBy("key")
        .agg(F.collect_set("hub").alias("hubs"))
    )
    texts = docs.select(
        digest(sanitize_text()).alias("key"), sanitize_text().alias("text")
    ).dropDuplicates(["key"])
    candidates = workspace.table(
        text_hubs.join(hint_merge_join(signatures.drop("buckets")), "key").join(
            hint_merge_join(texts), "key"
        )
    )
    return candidates.withColumn("core", F.lit(None).cast("binary"))


def _find_large_hubs(
    candidates: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return each ``hub`` that needs multiple ``blocks``. Its ``rim_blocks`` precede the ``main_core`` blocks."""

    def count_blocks(n_texts: Column, n_words: Column) -> Column:
        return F.least(
            F.ceil(
                F.greatest(n_texts / similarity.block_texts, n_words / _BLOCK_WORDS)
            ),
            n_texts,
        )

    n_texts, n_words = F.col("texts"), F.col("words")
    largest_core = F.max(
        F.when(F.col("core").isNotNull(), F.struct(n_texts, n_words, "core"))
    )
    hubs = (
        candidates.select("core", "n_words", F.explode("hubs").alias("hub"))
        .groupBy("hub", "core")
        .agg(F.count("*").alias("texts"), F.sum("n_words").alias("words"))
        .groupBy("hub")
        .agg(
            F.sum(n_texts).alias("texts"),
            F.sum(n_words).alias("words"),
            largest_core.alias("main"),
        )
        .filter(count_blocks(n_texts, n_words) > 1)
    )
    core_texts, core_words = (
        F.coalesce(F.col("main")[name], F.lit(0)) for name in ("texts", "words")
    )
    rim_blocks = count_blocks(n_texts - core_texts, n_words - core_words)
    block_counts = rim_blocks.alias("rim_blocks"), (
        rim_blocks + count_blocks(core_texts, core_words)
    ).alias("blocks")
    return workspace.table(
        hubs.select("hub", F.col("main.core").alias("main_core"), *block_counts)
    )


def _assign_tiles(candidates: DataFrame, large_hubs: DataFrame) -> DataFrame:
    """Replicate each candidate to every tile that compares it. ``team`` hashes its core, or else its own key."""
    rim_blocks = F.col("rim_blocks")
    blocks = F.col("blocks")
    key_hash = F.hash("key")
    in_core = F.col("core") == F.col("main_core")
    return (
        candidates.withColumn("hub", F.explode("hubs"))
        .join(large_hubs, "hub", "left")
        .fillna(1, ["rim_blocks", "blocks"])
        .filter(rim_blocks > 0)
        .withColumn("team", F.xxhash64(F.coalesce("core", "key")))
        .withColumn("earlier_hubs", F.filter("hubs", lambda hub: hub < F.col("hub")))
        .withColumn(
            "block",
            F.when(
                in_core, rim_blocks + F.pmod(key_hash, blocks - rim_blocks)
            ).otherwise(F.pmod(key_hash, rim_blocks)),
        )
        .withColumn(
            "other_block",
            F.explode(
                F.sequence(F.lit(0), F.when(in_core, rim_blocks).otherwise(blocks) - 1)
            ),
        )
        .withColumn("low_block", F.least("block", "other_block"))
        .withColumn("high_block", F.greatest("block", "other_block"))
        .select(*_TILE_KEYS, "block", "team", "earlier_hubs", "node", "copies", "text")
    )


def _verify_candidates(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the left and right row indices and the Jaccard similarity of each matching pair.

    Pairs with the same ``team`` are skipped, and a pair is only counted at the first hub it shares.
    """
    ngrams, ngram_offsets = Words(tiles["text"]).ngrams(similarity.n)
    hubs, hub_offsets = flatten_lists(tiles["earlier_hubs"])
    team, block, low_block, high_block = (
        tiles[name].to_numpy() for name in ("team", "block", "low_block", "high_block")
    )
    matches = []
    for start, end in itertools.pairwise(group_offsets(tiles, _TILE_KEYS)):
        pair_mask = np.triu(
            pairwise_intersection_sizes(hubs.to_numpy(), hub_offsets[start : end + 1])
            == 0,
            1,
        )
        pair_mask &= team[start:end, None] != team[start:end]
        if low_block[start] != high_block[start]:
            pair_mask &= block[start:end, None] != block[start:end]
        left, right = np.nonzero(pair_mask)
        overlap = (
            pairwise_intersection_sizes(ngrams, ngram_offsets[start : end + 1])
            if len(left)
            else np.zeros((0, 0))
        )
        jaccard = overlap[left, right] / (
            overlap[left, left] + overlap[right, right] - overlap[left, right]
        )
        is_match = jaccard >= similarity.threshold
        matches.append(
            (start + left[is_match], start + right[is_match], jaccard[is_match])
        )
    return [np.concatenate(column) for column in zip(*matches)]


def _build_pair_batch(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    left, right, jaccard = _verify_candidates(similarity, tiles)
    ids = tiles["node"].field("doc_id")
    return pa.record_batch(
        {"left_id": ids.take(left), "right_id": ids.take(right), "jaccard": jaccard}
    )


def _build_star_edge_batch(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Reduce pairs to star edges: each matched text's component root and match count within its tile."""
    left, right, _ = _verify_candidates(similarity, tiles)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    match_counts = np.bincount(src, tiles["copies"].to_numpy()[dst], len(tiles)).astype(
        np.int64
    )
    roots = np.arange(len(tiles))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    star_edges = pa.record_batch(
        {
            "node": tiles["node"],
            "root": tiles["node"].take(roots),
            "partners": match_counts,
        }
    )
    return star_edges.filter(match_counts > 0)


def _tile_star_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    node_type = tiles.schema["node"].dataType
    schema = (
        StructType()
        .add("node", node_type)
        .add("root", node_type)
        .add("partners", "long")
    )
    return map_small_groups(
        tiles, _TILE_KEYS, partial(_build_star_edge_batch, similarity), schema, ["node"]
    )


def _build_similarity_edges(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    core_threshold: float,
    workspace: Workspace,
) -> DataFrame:
    """Build the edges from ``node`` to ``root`` that span each near-duplicate cluster.

    ``core_threshold`` is the minimum similarity of a core member to its leader. ``partners`` sums to
    each text's match count if ``core_threshold`` is at least :attr:`SimilarityConfig.halfway`.
    """
    large_hubs = _find_large_hubs(candidates, similarity, workspace)
    if large_hubs.isEmpty():
        return workspace.table(
            _tile_star_edges(_assign_tiles(candidates, large_hubs), similarity)
        )
    cores = find_cores(candidates, large_hubs, similarity.n, core_threshold, workspace)
    candidates = candidates.drop("core").join(
        hint_merge_join(cores.select("key", "core")), "key", "left"
    )
    tiles = _assign_tiles(
        candidates, _find_large_hubs(candidates, similarity, workspace)
    )
    return workspace.table(
        _tile_star_edges(tiles, similarity).unionByName(
            core_star_edges(cores, workspace)
        )
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each matching pair of distinct texts once, as ``left_id``, ``right_id`` and ``jaccard``.

    A text is identified by the smallest id of its exact duplicates, the ``text_id`` of
    :func:`similarity_classes`. Prefer that function for large clusters, as pairs grow quadratically.
    """
    with Workspace() as workspace:
        candidates = _find_candidates(
            docs, workspace.table(_build_signatures(docs, similarity)), workspace
        )
        tiles = _assign_tiles(
            candidates, _find_large_hubs(candidates, similarity, workspace)
        )
        id_type = docs.schema["doc_id"].dataType
        schema = (
            StructType()
            .add("left_id", id_type)
            .add("right_id", id_type)
            .add("jaccard", "double")
        )
        return materialize(
            map_small_groups(
                tiles,
                _TILE_KEYS,
                partial(_build_pair_batch, similarity),
                schema,
                ["node"],
            )
        )


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add each document's near-duplicate cluster and match count.

    ``class_id`` is the smallest id in its connected component, and ``text_id`` the smallest among
    its exact duplicates; they are null only if all those ids are. ``n_links`` counts the other
    rows at or above the threshold, including duplicate rows. Empty input returns no rows.
    """
    with Workspace() as workspace:
        signatures = workspace.table(_build_signatures(docs, similarity))
        edges = _build_similarity_edges(
            _find_candidates(docs, signatures, workspace),
            similarity,
            similarity.halfway,
            workspace,
        )
        roots = connected_components(edges.select("node", "root"), workspace)
        match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
        texts = signatures.join(hint_merge_join(roots), "node", "left").join(
            hint_merge_join(match_counts), "node", "left"
        )
        output_columns = (
            F.coalesce("root", "node")["doc_id"].alias("class_id"),
            F.col("node.doc_id").alias("text_id"),
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        classes = materialize(texts.select("key", *output_columns))
    return join_on_text_digest(docs, classes)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Null ids sort last, and identical rows are deduplicated. Ties are broken by row digest, so the
    result is deterministic. Empty input returns no rows.
    """
    with Workspace() as workspace:
        candidates = _find_candidates(
            docs, workspace.table(_build_signatures(docs, similarity)), workspace
        )
        edges = _build_similarity_edges(
            candidates, similarity, similarity.threshold, workspace
        )
        duplicate_keys = materialize(
            connected_components(edges.select("node", "root"), workspace).select(
                "node.key"
            )
        )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", row_digest(docs))
    keyed = docs.select(
        F.struct("*").alias("row"),
        digest(sanitize_text()).alias("key"),
        sort_key.alias("rank"),
    )
    texts = keyed.groupBy("key").agg(F.min_by("row", "rank").alias("row"))
    # Avoid an anti join: it would be pushed below the aggregate and run before exact deduplication.
    flagged = texts.join(
        hint_merge_join(duplicate_keys.withColumn("beaten", F.lit(True))), "key", "left"
    )
    return flagged.filter(F.isnull("beaten")).select("row.*")
