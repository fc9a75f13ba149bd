"""Cluster most of a large group of near-duplicates without an all-pairs comparison.

Each large hub gets a *leader*, the medoid of its first block. The hub's members are compared with
the leader on their full n-gram sets, and those similar enough form a *core*. Jaccard distance obeys
the triangle inequality, so texts within half the distance threshold of the leader all match each
other, and texts within the full threshold are at least connected through it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import pairwise_intersection_sizes, offsets_to_row_indices
from playtally.llm.frames import Workspace, replicate_rows, hint_merge_join
from playtally.llm.tasks import group_offsets, map_small_groups
from playtally.llm.words import Words

_BLOCK_KEYS = ("hub", "block")
_MEMBER_COLUMNS = ["key", "node", "copies"]


def _pairwise_jaccard(n: int, blocks: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the pairwise Jaccard similarity matrix of the texts in each block."""
    ngrams, offsets = Words(blocks["text"]).ngrams(n)
    for start, end in pairwise(group_offsets(blocks, _BLOCK_KEYS)):
        intersections = pairwise_intersection_sizes(ngrams, offsets[start : end + 1])
        sizes = intersections.diagonal()
        yield intersections / (sizes[:, None] + sizes - intersections)


def _select_leaders(n: int, blocks: pa.RecordBatch) -> pa.RecordBatch:
    medoid_indices = [
        similarity.sum(axis=1).argmax() for similarity in _pairwise_jaccard(n, blocks)
    ]
    return blocks.take(group_offsets(blocks, _BLOCK_KEYS)[:-1] + medoid_indices)


def _match_to_leaders(
    n: int, closeness: float, blocks: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the members similar enough to their leader. If the hub has one, it is each block's first row."""
    offsets = group_offsets(blocks, _BLOCK_KEYS)
    is_leader = blocks["leads"].to_numpy(zero_copy_only=False)
    block_starts = offsets[offsets_to_row_indices(offsets)]
    is_similar = np.concatenate(
        [similarity[0] >= closeness for similarity in _pairwise_jaccard(n, blocks)]
    )
    members = blocks.select(_MEMBER_COLUMNS).append_column(
        "core", blocks["key"].take(block_starts)
    )
    return members.filter(is_leader[block_starts] & ~is_leader & is_similar)


def find_cores(
    texts: DataFrame, hubs: DataFrame, n: int, closeness: float, workspace: Workspace
) -> DataFrame:
    """Return the ``texts`` with similarity of at least ``closeness`` to a leader, with its key as ``core``.

    ``hubs`` holds the number of ``blocks`` for each large ``hub``. A text is compared only within its
    largest hub, so it belongs to at most one core. An unrepresentative or missing leader leaves more
    pairs to verify, but no pair is lost.
    """
    memberships = texts.select(
        *_MEMBER_COLUMNS, "text", F.explode("hubs").alias("hub")
    ).join(hubs, "hub")
    members = workspace.table(
        memberships.groupBy(*_MEMBER_COLUMNS, "text")
        .agg(
            F.max("blocks").alias("blocks"),
            F.max_by("hub", F.struct("blocks", "hub")).alias("hub"),
        )
        .withColumns({"block": F.pmod(F.hash("key"), "blocks"), "leads": F.lit(False)})
    )
    first_blocks = members.filter(F.col("block") == 0)
    leaders = workspace.table(
        map_small_groups(
            first_blocks,
            _BLOCK_KEYS,
            partial(_select_leaders, n),
            members.schema,
            ["key"],
        )
    )
    blocks = members.unionByName(
        replicate_rows(leaders, "blocks", "block").withColumn("leads", F.lit(True))
    )
    output_schema = members.select(*_MEMBER_COLUMNS, F.col("key").alias("core")).schema
    return workspace.table(
        map_small_groups(
            blocks,
            _BLOCK_KEYS,
            partial(_match_to_leaders, n, closeness),
            output_schema,
            [F.desc("leads")],
        )
    )


def core_star_edges(cores: DataFrame, workspace: Workspace) -> DataFrame:
    """Link each ``node`` to its core's smallest node (``root``). ``partners`` counts the other texts' rows."""
    totals = workspace.table(
        cores.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
    )
    return cores.join(totals, "core").select(
        "node", "root", (F.col("rows") - F.col("copies")).alias("partners")
    )
