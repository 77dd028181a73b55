"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree represents a document by a MinHash signature, and more similar documents are more likely to
share a long prefix. A tree is stored as its sorted signatures, so the documents under any node are
contiguous. All trees are sorted in one range-partitioned shuffle, which handles skew: even a node
with a third of the documents is spread over many tasks.

A region is a node at the minimum depth at which a shared prefix indicates similarity. Within a region,
each document descends until its node is small enough, and is paired with the other documents there.
It is also paired with its neighbours in sort order, which share its longest prefixes. This bounds the
candidates per document and tree. A region too large to pair exhaustively is flagged as ``crowded``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.llm.arrays import (
    extend_hash,
    coalesce_batches,
    offsets_to_segment_ids,
    run_offsets,
    mix64,
)
from orbitgauge.llm.tasks import checkpoint_to_storage

# Number of MinHash values after the region prefix. One byte of each is stored.
_BRANCH_DEPTH = 4
_BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters.

    A pair with similarity s shares no region with probability ``(1 - s**region_depth)**trees``. With
    the defaults, that is 5e-6 at 0.75 and 5e-8 at 0.8. Reduce ``region_depth`` for lower thresholds.

    Attributes:
        leaf_size: Nodes with at most this many documents are treated as leaves.
    """

    trees: int = 32
    region_depth: int = 4
    leaf_size: int = 8

    def paths(
        self, offsets: np.ndarray, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the region hash and branch of each shingle set in each tree. Sets must be non-empty."""
        depth = self.region_depth + _BRANCH_DEPTH
        hashes = (shingles >> 32).astype(np.uint32) | 1
        # Multiplying by an odd number permutes the hashes, which are already well mixed.
        multipliers = (
            mix64(np.arange(1, depth * self.trees + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, offsets[:-1])
                for multiplier in multipliers
            ],
            axis=1,
        )
        levels = np.split(minhashes, depth, axis=1)

        regions = np.arange(1, self.trees + 1, dtype=np.uint64)
        branches = np.zeros(self.trees, np.uint32)
        for level in levels[: self.region_depth]:
            regions = extend_hash(regions, level)
        for level in levels[self.region_depth :]:
            branches = branches << 8 | level >> 1 & 0xFF
        return regions.view(np.int64), branches.view(np.int32)


def find_candidates(
    sketches: DataFrame, forest: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return distinct ``(high, low)`` candidate pairs and the members of crowded regions.

    ``sketches`` must have the columns ``doc_id``, ``regions`` and ``branches``.
    """
    sort_cols = ["region", "branch", "doc_id"]
    nodes = sketches.select(
        F.inline(F.arrays_zip("regions", "branches")), "doc_id"
    ).toDF(*sort_cols)
    sorted_nodes = nodes.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    raw_candidates = sorted_nodes.mapInArrow(
        partial(_traverse_trees, forest.leaf_size),
        "doc_id long, other long, crowded boolean",
    )
    candidates = checkpoint_to_storage(raw_candidates.distinct())
    return (
        candidates.filter("NOT crowded").selectExpr("doc_id AS high", "other AS low"),
        candidates.filter("crowded").selectExpr("doc_id", "other AS region"),
    )


def _traverse_trees(
    leaf_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _BATCH_BYTES):
        regions, branches, ids = (column.to_numpy() for column in batch.columns)
        # Common prefix length of each document and the next, counting the region as the first level.
        branch_xor = (branches[1:] ^ branches[:-1]).view(np.uint32)
        branch_prefix_lengths = sum(
            branch_xor >> 8 * level == 0 for level in range(_BRANCH_DEPTH)
        )
        prefix_lengths = np.where(
            regions[1:] == regions[:-1], 1 + branch_prefix_lengths, 0
        )

        node_sizes = [
            _node_sizes(prefix_lengths >= depth)
            for depth in range(1, _BRANCH_DEPTH + 2)
        ]
        leaf_depths = 1 + sum(size > leaf_size for size in node_sizes)
        rows = np.flatnonzero(prefix_lengths)
        shared_depths = prefix_lengths[prefix_lengths > 0]
        for offset in range(1, max(leaf_size, 2)):
            low, high = np.sort([ids[rows], ids[rows + offset]], axis=0)
            yield _build_candidate_batch(
                high[high > low], low[high > low], crowded=False
            )
            shared_depths = np.minimum(
                shared_depths, np.append(prefix_lengths, 0)[rows + offset]
            )
            rows, shared_depths = (
                rows[shared_depths >= leaf_depths[rows]],
                shared_depths[shared_depths >= leaf_depths[rows]],
            )

        # The first and last regions may span batches, and no pairs are generated across batch boundaries.
        crowded = (
            (node_sizes[0] > leaf_size)
            | (regions == regions[0])
            | (regions == regions[-1])
        )
        yield _build_candidate_batch(ids[crowded], regions[crowded], crowded=True)


def _node_sizes(same_as_next: np.ndarray) -> np.ndarray:
    """Return the size of the node that contains each document."""
    offsets = run_offsets(np.cumsum(np.append(False, ~same_as_next)))
    return np.diff(offsets)[offsets_to_segment_ids(offsets)]


def _build_candidate_batch(
    ids: np.ndarray, other_ids: np.ndarray, crowded: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": ids, "other": other_ids, "crowded": np.full(len(ids), crowded)}
    )
