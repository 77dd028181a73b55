"""Compute, for every token in a corpus, the global counts of the n-grams ending at that token.

One row per token would make the shuffles many times larger than the text. Instead, documents are
tokenised into blocks, and each block pre-aggregates its n-gram counts and sends them to shards
partitioned by n-gram hash. Each shard sums the counts and returns the totals in request order, so
responses need no keys. Even a hot n-gram adds only one entry per block to its shard.
N-grams are identified by 64-bit hashes, and none is pruned.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.llm import arrays
from orbitgauge.llm.tasks import checkpoint_to_storage, slice_text_batches
from orbitgauge.llm.words import NON_SPACE, Words
from orbitgauge.operators.slicing import shuffle_partitions

# Document roles: outside the training set, or in its retained or deleted split.
UNSEEN, RETAINED, DELETED = 0, 1, 2

_START, _END = np.uint64(1), np.uint64(2)
_SHARD_TOKENS = 2**20


@dataclass(frozen=True)
class Block:
    """A batch of documents stored as token hashes, each document terminated by the end token."""

    doc_ids: pa.Array
    roles: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray

    SCHEMA = "block long, doc_ids array<long>, roles binary, offsets binary, vocabulary binary, tokens binary"

    @classmethod
    def of(cls, documents: pa.RecordBatch) -> "Block":
        words = Words.of(documents["text"], NON_SPACE)
        tokens = np.insert(words.hashes(), words.offsets[1:], _END)
        offsets = words.offsets + np.arange(len(words.offsets))
        return cls(
            documents["doc_id"],
            documents["role"].to_numpy().astype(np.uint8),
            offsets,
            tokens,
        )

    def packed(self, block_id: int) -> dict:
        """Serialise to one row. Tokens are stored as frequency ranks split into byte planes, which compresses well."""
        vocabulary, token_ids, counts = np.unique(
            self.tokens, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts)
        byte_planes = (
            np.argsort(frequency_order)
            .astype("<u4")[token_ids]
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        fields = {
            "roles": self.roles,
            "offsets": self.offsets,
            "vocabulary": vocabulary[frequency_order],
        }
        return {
            "block": [block_id],
            "doc_ids": arrays.to_list_array([0, len(self.doc_ids)], self.doc_ids),
            **{name: [values.tobytes()] for name, values in fields.items()},
            "tokens": [zstandard.compress(byte_planes.tobytes(), 1)],
        }

    @classmethod
    def unpacked(cls, row: pa.RecordBatch | pa.Table) -> "Block":
        def read_column(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(row[name][0].as_buffer(), dtype)

        byte_planes = np.frombuffer(
            zstandard.decompress(read_column("tokens", np.uint8)), np.uint8
        ).reshape(4, -1)
        tokens = read_column("vocabulary", np.uint64)[
            byte_planes.T.copy().view("<u4")[:, 0]
        ]
        return cls(
            row["doc_ids"][0].values,
            read_column("roles", np.uint8),
            read_column("offsets", np.int64),
            tokens,
        )

    def token_roles(self) -> np.ndarray:
        return np.repeat(self.roles, np.diff(self.offsets))

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        hashes = self.tokens
        for _ in range(order - 1):
            hashes = arrays.extend_hash(self.previous(hashes, _START), self.tokens)
        return np.unique(hashes, return_inverse=True)


class NgramCounts:
    """Counts of all n-grams up to ``order`` over documents with ``doc_id``, ``role`` and ``text`` columns."""

    def __init__(self, documents: DataFrame, order: int, block_bytes: int):
        self._order = order
        self._blocks = checkpoint_to_storage(
            documents.mapInArrow(
                partial(_blocks, block_bytes), f"{Block.SCHEMA}, sizes array<long>"
            )
        )
        role_sums = (
            F.zeroifnull(F.sum(F.col("sizes")[role]))
            for role in (UNSEEN, RETAINED, DELETED)
        )
        token_counts = self._blocks.select(*role_sums).first()
        self.retained_tokens = token_counts[RETAINED]
        self.training_tokens = token_counts[RETAINED] + token_counts[DELETED]

        shards = max(
            4 * shuffle_partitions(documents.sparkSession),
            sum(token_counts) // _SHARD_TOKENS,
        )
        response_dfs = [
            self._exchange(length, shards) for length in range(1, order + 1)
        ]
        self.vocabulary_size = (
            response_dfs[0].select(F.zeroifnull(F.sum("distinct"))).first()[0]
        )
        self._answers = reduce(DataFrame.union, response_dfs).drop("distinct")

    def per_block(
        self, func: Callable[[Block, Iterator[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its per-token (retained, deleted) counts for each n-gram order."""
        grouped_responses = self._answers.groupBy("block")
        return (
            self._blocks.groupBy("block")
            .cogroup(grouped_responses)
            .applyInArrow(_make_cogroup_func(func, self._order), schema)
        )

    def _exchange(self, order: int, shards: int) -> DataFrame:
        emit_requests = partial(_emit_count_requests, order, shards)
        requests_df = self._blocks.mapInArrow(
            emit_requests, "shard int, block long, keys binary, counts binary"
        )
        responses_df = requests_df.groupBy("shard").applyInArrow(
            _resolve_count_requests,
            "shard int, block long, counts binary, distinct long",
        )
        return checkpoint_to_storage(responses_df.withColumn("order", F.lit(order)))


def _blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = map(
        Block.of,
        arrays.coalesce_batches(
            slice_text_batches(batches, block_bytes // 8 + 1), block_bytes
        ),
    )
    for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
        yield pa.record_batch(
            block.packed(block_id)
            | {"sizes": [np.bincount(block.token_roles(), minlength=3)]}
        )


def _emit_count_requests(
    order: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = Block.unpacked(row)
        keys, key_indices = block.ngrams(order)
        roles = block.token_roles()
        counts = np.stack(
            [
                np.bincount(key_indices[roles == role], minlength=len(keys))
                for role in (RETAINED, DELETED)
            ],
            1,
        )
        # Hashes are range-partitioned, so responses sorted by shard line up with the sorted keys.
        shard_ids = ((keys >> 32) * shards >> 32).astype(np.int32)
        offsets = arrays.run_offsets(shard_ids)
        yield pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]],
                "block": pa.repeat(row["block"][0], len(offsets) - 1),
                "keys": arrays.to_binary_array(offsets, keys),
                "counts": arrays.encode_varints(2 * offsets, counts.ravel()),
            }
        )


def _resolve_count_requests(asked: pa.Table) -> pa.Table:
    """Replace block-local counts with global totals. The first row also holds the number of distinct training keys."""
    offsets, keys = arrays.from_binary_array(asked["keys"], np.uint64)
    _, key_indices = np.unique(keys, return_inverse=True)
    local_counts = arrays.decode_varints(asked["counts"]).reshape(-1, 2)
    totals = np.stack(
        [
            np.bincount(key_indices, role_counts).astype(np.int64)
            for role_counts in local_counts.T
        ],
        1,
    )
    distinct_counts = np.zeros(len(asked), np.int64)
    distinct_counts[0] = np.count_nonzero(totals[:, 0] | totals[:, 1])
    counts = arrays.encode_varints(
        2 * offsets, totals.take(key_indices, axis=0).ravel()
    )
    return pa.table(
        {
            "shard": asked["shard"],
            "block": asked["block"],
            "counts": counts,
            "distinct": distinct_counts,
        }
    )


def _make_cogroup_func(
    func: Callable, order: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        block, responses = Block.unpacked(row), responses.sort_by("shard")

        def decode_counts(length: int) -> np.ndarray:
            totals = arrays.decode_varints(
                responses["counts"].filter(responses["order"].to_numpy() == length)
            )
            return totals.reshape(-1, 2).take(block.ngrams(length)[1], axis=0).T

        return func(block, map(decode_counts, range(1, order + 1)))

    return process_block
