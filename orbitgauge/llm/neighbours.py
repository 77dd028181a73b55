"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Vectors and queries are hash-partitioned into blocks by id, so similar vectors do not cause skew.
Each task indexes one block of vectors and searches it for one block of queries, emitting only the
top k results per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.llm.arrays import from_list_array, offsets_to_segment_ids, ranges
from orbitgauge.llm.multi_index import MultiIndex, Quantiser
from orbitgauge.llm.tasks import bounded_sample, checkpoint_to_storage

_RADIUS_STEP = 6


@dataclass(frozen=True)
class HashIndexConfig:
    """Index and search parameters for multi-index hashing.

    Attributes:
        substrings: Number of substrings per code, with one hash table for each.
        substring_bits: Bits per substring. A block has about as many rows as a table has keys.
        margin: The search radius grows until it exceeds the Hamming distance of every neighbour found
            by this many standard deviations. Higher values improve recall but slow the search.
        sample_rows: Maximum number of rows sampled to fit the rotation. All rows are indexed.
        query_block_rows: Number of queries that share one build of a block's hash tables.
    """

    substrings: int = 18
    substring_bits: int = 14
    margin: float = 1.0
    sample_rows: int = 8192
    query_block_rows: int = 1024

    @property
    def bits(self) -> int:
        return self.substrings * self.substring_bits

    def radius_beyond(self, distance: int) -> float:
        return distance + self.margin * math.sqrt(distance * (1 - distance / self.bits))


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    index: HashIndexConfig = HashIndexConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` nearest neighbours for each query, excluding rows with the query's own id.

    In both inputs, rows are ignored if the id is null or the vector is null, empty, all zeros or contains
    a null or non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Shorter vectors are zero-padded. If either input is empty, so is the result. Other columns
    are not read.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity of the original
        vectors in double precision. Ties are broken by ascending id.
    """
    queries, vectors = (
        checkpoint_to_storage(_select_valid_vectors(df, id_col, vector_col))
        for df in (queries, vectors)
    )
    (num_queries, query_dim), (num_vectors, vector_dim) = (
        df.select(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
        for df in (queries, vectors)
    )
    candidates = vectors.selectExpr(
        "id AS query_id", "id AS vec_id", "double(NULL) AS score"
    ).limit(0)
    if num_queries and num_vectors:
        sample = bounded_sample(vectors, "id", index.sample_rows, num_vectors).toArrow()
        quantiser = Quantiser.fit(
            _VectorBlock(sample, max(vector_dim, query_dim)).units(), index.bits
        )
        num_vector_blocks = math.ceil(num_vectors / 2**index.substring_bits)
        num_query_blocks = math.ceil(num_queries / index.query_block_rows)

        def group_by_block_pair(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_block_col: str,
            num_other_blocks: int,
        ):
            df = df.withColumn(
                block_col, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
            )
            df = df.withColumn(
                other_block_col, F.expr(f"explode(sequence(0, {num_other_blocks - 1}))")
            )
            return df.groupBy("rows", "queries")

        candidates = (
            group_by_block_pair(
                queries, "queries", num_query_blocks, "rows", num_vector_blocks
            )
            .cogroup(
                group_by_block_pair(
                    vectors, "rows", num_vector_blocks, "queries", num_query_blocks
                )
            )
            .applyInArrow(
                lambda left, right: _search_block(left, right, quantiser, index, k),
                candidates.schema,
            )
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (
        df.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
        .filter(
            "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


class _VectorBlock:
    """Dense matrix of vectors. Rows are scaled by powers of two to avoid overflow without changing cosine similarity."""

    def __init__(self, block: pa.Table, dimensions: int):
        offsets, values = from_list_array(block["vector"])
        matrix = np.zeros((len(block), dimensions))
        matrix[offsets_to_segment_ids(offsets), ranges(0, np.diff(offsets))] = values
        self.ids = block["id"].to_numpy()
        self.matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.matrix, axis=1)

    def units(self) -> np.ndarray:
        return self.matrix / self.norms[:, None]


def _search_block(
    query_block: pa.Table,
    block: pa.Table,
    quantiser: Quantiser,
    index: HashIndexConfig,
    k: int,
) -> pa.Table:
    queries, vectors = (
        _VectorBlock(table, len(quantiser.centre)) for table in (query_block, block)
    )
    multi_index = MultiIndex(quantiser.bits(vectors.units()), index.substring_bits)
    empty_result = np.zeros(
        0,
        [
            ("query_id", np.int64),
            ("vec_id", np.int64),
            ("score", np.float64),
            ("distance", np.int64),
        ],
    )
    results = [empty_result]
    for query_row, bits in enumerate(quantiser.bits(queries.units())):
        top_k = empty_result
        for radius, candidate_rows, distances in multi_index.shells(bits, _RADIUS_STEP):
            if len(candidate_rows):
                # Avoid matmul: its rounding can depend on row position, and identical vectors must tie.
                dot_products = (
                    vectors.matrix[candidate_rows] * queries.matrix[query_row]
                ).sum(axis=1)
                candidates = np.empty(len(candidate_rows), empty_result.dtype)
                candidates["query_id"], candidates["vec_id"], candidates["distance"] = (
                    queries.ids[query_row],
                    vectors.ids[candidate_rows],
                    distances,
                )
                candidates["score"] = dot_products / (
                    vectors.norms[candidate_rows] * queries.norms[query_row]
                )
                top_k = np.concatenate(
                    [top_k, candidates[candidates["vec_id"] != candidates["query_id"]]],
                    dtype=empty_result.dtype,
                )
                top_k = top_k[np.lexsort((top_k["vec_id"], -top_k["score"]))[:k]]
            if len(top_k) == k and radius >= index.radius_beyond(
                top_k["distance"].max()
            ):
                break
        results.append(top_k)
    results = np.concatenate(results)
    return pa.table({name: results[name] for name in ("query_id", "vec_id", "score")})
