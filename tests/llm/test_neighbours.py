import numpy as np
import pytest

from orbitgauge.llm.multi_index import MultiIndex, Quantiser
from orbitgauge.llm.neighbours import HashIndexConfig, find_nearest_neighbours
from orbitgauge.llm.queries import embedding_neighbours
from tests.llm.corpus import table
from tests.support import read_rows, values


def embeddings(spark, rows):
    return spark.createDataFrame(
        table(
            "embeddings",
            [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
        )
    )


def recall(neighbours_df, vectors: np.ndarray, query_stride: int) -> float:
    """Return recall@5, asserting that the cosine scores and their ordering are exact."""
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    rows = values(neighbours_df)
    query_ids = range(0, len(unit_vectors), query_stride)
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, neighbour_id, score in rows:
        similarities = unit_vectors @ unit_vectors[query_id]
        assert (
            score == pytest.approx(similarities[neighbour_id], abs=1e-14)
            and neighbour_id != query_id
        )
        hits += score >= np.sort(similarities)[-6] - 1e-14
    return hits / len(rows)


def test_shells_partition_codes_by_hamming_distance():
    rng = np.random.default_rng(0)
    query = rng.random(70) < 0.5
    codes = query ^ (rng.random((800, 70)) < rng.random((800, 1)))
    true_distances = (codes != query).sum(axis=1)
    prev_radius = -1
    for radius, indices, distances in MultiIndex(codes, 7).shells(query, step=3):
        assert sorted(indices) == list(
            np.flatnonzero((true_distances > prev_radius) & (true_distances <= radius))
        )
        assert list(distances) == list(true_distances[indices])
        prev_radius = radius
    assert prev_radius == 70


def test_learned_rotation_recovers_rotated_hypercube_vertices():
    rng = np.random.default_rng(0)
    true_rotation, _ = np.linalg.qr(rng.standard_normal((4, 4)))
    unit_vectors = rng.choice([-0.5, 0.5], (2000, 4)) @ true_rotation
    rotations = np.split(Quantiser.fit(unit_vectors, 40).rotation, 10, axis=1)
    assert all(
        rotation.T @ rotation == pytest.approx(np.eye(4), abs=1e-9)
        for rotation in rotations
    )
    # Each rotation converges to a local optimum from its own initialisation; at least one must reach the global one.
    assert max(
        np.abs(unit_vectors @ rotation).mean() for rotation in rotations
    ) == pytest.approx(0.5, abs=1e-3)


@pytest.mark.parametrize("shape", ["uniform", "clustered", "off centre"])
def test_recall_across_multiple_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 48))
    if shape == "clustered":
        vectors += (
            3
            * rng.standard_normal((20, 48))[np.minimum(rng.integers(30, size=3000), 19)]
        )
    vectors += 2 * (shape == "off centre")
    df = embeddings(spark, enumerate(vectors.tolist()))
    index_config = HashIndexConfig(
        substrings=25, substring_bits=10, sample_rows=500, query_block_rows=60
    )
    assert (
        recall(
            find_nearest_neighbours(df.filter("vec_id % 20 = 0"), df, 5, index_config),
            vectors,
            20,
        )
        >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (9, [2, 0]),
        (4, [1, 0]),
        (4, [1, 0]),
        (7, [-3]),
        (8, [0, 1]),
    ]
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (5, [1, None]),
        (6, [1, np.nan]),
        (10, [np.inf, 0]),
        (None, [1, 0]),
    ]
    df = embeddings(spark, valid_rows + invalid_rows)
    neighbours_df = find_nearest_neighbours(df.filter("vec_id < 4"), df, 5)
    assert values(neighbours_df) == [
        (0, 1, 4, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 8, 0.0),
        (0, 4, 7, -1.0),
    ]


def test_job_achieves_high_recall(spark, data_dir):
    rows = sorted(read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert (
        recall(
            embedding_neighbours(spark, data_dir),
            np.array([row["embedding"] for row in rows]),
            50,
        )
        >= 0.9
    )
