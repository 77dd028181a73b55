"""Represent texts as sets of shingles (word n-grams), each stored as a 64-bit hash."""

import numpy as np
import pyarrow as pa

from orbitgauge.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, ranges, mix64
from orbitgauge.llm.words import NON_SPACE, Words


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, deduplicated shingle hashes of each text.

    A text with at least one word but fewer than ``shingle_size`` yields a single shingle.
    """
    words = Words.of(texts, NON_SPACE)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], shingle_size), 0)
    rolling_hashes = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )
    shingles = mix64(
        rolling_hashes[
            ranges(
                words.offsets[:-1] + shingle_size * np.arange(len(texts)),
                shingle_counts,
            )
        ]
    )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, np.bool_)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return np.searchsorted(unique_indices, offsets), shingles[unique_indices[:-1]]


def compute_overlap_sizes(
    left: pa.Array, right: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the full shingle sets for each pair of texts."""
    encoded = pa.concat_arrays([left, right]).dictionary_encode()
    offsets, shingles = build_shingle_sets(encoded.dictionary, shingle_size)
    sets = np.split(shingles, offsets[1:-1])
    pairs = encoded.indices.to_numpy().reshape(2, -1)
    overlap_sizes = np.array(
        [len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in pairs.T],
        np.int64,
    )
    return overlap_sizes, np.diff(offsets)[pairs].sum(axis=0) - overlap_sizes
