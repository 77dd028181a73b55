"""Binary quantisation of vectors and exact Hamming-distance search over the resulting codes.

The rotation follows Gong and Lazebnik, *Iterative Quantization* (2011). The index follows
Norouzi, Punjani and Fleet, *Fast Search in Hamming Space with Multi-Index Hashing* (2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from orbitgauge.llm.arrays import lengths_to_offsets, ranges

_ROTATION_STEPS = 20


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes by centring, rotating and taking the sign of each component."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, bits: int, seed: int = 0) -> "Quantiser":
        """Fit a rotation that minimises quantisation error, or several if there are more bits than dimensions."""
        centre = unit_vectors.mean(axis=0)
        rng = np.random.default_rng(seed)
        centred = unit_vectors - centre
        dimensions = unit_vectors.shape[1]
        rotations = []
        for bit_offset in range(0, bits, dimensions):
            rotation, _ = np.linalg.qr(
                rng.standard_normal((dimensions, min(dimensions, bits - bit_offset)))
            )
            for _ in range(_ROTATION_STEPS):
                u, _, vt = np.linalg.svd(
                    centred.T @ np.sign(centred @ rotation), full_matrices=False
                )
                rotation = u @ vt
            rotations.append(rotation)
        return cls(centre, np.hstack(rotations))

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre) @ self.rotation > 0


class MultiIndex:
    """Index of binary codes (the rows of ``bits``) with one hash table per substring.

    If two codes of m substrings differ in at most ``m * d + t`` bits, then one of the first ``t + 1``
    substrings differs in at most d, or one of the others in at most ``d - 1``. Increasing the radius by
    one therefore only requires probing one table at one distance, and no code within the radius is missed.
    """

    def __init__(self, bits: np.ndarray, substring_bits: int):
        self._width = substring_bits
        self._tables = bits.shape[1] // substring_bits
        self._words = self._packed(bits).T.copy()
        keys = self._keys(bits).ravel()
        self._rows = np.argsort(keys) // self._tables
        self._sizes = np.bincount(keys, minlength=self._tables << substring_bits)
        self._starts = lengths_to_offsets(self._sizes)
        popcounts = np.bitwise_count(np.arange(1 << substring_bits))
        self._masks = [
            np.flatnonzero(popcounts == distance)
            for distance in range(substring_bits + 1)
        ]

    def shells(
        self, bits: np.ndarray, step: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Expand the search radius by ``step`` at a time, yielding it with the newly covered rows and their distances."""
        keys = self._keys(bits[None])[0]
        packed_query = self._packed(bits[None])[0]
        visited = np.zeros(self._words.shape[1], np.bool_)
        rows = distances = np.zeros(0, np.int64)
        for start_radius in range(0, len(bits) + 1, step):
            radii = range(start_radius, min(start_radius + step, len(bits) + 1))
            probes = np.concatenate(
                [
                    keys[radius % self._tables] ^ self._masks[radius // self._tables]
                    for radius in radii
                ]
            )
            previously_visited = visited.copy()
            visited[self._rows[ranges(self._starts[probes], self._sizes[probes])]] = (
                True
            )
            new_rows = np.flatnonzero(visited ^ previously_visited)
            new_distances = np.bitwise_count(
                self._words.take(new_rows, axis=1) ^ packed_query[:, None]
            ).sum(axis=0, dtype=np.int64)

            rows = np.append(rows, new_rows)
            distances = np.append(distances, new_distances)
            within_radius = distances <= radii[-1]
            yield radii[-1], rows[within_radius], distances[within_radius]
            rows = rows[~within_radius]
            distances = distances[~within_radius]

    def _keys(self, bits: np.ndarray) -> np.ndarray:
        values = bits.reshape(len(bits), self._tables, self._width) @ (
            1 << np.arange(self._width)
        )
        return values + (np.arange(self._tables) << self._width)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.bool_)
        padded[:, : bits.shape[1]] = bits
        return np.packbits(padded, axis=1).view(np.uint64)
