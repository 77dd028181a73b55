"""Segment text into vocabulary pieces using a suffix array and Viterbi decoding.

Two binary searches find the range of sorted suffixes that start with a piece, and therefore all its
occurrences, which form the edges of a lattice. Relaxing the edges in position order gives the best
path. The lattice splits into independent segments, mostly words, at positions that no edge crosses,
so edges at the same depth (start offset within their segment) are relaxed in one vectorised step.

For a unigram model, an edge's weight is its piece's score. For a BPE model, a sequence of pieces
is the BPE encoding if and only if every adjacent pair, encoded in isolation, gives the same two
pieces. An edge therefore has weight 0 after a compatible piece and negative infinity otherwise.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orbitgauge.llm.arrays import GOLDEN_GAMMA, ranges, run_offsets

# Piece id for an out-of-vocabulary character, and its penalty relative to the lowest piece score.
UNKNOWN = 0
_UNKNOWN_PENALTY = 10.0

_NEG_INF = float("-inf")
_INDEXED_CHARACTERS = 2**17
# With fewer edges at one depth, NumPy call overhead outweighs the gain from vectorisation.
_MIN_BATCH_EDGES = 64


class PieceScores:
    """Edge weights for a unigram model."""

    def __init__(self, pieces: Sequence[str], scores: Mapping[str, float]):
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._scores = np.array([scores.get(piece, unknown_score) for piece in pieces])

    def weight(self, prev_id: int, piece_id: int) -> float:
        return float(self._scores[piece_id])

    def weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return self._scores[piece_ids]


class MergeRule:
    """Edge weights for a BPE model, which merges the highest-scoring adjacent pair first, leftmost on ties."""

    _SLOT_BITS = 20

    def __init__(self, pieces: Sequence[str], scores: Mapping[str, float]):
        self._pieces, self._scores = pieces, dict(scores)
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}

        # Merge history of each piece in isolation: every merge's score, and the first and last symbols before it.
        shape = len(pieces), max(map(len, pieces))
        self._next_score = np.full(shape, _NEG_INF)
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._whole = np.ones(len(pieces), np.bool_)
        for piece_id, piece in enumerate(pieces[1:], 1):
            for step, (symbols, score) in enumerate(self._merges(piece)):
                self._next_score[piece_id, step] = score
                self._first[piece_id, step] = piece_to_id.get(symbols[0], UNKNOWN)
                self._last[piece_id, step] = piece_to_id.get(symbols[-1], UNKNOWN)
            self._whole[piece_id] = len(symbols) == 1

        merge_scores = {
            piece_to_id[piece[:split]] * len(pieces) + piece_to_id[piece[split:]]: score
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        self._pairs, self._pair_scores = map(
            np.array, zip(*sorted(merge_scores.items()), (len(pieces) ** 2, _NEG_INF))
        )
        # Direct-mapped cache: each slot holds the last pair hashed to it and whether that pair is compatible.
        self._judged, self._verdicts = np.full(1 << self._SLOT_BITS, -1), np.zeros(
            1 << self._SLOT_BITS, np.bool_
        )

    def weight(self, prev_id: int, piece_id: int) -> float:
        if piece_id == UNKNOWN:
            return 0.0
        *_, (symbols, _) = self._merges(self._pieces[prev_id] + self._pieces[piece_id])
        return 0.0 if symbols[-1] == self._pieces[piece_id] else _NEG_INF

    def weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        pair_keys = self._pair(prev_ids, piece_ids)
        slots = (pair_keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._SLOT_BITS).view(
            np.int64
        )
        is_compatible = self._verdicts[slots]
        misses = np.flatnonzero(self._judged[slots] != pair_keys)
        is_compatible[misses] = self._stay_apart(prev_ids[misses], piece_ids[misses])
        self._judged[slots[misses]] = pair_keys[misses]
        inserted = misses[self._judged[slots[misses]] == pair_keys[misses]]
        self._verdicts[slots[inserted]] = is_compatible[inserted]
        return np.where(is_compatible, 0.0, _NEG_INF)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in score order and check that no merge crosses the boundary between them."""
        is_compatible = self._whole[right]
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            boundary_pair = self._pair(
                self._last[left, left_step], self._first[right, right_step]
            )
            pair_index = np.searchsorted(self._pairs, boundary_pair)
            boundary_score = np.where(
                self._pairs[pair_index] == boundary_pair,
                self._pair_scores[pair_index],
                _NEG_INF,
            )
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[active[crosses_boundary]] = False

            pending = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_score, right_score) > _NEG_INF)
            )
            advance_left = (left_score >= right_score)[pending]
            active = active[pending]
            left = left[pending]
            right = right[pending]
            left_step = left_step[pending] + advance_left
            right_step = right_step[pending] + ~advance_left
        return is_compatible

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self._pieces) + right

    def _merges(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Yield the symbols before each BPE merge with that merge's score, then the final symbols with ``-inf``."""
        symbols = list(text)
        while True:
            scores = [
                self._scores.get(left + right, _NEG_INF)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=_NEG_INF)
            yield symbols, best_score
            if best_score == _NEG_INF:
                return
            i = scores.index(best_score)
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]


class Lattice:
    """Finds the best segmentation of a text. Piece ids start at 1 and index into ``pieces``."""

    def __init__(self, scores: Mapping[str, float], algorithm: str):
        if algorithm not in ("bpe", "unigram"):
            raise ValueError(f"Unknown algorithm {algorithm!r}.")
        self.pieces = ["", *sorted(scores)]
        self.lengths = np.array([len(piece) or 1 for piece in self.pieces])
        self._longest = int(self.lengths.max())
        self._rule = (MergeRule if algorithm == "bpe" else PieceScores)(
            self.pieces, scores
        )
        self._weight = lru_cache(2**16)(self._rule.weight)
        # Lower and upper bounds for the suffixes that start with each piece, truncated to the maximum piece length.
        self._lowest = np.array(self.pieces[1:])
        self._highest = np.strings.ljust(self._lowest, self._longest, chr(0x10FFFF))

    def edges(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and ids of all piece occurrences, sorted by offset, one text chunk at a time."""
        is_single_char = self.lengths == 1
        for chunk_start in range(0, len(text), _INDEXED_CHARACTERS):
            chunk_size = min(_INDEXED_CHARACTERS, len(text) - chunk_start)
            chunk = text[chunk_start : chunk_start + chunk_size + self._longest].ljust(
                chunk_size + self._longest, "\0"
            )
            windows = sliding_window_view(
                np.frombuffer(chunk.encode("utf-32-le"), "<u4"), self._longest
            )[:chunk_size]
            suffixes = windows.copy().view(f"<U{self._longest}")[:, 0]
            suffix_array = np.argsort(suffixes, kind="stable")

            first_match = np.searchsorted(suffixes, self._lowest, "left", suffix_array)
            match_counts = (
                np.searchsorted(suffixes, self._highest, "right", suffix_array)
                - first_match
            )
            starts = suffix_array[ranges(first_match, match_counts)]
            piece_ids = np.repeat(np.arange(1, len(self.pieces)), match_counts)

            is_unknown = np.ones(chunk_size, np.bool_)
            is_unknown[starts[is_single_char[piece_ids]]] = False
            packed_edges = np.sort(
                np.append(
                    starts << 32 | piece_ids, np.flatnonzero(is_unknown) << 32 | UNKNOWN
                )
            )
            yield chunk_start + (packed_edges >> 32), packed_edges.astype(np.int32)

    def best_path(self, text: str) -> np.ndarray:
        """Return the piece ids of the highest-scoring segmentation, preferring longer final pieces on ties."""
        best_scores = np.full(len(text) + 1, _NEG_INF)
        last_ids = np.full(len(text) + 1, UNKNOWN, np.int32)
        max_end = 0
        for starts, piece_ids in self.edges(text):
            # A segment starts at a position that no earlier edge crosses. A chunk may start mid-segment.
            running_max_end = np.maximum.accumulate(
                np.append(max_end, starts + self.lengths[piece_ids])
            )
            depths = starts - np.maximum.accumulate(
                np.where(starts >= running_max_end[:-1], starts, starts[0])
            )
            order = np.argsort(
                depths.astype(np.min_scalar_type(depths.max())), kind="stable"
            )
            starts = starts[order]
            piece_ids = piece_ids[order]
            max_end = running_max_end[-1]

            batch_start = 0
            for end in run_offsets(depths[order])[1:]:
                if end - batch_start < _MIN_BATCH_EDGES:
                    break
                self._relax_together(
                    starts[batch_start:end],
                    piece_ids[batch_start:end],
                    best_scores,
                    last_ids,
                )
                batch_start = end
            self._relax_in_turn(
                starts[batch_start:].data,
                piece_ids[batch_start:].data,
                best_scores.data,
                last_ids.data,
            )

        ends = []
        end = len(text)
        last_lengths = self.lengths[last_ids].data
        while end:
            ends.append(end)
            end -= last_lengths[end]
        return last_ids[ends[::-1]]

    def _relax_together(
        self,
        starts: np.ndarray,
        piece_ids: np.ndarray,
        best_scores: np.ndarray,
        last_ids: np.ndarray,
    ) -> None:
        """Relax a batch of same-depth edges, whose ends are distinct. An unreached start begins a segment at score 0."""
        prefix_scores = best_scores[starts]
        ends = starts + self.lengths[piece_ids]
        path_scores = np.where(
            prefix_scores > _NEG_INF, prefix_scores, 0.0
        ) + self._rule.weights(last_ids[starts], piece_ids)
        improved = np.flatnonzero(path_scores > best_scores[ends])
        best_scores[ends[improved]], last_ids[ends[improved]] = (
            path_scores[improved],
            piece_ids[improved],
        )

    def _relax_in_turn(
        self,
        starts: memoryview,
        piece_ids: memoryview,
        best_scores: memoryview,
        last_ids: memoryview,
    ) -> None:
        """Relax edges sequentially, as a fallback for the few segments that are much longer than the rest."""
        weight, lengths = self._weight, self.lengths.data
        for start, piece_id in zip(starts, piece_ids):
            prefix_score = best_scores[start]
            end = start + lengths[piece_id]
            path_score = (prefix_score if prefix_score > _NEG_INF else 0.0) + weight(
                last_ids[start], piece_id
            )
            if path_score > best_scores[end]:
                best_scores[end], last_ids[end] = path_score, piece_id
