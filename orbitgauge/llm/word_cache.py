"""Cache token IDs per distinct word. Most words in a corpus repeat, and tokenization cost is per word."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orbitgauge.llm.arrays import (
    to_binary_array,
    from_binary_array,
    slice_by_bytes,
    to_list_array,
)
from orbitgauge.llm.words import hash_runs

_NEW_BYTES_PER_CALL = 100_000


def read_tokenizer(path: str | os.PathLike) -> bytes:
    """Read a tokenizer file on the driver. A bare filename is resolved against ``TOKENIZER_DIR``."""
    return (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    ).read_bytes()


class _ByteStringPool:
    """An append-only list of byte strings with four bytes of overhead per entry. Entry 0 is the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(8)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def size(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, offsets: np.ndarray, values: np.ndarray) -> None:
        self._offsets += (
            (len(self._data) + offsets[1:] * values.itemsize).astype(np.int32).tobytes()
        )
        self._data += values.tobytes()

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class WordCache:
    """A cache of token IDs by word that is cleared when it exceeds its size limit in bytes.

    Each word hashes to a slot that points to the entry most recently stored there. A hit requires the
    stored word to match exactly, so a hash collision causes a cache miss and never returns wrong IDs.
    """

    _SLOT_BITS = 22

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        max_bytes: int = 64 * 2**20,
    ):
        """``encode_words`` returns the offsets and token IDs for uncached words."""
        self._encode_words = encode_words
        self._budget = max_bytes
        self._forget()

    def encode(
        self, text_offsets: np.ndarray, data: np.ndarray, word_starts: np.ndarray
    ) -> pa.ListArray:
        """Return the token IDs of each text in ``data``, splitting before each byte flagged in ``word_starts``."""
        boundaries = np.append(word_starts, True)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        dict_encoded = to_binary_array(boundaries, data).dictionary_encode()
        offsets, token_ids = from_binary_array(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices), np.int32
        )
        return to_list_array(
            offsets[np.searchsorted(boundaries, text_offsets)], token_ids
        )

    def _forget(self) -> None:
        self._slots, self._words, self._ids = (
            np.zeros(1 << self._SLOT_BITS, np.int32),
            _ByteStringPool(),
            _ByteStringPool(),
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        if self._words.size + self._ids.size > self._budget:
            self._forget()
        offsets, data = from_binary_array(words)
        slots = (
            hash_runs(data.tobytes(), offsets[:-1], np.diff(offsets))
            >> 64 - self._SLOT_BITS
        )
        entries = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )
        )
        for batch_indices in (
            misses[batch_slice]
            for batch_slice in slice_by_bytes(words.take(misses), _NEW_BYTES_PER_CALL)
        ):
            batch_words = words.take(batch_indices)
            offsets, token_ids = self._encode_words(
                batch_words.to_numpy(zero_copy_only=False).tolist()
            )
            entries[batch_indices] = self._slots[slots[batch_indices]] = len(
                self._words
            ) + np.arange(len(batch_indices))
            self._words.extend(*from_binary_array(batch_words))
            self._ids.extend(offsets, token_ids.astype(np.int32))
        return self._ids.take(entries)
