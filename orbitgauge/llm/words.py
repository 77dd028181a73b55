"""Vectorized word splitting on the UTF-8 bytes of a batch of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from orbitgauge.llm.arrays import (
    to_binary_array,
    from_binary_array,
    extend_hash,
    lengths_to_offsets,
)

# Regex character classes for the two word definitions. Both assume A-Z has been lowercased.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LONG_WORD_BYTES = 64
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lower_ascii(text: str) -> str:
    """Lowercase A-Z only, so that character positions are preserved."""
    return text.encode().lower().decode()


@dataclass(frozen=True)
class Words:
    """The words of a text column, with A-Z lowercased. Text i has words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_class: str) -> "Words":
        """Split texts into maximal runs of ``char_class``, which must match all non-ASCII characters."""
        text_offsets, raw_bytes = from_binary_array(texts)
        data = raw_bytes.tobytes().lower()
        word_bytes = b"".join(re.findall(char_class.encode(), bytes(range(256))))
        in_word = np.frombuffer(
            data.translate(bytes(byte in word_bytes for byte in range(256))), np.bool_
        )
        continues_word = np.zeros(len(in_word) + 1, np.bool_)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, in_word, starts, ends - starts, np.searchsorted(starts, text_offsets)
        )

    def spellings(self) -> pa.BinaryArray:
        return to_binary_array(
            lengths_to_offsets(self.lengths),
            np.frombuffer(self.data, np.uint8)[self.inside],
        )

    def hashes(self) -> np.ndarray:
        return hash_runs(self.data, self.starts, self.lengths)


def hash_runs(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the full contents of each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)

    def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            uint64_view[starts[indices] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[indices] - offset, 8)]
        )

    hashes = extend_hash(lengths.astype(np.uint64), read_chunk(slice(None), 0))
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[remaining] = extend_hash(
            hashes[remaining], read_chunk(remaining, offset)
        )
        remaining = remaining[lengths[remaining] > offset + 8]
    for index, start, length in zip(remaining, starts[remaining], lengths[remaining]):
        hashes[index] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes
