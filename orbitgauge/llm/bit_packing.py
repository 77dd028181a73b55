"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. The file layout is:

* data blocks: ``block_ids`` ids each (the last may have fewer), ``width`` bits per id, LSB first;
* the byte offset of each block, followed by the final end offset (int64);
* document ids in ascending order (int64);
* the token offset of each document, followed by the final end offset (int64);
* a trailer: document count, token count (int64), width, block_ids (int32) and the magic bytes ``TOKPACK1``.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orbitgauge.llm.arrays import lengths_to_offsets, run_offsets

_MAGIC = b"TOKPACK1"
_TRAILER = "<qqii8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_INDEX_TYPE = np.dtype("<i8")


def id_bit_width(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def _lanes(
    buffer: np.ndarray, num_groups: int, width: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each lane's byte view across all groups and its bit shift. A group packs eight ids into ``width`` bytes."""
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        yield buffer.reshape(num_groups, width)[
            :, byte_offset : byte_offset + (shift + width + 7) // 8
        ], shift


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids of up to 32 bits, padding the last byte with zeros."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << width:
        raise ValueError(f"An id does not fit in {width} bits.")
    num_groups = (len(ids) + 7) // 8
    padded = np.zeros(8 * num_groups, "<u8")
    padded[: len(ids)] = ids
    packed = np.zeros(num_groups * width, np.uint8)
    for lane, (lane_bytes, shift) in enumerate(_lanes(packed, num_groups, width)):
        lane_bytes |= (
            (padded[lane::8] << shift)
            .view(np.uint8)
            .reshape(num_groups, 8)[:, : lane_bytes.shape[1]]
        )
    return packed[: (len(ids) * width + 7) // 8].tobytes()


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    num_groups = (count + 7) // 8
    padded = np.frombuffer(
        packed.ljust(num_groups * width, b"\0"), np.uint8, num_groups * width
    )
    ids = np.empty(8 * num_groups, np.uint32)
    for lane, (lane_bytes, shift) in enumerate(_lanes(padded, num_groups, width)):
        uint64_bytes = np.zeros((num_groups, 8), np.uint8)
        uint64_bytes[:, : lane_bytes.shape[1]] = lane_bytes
        ids[lane::8] = (uint64_bytes.view("<u8")[:, 0] >> shift) & ((1 << width) - 1)
    return ids[:count]


class PackedWriter:
    """Streaming writer for packed token files. Buffers only the index and one partial block in memory."""

    def __init__(self, sink: pa.NativeFile, width: int, block_ids: int = 4096):
        if block_ids % 8:
            raise ValueError(
                "A block must hold a multiple of eight ids, to end on a byte."
            )
        self._sink = sink
        self._width = width
        self._block_ids = block_ids
        self._unwritten = np.zeros(0, np.int64)
        self._doc_ids, self._lengths = [self._unwritten], [self._unwritten]
        self.tokens = 0

    def append(
        self, doc_ids: np.ndarray, offsets: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(offsets))
        self.tokens += len(token_ids)
        token_ids = np.concatenate([self._unwritten, token_ids])
        flush_count = len(token_ids) - len(token_ids) % self._block_ids
        self._sink.write(pack(token_ids[:flush_count], self._width))
        self._unwritten = token_ids[flush_count:]

    def finish(self) -> np.ndarray:
        """Write the last block, the index and the trailer, and return the document ids."""
        self._sink.write(pack(self._unwritten, self._width))
        block_offsets = (
            np.append(np.arange(0, self.tokens, self._block_ids), self.tokens)
            * self._width
            + 7
        ) // 8
        doc_ids = np.concatenate(self._doc_ids)
        for section in (
            block_offsets,
            doc_ids,
            lengths_to_offsets(np.concatenate(self._lengths)),
        ):
            self._sink.write(section.astype(_INDEX_TYPE).tobytes())
        self._sink.write(
            struct.pack(
                _TRAILER,
                len(doc_ids),
                self.tokens,
                self._width,
                self._block_ids,
                _MAGIC,
            )
        )
        return doc_ids


class PackedReader:
    """Random-access reader for packed token files. Loads the index up front and reads blocks on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER_BYTES
        trailer = (
            source.read_at(_TRAILER_BYTES, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("Not a complete file of packed tokens.")
        num_docs, self.tokens, self.width, self._block_ids, _ = struct.unpack(
            _TRAILER, trailer
        )
        section_sizes = [-(-self.tokens // self._block_ids) + 1, num_docs, num_docs + 1]
        index_bytes = sum(section_sizes) * _INDEX_TYPE.itemsize
        index = np.frombuffer(
            source.read_at(index_bytes, trailer_offset - index_bytes), _INDEX_TYPE
        )
        self._block_offsets, self.doc_ids, self.doc_offsets = np.split(
            index, np.cumsum(section_sizes[:-1])
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.tokens:
            raise IndexError(
                f"Positions {start} to {stop} are not among {self.tokens} tokens."
            )
        first_block, skip_count = divmod(start, self._block_ids)
        byte_start, byte_end = self._block_offsets[
            [first_block, -(-stop // self._block_ids)]
        ].tolist()
        return unpack(
            self._source.read_at(byte_end - byte_start, byte_start),
            self.width,
            skip_count + stop - start,
        )[skip_count:]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document matching ``doc_id``."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.read(*self.doc_offsets[doc_index : doc_index + 2].tolist())

    def batches(
        self, tokens_per_batch: int = 2**20
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (document ids, file-level token offsets, token ids) in batches of about ``tokens_per_batch`` tokens."""
        bounds = run_offsets(self.doc_offsets[:-1] // tokens_per_batch)
        for start, stop in zip(bounds, bounds[1:]):
            offsets = self.doc_offsets[start : stop + 1]
            yield self.doc_ids[start:stop], offsets, self.read(
                int(offsets[0]), int(offsets[-1])
            )
