"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element."""
    return mix64(hashes * GOLDEN_GAMMA + values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], boundaries, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy(zero_copy_only=False)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Convert segments of ``data`` to a binary array. Offsets are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data of a string or binary array without nulls; the inverse of ``to_binary_array``."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, dtype)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // data.itemsize, data


def encode_varints(offsets: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of ``counts`` as varints, seven bits per byte, so small counts take a single byte."""
    sizes = np.ones(len(counts), np.int64)
    pending_indices = np.flatnonzero(counts > 127)
    while len(pending_indices):
        sizes[pending_indices] += 1
        pending_indices = pending_indices[
            counts[pending_indices] >> 7 * sizes[pending_indices] > 0
        ]
    starts = lengths_to_offsets(sizes)
    data = (np.repeat(counts, sizes) >> 7 * ranges(0, sizes)).astype(np.uint8) | 128
    data[starts[1:] - 1] &= 127
    return to_binary_array(starts[offsets], data)


def decode_varints(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``encode_varints`` into a flat array of counts."""
    _, data = from_binary_array(values)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    return np.add.reduceat(
        (data & 127).astype(np.int64) << 7 * ranges(0, np.diff(starts)), starts[:-1]
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split an array into row slices of about ``target_bytes``. Rows are never split, so a slice may be larger."""
    offsets, _ = from_binary_array(texts)
    bounds = run_offsets(offsets[:-1] // target_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each reaches ``min_bytes``; the last may be smaller but is never empty."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
