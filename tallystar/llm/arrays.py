"""Numpy and Arrow steps that run inside tasks."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_MAX_MATRIX_CELLS = 1 << 23


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it, which the first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of parts of these sizes, its part and its place in that part."""
    parts = np.repeat(np.arange(len(sizes)), sizes)
    return parts, np.arange(len(parts)) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags in each part, which may be empty."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A list column that holds ``values`` cut at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """A binary column that holds the bytes of ``data`` cut at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, end to end, and their offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def elements(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers of a list column, or the bytes of a binary one, end to end."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_nested(column.type):
        return column.flatten().to_numpy(zero_copy_only=False)
    return get_bytes_and_offsets(column)[0]


def intersection_sizes(sets: pa.Array, left: slice, right: slice) -> np.ndarray:
    """How many values each set in ``left`` shares with each in ``right``, by matrix products."""
    sizes = sets.value_lengths().to_numpy()
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    holders = np.repeat(np.arange(len(sets)), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    common = np.zeros((len(sizes[left]), len(sizes[right])), np.int64)
    width = max(1, min(is_shared.sum(), _MAX_MATRIX_CELLS // len(sets)))
    for part in range(math.ceil(is_shared.sum() / width)):
        inside = columns // width == part
        holds = np.zeros((len(sets), width), np.float32)
        holds[holders[inside], columns[inside] % width] = 1
        common += (holds[left] @ holds[right].T).astype(np.int64)
    return common


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into slices whose sizes add up to at most ``limit``; a larger row stands alone."""
    offsets, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        stop = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, stop)
        first = stop


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Gather records into one row per bucket, keeping their order, to shuffle them in bulk.

    A column of numbers becomes a list, and a matrix of bytes one binary value.
    """
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket = bucket[order].astype(np.int64)
    offsets = np.append(np.flatnonzero(run_start_mask(bucket)), len(bucket))
    packed = {
        name: (
            to_list_array(values[order], offsets)
            if values.ndim == 1
            else to_binary_array(values[order], offsets * values.shape[1])
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[offsets[:-1]], **packed})


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Each run of rows with equal ``keys``. Far cheaper per group than a grouped map."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        begins = np.any([run_start_mask(batch[key].to_numpy()) for key in keys], axis=0)
        begins[0] = bool(held) and any(held[0][key][0] != batch[key][0] for key in keys)
        first = 0
        for cut in np.flatnonzero(begins).tolist():
            yield (
                pa.concat_batches([*held, batch[first:cut]])
                if held
                else batch[first:cut]
            )
            held, first = [], cut
        held.append(batch[first:])
    if held:
        yield pa.concat_batches(held)


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes numbered from 0, the smallest one that the edges connect each to."""
    least = np.arange(size)
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
        a, b = least[a], least[b]
    return least
