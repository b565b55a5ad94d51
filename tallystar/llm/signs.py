"""SimHash prefiltering of the vectors in a cell, using random projections (Charikar, 2002).

Each signature bit of two vectors differs with probability angle / pi. A signature takes 32 bytes
regardless of the dimension, so it is replicated to all of a vector's cells instead of the vector.
The full vector is then only needed when another one has a nearly identical signature.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.llm.arrays import (
    to_binary_array,
    run_start_mask,
    elements,
    label_components,
)

SIGNATURE_BITS = 256

_SLICE_PAIRS = 1 << 17


def compute_simhash(vectors: np.ndarray, seed: int = 0) -> pa.BinaryArray:
    """Return the `SIGNATURE_BITS`-bit SimHash signature of each vector, packed into bytes."""
    hyperplanes = np.random.default_rng(seed).normal(
        size=(vectors.shape[1], SIGNATURE_BITS)
    )
    packed = np.packbits(vectors @ hyperplanes > 0, axis=1)
    return to_binary_array(packed, np.arange(len(vectors) + 1) * packed.shape[1])


def max_hamming_distance(threshold: float, max_miss: float) -> int:
    """Return the Hamming cutoff that misses at most ``max_miss`` of the pairs at ``threshold``."""
    p_flip = math.acos(min(threshold, 0.999)) / math.pi
    pmf = (
        math.comb(SIGNATURE_BITS, n) * p_flip**n * (1 - p_flip) ** (SIGNATURE_BITS - n)
        for n in range(SIGNATURE_BITS)
    )
    return sum(cdf < 1 - max_miss for cdf in accumulate(pmf))


def group_by_hamming_distance(assignments: DataFrame, max_distance: int) -> DataFrame:
    """Return ``group`` and ``id`` for vectors with a neighbour within ``max_distance`` in a cell.

    ``assignments`` has ``cell``, ``id`` and ``signs``, and its cells must be of bounded size. A
    group is a connected component of neighbours within a cell, labelled by its smallest id. Groups
    with the same label are merged, so duplicates that share many cells are listed only once.
    """
    return (
        assignments.repartition("cell")
        .sortWithinPartitions("cell", "id")
        .mapInArrow(
            lambda batches: (
                _find_groups(batch, max_distance) for batch in _rebatch_by_cell(batches)
            ),
            "group long, id long",
        )
        .distinct()
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        if last_cell_start := int(
            np.flatnonzero(run_start_mask(batch["cell"].to_numpy()))[-1]
        ):
            yield batch[:last_cell_start]
        pending = [batch[last_cell_start:]]
    yield from pending


def _find_groups(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    words = elements(batch["signs"]).view(np.uint64).reshape(len(batch), -1).T
    roots = np.arange(len(batch))
    for left, right in _iter_cell_pairs(batch["cell"].to_numpy()):
        distances = sum(
            (np.bitwise_count(word[left] ^ word[right]) for word in words), np.int16()
        )
        is_near = (distances <= max_distance) & (roots[left] != roots[right])
        if is_near.any():
            a, b = (
                np.broadcast_to(roots[side], is_near.shape)[is_near]
                for side in (left, right)
            )
            roots = label_components(len(roots), a, b)[roots]
    ids = batch["id"].to_numpy()
    return pa.record_batch({"group": ids[roots], "id": ids}).filter(
        np.bincount(roots)[roots] > 1
    )


def _iter_cell_pairs(cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield broadcastable indices of rows and later rows in each cell, batched by cell size."""
    cell_starts = np.flatnonzero(run_start_mask(cells))
    sizes = np.diff(cell_starts, append=len(cells))
    for size in np.unique(sizes[sizes > 1]):
        rows = cell_starts[sizes == size, None] + np.arange(size)
        step = max(1, _SLICE_PAIRS // rows.size)
        for start in range(0, size - 1, step):
            yield rows[:, start : start + step, None], rows[:, None, start + 1 :]
