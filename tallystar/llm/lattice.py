"""Locality-sensitive hashing of unit vectors with the E8 lattice (based on Jegou et al., 2008).

Each hash table randomly projects a vector to a few 8-dimensional blocks and quantises each block to
its nearest lattice point. Together these points identify the vector's cell. Multi-probing adds the
neighbouring cells with the closest boundaries, so a close pair split by a boundary still collides.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from tallystar.llm.arrays import splitmix64

# The 240 shortest lattice vectors, which are the offsets from a cell to its neighbours.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Standard deviation, in lattice units, of the per-axis projected offset of a pair at the threshold.
_SPREAD = 0.21
# At that spread, each additional block multiplies the number of cells by roughly this factor.
_CELLS_PER_BLOCK = 150
_NUM_TRIALS = 4000


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integer_points = _nearest_d8_points(points)
    half_integer_points = _nearest_d8_points(points - 0.5) + 0.5
    errors = [
        np.square(points - candidate).sum(axis=1, keepdims=True)
        for candidate in (integer_points, half_integer_points)
    ]
    return np.where(errors[0] <= errors[1], integer_points, half_integer_points)


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_axes = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, worst_axes] += np.where(
        points[odd_rows, worst_axes] >= rounded[odd_rows, worst_axes], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeIndex:
    """An LSH index of ``tables`` hash tables, each with ``blocks`` lattices and ``probes`` probes."""

    scale: float
    blocks: int
    tables: int
    probes: int = 5
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float
    ) -> "LatticeIndex":
        """Create an index with a few hundred vectors per cell and enough tables for ``recall``.

        Recall is the probability of finding a pair whose cosine similarity is exactly
        ``threshold``. Under random projection it depends only on the angle, so it is estimated by
        Monte Carlo simulation without reading any data.
        """
        distance = math.sqrt(2 - 2 * min(threshold, 0.999))
        blocks = max(1, math.ceil(math.log(max(n_vectors, 1) / 500, _CELLS_PER_BLOCK)))
        index = cls(_SPREAD / distance, blocks, tables=1)
        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (_NUM_TRIALS, 8 * blocks))
        left_cells, right_cells = (
            index._probe(samples, 0)
            for samples in (points, rng.normal(points, _SPREAD))
        )
        num_misses = (
            (left_cells[:, :, None] != right_cells[:, None, :]).all(axis=(1, 2)).sum()
        )
        tables = math.ceil(
            math.log(1 - recall) / math.log((num_misses + 1) / (_NUM_TRIALS + 2))
        )
        return replace(index, tables=max(tables, 1))

    def cells(
        self, unit_vectors: np.ndarray, tables: slice = slice(None)
    ) -> np.ndarray:
        """Return the 64-bit ids of the cells that each unit vector probes in the given tables."""
        dimension, cell_ids = unit_vectors.shape[1], []
        for table in range(self.tables)[tables]:
            rng = np.random.default_rng([self.seed, dimension, table])
            projection = rng.normal(0, self.scale, (dimension, 8 * self.blocks))
            points = unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
            cell_ids.append(self._probe(points, rng.integers(1 << 62)))
        return np.hstack(cell_ids)

    def _probe(self, points: np.ndarray, table_salt: int) -> np.ndarray:
        blocks = points.reshape(-1, 8)
        nearest = nearest_e8_points(blocks)
        # Cell ids are linear in the coordinates, so each neighbour's id is a fixed offset away.
        coefficients = splitmix64(np.arange(1, 8 * self.blocks + 1)).view(np.int64)
        base_cells = (2 * nearest).astype(np.int64).reshape(
            len(points), -1
        ) @ coefficients + table_salt
        neighbour_offsets = (
            coefficients.reshape(-1, 8) @ (2 * E8_ROOTS.T).astype(np.int64)
        ).ravel()
        probe_scores = ((blocks - nearest) @ E8_ROOTS.T).reshape(len(points), -1)
        top_neighbours = np.argpartition(-probe_scores, self.probes - 1, axis=1)[
            :, : self.probes - 1
        ]
        return np.column_stack(
            [base_cells, base_cells[:, None] + neighbour_offsets[top_neighbours]]
        )
