"""Tests for the E8 lattice index and embedding deduplication, using a brute-force reference."""

import math

import numpy as np
import pytest

from tallystar.llm import queries, tiles
from tallystar.llm.arrays import elements
from tallystar.llm.embedding_duplicates import find_embedding_duplicates
from tallystar.llm.lattice import E8_ROOTS, LatticeIndex, nearest_e8_points
from tallystar.llm.signs import max_hamming_distance, compute_simhash
from tests.comparing import assert_rows
from tests.llm.corpora import find_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, id string, payload string"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def find_duplicates_brute_force(vectors: np.ndarray) -> list[tuple]:
    vectors = l2_normalize(vectors.astype(np.float32).astype(float))
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


@pytest.fixture
def seated(monkeypatch) -> list[int]:
    """Record the number of vector-to-tile assignments in each exact comparison pass."""
    counts, original_map_tiles = [], tiles._map_tiles

    def spy_map_tiles(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_map_tiles(assignments_df, *args)

    monkeypatch.setattr(tiles, "_map_tiles", spy_map_tiles)
    return counts


def test_e8_decoding_returns_nearest_lattice_points():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8_points(points)
    assert len(E8_ROOTS) == 240 and not (nearest.sum(axis=1) % 2).any()
    assert not ((nearest - nearest[:, :1]) % 1).any() and not (2 * nearest % 1).any()
    assert ((points - nearest) @ E8_ROOTS.T <= 1 + 1e-12).all()


@pytest.mark.parametrize("corpus_size", [10**4, 10**6, 10**9])
def test_recall_at_threshold_holds_across_index_sizes(corpus_size):
    rng = np.random.default_rng(1)
    index = LatticeIndex.sized_for(corpus_size, 0.9, recall=0.999)
    vectors = l2_normalize(rng.normal(size=(1000, 64)))
    cells = index.cells(vectors)
    neighbor_cells = index.cells(make_vectors_at_cosine(rng, vectors, 0.9))
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(cells, neighbor_cells)]) >= 0.99
    )


@pytest.mark.parametrize("dimension", [2, 64, 768])
def test_simhash_filter_accepts_threshold_pairs_and_rejects_distant_pairs(dimension):
    rng = np.random.default_rng(4)
    vectors = l2_normalize(rng.normal(size=(5000, dimension)))

    def compute_pass_rate(cosine: float) -> float:
        differing_bits = elements(compute_simhash(vectors)) ^ elements(
            compute_simhash(make_vectors_at_cosine(rng, vectors, cosine))
        )
        hamming_distances = (
            np.bitwise_count(differing_bits).reshape(len(vectors), -1).sum(axis=1)
        )
        return np.mean(hamming_distances <= max_hamming_distance(0.9, max_miss=1e-5))

    assert compute_pass_rate(0.9) > 0.9995 and compute_pass_rate(0.4) < 0.001


def test_clusters_chains_and_pairs_match_brute_force(table, small_batches):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(200, 32)))
    chain = [base_vectors[:1]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.95))
    tight_cluster, loose_cluster = (
        make_vectors_at_cosine(rng, np.repeat(base_vectors[1:2], size, axis=0), cosine)
        for size, cosine in ((400, 0.995), (150, 0.945))
    )
    pairs = [
        make_vectors_at_cosine(rng, base_vectors[2:100], 0.94),
        make_vectors_at_cosine(rng, base_vectors[100:], 0.8999),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *chain,
                tight_cluster,
                7 * tight_cluster[:50],
                loose_cluster,
                *pairs,
            ]
        )
    )
    embeddings_df = table(
        EMBEDDING_SCHEMA,
        *((n, vector.tolist(), "x", "x") for n, vector in enumerate(vectors))
    )
    assert_rows(
        find_embedding_duplicates(embeddings_df, block_size=64),
        find_duplicates_brute_force(vectors),
    )


def test_long_chain_edges_are_counted_without_all_pairs_comparison(table, seated):
    rng = np.random.default_rng(3)
    chain = [l2_normalize(rng.normal(size=(1, 256)))]
    for _ in range(2000):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    vectors = rng.permutation(np.vstack(chain))
    embeddings_df = table(
        EMBEDDING_SCHEMA,
        *((n, vector.tolist(), "x", "x") for n, vector in enumerate(vectors))
    )
    index = LatticeIndex.sized_for(10**7, 0.9, recall=0.999)
    assert_rows(
        find_embedding_duplicates(embeddings_df, index=index, block_size=32),
        find_duplicates_brute_force(vectors),
    )
    # Each vector probes 50 cells; an all-pairs comparison of the chain would assign it to 63 tiles.
    assert max(seated) < 10 * len(vectors)


def test_sample_embeddings_match_brute_force(spark, sample):
    rows = queries.read_table(spark, sample, "embeddings").sort("vec_id").collect()
    expected = find_duplicates_brute_force(np.array([row.embedding for row in rows]))
    assert_rows(queries.embedding_duplicate_groups(spark, sample), expected)


def test_handles_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [1e30, 0.0]),
        (20, [1e30, 0.0]),
    ]
    rows += [(21, [1e-30, 0.0]), (22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0])]
    expected = [(n, 0, n, True) for n in (*range(12), None, 22, 23)]
    expected += [(20, 1, 20, True), (20, 1, 20, True), (21, 1, 20, False)]
    embeddings_df = table(EMBEDDING_SCHEMA, *((*row, "x", "x") for row in rows))
    assert_rows(find_embedding_duplicates(embeddings_df), expected)


def test_empty_table(table):
    assert find_embedding_duplicates(table(EMBEDDING_SCHEMA)).isEmpty()
