"""Near-duplicate document detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by its own MinHash signature. Candidates are the neighbours with the
longest common prefix. A *region* is an LSH bucket of documents that share the minimum prefix
length. Oversized regions are split on successively longer prefixes, and the documents in each
resulting leaf are compared on their full shingle sets. A final pass over the split regions finds
the similarity edges that the per-leaf comparisons missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallystar.llm.arrays import (
    to_list_array,
    run_start_mask,
    splitmix64,
    sizes_to_offsets,
    intersection_sizes,
    segment_indices,
)
from tallystar.llm.tables import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_key,
    unique_column_name,
    stored_result,
)
from tallystar.llm.tiles import complete_components, find_spanning_edges
from tallystar.llm.words import ngram_hashes, split_words, slice_text_batches
from tallystar.operators.joins import lookup
from tallystar.scratch import materialize

# Extra tree levels available for splitting an oversized region; each is one byte of an entry's path.
_DEEPER_LEVELS = 4
# A document's weight is its shingle count, clamped to these bounds. A leaf holds up to 64
# documents, a block about 1024.
_MIN_WEIGHT, _MAX_WEIGHT = 1 << 10, 1 << 18
_LEAF_WEIGHT, _BLOCK_WEIGHT = 1 << 16, 1 << 20
# A few leaves per document connect nearly all of a large duplicate cluster. The final pass
# (`complete_components`) handles the rest.
_LEAVES_BEFORE_SWEEP = 3
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity and recall settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets (``shingle_words``
    consecutive words per shingle) is at least ``threshold``. ``max_miss`` bounds the probability
    that a pair exactly at the threshold shares no region in any of the ``trees``. This false
    negative rate falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 32
    max_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word."
            )
        if not self.region_depth:
            raise ValueError(
                f"{self.trees} trees are too few for a threshold of {self.threshold}."
            )

    @property
    def region_depth(self) -> int:
        """The longest signature prefix that keeps the false negative rate within ``max_miss``."""
        miss_rates = (
            (1 - self.threshold**depth) ** self.trees for depth in range(1, 13)
        )
        return sum(miss_rate <= self.max_miss for miss_rate in miss_rates)


@stored_result
def find_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    ``component_id`` is the smallest ``doc_id`` in the component, and that document is kept.

    Words are compared after ASCII lowercasing. A text shorter than a shingle yields one shingle;
    a null text, or one without words, yields none and never matches. Rows that share a ``doc_id``
    count as one document, with the matches of all their texts. A row with a null ``doc_id`` never
    matches, has no component and is kept. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    signatures = materialize(
        texts.mapInArrow(
            partial(_compute_minhash_signatures, forest),
            "id long, n_shingles long, fingerprint binary, regions array<long>, paths array<int>",
        )
    )
    valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")

    # Deduplicate identical shingle sets so each is indexed once, under its smallest id.
    duplicate_groups = valid_signatures.groupBy("fingerprint").agg(
        expr("min(id) first"), expr("count(*) n")
    )
    duplicate_groups = broadcast_if_small(materialize(duplicate_groups.filter("n > 1")))
    with_first_id = lookup(
        valid_signatures, duplicate_groups, "fingerprint", ["first"], key="fingerprint"
    )
    duplicate_edges = with_first_id.filter("id > first").selectExpr(
        "id AS a", "first AS b"
    )
    leaves = materialize(_build_lsh_forest(with_first_id.filter("id = nvl(first, id)")))

    candidates = materialize(leaves.selectExpr("id AS doc_id").distinct())
    shingle_sets = texts.join(broadcast_if_small(candidates), "doc_id", "left_semi")
    shingle_sets = materialize(
        shingle_sets.mapInArrow(
            partial(_shingle_batches, forest), "id long, payload array<long>"
        )
    )
    compare = partial(
        _meets_jaccard_threshold, Fraction(forest.threshold).limit_denominator(10**6)
    )
    edges = find_spanning_edges(
        _assign_leaf_tiles(leaves), shingle_sets, compare
    ).unionByName(duplicate_edges)
    split_regions = leaves.filter("NOT is_region").selectExpr(
        "region AS crowd", "id", "weight"
    )
    components = complete_components(
        edges, split_regions, shingle_sets, compare, _BLOCK_WEIGHT
    )

    return lookup(signatures, components, "id", ["component"]).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "nvl(component, id) AS component_id",
        "nvl(component = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that `find_near_duplicates` keeps, with all their columns.

    Rows that share a ``doc_id`` are deduplicated to a single row.
    """
    components = find_near_duplicates(docs, forest)
    dropped_id_col = unique_column_name(docs, "dropped")
    dropped_ids = broadcast_if_small(
        components.filter("NOT kept").select(col("doc_id").alias(dropped_id_col))
    )
    retained_docs = docs.join(
        dropped_ids, col("doc_id") == col(dropped_id_col), "left_anti"
    )
    return deduplicate_by_key(retained_docs, "doc_id", components)


def _build_lsh_forest(signatures: DataFrame) -> DataFrame:
    """Return the candidate entries, each with its ``leaf``, identified by the leaf's smallest id."""
    entries = signatures.selectExpr(
        "id",
        f"CAST(least(greatest(n_shingles, {_MIN_WEIGHT}), {_MAX_WEIGHT}) AS int) AS weight",
        "inline(arrays_zip(regions, paths)) AS (region, path)",
    )
    # Range partitioning, unlike hash partitioning, spreads a skewed region over many tasks. The
    # tie-breaker varies by tree, so identical signatures get different neighbours in each.
    sort_keys = ["region", "path", F.hash("region", "id")]
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_entries.mapInArrow(
        lambda batches: map(_find_leaves, filter(len, batches)),
        "region long, id long, weight int, leaf long, leaf_size long, is_region boolean",
    )


def _find_leaves(entries: pa.RecordBatch) -> pa.RecordBatch:
    ids = entries["id"].to_numpy()
    weights = entries["weight"].to_numpy()
    is_start = run_start_mask(entries["region"].to_numpy())
    region_idx = np.cumsum(is_start) - 1
    for level in reversed(range(_DEEPER_LEVELS)):
        node_idx = np.cumsum(is_start) - 1
        is_oversized = (np.bincount(node_idx, weights) > _LEAF_WEIGHT)[node_idx]
        is_start |= is_oversized & run_start_mask(
            entries["path"].to_numpy() >> 8 * level
        )
    # Split nodes that are still oversized at maximum depth into contiguous chunks.
    weight_offsets = sizes_to_offsets(weights)[:-1]
    is_start |= run_start_mask(
        (weight_offsets - weight_offsets[is_start][np.cumsum(is_start) - 1])
        // _LEAF_WEIGHT
    )

    leaf_idx = np.cumsum(is_start) - 1
    leaf_size = np.bincount(leaf_idx)[leaf_idx]
    region_size = np.bincount(region_idx)[region_idx]
    may_span_batches = (region_idx == 0) | (region_idx == region_idx[-1])
    leaves = {
        "region": entries["region"],
        "id": ids,
        "weight": weights,
        "leaf": np.minimum.reduceat(ids, np.flatnonzero(is_start))[leaf_idx],
        "leaf_size": leaf_size,
        "is_region": (leaf_size == region_size) & ~may_span_batches,
    }
    return pa.record_batch(leaves).filter((region_size > 1) | may_span_batches)


def _assign_leaf_tiles(leaves: DataFrame) -> DataFrame:
    """Assign leaves with the same id to one tile, to avoid comparing small clusters once per tree."""
    unsplit_leaves_sql = "collect_set(leaf) FILTER (WHERE is_region)"
    split_leaves_sql = (
        "collect_set(struct(leaf_size, leaf)) FILTER (WHERE NOT is_region)"
    )
    largest_leaves_sql = (
        f"slice(sort_array({split_leaves_sql}, false).leaf, 1, {_LEAVES_BEFORE_SWEEP})"
    )
    return (
        leaves.filter("leaf_size > 1")
        .groupBy("id")
        .agg(expr(f"array_union({unsplit_leaves_sql}, {largest_leaves_sql}) AS leaves"))
        .selectExpr(
            "explode(leaves) AS group", "0L AS tile", "0 AS side", "id", "id AS label"
        )
    )


def _compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still yields one full shingle.
    text_idx, word_pos = segment_indices(words.counts)
    padded_idx = np.arange(len(text_idx)) + text_idx * (size - 1)
    padded = np.zeros(len(text_idx) + len(texts) * (size - 1), np.uint64)
    padded[padded_idx] = words.vocabulary_hashes()[words.codes]
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    shingles = ngram_hashes(padded, size)[padded_idx[word_pos < counts[text_idx]]]
    offsets = sizes_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def _shingle_batches(
    forest: LshForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches, _SLICE_BYTES):
        shingles, offsets = _compute_shingle_sets(docs["text"], forest.shingle_words)
        shingle_sets = to_list_array(shingles.view(np.int64), offsets)
        yield pa.record_batch({"id": docs["doc_id"], "payload": shingle_sets})


def _compute_minhash_signatures(
    forest: LshForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    depth = forest.region_depth
    num_trees = forest.trees
    rng = np.random.default_rng(forest.seed)
    shape = (depth + _DEEPER_LEVELS, num_trees)
    multipliers = rng.integers(1 << 32, size=shape, dtype=np.uint32) | 1
    for docs in slice_text_batches(batches, _SLICE_BYTES):
        shingles, offsets = _compute_shingle_sets(docs["text"], forest.shingle_words)
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        has_shingles = np.diff(offsets) > 0
        start_offsets = offsets[:-1][has_shingles]
        permuted = np.empty_like(hashes)
        minhashes = np.zeros((*multipliers.shape, len(docs)), np.uint32)
        for index, multiplier in np.ndenumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            minhashes[index][has_shingles] = np.minimum.reduceat(
                permuted, start_offsets
            )

        regions = np.arange(num_trees, dtype=np.uint64)[:, None]
        for level_hashes in minhashes[:depth]:
            regions = splitmix64(regions) + level_hashes
        paths = np.zeros(regions.shape, np.uint32)
        for level_hashes in minhashes[depth:]:
            paths = paths << 8 | splitmix64(level_hashes).astype(np.uint8)
        signature_offsets = np.arange(len(docs) + 1) * num_trees
        signatures = {
            "id": docs["doc_id"],
            "n_shingles": np.diff(offsets),
            "fingerprint": list(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
            "regions": to_list_array(
                regions.T.ravel().view(np.int64), signature_offsets
            ),
            "paths": to_list_array(paths.T.ravel().view(np.int32), signature_offsets),
        }
        yield pa.record_batch(signatures)


def _meets_jaccard_threshold(
    threshold: Fraction, sets: pa.Array, left: slice, right: slice
) -> np.ndarray:
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    intersection = intersection_sizes(sets, left, right)
    union = sizes[left, None] + sizes[None, right] - intersection
    return intersection * threshold.denominator >= union * threshold.numerator
