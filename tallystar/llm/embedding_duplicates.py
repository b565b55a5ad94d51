"""Near-duplicate embedding detection using E8 lattice LSH and exact cosine verification."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tallystar.llm.arrays import to_list_array, slice_by_size, elements
from tallystar.llm.lattice import LatticeIndex
from tallystar.llm.signs import (
    group_by_hamming_distance,
    max_hamming_distance,
    compute_simhash,
)
from tallystar.llm.tables import broadcast_if_small, deduplicate_by_key, stored_result
from tallystar.llm.tiles import (
    complete_components,
    assign_tiles,
    compute_degrees,
    find_spanning_edges,
)
from tallystar.operators.joins import lookup, union_all
from tallystar.scratch import materialize

# Hash tables are processed in passes, so only one pass's cell assignments are on disk at a time,
# however many tables a large corpus needs.
_TABLES_PER_PASS = 3
# A cell with more blocks than this is oversized (a "crowd"). Comparing a vector in a few of its
# oversized cells usually connects it to its duplicates; `complete_components` covers the rest.
_BLOCKS_PER_CELL, _CROWDS_BEFORE_SWEEP = 4, 3
_SLICE_ELEMENTS = 1 << 17
_ROUNDING_MARGIN = 1e-9


@stored_result
def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    index: LatticeIndex | None = None,
    block_size: int = 1500,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two vectors are linked if the cosine similarity of their ``embedding``, in double precision, is
    at least ``threshold``. Unless an ``index`` is given, one is sized to find a pair exactly at the
    threshold with probability ``recall``; recall is higher for closer pairs. ``component_id`` is
    the smallest ``vec_id`` in the connected component, and that vector is kept. ``n_links`` is the
    number of other vectors found to be directly linked.

    A vector that is null, empty or zero, contains a null or non-finite value, or has no ``vec_id``
    is never linked and is kept. Vectors of different dimensions are never linked. Rows that share a
    ``vec_id`` are deduplicated to one representative vector. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1], and the recall in (0, 1).")
    ids = embeddings.selectExpr("CAST(vec_id AS long) AS id")
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS long) AS id", "embedding AS payload"
    )
    vectors = deduplicate_by_key(vectors, "id", ids).filter(
        "id IS NOT NULL AND size(payload) > 0"
    )
    index = index or LatticeIndex.sized_for(ids.count(), threshold, recall)

    tolerance = max_hamming_distance(threshold, (1 - recall) / 100)
    passes = (
        slice(start, start + _TABLES_PER_PASS)
        for start in range(0, index.tables, _TABLES_PER_PASS)
    )
    candidates = union_all(
        _find_candidates(
            vectors, index, tables, tolerance, _BLOCKS_PER_CELL * block_size
        )
        for tables in passes
    )
    compare = partial(_meets_cosine_threshold, threshold)
    edges = find_spanning_edges(
        _assign_initial_tiles(candidates, block_size), vectors, compare
    )
    oversized_members = candidates.filter("crowd IS NOT NULL").selectExpr(
        "crowd", "id", "1 AS weight"
    )
    components = materialize(
        complete_components(edges, oversized_members, vectors, compare, block_size)
    )

    linked_vectors = materialize(
        lookup(components, vectors, "id", ["payload"], how="inner")
    )
    link_counts = _count_links(
        linked_vectors, candidates.select("group", "id"), threshold, block_size
    )
    return lookup(ids, link_counts, "id", ["component", "n_links"]).selectExpr(
        "id AS vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component, id) AS component_id",
        "nvl(component = id, true) AS kept",
    )


@stored_result
def _find_candidates(
    vectors: DataFrame,
    index: LatticeIndex,
    tables: slice,
    tolerance: int,
    max_cell: int,
) -> DataFrame:
    """Return the ``group`` and ``id`` of the vectors that collide in the given hash tables.

    Cells are prefiltered by SimHash Hamming distance. A cell with more than ``max_cell`` vectors is
    too large for one task and is returned unfiltered, with its id in ``crowd`` and its ``size``.
    """
    schema = "id long, signs binary, cells array<long>"
    assignments = materialize(
        vectors.mapInArrow(partial(_assign_cells, index, tables), schema)
    )
    assignments = assignments.selectExpr("explode(cells) AS cell", "id", "signs")
    cells = assignments.groupBy("cell").agg(
        count("*").alias("size"), F.min("id").alias("group")
    )
    oversized_cells = broadcast_if_small(
        materialize(cells.filter(f"size > {max_cell}"))
    )
    oversized_members = assignments.join(oversized_cells, "cell").selectExpr(
        "group", "id", "cell AS crowd", "size"
    )
    return union_all(
        [
            group_by_hamming_distance(
                assignments.join(oversized_cells, "cell", "left_anti"), tolerance
            ),
            oversized_members,
        ]
    )


def _assign_initial_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Assign candidates to tiles for the first round of comparisons.

    Prefiltered groups are compared exhaustively. Oversized cells are hash-partitioned into blocks,
    and `complete_components` finds the missed links later.
    """
    members = materialize(
        candidates.filter("crowd IS NULL").select("group", "id").distinct()
    )
    prefiltered_tiles = assign_tiles(
        members.selectExpr("*", "1 weight", "false settled"), block_size
    )
    cells_by_size = sort_array(collect_list(struct("size", "crowd")), asc=False)
    block_sql = f"pmod(xxhash64(crowd, id), ceil(size / {block_size}))"
    oversized_tiles = (
        candidates.filter("crowd IS NOT NULL")
        .groupBy("id")
        .agg(F.slice(cells_by_size, 1, _CROWDS_BEFORE_SWEEP).alias("largest"))
        .selectExpr("id", "inline(largest)")
        .selectExpr("crowd AS group", "id", f"{block_sql} AS tile", "0 AS side")
    )
    return prefiltered_tiles.unionByName(oversized_tiles).withColumn("label", col("id"))


def _count_links(
    linked_vectors: DataFrame, candidates: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return each linked ``id`` with its ``component`` and its degree, ``n_links``.

    ``candidates`` holds the ``group`` and ``id`` of the vectors that collided in the index.
    """
    members = materialize(_mark_core_members(linked_vectors, threshold))
    grouped = _split_components(members, candidates, block_size).withColumn(
        "weight", lit(1)
    )
    degrees = compute_degrees(
        grouped, linked_vectors, partial(_meets_cosine_threshold, threshold), block_size
    )
    core_sizes = materialize(members.filter("settled").groupBy("component").count())
    members = lookup(
        members, core_sizes, "component", ["count AS core_size"], key="component"
    )
    return lookup(members, degrees, "id", ["n_links"]).selectExpr(
        "id", "component", "nvl(n_links, 0) + IF(settled, core_size - 1, 0) AS n_links"
    )


def _mark_core_members(linked_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return each ``id`` with its ``component`` and a ``settled`` flag for *core* members.

    Core members lie within half the threshold angle of the component's centroid direction, so any
    two of them are linked and need no comparison.
    """
    centroids = (
        linked_vectors.selectExpr(
            "component", f"{_l2_norm_sql('payload')} AS length", "payload"
        )
        .selectExpr("component", "length", "posexplode(payload) AS (axis, x)")
        .groupBy("component", "axis")
        .agg(expr("sum(x / length) AS x"))
        .groupBy("component")
        .agg(expr("sort_array(collect_list(struct(axis, x))).x AS centre"))
    )
    dot_sql = (
        "aggregate(zip_with(payload, centre, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
    )
    cosine_sql = (
        f"try_divide({dot_sql}, {_l2_norm_sql('payload')} * {_l2_norm_sql('centre')})"
    )
    min_core_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    with_centroids = lookup(
        linked_vectors, materialize(centroids), "component", ["centre"], key="component"
    )
    return with_centroids.selectExpr(
        "id",
        "component",
        f"nvl({cosine_sql} BETWEEN {min_core_cosine}D AND 2, false) AS settled",
    )


def _split_components(
    members: DataFrame, candidates: DataFrame, block_size: int
) -> DataFrame:
    """Assign each member to the ``group`` or groups in which its links are counted.

    The group is the whole component, unless the component is large and its candidate groups contain
    fewer pairs, as happens in long chains and other sparsely connected components.
    """
    pair_count = expr("count_if(NOT settled) * double(count(*)) AS pairs")
    unsplit = members.withColumn("group", col("component"))
    large_components = materialize(
        members.groupBy("component").agg(pair_count).filter(f"pairs > {block_size**2}")
    )
    if large_components.isEmpty():
        return unsplit
    large_members = members.join(
        broadcast_if_small(large_components), "component", "left_semi"
    )
    subgroups = lookup(
        candidates, large_members, "id", ["component", "settled"], how="inner"
    )
    subgroups = materialize(
        subgroups.withColumn("group", xxhash64("component", "group")).distinct()
    )
    costs = subgroups.groupBy("component", "group").agg(pair_count)
    costs = (
        costs.groupBy("component")
        .agg(F.sum("pairs").alias("divided"))
        .join(large_components, "component")
    )
    sparse_components = broadcast_if_small(materialize(costs.filter("divided < pairs")))
    return unsplit.join(sparse_components, "component", "left_anti").unionByName(
        subgroups.join(sparse_components, "component", "left_semi")
    )


def _l2_norm_sql(column: str) -> str:
    return f"aggregate({column}, 0D, (length, x) -> hypot(length, x))"


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares cannot overflow."""
    rows = elements(vectors).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _assign_cells(
    index: LatticeIndex, tables: slice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["payload"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            same_dim_batch = batch.filter(dimensions == dimension)
            for chunk in slice_by_size(
                np.full(len(same_dim_batch), dimension), _SLICE_ELEMENTS
            ):
                rows = _to_scaled_matrix(same_dim_batch["payload"][chunk])
                is_valid = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
                if len(rows := rows[is_valid]):
                    cells = index.cells(
                        rows / np.linalg.norm(rows, axis=1, keepdims=True), tables
                    )
                    cells = to_list_array(
                        cells.ravel(), np.arange(len(rows) + 1) * cells.shape[1]
                    )
                    ids = same_dim_batch["id"][chunk].filter(is_valid)
                    simhashes = compute_simhash(rows, index.seed)
                    yield pa.record_batch(
                        {"id": ids, "signs": simhashes, "cells": cells}
                    )


def _meets_cosine_threshold(
    threshold: float, vectors: pa.Array, left: slice, right: slice
) -> np.ndarray:
    rows = _to_scaled_matrix(vectors)
    squared_norms = np.square(rows).sum(axis=1)
    cosines = rows[left] @ rows[right].T
    cosines /= np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    return cosines >= threshold
