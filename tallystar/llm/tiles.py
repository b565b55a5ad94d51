"""Exact pairwise comparison of the candidate groups from an index, in tiles of bounded size.

A task compares the members of one tile and returns only a spanning set of edges, so a group's pairs
are never materialized. A group too large for one tile is split into blocks, and each tile holds one
or two blocks. Members already known to be connected are flagged ``settled`` and are not compared
with each other again, which keeps the cost of a huge group of duplicates linear in its size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, max_by, struct

from tallystar.llm.arrays import (
    label_components,
    intersection_sizes,
    iter_sorted_groups,
)
from tallystar.operators.components import connected_components
from tallystar.operators.joins import lookup
from tallystar.scratch import materialize

# Takes a tile's payloads and two slices of them; returns a boolean left-by-right match matrix.
CompareFn = Callable[[pa.Array, slice, slice], np.ndarray]


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members to tiles so that each pair in a group is compared once, unless both settled.

    ``members`` has at least ``group``, ``id``, ``weight`` and ``settled``. The result replaces the
    last two with ``tile`` and ``side``. ``side`` is -1 or 1 in a two-block tile, and 0 otherwise.
    """
    block_counts = members.groupBy("group").agg(
        expr(f"ceil(sum(IF(settled, 0, weight)) / {block_weight}) AS open_blocks"),
        expr(f"ceil(sum(IF(settled, weight, 0)) / {block_weight}) AS settled_blocks"),
    )
    block_counts = materialize(block_counts.filter("open_blocks > 0"))
    return (
        lookup(
            members,
            block_counts,
            "group",
            block_counts.columns[1:],
            key="group",
            how="inner",
        )
        .selectExpr(
            "*",
            """IF(settled, open_blocks + pmod(xxhash64(id), settled_blocks),
                  pmod(xxhash64(id), open_blocks)) AS block""",
            "explode(sequence(0, open_blocks + IF(settled, 0, settled_blocks) - 1)) AS other",
        )
        .selectExpr(
            *members.drop("weight", "settled").columns,
            "shiftleft(least(block, other), 32) + greatest(block, other) AS tile",
            "CAST(sign(block - other) AS int) AS side",
        )
    )


def find_spanning_edges(
    seats: DataFrame, payloads: DataFrame, compare: CompareFn
) -> DataFrame:
    """Return edges ``a``, ``b`` between labels that span the ``compare`` matches in each tile."""

    def find_tile_edges(
        tile: pa.RecordBatch, left: slice, right: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        labels, nodes = np.unique(tile["label"].to_numpy(), return_inverse=True)
        rows, columns = np.nonzero(compare(tile["payload"], left, right))
        roots = labels[
            label_components(len(labels), nodes[left][rows], nodes[right][columns])
        ]
        return labels[roots != labels], roots[roots != labels]

    return _map_tiles(seats, payloads, find_tile_edges)


def compute_degrees(
    members: DataFrame, payloads: DataFrame, compare: CompareFn, block_weight: int
) -> DataFrame:
    """Return each ``id`` with ``n_links``, its number of ``compare`` matches across its tiles.

    See `assign_tiles` for ``members``. A pair sharing several groups is counted only in the first.
    """

    def count_matches(
        tile: pa.RecordBatch, left: slice, right: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = compare(tile["payload"], left, right)
        counts = np.zeros(len(tile), np.int64)
        is_match &= intersection_sizes(tile["earlier"], left, right) == 0
        if left == right:
            np.fill_diagonal(is_match, False)
        counts[left], counts[right] = is_match.sum(axis=1), is_match.sum(axis=0)
        return tile["id"].to_numpy().copy(), counts

    preceding = (
        Window.partitionBy("id")
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members = members.withColumn("earlier", collect_list("group").over(preceding))
    tile_counts = _map_tiles(
        assign_tiles(members, block_weight), payloads, count_matches
    ).toDF("id", "n")
    return tile_counts.groupBy("id").agg(F.sum("n").alias("n_links"))


def complete_components(
    edges: DataFrame,
    buckets: DataFrame,
    payloads: DataFrame,
    compare: CompareFn,
    block_weight: int,
) -> DataFrame:
    """Return each connected ``id`` with its ``component``, including matches within ``buckets``.

    ``buckets`` has ``crowd`` (the bucket key), ``id`` and ``weight`` for the candidate groups that
    ``edges`` only partially cover. If a bucket still spans several components, every member outside
    the largest one is compared with all other members.
    """
    components = _components_from_edges(materialize(edges))
    labelled = lookup(buckets, components, "id", ["component"])
    labelled = materialize(
        labelled.selectExpr("crowd", "id", "weight", "nvl(component, id) label")
    )
    mixed_buckets = labelled.groupBy("crowd").agg(
        F.min("id").alias("group"), expr("min(label) < max(label) AS is_mixed")
    )
    mixed_buckets = materialize(mixed_buckets.filter("is_mixed"))
    if mixed_buckets.isEmpty():
        return components

    # Buckets with the same minimum id mostly overlap, so they are processed as one group.
    members = lookup(
        labelled, mixed_buckets, "crowd", ["group"], key="crowd", how="inner"
    )
    members = materialize(members.drop("crowd").distinct())
    largest = (
        members.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(max_by("label", struct("count", "label")).alias("largest"))
    )
    members = lookup(members, materialize(largest), "group", ["largest"], key="group")
    assignments = assign_tiles(
        members.withColumn("settled", expr("label = largest")), block_weight
    )
    merged = _components_from_edges(
        materialize(find_spanning_edges(assignments, payloads, compare))
    )
    relabelled = lookup(components, merged, "component", ["component AS merged"])
    return relabelled.selectExpr(
        "id", "nvl(merged, component) AS component"
    ).unionByName(merged.join(components, "id", "left_anti"))


def _components_from_edges(edges: DataFrame) -> DataFrame:
    nodes = edges.selectExpr("explode(array(a, b)) AS id").distinct()
    return materialize(connected_components(nodes, edges))


def _map_tiles(
    seats: DataFrame,
    payloads: DataFrame,
    work: Callable[[pa.RecordBatch, slice, slice], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Join tile assignments to payloads and return the two columns ``work`` computes per tile."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for tile in iter_sorted_groups(batches, "group", "tile"):
            side = tile["side"].to_numpy()
            left = slice(0, np.sum(side <= 0))
            right = slice(np.sum(side < 0), len(side))
            if len(side) > 1 and side[0] == -side[-1]:
                results.append(work(tile, left, right))
            if len(results) == 1000:
                yield _to_record_batch(results)
                results = []
        if results:
            yield _to_record_batch(results)

    return (
        lookup(seats, payloads, "id", ["payload"], how="inner")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "side")
        .mapInArrow(process_partition, "a long, b long")
    )


def _to_record_batch(results: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*results)], ["a", "b"]
    )
