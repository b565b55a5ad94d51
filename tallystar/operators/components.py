"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallystar.operators.joins import lookup
from tallystar.operators.trees import find_roots_unchecked
from tallystar.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component``, the smallest id in its connected component.

    ``edges`` holds the endpoint ids in ``a`` and ``b``. Each iteration points every node at its
    smallest lower-id neighbour and contracts the resulting trees to their roots. Every two
    iterations at least halve the number of nodes with edges, regardless of path length.
    """
    components = nodes.selectExpr("id", "id AS component")
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        parent_pointers = (
            edges.selectExpr("stack(2, b, a, a, NULL) AS (id, parent_id)")
            .groupBy("id")
            .agg(F.min("parent_id").alias("parent_id"))
        )
        roots = find_roots_unchecked(parent_pointers)
        components = _relabel_to_root(components, "component", roots)
        edges = _deduplicate_edges(
            _relabel_to_root(_relabel_to_root(edges, "a", roots), "b", roots)
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct())


def _relabel_to_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots, column, ["top"])
    return joined.withColumn(column, coalesce("top", column)).drop("top")
