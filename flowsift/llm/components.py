"""Connected components using the alternating star algorithm (Kiveris et al., 2014).

Each step computes a per-node minimum with partial aggregation, followed by a join in which adaptive
query execution handles skew from high-degree nodes. Adjacency lists are never collected, and each
iteration is materialized to shared scratch storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from flowsift.runtime.frames import broadcast_if_small, stash


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest id in its component.

    Root nodes are omitted from the result. Duplicate edges and self-loops are ignored.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = stash(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = stash(_contract_edges(edges))
    return edges


def with_root(df: DataFrame, roots: DataFrame, id_col: str, out_col: str) -> DataFrame:
    """Set `out_col` to the component root of `id_col`, defaulting to the id itself."""
    lookup = broadcast_if_small(roots).withColumnRenamed("node", id_col)
    return (
        df.join(lookup, id_col, "left")
        .withColumn(out_col, coalesce("root", id_col))
        .drop("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_larger)")
    degrees = nodes.groupBy("id").agg(
        count("*").alias("edges"), F.max("is_larger").alias("hangs")
    )
    return degrees.filter("hangs AND edges > 1").isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum, then pointer-jump once."""
    min_neighbours = stash(edges.groupBy("node").agg(F.min("root").alias("lowest")))
    siblings = edges.join(broadcast_if_small(min_neighbours), "node").filter(
        "root != lowest"
    )
    star_edges = siblings.select(col("root").alias("node"), "lowest").unionByName(
        min_neighbours
    )
    parents = min_neighbours.withColumnRenamed("lowest", "root")
    contracted = with_root(star_edges, parents, "lowest", "below")
    return contracted.selectExpr("node", "below AS root").distinct()
