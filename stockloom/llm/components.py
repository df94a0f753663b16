"""Distributed connected components for graphs of any size, using joins and aggregations."""

from pyspark.sql import DataFrame

from stockloom.operators.joins import lookup
from stockloom.operators.relational import aggregate, project
from stockloom.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    Edges point from the larger node to the smaller. Each iteration relinks a node's other parents
    to its smallest parent, then applies pointer jumping to halve path lengths. No step collects
    a node's neighbours, and each iteration is materialized to shared storage.
    """
    parent_edges = project(
        edges.filter(f"{src_col} != {dst_col}"),
        node=f"greatest({src_col}, {dst_col})",
        parent=f"least({src_col}, {dst_col})",
    )
    while True:
        min_parents = aggregate(parent_edges, ["node"], target="min(parent)")
        relinked = project(
            lookup(parent_edges, min_parents, ["node"]),
            "target",
            child="if(parent = target, node, parent)",
            handed="parent != target",
        )
        compressed = project(
            lookup(
                relinked,
                project(min_parents, "node AS target", "target AS beyond"),
                ["target"],
            ),
            node="child",
            parent="coalesce(beyond, target)",
            changed="handed OR beyond IS NOT NULL",
        )
        next_edges = materialize(
            aggregate(compressed, ["node", "parent"], changed="max(changed)")
        )
        parent_edges = next_edges.drop("changed")
        if not next_edges.filter("changed").count():
            return project(parent_edges, "node", root="parent")
