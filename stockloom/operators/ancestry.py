"""Resolve root nodes in parent-child hierarchies of arbitrary depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockloom.functions.sql import comma_separated
from stockloom.operators.joins import lookup
from stockloom.operators.relational import derive, project, union_by_name
from stockloom.sources.scratch import materialize

# Each pass multiplies the depth traversed by this value plus one, and materializes once.
_JUMPS_PER_PASS = 3


def trace_roots(
    df: DataFrame,
    scope_keys: Sequence[str],
    node: str,
    parent: str,
    *,
    starts: str,
    details: Sequence[str],
) -> DataFrame:
    """Find the root ancestor of each row matching the `starts` predicate.

    `scope_keys` and `node` identify a row. Its parent is the row in the same scope whose `node`
    equals the `parent` expression; a null or unmatched value makes the row a root.

    Returns `scope_keys`, `node`, a `root` struct holding the root's `details`, and the number of
    `hops` to the root. `root` and `hops` are null if the path leads into a cycle.

    Uses pointer jumping: each row tracks the highest ancestor found so far and extends its path
    with that of the next ancestor, so the number of passes is logarithmic in the depth.
    """
    nodes_df = materialize(
        project(
            df,
            *scope_keys,
            node,
            is_start=f"coalesce({starts}, false)",
            top=f"struct({comma_separated(details)})",
            hops="0L",
            above=parent,
        )
    )
    resolved_dfs = [nodes_df.filter("above IS NULL")]
    unresolved_df = _prune_unrequested_leaves(nodes_df, scope_keys, node).filter(
        "above IS NOT NULL"
    )
    paths_df, unresolved_count = nodes_df, None
    while True:
        for _ in range(_JUMPS_PER_PASS):
            unresolved_df = _jump_pointers(unresolved_df, paths_df, scope_keys, node)
        updated_df = materialize(unresolved_df)
        paths_df = union_by_name([*resolved_dfs, updated_df])
        resolved_dfs.append(updated_df.filter("above IS NULL"))
        unresolved_df = updated_df.filter("above IS NOT NULL")
        # Each pass resolves the pending row nearest its root, so only cycles can stall progress.
        previous_count = unresolved_count
        unresolved_count = unresolved_df.count()
        if unresolved_count in (0, previous_count):
            break
    return project(
        paths_df.filter("is_start"),
        *scope_keys,
        node,
        root="if(above IS NULL, top, NULL)",
        hops="if(above IS NULL, hops, NULL)",
    )


def _prune_unrequested_leaves(
    nodes_df: DataFrame, scope_keys: Sequence[str], node: str
) -> DataFrame:
    """Drop leaf nodes that are not start nodes, which are usually most of the table."""
    parents_df = project(
        nodes_df, *scope_keys, is_parent="true", **{node: "above"}
    ).distinct()
    flagged_df = lookup(nodes_df, parents_df, [*scope_keys, node])
    return flagged_df.filter("is_start OR is_parent").drop("is_parent")


def _jump_pointers(
    unresolved_df: DataFrame, paths_df: DataFrame, scope_keys: Sequence[str], node: str
) -> DataFrame:
    """Extend each unresolved row's path with the known path of its next ancestor."""
    ancestors_df = project(
        paths_df, *scope_keys, target=node, landing="struct(top, hops, above)"
    )
    # Resolved rows use their own node as the join key to avoid null-key skew.
    keyed_df = derive(unresolved_df, target=f"coalesce(above, {node})")
    return project(
        lookup(
            keyed_df, ancestors_df, [*scope_keys, "target"], where="above IS NOT NULL"
        ),
        *scope_keys,
        node,
        "is_start",
        top="coalesce(landing.top, top)",
        hops="hops + coalesce(landing.hops + 1, 0)",
        above="landing.above",
    )
