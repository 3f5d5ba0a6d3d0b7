"""Find the connected components of nodes linked by shared keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, xxhash64

from tracklake.operators.joins import lookup
from tracklake.sources.scratch import ScratchSpace


def fingerprint(*cols: Column | str) -> Column:
    """Hash non-null ``cols`` into a compact ``key``. At 128 bits, the collision risk is negligible."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))


def linked_groups(
    node_keys: DataFrame,
    node_col: str,
    scratch: ScratchSpace,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Label each node with its ``root``, the minimum node in its connected component.

    Nodes are connected if they share a non-null ``key`` and the same ``scope_cols`` values. Each node
    gets an edge only to the minimum node for its key, so the edge count is linear in the number of
    nodes sharing a key. The graph is then flattened by alternating large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which converge in few
    iterations even on long chains.
    """
    nodes = node_keys.selectExpr(*scope_cols, f"{node_col} AS child", "key")
    keyed_nodes = nodes.filter("key IS NOT NULL").withColumn(
        "key_hash", xxhash64(*scope_cols, "key")
    )
    join_key = ["key_hash", *scope_cols, "key"]
    min_nodes = scratch.save(
        keyed_nodes.groupBy(*join_key)
        .agg(expr("min(child) AS parent"), expr("max(child) AS highest"))
        .filter("parent < highest")
        .drop("highest")
    )
    raw_edges = keyed_nodes.join(min_nodes, join_key).filter("child <> parent")
    edges = scratch.save(raw_edges.select(*scope_cols, "child", "parent").distinct())
    while not _is_star_forest(edges, scope_cols):
        edges = scratch.save(_small_star(_large_star(edges, scope_cols), scope_cols))
    return (
        nodes.select(*scope_cols, "child")
        .distinct()
        .join(edges, [*scope_cols, "child"], "left")
        .selectExpr(
            *scope_cols, f"child AS {node_col}", "coalesce(parent, child) AS root"
        )
    )


def _is_star_forest(edges: DataFrame, scope_cols: Sequence[str]) -> bool:
    """Return whether every child has exactly one parent and no parent is also a child."""
    endpoints = edges.selectExpr(
        *scope_cols, "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    violation_flags = endpoints.groupBy(*scope_cols, "node").agg(
        expr("any(is_child) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _lowest_parents(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope_cols, "child").agg(expr("min(parent) AS lowest"))


def _large_star(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _lowest_parents(edges, scope_cols).withColumnRenamed(
        "child", "parent"
    )
    return lookup(edges, grandparents, [*scope_cols, "parent"], "left").selectExpr(
        *scope_cols, "child", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    return (
        lookup(edges, _lowest_parents(edges, scope_cols), [*scope_cols, "child"])
        .selectExpr(
            *scope_cols,
            "if(parent = lowest, child, parent) AS child",
            "lowest AS parent",
        )
        .distinct()
    )
