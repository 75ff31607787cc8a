"""Graph algorithms over membership tables, where two nodes are adjacent if they share a group.

Pairwise edges are never materialized. A group is traversed with an aggregation and a join, so its
cost is linear rather than quadratic in its size. A group with a null in its key produces no edges.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.operators.joins import lookup_join, pinned
from hooplake.operators.shapes import union_all
from hooplake.sources.scratch import materialize, materialize_with_count

# Once this many BFS levels accumulate, materialize their union to keep the query plan small.
MOST_LEVELS_IN_PLAN = 10


def connected_components(
    memberships: DataFrame,
    node: str,
    group: Sequence[str],
    max_local_edges: int = 10_000,
) -> DataFrame:
    """Return each node with its ``component``, identified by its smallest node, and the ``component_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each step shrinks the graph by
    a constant factor in expectation, so even a single long chain takes a logarithmic number of steps.
    Once a step leaves at most ``max_local_edges`` edges, a single task contracts the rest with union-find.
    """
    members = materialize(memberships.select(F.col(node).alias("node"), *group))
    hubs = (
        members.groupBy(*group)
        .agg(F.min("node").alias("other"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    star_edges = lookup_join(members, hubs, group, "inner")

    mappings = []
    edges, edge_count = _deduplicate_edges(star_edges)
    while edge_count:
        if mappings and edge_count <= max_local_edges:
            mappings.append(_contract_remaining(edges))
            break
        mappings.append(_contract_into_neighbors(edges, seed=len(mappings)))
        edges, edge_count = _deduplicate_edges(
            _remap_values(
                _remap_values(edges, "node", mappings[-1]), "other", mappings[-1]
            )
        )

    labelled = members.select("node", F.col("node").alias("label")).distinct()
    if mappings:
        # Compose the mappings in reverse, starting from the smallest, so each is joined only once.
        composed = reduce(
            lambda acc, mapping: _remap_values(mapping, "new", acc), reversed(mappings)
        )
        labelled = materialize(_remap_values(labelled, "label", composed))
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labelled, components, "label").select(
        F.col("node").alias(node), "component", "component_size"
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical = edges.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return materialize_with_count(canonical.filter("node != other").distinct())


def _contract_into_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node (``old``) to the node with the lowest hash among itself and its neighbors (``new``)."""
    representative = F.least(
        *[
            F.struct(
                F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("id")
            )
            for name in edges.columns
        ]
    )
    endpoints = edges.select(
        F.explode(F.array("node", "other")).alias("old"), representative.alias("winner")
    )
    return endpoints.groupBy("old").agg(F.min("winner")["id"].alias("new"))


def _contract_remaining(edges: DataFrame) -> DataFrame:
    """Map each node (``old``) to the smallest node in its component (``new``). The graph must fit in one task."""

    def run_union_find(edge_table: pa.Table) -> pa.Table:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node], node = parent[parent[node]], parent[node]
            return node

        for edge in edge_table.to_pylist():
            smaller, larger = sorted(map(find_root, edge.values()))
            parent[larger] = smaller
        mapping = {"old": list(parent), "new": [find_root(node) for node in parent]}
        return pa.table(
            {
                name: pa.array(nodes, edge_table["node"].type)
                for name, nodes in mapping.items()
            }
        )

    return edges.groupBy().applyInArrow(run_union_find, edges.toDF("old", "new").schema)


def _remap_values(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply an ``old`` to ``new`` mapping to a column, leaving unmapped values unchanged."""
    joined = lookup_join(
        rows,
        mapping.select(F.col("old").alias(column), F.col("new").alias("_renamed")),
        column,
    )
    return joined.withColumn(column, F.coalesce("_renamed", column)).drop("_renamed")


def find_nearest_sources(
    memberships: DataFrame, node: str, group: Sequence[str], is_source: str
) -> DataFrame:
    """Return each node's nearest ``source`` (the smallest, if tied) and its ``distance`` in hops.

    A node is a source if ``is_source`` is true in any of its rows. Both columns are null when no
    source is reachable. Runs a multi-source breadth-first search (BFS) until the frontier is empty.
    """
    members = materialize(memberships.select(node, *group, is_source))
    all_nodes = members.select(node).distinct()
    sources = (
        members.filter(is_source).select(node, F.col(node).alias("source")).distinct()
    )
    frontier, frontier_size = materialize_with_count(sources)
    node_groups = materialize(_deduplicate_groups(members, node, group))
    min_source = F.min("source").alias("source")

    levels = [frontier.withColumn("distance", F.lit(0))]
    prev_frontier = frontier.limit(0)
    distance = 0
    with pinned(node_groups, [node]) as join_groups, pinned(
        node_groups, ["group"]
    ) as join_members:
        while frontier_size:
            if len(levels) == MOST_LEVELS_IN_PLAN:
                levels = [materialize(union_all(levels))]
            reached = (
                join_members(join_groups(frontier).groupBy("group").agg(min_source))
                .groupBy(node)
                .agg(min_source)
            )
            # The graph is undirected, so any visited neighbor is in one of the last two levels.
            unvisited = reached.join(
                frontier.unionByName(prev_frontier), node, "left_anti"
            )
            prev_frontier, distance = frontier, distance + 1
            frontier, frontier_size = materialize_with_count(unvisited)
            levels.append(frontier.withColumn("distance", F.lit(distance)))
    return all_nodes.join(union_all(levels), node, "left").select(
        node, "distance", "source"
    )


def _deduplicate_groups(
    members: DataFrame, node: str, group: Sequence[str]
) -> DataFrame:
    """Return the memberships of groups of two or more, deduplicating groups by a checksum of their nodes."""
    checksum = F.sum_distinct(F.xxhash64(node).cast("decimal(20)")).alias("group")
    groups = (
        members.groupBy(*group)
        .agg(checksum, F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup_join(members, groups, group, "inner").select(node, "group").distinct()
