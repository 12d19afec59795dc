"""Hierarchy traversal and connected components, with iteration counts logarithmic in depth."""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.updates import first_matching_route
from starmart.scratch import materialize

ROOTED, BROKEN, LOOP = "rooted", "broken", "loop"


def ancestor_paths(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Return each node's ancestor ``path``, starting at the node itself, and traversal ``status``.

    ``path`` is an array of node rows without repeats. ``status`` is ``rooted`` if the traversal
    reaches a node with no parent, ``broken`` if a parent is missing, and ``loop`` if it finds a
    cycle. Each iteration appends the next node's path, doubling the length (pointer jumping).
    """
    path = F.col("path")
    next_id = F.element_at(path, -1)[parent]
    status = first_matching_route(
        {ROOTED: next_id.isNull(), LOOP: F.array_contains(path[key], next_id)}
    )
    is_active = F.col("status").isNull()

    paths_df = nodes.select(key, F.array(F.struct("*")).alias("path")).withColumn(
        "status", status
    )
    while not paths_df.filter(is_active).isEmpty():
        next_paths_df = paths_df.select(
            F.col(key).alias("_next"),
            path.alias("_onward"),
            F.col("status").alias("_ending"),
        )
        pending_df = paths_df.withColumn("_next", F.when(is_active, next_id))
        # No new nodes appear after the first repeat, so the distinct nodes form a path prefix.
        distinct_count = F.array_size(F.array_union(path[key], F.col("_onward")[key]))
        extended_path = F.coalesce(
            F.slice(F.concat(path, "_onward"), 1, distinct_count), path
        )
        broken_status = F.when(F.col("_onward").isNull(), BROKEN)
        paths_df = materialize(
            lookup(pending_df, next_paths_df, "_next", spread_by=key)
            .withColumn("path", extended_path)
            .select(
                key,
                path,
                F.coalesce("status", broken_status, "_ending", status).alias("status"),
            )
        )
    return paths_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edges (``a``, ``b``), ignoring self-loops.

    Each component is labeled with one of its node IDs. Each iteration merges every node into its
    lowest-ranked neighbor, or itself. The first iteration ranks by ID, which immediately collapses
    stars centered on their lowest node. Later iterations rank by a reseeded hash, which shrinks any
    graph, including long chains, by a constant factor in expectation (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The final labels are then propagated back
    to the original nodes.
    """
    mappings = []
    remaining = materialize(_normalize_edges(edges))
    for seed in count():
        mappings.append(
            _min_rank_neighbors(
                remaining, partial(F.xxhash64, F.lit(seed)) if seed else F.col
            )
        )
        remaining = materialize(
            _normalize_edges(_contract_edges(remaining, mappings[-1]))
        )
        if remaining.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        roots = labels.select(
            F.col("node").alias("component"), F.col("component").alias("_final")
        )
        labels = lookup(mapping, roots, "component", spread_by="node").select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _min_rank_neighbors(edges: DataFrame, rank: Callable[[str], Column]) -> DataFrame:
    min_node = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("lower")
    )
    return candidates.groupBy("node").agg(
        F.min_by("lower", rank("lower")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabeled = edges
    for endpoint, other in (("a", "b"), ("b", "a")):
        labels = mapping.toDF(endpoint, f"_{endpoint}")
        relabeled = lookup(
            relabeled, labels, endpoint, "inner", spread_by=other, sample_from=edges
        )
    return relabeled.select(F.col("_a").alias("a"), F.col("_b").alias("b"))
