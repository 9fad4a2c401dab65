"""Iterative, join-based implementations of :mod:`roomloom.operators.graph` for large graphs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from roomloom.operators.relational import join_lookup
from roomloom.sources.workspace import materialize


def paths(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find shortest paths by doubling: extend n-hop paths by up to n hops, for n = 1, 2, 4, etc."""
    pair_keys = [*scope, "source", "target"]
    all_paths = new_paths = materialize(links.withColumn("hops", lit(1)))
    max_hops = 1
    while not (frontier := new_paths.where(col("hops") == max_hops)).isEmpty():
        prefixes = frontier.select(*scope, "source", col("target").alias("middle"))
        extended = prefixes.join(
            all_paths.withColumnRenamed("source", "middle"), [*scope, "middle"]
        )
        shortest = extended.groupBy(*pair_keys).agg(
            (F.min("hops") + max_hops).alias("hops")
        )
        new_paths = materialize(shortest.join(all_paths, pair_keys, "left_anti"))
        all_paths = all_paths.unionByName(new_paths)
        max_hops *= 2
    return all_paths


def cycles(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find cycle members from mutually reachable node pairs. Pass only edges on a cycle."""
    reachable = paths(links, scope)
    endpoints = array_distinct(sort_array(array("source", "target"))).alias("ends")
    cycle_length = F.min(when(col("source") == col("target"), col("hops")))
    return (
        reachable.groupBy(*scope, endpoints)
        .agg(count("*").alias("directions"), cycle_length.alias("loop"))
        .where("directions = 2 OR loop IS NOT NULL")
        .withColumn("node", explode("ends"))
        .groupBy(*scope, "node")
        .agg(
            F.min(array_min("ends")).alias("cycle_id"),
            count("*").alias("cycle_size"),
            F.min("loop").alias("shortest_loop"),
        )
    )


def groups(
    links: DataFrame, scope: Sequence[str], checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find connected components by alternating large-star/small-star (Kiveris et al., SoCC 2014).

    Every edge points from a ``node`` to a smaller ``group_id``. Each step redirects edges toward
    smaller ids until every component is a star. The steps use only min aggregations and joins, so
    the neighbours of a high-degree node are never collected. ``checkpoint`` materializes the
    result of each iteration.
    """
    node = col("node")
    group_id = col("group_id")
    min_id = col("smallest")

    def find_min_neighbours(edges: DataFrame) -> DataFrame:
        return edges.groupBy(*scope, "node").agg(F.min("group_id").alias("smallest"))

    def large_star(edges: DataFrame) -> DataFrame:
        parents = find_min_neighbours(edges).withColumnRenamed("node", "group_id")
        joined = join_lookup(edges, parents, [*scope, "group_id"])
        return joined.select(
            *scope, "node", coalesce(min_id, group_id).alias("group_id")
        )

    def small_star(edges: DataFrame) -> DataFrame:
        joined = join_lookup(edges, find_min_neighbours(edges), [*scope, "node"])
        child = when(group_id == min_id, node).otherwise(group_id)
        return joined.select(
            *scope, child.alias("node"), min_id.alias("group_id")
        ).distinct()

    def has_converged(edges: DataFrame) -> bool:
        """Return whether all components are stars: each node with an outgoing edge has degree 1."""
        endpoints = edges.unpivot(list(scope), ["node", "group_id"], "role", "id")
        violates_star = bool_or(col("role") == "node") & (count("*") > 1)
        return (
            endpoints.groupBy(*scope, "id")
            .agg(violates_star.alias("tangled"))
            .where("tangled")
            .isEmpty()
        )

    oriented_edges = links.where("source != target").select(
        *scope,
        greatest("source", "target").alias("node"),
        least("source", "target").alias("group_id"),
    )
    edges = checkpoint(oriented_edges)
    while not has_converged(edges):
        edges = checkpoint(small_star(large_star(edges)))
    return edges
