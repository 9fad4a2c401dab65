"""Find the strongly connected components (SCCs) of large graphs without enumerating paths.

Eliminating a node and connecting each of its predecessors to each of its successors preserves
reachability among the remaining nodes. Each iteration eliminates the nodes that have a lower cost
than all their neighbours, which shrinks chains and trees by a constant fraction. The reduced graph
is solved within a task, and the eliminated nodes are then restored in reverse order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from roomloom.operators.relational import join_lookup
from roomloom.sources.workspace import ScratchSpace, materialize

_ENDPOINT_COLUMNS = ("source", "target")


def _join_node_attribute(
    links: DataFrame, nodes: DataFrame, scope: Sequence[str], name: str
) -> DataFrame:
    """Join node attribute ``name`` to both endpoints as ``source_<name>`` and ``target_<name>``."""
    for side in _ENDPOINT_COLUMNS:
        attrs = nodes.select(
            *scope, col("node").alias(side), col(name).alias(f"{side}_{name}")
        )
        links = join_lookup(links, attrs, [*scope, side])
    return links


def _select_independent_nodes(
    links: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    """Flag an independent set of low-cost nodes, using a hash to break ties on similar costs."""
    out_degree, in_degree = (count_if(col("end") == side) for side in _ENDPOINT_COLUMNS)
    cost = floor(log2(out_degree * in_degree.cast("double") + 1))
    rank = struct(cost.alias("cost"), xxhash64("node", lit(seed)).alias("luck"), "node")
    endpoints = links.unpivot(list(scope), list(_ENDPOINT_COLUMNS), "end", "node")
    ranks = endpoints.groupBy(*scope, "node").agg(rank.alias("rank"))
    ranked_endpoints = sort_array(array("source_rank", "target_rank"))["node"]
    return (
        _join_node_attribute(links, ranks, scope, "rank")
        .select(*scope, posexplode(ranked_endpoints).alias("beaten", "node"))
        .groupBy(*scope, "node")
        .agg((F.max("beaten") == 0).alias("chosen"))
    )


def _filter_intra_group_links(
    links: DataFrame, sccs: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Keep edges whose endpoints share a ``group``. Nodes missing from ``sccs`` are singletons."""
    src_group, dst_group = (
        coalesce(f"{side}_group", side) for side in _ENDPOINT_COLUMNS
    )
    internal_links = _join_node_attribute(links, sccs, scope, "group").where(
        src_group == dst_group
    )
    return internal_links.select(*links.columns, src_group.alias("group"))


def find_cycle_links(
    links: DataFrame,
    scope: Sequence[str],
    max_links: int,
    find_sccs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the edges that lie on a cycle, each labelled with its SCC as ``group``.

    ``find_sccs`` handles graphs with at most ``max_links`` edges. It must map each ``node`` on a
    cycle to a ``group``, the id of a representative node in its SCC.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        reduced, shortcuts_by_round = scratch.table(links.where("source != target")), []
        while (
            not reduced.groupBy(*scope)
            .count()
            .where(col("count") > max_links)
            .isEmpty()
        ):
            node_flags = _select_independent_nodes(
                reduced, scope, len(shortcuts_by_round)
            )
            flagged = scratch.table(
                _join_node_attribute(reduced, node_flags, scope, "chosen")
            )
            incoming = flagged.where("target_chosen").select(
                *scope, "source", expr("target AS node")
            )
            outgoing = flagged.where("source_chosen").select(
                *scope, expr("source AS node"), "target"
            )
            shortcuts_by_round.append(incoming.join(outgoing, [*scope, "node"]))
            retained = flagged.where("NOT (source_chosen OR target_chosen)").select(
                reduced.columns
            )
            next_links = retained.unionByName(shortcuts_by_round[-1].drop("node"))
            reduced = scratch.table(next_links.where("source != target").distinct())

        # An eliminated node belongs to an SCC if it lay between two members or on a cycle with one.
        sccs = scratch.table(find_sccs(reduced).select(*scope, "node", "group"))
        for shortcuts in reversed(shortcuts_by_round):
            restored = (
                _filter_intra_group_links(shortcuts, sccs, scope)
                .select(sccs.columns)
                .distinct()
            )
            sccs = scratch.table(sccs.union(restored))
        return materialize(_filter_intra_group_links(links, sccs, scope))
