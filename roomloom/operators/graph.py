"""Reachability, cycle detection and connected components over many independent graphs.

``links`` is an edge list of distinct, non-null ``source`` and ``target`` ids, and the ``scope``
columns identify each graph. Edges are counted first to choose a strategy. Small graphs are
traversed within a task, which costs one shuffle regardless of depth. Large graphs use distributed
joins over a logarithmic number of iterations, each materialized to the shared folder. Both
strategies return the same rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roomloom import settings
from roomloom.operators import graph_joins, graph_reduction, graph_walks
from roomloom.operators.relational import join_lookup
from roomloom.sources.workspace import ScratchSpace, materialize


def shortest_paths(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each reachable ``source``, ``target`` pair with its minimum number of ``hops``.

    A node on a cycle is reachable from itself. ``links`` is scanned multiple times.
    """
    result_ddl = "source string, target string, hops int"
    return _run_graph_algorithm(
        links, scope, result_ddl, graph_walks.paths, graph_joins.paths
    )


def find_cycle_members(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each ``node`` on a cycle with the length of its shortest cycle, ``shortest_loop``.

    Nodes in the same strongly connected component (SCC) share a ``cycle_id`` (the minimum node id)
    and a ``cycle_size``. Large graphs are first decomposed into SCCs, and each SCC is searched
    separately. ``links`` is scanned multiple times.
    """
    result_ddl = "node string, cycle_id string, cycle_size bigint, shortest_loop int"

    def find_cycles(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
        return _run_graph_algorithm(
            edges, keys, result_ddl, graph_walks.cycles, graph_joins.cycles
        )

    def find_sccs(small_graphs: DataFrame) -> DataFrame:
        return find_cycles(small_graphs, scope).withColumnRenamed("cycle_id", "group")

    def find_cycles_per_scc(large_graphs: DataFrame, keys: Sequence[str]) -> DataFrame:
        max_links = settings.limit(links.sparkSession, settings.MAX_TASK_LINKS)
        cycle_links = graph_reduction.find_cycle_links(
            large_graphs, keys, max_links, find_sccs
        )
        return find_cycles(cycle_links, [*keys, "group"]).drop("group")

    return _run_graph_algorithm(
        links, scope, result_ddl, graph_walks.cycles, find_cycles_per_scc
    )


def connected_components(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each ``node`` with ``group_id``, the minimum id in its weakly connected component.

    The minimum node of each component is omitted. ``links`` is scanned multiple times.
    """

    def run_star_contraction(large_graphs: DataFrame, keys: Sequence[str]) -> DataFrame:
        with ScratchSpace(links.sparkSession) as scratch:
            return materialize(graph_joins.groups(large_graphs, keys, scratch.table))

    return _run_graph_algorithm(
        links,
        scope,
        "node string, group_id string",
        graph_walks.groups,
        run_star_contraction,
    )


def _run_graph_algorithm(
    links: DataFrame,
    scope: Sequence[str],
    result_ddl: str,
    run_local: graph_walks.GraphTraversal,
    run_distributed: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    links = links.select(*scope, "source", "target")
    schema = StructType([*links.select(*scope).schema, *StructType.fromDDL(result_ddl)])
    max_links = settings.limit(links.sparkSession, settings.MAX_TASK_LINKS)
    large_scopes = (
        links.groupBy(*scope).count().where(col("count") > max_links).select(*scope)
    )
    if large_scopes.isEmpty():
        return graph_walks.traverse_graphs(links, scope, schema, run_local)
    small_graphs = join_lookup(links, large_scopes, scope, "left_anti")
    local_results = graph_walks.traverse_graphs(small_graphs, scope, schema, run_local)
    return local_results.unionByName(
        run_distributed(join_lookup(links, large_scopes, scope, "left_semi"), scope)
    )
