"""Small-graph implementation of :mod:`roomloom.operators.graph`: traverse each within one task."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Link = tuple[str, str]
GraphTraversal = Callable[[list[Link]], Iterator[tuple]]

_ROWS_PER_BATCH = 10_000


def traverse_graphs(
    links: DataFrame,
    graph_keys: Sequence[str],
    schema: StructType,
    traversal: GraphTraversal,
) -> DataFrame:
    """Apply ``traversal`` to the edges of each graph. Many graphs share an Arrow batch."""
    arrow_schema = to_arrow_schema(schema)

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        output_rows = (
            graph_key + result
            for graph_key, graph_rows in groupby(rows, key=lambda row: row[:-2])
            for result in traversal([row[-2:] for row in graph_rows])
        )
        for chunk in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return (
        links.repartition(*graph_keys)
        .sortWithinPartitions(*graph_keys)
        .mapInArrow(traverse_partition, schema)
    )


def _build_adjacency_list(links: Iterable[Link]) -> dict[str, list[str]]:
    neighbours = defaultdict(list)
    for source, target in links:
        neighbours[source].append(target)
    return dict(neighbours)


def _bfs_distances(start: str, neighbours: Mapping[str, list[str]]) -> dict[str, int]:
    """Return the hop count to each reachable node. Includes ``start`` only if it is on a cycle."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            n
            for node in frontier
            for n in neighbours.get(node, ())
            if n not in distances
        }
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def paths(links: list[Link]) -> Iterator[tuple[str, str, int]]:
    """Yield ``(source, target, hops)`` for the shortest path between each reachable pair."""
    neighbours = _build_adjacency_list(links)
    for source in neighbours:
        for target, hops in _bfs_distances(source, neighbours).items():
            yield source, target, hops


def cycles(links: list[Link]) -> Iterator[tuple[str, str, int, int]]:
    """Yield ``(node, component id, component size, shortest cycle length)`` for nodes on a cycle.

    Components are strongly connected and identified by their smallest node id.
    """
    neighbours = _build_adjacency_list(links)
    reachable = {node: _bfs_distances(node, neighbours) for node in neighbours}
    for node, distances in reachable.items():
        if node in distances:
            component = [
                other for other in distances if node in reachable.get(other, ())
            ]
            yield node, min(component), len(component), distances[node]


def groups(links: list[Link]) -> Iterator[Link]:
    """Yield each non-root node with its root, the smallest id in its connected component."""
    neighbours = _build_adjacency_list(
        links + [(target, source) for source, target in links]
    )
    visited = set()
    for root in sorted(neighbours):
        if root not in visited:
            members = _bfs_distances(root, neighbours).keys() - {root}
            visited |= members
            yield from ((member, root) for member in members)
