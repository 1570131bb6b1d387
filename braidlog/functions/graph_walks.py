"""In-memory traversals of a small graph's edge list, run inside tasks by ``operators.graphs``."""

import sys
from collections import defaultdict
from collections.abc import Callable
from graphlib import TopologicalSorter

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Edges = list[dict[str, str]]


def make_batch_traversal(
    traverse: Callable[[Edges], list[tuple]], fields: pa.StructType
) -> Callable:
    """Return a function that applies ``traverse`` to each edge list in an Arrow batch."""

    def traverse_batch(graphs: pa.Array) -> pa.Array:
        return pa.array([traverse(links.as_py()) for links in graphs], pa.list_(fields))

    return traverse_batch


def reach(links: Edges) -> list[tuple[str, str, int]]:
    """Return (origin, ancestor, distance) for every ancestor reachable from each search origin."""
    parents = _build_adjacency(links, "child", "parent")
    start_nodes = _build_adjacency(links, "origin", "parent")
    return [
        (origin, node, distance)
        for origin, nodes in start_nodes.items()
        if origin is not None
        for node, distance in _bfs_distances(nodes, parents).items()
    ]


def depths(links: Edges) -> list[tuple[str, int]]:
    """Return each non-root node with the length of its longest path to a root."""
    parents = _build_adjacency(links, "child", "parent")
    depth = {}
    for node in TopologicalSorter(parents).static_order():
        depth[node] = max(
            (depth[parent] + 1 for parent in parents.get(node, ())), default=0
        )
    return [(node, depth[node]) for node in parents]


def components(links: Edges) -> list[tuple[str, str]]:
    """Pair each node with the smallest node in its connected component, omitting self-pairs."""
    neighbours = _build_adjacency(links, "child", "parent")
    for parent, children in _build_adjacency(links, "parent", "child").items():
        neighbours[parent] |= children
    roots = {}
    for node in sorted(neighbours):
        if node not in roots:
            roots.update(dict.fromkeys(_bfs_distances({node}, neighbours), node))
    return [(node, root) for node, root in roots.items() if node != root]


def _build_adjacency(
    links: Edges, source_field: str, target_field: str
) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for link in links:
        adjacency[link[source_field]].add(link[target_field])
    return adjacency


def _bfs_distances(
    frontier: set[str], adjacency: dict[str, set[str]]
) -> dict[str, int]:
    distances, distance = {}, 1
    while frontier:
        distances.update(dict.fromkeys(frontier, distance))
        neighbours = (
            neighbour for node in frontier for neighbour in adjacency.get(node, ())
        )
        frontier = {node for node in neighbours if node not in distances}
        distance += 1
    return distances
