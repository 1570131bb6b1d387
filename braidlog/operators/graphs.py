"""Compute reachability, depth and connected components for many DAGs at once.

An edge table has the columns ``child`` and ``parent``, plus the ``graph_key`` columns that identify
each edge's graph. Shard lineages are mostly tiny but can be hundreds of levels deep, so one join
per level would cost hundreds of shuffles. Instead, the strategy depends on each graph's edge count:
small graphs are traversed within a task after a single shuffle, and larger ones use iterative joins
that double the path length in every iteration.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from braidlog import settings
from braidlog.errors import ListingError
from braidlog.functions import graph_walks
from braidlog.sources.scratch import stage

_MAX_DOUBLINGS = 40


def find_ancestors(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Return each ancestor ``node`` and its shortest ``distance`` for every search ``origin``.

    ``edges`` has an additional ``origin`` column: the name of the search that starts at the edge's
    child, or null. A search may start from multiple children.
    """

    def run_with_joins(large_edges: DataFrame) -> DataFrame:
        initial_values = large_edges.where(F.col("origin").isNotNull()).select(
            *graph_key, "origin", F.col("parent").alias("node"), F.lit(1).alias("value")
        )
        distances = _propagate_minimum(
            initial_values,
            _select_directed_edges(large_edges, graph_key, "child", "parent"),
            graph_key,
            lambda v, n: v + n,
        )
        return distances.withColumnRenamed("value", "distance")

    result_type = pa.struct(
        {"origin": pa.string(), "node": pa.string(), "distance": pa.int32()}
    )
    return _run_graph_algorithm(
        edges, graph_key, graph_walks.reach, result_type, run_with_joins
    )


def compute_depths(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Return the ``depth`` (longest path to a root) of every ``node`` that has a parent."""

    def run_with_joins(large_edges: DataFrame) -> DataFrame:
        initial_values = large_edges.select(
            *graph_key, F.col("child").alias("node"), F.lit(-1).alias("value")
        )
        negated_depths = _propagate_minimum(
            initial_values,
            _select_directed_edges(large_edges, graph_key, "parent", "child"),
            graph_key,
            lambda v, n: v - n,
        )
        return negated_depths.select(
            *graph_key, "node", (-F.col("value")).alias("depth")
        )

    result_type = pa.struct({"node": pa.string(), "depth": pa.int32()})
    return _run_graph_algorithm(
        edges, graph_key, graph_walks.depths, result_type, run_with_joins
    )


def find_connected_components(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its connected component."""

    def run_with_joins(large_edges: DataFrame) -> DataFrame:
        # Attach each node to its smallest neighbour, then contract each resulting tree to one node.
        # Every two iterations at least halve the number of nodes that still have an edge.
        remaining = _orient_edges(large_edges, graph_key, "child", "parent")
        forest = remaining.limit(0)
        while True:
            min_neighbours = remaining.groupBy(*graph_key, "target").agg(
                F.min("node").alias("node")
            )
            forest = stage(forest.unionByName(min_neighbours))
            initial_values = forest.select(*graph_key, "target", "node").toDF(
                *graph_key, "node", "value"
            )
            roots = _propagate_minimum(
                initial_values, forest, graph_key, lambda value, _: value
            )
            for endpoint in ("node", "target"):
                remaining = remaining.join(
                    roots.withColumnRenamed("node", endpoint),
                    [*graph_key, endpoint],
                    "left",
                )
                remaining = remaining.withColumn(
                    endpoint, F.coalesce("value", endpoint)
                ).drop("value")
            remaining = stage(_orient_edges(remaining, graph_key, "node", "target"))
            if remaining.isEmpty():
                return roots.withColumnRenamed("value", "root")

    result_type = pa.struct({"node": pa.string(), "root": pa.string()})
    return _run_graph_algorithm(
        edges, graph_key, graph_walks.components, result_type, run_with_joins
    )


def _run_graph_algorithm(
    edges: DataFrame,
    graph_key: Sequence[str],
    traverse: Callable,
    result_type: pa.StructType,
    run_with_joins: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    graph_key = list(graph_key)
    edge = F.struct(*(name for name in edges.columns if name not in graph_key))
    udf_return_type = from_arrow_type(pa.list_(result_type))
    traverse_udf = F.arrow_udf(
        graph_walks.make_batch_traversal(traverse, result_type), udf_return_type
    )

    def run_with_udf(small_edges: DataFrame) -> DataFrame:
        graphs = small_edges.groupBy(graph_key).agg(F.collect_list(edge).alias("links"))
        return graphs.select(*graph_key, F.inline(traverse_udf("links")))

    max_edges = settings.max_single_task_edges(edges.sparkSession)
    large_graphs = edges.groupBy(graph_key).count().where(F.col("count") > max_edges)
    if large_graphs.isEmpty():
        return run_with_udf(edges)
    large_graphs = stage(large_graphs)
    return run_with_udf(edges.join(large_graphs, graph_key, "anti")).unionByName(
        run_with_joins(stage(edges.join(large_graphs, graph_key, "semi")))
    )


def _propagate_minimum(
    values: DataFrame,
    edges: DataFrame,
    graph_key: Sequence[str],
    update_value: Callable[[Column, int], Column],
) -> DataFrame:
    """Propagate each node's ``value`` along all directed paths, keeping the minimum per node.

    Iteration k uses the node pairs that are exactly 2^k hops apart. Every path length is a sum of
    distinct powers of two, so the iterations together cover all paths.
    """
    join_keys = [*graph_key, "node"]
    group_cols = [name for name in values.columns if name != "value"]
    for iteration in range(_MAX_DOUBLINGS):
        propagated = values.join(edges, join_keys).withColumns(
            {
                "node": F.col("target"),
                "value": update_value(F.col("value"), 2**iteration),
            }
        )
        values = values.unionByName(propagated.drop("target"))
        values = stage(values.groupBy(group_cols).agg(F.min("value").alias("value")))
        first_half = edges.select(*graph_key, "node", "target").toDF(
            *graph_key, "tail", "node"
        )
        doubled = _select_directed_edges(
            first_half.join(edges, join_keys), graph_key, "tail", "target"
        )
        edges = stage(doubled.distinct())
        if edges.isEmpty():
            return values
    raise ListingError("The parent links form a cycle")


def _select_directed_edges(
    edges: DataFrame, graph_key: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    return edges.select(
        *graph_key, F.col(src_col).alias("node"), F.col(dst_col).alias("target")
    )


def _orient_edges(
    edges: DataFrame, graph_key: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("node"), F.greatest(
        src_col, dst_col
    ).alias("target")
    return (
        edges.where(F.col(src_col) != F.col(dst_col))
        .select(*graph_key, *endpoints)
        .distinct()
    )
