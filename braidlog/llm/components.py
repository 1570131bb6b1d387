"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.operators.lookup import lookup_join
from braidlog.sources.scratch import stage


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. Large-star and small-star steps (Kiveris et al.,
    "Connected components in MapReduce and beyond") alternate until each component is a star. These
    steps never increase the edge count, and they shorten long chains geometrically.
    """
    edges = stage(_orient_edges(edges.toDF("a", "b"), F.col("a"), F.col("b")))
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges.where(src != dst).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame, key_name: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_name)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges, _min_neighbours(edges, "root"), ["root"], "left", spread_by=["node"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges, "node"), ["node"], spread_by=["root"]
    )
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _orient_edges(joined, relinked_node, F.col("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("leaf"), F.count("*").alias("edges")
    )
    return (
        degrees.agg(F.count_if((F.col("leaf") == 1) & (F.col("edges") > 1))).first()[0]
        == 0
    )
