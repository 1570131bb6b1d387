"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Vectors are hash-partitioned into shards to distribute clusters and duplicates evenly. The index is
a table with one row per shard. Each query block searches every shard, and the results are merged.

Input rows have an integer ``vec_id`` and an array ``embedding``. A row is ignored if its id or
vector is null, or if the vector is all zeros or has a null or non-finite component. Only vectors of
the same dimension are compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from braidlog.llm.arrays import (
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_indices,
    run_start_mask,
    iter_slices,
)
from braidlog.llm.frames import hash_bucket
from braidlog.llm.small_world import HnswGraph, layer_shapes
from braidlog.operators.lookup import lookup_join
from braidlog.sources.scratch import stage

_INDEX_SCHEMA = """dimension int, shard long, degree int, vectors array<double>, neighbours array<int>,
    ids array<long>, id_offsets array<long>"""
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 256


def build_index(
    vectors: DataFrame, shard_rows: int = 5000, degree: int = 16, beam_width: int = 64
) -> DataFrame:
    """Build a sharded HNSW index. The result is materialized and can be saved and reloaded.

    Each shard row stores its distinct ``vectors`` and all layers' ``neighbours`` as flat arrays.
    Identical vectors share one node, whose ``ids`` start at its entry in ``id_offsets``.
    """
    if degree < 2 or beam_width < degree:
        raise ValueError("degree must be at least 2, and beam at least the degree")

    def build_shard(key, table):
        ids, points = _extract_ids_and_points(table)
        points, node_indices = np.unique(points, axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(points))
        points = points[permutation]
        node_indices = np.argsort(permutation)[node_indices.ravel()]
        node_indices, ids = np.unique(np.stack([node_indices, ids]), axis=1)
        layers = HnswGraph.build(
            _normalize_for_search(points, points), degree, beam_width
        ).layers
        arrays = {
            "vectors": points.ravel(),
            "neighbours": np.concatenate([layer.ravel() for layer in layers]),
            "ids": ids,
            "id_offsets": lengths_to_offsets(np.bincount(node_indices)),
        }
        metadata = {
            "dimension": [key[0]],
            "shard": [key[1]],
            "degree": [np.int32(degree)],
        }
        return pa.table(
            metadata
            | {
                name: to_list_array(arr, lengths_to_offsets([len(arr)]))
                for name, arr in arrays.items()
            }
        )

    sharded = _assign_buckets(vectors, shard_rows, "shard")
    return stage(
        sharded.groupBy("dimension", "shard").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int = 10,
    beam_width: int = 128,
    block_rows: int = 20_000,
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours per query, excluding the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision
    distance between the original vectors. Ties go to the smaller id. Duplicate ids in the queries
    or the index count once, using their minimum distance.
    """

    def search(block, shard):
        return _search_shard(block, shard, count, max(beam_width, count + 1))

    blocks = stage(_assign_buckets(queries, block_rows, "block"))
    key_cols = ["dimension", "shard", "block"]
    query_side = _replicate_per_bucket(blocks, index, "shard", spread_by="vec_id")
    index_side = _replicate_per_bucket(index, blocks, "block", spread_by="shard")
    candidates = (
        query_side.groupBy(key_cols)
        .cogroup(index_side.groupBy(key_cols))
        .applyInArrow(search, _RESULT_SCHEMA)
    )

    min_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = min_scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= count)


def _assign_buckets(vectors: DataFrame, bucket_size: int, bucket_col: str) -> DataFrame:
    """Drop invalid rows and hash the rest into buckets of about ``bucket_size``, per dimension."""
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    df = df.where(is_valid).withColumn("dimension", F.size("embedding"))
    bucket_counts = stage(
        df.groupBy("dimension").agg(F.ceil(F.count("*") / bucket_size).alias("groups"))
    )
    df = lookup_join(df, bucket_counts, ["dimension"], spread_by=["vec_id"])
    return df.withColumn(
        bucket_col, hash_bucket(F.col("groups"), "vec_id", "embedding")
    ).drop("groups")


def _replicate_per_bucket(
    df: DataFrame, other_df: DataFrame, bucket_col: str, spread_by: str
) -> DataFrame:
    """Replicate each row once per bucket of ``other_df`` with the same dimension."""
    max_buckets = other_df.groupBy("dimension").agg(F.max(bucket_col).alias(bucket_col))
    df = lookup_join(df, max_buckets, ["dimension"], spread_by=[spread_by])
    replicated = df.withColumn(bucket_col, F.explode(F.sequence(F.lit(0), bucket_col)))
    return replicated.toDF(*replicated.columns)


def _extract_ids_and_points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), flatten_list_column(table["embedding"])[
        0
    ].reshape(len(table), -1)


def _normalize_for_search(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Centre and scale by the median and spread of the shard's ``points``, then cast to float32."""
    median = np.median(points, axis=0)
    scale = np.median(np.abs(points - median).max(axis=1)) or 1.0
    return np.clip((vectors - median) / scale, -1e12, 1e12).astype(np.float32)


def _search_shard(
    block: pa.Table, shard: pa.Table, count: int, beam_width: int
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(block) or not len(shard):
        return schema.empty_table()
    query_ids, queries = _extract_ids_and_points(block)
    points, links, ids, id_offsets = (
        flatten_list_column(shard[name])[0]
        for name in ("vectors", "neighbours", "ids", "id_offsets")
    )
    points = points.reshape(-1, queries.shape[1])
    shapes = layer_shapes(len(points), shard["degree"][0].as_py())
    layers = np.split(links, np.cumsum(np.prod(shapes, axis=1))[:-1])
    graph = HnswGraph(
        _normalize_for_search(points, points), list(map(np.reshape, layers, shapes))
    )
    candidates = graph.search(_normalize_for_search(queries, points), beam_width)

    tables = []
    for batch in iter_slices(len(queries), _QUERY_BATCH_SIZE):
        query_indices = np.nonzero(candidates[batch] >= 0)[0]
        nodes = candidates[batch][candidates[batch] >= 0]
        scores = np.linalg.norm(points[nodes] - queries[batch][query_indices], axis=1)
        # Only a node's smallest ids can reach the top k. Take one extra in case one is the query's.
        ids_per_node = np.minimum(id_offsets[nodes + 1] - id_offsets[nodes], count + 1)
        top_k = _select_top_k(
            np.repeat(query_ids[batch][query_indices], ids_per_node),
            ids[concat_ranges(id_offsets[nodes], ids_per_node)],
            np.repeat(scores, ids_per_node),
            count,
        )
        tables.append(pa.table(top_k, schema=schema))
    return pa.concat_tables(tables)


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> list[np.ndarray]:
    """Filter the arrays to each query's ``count`` nearest distinct ids, excluding self-matches."""
    indices = np.lexsort((scores, ids, query_ids))
    indices = indices[
        run_start_mask(query_ids[indices], ids[indices])
        & (query_ids[indices] != ids[indices])
    ]
    indices = indices[np.lexsort((scores[indices], query_ids[indices]))]
    indices = indices[
        np.arange(len(indices)) - run_start_indices(query_ids[indices]) < count
    ]
    return [query_ids[indices], ids[indices], scores[indices]]
