import numpy as np
import pyarrow as pa

from braidlog.llm.neighbours import build_index, find_nearest_neighbours
from braidlog.llm.small_world import HnswGraph
from tests.llm import samples


def frame(spark, ids, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return spark.createDataFrame(pa.table(columns, names=["vec_id", "embedding"]))


def test_recall_on_random_vectors_with_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 32))
    points[2000:3000] = points[0] + points[2000:3000] / 100
    points[4000:] = points[1]
    vectors = frame(spark, range(6000), points.tolist())
    index = build_index(vectors, shard_rows=2000)
    result = find_nearest_neighbours(
        index, vectors.where("vec_id % 50 = 0"), block_rows=70
    ).collect()

    assert sorted(i for shard in index.select("ids").collect() for i in shard.ids) == [
        *range(6000)
    ]
    hits = 0
    for query_id in range(0, 6000, 50):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        ranks, ids, scores = zip(
            *sorted(row[1:] for row in result if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, 11))
        assert list(zip(scores, ids)) == sorted(zip(distances[list(ids)], ids))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits / 1200 >= 0.95


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark, at_scale):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ]
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (3, [2, 1]),
        (2, [1, 2]),
        (4, [1, 1]),
        (5, [1e30, 1]),
    ]
    rows += [
        (4, [9, 9]),
        (6, [1, 1, 1]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = samples.with_conflicting_columns(frame(spark, *zip(*rows)))
    queries = vectors.where("vec_id = 0 OR vec_id > 5")
    result = find_nearest_neighbours(
        build_index(vectors, shard_rows=3), queries
    ).collect()
    assert sorted(result) == [
        (0, 1, 4, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
        (0, 4, 5, 1e30),
    ]


def test_hnsw_layers_shrink_and_edges_stay_within_layer():
    vectors = np.random.default_rng(1).normal(size=(1000, 8)).astype(np.float32)
    graph = HnswGraph.build(vectors, degree=6, beam=30)
    assert [layer.shape for layer in graph.layers] == [
        (1000, 12),
        (166, 6),
        (27, 6),
        (4, 6),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer.tolist()):
            links = [link for link in row if link >= 0]
            assert len(set(links) - {node}) == len(links) > 0 and max(links) < len(
                layer
            )
    assert np.mean(graph.search(vectors, 10)[:, 0] == np.arange(1000)) > 0.99
