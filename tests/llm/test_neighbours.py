import math

import numpy as np
import pytest

from tests.llm.support import read_table_rows
from tests.support import data_dir, create_df
from waybill.llm.graph_index import ProximityGraph, build_graph
from waybill.llm.neighbours import build_index, search_index
from waybill.llm.queries import nearest_embeddings
from waybill.workspace import materialize

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result_df, vectors: dict, query_ids: list) -> float:
    """Validate scores and ordering, then return recall@10 against the exact nearest neighbours."""
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float64)
    rows, hits = sorted(result_df.collect()), 0
    for query_id in query_ids:
        distances = dict(zip(ids, np.linalg.norm(points - vectors[query_id], axis=1)))
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in query_rows] == list(range(1, 11))
        assert query_rows == sorted(query_rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in query_rows] == pytest.approx(
            [distances[row.vec_id] for row in query_rows]
        )
        ground_truth = sorted(
            distances.keys() - {query_id},
            key=lambda vec_id: (distances[vec_id], vec_id),
        )[:10]
        hits += len(set(ground_truth) & {row.vec_id for row in query_rows})
    return hits / (10 * len(query_ids))


def test_pruning_keeps_the_nearest_edge_in_each_direction():
    graph = build_graph(np.array([[0.0], [1], [1.1], [1.2], [-2], [-2.1]]), 4, 8, 1.2)
    graph.prune(np.array([0]), np.array([[1, 2, 3, 4, 5]]), 4, 1.2)
    assert graph.edges[0].tolist() == [1, 4, 6, 6, 6, 6]


def test_all_points_are_reachable_in_sparse_graph():
    points = np.random.default_rng(0).normal(size=(300, 16))
    assert set(build_graph(points, 2, 4, 1.0).search(points[:1], 300)[0]) == set(
        range(300)
    )


def reference_beam_search(
    graph: ProximityGraph, query: np.ndarray, beam_width: int
) -> list[int]:
    """Run beam search for a single query, expanding one node at a time."""
    distances = np.linalg.norm(graph.points - query, axis=1)
    seen, expanded = set(graph.entries), set()
    while True:
        beam = sorted(seen, key=distances.__getitem__)[:beam_width]
        frontier = [node for node in beam if node not in expanded]
        if not frontier:
            return beam
        expanded.add(frontier[0])
        seen |= set(graph.edges[frontier[0]]) - {len(graph.points)}


@pytest.mark.parametrize("count", [1, 255, 256, 400])
def test_batched_search_matches_sequential_search(count):
    points, queries = np.split(
        np.random.default_rng(2).normal(size=(count + 40, 12)), [count]
    )
    built_graph = build_graph(points, 4, 8, 1.2)
    graph = ProximityGraph(points, built_graph.edges, built_graph.entries)
    actual = [
        [node for node in beam if node < count] for beam in graph.search(queries, 6)
    ]
    assert actual == [reference_beam_search(graph, query, 6) for query in queries]


def test_recall_is_robust_to_outlier_and_tight_cluster():
    points = np.random.default_rng(3).normal(size=(900, 32))
    points[:300] = points[0] + points[:300] / 1e6
    points[-1] *= 1e30
    built_graph = build_graph(points, 32, 40, 1.2)
    queries = points[::15]
    beams = ProximityGraph(points, built_graph.edges, built_graph.entries).search(
        queries, 64
    )
    ground_truth = np.linalg.norm(points - queries[:, None], axis=2).argsort()[:, :10]
    assert (
        np.mean(
            [np.isin(expected, beam) for expected, beam in zip(ground_truth, beams)]
        )
        >= 0.97
    )


def test_recall_across_shards_with_tight_cluster_and_duplicates(spark):
    points = np.random.default_rng(1).normal(size=(3_000, 32))
    points[:600] = points[0] + points[:600] / 100
    points[600:900] = points[600]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, vectors.items(), SCHEMA)
    index_df = materialize(build_index(vectors_df, shard_bytes=640_000), "index")
    assert index_df.selectExpr("sum(size(ids))").first()[0] == len(points)
    result_df = search_index(
        index_df, vectors_df.filter("vec_id % 50 = 0"), block_rows=25
    )
    assert compute_recall(result_df, vectors, list(range(0, 3_000, 50))) >= 0.97


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [(1, [1.0, 0])] * 2 + [
        (3, [1.0, 1]),
        (2, [1.0, -1]),
        (4, [1.0, 0]),
        (5, [7.0]),
    ]
    vectors_df = create_df(
        spark, [*valid_rows, (None, [1.0, 0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", "0 AS id", "0 AS shard", "0 AS vector", "0 AS score"
    )
    result_df = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id >= 5")
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 4, 0.0),
        (1, 2, 2, 1.0),
        (1, 3, 3, 1.0),
    ]


def test_empty_index_or_queries(spark):
    empty_df = create_df(spark, [], SCHEMA)
    single_row_df = create_df(spark, [(1, [1.0])], SCHEMA)
    assert search_index(build_index(empty_df), single_row_df).collect() == []
    assert search_index(build_index(single_row_df), empty_df).collect() == []


def test_recall_on_embeddings_table(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows("embeddings", "sf0.1")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(nearest_embeddings(spark, data_dir("sf0.1")), vectors, query_ids)
        >= 0.9
    )
