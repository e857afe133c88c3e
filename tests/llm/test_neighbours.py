from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from playlens.llm import neighbour_search
from playlens.llm.neighbour_graph import build_graph
from playlens.llm.neighbour_search import recall, search, search_to_recall
from playlens.operators.relational import create_literal_table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def table(spark, vectors: np.ndarray, first: int = 0):
    return create_literal_table(
        spark, list(enumerate(vectors.tolist(), first)), VECTORS_SCHEMA
    )


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return vectors with varying norms, 20% of which form one tight cluster."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 12)) * rng.uniform(0.8, 1.2, (3000, 1))
    vectors[:600] = vectors[0] + 0.02 * rng.normal(size=(600, 12))
    return vectors.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def graph(spark, points):
    return build_graph(table(spark, points), degree=16)


def test_graph_contains_most_true_neighbours(graph, points):
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    edges = graph.links.toPandas()
    assert (edges.groupby("node").near.nunique() == 16).all() and len(
        edges
    ) == 16 * len(points)
    assert (
        scores[edges.node, edges.near] >= np.sort(scores)[edges.node, -16]
    ).mean() > 0.9


def test_finds_neighbours_of_unindexed_queries(spark, graph, points):
    query_vectors = (
        np.random.default_rng(1).normal(size=(100, 12)).astype(np.float32).astype(float)
    )
    queries_df = table(spark, query_vectors, first=10_000).withColumnRenamed(
        "vec_id", "query_id"
    )
    actual = (
        search(graph, queries_df, k=10, beam=40)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    scores = query_vectors @ points.T
    assert actual["rank"].tolist() == list(range(1, 11)) * 100
    np.testing.assert_allclose(
        actual.score, scores[actual.query_id - 10_000, actual.vec_id], rtol=1e-12
    )
    assert (actual.groupby("query_id").score.diff().dropna() <= 0).all()
    assert (
        actual.score >= np.sort(scores)[actual.query_id - 10_000, -10] - 1e-9
    ).mean() >= 0.9


def test_widens_beam_until_target_recall_is_met(spark, graph, points):
    queries_df = (
        table(spark, points)
        .where("vec_id % 30 = 0")
        .withColumnRenamed("vec_id", "query_id")
    )
    result_df = search_to_recall(graph, queries_df, k=10, min_recall=0.97, beam=24)
    scores = points @ points.T
    actual = result_df.toPandas()
    np.fill_diagonal(scores, -np.inf)
    in_top_k = actual.score >= np.sort(scores)[actual.query_id, -10] - 1e-12
    assert in_top_k.mean() >= 0.97
    assert recall(
        graph, queries_df, result_df.where("rank > 5"), k=10
    ) == pytest.approx((in_top_k & (actual["rank"] > 5)).mean())


def test_search_retains_only_one_small_checkpoint(spark, graph, points):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/table-*"))
    result_df = search(
        graph,
        table(spark, points[-5:]).withColumnRenamed("vec_id", "query_id"),
        k=3,
        beam=16,
    )
    (new_checkpoint,) = set(checkpoint_dir.glob("*/table-*")) - existing_checkpoints
    assert [
        len(row.best) for row in spark.read.parquet(str(new_checkpoint)).collect()
    ] == [4] * 5
    assert result_df.count() == 15


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    rows = [(vec_id, [1.0, 0.0]) for vec_id in (9, 3, 3, 5)] + [
        (4, [1.0, 7.0]),
        (6, [-3e38, 3e38]),
        (7, [0.5, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows += [*enumerate(invalid_vectors, 20), (None, [2.0, 0.0])]
    vectors_df = create_literal_table(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS score"
    )
    queries_df = vectors_df.where("vec_id = 3 OR vec_id >= 20").withColumnRenamed(
        "vec_id", "query_id"
    )
    actual = sorted(search(build_graph(vectors_df), queries_df).collect())
    assert [row[:3] for row in actual] == [
        (3, 1, 4),
        (3, 2, 5),
        (3, 3, 9),
        (3, 4, 7),
        (3, 5, 6),
    ]


def test_handles_all_identical_vectors(spark):
    vectors_df = create_literal_table(
        spark, [(vec_id, [2.0]) for vec_id in range(500)], VECTORS_SCHEMA
    )
    queries_df = vectors_df.where("vec_id IN (1, 400)").withColumnRenamed(
        "vec_id", "query_id"
    )
    actual = sorted(search(build_graph(vectors_df), queries_df, k=2).collect())
    assert actual == [
        (1, 1, 0, 4.0),
        (1, 2, 2, 4.0),
        (400, 1, 0, 4.0),
        (400, 2, 1, 4.0),
    ]


def test_adjacency_lists_are_stored_as_one_row_per_shard(graph):
    assert 1 < graph.homes == graph.lists.count() == graph.vectors.count()


def test_beam_width_is_tuned_on_probe_queries_only(spark, graph, points, monkeypatch):
    query_counts = []
    monkeypatch.setattr(
        neighbour_search,
        "search",
        lambda *args: query_counts.append(args[1].count()) or search(*args),
    )
    queries_df = (
        table(spark, points)
        .where("vec_id % 15 = 0")
        .withColumnRenamed("vec_id", "query_id")
    )
    actual = search_to_recall(
        graph, queries_df, k=5, min_recall=0.5, probes=10, beam=64
    ).toPandas()
    scores = points[::15] @ points.T
    scores[np.arange(200), np.arange(0, 3000, 15)] = -np.inf
    assert query_counts == [10, 200] and len(actual) == 1000
    assert (
        actual.score >= np.sort(scores)[actual.query_id // 15, -5] - 1e-12
    ).mean() >= 0.9
