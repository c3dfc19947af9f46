"""Test graph-based approximate nearest-neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from eigentide.llm.proximity_graph import (
    NO_NODE,
    beam_search,
    build_graph,
    robust_prune,
)
from eigentide.llm.vector_search import build_index
from eigentide.sources.tables import EMBEDDINGS
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_rows


def measure_recall(spark, points, shard_rows):
    vectors_df = create_df(spark, EMBEDDINGS, list(enumerate(points.tolist())))
    result_df = build_index(vectors_df, shard_rows).search(
        vectors_df.where("vec_id % 20 = 0"), block_queries=40
    )
    neighbours, hits = defaultdict(list), []
    for row in sorted(collect_rows(result_df), key=lambda row: row["rank"]):
        neighbours[row["query_id"]].append((row["score"], row["vec_id"]))
    for query_id in range(0, len(points), 20):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        scores, vec_ids = map(list, zip(*neighbours[query_id]))
        assert len(set(vec_ids)) == 10 and neighbours[query_id] == sorted(
            neighbours[query_id]
        )
        assert scores == pytest.approx(distances[vec_ids], rel=1e-12)
        hits.append(np.isin(np.argsort(distances, kind="stable")[:10], vec_ids))
    return np.mean(hits)


def test_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir.replace('sf0.001', 'sf0.1')}/embeddings.parquet"
    )
    assert (
        measure_recall(spark, np.array(table["embedding"].to_pylist()), 10_000) >= 0.97
    )


def test_recall_with_duplicates_and_tight_cluster_across_shards(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3000, 48))
    points[::3] = points[0] + 1e-7 * rng.standard_normal((1000, 48))
    points[::7] = points[1]
    assert measure_recall(spark, points, 1000) >= 0.97


def test_pruning_prefers_diverse_neighbours_and_higher_alpha_keeps_long_edges():
    points = np.array([[0.0, 0], [1, 0], [1.5, 0], [0, 2], [30, 0]])
    candidates = np.array([[4, 3, NO_NODE, 2, 1]])
    assert robust_prune(points, np.array([0]), candidates, 4, alpha=1.0).tolist() == [
        [1, 3, NO_NODE, NO_NODE]
    ]
    assert robust_prune(points, np.array([0]), candidates, 4, alpha=1.2).tolist() == [
        [1, 3, 4, NO_NODE]
    ]


def prune_sequentially(points, node, candidates, degree, alpha):
    def distance(i, j):
        return np.linalg.norm(points[i] - points[j])

    sorted_candidates = sorted(
        set(candidates) - {NO_NODE}, key=lambda neighbour: distance(node, neighbour)
    )
    selected = set()
    for factor in (1, alpha):
        for index, candidate in enumerate(sorted_candidates):
            closer_neighbours = selected.intersection(sorted_candidates[:index])
            is_diverse = all(
                factor * distance(neighbour, candidate) > distance(node, candidate)
                for neighbour in closer_neighbours
            )
            if is_diverse and len(selected) < degree:
                selected.add(candidate)
    return [neighbour for neighbour in sorted_candidates if neighbour in selected] + [
        NO_NODE
    ] * (degree - len(selected))


def test_batch_pruning_matches_sequential_pruning():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((200, 6))
    nodes = np.arange(60)
    candidates = np.array(
        [rng.choice(np.arange(60, 200), 30, replace=False) for _ in nodes]
    )
    candidates[rng.random(candidates.shape) < nodes[:, None] / 59] = NO_NODE
    expected = [
        prune_sequentially(points, node, row, 8, 1.2)
        for node, row in zip(nodes, candidates.tolist())
    ]
    assert robust_prune(points, nodes, candidates, 8, 1.2).tolist() == expected


@pytest.mark.parametrize("scale", [1e-30, 1, 1e30])
def test_beam_search_finds_float32_vectors_at_any_scale(scale):
    samples = (
        (scale * np.random.default_rng(3).standard_normal((550, 12)))
        .astype(np.float32)
        .astype(np.float64)
    )
    points, queries = samples[:500], samples[500:]
    beams = beam_search(
        points, build_graph(points, degree=16, beam_width=24, alpha=1.2), queries, 32
    )
    exact_neighbours = np.linalg.norm(queries[:, None] - points, axis=2).argsort(axis=1)
    assert np.mean(beams[:, :5] == exact_neighbours[:, :5]) >= 0.97


def test_all_nodes_are_reachable_with_bounded_degree_and_distinct_edges():
    graph = build_graph(
        np.random.default_rng(1).standard_normal((300, 8)),
        degree=4,
        beam_width=8,
        alpha=1.2,
    )
    adjacency = [
        [neighbour for neighbour in row if neighbour != NO_NODE]
        for row in graph.tolist()
    ]
    assert all(
        len(set(neighbours)) == len(neighbours) <= 5 and node not in neighbours
        for node, neighbours in enumerate(adjacency)
    )
    reachable = {0}
    for _ in adjacency:
        reachable.update(
            neighbour for node in list(reachable) for neighbour in adjacency[node]
        )
    assert len(reachable) == 300


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1, 1]),
        (9, [1, 2]),
        (4, [2, 1]),
        (4, [2, 1]),
        (6, [1, 1]),
        (2, [4, 5]),
        (20, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 100)]
    vectors_df = with_conflicting_columns(
        create_df(spark, EMBEDDINGS, rows), "shard", "vector", "score", "rank"
    )
    results = collect_rows(build_index(vectors_df, shard_rows=5).search(vectors_df))
    assert sorted(row["query_id"] for row in results) == sorted([0, 2, 4, 6, 9] * 4)
    first_query_results = sorted(
        (row["rank"], row["vec_id"], row["score"])
        for row in results
        if row["query_id"] == 0
    )
    assert first_query_results == [(1, 6, 0), (2, 4, 1), (3, 9, 1), (4, 2, 5)]


def test_empty_index_returns_no_results(spark):
    assert (
        build_index(create_df(spark, EMBEDDINGS, []))
        .search(create_df(spark, EMBEDDINGS, [(0, [1.0])]))
        .isEmpty()
    )
