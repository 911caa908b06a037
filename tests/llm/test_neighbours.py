import numpy as np
import pytest

from tests.llm.corpus import read_sample_records, table, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    get_data_dir,
    get_physical_plan,
    rows,
    make_isolated_session,
)
from tillcast.llm import jobs
from tillcast.llm.neighbours import GraphIndex, recall
from tillcast.llm.pruned_graph import NONE, build_graph, robust_prune

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: np.ndarray, k: int = 20) -> list[tuple]:
    """Return the exact top-k neighbours by inner product for every 20th vector, using row indices as IDs."""
    neighbours = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        nearest = [
            row
            for row in np.argsort(-scores, kind="stable")[: k + 1]
            if row != query_id
        ][:k]
        neighbours += [
            (query_id, rank, row, scores[row])
            for rank, row in enumerate(nearest, start=1)
        ]
    return neighbours


def compute_recall(result: list[tuple], exact: list[tuple]) -> float:
    return len(
        {(row[0], *row[2:]) for row in result} & {(row[0], *row[2:]) for row in exact}
    ) / len(exact)


def test_robust_prune_keeps_one_edge_per_direction_and_more_with_higher_alpha():
    angles = np.radians([0, 10, 12, -20, 90])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)

    def get_neighbours(degree: int, alpha: float) -> set[int]:
        return set(
            robust_prune(
                points, np.array([0]), np.array([[4, NONE, 3, 2, 1]]), degree, alpha
            )[0]
        ) - {NONE}

    assert (get_neighbours(4, 1.0), get_neighbours(4, 1.2), get_neighbours(2, 1.2)) == (
        {1, 3},
        {1, 3, 4},
        {1, 3},
    )


def test_graph_has_no_self_loops_or_duplicate_edges():
    points = np.random.default_rng(1).normal(size=(700, 16)).astype(np.float32)
    graph = build_graph(
        points / np.linalg.norm(points, axis=1, keepdims=True),
        degree=8,
        width=16,
        alpha=1.2,
    )
    assert graph.shape == (700, 8)
    for node, row in enumerate(graph.tolist()):
        edges = [edge for edge in row if edge != NONE]
        assert node not in edges and 2 <= len(edges) == len(set(edges))


def test_nearest_neighbours_job_has_high_recall_and_exact_scores(spark):
    embeddings = sorted(
        read_sample_records("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    assert [row["vec_id"] for row in embeddings] == list(range(len(embeddings)))
    expected = brute_force_knn(np.array([row["embedding"] for row in embeddings]))
    result_df = jobs.nearest_neighbours(spark, get_data_dir("sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    actual = rows(result_df)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert compute_recall(actual, expected) >= 0.97


@pytest.mark.parametrize("shape", ["uneven lengths", "clusters", "copies"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 32))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (6000, 1))
    elif shape == "clusters":
        vectors = 0.1 * vectors + rng.normal(size=(40, 32))[rng.integers(40, size=6000)]
    else:
        vectors[::3] = vectors[0]
        vectors[1::6] = vectors[1] + 0.01 * vectors[1::6]
    vectors = vectors.astype(np.float32)
    embeddings = table(
        make_isolated_session(spark, LARGE_DATA_CONF),
        EMBEDDINGS_SCHEMA,
        list(enumerate(vectors)),
    )
    index = GraphIndex.build(embeddings, shard_rows=3000)
    queries = embeddings.filter("vec_id % 20 = 0")
    assert (
        compute_recall(
            rows(index.search(queries, block_rows=200)), brute_force_knn(vectors)
        )
        >= 0.95
    )


def test_recall_is_measured_against_exhaustive_search(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 32)).astype(np.float32)
    embeddings = table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors)))
    index = GraphIndex.build(embeddings, shard_rows=800, degree=3)
    queries = embeddings.filter("vec_id % 20 = 0")
    exact_df = index.search_exhaustively(queries)
    approx_df = index.search(queries, width=1)
    assert rows(exact_df) == brute_force_knn(vectors)
    assert (
        0.9
        > recall(approx_df, exact_df)
        == pytest.approx(compute_recall(rows(approx_df), brute_force_knn(vectors)))
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_records = [
        (0, [1, 0]),
        (3, [1, 0]),
        (2, [1, 5]),
        (2, [1, 5]),
        (1, [-2, 0]),
        (20, [1, 2, 3]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    records = [
        *valid_records,
        (None, [9, 9]),
        *[(40 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)],
    ]
    embeddings = with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, records))
    result_df = GraphIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0")
    )
    assert rows(result_df) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -2.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert GraphIndex.build(empty_df).search(empty_df).collect() == []
