"""Tests for exact and approximate vector search against a brute-force baseline."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logweir.llm import plans
from logweir.llm.approximate_search import TreeIndex, approximate_top_k
from logweir.llm.exact_search import branch_and_bound, exact_top_k, quantize
from logweir.llm.kmeans_tree import KMeansTree
from logweir.llm.vector_search import TopKCollector, TileSize
from tests.llm.support import assert_matches_sql

EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [0.5, 0.5]),
    (3, [0.5, 0.5]),
    (4, [0.0, 0.0]),
    (5, [-1.0]),
    (6, [0.25, 2.0, 7.0]),
    (7, None),
    (8, [1.0, None]),
    (9, [math.nan, 1.0]),
    (10, [1.0, -math.inf]),
    (11, []),
    (None, [9.0, 9.0]),
]
VALID_VECTORS = {1: [1, 0], 2: [0.5, 0.5], 3: [0.5, 0.5], 5: [-1], 6: [0.25, 2, 7]}


def brute_force_search(vectors, query_ids, k):
    matches = []
    for query_id in query_ids:
        scores = {
            vec_id: reduce(
                lambda acc, pair: acc + pair[0] * pair[1], zip(vectors[query_id], v), 0
            )
            for vec_id, v in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(matches)


def collect_matches(matches_df):
    return sorted(
        map(tuple, matches_df.select("query_id", "rank", "vec_id", "score").collect())
    )


def recall(matches, ground_truth):
    return len({m[::2] for m in matches} & {m[::2] for m in ground_truth}) / len(
        ground_truth
    )


def frame(spark, rows, element_type="double"):
    vectors_df = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return vectors_df.coalesce(2).selectExpr(
        "*", "'x' AS id", "'x' AS cell", "'x' AS score"
    )


def generate_clustered_vectors(count, dim=8, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(30, dim))
    return centroids[rng.integers(30, size=count)] + 0.2 * rng.normal(size=(count, dim))


def test_exact_search_matches_brute_force_with_sharding_and_ties(spark):
    points = np.random.default_rng(1).integers(-3, 4, size=(3000, 4))
    points[::3] = [3, 3, -3, 3]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = frame(spark, vectors.items(), "bigint")
    matches_df = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        7,
        TileSize(vectors=300, queries=16),
    )
    assert collect_matches(matches_df) == brute_force_search(
        vectors, range(0, 3000, 50), 7
    )


def test_branch_and_bound_prunes_most_rows_and_shared_lower_bound_prunes_more(
    monkeypatch,
):
    points = generate_clustered_vectors(8000)
    scored_counts = []
    original_scan = TopKCollector.scan
    table = pa.table({"id": range(8000), "vector": points.tolist()})

    def counting_scan(collector, queries, leaf):
        scored_counts[-1] += len(queries) * len(leaf)
        original_scan(collector, queries, leaf)

    def search(queries):
        scored_counts.append(0)
        branch_and_bound(collector := TopKCollector(table, queries, 5))
        return [tuple(match.values()) for match in collector.matches().to_pylist()]

    monkeypatch.setattr(TopKCollector, "scan", counting_scan)
    ground_truth = brute_force_search(dict(enumerate(points.tolist())), range(20), 5)
    lower_bounds = pa.array([score for _, rank, _, score in ground_truth if rank == 5])
    expected = [
        (query_id, vec_id, score) for query_id, _, vec_id, score in ground_truth
    ]
    assert (
        search(table[:20])
        == search(table[:20].append_column("floor", lower_bounds))
        == expected
    )
    assert scored_counts[1] < scored_counts[0] < 0.4 * 20 * 8000


def test_exact_search_handles_edge_case_vectors_as_documented(spark):
    vectors_df = frame(spark, EDGE_CASE_VECTORS)
    vectors = VALID_VECTORS | {4: [0, 0], 11: []}
    assert collect_matches(
        exact_top_k(vectors_df, vectors_df, 20)
    ) == brute_force_search(vectors, vectors, 20)


def test_integer_scores_are_exact_beyond_double_precision_and_clamped_to_int64(spark):
    vectors = {0: [2**30, 1], 1: [2**30, 0], 2: [2**30, 1], 3: [2**40, 0]}
    vectors_df = frame(spark, vectors.items(), "bigint")
    matches = collect_matches(
        exact_top_k(vectors_df, vectors_df.filter("vec_id = 0"), 2)
    )
    assert matches == [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 1)]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = frame(
        spark, [(0, [0.01, -0.01, 1.0, math.nan, math.inf, None])], "float"
    )
    assert vectors_df.select(quantize("embedding", 64)).first()[0] == [
        0,
        -1,
        64,
        None,
        None,
        None,
    ]


def test_exact_neighbours_plan_matches_sql(spark, data_dirs):
    result_df = plans.exact_neighbours(spark, data_dirs["sf0.1"])
    assert_matches_sql(result_df, "exact_neighbours", data_dirs["sf0.1"])


def test_traversal_visits_each_leaf_once_in_best_bin_first_order():
    points = generate_clustered_vectors(2000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, leaves=64, branching=4)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    routes = [list(tree.best_bins_first(point)) for point in points[:50]]
    assert len(tree.children[0]) == 4 and all(
        sorted(route) == leaves for route in routes
    )
    assert (
        np.median(
            [route.index(leaf) for route, leaf in zip(routes, tree.leaves_of(points))]
        )
        < 8
    )


def test_calibration_increases_leaf_visits_to_reach_target_recall_on_skewed_data(spark):
    points = generate_clustered_vectors(4000)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = frame(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    index = TreeIndex.build(vectors_df, max_sample_rows=1500, branching=8)
    relaxed, strict = (
        index.calibrate(queries_df, 10, target_recall) for target_recall in (0.3, 0.95)
    )
    assert sum(index.router.sizes.values()) == 4000
    assert relaxed.visits < strict.visits < len(index.router.sizes)

    matches = collect_matches(
        index.search(queries_df, 10, strict.visits, TileSize(vectors=300, queries=16))
    )
    ground_truth = brute_force_search(vectors, range(0, 4000, 50), 10)
    assert len(matches) == len(ground_truth)
    assert 0.95 <= recall(matches, ground_truth) == pytest.approx(strict.recall)


@pytest.mark.parametrize("tile", [TileSize(), TileSize(vectors=20, queries=4)])
def test_search_scans_exactly_the_routed_leaves_for_any_tile_size(spark, tile):
    vectors = dict(
        enumerate(generate_clustered_vectors(900).astype(np.float32).tolist())
    )
    vectors_df = frame(spark, vectors.items(), "float")
    index = TreeIndex.build(vectors_df, branching=4)
    leaf_by_id = dict(index.rows.select("id", "leaf").collect())
    expected = []
    for query_id in range(0, 900, 50):
        (route,) = index.router.routes(pa.array([vectors[query_id]]), 3, 40)
        candidates = {
            n: v for n, v in vectors.items() if n == query_id or leaf_by_id[n] in route
        }
        expected += brute_force_search(candidates, [query_id], 40)
    assert (
        collect_matches(index.search(vectors_df.filter("vec_id % 50 = 0"), 40, 3, tile))
        == expected
    )
    assert len(set(index.router.cells(capacity=300))) <= 4 < len(index.router.sizes)


def test_approximate_search_returns_all_valid_candidates_when_fewer_than_k(spark):
    vectors_df = frame(spark, EDGE_CASE_VECTORS)
    assert collect_matches(
        approximate_top_k(vectors_df, vectors_df, 20)
    ) == brute_force_search(VALID_VECTORS, VALID_VECTORS, 20)


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_matches_without_candidates(spark, search, rows):
    assert collect_matches(search(frame(spark, rows), frame(spark, rows), 3)) == []


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_returns_no_matches_without_queries(spark, search):
    assert (
        collect_matches(search(frame(spark, EDGE_CASE_VECTORS), frame(spark, []), 3))
        == []
    )


def test_approximate_neighbours_plan_meets_target_recall_with_exact_scores(
    spark, data_dirs
):
    table = pq.read_table(f"{data_dirs['sf0.1']}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    ground_truth = brute_force_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    matches = collect_matches(plans.approximate_neighbours(spark, data_dirs["sf0.1"]))
    scores = {match[::2]: match[3] for match in ground_truth}
    assert len(matches) == len(ground_truth) and recall(matches, ground_truth) >= 0.95
    assert all(scores.get(match[::2], match[3]) == match[3] for match in matches)
