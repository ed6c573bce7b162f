import numpy as np
import pytest

from claimscope.llm import queries
from claimscope.llm.kmeans_tree import build_tree
from claimscope.llm.neighbours import build_index, find_neighbours, search
from claimscope.sources.tables import create_small_dataframe
from tests.llm.corpus import with_colliding_columns


def make_embeddings_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def brute_force_knn(vectors, query_id, k=10):
    distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
    return [
        (i, distances[i])
        for i in np.argsort(distances, kind="stable").tolist()
        if i != query_id
    ][:k]


def collect_neighbours_by_query(df):
    neighbours = {}
    for row in sorted(df.collect(), key=lambda row: (row.query_id, row.rank)):
        neighbours.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def compute_recall(neighbours, vectors):
    return np.mean(
        [
            len(dict(hits).keys() & dict(brute_force_knn(vectors, query_id))) / 10
            for query_id, hits in neighbours.items()
        ]
    )


def test_best_bins_starts_at_query_leaf_and_visits_each_leaf_once():
    vectors = np.random.default_rng(0).normal(size=(800, 6))
    tree = build_tree(vectors, branching=4, leaf_rows=20, seed=1)
    leaves = tree.leaves_of(vectors)
    visit_order = list(tree.best_bins(vectors[5]))
    assert (
        visit_order[0] == leaves[5]
        and sorted(visit_order) == np.unique(leaves).tolist()
    )
    assert np.bincount(leaves).max() <= 20


def test_clustered_vectors_reach_target_recall_with_few_leaf_visits(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[
        rng.integers(40, size=4_000)
    ] + 0.3 * rng.normal(size=(4_000, 16))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(df, leaf_rows=16, sample_rows=1_500)
    result = search(
        index,
        df.filter("vec_id % 20 = 0"),
        calibration_queries=50,
        tile_components=64 * 16,
    )
    neighbours = collect_neighbours_by_query(result)
    assert index.rows.count() == 4_000 and len(neighbours) == 200
    assert compute_recall(neighbours, vectors) >= 0.9
    assert result.first().leaves_visited < np.count_nonzero(np.diff(index.starts)) / 4


def test_fraction_of_leaves_visited_decreases_as_table_grows(spark):
    rng = np.random.default_rng(3)
    visited_fractions = []
    for size in (1_000, 10_000):
        vectors = np.repeat(
            rng.normal(size=(size // 25, 8)), 25, axis=0
        ) + 0.1 * rng.normal(size=(size, 8))
        df = make_embeddings_df(spark, enumerate(vectors.tolist()))
        index = build_index(df, leaf_rows=32, sample_rows=300)
        result = search(index, df.filter(f"vec_id % {size // 100} = 0")).cache()
        leaf_sizes = np.diff(index.starts)
        assert (
            leaf_sizes.sum() == size
            and leaf_sizes.max() <= 64
            and compute_recall(collect_neighbours_by_query(result), vectors) >= 0.9
        )
        visited_fractions.append(
            result.first().leaves_visited / np.count_nonzero(leaf_sizes)
        )
    assert visited_fractions[1] < visited_fractions[0] < 0.05


def test_mixed_dimensions_are_searched_separately_and_rejected_by_single_index(spark):
    rows_2d = [(0, [1.0, 0.0]), (1, [1.0, 2.0]), (2, [4.0, 4.0])]
    df = make_embeddings_df(
        spark, [*rows_2d, (100, [1.0, 0.0, 0.0]), (101, [1.0, 0.0, 1.0])]
    )
    neighbours = collect_neighbours_by_query(
        find_neighbours(df, df.filter("vec_id % 100 = 0"))
    )
    assert neighbours == {0: [(1, 2.0), (2, 5.0)], 100: [(101, 1.0)]}
    with pytest.raises(ValueError, match="{2: 3, 3: 2}"):
        build_index(df)
    with pytest.raises(ValueError, match="2 queries"):
        search(build_index(make_embeddings_df(spark, rows_2d)), df)


def test_search_handles_skew_from_duplicate_vectors_and_breaks_ties_by_lowest_id(
    spark, many_slices
):
    vectors = np.random.default_rng(2).normal(size=(600, 4)) + 1e6
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    exact_options = {"target_recall": 1, "calibration_queries": 600}
    neighbours = collect_neighbours_by_query(
        search(build_index(df), df, tile_components=50 * 4, **exact_options)
    )
    assert neighbours == {
        query_id: brute_force_knn(vectors, query_id) for query_id in range(600)
    }


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (2, [5.0, 3.0]),
        (2, [5.0, 3.0]),
        (9, [1e200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    df = with_colliding_columns(
        make_embeddings_df(
            spark,
            [
                *valid_rows,
                *enumerate(invalid_vectors, 3),
                (None, [1.0, 1.0]),
                (10, [1.0] * 3),
            ],
        )
    )
    neighbours = collect_neighbours_by_query(find_neighbours(df, df))
    assert neighbours.keys() == {0, 1, 2, 9}
    assert neighbours[0] == [(1, 3.0), (2, 5.0), (9, float("inf"))]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_returns_empty_without_queries_or_candidates(spark, rows):
    df = make_embeddings_df(spark, rows)
    assert search(build_index(df), df.filter("vec_id = 0")).isEmpty()


def test_job_reaches_90_percent_recall_with_exact_distances(spark, book):
    rows = sorted(
        queries.table(spark, book, "embeddings").select("vec_id", "embedding").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    neighbours = collect_neighbours_by_query(queries.nearest_neighbours(spark, book))
    assert (
        list(neighbours) == list(range(0, len(rows), 100))
        and compute_recall(neighbours, vectors) >= 0.9
    )
    for query_id, hits in neighbours.items():
        neighbour_ids, scores = map(list, zip(*hits))
        assert scores == pytest.approx(
            np.linalg.norm(vectors[neighbour_ids] - vectors[query_id], axis=1),
            rel=1e-14,
        )
