"""Test nearest-neighbour search against brute force."""

import numpy as np
import pytest

from matchcast.llm import vector_scan
from matchcast.llm.neighbours import IndexSettings, SearchSettings, VectorIndex
from matchcast.llm.vector_scan import Rotation
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows_of

SCHEMA = "vec_id long, embedding array<double>"


def search(spark, rows, k, query_filter="true", **index_options):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    vectors_df = with_conflicting_columns(
        vectors_df, "id", "vector", "score", "rank", "cell"
    )
    return VectorIndex.build(vectors_df, IndexSettings(**index_options)).search(
        vectors_df.where(query_filter), k
    )


@pytest.mark.parametrize("clusters", [0, 30])
def test_search_meets_recall_target_with_exact_scores(spark, clusters):
    rng = np.random.default_rng(clusters)
    vectors = rng.normal(size=(3_000, 40)) * rng.lognormal(0, 0.3, (3_000, 1))
    if clusters:
        vectors += (
            2 * rng.normal(size=(clusters, 40))[rng.integers(clusters, size=3_000)]
        )
    result = search(
        spark, enumerate(vectors.tolist()), 10, "vec_id % 5 = 0", cell_rows=40
    )
    result = result.toPandas()
    dot_products = vectors @ vectors.T
    assert result.score.values == pytest.approx(
        dot_products[result.query_id, result.vec_id], rel=1e-12
    )

    np.fill_diagonal(dot_products, -np.inf)
    recall = (result.score >= np.sort(dot_products)[result.query_id, -10] - 1e-9).mean()
    assert len(result) == 6_000 and recall > 0.95
    assert result.sample_recall[0] == pytest.approx(recall, abs=0.02)
    for _, hits in result.sort_values("rank").groupby("query_id"):
        assert (
            hits["rank"].tolist() == list(range(1, 11))
            and hits.score.is_monotonic_decreasing
        )


def test_pruning_drops_most_candidates_early_and_keeps_nearly_all_true_neighbours():
    vectors = np.random.default_rng(0).normal(size=(1_100, 128))
    rotation = Rotation.random(128, 16, seed=1)
    packed = rotation.pack(np.arange(1_100), vectors)
    queries = packed.take(slice(100))
    candidates = packed.take(slice(100, None))
    dot_products = queries.vectors @ candidates.vectors.T
    score_thresholds = np.sort(dot_products)[:, -20]
    critical_shares = rotation.critical_shares(SearchSettings.significance)
    before_last_block = vector_scan.prune_candidates(
        queries, score_thresholds, candidates, [*critical_shares[:-1], np.inf]
    )
    assert len(before_last_block[0]) < 0.2 * dot_products.size
    assert (dot_products >= score_thresholds[:, None])[
        before_last_block
    ].sum() >= 0.995 * 2_000


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, inf],
        [-inf, 1.0],
        [None, inf],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    assert rows_of(search(spark, rows, 5), "query_id", "rank", "vec_id", "score") == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -3.0),
    ]


def test_duplicate_vectors_are_spread_across_cells_and_ties_break_by_id(
    spark, as_on_a_cluster
):
    vectors = np.random.default_rng(2).normal(size=(900, 20))
    vectors[::3] = 3 * vectors[0]
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    index = VectorIndex.build(vectors_df, IndexSettings(cell_rows=50))
    cell_sizes = [len(row.ids) // 8 for row in index.cells.collect()]
    assert sum(cell_sizes) == 900 and max(cell_sizes) < 100
    result = index.search(vectors_df.where("vec_id = 3"), 4)
    assert rows_of(result, "rank", "vec_id") == [(1, 0), (2, 6), (3, 9), (4, 12)]


def test_duplicate_rows_are_deduplicated_as_queries_but_not_as_neighbours(spark):
    result = search(spark, [(1, [1.0]), (2, [2.0]), (2, [2.0])], 5)
    assert rows_of(result, "query_id", "rank", "vec_id") == [
        (1, 1, 2),
        (1, 2, 2),
        (2, 1, 1),
    ]


@pytest.mark.parametrize(
    ("rows", "asking"),
    [([], "true"), ([(1, [1.0])], "true"), ([(1, [1.0]), (2, [1.0])], "false")],
)
def test_returns_no_rows_without_queries_or_neighbours(spark, rows, asking):
    result = search(spark, rows, 3, asking)
    assert result.isEmpty() and result.columns[:4] == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
