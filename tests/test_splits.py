"""Random splits have exact sizes and are independent of partitioning and row order."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchcast.operators import splits
from matchcast.plans.training_tables import holdout_split
from tests.support import rows_of, run_sql


def held_out(df, **options):
    return rows_of(
        splits.with_holdout_flag(df, "id", **options).filter("is_test"), "id"
    )


@pytest.mark.parametrize("size", [0, 1, 4, 5, 6, 15, 5_001])
def test_holdout_size_is_one_fifth_rounded_up(spark, size):
    assert len(held_out(spark.range(size))) == math.ceil(size / 5)


def test_split_depends_only_on_ids_and_seed(spark):
    df = spark.range(-500, 2_000)
    assert held_out(df) == held_out(
        df.repartition(7).sortWithinPartitions(F.desc("id"))
    )
    assert held_out(df) != held_out(df, seed=7)


def test_multi_pass_search_finds_same_threshold(spark, monkeypatch):
    df = spark.range(50_000)
    expected = held_out(df)
    monkeypatch.setattr(splits, "_MAX_COLLECTED_DRAWS", 0)
    assert held_out(df) == expected


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_holdout_fraction_is_consistent_across_years(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    is_test = dict(holdout_split(spark, input_dir).collect())
    scored_sql = "SELECT match_id, year(date) FROM match_results WHERE home_score + away_score NOT NULL"
    year_by_match = dict(run_sql(input_dir, scored_sql).fetchall())
    assert is_test.keys() == year_by_match.keys()
    assert sum(is_test.values()) == math.ceil(len(year_by_match) / 5)
    holdout_counts = Counter(
        year for match_id, year in year_by_match.items() if is_test[match_id]
    )
    for year, match_count in Counter(year_by_match.values()).items():
        assert abs(holdout_counts[year] / match_count - 0.2) <= 2 / math.sqrt(
            match_count
        )


def test_fold_sizes_differ_by_at_most_one_row(spark):
    sizes = dict(
        splits.with_folds(spark.range(1_000), "id", 3).groupBy("fold").count().collect()
    )
    assert sizes.keys() == {0, 1, 2}
    assert sorted(sizes.values()) == [333, 333, 334]


def test_shuffled_columns_are_a_permutation_without_fixed_points(
    spark, as_on_a_cluster
):
    shuffled_df = splits.with_shuffled_columns(spark.range(500), ["id"], "id")
    permutation = dict(shuffled_df.select("id", "shuffled.id").collect())
    assert sorted(permutation) == sorted(permutation.values()) == list(range(500))
    assert all(row_id != shuffled_id for row_id, shuffled_id in permutation.items())
