"""Test the Feistel permutation, global row numbering and shard assignment."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from matchcast.errors import InputError
from matchcast.llm.ranges import KeyOrder
from matchcast.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


@pytest.mark.parametrize("size", [*range(20), 255, 256, 257, 10_000])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices) == list(permutation.backward(positions))


def test_permutation_shuffles_large_domain_by_seed():
    indices, size = np.arange(20_000), 10**13 + 7
    first, second = (FeistelPermutation(size, seed).forward(indices) for seed in (1, 2))
    assert (
        FeistelPermutation(size, 1).backward(first) == indices
    ).all() and first.max() < size
    assert (
        abs(np.corrcoef([indices, first, np.roll(first, 1), second]) - np.eye(4)).max()
        < 0.03
    )
    assert np.bincount(first % 8).min() > 2_300
    with pytest.raises(InputError):
        FeistelPermutation(5).forward([5])


def test_shard_and_slot_are_derived_from_row_number(spark, either_route):
    keys = [None, -(2**63) + 1, *range(0, 3_000, 3), 2**63 - 2, 2**63 - 1]
    docs = documents(spark, [(key, "same") for key in keys]).repartition(5)
    positions = FeistelPermutation(len(keys), 7).forward(np.arange(len(keys)))
    expected = [
        (key, n, positions[n] % 8, positions[n] // 8) for n, key in enumerate(keys)
    ]
    assert (
        rows_of(assign_shards(docs, 8, 7), "doc_id", "row_number", "shard", "slot")
        == expected
    )


def test_edge_case_and_duplicate_rows_are_sharded_evenly_and_deterministically(spark):
    rows = [
        (key, text)
        for key in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, "long " * 200_000]
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "slot", "shard", "rows", "last"
    )
    first, second = (assign_shards(df, 4) for df in (docs, docs.repartition(3)))
    assert rows_of(first, "slot", "shard") == [divmod(n, 4) for n in range(len(rows))]
    assert rows_of(first, "doc_id", "text", "rows") == rows_of(
        docs, "doc_id", "text", "rows"
    )
    assert rows_of(first) == rows_of(second)
    assert assign_shards(docs.limit(0), 4).isEmpty()


def test_skewed_key_is_spread_across_partitions(spark, as_on_a_cluster):
    df = spark.range(6_000).selectExpr(
        "if(id % 10 = 0, id, 3000) AS key", "id AS value"
    )
    order = KeyOrder(df, "key", "value")
    result = (
        order.numbered("number")[0]
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    result = result.sort_values("number")
    assert (
        result.key.is_monotonic_increasing and result.task.value_counts().max() < 3_000
    )
    previous_by_value = dict(
        rows_of(order.with_previous("value", "before"), "value", "before")
    )
    assert previous_by_value == dict(
        zip(result.value, np.roll(result.value, 1), strict=True)
    )


@pytest.mark.parametrize("hot_key", ["3000", "NULL"])
def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, as_on_a_cluster, hot_key
):
    df = spark.range(6_000).selectExpr(
        f"if(id % 10 = 1, id, {hot_key}) AS key", "0 AS value"
    )
    order = KeyOrder(df, "key", "value")
    keys = [key for (key,) in rows_of(df, "key")]
    numbered_df = order.numbered("number")[0]
    lagged_df = order.with_previous("key", "before")
    assert rows_of(numbered_df, "number", "key") == list(enumerate(keys))
    expected_pairs = zip(keys, [keys[-1], *keys], strict=False)
    assert_same_rows(rows_of(lagged_df, "key", "before"), expected_pairs)
    assert [row.key for row in order.in_parts().collect()] == keys
    for result in (numbered_df, lagged_df, order.in_parts()):
        partition_ids = (
            result.selectExpr("*", "spark_partition_id() AS task").toPandas().task
        )
        assert partition_ids.value_counts().max() < 3_000


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(numbered(spark, map(str, range(500))), 2)
    assert rows_of(
        write_shards(sharded_df, str(tmp_path)), *sharded_df.columns
    ) == rows_of(sharded_df)
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("part-*"))
    slots = [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ]
    assert len(part_files) > 1 and slots == list(range(250))
