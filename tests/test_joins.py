"""Tests for lookup joins, salted joins and as-of joins."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from matchcast.operators.asof import AsOfLookup
from matchcast.operators.joins import (
    BROADCAST_SETTING,
    ROWS_PER_SALT_SETTING,
    Lookup,
    salted_join,
)
from tests.support import assert_same_rows, get_query_plan, session_settings


def test_lookup_broadcast_depends_on_in_memory_size_not_disk_size(spark, capsys):
    compressible_df = spark.range(2_000).select(
        "id", F.repeat(F.lit("x"), 1_000).alias("text")
    )
    large_df = spark.range(10**8).toDF("row")

    def get_join_plan(threshold):
        with session_settings(spark, {BROADCAST_SETTING: str(threshold)}):
            return get_query_plan(
                Lookup.of(compressible_df).attach(large_df, {"id": "row"}, "row"),
                capsys,
            )

    assert "BroadcastHashJoin" in get_join_plan(3_000_000)
    assert "BroadcastHashJoin" not in get_join_plan(1_000_000)


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, as_on_a_cluster, hot_key
):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(
        F.col("id") % 1_000
    )
    skewed_df = spark.range(200_000).withColumn("key", join_key.cast("int"))
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )
    settings = {ROWS_PER_SALT_SETTING: "1000", "spark.sql.shuffle.partitions": "16"}
    with session_settings(spark, settings):
        joined_df = salted_join(skewed_df, lookup_df, {"key": "key"}, "id")
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 8
    assert joined_df.exceptAll(
        skewed_df.join(lookup_df, "key", "left").select(joined_df.columns)
    ).isEmpty()


@pytest.mark.parametrize("most_events", [1, 15, 16, 17])
def test_as_of_join_matches_brute_force_scan(spark, either_route, most_events):
    rng = random.Random(most_events)
    dates = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(40)]
    events = [
        (f"key {count}", event_date, rng.choice([1, 2, 3, None]))
        for count in range(most_events + 1)
        for event_date in rng.sample(dates, count)
    ]
    keys = [f"key {count}" for count in range(most_events + 1)]
    probes = [
        (key, as_of) for key in [*keys, None] for as_of in [*dates, date.max, None]
    ]

    def get_latest_event(key, as_of):
        candidates = [
            (since, v)
            for k, since, v in events
            if k == key and as_of and since <= as_of
        ]
        return max(candidates, default=(None, None), key=lambda event: event[0])

    lookup = AsOfLookup(
        spark.createDataFrame(events, "k string, since date, v int"), "k", "since"
    )
    probes_df = spark.createDataFrame(probes, "key string, day date")
    joined_df = lookup.attach(probes_df, "key", "day", "day", {"v": "value"})
    assert joined_df.columns == ["key", "day", "since", "value"]
    assert_same_rows(
        joined_df.collect(), [(*probe, *get_latest_event(*probe)) for probe in probes]
    )
