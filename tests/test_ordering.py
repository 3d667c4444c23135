"""Tests that row numbers and ranks across range partitions match Spark's window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchcast.operators.ordering import with_row_number, with_group_rank
from tests.support import rows_of, session_settings


@pytest.fixture
def rows(spark, as_on_a_cluster):
    """Skewed rows with null groups. One group and one tie each span several of 13 partitions."""
    group = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 3 > 0, F.col("id") % 37)
    points = F.when(F.col("id") % 5 < 3, 4).otherwise(F.pmod(F.hash("id"), 9))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        yield spark.range(3_000).withColumns({"group": group, "points": points})


@pytest.mark.parametrize("within", [[], ["group"]])
def test_with_row_number_matches_window_row_number(rows, within):
    order_by = [F.desc("points"), "id"]
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy(within).orderBy(order_by))
    )
    assert rows_of(with_row_number(rows, order_by, "n", within)) == rows_of(expected_df)


@pytest.mark.parametrize("within", [[], ["group"]])
def test_with_group_rank_matches_window_rank(rows, within):
    window = Window.partitionBy(within).orderBy(F.desc("points"))
    expected_df = rows.withColumn("position", F.rank().over(window))
    assert rows_of(
        with_group_rank(rows, ["points"], "id", "position", within)
    ) == rows_of(expected_df)
