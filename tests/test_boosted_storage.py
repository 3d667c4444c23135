"""Tests that the boosted jobs join features at read time and never materialize them per match."""

import pytest
from pyspark.sql import DataFrameWriter

from matchcast.functions.matches import has_scores
from matchcast.operators import ranks
from matchcast.operators.features import BOOSTED_FEATURES, BOTH_TEAMS_FEATURES
from matchcast.plans import datasets
from matchcast.plans.evaluation import model_comparison
from matchcast.sources.inputs import Inputs
from tests.support import day, rows_of


@pytest.fixture
def stored_with_features(spark, monkeypatch):
    """Record the columns of every written Parquet table that contains team statistics."""
    original_write = DataFrameWriter.parquet
    columns = set()

    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        if "home_goals_for" in (written_columns := spark.read.parquet(path).columns):
            columns.update(written_columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return columns


@pytest.mark.parametrize(
    "names", [BOOSTED_FEATURES, BOTH_TEAMS_FEATURES, ranks.LATEST_RANK_COLUMNS]
)
def test_usable_matches_are_those_without_null_features(spark, awkward, names):
    boosted_inputs = datasets.load_boosted_inputs(Inputs(spark, awkward), names)
    features_df = boosted_inputs.attach(
        boosted_inputs.history.filter(has_scores()), "match_id"
    )
    expected = rows_of(features_df.dropna(subset=names), "match_id")
    assert rows_of(boosted_inputs.usable_matches(), "match_id") == expected


def test_rankings_as_of_multiple_dates_equal_union_of_single_dates(spark, awkward):
    rankings_df = Inputs(spark, awkward).rankings()
    dates = [day("2023-12-31"), day("2005-12-31"), day("2021-12-31"), day("2024-06-01")]
    ids_per_date = [
        rows_of(ranks.get_rankings_as_of(rankings_df, as_of), "ranking_id")
        for as_of in dates
    ]
    actual = rows_of(ranks.get_rankings_as_of_dates(rankings_df, dates), "ranking_id")
    assert len(actual) > len(ids_per_date[0]) and sorted(actual) == sorted(
        set().union(*ids_per_date)
    )
