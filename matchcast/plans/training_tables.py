"""Feature tables for model training and inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchcast.functions.matches import has_scores
from matchcast.operators.features import BOOSTED_FEATURES
from matchcast.operators.splits import with_holdout_flag
from matchcast.plans import datasets
from matchcast.settings import DEFAULT_AS_OF, NEURAL_SINCE
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.outputs import Outputs


def boosted_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write `boosted_features`: ten features, a recency weight and both scores per match.

    Includes matches since 2000 with a non-null home team and both scores. All eight statistics
    describe the home team, and a missing latest rank defaults to 200.
    """
    features_df = datasets.load_boosted_inputs(Inputs(spark, source)).training_rows(
        as_of
    )
    return Outputs(spark, output_dir).write("boosted_features", features_df)


def boosted_fixture_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build the boosted models' ten features for every fixture, using the training logic."""
    inputs = Inputs(spark, source)
    features_df = datasets.load_boosted_inputs(inputs).attach(
        inputs.fixtures(), "fixture_id"
    )
    return features_df.select("fixture_id", *BOOSTED_FEATURES)


def neural_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write `neural_features`: both match-day ranks, age, home advantage and scores per match.

    Includes matches since 1970 with both scores and both teams ranked as of the match date.
    """
    features_df = datasets.load_network_matches(
        Inputs(spark, source), as_of, NEURAL_SINCE
    )
    return Outputs(spark, output_dir).write("neural_features", features_df.drop("date"))


def holdout_split(spark: SparkSession, source: Source) -> DataFrame:
    """Flag a reproducible random 20% of the matches with scores as `is_test`."""
    scored_matches = Inputs(spark, source).matches().filter(has_scores())
    return with_holdout_flag(scored_matches.select("match_id"), "match_id")
