"""Prediction league reports: entrant error metrics, leaderboards and comparison with the networks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import has_scores
from matchcast.operators import tips
from matchcast.operators.features import LABELS
from matchcast.operators.ordering import with_group_rank
from matchcast.operators.predictions import PREDICTED_SCORES, compute_errors_per_side
from matchcast.plans.evaluation import score_neural
from matchcast.settings import DEFAULT_AS_OF, SIDES
from matchcast.sources.inputs import Inputs, Source


def tip_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the model error metrics per entrant and side, including late and resubmitted tips."""
    inputs = Inputs(spark, source)
    results = inputs.matches().filter(has_scores()).select("match_id", *LABELS)
    joined_df = tips.with_results(tips.filter_complete_tips(inputs.tips()), results)
    predictions_df = joined_df.withColumnsRenamed(
        {f"{side}_goals": f"raw_{side}" for side in SIDES}
    )
    return compute_errors_per_side(predictions_df, "entrant_id", count_as="tips")


def league_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each league's entrants by exact scores, then correct outcomes. Ties share a rank.

    For each match, only the entrant's latest tip submitted before the match date counts.
    """
    inputs = Inputs(spark, source)
    results = inputs.matches().filter(has_scores()).select("match_id", "date", *LABELS)
    entrant_totals = (
        tips.get_latest_valid_tips(inputs.tips(), results)
        .groupBy("league_id", "entrant_id")
        .agg(
            F.count("*").alias("tips"),
            tips.hits(*tips.round_tip_scores()).alias("hits"),
        )
        .select("league_id", "entrant_id", "tips", "hits.*")
    )
    order_cols = ["exact_scores", "right_outcomes"]
    return with_group_rank(
        entrant_totals, order_cols, "entrant_id", "position", within=["league_id"]
    )


def model_versus_entrants(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Count, per league, the entrants that the current networks beat, tie with or lose to.

    Each comparison uses only the matches for which that entrant submitted a valid tip.
    """
    results = score_neural(spark, source, as_of, model_dir).select(
        "match_id", "date", *LABELS, *PREDICTED_SCORES
    )
    comparison_df = (
        tips.get_latest_valid_tips(Inputs(spark, source).tips(), results)
        .groupBy("league_id", "entrant_id")
        .agg(
            tips.hits(*map(F.col, PREDICTED_SCORES)).alias("model"),
            tips.hits(*tips.round_tip_scores()).alias("entrant"),
        )
    )
    model_hits = F.col("model")
    entrant_hits = F.col("entrant")
    return comparison_df.groupBy("league_id").agg(
        F.count("*").alias("entrants"),
        F.count_if(model_hits > entrant_hits).alias("model_ahead"),
        F.count_if(model_hits == entrant_hits).alias("level"),
        F.count_if(model_hits < entrant_hits).alias("model_behind"),
    )
