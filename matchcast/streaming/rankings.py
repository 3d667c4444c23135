"""Streaming job that maintains each team's latest rank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import team_key
from matchcast.operators.ordering import get_top_n_per_key
from matchcast.operators.ranks import filter_valid_rankings
from matchcast.sources import schemas
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.keyed_table import KeyedTable
from matchcast.sources.outputs import Outputs
from matchcast.streaming.runner import TriggerConfig, run_stream


def stream_latest_rank(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each team's latest rank and rank change into `latest_ranks`, keyed by lowercase name.

    Rankings may arrive out of order. Only a team's two most recent rankings affect the result, so
    the table stores just those, in the `listings` column, and needs no other state.
    """
    outputs = Outputs(spark, output_dir)
    table = KeyedTable(outputs, "latest_ranks", ["team"])
    rankings = Inputs(spark, source).stream(schemas.TEAM_RANKINGS, pace.files_per_batch)
    valid_rankings = filter_valid_rankings(rankings).select(
        team_key("country_full").alias("team"), "rank_date", "ranking_id", "rank"
    )

    def apply_batch(batch: DataFrame, version: int) -> None:
        if table.exists(before=version):
            existing = table.matching(batch, before=version).select(
                "team", F.inline("listings")
            )
            batch = batch.unionByName(existing)
        table.merge(_get_latest_rank_changes(batch), version)

    run_stream(table.name, valid_rankings, apply_batch, outputs, pace)
    return table.read().drop("listings")


def _get_latest_rank_changes(rankings: DataFrame) -> DataFrame:
    daily_ranks = rankings.groupBy("team", "rank_date").agg(
        F.min("ranking_id").alias("ranking_id"),
        F.min_by("rank", "ranking_id").alias("rank"),
    )
    latest_first = F.sort_array(
        F.collect_list(F.struct("rank_date", "ranking_id", "rank")), False
    )
    team_rankings = (
        get_top_n_per_key(daily_ranks, ["team"], [F.desc("rank_date")], 2)
        .groupBy("team")
        .agg(latest_first.alias("listings"))
    )
    latest = F.get("listings", 0)
    previous = F.get("listings", 1)
    return team_rankings.select(
        "team",
        latest["rank_date"].alias("rank_date"),
        latest["rank"].alias("rank"),
        previous["rank_date"].alias("previous_date"),
        previous["rank"].alias("previous_rank"),
        (previous["rank"] - latest["rank"]).alias("places_gained"),
        "listings",
    )
