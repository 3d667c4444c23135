"""Streaming jobs that maintain match results and team statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import is_on_or_after
from matchcast.operators.feed import get_latest_messages, deduplicate_messages
from matchcast.operators.team_stats import (
    STAT_COLUMNS,
    compute_team_totals,
    with_stats_from_totals,
)
from matchcast.plans.datasets import load_recent_matches
from matchcast.settings import TEAM_STATS_SINCE
from matchcast.sources import schemas
from matchcast.sources.delivered_files import DeliveryTable
from matchcast.sources.deliveries import DeliveryStore
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.keyed_table import DELETED, KeyedTable
from matchcast.sources.outputs import Outputs
from matchcast.streaming.runner import TriggerConfig, run_stream

_COUNTED_COLUMNS = ["match_id", "home_team", "away_team", "home_score", "away_score"]


def stream_result_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest each incoming result file exactly once and return the per-file ingestion log.

    Writes to the same tables as `ingest_result_files`, so either job can resume from the other.
    """
    outputs = Outputs(spark, output_dir)
    store = DeliveryStore(outputs, "results")
    csv_files = Inputs(spark, source).stream(schemas.CSV_FILES, pace.files_per_batch)
    result_files = csv_files.filter(F.col("kind") == "results")

    def apply_batch(batch: DataFrame, _: int) -> None:
        store.load(DeliveryTable(batch))

    run_stream("results_files", result_files, apply_batch, outputs, pace)
    return store.file_log().drop("file_name")


def stream_current_results(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each match's latest message into `current_results` and delete withdrawn matches.

    An out-of-order message never overwrites a newer result or restores a deleted match, and
    duplicate deliveries are not counted in `messages`.
    """
    outputs = Outputs(spark, output_dir)
    table = KeyedTable(outputs, "current_results", ["match_id"], pace.by_match)
    feed = Inputs(spark, source).stream(schemas.RESULT_FEED, pace.files_per_batch)
    changes = get_latest_messages(deduplicate_messages(feed)).select(
        "match_id",
        "message_id",
        *schemas.RESULT_COLUMNS,
        "messages",
        F.col("withdrawn").alias(DELETED),
    )
    run_stream(table.name, changes, table.merge, outputs, pace)
    return table.read()


def stream_team_stats(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update `team_stats` as the feed adds, corrects and withdraws results.

    `counted_matches` stores each match's contribution to the totals. A batch retracts the previous
    contribution, adds the new one and rewrites only the affected teams.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    feed = inputs.stream(schemas.RESULT_FEED, pace.files_per_batch)
    counted_matches = KeyedTable(
        outputs, "counted_matches", ["match_id"], pace.by_match
    )
    stats = KeyedTable(outputs, "team_stats", ["team"])
    counted_matches.merge(
        load_recent_matches(inputs).select(_COUNTED_COLUMNS), version=0
    )
    stats.merge(
        with_stats_from_totals(compute_team_totals(counted_matches.read())), version=0
    )

    def apply_batch(messages: DataFrame, version: int) -> None:
        is_eligible = F.coalesce(
            ~F.col("withdrawn") & is_on_or_after(TEAM_STATS_SINCE), F.lit(False)
        )
        additions = messages.filter(is_eligible).select(
            *_COUNTED_COLUMNS, F.lit(1).alias("times")
        )
        retractions = counted_matches.matching(messages, before=version).withColumn(
            "times", F.lit(-1)
        )
        deltas = compute_team_totals(additions.unionByName(retractions), F.col("times"))
        updated_stats = with_stats_from_totals(stats.added_to(deltas, before=version))
        match_count = F.col("home_matches_played") + F.col("away_matches_played")
        stats.merge(updated_stats.withColumn(DELETED, match_count == 0), version)
        counted_matches.merge(
            messages.select(*_COUNTED_COLUMNS, (~is_eligible).alias(DELETED)), version
        )

    run_stream(stats.name, get_latest_messages(feed), apply_batch, outputs, pace)
    return stats.read().select("team", *STAT_COLUMNS)
