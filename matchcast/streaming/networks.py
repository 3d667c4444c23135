"""Streaming jobs for neural network features, inference and monitoring.

Rankings and models are read once per run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import is_on_or_after, has_scores
from matchcast.functions.statistics import squared_error
from matchcast.models.networks import load_networks, list_saved_versions, score_networks
from matchcast.operators import features, ranks
from matchcast.operators.feed import get_latest_messages, deduplicate_messages
from matchcast.operators.predictions import PREDICTED_SCORES, RAW_GOALS
from matchcast.plans.datasets import FIXTURE_COLUMNS, rank_history
from matchcast.settings import DEFAULT_AS_OF, NEURAL_SINCE, SIDES
from matchcast.sources import schemas
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.keyed_table import DELETED, KeyedTable
from matchcast.sources.outputs import Outputs
from matchcast.streaming.runner import BatchTable, TriggerConfig, run_stream


def stream_neural_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join each result to the ranks as of its match date and upsert into `live_neural_features`.

    A withdrawal, or a correction that makes a match ineligible, deletes the match's row.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    feed = inputs.stream(schemas.RESULT_FEED, pace.files_per_batch)
    history = rank_history(inputs)
    table = KeyedTable(outputs, "live_neural_features", ["match_id"])

    def apply_batch(messages: DataFrame, version: int) -> None:
        rows = features.with_match_inputs(
            ranks.with_match_day_ranks(messages, history), as_of
        )
        is_valid_result = (
            ~F.col("withdrawn") & is_on_or_after(NEURAL_SINCE) & has_scores()
        )
        should_delete = ~(is_valid_result & ranks.both_ranked())
        columns = ["match_id", *features.NETWORK_INPUTS, *features.LABELS]
        table.merge(rows.select(*columns, should_delete.alias(DELETED)), version)

    run_stream(table.name, get_latest_messages(feed), apply_batch, outputs, pace)
    return table.read()


def stream_fixture_scoring(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming fixtures with the latest networks and append them to `scored_fixtures`.

    Fixtures with a team that is unranked on `as_of` are written to `unscorable_fixtures`.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    fixtures = inputs.stream(schemas.FIXTURES, pace.files_per_batch)
    saved_networks = inputs.networks(model_dir)
    model_version = list_saved_versions(saved_networks)[-1]
    networks = load_networks(saved_networks, model_version)
    rank_lookup = ranks.build_rank_lookup_as_of(inputs.rankings(), as_of)
    scored_table = BatchTable(outputs, "scored_fixtures")
    unscorable_table = BatchTable(outputs, "unscorable_fixtures")

    def apply_batch(batch: DataFrame, version: int) -> None:
        rows = features.network_fixture_rows(batch, rank_lookup)
        predictions = score_networks(networks, rows.filter("scorable")).select(
            *FIXTURE_COLUMNS,
            F.lit(model_version).alias("model_version"),
            *RAW_GOALS,
            *PREDICTED_SCORES,
        )
        scored_table.append(predictions, version)
        unscorable = rows.filter(~F.col("scorable")).select(
            *FIXTURE_COLUMNS, *ranks.MATCH_DAY_RANK_COLUMNS
        )
        unscorable_table.append(unscorable, version)

    run_stream("scored_fixtures", fixtures, apply_batch, outputs, pace)
    return scored_table.read()


def stream_error_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the latest networks' weekly MSE in `weekly_errors` to show when retraining is due.

    Each result message for a ranked match, including corrections, is counted once in the week it
    was sent.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    feed = inputs.stream(schemas.RESULT_FEED, pace.files_per_batch)
    networks = load_networks(inputs.networks(model_dir))
    history = rank_history(inputs)
    table = KeyedTable(outputs, "weekly_errors", ["week_start"])
    errors = {
        side: squared_error(F.col(f"{side}_score"), F.col(f"raw_{side}"))
        for side in SIDES
    }
    mse_columns = {
        f"{side}_mse": F.col(f"{side}_squares") / F.col("messages") for side in SIDES
    }

    def apply_batch(messages: DataFrame, version: int) -> None:
        ranked = features.ranked_results(messages, history, "message_id")
        weekly_totals = (
            score_networks(networks, features.with_match_inputs(ranked, as_of))
            .groupBy(F.trunc(F.col("sent_at").cast("date"), "week").alias("week_start"))
            .agg(
                F.count("*").alias("messages"),
                *[
                    F.sum(error).alias(f"{side}_squares")
                    for side, error in errors.items()
                ],
            )
        )
        table.merge(
            table.added_to(weekly_totals, before=version).withColumns(mse_columns),
            version,
        )

    result_messages = deduplicate_messages(
        feed.filter(~F.col("withdrawn") & has_scores())
    )
    run_stream(table.name, result_messages, apply_batch, outputs, pace)
    return table.read().select("week_start", "messages", *mse_columns)
