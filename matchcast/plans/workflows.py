"""Recurring end-to-end workflows: consolidate match history, retrain models, publish forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import (
    is_on_or_after,
    is_on_or_before,
    has_quality_issue,
    match_quality_issues,
)
from matchcast.functions.statistics import mse
from matchcast.models.network_training import PROGRESS, NetworkSettings, fit_networks
from matchcast.models.networks import (
    copy_missing_versions,
    load_networks,
    predict_raw_goals,
    networks_equal,
    save_networks,
    list_saved_versions,
)
from matchcast.operators import features, ranks
from matchcast.operators.feed import apply_feed
from matchcast.operators.joins import BYPASSED
from matchcast.operators.ordering import with_row_number
from matchcast.operators.predictions import render_pages
from matchcast.operators.summaries import create_small_table
from matchcast.plans import datasets
from matchcast.plans.serving import write_forecast_report
from matchcast.settings import DEFAULT_AS_OF, SAVED_NETWORKS_SINCE, SIDES
from matchcast.sources import schemas
from matchcast.sources.deliveries import (
    DeliveryStore,
    accepted_lines,
    parse_lines,
    rejected_lines,
)
from matchcast.sources.inputs import Inputs, Source, read_parquet
from matchcast.sources.keyed_table import KeyedTable
from matchcast.sources.outputs import Outputs
from matchcast.sources.scratch import materialize, materialize_measured

# Source precedence for conflicting records of the same match, highest first.
SOURCES_BY_TRUST = ["feed", "stored", "file"]

TRIAL_MONTHS = 12

_HARMLESS_PROBLEM = "no_venue_flag"

_CONTEST_COLUMNS = (
    "model string, model_version int, train_rows long, trial_rows long, "
    "home_mse double, away_mse double, live boolean"
)


def consolidate_match_history(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge stored matches, the feed and result files into a deduplicated match history.

    Records with the same date and pair of teams are duplicates, and the match is `disputed` if
    their scores conflict. The feed takes precedence, then stored matches, then files. Within a
    source, the earliest record is kept. Invalid records are written to `quarantined_listings`, and
    malformed files and lines to `results_quarantine`. The `match_results` output can be used as
    input to other jobs.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    is_invalid = has_quality_issue(as_of, besides=_HARMLESS_PROBLEM)
    merged_records = apply_feed(
        inputs.matches(), inputs.table(schemas.RESULT_FEED), examine=is_invalid
    )
    record_source = F.when(F.col("change") == "kept", "stored").otherwise("feed")
    merged_records = merged_records.withColumn("source", record_source).drop("change")
    file_records = DeliveryStore(outputs, "results").load(inputs.deliveries()).rows()
    file_records = file_records.withColumn("source", F.lit("file"))
    # Most stored matches are valid and have no feed message. Used only once, they aren't materialized.
    bypassed_records = merged_records.filter(F.col(BYPASSED)).drop(BYPASSED)
    checked_records = materialize(
        merged_records.filter(~F.col(BYPASSED))
        .drop(BYPASSED)
        .unionByName(file_records, allowMissingColumns=True)
        .withColumn(
            "problems", F.array_remove(match_quality_issues(as_of), _HARMLESS_PROBLEM)
        )
    )
    outputs.write(
        "quarantined_listings", checked_records.filter(F.size("problems") > 0)
    )
    valid_records = checked_records.filter(F.size("problems") == 0).drop("problems")
    matches = _deduplicate_matches(
        valid_records.unionByName(bypassed_records, allowMissingColumns=True)
    )
    history = KeyedTable(outputs, schemas.MATCH_RESULTS.name, ["match_id"])
    history.make_equal(_assign_missing_ids(matches).drop("file_id", "line_no"))
    return history.read().drop("match_id")


def retrain_and_promote(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train a challenger, evaluate it against the current model, and forecast with the better one.

    Uses `match_results` with the feed applied. The twelve months up to `as_of` form the validation
    set, whose predictions are written to `trial_predictions`. The challenger is trained on the
    earlier matches and promoted to `saved_networks` in the output directory only if the sum of its
    home and away MSE is lower. A retry saves no new version and reports the same comparison. If the
    training or validation set is empty, the current model stays live.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    model_path = outputs.path(schemas.SAVED_NETWORKS.name)
    copy_missing_versions(inputs.networks(model_dir), model_path)
    networks_df = read_parquet(spark, model_path, schemas.SAVED_NETWORKS)
    versions = list_saved_versions(networks_df)
    latest_model = load_networks(networks_df, versions[-1])

    train_df, validation_df = _split_train_validation(inputs, as_of)
    train_count, challenger = train_df.count(), {}
    if train_count:
        challenger = fit_networks(
            train_df, network, progress_dir=outputs.path(PROGRESS)
        ).networks
    is_retry = len(versions) > 1 and networks_equal(challenger, latest_model)
    current_version = versions[-2] if is_retry else versions[-1]
    models = {
        "current": load_networks(networks_df, current_version),
        "challenger": challenger,
    }

    predictions = validation_df.withColumns(
        {name: predict_raw_goals(model) for name, model in models.items()}
    )
    validation_count, *model_mses = (
        outputs.write("trial_predictions", predictions)
        .agg(F.count("*"), *map(_mse_per_side, models))
        .first()
    )
    should_promote = None not in model_mses[1] and sum(model_mses[1]) < sum(
        model_mses[0]
    )
    if should_promote and not is_retry:
        save_networks(spark, challenger, model_path)
    live_model = models["challenger" if should_promote else "current"]
    write_forecast_report(
        live_model, datasets.load_scorable_fixtures(inputs, as_of), outputs
    )
    comparison_rows = [
        (
            "current",
            current_version,
            train_count,
            validation_count,
            *model_mses[0],
            not should_promote,
        ),
        (
            "challenger",
            current_version + 1,
            train_count,
            validation_count,
            *model_mses[1],
            should_promote,
        ),
    ]
    return outputs.report(
        "contest", create_small_table(spark, comparison_rows, _CONTEST_COLUMNS)
    )


def publish_current_forecast(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the fixtures with the latest ranks from all three sources and return the report pages.

    The snapshot is treated as published on `as_of`. For the same date, the snapshot takes
    precedence, then the ranking files, then `team_rankings`. Writes `report`, `report_text`,
    `dropped_fixtures`, `snapshot_quarantine` and `report_rankings_quarantine`, all recomputed from
    the current inputs.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    networks = load_networks(inputs.networks(model_dir))
    parsed_lines = parse_lines(inputs.deliveries(), "rankings")
    outputs.write("report_rankings_quarantine", rejected_lines(parsed_lines))
    snapshot, incomplete_rows = ranks.snapshot_to_rankings(
        inputs.table(schemas.RANK_SNAPSHOT), as_of
    )
    outputs.write("snapshot_quarantine", incomplete_rows)

    precedence = ["origin", "position", "line"]
    all_rankings = (
        snapshot.selectExpr(*ranks.RANKING_KEY, "rank", "0", "0", "0")
        .union(
            accepted_lines(parsed_lines).selectExpr(
                *snapshot.columns, "1", "file_id", "line_no"
            )
        )
        .union(inputs.rankings().selectExpr(*snapshot.columns, "2", "ranking_id", "0"))
        .toDF(*snapshot.columns, *precedence)
    )
    rank_lookup = ranks.build_rank_lookup_as_of(
        all_rankings, as_of, first_by=precedence
    )
    fixtures = materialize(
        features.network_fixture_rows(inputs.fixtures(), rank_lookup)
    )
    dropped_fixtures = fixtures.filter(~F.col("scorable")).select(
        *datasets.FIXTURE_COLUMNS, *ranks.MATCH_DAY_RANK_COLUMNS
    )
    outputs.write("dropped_fixtures", dropped_fixtures)
    return render_pages(
        write_forecast_report(networks, fixtures.filter("scorable"), outputs)
    )


def _deduplicate_matches(records: DataFrame) -> DataFrame:
    """Keep each match's highest-precedence record, with a `listings` count and `disputed` flag."""
    home_team = F.col("home_team")
    away_team = F.col("away_team")
    is_swapped = (home_team > away_team).alias("swapped")
    canonical_score = F.when(
        home_team < away_team, _pack_scores("home_score", "away_score")
    ).otherwise(_pack_scores("away_score", "home_score"))
    precedence = (
        F.array_position(F.lit(SOURCES_BY_TRUST), F.col("source"))
        .cast("int")
        .alias("trust")
    )
    id_columns = ["match_id", "file_id", "line_no"]
    result_columns = ["home_score", "away_score", "neutral"]
    sorted_teams = [
        F.least(home_team, away_team).alias("first"),
        F.greatest(home_team, away_team).alias("second"),
    ]
    # Sort and shuffle the date and team names only in the grouping key, then restore them from it.
    return (
        records.select(
            "date",
            *sorted_teams,
            precedence,
            *id_columns,
            is_swapped,
            *result_columns,
            canonical_score.alias("goals"),
        )
        .groupBy("date", "first", "second")
        .agg(
            F.min(F.struct("trust", *id_columns, "swapped", *result_columns)).alias(
                "deciding"
            ),
            F.count("*").alias("listings"),
            (F.min("goals") != F.max("goals")).alias("disputed"),
        )
        .select("*", "deciding.*")
        .select(
            *id_columns,
            "date",
            F.when(F.col("swapped"), F.col("second"))
            .otherwise(F.col("first"))
            .alias("home_team"),
            F.when(F.col("swapped"), F.col("first"))
            .otherwise(F.col("second"))
            .alias("away_team"),
            *result_columns,
            F.element_at(F.lit(SOURCES_BY_TRUST), F.col("trust")).alias("source"),
            "listings",
            "disputed",
        )
    )


def _pack_scores(first_score: str, second_score: str) -> Column:
    return F.shiftleft(F.col(first_score).cast("long"), 32) + F.col(second_score)


def _assign_missing_ids(matches: DataFrame) -> DataFrame:
    """Assign unused IDs, descending from -1, to file-only matches. Existing IDs are preserved."""
    is_missing_id = F.isnull("match_id")
    is_negative_id = F.col("match_id") < 0
    matches, counts = materialize_measured(
        matches, waiting=F.count_if(is_missing_id), taken=F.count_if(is_negative_id)
    )
    unassigned = with_row_number(
        matches.filter(is_missing_id).drop("match_id"), ["file_id", "line_no"], "place"
    )
    if counts["taken"]:
        candidate_ids = matches.sparkSession.range(
            -counts["waiting"] - counts["taken"], 0
        ).toDF("match_id")
        unused_ids = candidate_ids.join(
            matches.filter(is_negative_id), "match_id", "left_anti"
        )
        assigned = unassigned.join(
            with_row_number(unused_ids, [F.desc("match_id")], "place"), "place"
        )
    else:
        assigned = unassigned.withColumn("match_id", -F.col("place"))
    return matches.filter(~is_missing_id).unionByName(assigned.drop("place"))


def _split_train_validation(inputs: Inputs, as_of: date) -> tuple[DataFrame, DataFrame]:
    stored_matches = inputs.matches()
    feed = inputs.table(schemas.RESULT_FEED)
    history = apply_feed(stored_matches, feed).filter(
        is_on_or_after(SAVED_NETWORKS_SINCE) & is_on_or_before(as_of)
    )
    all_records = stored_matches.unionByName(feed, allowMissingColumns=True)
    ranked_matches = features.ranked_results(
        history, datasets.rank_history(inputs), teams_like=all_records
    )
    features_df = features.with_match_inputs(ranked_matches, as_of)
    features_df = materialize(
        features_df.select(
            "match_id", "date", *features.NETWORK_INPUTS, *features.LABELS
        )
    )
    is_validation = F.col("date") > F.add_months(F.lit(as_of), -TRIAL_MONTHS)
    return features_df.filter(~is_validation), features_df.filter(is_validation)


def _mse_per_side(model: str) -> Column:
    return F.array(
        *[mse(F.col(f"{side}_score"), F.col(f"{model}.raw_{side}")) for side in SIDES]
    )
