"""Batch inference jobs that use saved networks and never read the match history.

The networks are loaded from `saved_networks` in `model_dir`, falling back to the job's input.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.models.networks import (
    NetworkPair,
    load_networks,
    list_saved_versions,
    score_all_versions,
    score_networks,
)
from matchcast.models.tournament import POINTS_PER_WIN
from matchcast.operators import features, ranks
from matchcast.operators.ordering import with_group_rank
from matchcast.operators.predictions import (
    PREDICTED_SCORES,
    RAW_GOALS,
    paginate,
    render_report_text,
)
from matchcast.operators.team_stats import unpivot_by_side, is_draw, is_win
from matchcast.plans.datasets import FIXTURE_COLUMNS, load_scorable_fixtures
from matchcast.session import map_concurrently
from matchcast.settings import DEFAULT_AS_OF, SIDES
from matchcast.sources.deliveries import accepted_lines, parse_lines, rejected_lines
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.keyed_table import KeyedTable
from matchcast.sources.outputs import Outputs
from matchcast.sources.scratch import materialize

REPORT = "report"
REPORT_TEXT = "report_text"


def load_and_predict(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the fixtures with the latest networks and write the paginated `report`.

    `report_text` has the same pages as printable text with a title. Fixtures with a team that is
    unranked on `as_of` are filtered out before pagination.
    """
    inputs = Inputs(spark, source)
    networks = load_networks(inputs.networks(model_dir))
    report = write_forecast_report(
        networks, load_scorable_fixtures(inputs, as_of), Outputs(spark, output_dir)
    )
    return report.drop(*ranks.MATCH_DAY_RANK_COLUMNS, *RAW_GOALS)


def predict_from_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score raw fixture CSVs and write `reports`, with one paginated report directory per file.

    Ranks come from the delivered ranking files, and `report_files` maps each report to its source
    file. Invalid files and lines are written to `report_<kind>_quarantine`. Each run is a full
    refresh that rereads the files and overwrites all these outputs.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    networks = load_networks(inputs.networks(model_dir))
    deliveries = inputs.deliveries()
    fixture_files = deliveries.of_kind("fixtures").files
    outputs.write("report_files", fixture_files.select("file_id", "file_name"))

    def parse_and_quarantine(kind: str) -> DataFrame:
        lines = parse_lines(deliveries, kind)
        outputs.write(f"report_{kind}_quarantine", rejected_lines(lines))
        return accepted_lines(lines)

    rankings, fixtures = map_concurrently(
        spark, parse_and_quarantine, ["rankings", "fixtures"]
    ).values()
    rank_lookup = ranks.build_rank_lookup_as_of(
        rankings, as_of, first_by=["file_id", "line_no"]
    )
    keyed_fixtures = fixtures.withColumn("place", F.struct("file_id", "line_no"))
    scorable = features.network_fixture_rows(
        keyed_fixtures, rank_lookup, "place"
    ).filter("scorable")
    source_line = F.col("line_no").alias("source_line")
    scored = score_networks(networks, scorable).select(
        "file_id", source_line, "home_team", "away_team", *PREDICTED_SCORES
    )
    pages = paginate(scored, "source_line", within=["file_id"])
    reports = materialize(
        pages.select("file_id", "source_line", "page", "line_no", "line")
    )
    outputs.write_in_parts("reports", reports, "file_id", "source_line")
    return reports


def load_models(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Load every saved model version and return its predictions for each scorable fixture."""
    inputs = Inputs(spark, source)
    scored = score_all_versions(
        inputs.networks(model_dir), load_scorable_fixtures(inputs, as_of)
    )
    return scored.select("fixture_id", "model_version", *RAW_GOALS, *PREDICTED_SCORES)


def model_version_changes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Return and republish the fixtures whose prediction differs between the two latest versions.

    `published_predictions` is initialized with the older version's predictions. Only rows that are
    new or changed under the latest version are upserted.
    """
    inputs = Inputs(spark, source)
    saved_networks = inputs.networks(model_dir)
    versions = list_saved_versions(saved_networks)[-2:]
    old_cols, new_cols = (
        [f"{prefix}_{side}_score" for side in SIDES] for prefix in ("old", "new")
    )
    comparison = load_scorable_fixtures(inputs, as_of)
    for cols, version in ((old_cols, versions[0]), (new_cols, versions[-1])):
        scored = score_networks(
            load_networks(saved_networks, version), comparison
        ).drop(*RAW_GOALS)
        comparison = scored.withColumnsRenamed(
            dict(zip(PREDICTED_SCORES, cols, strict=True))
        )
    comparison = materialize(comparison.select("fixture_id", *old_cols, *new_cols))

    def select_predictions(score_cols: list[str]) -> DataFrame:
        return comparison.select("fixture_id", *score_cols).toDF(
            "fixture_id", *PREDICTED_SCORES
        )

    published = KeyedTable(
        Outputs(spark, output_dir), "published_predictions", ["fixture_id"]
    )
    if not published.exists():
        published.merge(select_predictions(old_cols))
    latest = select_predictions(new_cols)
    published.merge(latest.join(published.read(), latest.columns, "left_anti"))
    return comparison.filter(F.array(*old_cols) != F.array(*new_cols))


def predicted_standings(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the standings assuming that every scorable fixture ends as predicted.

    Teams are ranked by points, then goal difference, then goals scored. Teams tied on all three
    share a position.
    """
    inputs = Inputs(spark, source)
    networks = load_networks(inputs.networks(model_dir))
    fixtures = load_scorable_fixtures(inputs, as_of)
    scored = score_networks(
        networks, fixtures.filter(F.col("home_team") != F.col("away_team"))
    )
    results = scored.withColumnsRenamed(
        dict(zip(PREDICTED_SCORES, features.LABELS, strict=True))
    )
    totals = (
        unpivot_by_side(results)
        .groupBy("team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(is_win()).alias("wins"),
            F.count_if(is_draw()).alias("draws"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
        )
        .withColumn("points", POINTS_PER_WIN * F.col("wins") + F.col("draws"))
        .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    )
    ranked = with_group_rank(
        totals, ["points", "goal_difference", "goals_for"], "team", "position"
    )
    return ranked.drop("goal_difference")


def write_forecast_report(
    networks: NetworkPair, fixtures: DataFrame, outputs: Outputs
) -> DataFrame:
    """Score fixtures that already have network features and write `report` and `report_text`."""
    scored = score_networks(networks, fixtures).select(
        *FIXTURE_COLUMNS, *ranks.MATCH_DAY_RANK_COLUMNS, *RAW_GOALS, *PREDICTED_SCORES
    )
    report = outputs.write(REPORT, paginate(scored))
    outputs.write_text(REPORT_TEXT, render_report_text(report))
    return report
