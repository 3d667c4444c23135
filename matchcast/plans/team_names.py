"""Detect, diagnose and repair team names that fail to join to the rankings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import team_key
from matchcast.operators import ranks
from matchcast.operators.joins import Lookup
from matchcast.operators.names import MAX_EDITS, find_nearest_names
from matchcast.operators.renames import detect_renames
from matchcast.plans.diagnostics import compute_coverage_by_year
from matchcast.session import run_concurrently
from matchcast.settings import DEFAULT_AS_OF
from matchcast.sources import schemas
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.outputs import Outputs
from matchcast.sources.scratch import materialize

_NAME_COLUMNS = (
    (schemas.MATCH_RESULTS, ["home_team", "away_team"]),
    (schemas.FIXTURES, ["home_team", "away_team"]),
    (schemas.TEAM_RANKINGS, ["country_full"]),
)


def unmatched_team_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return match and fixture team names missing from the rankings, with usage counts."""
    inputs = Inputs(spark, source)
    ranked_names = _get_ranked_names(inputs)
    join_keys = ranked_names.select(team_key("team").alias("key")).distinct()
    return (
        _count_name_usage(inputs)
        .join(ranked_names, "team", "left_anti")
        .join(join_keys, team_key("team") == F.col("key"), "left")
        .withColumn("found_in_lower_case", F.col("key").isNotNull())
        .drop("key")
    )


def team_name_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the closest ranked name, within an edit distance of two, for each unmatched name.

    Correcting these names recovers matches that the networks would otherwise drop.
    """
    return _suggest_names(Inputs(spark, source), MAX_EDITS)


def renamed_team_links(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Link the former and current names of renamed teams, even when the names are dissimilar.

    Two names are linked when one stops appearing and the other starts in the same home city, and
    the rankings up to `as_of` do not contradict the link. Map `former_name` to `current_name` to
    merge the histories.
    """
    inputs = Inputs(spark, source)
    rankings = inputs.rankings(confederation="string", total_points="double")
    return detect_renames(
        inputs.matches(city="string"), ranks.filter_published_until(rankings, as_of)
    )


def repair_team_names(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    max_edits: int = 1,
) -> DataFrame:
    """Write matches, rankings and fixtures with canonical team names, and report rank coverage.

    Unmatched names are replaced by their suggestion within `max_edits`, and former names by the
    current name. All replacements are written to `name_changes`. The `repaired` directory can be
    used as input to other jobs. Returns the yearly count of matches with both teams ranked, before
    and after the repair.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    suggestions, rename_links = run_concurrently(
        spark,
        lambda: _suggest_names(inputs, max_edits).filter(
            F.col("distance") <= max_edits
        ),
        lambda: renamed_team_links(spark, source, as_of),
    )
    renames = Lookup.of(
        rename_links.select("former_name", "current_name").toDF("name", "replacement")
    )
    spelling_fixes = suggestions.join(
        renames.table, F.col("team") == F.col("name"), "left_anti"
    )
    spelling_fixes = _replace_names(spelling_fixes, ["suggestion"], renames, "team")
    name_changes = renames.table.union(spelling_fixes.select("team", "suggestion"))
    name_changes = Lookup.of(outputs.write("name_changes", name_changes))

    repaired_outputs = Outputs(spark, outputs.path("repaired"))
    for schema, columns in _NAME_COLUMNS:
        table = inputs.table(schema.whole())
        repaired_outputs.write(
            schema.name,
            _replace_names(table, columns, name_changes, schema.position_id),
        )

    return _count_recovered_matches(
        inputs, Inputs(spark, repaired_outputs.folder), name_changes, renames
    )


def _suggest_names(inputs: Inputs, max_edits: int) -> DataFrame:
    ranked_names = materialize(_get_ranked_names(inputs))
    unmatched_names = materialize(
        _count_name_usage(inputs).select("team").join(ranked_names, "team", "left_anti")
    )
    return find_nearest_names(
        unmatched_names, ranked_names.withColumnRenamed("team", "suggestion"), max_edits
    )


def _count_recovered_matches(
    inputs: Inputs, repaired_inputs: Inputs, name_changes: Lookup, renames: Lookup
) -> DataFrame:
    """Count matches per year with both teams ranked, before and after applying `name_changes`.

    The rank lookup is repeated only for matches where a team name was replaced or inherited the
    ranking records of a former name. Misspelled names have no ranking records to inherit.
    """
    affected_names = (
        name_changes.table.select("name")
        .union(renames.table.select("replacement"))
        .distinct()
    )
    affected_lookup = Lookup.of(affected_names.withColumn("affected", F.lit(True)))
    team_columns = ["home_team", "away_team"]
    matches = inputs.matches().withColumn("touched", F.lit(False))
    for column in team_columns:
        flagged = affected_lookup.attach(matches, {"name": column}, "match_id")
        matches = flagged.withColumn("touched", F.coalesce("affected", "touched")).drop(
            "affected"
        )

    coverage_before = compute_coverage_by_year(matches, inputs, "touched").select(
        "year",
        "matches",
        F.col("both_ranked").alias("ranked_before"),
        F.when(~F.col("touched"), F.col("both_ranked")).alias("ranked_after"),
    )
    repaired_matches = _replace_names(
        matches.filter("touched"), team_columns, name_changes, "match_id"
    )
    coverage_after = compute_coverage_by_year(
        materialize(repaired_matches), repaired_inputs
    ).select("year", F.col("both_ranked").alias("ranked_after"))
    totals = [F.sum(name).alias(name) for name in coverage_before.drop("year").columns]
    return (
        coverage_before.unionByName(coverage_after, allowMissingColumns=True)
        .groupBy("year")
        .agg(*totals)
    )


def _replace_names(
    rows: DataFrame, columns: list[str], name_changes: Lookup, row_id: str
) -> DataFrame:
    for column in columns:
        joined = name_changes.attach(rows, {"name": column}, row_id)
        rows = joined.withColumn(column, F.coalesce("replacement", column)).drop(
            "replacement"
        )
    return rows


def _get_ranked_names(inputs: Inputs) -> DataFrame:
    return (
        inputs.rankings()
        .select(F.col("country_full").alias("team"))
        .dropna()
        .distinct()
    )


def _count_name_usage(inputs: Inputs) -> DataFrame:
    team = F.explode(F.array("home_team", "away_team")).alias("team")
    match_teams = inputs.matches().select(team, F.lit(True).alias("in_match"))
    fixture_teams = inputs.fixtures().select(team, F.lit(False).alias("in_match"))
    return (
        match_teams.unionByName(fixture_teams)
        .dropna()
        .groupBy("team")
        .agg(
            F.count_if("in_match").alias("match_uses"),
            F.count_if(~F.col("in_match")).alias("fixture_uses"),
        )
    )
