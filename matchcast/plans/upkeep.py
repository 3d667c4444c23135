"""Maintenance jobs that incrementally update stored tables.

On its first run, each job loads its input into a `KeyedTable` in the output directory. Later runs
write only the changes. All jobs are idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators import ranks
from matchcast.operators.asof import AsOfLookup
from matchcast.operators.feed import apply_feed
from matchcast.operators.joins import Lookup, sparse_join
from matchcast.operators.team_stats import unpivot_by_side
from matchcast.plans import datasets
from matchcast.settings import DEFAULT_AS_OF
from matchcast.sources import schemas
from matchcast.sources.deliveries import DeliveryStore
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.keyed_table import KeyedTable
from matchcast.sources.outputs import Outputs
from matchcast.sources.scratch import materialize

_SIDE_COLUMNS = ["match_id", "side", "team", "date"]


def merge_result_feed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the stored `match_history` and return it.

    The latest message for a match overwrites its date, teams, scores and venue flag. Other columns,
    such as the tournament, are preserved. `change` is 'kept', 'updated' or 'inserted' relative to
    `match_results`. Each run requires the full history and the full feed, and the result depends
    only on those inputs.
    """
    inputs = Inputs(spark, source)
    history = KeyedTable(Outputs(spark, output_dir), "match_history", ["match_id"])
    schema = schemas.MATCH_RESULTS.extended(tournament="string")
    matches = inputs.table(schema.whole())
    feed = inputs.table(schemas.RESULT_FEED)
    if is_initial_load := not history.exists():
        history.merge(matches.withColumn("change", F.lit("kept")))
    history.make_equal(
        apply_feed(matches, feed), among=feed if is_initial_load else None
    )
    return history.read().select(*schema.columns, "change")


def merge_rank_snapshot(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert an undated rank snapshot into the stored `rank_history`, using `as_of` as its date.

    Duplicate teams keep their best rank. Rows with a null team or rank are written to
    `snapshot_quarantine`. `change` is 'kept', 'updated' or 'inserted'. Rankings added to
    `team_rankings` since the last run are also inserted.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    snapshot, incomplete_rows = ranks.snapshot_to_rankings(
        inputs.table(schemas.RANK_SNAPSHOT), as_of
    )
    history = KeyedTable(outputs, "rank_history", ranks.RANKING_KEY)
    new_rankings = ranks.publications(inputs.rankings()).withColumn(
        "change", F.lit("kept")
    )
    if history.exists():
        new_rankings = new_rankings.join(history.read(), ranks.RANKING_KEY, "left_anti")
    history.merge(new_rankings)

    outputs.write("snapshot_quarantine", incomplete_rows)
    same_day_ranks = history.read().filter(F.col("rank_date") == F.lit(as_of))
    joined = snapshot.join(
        same_day_ranks.withColumnRenamed("rank", "stored_rank"),
        ranks.RANKING_KEY,
        "left",
    )
    change_type = F.when(F.col("change").isNull(), "inserted").otherwise("updated")
    upserts = joined.filter(~F.col("rank").eqNullSafe(F.col("stored_rank")))
    history.merge(upserts.withColumn("change", change_type).drop("stored_rank"))
    return history.read()


def backfill_match_ranks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored `match_ranks` from backdated ranking files and return the changes.

    A delivered rank overrides a published rank for the same team and date. `rank_changes` compares
    the published ranks with the ranks after applying all files loaded so far, so neither it nor the
    stored ranks depend on earlier runs. The rank lookup is repeated only for matches on or after a
    team's first delivered ranking.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    delivered_rankings = (
        DeliveryStore(outputs, "rankings").load(inputs.deliveries()).rows()
    )
    key_columns = ["match_id", "side"]
    target_table = KeyedTable(outputs, "match_ranks", key_columns)
    sides = unpivot_by_side(inputs.matches(), "match_id", "date")
    published_lookup = datasets.rank_history(inputs)
    published_ranks = _with_rank(sides, published_lookup)
    if is_initial_load := not target_table.exists():
        target_table.merge(published_ranks)

    stale_ranks = materialize(
        _find_stale_ranks(sides, published_lookup, delivered_rankings)
    )
    changes = outputs.write(
        "rank_changes",
        stale_ranks.select(*key_columns, F.col("rank").alias("old_rank"), "new_rank"),
    )
    # After an initial load only the stale rows need updating. An existing table may differ anywhere.
    candidates = (
        stale_ranks.drop("new_rank")
        if is_initial_load
        else materialize(published_ranks)
    )
    corrections = changes.select(*key_columns, F.struct("new_rank").alias("correction"))
    corrected_rank = F.nvl2("correction", F.col("correction.new_rank"), F.col("rank"))
    updated_rows = sparse_join(candidates, corrections, key_columns).withColumn(
        "rank", corrected_rank
    )
    target_table.make_equal(
        updated_rows.drop("correction"),
        replacing=candidates if is_initial_load else None,
    )
    return changes


def _find_stale_ranks(
    sides: DataFrame, published_lookup: AsOfLookup, delivered_rankings: DataFrame
) -> DataFrame:
    """Return the sides whose published `rank` is superseded by a different delivered `new_rank`."""
    first_dates = delivered_rankings.groupBy("country_full").agg(
        F.min("rank_date").alias("since")
    )
    first_date_lookup = Lookup.of(first_dates)
    delivered_lookup = ranks.rank_history(
        ranks.publications(delivered_rankings, F.struct("file_id", "line_no"))
    )

    # The global lower bound on the date is pushed down to the scan, which can skip older matches.
    recent_sides = sides.filter(delivered_lookup.has_begun("date"))
    affected_sides = first_date_lookup.attach(
        recent_sides, {"country_full": "team"}, "match_id", "inner"
    )
    affected_sides = affected_sides.filter(F.col("date") >= F.col("since")).select(
        *_SIDE_COLUMNS
    )
    aliases = {"rank": "new_rank", "rank_date": "new_date"}
    with_new_rank = delivered_lookup.attach(
        affected_sides, "team", "date", "match_id", aliases
    )
    with_both_ranks = _with_rank(
        with_new_rank, published_lookup, "rank_date", *aliases.values()
    )

    is_superseded = F.col("rank_date").isNull() | (
        F.col("new_date") >= F.col("rank_date")
    )
    rank_changed = ~F.col("new_rank").eqNullSafe(F.col("rank"))
    return with_both_ranks.filter(is_superseded & rank_changed).drop(
        "rank_date", "new_date"
    )


def _with_rank(
    sides: DataFrame, rank_lookup: AsOfLookup, *extra_columns: str
) -> DataFrame:
    ranked_sides = rank_lookup.attach(sides, "team", "date", "match_id", names={})
    return ranked_sides.select(*_SIDE_COLUMNS, "rank", *extra_columns)
