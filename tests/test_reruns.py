"""Tests for the output and idempotency of jobs that write tables."""

import csv
from datetime import datetime

import pytest

from matchcast.plans import (
    ingestion,
    quality,
    rankings,
    serving,
    training_tables,
    upkeep,
    workflows,
)
from matchcast.plans.steps import attach_predictions, write_predictions
from matchcast.sources.inputs import Inputs
from matchcast.sources.keyed_table import KeyedTable
from matchcast.sources.outputs import Outputs
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, day, rows_of, write_tables


def stored(spark, output_dir, table_name, key_cols):
    return KeyedTable(Outputs(spark, str(output_dir)), table_name, key_cols).read()


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_result_files,
        ingestion.ingest_fixture_files,
        rankings.rank_validity_periods,
        training_tables.boosted_features,
        training_tables.neural_features,
        serving.load_and_predict,
        upkeep.merge_result_feed,
        upkeep.merge_rank_snapshot,
    ],
)
def test_job_is_idempotent(spark, awkward, tmp_path, job):
    first_run = rows_of(job(spark, awkward, str(tmp_path)))
    assert first_run and rows_of(job(spark, awkward, str(tmp_path))) == first_run


def test_union_of_clean_and_quarantined_matches_equals_input(spark, awkward, tmp_path):
    problems_df = quality.validate_results(spark, awkward, str(tmp_path))
    clean_df, quarantined_df, counts_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("clean_matches", "quarantined_matches", "problem_counts")
    )
    history_df = spark.read.parquet(f"{awkward}/match_results.parquet")
    assert rows_of(clean_df.union(quarantined_df.drop("problems"))) == rows_of(
        history_df
    )
    assert rows_of(counts_df) == rows_of(problems_df.groupBy("problem").count())


def test_incomplete_snapshot_rows_are_quarantined(spark, awkward, tmp_path):
    upkeep.merge_rank_snapshot(spark, awkward, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "snapshot_quarantine")).drop(
        "reason"
    )
    incomplete_rows = [
        row for row in generate_edge_case_tables()["rank_snapshot"] if None in row
    ]
    assert_same_rows(quarantined_df.collect(), incomplete_rows)


def test_backfill_updates_stored_ranks_once(spark, awkward, tmp_path):
    changes = upkeep.backfill_match_ranks(spark, awkward, str(tmp_path)).collect()
    assert_same_rows(
        upkeep.backfill_match_ranks(spark, awkward, str(tmp_path)).collect(), changes
    )
    change_dirs = sorted((tmp_path / "match_ranks").glob("*-changes"))
    assert changes and [
        spark.read.parquet(str(path)).count() for path in change_dirs
    ] == [len(changes), 0]
    expected = {
        (match.match_id, side): match[f"{side}_team_rank"]
        for match in rankings.asof_rank(spark, awkward).collect()
        for side in ("home", "away")
    } | {(change.match_id, change.side): change.new_rank for change in changes}
    ranks_df = stored(spark, tmp_path, "match_ranks", ["match_id", "side"])
    assert rows_of(ranks_df, "match_id", "side", "rank") == sorted(
        (*key, rank) for key, rank in expected.items()
    )


def test_rescoring_publishes_predictions_from_current_model_version(
    spark, awkward, tmp_path
):
    current_df = attach_predictions(spark, awkward).drop("home_team", "away_team")
    for _ in range(2):
        assert not serving.model_version_changes(
            spark, awkward, str(tmp_path)
        ).isEmpty()
        published_df = stored(spark, tmp_path, "published_predictions", ["fixture_id"])
        assert rows_of(published_df) == rows_of(current_df)


def test_single_model_version_produces_no_changes(spark, awkward, tmp_path):
    units = Inputs(spark, awkward).networks().filter("model_version = 5").collect()
    model_dir = write_tables(tmp_path, saved_networks=units)
    assert serving.model_version_changes(spark, awkward, model_dir=model_dir).isEmpty()


def test_reports_are_partitioned_by_fixture_file(spark, awkward, tmp_path):
    for _ in range(2):
        reports_df = serving.predict_from_files(spark, awkward, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "reports"))
    assert rows_of(written_df, *reports_df.columns) == rows_of(reports_df) != []
    partition_dirs = list((tmp_path / "reports").glob("file_id=*"))
    assert len(partition_dirs) == reports_df.select("file_id").distinct().count()


def test_reports_reflect_corrected_and_removed_files(spark, tmp_path):
    rankings_csv = "country_full,rank_date,rank\nA,2024-01-01,1\nB,2024-01-01,9"
    rankings_file = (1, "ranks.csv", "rankings", rankings_csv)
    networks = generate_edge_case_tables()["saved_networks"]
    output_dir = tmp_path / "out"

    def run_job(run_name, *file_contents):
        files = [
            (n, f"{n}.csv", "fixtures", f"home_team,away_team\n{b}")
            for n, b in file_contents
        ]
        source = write_tables(
            tmp_path / run_name,
            csv_files=[rankings_file, *files],
            saved_networks=networks,
        )
        reports = rows_of(
            serving.predict_from_files(spark, source, str(output_dir)),
            "file_id",
            "line",
        )
        rejected_count = spark.read.parquet(
            str(output_dir / "report_fixtures_quarantine")
        ).count()
        return [(file_id, line[:6]) for file_id, line in reports], rejected_count

    assert run_job("first", (2, "A,B\nA"), (3, "A,A")) == (
        [(2, "A vs B"), (3, "A vs A")],
        1,
    )
    assert run_job("second", (2, "B,A")) == ([(2, "B vs A")], 0)
    assert [path.name for path in (output_dir / "reports").glob("file_id=*")] == [
        "file_id=2"
    ]


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (upkeep.merge_result_feed, "match_history", ["match_id"]),
        (upkeep.backfill_match_ranks, "match_ranks", ["match_id", "side"]),
        (workflows.consolidate_match_history, "match_results", ["match_id"]),
    ],
)
def test_incremental_runs_match_single_full_run(spark, tmp_path, job, table, key):
    for batch_index in range(3):
        batch = {
            name: rows[batch_index::3]
            for name, rows in generate_edge_case_tables().items()
        }
        source = write_tables(tmp_path / "input", **batch)
        incremental_rows = rows_of(job(spark, source, str(tmp_path / "stepwise")))
    assert (
        incremental_rows == rows_of(job(spark, source, str(tmp_path / "at once"))) != []
    )
    tables = [
        rows_of(stored(spark, tmp_path / run, table, key))
        for run in ("stepwise", "at once")
    ]
    assert tables[0] == tables[1]


def test_upsert_after_delete_updates_original_match(spark, tmp_path):
    match = (day("2024-01-01"), "Fen", "Gorm", 1, 0, False)

    def merge_batch(**new_rows):
        source = write_tables(tmp_path, **new_rows)
        history_df = upkeep.merge_result_feed(spark, source, str(tmp_path / "out"))
        return rows_of(history_df, "match_id", "tournament", "change")

    delete_event = (1, 7, datetime(2024, 1, 2), True)
    upsert_event = (2, 7, datetime(2024, 1, 3), False)
    assert (
        merge_batch(match_results=[(7, *match, "Cup")], result_feed=[delete_event])
        == []
    )
    assert merge_batch(
        match_results=[(8, *match, "League")], result_feed=[(*upsert_event, *match)]
    ) == [
        (7, "Cup", "updated"),
        (8, "League", "kept"),
    ]


def test_predictions_round_trip_through_csv(spark, sample, tmp_path):
    predictions_df = write_predictions(spark, sample, str(tmp_path))
    records = []
    for part_file in sorted((tmp_path / "predictions.csv").glob("part-*")):
        header, *rows = csv.reader(part_file.read_text().splitlines())
        assert header == predictions_df.columns
        records += rows
    assert records == [list(map(str, row)) for row in rows_of(predictions_df)] != []
