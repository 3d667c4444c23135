"""Tests for backfilling stored ranks from backdated files. All test data is synthetic."""

from matchcast.plans import upkeep
from matchcast.sources.keyed_table import KeyedTable
from matchcast.sources.outputs import Outputs
from tests.support import (
    assert_same_rows,
    day,
    rows_of,
    count_intermediate_rows,
    write_tables,
)

HEADER = "country_full,rank_date,rank"


def make_ranking_files(*bodies):
    return [
        (n, f"{n}.csv", "rankings", f"{HEADER}\n{body}")
        for n, body in enumerate(bodies, 1)
    ]


def read_stored_ranks(spark, output_dir):
    table = KeyedTable(
        Outputs(spark, str(output_dir)), "match_ranks", ["match_id", "side"]
    )
    return set(rows_of(table.read(), "match_id", "side", "rank"))


def test_initial_run_does_not_copy_or_reread_history(spark, tmp_path, monkeypatch):
    matches = [(n, day("2020-01-01"), "Fen", "Gorm") for n in range(1, 500)]
    input_dir = write_tables(
        tmp_path / "input",
        match_results=[*matches, (0, day("2023-01-01"), "Fen", "Gorm")],
        team_rankings=[(1, "Fen", day("2019-01-01"), 9)],
        csv_files=make_ranking_files("Fen,2022-01-01,3"),
    )
    tables_read = []
    with monkeypatch.context() as patch:
        original_read = KeyedTable.read
        patch.setattr(
            KeyedTable,
            "read",
            lambda table: tables_read.append(table.name) or original_read(table),
        )
        intermediate_row_count = count_intermediate_rows(
            spark, lambda: upkeep.backfill_match_ranks(spark, input_dir, str(tmp_path))
        )
    assert intermediate_row_count < 20 and tables_read == []
    stored_ranks = read_stored_ranks(spark, tmp_path)
    assert (
        len(stored_ranks) == 1000
        and {(0, "home", 3), (1, "home", 9), (0, "away", None)} <= stored_ranks
    )


def test_backfill_handles_ties_nulls_and_duplicate_matches(
    spark, tmp_path, either_route
):
    duplicate_match = (2, day("2020-02-01"), "Fen", "Gorm")
    input_dir = write_tables(
        tmp_path / "input",
        match_results=[
            (1, day("2020-01-31"), "Fen", "Gorm"),
            duplicate_match,
            duplicate_match,
            (3, day("2020-03-01"), "Fen", "Hale"),
            (4, day("2020-04-01"), "Fen", None),
            (5, None, "Fen", "Gorm"),
            (6, day("2020-06-01"), "Isla", "fen"),
        ],
        team_rankings=[
            (1, "Fen", day("2020-01-01"), 9),
            (2, "Fen", day("2020-02-01"), 8),
            (3, "Fen", day("2020-03-01"), None),
            (4, "Gorm", day("2020-01-01"), 7),
            (5, "Isla", day("2020-01-01"), 6),
            (6, None, day("2020-01-01"), 1),
        ],
        csv_files=make_ranking_files(
            "Fen,2020-02-01,3\nFen,2020-02-01,4\nGorm,2020-02-01,NA\nIsla,2020-05-01,6",
            "Fen,2020-02-01,5\nFen,2020-04-01,2\nHale,2019-01-01,1\nIsla,,1\n,2020-01-01,1",
        ),
    )
    duplicate_changes = [(2, "home", 8, 3), (2, "away", 7, None)] * 2
    expected = [*duplicate_changes, (3, "away", None, 1), (4, "home", None, 2)]
    home_ranks = [9, 3, None, 2, None, 6]
    away_ranks = [7, None, 1, None, None, None]
    for _ in range(2):
        changes_df = upkeep.backfill_match_ranks(spark, input_dir, str(tmp_path))
        assert_same_rows(changes_df.collect(), expected)
        assert read_stored_ranks(spark, tmp_path) == {
            (match_id, side, rank)
            for side, ranks in (("home", home_ranks), ("away", away_ranks))
            for match_id, rank in enumerate(ranks, 1)
        }
