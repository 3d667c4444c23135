"""A stream's final table does not depend on arrival order, batching, restarts or crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from matchcast.catalog import JOBS
from matchcast.sources import deliveries, keyed_table
from matchcast.sources.keyed_table import KeyedTable
from matchcast.sources.outputs import Outputs, write_table
from matchcast.streaming import final_tables_sql, runner
from matchcast.streaming.networks import stream_fixture_scoring
from matchcast.streaming.rankings import stream_latest_rank
from matchcast.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    rows_of,
    write_tables,
)

STREAM_INPUT_TABLES = {
    "stream_result_files": ["csv_files"],
    "stream_current_results": ["result_feed"],
    "stream_team_stats": ["result_feed"],
    "stream_latest_rank": ["team_rankings"],
    "stream_neural_features": ["result_feed"],
    "stream_fixture_scoring": ["fixtures"],
    "stream_error_monitor": ["result_feed"],
    "stream_tip_settlement": ["league_tips", "result_feed"],
}


def crash_after_writing(table, location, partition_by=None):
    write_table(table, location, partition_by)
    raise ConnectionError("lost the cluster")


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_stream_handles_out_of_order_data_restarts_and_crash(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=1)
    input_dir = tmp_path / "input"
    streamed_tables = {table: tables.pop(table) for table in STREAM_INPUT_TABLES[name]}
    write_tables(input_dir, **tables)
    for table, rows in streamed_tables.items():
        random.Random(2).shuffle(rows)
        (input_dir / f"{table}.parquet").mkdir()

    def write_batch(batch_index):
        write_tables(
            input_dir,
            **{table: rows[batch_index::3] for table, rows in streamed_tables.items()},
        )

    def run_stream():
        return JOBS[name](
            spark,
            str(input_dir),
            str(tmp_path / "out"),
            pace=TriggerConfig(files_per_batch=1),
        )

    def assert_matches_reference(table):
        assert_matches_sql(table, input_dir, getattr(final_tables_sql, name.upper()))

    assert run_stream().isEmpty() or name == "stream_team_stats"
    write_batch(0)
    assert_matches_reference(run_stream())
    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the"
    ):
        for module in (deliveries, keyed_table, runner):
            patch.setattr(module, "write_table", crash_after_writing)
        run_stream()
    write_batch(2)
    assert_matches_reference(run_stream())


@pytest.mark.parametrize("name", ["stream_team_stats", "stream_tip_settlement"])
def test_single_message_batch_scans_only_its_partition(
    spark, tmp_path, monkeypatch, name
):
    def make_message(message_id, match_id, home_score):
        match = (day("2024-03-01"), "Fen", "Gorm", home_score, 0, False)
        return (message_id, match_id, datetime(2024, 3, 2), False, *match)

    input_dir = write_tables(
        tmp_path,
        match_results=[(n, day("2024-03-01"), "Fen", "Gorm", 0, 0) for n in range(50)],
        league_tips=[(n, 1, 1, n, datetime(2024, 1, 1), 2.0, 0.0) for n in range(50)],
        result_feed=[make_message(n, n, 1) for n in range(50)],
    )
    run_stream = partial(
        JOBS[name],
        spark,
        input_dir,
        f"{input_dir}/out",
        TriggerConfig(matches_per_partition=10),
    )
    run_stream()
    write_tables(input_dir, result_feed=[make_message(50, 23, 2)])
    original_scan = KeyedTable._scan
    scanned_partitions = set()

    def spy_on_scan(table, folders):
        df = original_scan(table, folders)
        if spark.streams.active and table.name != "team_stats":
            scanned_partitions.update(
                location.split("/")[-2] for location in df.inputFiles()
            )
        return df

    monkeypatch.setattr(KeyedTable, "_scan", spy_on_scan)
    assert_matches_sql(run_stream(), input_dir, getattr(final_tables_sql, name.upper()))
    assert scanned_partitions == {"range=2"}


def test_every_fixture_is_either_scored_or_quarantined(spark, awkward, tmp_path):
    scored = stream_fixture_scoring(spark, awkward, str(tmp_path)).collect()
    unscorable = spark.read.parquet(str(tmp_path / "unscorable_fixtures")).collect()
    assert_same_rows(
        [row[:3] for row in scored + unscorable],
        generate_edge_case_tables()["fixtures"],
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input", team_rankings=[(1, "Fen", day("2024-01-01"), 9)]
    )
    output_dir = str(tmp_path / "out")
    table = KeyedTable(Outputs(spark, output_dir), "latest_ranks", ["team"])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_latest_rank,
            spark,
            input_dir,
            output_dir,
            TriggerConfig(interval="1 second"),
        )
        while not table.exists() and not future.done():
            time.sleep(0.2)
        (query,) = spark.streams.active
        try:
            write_tables(input_dir, team_rankings=[(2, "FEN", day("2024-02-01"), 4)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows_of(future.result(), "team", "rank", "places_gained") == [("fen", 4, 5)]
