"""Tests for reading inputs and persisting tables. The malformed file contents are synthetic."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.plans import ingestion, serving, steps
from matchcast.sources import deliveries, keyed_table, schemas, scratch
from matchcast.sources.csv_tables import LINE_BREAKS_SETTING
from matchcast.sources.delivered_files import DeliveryTable
from matchcast.sources.deliveries import DeliveryStore
from matchcast.sources.inputs import Inputs
from matchcast.sources.keyed_table import KeyedTable, RangePartitioning
from matchcast.sources.outputs import Outputs
from tests.support import (
    count_jobs,
    day,
    make_dataframe,
    read_text,
    rows_of,
    session_settings,
    write_tables,
)

RANKING_CSV = (
    "\ufeffrank,extra,country_full,rank_date,rank\r\n"
    '5.0,x,"Cor, ""Free"" State",2022-01-31,junk\r\n'
    "\r\n"
    'NA,, Fen,"",\n'
    "7.5,x,Fen,2022-01-31,1\n"
    "7,x,Fen,2022-02-30,1\n"
    '7,x,"Fen,2022-01-31,1\n'
    "7,x,Fen"
)
SOURCE_FILES = [
    (1, "good.csv", "rankings", RANKING_CSV),
    (
        2,
        "upper case.csv",
        "rankings",
        "RANK,country_full,rank_date\n1,Fen,2022-01-31\n",
    ),
    (3, "lost.csv", "rankings", None),
    (4, "other kind.csv", "fixtures", "home_team,away_team\nFen,Gorm\n"),
]


def write_source_file(source_dir, kind, name, content, mtime):
    folder = source_dir / "csv_files" / kind
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content.encode())
    os.utime(folder / name, (mtime, mtime))


@pytest.mark.parametrize("city", ["Port", '"Port\nof Fen"'])
def test_csv_columns_resolve_by_name_and_ids_follow_row_order(spark, tmp_path, city):
    (tmp_path / "match_results.csv").write_text(
        "\ufeffneutral,city,away_score,home_score,away_team,home_team,date\n"
        f'TRUE,{city},2.0,1,"Cor, ""Free"" State", Fen,2020-02-29\n'
        "False,,NA,NaN,Gorm,,1888-03-10\n"
    )
    with session_settings(spark, {LINE_BREAKS_SETTING: str("\n" in city)}):
        matches_df = Inputs(spark, str(tmp_path)).matches()
    assert rows_of(matches_df) == [
        (1, day("2020-02-29"), " Fen", 'Cor, "Free" State', 1, 2, True),
        (2, day("1888-03-10"), None, "Gorm", None, None, False),
    ]


def test_csv_row_order_is_preserved_across_partitions(spark, tmp_path, as_on_a_cluster):
    lines = [f"Team {number % 50},{number}" for number in range(1, 3_001)]
    (tmp_path / "fixtures.csv").write_text("\n".join(["home_team,away_team", *lines]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        fixtures_df = Inputs(spark, str(tmp_path)).fixtures()
    assert rows_of(fixtures_df, "fixture_id", "away_team") == [
        (n, str(n)) for n in range(1, 3_001)
    ]


@pytest.mark.parametrize("line_breaks", ["false", "true"])
@pytest.mark.parametrize(
    ("line", "problem"),
    [('T10,"U10', "broken quoting"), ("T10,U10,V10", "surplus fields")],
)
def test_malformed_line_raises_error_with_file_name(
    spark, tmp_path, line_breaks, line, problem
):
    lines = [
        line if number == 10 else f"T{number},U{number}" for number in range(1_000)
    ]
    (tmp_path / "fixtures.csv").write_text("\n".join(["home_team,away_team", *lines]))
    with (
        session_settings(spark, {LINE_BREAKS_SETTING: line_breaks}),
        pytest.raises(PySparkException, match=f"{problem}.* in .*fixtures.csv: {line}"),
    ):
        Inputs(spark, str(tmp_path)).fixtures().count()


def test_multiline_field_fails_unless_enabled(spark, tmp_path):
    (tmp_path / "rank_snapshot.csv").write_text('team,rank\n"Port\nof Fen",3\n')
    with pytest.raises(PySparkException, match=f"needs {LINE_BREAKS_SETTING}"):
        Inputs(spark, str(tmp_path)).table(schemas.RANK_SNAPSHOT).count()


@pytest.mark.parametrize("line_breaks", ["false", "true"])
def test_files_with_different_headers_fail(spark, tmp_path, line_breaks):
    folder = tmp_path / "fixtures.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("home_team,away_team\nFen,Gorm\n")
    (folder / "b.csv").write_text("away_team,home_team\nFen,Gorm\n")
    with (
        session_settings(spark, {LINE_BREAKS_SETTING: line_breaks}),
        pytest.raises(Exception, match="header"),
    ):
        Inputs(spark, str(tmp_path)).fixtures().collect()


def test_valid_csv_is_scanned_once_in_parallel(spark, tmp_path):
    lines = [f'"Team ""{number}""",{number}' for number in range(3_000)]
    (tmp_path / "rank_snapshot.csv").write_text(
        "\r\n".join(["team,rank", *lines, "", "Short"])
    )
    partition_by_row = {}

    def read_snapshot():
        snapshot_df = Inputs(spark, str(tmp_path)).table(schemas.RANK_SNAPSHOT)
        rows = snapshot_df.selectExpr("*", "spark_partition_id()").collect()
        partition_by_row.update({row[:2]: row[2] for row in rows})

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        header_and_scan_jobs = count_jobs(spark, read_snapshot)
    assert header_and_scan_jobs == 2 and len(set(partition_by_row.values())) > 4
    assert partition_by_row.keys() == {(f'Team "{n}"', n) for n in range(3_000)} | {
        ("Short", None)
    }


def test_job_output_is_identical_for_csv_and_parquet_inputs(spark, sample, tmp_path):
    inputs = Inputs(spark, sample)
    csv_outputs = Outputs(spark, str(tmp_path))
    for schema in (schemas.FIXTURES, schemas.TEAM_RANKINGS, schemas.SAVED_NETWORKS):
        csv_outputs.write_csv(schema.name, inputs.table(schema))
    csv_result_df = serving.load_and_predict(spark, str(tmp_path))
    assert rows_of(csv_result_df) == rows_of(serving.load_and_predict(spark, sample))


def test_malformed_csv_value_raises_error_with_column_name(spark, tmp_path):
    (tmp_path / "team_rankings.csv").write_text(
        "country_full,rank_date,rank\nFen,2023-02-29,1\n"
    )
    with pytest.raises(
        PySparkException, match="invalid date in column rank_date: 2023-02-29"
    ):
        Inputs(spark, str(tmp_path)).rankings().collect()


@pytest.mark.parametrize("write", [Outputs.write, Outputs.write_csv])
def test_missing_column_or_table_raises_input_error(spark, tmp_path, write):
    fixtures_df = make_dataframe(spark, "fixtures", [(1, "Fen", "Gorm")])
    write(Outputs(spark, str(tmp_path)), "fixtures", fixtures_df.drop("away_team"))
    with pytest.raises(InputError, match=r"lacks the column\(s\) away_team"):
        Inputs(spark, str(tmp_path)).fixtures()
    with pytest.raises(InputError, match="table match_results not found"):
        Inputs(spark, str(tmp_path)).matches()


def test_invalid_files_and_lines_are_quarantined_with_reason(spark, tmp_path):
    store = DeliveryStore(Outputs(spark, str(tmp_path)), "rankings")
    store.load(DeliveryTable(make_dataframe(spark, "csv_files", SOURCE_FILES)))
    assert rows_of(store.rows()) == [
        (1, 2, 'Cor, "Free" State', day("2022-01-31"), 5),
        (1, 4, " Fen", None, None),
    ]
    assert rows_of(store.quarantine(), "file_id", "line_no", "reason") == [
        (1, 5, "invalid_rank"),
        (1, 6, "invalid_rank_date"),
        (1, 7, "broken_quoting"),
        (1, 8, "field_count"),
        (2, 1, "missing_columns"),
        (2, 2, "missing_columns"),
        (3, 1, "empty"),
    ]
    counts = rows_of(store.file_log(), "file_id", "accepted_lines", "rejected_lines")
    assert counts == [(1, 2, 4), (2, 0, 1), (3, 0, 0)]


def test_file_is_loaded_exactly_once_despite_retries_and_failure(
    spark, tmp_path, monkeypatch
):
    store = DeliveryStore(Outputs(spark, str(tmp_path)), "rankings")
    store.load(DeliveryTable(make_dataframe(spark, "csv_files", SOURCE_FILES)))
    resent_file = (5, "sent again.csv", "rankings", RANKING_CSV)
    next_delivery = DeliveryTable(
        make_dataframe(spark, "csv_files", [*SOURCE_FILES, resent_file])
    )
    original_write_table = deliveries.write_table

    def fail_on_file_log_write(df, path):
        if "rankings_files" in path:
            raise ConnectionError("lost the cluster")
        original_write_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(deliveries, "write_table", fail_on_file_log_write)
        store.load(next_delivery)
    assert store.rows().count() == 2
    loaded_df = store.load(next_delivery).load(next_delivery).rows()
    assert rows_of(loaded_df, "file_id", "line_no") == [(1, 2), (1, 4), (5, 2), (5, 4)]


def test_raw_file_ids_follow_modification_time(spark, tmp_path):
    folder = tmp_path / "csv_files" / "fixtures"
    folder.mkdir(parents=True)
    file_contents = {
        "z [1].csv": "away_team,home_team\nFen,Gorm\n",
        "a+b.csv": "home_team,away_team\nÅs,Fen",
    }
    for mtime, (name, content) in enumerate(file_contents.items(), 1_000):
        (folder / name).write_text(content)
        os.utime(folder / name, (mtime, mtime))
    delivery = Inputs(spark, str(tmp_path)).deliveries()
    assert rows_of(delivery.files, "file_id", "file_name") == list(
        enumerate(file_contents, 1)
    )
    fixtures_df = ingestion.ingest_fixture_files(spark, str(tmp_path))
    assert rows_of(fixtures_df) == [(1, 2, 1, "Gorm", "Fen"), (2, 2, 2, "Ås", "Fen")]


def test_raw_files_load_once_regardless_of_mtime_and_other_files(spark, tmp_path):
    files = {"a.csv": ("A,B", 2_000), "b.csv": ("C,D", 1_000), "c.csv": ("E,F", 1_500)}

    def ingest_files(*names):
        source = tmp_path / "+".join(names)
        for name in names:
            line, mtime = files[name]
            write_source_file(
                source, "fixtures", name, f"home_team,away_team\n{line}\n", mtime
            )
        loaded_df = ingestion.ingest_fixture_files(
            spark, str(source), str(tmp_path / "out")
        )
        return rows_of(loaded_df, "file_id", "home_team")

    assert ingest_files("a.csv") == [(1, "A")]
    assert ingest_files("a.csv", "b.csv") == [(1, "A"), (2, "C")]
    assert ingest_files("b.csv") == [(1, "A"), (2, "C")]
    assert ingest_files("b.csv", "c.csv") == [(1, "A"), (2, "C"), (3, "E")]


def test_raw_files_read_in_splits_match_table_input(spark, tmp_path, either_route):
    extra_lines = "".join(
        f"\r\n{number},x,Team {number},2022-01-31," for number in range(2_000)
    )
    rows = [(1, "long.csv", "rankings", RANKING_CSV + extra_lines), SOURCE_FILES[1]]
    rows += [(3, "blank.csv", "rankings", "\n\n"), SOURCE_FILES[3]]
    for file_id, name, kind, content in rows:
        write_source_file(tmp_path / "raw", kind, name, content, 1_000 + file_id)
    write_tables(tmp_path / "table", csv_files=rows)

    def ingest_and_collect(input_format):
        source = str(tmp_path / input_format)
        store = DeliveryStore(Outputs(spark, source), "rankings")
        store.load(Inputs(spark, source).deliveries())
        header_checks_df = ingestion.check_file_headers(spark, source)
        return list(
            map(
                rows_of,
                (store.rows(), store.quarantine(), store.file_log(), header_checks_df),
            )
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        raw_results = ingest_and_collect("raw")
    assert len(raw_results[0]) == 2_002 and raw_results == ingest_and_collect("table")


def test_text_report_has_title_and_full_pages(spark, league, tmp_path):
    lines = rows_of(steps.write_report(spark, league, str(tmp_path)))
    text = read_text(tmp_path / "report_text")
    pages = [page.splitlines() for page in text.split("\f")]
    assert [line for page in pages for line in page][2:] == [
        line for _, _, line in lines
    ]
    assert {len(page) for page in pages[:-1]} == {37}


@pytest.mark.parametrize("ranges", [None, RangePartitioning("key", 3)])
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch, ranges
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(Outputs(spark, str(tmp_path)), "table", ["key"], ranges)
    expected = [{}]
    for version in range(6):
        changes = [
            (key, version, (key + version) % 3 == 0) for key in range(version, 9, 2)
        ]
        table.merge(
            spark.createDataFrame(changes, "key int, value int, deleted boolean")
        )
        merged = expected[-1] | {
            key: None if deleted else value for key, value, deleted in changes
        }
        expected.append(
            {key: value for key, value in merged.items() if value is not None}
        )
        assert rows_of(table.read()) == sorted(expected[-1].items())
    assert rows_of(table.read(before=3)) == sorted(expected[3].items())
    assert len(list(tmp_path.glob("table/*-whole"))) == 2


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 1)
    outputs = Outputs(spark, str(tmp_path))
    table = KeyedTable(outputs, "table", ["id"], RangePartitioning("id", 2))
    table.merge(spark.range(6))
    for deleted_id in (2, 3):
        table.merge(
            spark.range(deleted_id, deleted_id + 1).selectExpr("id", "true AS deleted")
        )
    rewritten_partitions = Path(outputs.path("table"), "0000000002-whole").glob(
        "range=*"
    )
    assert [path.name for path in rewritten_partitions] == ["range=1"]
    assert rows_of(KeyedTable(outputs, "table", ["id"]).read()) == [
        (0,),
        (1,),
        (4,),
        (5,),
    ]


def test_make_equal_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(Outputs(spark, str(tmp_path)), "table", ["id"])
    snapshots = [
        [(1, {"a": 1}), (2, None), (3, {})],
        [(1, {"a": 1}), (2, {}), (4, None)],
    ]
    for rows in snapshots:
        table.make_equal(spark.createDataFrame(rows, "id int, tags map<string, int>"))
        assert sorted(map(tuple, table.read().collect())) == rows
    changes_df = spark.read.parquet(str(tmp_path / "table" / "0000000001-changes"))
    assert rows_of(changes_df, "id", "deleted") == [(2, False), (3, True), (4, False)]
    table.make_equal(spark.range(1))
    assert rows_of(table.read()) == [(0,)]


def test_partial_replace_preserves_other_rows(spark, tmp_path):
    table = KeyedTable(Outputs(spark, str(tmp_path)), "table", ["id"])
    initial_df = spark.range(4).withColumn("value", F.lit(0))
    table.merge(initial_df)
    replacement_df = spark.createDataFrame([(1, 0), (2, 5), (7, 0)], initial_df.schema)
    table.make_equal(replacement_df, replacing=initial_df.filter("id > 0"))
    assert rows_of(table.read()) == [(0, 0), (1, 0), (2, 5), (7, 0)]
    changes_df = spark.read.parquet(str(tmp_path / "table" / "0000000001-changes"))
    assert rows_of(changes_df, "id", "deleted") == [(2, False), (3, True), (7, False)]


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df, _ = checkpointer.store(spark.range(3), rows=F.count("*"))
    first_path = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df, metrics = checkpointer.store(
        first_df.filter("id > 0"), rows=F.count("*")
    )
    assert not first_path.exists() and second_df.count() == metrics["rows"] == 2


def test_keyed_table_ignores_failed_and_duplicate_merges(spark, tmp_path):
    table = KeyedTable(Outputs(spark, str(tmp_path)), "table", ["id"])
    table.merge(spark.range(3))
    with pytest.raises(PySparkException):
        table.merge(spark.range(10, 20).filter("assert_true(id < 19) IS NULL"))
    assert rows_of(table.read()) == [(0,), (1,), (2,)]
    table.merge(spark.range(3, 4), version=1)
    table.merge(spark.range(4, 5), version=1)
    assert rows_of(table.read()) == [(0,), (1,), (2,), (3,)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    def get_first_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            unscoped_path = get_first_file(scratch.materialize(spark.range(1)))
            with scratch.scratch_scope(spark):
                scoped_path = get_first_file(scratch.materialize(spark.range(1)))
    assert unscoped_path.is_relative_to(tmp_path) and unscoped_path.exists()
    assert scoped_path.is_relative_to(tmp_path) and not scoped_path.exists()


def test_cluster_without_checkpoint_dir_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="set spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
