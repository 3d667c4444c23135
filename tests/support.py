"""Helpers for building small tables and comparing results."""

import math
import random
import uuid
from contextlib import contextmanager, suppress
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from matchcast.operators.joins import ROWS_PER_SALT_SETTING
from matchcast.sources import schemas, scratch

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SCHEMAS = schemas.TABLES | {
    "match_results": schemas.MATCH_RESULTS.extended(tournament="string", city="string"),
    "team_rankings": schemas.TEAM_RANKINGS.extended(
        confederation="string", total_points="double"
    ),
}

# Force large-table code paths on small data: no broadcast joins, salted keys, multiple partitions.
CLUSTER_SETTINGS = {
    ROWS_PER_SALT_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

NAME_BYTES = 500

day = date.fromisoformat


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples in schema order. Omitted trailing columns are null."""
    schema = pa.schema(
        {col: ARROW_TYPES[dtype] for col, dtype in SCHEMAS[table_name].columns.items()}
    )
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, **tables) -> str:
    """Append one Parquet file to each named table in `data_dir`."""
    for table_name, rows in tables.items():
        table_path = Path(data_dir, f"{table_name}.parquet")
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_path / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the tables in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        table_path = Path(data_dir, f"{table_name}.parquet")
        if table_path.exists():
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_name} AS SELECT * FROM '{pattern}'")
    return connection.sql(sql)


def rows_of(table, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return sorted(map(tuple, table.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal in any order, comparing floats within `tolerance`."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        fields_equal = (
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(fields_equal), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(table, data_dir, sql):
    """Assert that the columns and rows match the result of `sql`, and return the rows."""
    expected = run_sql(data_dir, sql)
    rows = table.collect()
    assert table.columns == list(expected.columns)
    assert_same_rows(rows, expected.fetchall())
    return rows


def get_query_plan(table, capsys) -> str:
    table.explain("formatted")
    return capsys.readouterr().out


def count_jobs(spark, action) -> int:
    """Return the number of Spark jobs that `action` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def measure_shuffle_bytes(spark, action) -> int:
    """Return the total size of the shuffle files that `action` leaves on disk in local mode."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for local_dir in block_manager.localDirsString():
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def count_intermediate_rows(spark, action) -> int:
    """Count the rows in the intermediate tables that `action` leaves on disk in local mode."""
    run_dir = Path(urlparse(scratch.get_run_folder(spark)).path)
    existing_files = set(run_dir.rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(run_dir.rglob("*.parquet")) - existing_files
    )


def make_long_names(count) -> list[str]:
    """Generate random names of `NAME_BYTES` each that compress poorly and so inflate a shuffle."""
    rng = random.Random(count)
    return [rng.randbytes(NAME_BYTES // 2).hex() for _ in range(count)]


def read_text(output_dir) -> str:
    """Concatenate the text part files in `output_dir` in filename order."""
    return "".join(part.read_text() for part in sorted(Path(output_dir).glob("part-*")))


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row):
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [
        (not_null, type(value).__name__, value) for not_null, value in non_floats
    ], str(row)


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
