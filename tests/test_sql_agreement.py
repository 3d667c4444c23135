"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from matchcast.catalog import JOBS
from matchcast.sources.schemas import TABLES
from matchcast.streaming import final_tables_sql
from tests.awkward import generate_edge_case_tables
from tests.support import CLUSTER_SETTINGS, assert_matches_sql, write_tables


def get_reference_sql(job_name):
    sql_module_name = f"{JOBS[job_name].__module__}_sql"
    module = (
        import_module(sql_module_name)
        if find_spec(sql_module_name)
        else final_tables_sql
    )
    return getattr(module, job_name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_SETTINGS.items():
        cluster_like_session.conf.set(key, value)
    model_only_tables = dict.fromkeys(TABLES, []) | {
        "saved_networks": generate_edge_case_tables()["saved_networks"]
    }
    scenarios = {
        "realistic": (spark, sample),
        "awkward": (cluster_like_session, awkward),
        "empty": (
            spark,
            write_tables(tmp_path_factory.mktemp("empty"), **model_only_tables),
        ),
    }

    def compare_with_sql(name, tables):
        session, input_dir = scenarios[tables]
        rows = assert_matches_sql(
            JOBS[name](session, input_dir), input_dir, get_reference_sql(name)
        )
        assert rows or tables == "empty"

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(compare_with_sql, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
def test_job_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
