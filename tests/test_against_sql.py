"""Test each query against its equivalent DuckDB SQL statement.

A query on a small table leaves most cores idle, so the selected queries run concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tallyloom.registry import QUERIES
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sql_statements import load_statements
from tests.helpers import assert_same_table, get_physical_plan, run_sql, write_tables
from tests.untidy import write_dirty_copy

SQL_STATEMENTS = load_statements()
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_STATEMENTS]
MAX_CONCURRENT_QUERIES = 6
# Physical operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def run_query(spark, folder: Path, name: str) -> pa.Table:
    result_df = QUERIES[name](spark, str(folder))
    plan = get_physical_plan(result_df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    return result_df.toArrow()


@pytest.fixture(scope="module")
def pool():
    executor = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def started() -> dict[str, Future]:
    """Hold the futures of submitted queries, keyed by pytest node ID."""
    return {}


@pytest.fixture
def result_on(request, pool, started):
    """Return a getter for this case's result. A test's first case submits the queries for all its selected cases."""

    def get_result(spark, folder: Path) -> pa.Table:
        if request.node.nodeid not in started:
            for item in request.session.items:
                if item.function is request.function:
                    started[item.nodeid] = pool.submit(
                        run_query, spark, folder, item.callspec.params["name"]
                    )
        return started[request.node.nodeid].result()

    return get_result


@pytest.fixture(scope="module")
def untidy_tables(data_dir, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("untidy")
    write_dirty_copy(data_dir / "sf0.01", folder)
    return folder


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("empty")
    write_tables(folder, **dict.fromkeys(SCHEMAS, []))
    return folder


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(spark, data_dir, result_on, name):
    folder = data_dir / "sf0.01"
    assert_same_table(result_on(spark, folder), run_sql(folder, SQL_STATEMENTS[name]))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables_with_nulls_and_duplicates(spark, data_dir, result_on, name):
    folder = data_dir / "odd"
    if not folder.exists():
        pytest.skip(
            "The optional copy of the tables with nulls and repeats is not installed."
        )
    assert_same_table(result_on(spark, folder), run_sql(folder, SQL_STATEMENTS[name]))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_skewed_tables_on_large_data_code_paths(
    crowded, untidy_tables, result_on, name
):
    assert_same_table(
        result_on(crowded, untidy_tables), run_sql(untidy_tables, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_tables, result_on, name):
    result = result_on(spark, empty_tables)
    if name in SQL_STATEMENTS:
        assert_same_table(result, run_sql(empty_tables, SQL_STATEMENTS[name]))
    else:
        assert result.num_rows == (1 if name == "churn_dashboard_document" else 0)
