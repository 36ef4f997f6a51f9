"""Check queries against their reference SQL and run every query on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, data_dir
from waybill.cli import get_available_queries
from waybill.statements import get_sql_path

QUERIES = get_available_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]
EMPTY_INPUT_ROW_COUNTS = {"stage_row_counts": 8, "raw_column_profile": 9}


@pytest.fixture(scope="module")
def started(request, spark, awkward_dir, empty_dir):
    """Run the selected test cases concurrently and yield a future for each test item.

    Each case is a sequence of Spark jobs too short to saturate the cores on its own.
    """

    def run_case(name, tables=None):
        if tables is None:
            return QUERIES[name](spark, empty_dir).collect()
        input_dir = awkward_dir if tables == "awkward" else data_dir(tables)
        return assert_matches_sql(spark, QUERIES[name], input_dir)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            item: pool.submit(run_case, **item.callspec.params)
            for item in selected_items
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sf0.001", "awkward"])
def test_query_matches_reference_sql(request, started, tables, name):
    started[request.node].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(request, started, name):
    assert len(started[request.node].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
