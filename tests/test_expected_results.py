"""Compare each query's output with its DuckDB reference SQL, where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deedflow.plans.directory import discover_queries
from deedflow.plans.expected import find_sql_files
from tests.compare import assert_matches_sql, expected_rows

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(find_sql_files()))
# These queries describe table schemas, so they return rows even when the tables are empty.
DEFINITIONS = ("warehouse_setup", "data_dictionary")


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, awkward_data, empty_data):
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    data_dirs = {"small": small_data, "awkward": awkward_data, "empty": empty_data}

    def compare(name: str, data: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dirs[data]), data_dirs[data], name)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_statement"
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_query_matches_its_statement(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_data(awkward_data, name):
    assert expected_rows(awkward_data, name)


def test_edge_case_data_includes_accepted_and_rejected_files(awkward_data):
    outcomes = expected_rows(
        awkward_data, "merge_metrics", "SELECT DISTINCT rejected FROM result"
    )
    errors_sql = "SELECT DISTINCT error_message LIKE '%malformed' FROM result"
    assert len(outcomes) == 2
    assert len(expected_rows(awkward_data, "resume_stopped_loads", errors_sql)) == 3


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - {*QUERIES_WITH_SQL, *DEFINITIONS})
)
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_data, name
):
    assert QUERIES[name](spark, empty_data).collect() == []
