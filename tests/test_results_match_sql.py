"""Test every entry point expressible in SQL against its reference query on sample, edge-case and empty data.

The edge-case data runs with the large-table query plans, so both branches of each size check are covered.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_tables_equal, run_sql
from tests.sql_cases import SQL_CASES

SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "odd_dir": "large_spark",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since each spends most of its time waiting on small Spark jobs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(
                lambda query, *args: query(*args).toArrow(),
                case["query"],
                request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["tables"]]),
                request.getfixturevalue(case["tables"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("query", SQL_CASES, ids=lambda query: query.__name__)
def test_result_matches_sql(query, tables, results, request):
    expected = run_sql(request.getfixturevalue(tables), SQL_CASES[query])
    assert expected.num_rows or tables == "empty_dir"
    assert_tables_equal(results[query, tables].result(), expected)
