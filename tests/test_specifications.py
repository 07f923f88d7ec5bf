"""Test that every query with a SQL specification matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from marketscope.registry import QUERIES, load_sql_specifications
from tests.support import assert_results_equal, run_sql

SQL = load_sql_specifications()


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures for the selected cases, run concurrently because one query on small tables leaves most cores idle."""

    def run_query(name: str, data: str):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_specification(results, data_dirs, name, data):
    actual = results[name, data].result()
    assert_results_equal(actual, run_sql(data_dirs[data], SQL[name]))
    assert actual.num_rows > 0 or data == "empty", "an empty result proves nothing"


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "value": [1.0, 2.00001]},
        {"key": ["a", "b"], "value": [2.0, 1.0]},
        {"key": ["a", "b"], "value": [1.0, None]},
        {"key": ["a", "b"], "value": [1, 2]},
        {"key": ["a", "b"], "renamed": [1.0, 2.0]},
        {"key": ["a", "b", "b"], "value": [1.0, 2.0, 2.0]},
    ],
)
def test_assert_results_equal_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_results_equal(
            pa.table({"key": ["a", "b"], "value": [1.0, 2.0]}), pa.table(other)
        )
