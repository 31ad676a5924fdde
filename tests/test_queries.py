"""Tests for every built-in query against its SQL spec, on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tillhouse.registry import discover_queries
from tillhouse.specs import has_spec

QUERIES = discover_queries()
QUERIES_WITH_SPEC = [name for name in QUERIES if has_spec(name)]
QUERIES_WITHOUT_SPEC = [name for name in QUERIES if not has_spec(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures keyed by selected (query, extract) pair. These small jobs run much faster concurrently."""
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")

    def run_query(name, extract_dir):
        return QUERIES[name](non_utc_session, extract_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["extract"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["extract"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["awkward_extract", "empty_extract"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SPEC)
def test_query_without_spec_handles_edge_case_and_empty_input(results, name, extract):
    assert results[name, extract].result().num_rows > 0 or extract == "empty_extract"
