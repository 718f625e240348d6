"""Tests that every query expressible in plain SQL returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from gradtrail.catalog import get_named_queries, sql_files
from gradtrail.session import settings
from tests.support import SMALL_TASK_CONF, assert_same_rows, stated

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]

# Together, these queries cover every code path for oversized groups.
OVERSIZED_GROUP_QUERIES = [
    "match_assignment",
    "match_candidates",
    "crm_bouts",
    "gap_sensitivity",
    "transfer_flows",
    "college_pathways",
    "school_split_export",
    "stopout_outreach",
]


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the queries for all selected tests that use this fixture. The tables are small, so several run concurrently."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def split_results(request, spark, awkward_dir):
    with settings(spark, SMALL_TASK_CONF):
        return run_selected_queries(request, spark, awkward_dir)


def assert_matches_sql(future: Future, data_dir: str, name: str) -> None:
    expected = stated(data_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(future.result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_results, sample_dir, name):
    assert_matches_sql(sample_results[name], sample_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(awkward_results, awkward_dir, name):
    assert_matches_sql(awkward_results[name], awkward_dir, name)


@pytest.mark.parametrize("name", OVERSIZED_GROUP_QUERIES)
def test_matches_sql_when_oversized_groups_are_split(split_results, awkward_dir, name):
    assert_matches_sql(split_results[name], awkward_dir, name)
