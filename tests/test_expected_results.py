"""Tests that each query with reference SQL matches it on sample, edge-case and empty data."""

import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock

import pytest

from rowtide.cli import discover_jobs
from tests.support import assert_matches_sql, fetch, to_tuples


def _collect_reference_queries() -> dict:
    reference_queries = {}
    for name, query in discover_jobs().items():
        if importlib.util.find_spec(f"{query.__module__}_sql"):
            sql_module = importlib.import_module(f"{query.__module__}_sql")
            if sql := getattr(sql_module, name.upper(), None):
                reference_queries[name] = (query, sql)
    return reference_queries


REFERENCE_QUERIES = _collect_reference_queries()
RUNS = [("spark", "small_dir"), ("unforgiving", "awkward_dir"), ("spark", "empty_dir")]


@pytest.fixture(scope="module")
def outcomes(request: pytest.FixtureRequest) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    # Jobs write to fixed catalog names, so runs of the same job must not overlap.
    job_locks = {name: Lock() for name in REFERENCE_QUERIES}

    def compare(session, data_dir: str, name: str) -> None:
        query, sql = REFERENCE_QUERIES[name]
        with job_locks[name]:
            assert_matches_sql(query(session, data_dir), data_dir, sql)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    selected_params.sort(key=lambda params: params["data"])
    with ThreadPoolExecutor(6) as pool:
        return {
            (p["data"], p["name"]): pool.submit(
                compare,
                *map(request.getfixturevalue, (p["session"], p["data"])),
                p["name"],
            )
            for p in selected_params
        }


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize(("session", "data"), RUNS, ids=[data for _, data in RUNS])
def test_query_matches_its_sql(outcomes, session, data, name):
    outcomes[data, name].result()


@pytest.mark.parametrize(
    "name", ["cdc_stream_report", "table_file_report", "orders_by_region_and_size"]
)
def test_sorted_reports_match_reference_order(spark, awkward_dir, name):
    query, sql = REFERENCE_QUERIES[name]
    assert to_tuples(query(spark, awkward_dir).toArrow()) == to_tuples(
        fetch(awkward_dir, sql)
    )


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        name
        for name, (_, sql) in REFERENCE_QUERIES.items()
        if not fetch(awkward_dir, sql).num_rows
    ] == []
