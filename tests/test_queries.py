"""Check every named query against its reference SQL and documentation on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallywatch.plans import (
    events_sql,
    learning_sql,
    mart_sql,
    monitoring_sql,
    network_sql,
    reports_sql,
    streams_sql,
    usage_sql,
)
from tallywatch.plans.catalog import QUERIES
from tests.comparison import assert_matches_sql

SQL_MODULES = (
    events_sql,
    learning_sql,
    mart_sql,
    monitoring_sql,
    network_sql,
    reports_sql,
    streams_sql,
    usage_sql,
)
SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}
CASES = [
    (name, source) for source in ("sample_source", "awkward_source") for name in SQL
]
CASES += [(name, "empty_source") for name in QUERIES]

# These queries cover a fixed time range, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "incident_classifier": 11 * 96,
    "bucket_traffic_forecast": 4 * 7 * 96,
}

QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^### (\w+)$.*?: `([\w, ]+)`$", QUERY_DOCS, re.MULTILINE | re.DOTALL)
)


def check(spark, name, source):
    result = QUERIES[name](spark, source)
    assert ", ".join(result.columns) == DOCUMENTED_COLUMNS[name]
    if name in SQL:
        assert_matches_sql(result, SQL[name], source)
    else:
        assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since each spends most of its time in single-threaded query planning."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["source"]): pool.submit(
            check,
            spark.newSession(),
            case["name"],
            request.getfixturevalue(case["source"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "source"), CASES)
def test_query(outcomes, name, source):
    outcomes[name, source].result()
