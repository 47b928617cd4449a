"""Test that every query with a plain SQL equivalent returns exactly the same rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fraudmart.catalog import QUERIES
from fraudmart.plain_sql import get_query_sql
from tests.support.tables import LARGE_DATA_CONF, assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
# These run complete daily loads. test_daily_load.py covers edge-case data with one shared run.
END_TO_END_QUERIES = {
    "daily_load",
    "backfill",
    "backfill_restart",
    "reset_warehouse",
    "qa_report",
}
END_TO_END_QUERIES |= {"load_audit", "stale_report_events"}
# test_streaming.py runs these on edge-case data across multiple micro-batches.
STREAMING_QUERIES = {name for name in QUERIES_WITH_SQL if name.startswith("stream_")}
CASES = [("sample", name) for name in QUERIES_WITH_SQL]
CASES += [
    ("awkward", name)
    for name in QUERIES_WITH_SQL
    if name not in END_TO_END_QUERIES | STREAMING_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(name, value)
    setups = {
        "sample": (spark, f"{data_root}/sf0.01"),
        "awkward": (large_data_session, awkward),
    }

    def compare_with_sql(dataset_name, query_name):
        session, folder = setups[dataset_name]
        assert_matches_sql(
            QUERIES[query_name](session, folder),
            folder,
            get_query_sql(QUERIES[query_name]),
        )

    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()
