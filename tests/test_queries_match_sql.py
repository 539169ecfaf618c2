"""Test that queries expressible in SQL exactly match their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_rows
from tests.rows import make_tables
from tests.sql import assert_matches_sql
from tillbridge.cli import QUERIES
from tillbridge.queries import (
    capture_sql,
    catalog_sql,
    orders_sql,
    reports_sql,
    sync_sql,
)

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (orders_sql, capture_sql, sync_sql, catalog_sql, reports_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}

# These queries are approximate or have an implementation-defined layout or grouping. Each is tested separately.
QUERIES_WITHOUT_SQL = {
    "backlog_age_percentiles",
    "distinct_changed_skus",
    "product_payloads",
    "send_batches",
    "suggest_categories",
    "sync_until_settled",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because each uses only one core."""
    dataset_dirs = {
        "sample": data_dir,
        "awkward": make_tables(
            spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
        ).folder,
        "empty": make_tables(spark, tmp_path_factory.mktemp("empty")).folder,
    }

    def compare(tables, name):
        # Poll boundaries are implementation-defined, so exclude them from the comparison.
        result_df = QUERIES[name](spark, dataset_dirs[tables]).drop("poll_no")
        assert_matches_sql(
            result_df,
            dataset_dirs[tables],
            SQL_STATEMENTS[name],
            json_columns=("billing", "shipping"),
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


def test_every_query_has_reference_sql_or_is_exempt():
    assert set(QUERIES) - set(SQL_STATEMENTS) == QUERIES_WITHOUT_SQL
