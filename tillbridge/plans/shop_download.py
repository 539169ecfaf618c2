"""Download the live shop's paginated listings directly, with no separate ingestion step.

A download is identified by its ``run_id``. It stores each listing's page count and commits the pages in batches.
Rerunning with the same id fetches only the pages that are not yet written, including those that failed earlier.
"""

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.operators.error_log import failed_calls
from tillbridge.operators.listings import LISTED_ENDPOINTS
from tillbridge.operators.numbering import get_max_value
from tillbridge.plans.copies import load_listings
from tillbridge.plans.error_log import ERRORS
from tillbridge.schemas import TABLES
from tillbridge.settings import require
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.pages import Fetcher, Paging, ShopPagesDataSource
from tillbridge.sources.workspace import materialize, scratch_space

# A page's call id is its page number plus ``after_call_id``, so later pages and later downloads sort as newer.
DOWNLOADS = Table(
    "downloads",
    "run_id STRING, endpoint STRING, parameters STRING, pages INT, after_call_id BIGINT",
)

# Extends the ``shop_calls`` schema, so any job that reads landed calls can also read downloaded pages.
PAGES = Table("shop_pages", f"{TABLES['shop_calls']}, attempts INT", key="call_id")


def _plan_downloads(
    source: ShopPagesDataSource,
    endpoints: Sequence[str],
    run_id: str,
    out: OutputFolder,
) -> DataFrame:
    """Return the run's ``DOWNLOADS`` row for each endpoint, inserting any that are missing."""
    in_run = (F.col("run_id") == run_id) & F.col("endpoint").isin(*endpoints)
    saved_params = dict(
        out.read(DOWNLOADS).filter(in_run).select("endpoint", "parameters").collect()
    )
    last_call_id = get_max_value(
        out.read(DOWNLOADS).selectExpr("after_call_id + pages AS call_id"), "call_id"
    )
    new_rows = []
    for endpoint in endpoints:
        params = json.dumps(source.paging.parameters(endpoint), sort_keys=True)
        require(
            saved_params.get(endpoint, params) == params,
            f"run {run_id} began {endpoint} with other settings",
        )
        if endpoint not in saved_params:
            new_rows.append(
                (
                    run_id,
                    endpoint,
                    params,
                    page_count := source.count(endpoint),
                    last_call_id,
                )
            )
            last_call_id += page_count
    if new_rows:
        out.write(
            DOWNLOADS,
            out.spark.createDataFrame(new_rows, DOWNLOADS.schema).repartition(1),
        )
    return out.read(DOWNLOADS).filter(in_run)


def _get_unwritten_pages(
    pages_by_call_id: dict[int, tuple[str, int]], out: OutputFolder
) -> list[tuple[str, int]]:
    calls = (
        out.read(PAGES)
        .filter(F.col("call_id").between(min(pages_by_call_id), max(pages_by_call_id)))
        .select("call_id")
    )
    written_ids = {call_id for (call_id,) in calls.collect()}
    return [
        page for call_id, page in pages_by_call_id.items() if call_id not in written_ids
    ]


def download_shop(
    fetcher: Fetcher,
    paging: Paging,
    out: OutputFolder,
    run_id: str,
    endpoints: Sequence[str] = LISTED_ENDPOINTS,
) -> DataFrame:
    """Fetch the listings, overwrite each listing's table, and return the run's pages as call records.

    A page that exhausts its retries is written to the error log and does not stop the remaining pages.
    """
    require(run_id, "the run id is missing")
    require(
        endpoints and set(endpoints) <= set(LISTED_ENDPOINTS),
        f"the listings are {', '.join(LISTED_ENDPOINTS)}",
    )
    source = ShopPagesDataSource(out.spark, fetcher, paging)
    endpoints = list(dict.fromkeys(endpoints))
    plan = _plan_downloads(source, endpoints, run_id, out)
    planned_pages = (
        (listing.after_call_id + page, (listing.endpoint, page))
        for listing in plan.orderBy("after_call_id").collect()
        for page in range(1, listing.pages + 1)
    )
    for batch in itertools.batched(planned_pages, paging.pages_per_commit):
        if missing_pages := _get_unwritten_pages(dict(batch), out):
            with scratch_space(out.spark):
                fetched_pages = materialize(source.read(missing_pages)).join(
                    F.broadcast(plan), "endpoint"
                )
                calls = fetched_pages.withColumn(
                    "call_id", F.expr("after_call_id + page")
                )
                out.write_all(
                    {
                        PAGES: calls.filter("error_text IS NULL"),
                        ERRORS: failed_calls(calls),
                    }
                )
    pages = out.read(PAGES).filter(F.col("run_id") == run_id)
    load_listings(pages, endpoints, out)
    return pages
