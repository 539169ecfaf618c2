"""Track full sync progress. A SKU is done once the shop has returned it in a result for that run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.functions.text import sku_sort_keys
from tillbridge.operators.answers import product_results
from tillbridge.operators.numbering import number_rows, top_n

_PERCENT_DONE = "CAST(try_divide(CAST(done * 100 AS DECIMAL(18,0)), total) AS DECIMAL(5,2)) AS percent_done"


def get_returned_skus(calls: DataFrame) -> DataFrame:
    """Return the distinct ``run_id`` and SKU pairs from the shop's responses in the landed calls."""
    results = product_results(calls.filter("run_id IS NOT NULL"))
    return results.filter("sku IS NOT NULL").select("run_id", "sku").distinct()


def get_latest_run_id(calls: DataFrame) -> str | None:
    """Return the maximum run id in the landed calls."""
    return calls.agg(F.max("run_id")).first()[0]


def mark_done(products: DataFrame, returned_skus: DataFrame) -> DataFrame:
    """Return each product's SKU with a ``done`` flag indicating whether it is in ``returned_skus``."""
    return (
        products.select("sku")
        .join(
            returned_skus.selectExpr("sku", "true AS is_returned").distinct(),
            "sku",
            "left",
        )
        .selectExpr("sku", "is_returned IS NOT NULL AS done")
    )


def get_next_pending_skus(sku_status: DataFrame, batch_size: int) -> DataFrame:
    """Return the next batch of pending SKUs in SKU order."""
    return top_n(
        sku_status.filter("NOT done").select("sku"), sku_sort_keys(), batch_size
    )


def summarize_progress(sku_status: DataFrame) -> DataFrame:
    """Return a single row with the ``total`` and ``done`` SKU counts and ``percent_done``."""
    return sku_status.selectExpr(
        "count(*) AS total", "count_if(done) AS done"
    ).selectExpr("*", _PERCENT_DONE)


def summarize_progress_per_run(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Return the progress and the next pending SKU for each run in the landed calls.

    The catalog is numbered once to avoid a cross join with the runs. A run's first gap is either position 1 or
    immediately after a completed position, so only those positions need to be checked.
    """
    catalog = number_rows(products.select("sku"), sku_sort_keys(), "place")
    runs = (
        calls.filter("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(F.expr("count(*) AS calls"))
    )
    candidate_positions = (
        get_returned_skus(calls)
        .join(catalog, "sku")
        .selectExpr(
            "run_id", "stack(2, place, true, place + 1, false) AS (place, is_done)"
        )
    )
    first_gaps = (
        candidate_positions.unionByName(
            runs.selectExpr("run_id", "1L AS place", "false AS is_done")
        )
        .groupBy("run_id", "place")
        .agg(F.expr("bool_or(is_done) AS is_done"))
        .groupBy("run_id")
        .agg(
            F.expr("count_if(is_done) AS done"),
            F.expr("min(place) FILTER (WHERE NOT is_done) AS place"),
        )
    )
    return (
        runs.join(first_gaps, "run_id")
        .join(catalog, "place", "left")
        .withColumn("total", F.lit(catalog.count()).cast("BIGINT"))
        .selectExpr(
            "run_id", "calls", "total", "done", _PERCENT_DONE, "sku AS next_sku"
        )
    )
