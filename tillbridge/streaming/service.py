"""Service that runs order intake and the catalog sync concurrently, with a shared output folder and error log."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.plans import incremental_sync, order_intake
from tillbridge.plans.incremental_sync import IncrementalSync
from tillbridge.settings import ServiceSettings, require
from tillbridge.sources.database import Database
from tillbridge.sources.output import OutputFolder
from tillbridge.sources.shop import Shop
from tillbridge.sources.tables import TableSource
from tillbridge.streaming.flows import (
    start_backlog_retries,
    start_catalog_sync,
    start_order_intake,
)
from tillbridge.streaming.queue_follower import QueueFollower, start_polling
from tillbridge.streaming.runner import await_all

# A buyer is waiting for the order, so intake uses a much shorter trigger interval than the sync.
INTAKE_INTERVAL_SECONDS = 5


def run_service(
    deliveries_df: DataFrame,
    log_df: DataFrame | None,
    tables: TableSource,
    shop: Shop | None,
    settings: ServiceSettings,
    out: OutputFolder,
    keep_running: bool = True,
    database: Database | None = None,
) -> None:
    """Run both pipelines until one fails or, if ``keep_running`` is false, all available data is processed.

    ``shop`` is required only if the sync is enabled. If ``log_df`` is None, the sync polls the ``sync_log`` table by
    id, wherever it is stored. If ``database`` is given, orders are published to it as they are stored.
    """
    require(deliveries_df.isStreaming, "the deliveries must be a stream")
    if settings.sync_enabled:
        require(
            log_df is None or log_df.isStreaming,
            "the catalog sync needs the log as a stream",
        )
        require(shop, "the catalog sync needs a shop")

    intake_interval = INTAKE_INTERVAL_SECONDS if keep_running else None
    sync_interval = settings.sync_interval_seconds if keep_running else None
    intake_query = start_order_intake(
        deliveries_df,
        tables,
        settings.intake,
        out,
        intake_interval,
        log_errors=True,
        database=database,
    )
    queries = [intake_query]
    try:
        if settings.sync_enabled:
            sync = IncrementalSync(tables, shop, settings.sync, out)
            if log_df is None:
                queries.append(
                    start_polling(QueueFollower(sync, log_errors=True), sync_interval)
                )
            else:
                queries.append(
                    start_catalog_sync(log_df, sync, sync_interval, log_errors=True)
                )
                if keep_running:
                    queries.append(start_backlog_retries(sync, sync_interval))
        await_all(*queries)
    finally:
        for query in queries:
            query.stop()


def get_service_totals(out: OutputFolder) -> DataFrame:
    """Return the service's cumulative counts, computed from its output tables."""
    ledger_df = out.read(order_intake.LEDGER)
    measures = {
        "orders_stored": ledger_df,
        "requests_refused": out.read(order_intake.REJECTS).join(
            ledger_df, "request_id", "left_anti"
        ),
        "skus_handled": out.read(incremental_sync.SHOP_VIEW).select("sku").distinct(),
        "skus_created": out.read(incremental_sync.RESULTS).filter(
            "action = 'create' AND error IS NULL"
        ),
    }
    totals = (
        df.select(F.lit(name).alias("measure"), F.count("*").alias("total"))
        for name, df in measures.items()
    )
    return reduce(DataFrame.unionByName, totals)
