"""Order lifecycle: store orders through intake, and purge them once the shop voids them.

This covers the back office's ledger and quotes as well as those that intake has stored in the output folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import VOID_STATUSES
from tillbridge.functions.documents import array_size_or_zero
from tillbridge.operators.keyed import last_per_key, prune_by_keys
from tillbridge.operators.ledger import get_ledger_rows, compute_order_balances
from tillbridge.operators.orders import filter_valid_orders
from tillbridge.plans.order_intake import (
    LEDGER,
    PURGED_ORDERS,
    QUOTE_LINES,
    QUOTES,
    validate_and_store_orders,
)
from tillbridge.plans.order_upkeep import (
    PURGED_DOCS,
    PURGED_LOG,
    purge_orders,
    get_uncopied_rows,
)
from tillbridge.settings import IntakeSettings
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.tables import TableSource
from tillbridge.sources.workspace import materialize, scratch_space

# The latest valid request per order across all runs, so a late-arriving older request cannot override the status.
STATUSES = Table(
    "order_statuses",
    "order_id BIGINT, received_at TIMESTAMP_NTZ, request_id BIGINT, status STRING",
    key="order_id",
    bucketed=True,
)


def _get_latest_requests(requests: DataFrame) -> DataFrame:
    return last_per_key(requests, ["order_id"], ["received_at", "request_id"])


def run_lifecycle(
    deliveries: DataFrame,
    tables: TableSource,
    settings: IntakeSettings,
    out: OutputFolder,
    now: datetime,
) -> None:
    """Ingest new orders, then purge every order whose latest valid request is cancelled, refunded or failed.

    Only orders in these deliveries or in new back-office ledger rows can have become eligible for purging.
    """
    log = tables.read("sync_log")
    trade_docs = tables.read("trade_docs")
    out.consolidate(STATUSES, _get_latest_requests)
    with scratch_space(out.spark):
        stored_statuses = out.read(STATUSES)
        requests = filter_valid_orders(
            validate_and_store_orders(deliveries, tables, settings, out, now)
        ).select(stored_statuses.columns)
        new_ledger_rows = get_ledger_rows(get_uncopied_rows(log, trade_docs, out)[0])
        affected_ids = (
            requests.select("order_id")
            .union(new_ledger_rows.select("order_id"))
            .distinct()
        )
        stored_statuses = prune_by_keys(stored_statuses, affected_ids).join(
            affected_ids, "order_id", "left_semi"
        )
        latest_statuses = materialize(
            _get_latest_requests(stored_statuses.union(requests))
        )
        out.write(
            STATUSES,
            latest_statuses.join(
                stored_statuses, ["order_id", "request_id"], "left_anti"
            ),
        )
        purge_orders(
            log,
            trade_docs,
            latest_statuses.filter(F.col("status").isin(*VOID_STATUSES)),
            out,
        )


def read_booked_orders(out: OutputFolder) -> DataFrame:
    """Return every order ever stored, with its origin and its remaining balance after the last purge."""
    back_office_rows = get_ledger_rows(out.read(PURGED_LOG)).selectExpr(
        "order_id", "quote_id", "id AS log_id"
    )
    intake_rows = out.read(LEDGER).selectExpr("order_id", "quote_id", "NULL")
    purged_rows = out.read(PURGED_ORDERS).selectExpr(
        "order_id", "NULL", "log_id", "true"
    )
    entries = (
        back_office_rows.union(intake_rows)
        .withColumn("purged", F.lit(False))
        .union(purged_rows)
    )

    line_counts = (
        out.read(QUOTE_LINES).groupBy("quote_id").agg(F.count("*").alias("lines"))
    )
    intake_quotes = (
        out.read(QUOTES)
        .join(line_counts, "quote_id", "left")
        .select("quote_id", "lines", "gross")
    )
    back_office_quotes = (
        out.read(PURGED_DOCS)
        .filter("doc_type = 'quote'")
        .select("doc_id", array_size_or_zero("doc_lines"), "gross")
    )
    origin = F.expr("IF(log_id IS NULL, 'intake', 'back_office')")
    return compute_order_balances(
        entries.withColumn("origin", origin), intake_quotes.union(back_office_quotes)
    )
