"""Webhook, order intake and order audit queries.

When ``settings`` is omitted, a query uses the defaults and reads the webhook secret from the environment.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbridge.codes import ORDER_STATUS_CODES, Endpoint, Kind
from tillbridge.operators import (
    bursts,
    history,
    ledger,
    order_audits,
    orders,
    quotes,
    webhooks,
)
from tillbridge.operators.keyed import materialize_if_large
from tillbridge.operators.numbering import get_max_value, number_rows
from tillbridge.plans import order_intake as intake
from tillbridge.plans import order_upkeep
from tillbridge.plans.copies import load_listing
from tillbridge.plans.order_lifecycle import read_booked_orders, run_lifecycle
from tillbridge.queries.trial import RUN_TIME, create_trial_folder
from tillbridge.settings import WEB_CUSTOMER, IntakeSettings
from tillbridge.sources.tables import ParquetTables, TableSource
from tillbridge.streaming import monitors


def _read_screened_requests(tables: TableSource, settings: IntakeSettings) -> DataFrame:
    return orders.validate_requests(tables.read("webhook_deliveries"), settings)


def _read_ledger(tables: TableSource) -> DataFrame:
    return ledger.get_ledger_rows(tables.read("sync_log"))


def _get_orders_to_store(tables: TableSource, settings: IntakeSettings) -> DataFrame:
    new_orders = orders.get_new_orders(
        _read_screened_requests(tables, settings), _read_ledger(tables)
    )
    return orders.attach_latest_rate(new_orders, tables.read("exchange_rates")).filter(
        "has_rate"
    )


def classify_webhooks(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Classify each request as an authenticated delivery, a ping, or a rejection with its reason."""
    settings = settings or IntakeSettings.from_environment()
    deliveries = ParquetTables(spark, data_dir).read("webhook_deliveries")
    return (
        webhooks.classify_requests(deliveries, settings.secret)
        .select("request_id", "outcome", "ping_id")
        .distinct()
    )


def verify_signatures(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Count valid, missing and invalid signatures per sender."""
    settings = settings or IntakeSettings.from_environment()
    return webhooks.count_signatures_per_sender(
        ParquetTables(spark, data_dir).read("webhook_deliveries"), settings.secret
    )


def rate_limit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries through the rate-limit monitor and return the windows where a sender exceeded the limit."""
    out = create_trial_folder(spark, "rate-limit")
    deliveries = ParquetTables(spark, data_dir).stream("webhook_deliveries")
    monitors.start_rate_limit_monitor(deliveries, out).awaitTermination()
    return monitors.read_bursts(out)


def sliding_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests over the sender's limit in a sliding five-second window, even across fixed window boundaries."""
    return bursts.detect_sliding_window_bursts(
        ParquetTables(spark, data_dir).read("webhook_deliveries")
    )


def webhook_health_stream(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Stream deliveries through the health monitor and return request counts per hour and outcome."""
    settings = settings or IntakeSettings.from_environment()
    out = create_trial_folder(spark, "webhook-health")
    deliveries = ParquetTables(spark, data_dir).stream("webhook_deliveries")
    monitors.start_health_monitor(deliveries, settings.secret, out).awaitTermination()
    return monitors.read_health(out)


def parse_orders(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Parse each accepted request into a typed order with its validation result."""
    settings = settings or IntakeSettings.from_environment()
    return (
        _read_screened_requests(ParquetTables(spark, data_dir), settings)
        .filter("outcome = 'accepted'")
        .select(
            "request_id",
            "order_id",
            "status",
            "item_count",
            "gross",
            "created_at",
            "verdict",
        )
        .distinct()
    )


def order_intake(
    spark: SparkSession,
    data_dir: str,
    settings: IntakeSettings | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Run order intake and return each stored order with its quote, request and amounts."""
    settings = settings or IntakeSettings.from_environment()
    tables = ParquetTables(spark, data_dir)
    out = create_trial_folder(spark, "order-intake")
    intake.take_in_orders(tables.read("webhook_deliveries"), tables, settings, out, now)
    return intake.read_stored_orders(out).select(
        "order_id",
        "quote_id",
        "request_id",
        "issued_at",
        "gross",
        "net",
        "tax",
        "fx_rate",
        "status_code",
    )


def order_rejects(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Quarantine the requests that intake rejects and return each with its stage and reason."""
    settings = settings or IntakeSettings.from_environment()
    tables = ParquetTables(spark, data_dir)
    out = create_trial_folder(spark, "order-rejects")
    return intake.quarantine_rejects(
        tables.read("webhook_deliveries"), tables, settings, out
    )


def quote_headers(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Return the quote header for each new order, with its receipt details, note and codes."""
    settings = settings or IntakeSettings.from_environment()
    headers = quotes.build_quote_headers(
        _get_orders_to_store(ParquetTables(spark, data_dir), settings), settings
    )
    return headers.select(
        "order_id",
        *orders.RECEIPT_KEYS,
        "note",
        "processed_at",
        "store",
        "customer",
        "tax_rate",
        *quotes.HEADER_CODES,
        "clerk",
        "invoice_name",
    )


def quote_lines(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Return the item and shipping lines of each new order's quote."""
    settings = settings or IntakeSettings.from_environment()
    tables = ParquetTables(spark, data_dir)
    new_orders = materialize_if_large(
        _get_orders_to_store(tables, settings).select(
            "order_id", "line_items", "shipping_lines"
        )
    )
    lines = quotes.quote_lines(new_orders, tables.read("unit_prices"), settings)
    return lines.select(
        "order_id", "line_no", "sku", "unit", "quantity", "amount", "status"
    )


def order_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    settings: IntakeSettings | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Merge the new orders into the ledger and return one entry per order."""
    settings = settings or IntakeSettings.from_environment()
    tables = ParquetTables(spark, data_dir)
    new_orders = _get_orders_to_store(tables, settings).select(
        "order_id", "status", "request_id", "item_count"
    )
    last_quote_id = get_max_value(
        tables.read("trade_docs", {"doc_type": "quote"}), "doc_id"
    )
    new_ledger_rows = quotes.build_ledger_rows(
        number_rows(new_orders, ["order_id"], "quote_id", after=last_quote_id), now
    )
    return order_upkeep.merge_ledger(
        tables.read("sync_log"),
        new_ledger_rows,
        create_trial_folder(spark, "ledger-merge"),
    )


def purge_orders(
    spark: SparkSession, data_dir: str, order_ids: DataFrame | None = None
) -> DataFrame:
    """Purge orders (cancelled and failed ones by default) and report the deleted ledger rows and quotes."""
    tables = ParquetTables(spark, data_dir)
    before_purge = tables.read("sync_log"), tables.read("trade_docs")
    if order_ids is None:
        status_codes = [ORDER_STATUS_CODES["cancelled"], ORDER_STATUS_CODES["failed"]]
        order_ids = _read_ledger(tables).filter(F.col("status_code").isin(status_codes))
    return ledger.build_purge_report(
        before_purge,
        order_upkeep.purge_orders(
            *before_purge, order_ids, create_trial_folder(spark, "purge")
        ),
    )


def order_lifecycle(
    spark: SparkSession,
    data_dir: str,
    settings: IntakeSettings | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest new orders, purge those the shop has voided, and return each order's resulting back-office state."""
    settings = settings or IntakeSettings.from_environment()
    tables = ParquetTables(spark, data_dir)
    out = create_trial_folder(spark, "order-lifecycle")
    run_lifecycle(tables.read("webhook_deliveries"), tables, settings, out, now)
    return read_booked_orders(out)


def order_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order in the shop's listing and whether it has been synced to the back office."""
    tables = ParquetTables(spark, data_dir)
    shop_orders = load_listing(
        tables.read("shop_calls"),
        Endpoint.ORDERS,
        create_trial_folder(spark, "listing"),
    )
    return order_audits.sync_status(shop_orders, _read_ledger(tables))


def missed_order_recovery(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Find orders in the shop's listing that no valid webhook delivered, and prepare them for intake."""
    settings = settings or IntakeSettings.from_environment()
    tables = ParquetTables(spark, data_dir)
    calls = tables.read("shop_calls")
    requests = _read_screened_requests(tables, settings)
    missed_orders = order_audits.missed_orders(
        calls, requests, _read_ledger(tables), settings
    )
    return missed_orders.select(
        "order_id",
        "status",
        "item_count",
        "created_at",
        "gross",
        "net",
        "tax",
        "verdict",
    )


def store_missed_orders(
    spark: SparkSession,
    data_dir: str,
    settings: IntakeSettings | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Store the missed orders that pass validation and return each with its quote and amounts."""
    settings = settings or IntakeSettings.from_environment()
    tables = ParquetTables(spark, data_dir)
    out = create_trial_folder(spark, "order-intake")
    intake.store_missed_orders(
        tables.read("webhook_deliveries"), tables, settings, out, now
    )
    return intake.read_stored_orders(out).select(
        "order_id", "quote_id", "issued_at", "item_count", "gross", "net", "tax"
    )


def stale_order_status(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Find orders whose status changed in the shop after they were stored."""
    settings = settings or IntakeSettings.from_environment()
    tables = ParquetTables(spark, data_dir)
    return order_audits.stale_statuses(
        _read_screened_requests(tables, settings), _read_ledger(tables)
    )


def ledger_integrity(
    spark: SparkSession, data_dir: str, web_customer: str = WEB_CUSTOMER
) -> DataFrame:
    """Find ledger rows and web quotes that do not match one-to-one."""
    tables = ParquetTables(spark, data_dir)
    return ledger.find_integrity_violations(
        _read_ledger(tables), tables.read("trade_docs"), web_customer
    )


def document_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored quotes and sales with an incorrect tax split, or with lines that do not sum to the total."""
    return order_audits.amount_faults(ParquetTables(spark, data_dir).read("trade_docs"))


def order_stock_shortfall(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Find SKUs whose quantity across new orders exceeds the stock at the shop's store."""
    settings = settings or IntakeSettings.from_environment()
    tables = ParquetTables(spark, data_dir)
    return order_audits.stock_shortfall(
        _get_orders_to_store(tables, settings),
        tables.read("store_stock"),
        tables.read("products"),
        settings.store,
    )


def daily_web_takings(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Aggregate new order totals by shop-local date and status."""
    settings = settings or IntakeSettings.from_environment()
    return order_audits.daily_takings(
        _get_orders_to_store(ParquetTables(spark, data_dir), settings), settings
    )


def orders_against_history(
    spark: SparkSession, data_dir: str, settings: IntakeSettings | None = None
) -> DataFrame:
    """Join each new order's lines to the back office's price and stock as of the order time."""
    settings = settings or IntakeSettings.from_environment()
    tables = ParquetTables(spark, data_dir)
    sync_log = tables.read("sync_log").filter(
        (F.col("kind") == Kind.PRICE) | (F.col("store") == settings.store)
    )
    periods = history.build_validity_periods(history.get_value_changes(sync_log))
    return history.join_order_lines_to_history(
        _get_orders_to_store(tables, settings), periods, settings.store
    )
