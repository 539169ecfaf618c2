"""Listings, exports and snapshots of back-office and shop data."""

from pyspark.sql import DataFrame, SparkSession

from tillbridge.codes import Endpoint
from tillbridge.functions.text import sku_sort_keys
from tillbridge.operators import answers, reports
from tillbridge.operators.numbering import number_rows
from tillbridge.plans import copies
from tillbridge.plans.error_log import log_failed_calls
from tillbridge.plans.landed_doubts import reconcile_unanswered_sends
from tillbridge.queries.trial import (
    TRIAL_SYNC_SETTINGS,
    create_trial_folder,
    create_trial_shop,
)
from tillbridge.settings import SHOP_STORE
from tillbridge.sources.tables import ParquetTables

_AMOUNTS = (
    "store",
    "customer",
    "net",
    "tax",
    "gross",
    "tax_rate",
    "currency",
    "fx_rate",
    "note",
)


def _listing(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    calls_df = ParquetTables(spark, data_dir).read("shop_calls")
    return copies.load_listing(
        calls_df, endpoint, create_trial_folder(spark, "listing")
    )


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 250 newest products."""
    return reports.latest_products(
        ParquetTables(spark, data_dir).read("products")
    ).select("sku", "row_no", "line_code", "ean", "unit", "name", "avg_cost", "stock")


def recent_sales(
    spark: SparkSession, data_dir: str, rows: int = reports.DEFAULT_ROWS
) -> DataFrame:
    """Return the most recent sales for the shop's store."""
    sales_df = reports.recent_sales(
        ParquetTables(spark, data_dir).read("trade_docs"), rows=rows
    )
    detail_cols = (
        "transfer_status",
        "payment_code",
        "clerk",
        "terms_code",
        "invoice_name",
    )
    return sales_df.select("sale_id", "row_no", "processed_at", *_AMOUNTS, *detail_cols)


def recent_quotes(
    spark: SparkSession, data_dir: str, rows: int = reports.DEFAULT_ROWS
) -> DataFrame:
    """Return the most recent quotes for the shop's store."""
    quotes_df = reports.recent_quotes(
        ParquetTables(spark, data_dir).read("trade_docs"), rows=rows
    )
    detail_cols = (
        "payment_code",
        "clerk",
        "status",
        "terms_code",
        "processed_at",
        "invoice_name",
        "invoice_id",
    )
    return quotes_df.select("quote_id", "row_no", "issued_at", *_AMOUNTS, *detail_cols)


def recent_rates(
    spark: SparkSession, data_dir: str, rows: int = reports.DEFAULT_ROWS
) -> DataFrame:
    """Return the most recent official and parallel exchange rates."""
    rates_df = reports.get_recent_rates(
        ParquetTables(spark, data_dir).read("exchange_rates"), rows
    )
    return rates_df.select("row_no", "rate_date", "official", "parallel")


def export_in_stock(
    spark: SparkSession, data_dir: str, store: str = SHOP_STORE
) -> DataFrame:
    """Export a store's in-stock SKUs to CSV and return them with their line numbers."""
    exported_df = copies.export_in_stock(
        ParquetTables(spark, data_dir).read("store_stock"),
        store,
        create_trial_folder(spark, "export"),
    )
    return number_rows(exported_df, sku_sort_keys(), "line_no")


def snapshot_local_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the catalog tables and return counts for validating the snapshot."""
    return copies.take_snapshot(
        ParquetTables(spark, data_dir), create_trial_folder(spark, "snapshot")
    )


def shop_product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop's products from the landed API pages."""
    return _listing(spark, data_dir, Endpoint.PRODUCTS)


def shop_category_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop's categories from the landed API pages."""
    return _listing(spark, data_dir, Endpoint.CATEGORIES)


def shop_customer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop's customers and their addresses from the landed API pages."""
    return _listing(spark, data_dir, Endpoint.CUSTOMERS)


def shop_webhook_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known state of the shop's webhook subscriptions."""
    return _listing(spark, data_dir, Endpoint.WEBHOOKS)


def check_batch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed product batch request with the shop's response."""
    return answers.check_batches(ParquetTables(spark, data_dir).read("shop_calls"))


def shop_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed calls and unparseable responses per endpoint and day."""
    return answers.call_health(ParquetTables(spark, data_dir).read("shop_calls"))


def shop_mirror_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the shop's batch responses into the local catalog mirror and return the merged products."""
    tables = ParquetTables(spark, data_dir)
    output_dir = create_trial_folder(spark, "mirror")
    mirror_df = copies.update_mirror(
        tables.read("shop_products"), tables.read("shop_calls"), output_dir
    )
    return mirror_df.selectExpr(
        "id AS remote_id",
        "sku",
        "name",
        "regular_price",
        "stock_quantity",
        "origin",
        "last_call_id",
    )


def settle_sends_in_doubt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed product entries that got no response and return each one's shop state and resolution."""
    tables = ParquetTables(spark, data_dir)
    return reconcile_unanswered_sends(
        tables,
        create_trial_shop(tables),
        TRIAL_SYNC_SETTINGS,
        create_trial_folder(spark, "doubts"),
    ).drop("error")


def redacted_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log failed shop calls with their API keys redacted and return the written entries."""
    entries_df = log_failed_calls(
        ParquetTables(spark, data_dir).read("shop_calls"),
        create_trial_folder(spark, "error-log"),
    )
    return entries_df.withColumnRenamed("record_id", "call_id")
