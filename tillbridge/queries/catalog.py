"""Catalog, pricing, full sync and shop-to-catalog reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbridge.codes import Kind
from tillbridge.operators import (
    catalog,
    categories,
    entries,
    payloads,
    prices,
    progress,
    shop_audits,
    suggestions,
)
from tillbridge.operators.answers import category_results, category_shop_ids
from tillbridge.operators.changes import filter_pending
from tillbridge.operators.patches import build_shop_view
from tillbridge.plans.full_sync import FullSync, read_product_details, read_plan
from tillbridge.queries.trial import (
    RUN_ID,
    TRIAL_SYNC_SETTINGS,
    create_trial_folder,
    create_trial_shop,
)
from tillbridge.settings import SyncSettings
from tillbridge.sources.tables import ParquetTables, TableSource


def _build_full_sync(
    tables: TableSource, settings: SyncSettings, run_id: str = RUN_ID
) -> FullSync:
    return FullSync(
        tables,
        create_trial_shop(tables),
        settings,
        create_trial_folder(tables.spark, "full-sync"),
        run_id,
    )


def _read_sync_plan(tables: TableSource, settings: SyncSettings) -> DataFrame:
    return read_plan(
        tables,
        catalog.get_listings_by_sku(tables.read("shop_products")),
        settings.store,
    )


def _get_returned_skus_for_run(calls: DataFrame, run_id: str | None) -> DataFrame:
    return progress.get_returned_skus(calls.filter(F.col("run_id") == F.lit(run_id)))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with fixed-width padding trimmed."""
    return catalog.clean_products(
        ParquetTables(spark, data_dir).read("products")
    ).select(
        "sku",
        "sku_digits",
        "name",
        "unit",
        "ean",
        "brand_code",
        "line_code",
        "min_stock",
        "active",
    )


def product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its local and shop category ids."""
    product_columns = (
        "sku",
        "name",
        "unit",
        "ean",
        "brand_code",
        "line_code",
        "min_stock",
        "active",
    )
    return read_product_details(ParquetTables(spark, data_dir)).select(
        *product_columns, "category_id", "remote_category_id"
    )


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the whole catalog as product change payloads."""
    return payloads.encode_products(
        read_product_details(ParquetTables(spark, data_dir))
    )


def catalog_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price that the full sync publishes for each product."""
    tables = ParquetTables(spark, data_dir)
    return prices.get_catalog_prices(
        tables.read("unit_prices"), tables.read("products")
    )


def capture_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price that change capture would emit for each product."""
    tables = ParquetTables(spark, data_dir)
    return prices.get_capture_prices(
        tables.read("unit_prices"), tables.read("products")
    )


def backfill_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price that a backfill would use to create each SKU in the shop."""
    tables = ParquetTables(spark, data_dir)
    return prices.get_backfill_prices(
        tables.read("unit_prices"), tables.read("products")
    )


def price_policy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products for which the catalog, capture and backfill rankings select different prices."""
    tables = ParquetTables(spark, data_dir)
    return prices.find_price_conflicts(
        tables.read("unit_prices"), tables.read("products")
    )


def sale_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale unit used on quotes for each priced SKU."""
    return prices.get_sale_units(ParquetTables(spark, data_dir).read("unit_prices"))


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the catalog's SKUs for shop lookups."""
    return catalog.paginate_catalog(ParquetTables(spark, data_dir).read("products"))


def catalog_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lookup pages needed to map the whole catalog."""
    return catalog.count_pages(ParquetTables(spark, data_dir).read("products"))


def match_remote(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Map every catalog SKU to its shop product, and save the mapping."""
    return _build_full_sync(ParquetTables(spark, data_dir), settings).map_catalog()


def upsert_ean(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Upsert the catalog barcode into each shop product's metadata and return one row per metadata entry."""
    tables = ParquetTables(spark, data_dir)
    updated = catalog.upsert_ean(
        tables.read("shop_products"), tables.read("products"), settings.ean_meta_id
    )
    return updated.selectExpr(
        "remote_id", "posexplode_outer(meta_data) AS (position, entry)"
    ).selectExpr(
        "remote_id",
        "position + 1 AS entry_no",
        "entry.id AS meta_id",
        "entry.key AS meta_key",
        "entry.value AS meta_value",
    )


def product_payloads(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Preview the JSON payload that a full sync would send for each product."""
    plan = _read_sync_plan(ParquetTables(spark, data_dir), settings)
    return entries.full_sync_entries(plan, settings).select("sku", "action", "entry")


def full_sync(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Run a full sync and return every product as it was sent."""
    sync = _build_full_sync(ParquetTables(spark, data_dir), settings)
    sync.run()
    return sync.results().drop("batch_no", "result_id", "error", "in_doubt")


def resumable_full_sync(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Resume the latest full sync in ``shop_calls`` and return the products that were pending, with batch numbers."""
    tables = ParquetTables(spark, data_dir)
    calls = tables.read("shop_calls")
    run_id = progress.get_latest_run_id(calls)
    sync = _build_full_sync(tables, settings, run_id or RUN_ID)
    sync.record_done(_get_returned_skus_for_run(calls, run_id))
    sync.run()
    return sync.results().select(
        "sku",
        "batch_no",
        "action",
        "remote_id",
        "regular_price",
        "stock_quantity",
        "status",
    )


def sync_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress and resume point of each full sync in ``shop_calls``."""
    tables = ParquetTables(spark, data_dir)
    return progress.summarize_progress_per_run(
        tables.read("shop_calls"), tables.read("products")
    )


def mark_synced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every SKU with a flag for whether the latest full sync in ``shop_calls`` confirmed it."""
    tables = ParquetTables(spark, data_dir)
    calls = tables.read("shop_calls")
    return progress.mark_done(
        tables.read("products"),
        _get_returned_skus_for_run(calls, progress.get_latest_run_id(calls)),
    )


def next_pending_skus(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Return the next batch of pending SKUs for the latest full sync in ``shop_calls``."""
    return progress.get_next_pending_skus(
        mark_synced(spark, data_dir), settings.full_sync_batch_size
    )


def catalog_drift(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Find fields that differ between the shop and the back office, flagging those with a queued change."""
    tables = ParquetTables(spark, data_dir)
    shop_view = build_shop_view(tables.read("shop_products"))
    return shop_audits.catalog_drift(
        _read_sync_plan(tables, settings),
        shop_view,
        tables.read("sync_log"),
        settings.store,
    )


def orphan_shop_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop products that no sync maintains, or that are published but inactive in the catalog."""
    tables = ParquetTables(spark, data_dir)
    return shop_audits.find_orphan_products(
        tables.read("shop_products"), tables.read("products")
    )


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate shop products into connected components by shared SKU or barcode."""
    return shop_audits.find_duplicate_groups(
        ParquetTables(spark, data_dir).read("shop_products")
    )


def recategorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shop products to recategorize once the shop's category ids are written back."""
    tables = ParquetTables(spark, data_dir)
    changes = filter_pending(tables.read("sync_log"), [Kind.CATEGORY])
    shop_ids = category_shop_ids(category_results(tables.read("shop_calls")))
    linked_categories = categories.link_categories(
        tables.read("categories"), changes, shop_ids
    )
    details = catalog.get_product_details(
        tables.read("products"), tables.read("product_lines"), linked_categories
    )
    return categories.find_products_to_recategorize(
        details, catalog.get_listings_by_sku(tables.read("shop_products"))
    )


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each uncategorized product. SKUs ending in 0 or 5 are held out to measure accuracy."""
    is_holdout = F.substring("sku", -1, 1).isin("0", "5")
    return suggestions.suggest_categories(
        read_product_details(ParquetTables(spark, data_dir)), is_holdout
    )
