"""Queries for the change queue, the incremental sync and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbridge.codes import SKU_KINDS, Kind
from tillbridge.operators import (
    answers,
    changes,
    log_statistics,
    patches,
    payloads,
    shop_audits,
)
from tillbridge.operators.entries import with_updated_fields
from tillbridge.plans import log_upkeep, round_trip, settle
from tillbridge.plans.catalog_history import extend_history, read_history
from tillbridge.plans.category_sync import prepare_upserts, sync_categories
from tillbridge.plans.incremental_sync import (
    IncrementalSync,
    synced_products,
    synced_values,
)
from tillbridge.queries.trial import (
    TRIAL_SYNC_SETTINGS,
    create_trial_folder,
    create_trial_shop,
)
from tillbridge.settings import SyncSettings
from tillbridge.sources.tables import ParquetTables, TableSource
from tillbridge.streaming.queue_follower import (
    Polling,
    QueueFollower,
    read_polled_rows,
    start_polling,
)

_SYNCED_COLUMNS = (
    "sku",
    "IF(action = 'create', NULL, remote_id) AS remote_id",
    "action",
    "name",
    "ean",
    "short_description",
    "low_stock_amount",
    "regular_price",
    "stock_quantity",
)


def _read_sync_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir).read("sync_log")


def _read_shop_view(tables: TableSource) -> DataFrame:
    return patches.build_shop_view(tables.read("shop_products"))


def _sync(tables: TableSource, settings: SyncSettings) -> IncrementalSync:
    return IncrementalSync(
        tables,
        create_trial_shop(tables),
        settings,
        create_trial_folder(tables.spark, "incremental-sync"),
    )


def _get_missing_product_changes(tables: TableSource) -> DataFrame:
    latest_df = changes.get_latest_valid_changes(
        changes.filter_pending(tables.read("sync_log"), SKU_KINDS)
    )
    return patches.get_missing_sku_changes(latest_df, _read_shop_view(tables))


def _build_patches(tables: TableSource, kind: int, settings: SyncSettings) -> DataFrame:
    valid_df = changes.filter_valid_changes(
        changes.filter_pending(tables.read("sync_log"), [kind])
    )
    return patches.build_patches(
        valid_df, _read_shop_view(tables), settings.store, kind
    )


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending changes with their target type (product or category)."""
    return changes.with_target(changes.filter_pending(_read_sync_log(spark, data_dir)))


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log and return the latest pending change per item, kind and store."""
    return log_upkeep.compact_log(
        _read_sync_log(spark, data_dir), create_trial_folder(spark, "compaction")
    )


def next_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 100 changes for a throttled sync."""
    return changes.get_next_batch(_read_sync_log(spark, data_dir)).select(
        "id", "row_no", "kind", "changed_at", "store", "item", "stock", "payload", "op"
    )


def latest_change_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each of the 50 most recently changed products."""
    return changes.get_latest_per_item(_read_sync_log(spark, data_dir)).select(
        "id", "item_rank", "item", "kind", "changed_at", "store", "stock"
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every payload in the log into typed columns and flag malformed ones."""
    payloads_df = _read_sync_log(spark, data_dir).filter(
        F.col("kind").isin(*payloads.PAYLOAD_KEYS)
    )
    string_cols = ("descripcion", "unidad", "codean")
    numeric_cols = (
        "categoria",
        "remote_category_id",
        "stockmin",
        "activo",
        "precio",
        "remote_id",
    )
    return payloads.decode_payloads(payloads_df).select(
        "id", "kind", "state", *string_cols, *numeric_cols
    )


def category_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category upsert payloads. Changes that cannot be sent are written as rejects."""
    return prepare_upserts(
        _read_sync_log(spark, data_dir), create_trial_folder(spark, "category-upserts")
    )


def category_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the category sync on the landed responses and return the categories after write-back."""
    tables = ParquetTables(spark, data_dir)
    output_dir = create_trial_folder(spark, "category-sync")
    return sync_categories(
        tables.read("sync_log"),
        tables.read("categories"),
        tables.read("shop_calls"),
        output_dir,
    )


def product_patches(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Build a minimal patch of name, barcode, unit, low-stock threshold and category for each changed product."""
    fields = (
        "name",
        "ean",
        "short_description",
        "low_stock_amount",
        "remote_category_id",
    )
    return _build_patches(
        ParquetTables(spark, data_dir), Kind.PRODUCT, settings
    ).selectExpr(
        "sku", "change_id", "remote_id", "array_join(changed, ',') AS changed", *fields
    )


def price_patches(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Return the price changes not yet applied to the shop."""
    return _build_patches(
        ParquetTables(spark, data_dir), Kind.PRICE, settings
    ).selectExpr(
        "sku",
        "change_id",
        "remote_id",
        "shop_regular_price AS shop_price",
        "regular_price",
    )


def stock_patches(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Return the configured store's stock changes not yet applied to the shop."""
    return _build_patches(
        ParquetTables(spark, data_dir), Kind.STOCK, settings
    ).selectExpr(
        "sku",
        "change_id",
        "remote_id",
        "shop_stock_quantity AS shop_stock",
        "stock_quantity",
    )


def first_create_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change that triggers a create for each changed SKU missing from the shop."""
    creates_df = patches.get_create_changes(
        _get_missing_product_changes(ParquetTables(spark, data_dir))
    )
    return creates_df.selectExpr("item AS sku", "id AS change_id", "kind", "store")


def backfill_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new product record for each changed SKU missing from the shop."""
    tables = ParquetTables(spark, data_dir)
    return patches.build_new_products(
        _get_missing_product_changes(tables),
        tables.read("products"),
        tables.read("unit_prices"),
    )


def route_actions(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Return the incremental sync action for each pending product, price and stock change."""
    tables = ParquetTables(spark, data_dir)
    return patches.route_changes(
        tables.read("sync_log"), _read_shop_view(tables), settings.store
    )


def send_batches(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Send pending category upserts, creates and patches, and return each entry with its request batch."""
    tables = ParquetTables(spark, data_dir)
    results_df = _sync(tables, settings).send_only(tables.read("sync_log"))
    return with_updated_fields(results_df).select(
        "change_id", "action", "endpoint", "remote_id", "fields", "batch_key", "entry"
    )


def incremental_sync(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Run the incremental sync and return each changed SKU's shop product. New products have a null ``remote_id``."""
    tables = ParquetTables(spark, data_dir)
    sync = _sync(tables, settings)
    sync.run(tables.read("sync_log"))
    return synced_products(sync.out, settings.store).selectExpr(*_SYNCED_COLUMNS)


def follow_queue_stream(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Poll the log in ID order until it is drained and return each row with its poll number and outcome.

    Each poll is capped at about 40% of the log. A SKU's last change also includes its resulting shop values.
    """
    tables = ParquetTables(spark, data_dir)
    sync = _sync(tables, settings)
    polling_config = Polling(max_rows=2 * tables.read("sync_log").count() // 5 + 1)
    start_polling(
        QueueFollower(sync, polling_config), interval_seconds=None
    ).awaitTermination()
    value_cols = ("regular_price", "stock_quantity", "ean")
    final_values_df = synced_values(sync.out, settings.store).selectExpr(
        "last_change_id AS id", *value_cols
    )
    polled_df = read_polled_rows(sync.out).select(
        "id", "poll_no", "kind", "item", "store", "outcome"
    )
    return polled_df.join(final_values_df, "id", "left")


def catalog_round_trip(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Link categories, capture row images and sync. Return each changed SKU's shop product with its categories."""
    tables = ParquetTables(spark, data_dir)
    sync = _sync(tables, settings)
    round_trip.run_round_trip(sync, tables.read("row_images"))
    products_df = round_trip.with_capture_counts(
        synced_products(sync.out, settings.store), sync.out
    )
    category_ids_expr = (
        "concat_ws(',', CAST(category_ids AS ARRAY<STRING>)) AS category_ids"
    )
    return products_df.selectExpr(*_SYNCED_COLUMNS, "captured", category_ids_expr)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into a persistent history and return each price and stock level with its validity period."""
    output_dir = create_trial_folder(spark, "catalog-history")
    extend_history(_read_sync_log(spark, data_dir), output_dir)
    return read_history(output_dir)


def sync_until_settled(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Repeat the incremental sync until it converges and return one row per pass.

    Includes category write-backs and the follow-up changes they trigger.
    """
    tables = ParquetTables(spark, data_dir)
    return settle.sync_until_settled(_sync(tables, settings), tables.read("sync_log"))


def acknowledge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove changes confirmed by landed calls from the log and return those still pending, with attempt counts."""
    tables = ParquetTables(spark, data_dir)
    calls_df = tables.read("shop_calls")
    remaining_df = log_upkeep.acknowledge_confirmed(
        tables.read("sync_log"), calls_df, create_trial_folder(spark, "acknowledge")
    )
    return answers.with_attempts(changes.filter_pending(remaining_df), calls_df).select(
        "id", "kind", "item", "store", "op", "attempts"
    )


def stuck_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that remain pending because the shop rejects them, with the latest rejection reason."""
    tables = ParquetTables(spark, data_dir)
    calls_df = tables.read("shop_calls")
    backlog_df = changes.filter_pending(
        changes.acknowledge(
            tables.read("sync_log"), answers.confirmed_changes(calls_df)
        )
    )
    return answers.stuck_changes(backlog_df, calls_df)


def hidden_stock_changes(
    spark: SparkSession, data_dir: str, settings: SyncSettings = TRIAL_SYNC_SETTINGS
) -> DataFrame:
    """Find stock changes at the shop's store that would be lost if the sync did not distinguish between stores."""
    tables = ParquetTables(spark, data_dir)
    return shop_audits.hidden_stock_changes(
        tables.read("sync_log"), _read_shop_view(tables), settings.store
    )


def backlog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending changes and compaction savings per kind and store."""
    return log_statistics.backlog_summary(_read_sync_log(spark, data_dir))


def backlog_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age percentiles of pending changes per kind."""
    return log_statistics.compute_backlog_ages(_read_sync_log(spark, data_dir))


def distinct_changed_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct SKUs changed per day and per week."""
    return log_statistics.estimate_changed_skus(_read_sync_log(spark, data_dir))


def hot_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the SKUs that account for a disproportionate share of the change log."""
    return log_statistics.hot_skus(_read_sync_log(spark, data_dir))
