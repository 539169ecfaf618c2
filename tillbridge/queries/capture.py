"""Change data capture (CDC) queries over the back office's row images."""

from pyspark.sql import DataFrame, SparkSession

from tillbridge.operators import capture
from tillbridge.plans.change_capture import capture_changes, copy_log
from tillbridge.queries.trial import create_trial_folder
from tillbridge.sources.tables import ParquetTables

CAPTURED_COLUMNS = (
    "image_id",
    "id",
    "kind",
    "op",
    "changed_at",
    "item",
    "store",
    "stock",
    "payload",
)


def change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture all catalog writes into a copy of the sync log and return the appended rows."""
    tables = ParquetTables(spark, data_dir)
    out = create_trial_folder(spark, "change-capture")
    copy_log(tables.read("sync_log"), out)
    return capture_changes(tables.read("row_images"), tables, out).select(
        *CAPTURED_COLUMNS
    )


def capture_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock inserts and stock level updates."""
    return capture.stock_changes(
        ParquetTables(spark, data_dir).read("row_images")
    ).drop("old_stock")


def capture_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product inserts and updates to tracked columns, with their category ids."""
    tables = ParquetTables(spark, data_dir)
    return capture.product_changes(
        tables.read("row_images"),
        tables.read("product_lines"),
        tables.read("categories"),
    )


def capture_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price inserts and updates, each with its SKU's top-ranked price."""
    tables = ParquetTables(spark, data_dir)
    return capture.price_changes(
        tables.read("row_images"), tables.read("products"), tables.read("unit_prices")
    )


def capture_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category inserts and updates."""
    return capture.category_changes(ParquetTables(spark, data_dir).read("row_images"))


def capture_sale_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log entry for each new till sale."""
    return capture.sale_inserts(ParquetTables(spark, data_dir).read("row_images"))


def missed_stock_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stock row images where the change feed missed a write."""
    tables = ParquetTables(spark, data_dir)
    return capture.find_missed_stock_writes(
        tables.read("row_images"), tables.read("store_stock")
    )
