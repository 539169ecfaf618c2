"""Keep the shop in sync when both the back office and change capture enqueue changes; see ``journal``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import Kind
from tillbridge.operators.changes import CHANGE_KEY
from tillbridge.operators.keyed import lookup_join, materialize_if_large
from tillbridge.plans.change_capture import capture_changes
from tillbridge.plans.incremental_sync import BACKLOG, IncrementalSync
from tillbridge.plans.journal import JOURNAL, WRITER_MARKS, Journal
from tillbridge.plans.outbox import known_products
from tillbridge.sources.output import OutputFolder


def sync_both_writers(sync: IncrementalSync, row_images: DataFrame) -> None:
    """Capture changes from new row images, then sync them with the log's new changes and the backlog in one pass."""
    capture_changes(row_images, sync.tables, sync.journal.captures)
    sync.run(sync.tables.read("sync_log"))


def get_change_outcomes(out: OutputFolder, store: str) -> DataFrame:
    """Return every journal change with its ``outcome``: unusable, superseded within its run, failed or handled.

    ``source_id`` is the log row's id, or a captured change's image id if it has one. For handled price changes and
    handled stock changes at ``store``, ``shop_value`` is the SKU's current price or stock in the shop.
    """
    journal = out.read(JOURNAL)
    shop_products = known_products(out).selectExpr(
        "sku AS item", "regular_price", "stock_quantity"
    )
    is_store_stock = (F.col("kind") == Kind.STOCK) & (F.col("store") == store)
    shop_value = F.when(F.col("kind") == Kind.PRICE, F.col("regular_price")).when(
        is_store_stock, F.col("stock_quantity")
    )
    grouped_changes = journal.filter("usable AND NOT outdated").groupBy(
        "run_no", *CHANGE_KEY
    )
    latest_changes = materialize_if_large(
        grouped_changes.agg(F.max("change_no").alias("change_no"))
    )
    has_shop_value = ((F.col("kind") == Kind.PRICE) | is_store_stock).eqNullSafe(True)
    outcomes = (
        lookup_join(
            latest_changes.filter(has_shop_value),
            shop_products,
            "item",
            spread_by=["change_no"],
        )
        .unionByName(latest_changes.filter(~has_shop_value), allowMissingColumns=True)
        .join(
            out.read(BACKLOG).selectExpr("id AS change_no", "'failed' AS failure"),
            "change_no",
            "left",
        )
        .select(
            "change_no",
            F.expr("coalesce(failure, 'handled') AS outcome"),
            F.when(F.isnull("failure"), shop_value)
            .cast("DECIMAL(20,4)")
            .alias("shop_value"),
        )
    )
    return journal.join(outcomes, "change_no", "left").selectExpr(
        "source",
        "coalesce(image_id, id) AS source_id",
        "change_no",
        "run_no",
        "kind",
        "item",
        "store",
        "coalesce(outcome, IF(usable, 'superseded', 'unusable')) AS outcome",
        "shop_value",
    )


def get_writer_progress(out: OutputFolder) -> DataFrame:
    """Return each writer's high-water mark (``last_id``), ``failed`` change count and first failed id."""
    failures = (
        Journal(out)
        .with_origin(out.read(BACKLOG), "id")
        .groupBy("source")
        .agg(F.expr("count(*) AS failed"), F.expr("min(source_id) AS first_failed_id"))
    )
    high_water_marks = out.read(WRITER_MARKS).selectExpr("source", "id AS last_id")
    return high_water_marks.join(failures, "source", "left").fillna({"failed": 0})
