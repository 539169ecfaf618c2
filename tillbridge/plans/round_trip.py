"""End-to-end sync from the back office to the shop: link categories, capture changes, send them and dequeue them.

The job maintains its own queue of pending changes. Each run adds new log rows and newly captured changes, then writes
back whatever is still pending. Read watermarks are committed together with the queue and every stage is idempotent,
so an interrupted run loses no data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import SKU_KINDS, Kind
from tillbridge.operators.changes import is_pending
from tillbridge.plans import category_sync
from tillbridge.plans.category_links import LinkedTables
from tillbridge.plans.change_capture import CHANGE_LOG, capture_changes
from tillbridge.plans.incremental_sync import BACKLOG, IncrementalSync, unhandled
from tillbridge.plans.journal import CAPTURE, LOG
from tillbridge.schemas import TABLES
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.workspace import materialize, scratch_space

# The log and change capture generate overlapping ids, so ``source`` is part of a change's key.
QUEUE = Table("queue", f"{TABLES['sync_log']}, source STRING", replace=True)

# The highest id the queue has consumed from each source.
QUEUE_WATERMARKS = Table("queue_marks", "source STRING, last_id BIGINT", replace=True)
_ID_COLUMNS = {"sync_log": "id", "shop_calls": "call_id"}


def _apply_landed_category_ids(
    queue: DataFrame, calls: DataFrame, sync: IncrementalSync
) -> DataFrame:
    """Record the ids from the landed responses, and return the queue without the category changes they confirm.

    Invalid changes stay in the queue for the incremental sync, which stores its rejects permanently.
    """
    out = sync.out
    category_sync.sync_categories(
        queue, LinkedTables(sync.tables, out).read("categories"), calls, out
    )
    is_category = is_pending([Kind.CATEGORY]).eqNullSafe(True)
    rejected_ids = (
        out.read(category_sync.REJECTS)
        .filter("call_id IS NULL")
        .selectExpr("change_id AS id")
    )
    invalid_changes = queue.filter(is_category).join(rejected_ids, "id", "left_semi")
    return (
        queue.filter(~is_category)
        .unionByName(out.read(category_sync.BACKLOG))
        .unionByName(invalid_changes)
    )


def run_round_trip(sync: IncrementalSync, row_images: DataFrame) -> DataFrame:
    """Sync the row images and pending changes to the shop, and return the queue for the next run."""
    tables, out = sync.tables, sync.out
    watermarks = out.read(QUEUE_WATERMARKS)
    last_ids = dict(watermarks.dropna().collect())

    def filter_new_rows(source: str, df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col(_ID_COLUMNS[source]) > last_ids[source])
            if source in last_ids
            else df
        )

    new_rows = {
        source: filter_new_rows(source, tables.read(source))
        for source in ("sync_log", "shop_calls")
    }
    for source, df in new_rows.items():
        watermarks = watermarks.union(df.select(F.lit(source), _ID_COLUMNS[source]))
    with scratch_space(out.spark):
        # Materialize the watermarks first, so rows added to a live table mid-run are reread rather than skipped.
        watermarks = materialize(
            watermarks.groupBy("source").agg(F.max("last_id").alias("last_id"))
        )
        queue = (
            out.read(QUEUE)
            .filter(F.col("source") == LOG)
            .drop("source")
            .union(new_rows["sync_log"].filter(is_pending()))
        )
        queue = materialize(
            _apply_landed_category_ids(queue, new_rows["shop_calls"], sync)
        )
        capture_changes(row_images, tables, sync.journal.captures)
        sync.run(queue, with_backlog=False)

        failed = sync.journal.as_written(out.read(BACKLOG)).filter(
            F.col("source") == CAPTURE
        )
        remaining = (
            unhandled(queue, out)
            .withColumn("source", F.lit(LOG))
            .unionByName(failed, allowMissingColumns=True)
        )
        out.write_all({QUEUE: remaining, QUEUE_WATERMARKS: watermarks})
    return out.read(QUEUE)


def with_capture_counts(products: DataFrame, out: OutputFolder) -> DataFrame:
    """Add a ``captured`` column counting the product, price and stock changes captured for each ``sku``."""
    captured = out.read(CHANGE_LOG).filter(
        F.col("kind").isin(*SKU_KINDS) & F.isnotnull("image_id")
    )
    counts = captured.groupBy(F.col("item").alias("sku")).agg(
        F.count("*").alias("captured")
    )
    return products.join(counts, "sku", "left").fillna({"captured": 0})
