"""Streaming versions of order intake, change capture and catalog sync.

Each runs its batch job once per micro-batch. State lives in the job's own tables rather than a watermarked state store,
because an order or change can be redelivered arbitrarily late and must still be deduplicated.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbridge.operators.changes import build_notifications
from tillbridge.plans.change_capture import capture_changes
from tillbridge.plans.incremental_sync import IncrementalSync
from tillbridge.plans.order_intake import take_in_orders
from tillbridge.plans.order_upkeep import publish_quotes
from tillbridge.settings import IntakeSettings
from tillbridge.sources.database import Database
from tillbridge.sources.output import OutputFolder
from tillbridge.sources.tables import TableSource
from tillbridge.streaming.runner import start, start_foreach_batch


def start_order_intake(
    deliveries_df: DataFrame,
    tables: TableSource,
    settings: IntakeSettings,
    output: OutputFolder,
    interval_seconds: int | None = None,
    log_errors: bool = False,
    database: Database | None = None,
) -> StreamingQuery:
    """Ingest orders from a stream of webhook deliveries, deduplicating redeliveries however late they arrive.

    If ``database`` is given, also publish each batch's orders to it, along with any that previously failed.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        take_in_orders(
            batch_df, tables, settings, output, datetime.now(UTC), log_errors
        )
        if database:
            publish_quotes(database, output)

    return start_foreach_batch(
        deliveries_df, ingest_batch, output, "order_intake", interval_seconds
    )


def start_change_capture(
    row_images_df: DataFrame,
    tables: TableSource,
    output: OutputFolder,
    interval_seconds: int | None = None,
) -> StreamingQuery:
    """Append each change in a stream of row images to the output change log exactly once."""
    return start_foreach_batch(
        row_images_df,
        lambda batch_df: capture_changes(batch_df, tables, output),
        output,
        "capture",
        interval_seconds,
    )


def start_catalog_sync(
    change_log_df: DataFrame,
    sync: IncrementalSync,
    interval_seconds: int | None = None,
    log_errors: bool = False,
) -> StreamingQuery:
    """Sync a stream of change log rows to the shop. Failures are retried with the next batch."""

    def sync_batch(batch_df: DataFrame) -> None:
        sync.run(batch_df, datetime.now(UTC) if log_errors else None)

    return start_foreach_batch(
        change_log_df, sync_batch, sync.out, "catalog_sync", interval_seconds
    )


def start_backlog_retries(
    sync: IncrementalSync, interval_seconds: int
) -> StreamingQuery:
    """Retry the backlog at a fixed interval, since an idle stream produces no batches to trigger retries."""
    rate_df = sync.out.spark.readStream.format("rate").load()
    return start_foreach_batch(
        rate_df,
        lambda _: sync.retry_backlog(datetime.now(UTC)),
        sync.out,
        "retries",
        interval_seconds,
    )


def start_capture_and_sync(
    row_images_df: DataFrame, sync: IncrementalSync, interval_seconds: int | None = None
) -> StreamingQuery:
    """Capture changes from each micro-batch of row images, then sync all pending changes to the shop."""

    def capture_and_sync(batch_df: DataFrame) -> None:
        capture_changes(batch_df, sync.tables, sync.journal.captures)
        sync.retry_backlog(datetime.now(UTC))

    return start_foreach_batch(
        row_images_df, capture_and_sync, sync.out, "capture_and_sync", interval_seconds
    )


def _notifications_path(output: OutputFolder) -> str:
    return f"{output.root}/notifications"


def start_notifications(
    change_log_df: DataFrame, output: OutputFolder, interval_seconds: int | None = None
) -> StreamingQuery:
    """Append one notification line per new change log row. Spark's file sink guarantees exactly-once output."""
    writer = (
        build_notifications(change_log_df)
        .select("message")
        .writeStream.format("text")
        .option("path", _notifications_path(output))
    )
    return start(writer, output, "notifications", interval_seconds)


def read_notifications(output: OutputFolder) -> DataFrame:
    """Return the published messages with the id parsed from each."""
    messages_df = output.spark.read.text(_notifications_path(output))
    return messages_df.selectExpr(
        "from_json(value, 'ID BIGINT').ID AS id", "value AS message"
    )
