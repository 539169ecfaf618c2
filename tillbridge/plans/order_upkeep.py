"""Order maintenance jobs: merging the ledger, purging orders, and publishing quotes to the live database."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.operators.keyed import lookup_join, prune_by_keys, materialize_if_large
from tillbridge.operators.ledger import (
    IS_LEDGER_ROW,
    IS_QUOTE,
    deduplicate_ledger,
    get_ledger_rows,
    merge_entries,
    purge_entries,
)
from tillbridge.plans.order_intake import (
    LAST_QUOTE,
    LEDGER,
    PURGED_ORDERS,
    QUOTE_LINES,
    QUOTES,
    read_current_ledger,
    get_last_quote_id,
)
from tillbridge.schemas import TABLES
from tillbridge.sources.database import OUTCOMES, Database
from tillbridge.sources.key_ranges import Deletion, sync_table
from tillbridge.sources.output import OutputFolder, Table, run_concurrently
from tillbridge.sources.workspace import materialize, scratch_space

MERGED_LEDGER = Table(
    "merged_ledger",
    "order_id BIGINT, quote_id BIGINT, status_code INT, recorded_at TIMESTAMP_NTZ, is_new BOOLEAN",
    replace=True,
)
PURGED_LOG = Table("purged_sync_log", TABLES["sync_log"], key="id", in_ranges=True)
PURGED_DOCS = Table(
    "purged_trade_docs", TABLES["trade_docs"], key="doc_id", in_ranges=True
)

# High watermarks for the two copies: the highest log row id, quote id and non-quote document id copied so far.
COPY_WATERMARKS = Table(
    "purged_copy_marks", "log_id BIGINT, quote_id BIGINT, sale_id BIGINT", replace=True
)

PUBLICATIONS = Table("publications", OUTCOMES, key="quote_id")

# Publishing state: the orders that ``failed``, and the highest quote id submitted so far.
PUBLICATION_WATERMARKS = Table(
    "publication_marks", "quote_id BIGINT, failed BOOLEAN", replace=True
)


def merge_ledger(
    log: DataFrame, new_entries: DataFrame, out: OutputFolder
) -> DataFrame:
    """Write the ledger with one entry per order, merging the previous result with the log and then ``new_entries``."""
    entries = merge_entries(
        out.read(MERGED_LEDGER), deduplicate_ledger(get_ledger_rows(log))
    )
    return out.write(MERGED_LEDGER, merge_entries(entries, new_entries))


def purge_orders(
    log: DataFrame, trade_docs: DataFrame, orders: DataFrame, out: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Delete the orders from the folder's copies of the log and the trade documents, and return both copies.

    The first purge creates the copies. Later purges append rows with higher ids and rewrite only the id ranges that
    contain deletions. Use ``renew_copies`` to pick up updates to older rows.

    The same commit deletes the orders from the intake tables in this folder. Their ids are kept as tombstones, so the
    orders are also excluded from later copies, redelivered requests do not store them again, and quote ids are never
    reused.
    """
    for table in (PURGED_LOG, PURGED_DOCS, PURGED_ORDERS):
        out.consolidate(table)
    with scratch_space(out.spark):
        entries_to_purge = materialize(
            _get_entries_to_purge(
                log, trade_docs, materialize(orders.select("order_id").distinct()), out
            )
        )
        new_log, new_docs = get_uncopied_rows(log, trade_docs, out)
        has_new_rows = not (
            out.has(COPY_WATERMARKS) and new_log.isEmpty() and new_docs.isEmpty()
        )
        if has_new_rows or not entries_to_purge.isEmpty():
            log_to_append, docs_to_append = (
                purge_entries(new_log, new_docs, entries_to_purge)
                if has_new_rows
                else (None, None)
            )
            deletions = [
                Deletion(
                    PURGED_LOG,
                    entries_to_purge.select("log_id"),
                    IS_LEDGER_ROW,
                    log_to_append,
                ),
                Deletion(
                    PURGED_DOCS,
                    entries_to_purge.select("quote_id"),
                    IS_QUOTE,
                    docs_to_append,
                ),
                *(
                    Deletion(table, entries_to_purge.select(table.key))
                    for table in (QUOTES, QUOTE_LINES, LEDGER)
                ),
            ]
            last_quote_df = out.spark.sql(
                f"SELECT {get_last_quote_id(trade_docs, out)}L AS quote_id"
            )
            outputs = {
                PURGED_ORDERS: entries_to_purge,
                LAST_QUOTE: last_quote_df,
                COPY_WATERMARKS: _compute_watermarks(
                    new_log, new_docs, out.read(COPY_WATERMARKS)
                ),
            }
            with out.commit() as commit:
                delete_tasks = [
                    partial(deletion.apply, commit) for deletion in deletions
                ]
                run_concurrently(
                    out.spark, [*delete_tasks, partial(commit.write_all, outputs)]
                )
    return out.read(PURGED_LOG), out.read(PURGED_DOCS)


def renew_copies(log: DataFrame, trade_docs: DataFrame, out: OutputFolder) -> None:
    """Resync the copies with the log and the trade documents, excluding everything purged so far.

    This picks up updated and deleted rows, as well as late-arriving rows with low ids. Source and copy are compared by
    digest, and only the id ranges that differ are rewritten.
    """
    copies = dict(
        zip(
            (PURGED_LOG, PURGED_DOCS),
            purge_entries(log, trade_docs, out.read(PURGED_ORDERS)),
        )
    )
    with scratch_space(out.spark), out.commit() as commit:
        for table, df in copies.items():
            if out.has(table):
                sync_table(table, df, commit)
            else:
                commit.write(table, df.repartitionByRange(table.key))
        commit.write(
            COPY_WATERMARKS,
            _compute_watermarks(log, trade_docs, out.read(COPY_WATERMARKS)),
        )


def get_uncopied_rows(
    log: DataFrame, trade_docs: DataFrame, out: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the log rows and trade documents with ids above the copy watermarks."""
    if not out.has(COPY_WATERMARKS):
        return log, trade_docs
    log_filter, quote_filter, sale_filter = (
        "true" if watermark is None else f"{column} > {watermark}L"
        for column, watermark in zip(
            ("id", "doc_id", "doc_id"), out.read(COPY_WATERMARKS).first()
        )
    )
    return log.filter(log_filter), trade_docs.filter(
        f"{IS_QUOTE} AND {quote_filter} OR NOT {IS_QUOTE} AND {sale_filter}"
    )


def _compute_watermarks(
    log: DataFrame, trade_docs: DataFrame, previous_watermarks: DataFrame
) -> DataFrame:
    doc_ids = trade_docs.selectExpr(
        "NULL", f"IF({IS_QUOTE}, doc_id, NULL)", f"IF({IS_QUOTE}, NULL, doc_id)"
    )
    ids = previous_watermarks.union(log.selectExpr("id", "NULL", "NULL")).union(doc_ids)
    return ids.agg(*(F.max(name).alias(name) for name in previous_watermarks.columns))


def _get_entries_to_purge(
    log: DataFrame, trade_docs: DataFrame, orders: DataFrame, out: OutputFolder
) -> DataFrame:
    """Return the orders' ledger rows. Dangling quote ids are set to null, as they may be assigned to later quotes."""
    entries = materialize(
        lookup_join(
            read_current_ledger(log, out, orders),
            orders,
            "order_id",
            ["log_id"],
            "left_semi",
        )
    )
    quote_ids = (
        out.read(QUOTES)
        .select("quote_id")
        .union(trade_docs.filter(IS_QUOTE).select("doc_id"))
    )
    stored_ids = (
        prune_by_keys(quote_ids, entries.select("quote_id"))
        .distinct()
        .selectExpr("quote_id", "quote_id AS stored_id")
    )
    return (
        lookup_join(entries, stored_ids, "quote_id", ["log_id"])
        .drop("quote_id")
        .withColumnRenamed("stored_id", "quote_id")
    )


def _get_unpublished_entries(watermarks: DataFrame, out: OutputFolder) -> DataFrame:
    """Return the ledger rows to publish.

    Quote ids increase monotonically and each run submits all pending rows, so no join against the history is needed.
    """
    ledger = out.read(LEDGER).drop("request_id", "item_count")
    last_submitted_id = watermarks.agg(F.max("quote_id")).first()[0]
    if last_submitted_id is None:
        return ledger
    failed_ids = watermarks.filter("failed").select("quote_id")
    retries = prune_by_keys(ledger, failed_ids).join(
        failed_ids, "quote_id", "left_semi"
    )
    return ledger.filter(F.col("quote_id") > last_submitted_id).unionByName(retries)


def publish_quotes(database: Database, out: OutputFolder) -> DataFrame:
    """Write the orders stored by intake to the live database, and return this run's outcome per order.

    Orders published by an earlier run are skipped, and failed orders are retried.
    """
    out.consolidate(PUBLICATIONS)
    watermarks = out.read(PUBLICATION_WATERMARKS)
    with scratch_space(out.spark), out.commit() as commit:
        ledger = materialize_if_large(_get_unpublished_entries(watermarks, out))
        quotes, lines = (
            prune_by_keys(out.read(table), ledger.select("quote_id"))
            for table in (QUOTES, QUOTE_LINES)
        )
        outcomes = commit.write(PUBLICATIONS, database.publish(quotes, lines, ledger))
        failed = outcomes.filter("outcome = 'failed'").selectExpr(
            "quote_id", "true AS failed"
        )
        submitted_ids = outcomes.select("quote_id").union(watermarks.select("quote_id"))
        commit.write(
            PUBLICATION_WATERMARKS,
            failed.union(submitted_ids.selectExpr("max(quote_id)", "false")),
        )
    return outcomes
