"""Operations on the order ledger, which maps shop orders to quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import Kind
from tillbridge.operators.keyed import (
    first_per_key,
    lookup_join,
    materialize_if_large,
    anti_join,
    anti_join_where,
)

IS_LEDGER_ROW = f"kind = {Kind.WEB_ORDER}"
IS_QUOTE = "doc_type = 'quote'"


def get_ledger_rows(log: DataFrame) -> DataFrame:
    """Return the sync log's ledger rows, which may have duplicate orders and null order or quote ids."""
    return log.filter(f"kind = {Kind.WEB_ORDER}").selectExpr(
        "id",
        "sale_id AS order_id",
        "quote_id",
        "status_code",
        "changed_at AS recorded_at",
    )


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Return the first recorded entry for each order."""
    return first_per_key(
        ledger.filter("order_id IS NOT NULL"), ["order_id"], ["id"]
    ).drop("id")


def merge_entries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append incoming entries for new orders, flagged by ``is_new``. Existing entries are never updated."""
    columns = ["order_id", "quote_id", "status_code", "recorded_at"]
    new_entries = anti_join(incoming, existing, "order_id").selectExpr(
        *columns, "true AS is_new"
    )
    return existing.selectExpr(*columns, "false AS is_new").unionByName(new_entries)


def get_entries_for_orders(
    ledger: DataFrame, orders: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Return the ledger rows for the given orders. ``orders`` may contain duplicates."""
    return lookup_join(
        materialize_if_large(ledger),
        orders.select("order_id").distinct(),
        "order_id",
        spread_by,
        "left_semi",
    )


def purge_entries(
    log: DataFrame, trade_docs: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove ledger rows in ``entries.log_id`` from the log and quotes in ``entries.quote_id`` from the documents.

    A quote is removed even if another order references it. Sales and other kinds of log rows can share ids with
    quotes and orders, but are never removed.
    """
    return (
        anti_join_where(log, IS_LEDGER_ROW, entries.selectExpr("log_id AS id"), "id"),
        anti_join_where(
            trade_docs, IS_QUOTE, entries.selectExpr("quote_id AS doc_id"), "doc_id"
        ),
    )


def compute_order_balances(entries: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count each order's ledger rows and distinct quotes, and sum those quotes' line counts and gross amounts.

    ``entries`` are ledger rows with an ``origin`` and a ``purged`` flag; ``quotes`` have a ``lines`` count and a
    ``gross`` amount. An order is purged if all its entries are.
    """
    order_quotes = (
        entries.filter("order_id IS NOT NULL")
        .groupBy("order_id", "quote_id")
        .agg(
            F.expr("min(struct(purged, origin)) AS state"),
            F.expr("count_if(NOT purged) AS ledger_rows"),
        )
    )
    return (
        lookup_join(
            materialize_if_large(order_quotes),
            quotes.selectExpr("*", "true AS is_stored"),
            "quote_id",
            ["order_id"],
        )
        .groupBy("order_id")
        .agg(
            F.expr("min(state).origin AS origin"),
            F.expr("min(state).purged AS purged"),
            F.expr("sum(ledger_rows) AS ledger_rows"),
            F.expr("count(is_stored) AS quotes_left"),
            F.expr("zeroifnull(sum(lines)) AS lines_left"),
            F.expr("CAST(zeroifnull(sum(gross)) AS DECIMAL(28,2)) AS gross_left"),
        )
    )


def build_purge_report(
    before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Compare ``(log, trade_docs)`` snapshots, flagging removed ledger rows and quotes and counting remaining lines."""

    def to_records(log: DataFrame, trade_docs: DataFrame) -> DataFrame:
        quotes = trade_docs.filter("doc_type = 'quote'").selectExpr(
            "'quote' AS record_type",
            "doc_id AS record_id",
            "array_size(doc_lines) AS lines",
        )
        ledger = get_ledger_rows(log).selectExpr(
            "'ledger' AS record_type", "id AS record_id"
        )
        return ledger.unionByName(quotes, allowMissingColumns=True)

    remaining = to_records(*after).withColumn("kept", F.lit(True))
    return (
        to_records(*before)
        .drop("lines")
        .join(remaining, ["record_type", "record_id"], "left")
        .selectExpr(
            "record_type",
            "record_id",
            "kept IS NULL AS removed",
            "IF(record_type = 'quote', coalesce(lines, 0), NULL) AS lines_left",
        )
    )


def find_integrity_violations(
    ledger: DataFrame, trade_docs: DataFrame, web_customer: str
) -> DataFrame:
    """Check that ledger rows and web quotes map one-to-one, returning one row per record and violation."""
    ledger = materialize_if_large(ledger.select("id", "order_id", "quote_id"))
    quotes = trade_docs.filter("doc_type = 'quote'").selectExpr(
        "doc_id AS quote_id", "customer"
    )
    first_ids = ledger.groupBy("order_id").agg(F.expr("min(id) AS first_id"))
    referenced_quotes = (
        ledger.groupBy("quote_id")
        .agg(F.expr("min(order_id) <> max(order_id) AS is_shared"))
        .join(quotes.selectExpr("quote_id", "true AS is_stored"), "quote_id", "left")
    )
    enriched = lookup_join(
        lookup_join(ledger, first_ids, "order_id", ["id"]),
        referenced_quotes,
        "quote_id",
        ["id"],
    )
    conditions = {
        "no_order": "order_id IS NULL",
        "repeated_order": "id > first_id",
        "no_quote_id": "quote_id IS NULL",
        "missing_quote": "quote_id IS NOT NULL AND is_stored IS NULL",
        "shared_quote": "is_shared",
    }
    violations = F.array_compact(
        F.array(
            [F.when(F.expr(condition), name) for name, condition in conditions.items()]
        )
    )
    ledger_violations = enriched.select(
        F.explode(violations).alias("fault"),
        F.col("id").alias("record_id"),
        "order_id",
        "quote_id",
    )
    orphaned_quotes = anti_join(
        quotes.filter(F.col("customer") == web_customer), ledger, "quote_id"
    )
    return ledger_violations.unionByName(
        orphaned_quotes.selectExpr(
            "'unlisted_quote' AS fault", "quote_id AS record_id", "quote_id"
        ),
        allowMissingColumns=True,
    )
