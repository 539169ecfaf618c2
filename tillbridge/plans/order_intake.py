"""Order intake: convert signed order webhooks into quotes, once per order.

An order's header, lines and ledger row are written in one commit, together with the rejects from the same requests.
The ledger and the rejects also serve as deduplication state, which makes the job idempotent: rerunning it over the
same or overlapping deliveries writes no duplicates and changes no quote id.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.operators import error_log
from tillbridge.operators.keyed import prune_by_keys, anti_join
from tillbridge.operators.ledger import get_entries_for_orders, get_ledger_rows
from tillbridge.operators.numbering import RowNumbering, get_max_value
from tillbridge.operators.order_audits import missed_orders
from tillbridge.operators.orders import (
    attach_latest_rate,
    get_new_orders,
    refused_requests,
    validate_requests,
    filter_valid_orders,
)
from tillbridge.operators.quotes import (
    build_ledger_rows,
    build_quote_headers,
    quote_lines,
)
from tillbridge.operators.webhooks import with_body_digest, with_headers
from tillbridge.plans.error_log import ERRORS
from tillbridge.schemas import FX_RATE, MONEY, QUANTITY, TABLES, TAX_RATE
from tillbridge.settings import IntakeSettings
from tillbridge.sources.landing import (
    is_raw_lines,
    extract_deliveries,
    read_webhook_lines,
    get_malformed_lines,
)
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.tables import TableSource
from tillbridge.sources.workspace import materialize, scratch_space

QUOTES = Table(
    "quotes",
    f"""quote_id BIGINT, issued_at TIMESTAMP_NTZ, store STRING, customer STRING, net {MONEY}, tax {MONEY},
    gross {MONEY}, tax_rate {TAX_RATE}, currency STRING, fx_rate {FX_RATE}, note STRING, payment_code STRING,
    clerk STRING, status STRING, terms_code STRING, processed_at TIMESTAMP_NTZ, invoice_name STRING,
    invoice_id STRING""",
    key="quote_id",
    in_ranges=True,
)
QUOTE_LINES = Table(
    "quote_lines",
    f"""quote_id BIGINT, line_no INT, store STRING, sku STRING, unit STRING, quantity {QUANTITY}, amount {MONEY},
    out_quantity {QUANTITY}, out_unit STRING, status STRING, tax_rate {TAX_RATE}""",
    key="quote_id",
    in_ranges=True,
)
LEDGER = Table(
    "order_ledger",
    """order_id BIGINT, quote_id BIGINT, status_code INT, recorded_at TIMESTAMP_NTZ, kind INT, request_id BIGINT,
    item_count INT""",
    key="order_id",
    bucketed=True,
    in_ranges=True,
)
REJECTS = Table(
    "request_rejects",
    "request_id BIGINT, rejected_at TIMESTAMP_NTZ, stage STRING, reason STRING, order_id BIGINT, excerpt STRING",
    key="request_id",
    bucketed=True,
)
DAMAGED_LINES = Table("damaged_lines", "file STRING, line STRING", key="file")
LAST_QUOTE = Table("last_quote", "quote_id BIGINT", replace=True)

# Purged ledger rows. Back-office rows have a ``log_id``, which is their id in the sync log.
PURGED_ORDERS = Table(
    "purged_orders",
    "order_id BIGINT, quote_id BIGINT, request_id BIGINT, log_id BIGINT",
    key="order_id",
)
QUARANTINE = Table(
    "quarantine", REJECTS.schema, replace=True, format="json", partition_by=("stage",)
)

REQUESTS = Table(
    "requests",
    f"""{TABLES["webhook_deliveries"]}, webhook_id STRING, topic STRING, resource STRING, event STRING,
    delivery_id STRING, signature STRING, body_bytes BIGINT, body_sha256 STRING""",
    replace=True,
)
UNREADABLE_LINES = Table("unreadable_lines", "file STRING, line STRING", replace=True)


def get_last_quote_id(trade_docs: DataFrame, out: OutputFolder) -> int:
    """Return the highest quote id ever used. Intake and purges save it, so predicate pushdown skips older documents."""
    quotes = trade_docs.filter("doc_type = 'quote'")
    if not (out.has(LAST_QUOTE) or out.has(LEDGER)):
        return get_max_value(quotes, "doc_id")
    last_saved_id = get_max_value(out.read(LAST_QUOTE), "quote_id") or get_max_value(
        _entries(out), "quote_id"
    )
    return get_max_value(
        quotes.filter(F.col("doc_id") > last_saved_id), "doc_id", default=last_saved_id
    )


def _entries(out: OutputFolder) -> DataFrame:
    """Return the quote id and request id of every order intake has stored, including purged orders."""
    return (
        out.read(LEDGER)
        .select("quote_id", "request_id")
        .union(out.read(PURGED_ORDERS).select("quote_id", "request_id"))
    )


def read_current_ledger(
    log: DataFrame, out: OutputFolder, orders: DataFrame | None = None
) -> DataFrame:
    """Return the unpurged back-office and intake ledger rows, with the columns of ``PURGED_ORDERS``.

    If ``orders`` is given, only the rows for those orders are guaranteed to be included.
    """

    def prune_to_orders(df: DataFrame) -> DataFrame:
        return df if orders is None else prune_by_keys(df, orders.select("order_id"))

    back_office_rows = prune_to_orders(
        get_ledger_rows(log).selectExpr("order_id", "quote_id", "id AS log_id")
    )
    if out.has(PURGED_ORDERS):
        back_office_rows = back_office_rows.join(
            prune_to_orders(out.read(PURGED_ORDERS)),
            ["order_id", "log_id"],
            "left_anti",
        )
    intake_rows = prune_to_orders(out.read(LEDGER)).select(
        "order_id", "quote_id", "request_id"
    )
    return intake_rows.unionByName(back_office_rows, allowMissingColumns=True)


def _get_processed_request_ids(requests: DataFrame, out: OutputFolder) -> DataFrame:
    """Return the ids of previously stored or rejected requests, including at least those in ``requests``.

    Each table is pruned by its own key. This is safe because a redelivered request has the same order id.
    """
    pruned_dfs = (
        prune_by_keys(out.read(table), requests.select(table.key))
        for table in (LEDGER, PURGED_ORDERS, REJECTS)
    )
    return reduce(DataFrame.union, (df.select("request_id") for df in pruned_dfs))


def _split_damaged_lines(
    deliveries: DataFrame, out: OutputFolder
) -> tuple[DataFrame, dict[Table, DataFrame]]:
    """Return the deliveries and, if the input is raw lines, any malformed lines not yet recorded."""
    if not is_raw_lines(deliveries):
        return deliveries, {}
    malformed = materialize(get_malformed_lines(deliveries).distinct())
    recorded = prune_by_keys(out.read(DAMAGED_LINES), malformed.select("file"))
    return extract_deliveries(deliveries), {
        DAMAGED_LINES: malformed.join(recorded, malformed.columns, "left_anti")
    }


def _get_unstored_orders(
    requests: DataFrame, tables: TableSource, out: OutputFolder
) -> DataFrame:
    """Return the orders missing from the ledger. Only a previously unseen request can restore a purged order."""
    order_ids = requests.select("order_id")
    if out.has(PURGED_ORDERS):
        purged = prune_by_keys(out.read(PURGED_ORDERS), order_ids)
        purged_order_requests = get_entries_for_orders(
            filter_valid_orders(requests).select("order_id", "request_id"),
            purged,
            ["request_id"],
        )
        requests = anti_join(
            requests,
            purged_order_requests.join(
                _get_processed_request_ids(requests, out), "request_id", "left_semi"
            ),
            "request_id",
        )
    stored_order_ids = read_current_ledger(
        tables.read("sync_log"), out, order_ids
    ).select("order_id")
    return attach_latest_rate(
        get_new_orders(requests, stored_order_ids), tables.read("exchange_rates")
    )


def _assign_quote_ids(
    orders: DataFrame, tables: TableSource, out: OutputFolder
) -> RowNumbering:
    return RowNumbering(
        orders,
        ["order_id"],
        "quote_id",
        after=get_last_quote_id(tables.read("trade_docs"), out),
    )


def _build_output_tables(
    numbering: RowNumbering,
    tables: TableSource,
    settings: IntakeSettings,
    now: datetime,
) -> dict[Table, DataFrame]:
    orders = numbering.rows().filter("has_rate")
    prices = prune_by_keys(
        tables.read("unit_prices"), orders.selectExpr("explode(line_items.sku) AS sku")
    )
    return {
        QUOTES: build_quote_headers(orders, settings),
        QUOTE_LINES: quote_lines(orders, prices, settings),
        LEDGER: build_ledger_rows(orders, now),
        LAST_QUOTE: orders.selectExpr(
            f"coalesce(max(quote_id), {numbering.after}L) AS quote_id"
        ),
    }


def take_in_orders(
    deliveries: DataFrame,
    tables: TableSource,
    settings: IntakeSettings,
    out: OutputFolder,
    now: datetime,
    log_errors: bool = False,
) -> None:
    """Store the new orders from the deliveries, and record every other request except pings as a reject.

    Quote ids are assigned in order id sequence, continuing from the highest id so far. With ``log_errors``, rejects
    are also written to the folder's error log. ``deliveries`` may also be raw lines from ``read_webhook_lines``, in
    which case malformed lines are recorded in the same commit.
    """
    with scratch_space(out.spark):
        validate_and_store_orders(deliveries, tables, settings, out, now, log_errors)


def validate_and_store_orders(
    deliveries: DataFrame,
    tables: TableSource,
    settings: IntakeSettings,
    out: OutputFolder,
    now: datetime,
    log_errors: bool = False,
) -> DataFrame:
    """Like ``take_in_orders``, but run in the caller's ``scratch_space`` and return the validated requests."""
    for table in (QUOTES, QUOTE_LINES, LEDGER, REJECTS, DAMAGED_LINES):
        out.consolidate(table)
    deliveries, malformed_output = _split_damaged_lines(deliveries, out)
    requests = materialize(validate_requests(deliveries, settings))
    numbering = _assign_quote_ids(
        _get_unstored_orders(requests, tables, out), tables, out
    )
    rejects = anti_join(
        refused_requests(requests, numbering.rows()),
        _get_processed_request_ids(requests, out),
        "request_id",
    )
    outputs = (
        _build_output_tables(numbering, tables, settings, now)
        | {REJECTS: rejects}
        | malformed_output
    )
    if log_errors:
        outputs[ERRORS] = error_log.refused_requests(rejects)
    out.write_all(outputs)
    return requests


def store_missed_orders(
    deliveries: DataFrame,
    tables: TableSource,
    settings: IntakeSettings,
    out: OutputFolder,
    now: datetime,
) -> None:
    """Backfill valid orders from the shop's landed pages that had no valid delivery. Their request id is null."""
    with scratch_space(out.spark):
        deliveries, malformed_output = _split_damaged_lines(deliveries, out)
        requests = validate_requests(deliveries, settings)
        known_orders = read_current_ledger(tables.read("sync_log"), out).unionByName(
            out.read(PURGED_ORDERS)
        )
        missed = missed_orders(
            tables.read("shop_calls"), requests, known_orders, settings
        )
        valid_orders = missed.filter("verdict = 'ok'").selectExpr(
            "*", "bigint(NULL) AS request_id"
        )
        numbering = _assign_quote_ids(
            attach_latest_rate(valid_orders, tables.read("exchange_rates")), tables, out
        )
        out.write_all(
            _build_output_tables(numbering, tables, settings, now) | malformed_output
        )


def read_stored_orders(out: OutputFolder) -> DataFrame:
    """Return the ledger row and quote header of every order stored by intake."""
    return out.read(LEDGER).join(out.read(QUOTES), "quote_id")


def with_duplicate_counts(orders: DataFrame, out: OutputFolder) -> DataFrame:
    """Add a ``duplicates`` column counting each order's valid deliveries that were rejected as duplicates."""
    counts = (
        out.read(REJECTS).filter("reason = 'duplicate'").groupBy("order_id").count()
    )
    return (
        orders.join(counts, "order_id", "left")
        .withColumn("duplicates", F.zeroifnull("count"))
        .drop("count")
    )


def quarantine_rejects(
    deliveries: DataFrame,
    tables: TableSource,
    settings: IntakeSettings,
    out: OutputFolder,
) -> DataFrame:
    """Write the rejected requests as JSON Lines, partitioned by stage, overwriting the previous output.

    No orders are stored, so this also serves as a dry run that shows what intake would reject.
    """
    with scratch_space(out.spark):
        validated = validate_requests(deliveries, settings)
        required_columns = (
            "request_id",
            "received_at",
            "outcome",
            "verdict",
            "order_id",
            "excerpt",
        )
        requests = materialize(validated.select(*required_columns))
        rejects = refused_requests(
            requests, _get_unstored_orders(requests, tables, out)
        )
        return out.write(QUARANTINE, anti_join(rejects, _entries(out), "request_id"))


def load_requests(path: str, out: OutputFolder) -> DataFrame:
    """Load landed JSON Lines files into a table with one row per request, and store malformed lines separately."""
    lines = read_webhook_lines(out.spark, path)
    requests = with_body_digest(
        with_headers(extract_deliveries(lines).dropDuplicates(["request_id"]))
    )
    out.write_all({REQUESTS: requests, UNREADABLE_LINES: get_malformed_lines(lines)})
    return out.read(REQUESTS)
