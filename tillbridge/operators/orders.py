"""Validate webhook requests, extracting valid orders and a reason for each rejected request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import ORDER_STATUS_CODES
from tillbridge.functions.documents import (
    array_size_or_zero,
    with_pushdown_barrier,
    parse_object,
)
from tillbridge.functions.metadata import get_meta_value
from tillbridge.functions.money import parse_amount, percent, split_tax
from tillbridge.functions.times import parse_shop_time, to_utc
from tillbridge.operators.keyed import first_per_key, anti_join
from tillbridge.operators.webhooks import precheck_outcome
from tillbridge.schemas import ORDER
from tillbridge.settings import IntakeSettings

# The metadata keys under which the checkout stores the buyer's receipt details.
RECEIPT_KEYS = {
    "receipt_type": "billing_comprobante",
    "tax_id": "billing_ruc",
    "personal_id": "billing_dni",
}

# Number of body characters included in the reject record of a request with an invalid signature.
EXCERPT_LENGTH = 100


def status_code(status: Column | str) -> Column:
    """Map a shop status to its ledger code, or null if the status is unknown."""
    map_entries = ", ".join(
        f"'{name}', {code}" for name, code in ORDER_STATUS_CODES.items()
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), status)


def validate_orders(documents: DataFrame, time_zone: str) -> DataFrame:
    """Parse flattened order documents into typed columns, and add the receipt details and a ``verdict``.

    The verdict is the first match among no_id, no_items, bad_total, bad_date and ok. An invalid field does not
    affect the others. ``created_at`` is UTC, while ``order_day`` is the date in the shop's time zone.
    """
    local_time = parse_shop_time(F.col("date_created"))
    parsed_orders = documents.withColumns(
        {
            "order_id": F.col("id"),
            "item_count": array_size_or_zero("line_items"),
            "gross": parse_amount(F.col("total")),
            "created_at": to_utc(local_time, time_zone),
            "order_day": local_time.cast("DATE"),
            **{
                name: get_meta_value(F.col("meta_data"), key)
                for name, key in RECEIPT_KEYS.items()
            },
        }
    )
    verdict = F.expr(
        """CASE WHEN order_id IS NULL THEN 'no_id' WHEN item_count = 0 THEN 'no_items'
                WHEN gross IS NULL THEN 'bad_total' WHEN created_at IS NULL THEN 'bad_date' ELSE 'ok' END"""
    )
    return parsed_orders.withColumn("verdict", verdict).drop(
        "id", "total", "date_created", "meta_data"
    )


def validate_requests(deliveries: DataFrame, settings: IntakeSettings) -> DataFrame:
    """Return one row per delivery with its ``outcome`` and, if accepted, its order fields and ``verdict``.

    This is the only step that reads request bodies, and it avoids a shuffle. Deduplication is left to later
    steps, when the rows are much smaller.
    """
    documents = deliveries.withColumn(
        "outcome", with_pushdown_barrier(precheck_outcome(deliveries, settings.secret))
    ).select(
        "request_id",
        "received_at",
        "outcome",
        F.expr(
            f"IF(outcome = 'bad_signature', left(body, {EXCERPT_LENGTH}), NULL) AS excerpt"
        ),
        with_pushdown_barrier(
            F.when(F.isnull("outcome"), parse_object("body", ORDER))
        ).alias("document"),
    )
    status_columns = {
        "outcome": F.expr(
            "coalesce(outcome, IF(document IS NULL, 'bad_json', 'accepted'))"
        ),
        "verdict": F.expr("IF(document IS NULL, NULL, verdict)"),
    }
    orders = validate_orders(documents.select("*", "document.*"), settings.time_zone)
    return orders.withColumns(status_columns).drop("document")


def filter_valid_orders(requests: DataFrame) -> DataFrame:
    """Filter the output of ``validate_requests`` to authenticated requests that contain a valid order."""
    return requests.filter("verdict = 'ok'").drop("outcome", "excerpt", "verdict")


def get_new_orders(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the first valid delivery of each order that is not yet in the ledger.

    Validation runs before deduplication, so a forged or malformed delivery cannot displace a later valid one.
    """
    first_deliveries = first_per_key(
        filter_valid_orders(requests), ["order_id"], ["received_at", "request_id"]
    )
    return anti_join(first_deliveries, ledger, "order_id")


def attach_latest_rate(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``fx_rate`` (the latest official rate, regardless of order date) and ``has_rate`` (false if none exists)."""
    latest_rate = rates.agg(F.max(F.struct("rate_date", "official"))).scalar()
    return orders.withColumns(
        {"fx_rate": latest_rate["official"], "has_rate": latest_rate.isNotNull()}
    )


def with_tax(orders: DataFrame, settings: IntakeSettings) -> DataFrame:
    """Add ``net`` and ``tax``, derived from the order total. The shop's own tax fields are ignored."""
    net, tax = split_tax(F.col("gross"), percent(settings.tax_rate))
    return orders.withColumns({"net": net, "tax": tax})


def refused_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per rejected request, excluding pings, with the rejection stage and reason.

    ``orders`` is the output of ``get_new_orders`` for the validated requests, with the latest rate attached.
    """
    return (
        requests.filter("outcome <> 'ping'")
        .select(
            "request_id", "received_at", "outcome", "verdict", "order_id", "excerpt"
        )
        .dropDuplicates(["request_id"])
        .join(orders.select("request_id", "has_rate"), "request_id", "left")
        .filter("NOT has_rate <=> true")
        .selectExpr(
            "request_id",
            "received_at AS rejected_at",
            "IF(outcome = 'accepted', 'order', 'webhook') AS stage",
            """CASE WHEN outcome <> 'accepted' THEN outcome WHEN verdict <> 'ok' THEN verdict
                    WHEN has_rate IS NULL THEN 'duplicate' ELSE 'no_rate' END AS reason""",
            "order_id",
            "excerpt",
        )
    )
