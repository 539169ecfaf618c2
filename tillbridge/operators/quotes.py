"""Build the back office records for a web order: a quote header, quote lines and a ledger row."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import DEFAULT_UNIT, Kind
from tillbridge.functions.documents import entries
from tillbridge.functions.money import parse_amount, percent
from tillbridge.functions.text import null_as_empty
from tillbridge.functions.times import utc_literal
from tillbridge.operators.keyed import lookup_join
from tillbridge.operators.orders import status_code, with_tax
from tillbridge.operators.prices import get_sale_units
from tillbridge.schemas import MONEY, QUANTITY
from tillbridge.settings import IntakeSettings

# The note the clerk uses to issue the receipt: receipt type, tax id, company, personal id, first and last name.
NOTE_FORMAT = (
    "VENTA ECOMMERCE - TIPO:%s - RUC: %s - RazonSocial: %s - DNI: %s - NOMBRES: %s %s"
)

# The back office's codes for an open, uninvoiced web quote.
HEADER_CODES = {
    "currency": "S",
    "payment_code": "01",
    "terms_code": "00",
    "status": " ",
    "invoice_id": "0",
}
ITEM_STATUS = " "
SHIPPING_STATUS = ""

# Matches the shipping method title for in-store pickup.
STORE_PICKUP_PATTERN = "(?i)recogida.+local"


def build_quote_headers(orders: DataFrame, settings: IntakeSettings) -> DataFrame:
    """Add the quote header columns to each order, overwriting ``status`` with the quote status."""
    company, first_name, last_name = (
        null_as_empty(f"billing.{name}")
        for name in ("company", "first_name", "last_name")
    )
    note = F.format_string(
        NOTE_FORMAT,
        "receipt_type",
        "tax_id",
        company,
        "personal_id",
        first_name,
        last_name,
    )
    return with_tax(orders, settings).withColumns(
        {
            "issued_at": F.col("created_at"),
            "processed_at": F.col("created_at"),
            "note": note,
            "store": F.lit(settings.store),
            "customer": F.lit(settings.customer),
            "tax_rate": percent(settings.tax_rate),
            "clerk": F.lit(settings.clerk),
            "invoice_name": F.lit(settings.invoice_name),
            **{name: F.lit(code) for name, code in HEADER_CODES.items()},
        }
    )


def _build_line(sku: Column, quantity: Column, amount: Column, is_item: bool) -> Column:
    return F.struct(
        sku.alias("sku"),
        quantity.alias("quantity"),
        amount.alias("amount"),
        F.lit(is_item).alias("is_item"),
    )


def _build_item_lines() -> Column:
    """Build one line per item. The amount is quantity times price, not the total sent by the shop."""
    return F.transform(
        "line_items",
        lambda item: _build_line(
            item["sku"],
            item["quantity"],
            (item["quantity"] * item["price"]).try_cast(MONEY),
            True,
        ),
    )


def _build_shipping_lines(shipping_sku: str) -> Column:
    """Build one line per shipping method, including free shipping but excluding in-store pickup."""
    delivery_lines = F.filter(
        entries("shipping_lines"),
        lambda line: ~null_as_empty(line["method_title"]).rlike(STORE_PICKUP_PATTERN),
    )
    return F.transform(
        delivery_lines,
        lambda line: _build_line(
            F.lit(shipping_sku),
            F.lit(1).cast(QUANTITY),
            parse_amount(line["total"]),
            False,
        ),
    )


def quote_lines(
    orders: DataFrame, prices: DataFrame, settings: IntakeSettings
) -> DataFrame:
    """Explode each order into item lines followed by shipping lines, numbered from 1, keeping the order columns."""
    all_lines = F.concat(
        _build_item_lines(), _build_shipping_lines(settings.shipping_sku)
    )
    lines = orders.select(
        "*", F.posexplode(all_lines).alias("position", "line")
    ).select("*", "line.*")
    is_item = F.col("is_item")
    unit = F.coalesce(F.when(is_item, F.col("sale_unit")), F.lit(DEFAULT_UNIT))
    return (
        lookup_join(
            lines, get_sale_units(prices), "sku", spread_by=["order_id", "position"]
        )
        .withColumns(
            {
                "line_no": F.col("position") + 1,
                "store": F.lit(settings.store),
                "unit": unit,
                "out_quantity": F.col("quantity"),
                "out_unit": unit,
                "status": F.when(is_item, ITEM_STATUS).otherwise(SHIPPING_STATUS),
                "tax_rate": percent(settings.tax_rate),
            }
        )
        .drop(
            "line_items", "shipping_lines", "position", "line", "is_item", "sale_unit"
        )
    )


def build_ledger_rows(orders: DataFrame, now: datetime) -> DataFrame:
    """Build the ledger rows that link each numbered order to its quote and originating request."""
    return orders.select(
        "order_id",
        "quote_id",
        status_code("status").alias("status_code"),
        utc_literal(now).alias("recorded_at"),
        F.lit(Kind.WEB_ORDER).alias("kind"),
        "request_id",
        "item_count",
    )
