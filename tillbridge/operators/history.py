"""Build price and stock history as validity periods (SCD Type 2), and join orders to it as of their order time.

A series is one SKU's price, or its stock at one store. Its changes are ordered by id. Timestamps can be out of order,
so a change's effective time is the running maximum timestamp of its series, including the change itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import Kind
from tillbridge.functions.documents import with_pushdown_barrier, parse_object
from tillbridge.functions.text import is_blank
from tillbridge.operators.series import slice_series, with_window_columns
from tillbridge.schemas import MONEY, QUANTITY

# At this precision Spark would round quantity * price difference to nine decimals. Subtracting two products is exact.
_PRICE_GAP = "try_cast(quantity * charged_price - CAST(quantity * list_price AS DECIMAL(33,6)) AS DECIMAL(28,2))"


def get_value_changes(log: DataFrame) -> DataFrame:
    """Return valid price and stock changes, synced or not, with their ``series`` key. Null values default to 0."""
    changes = log.filter(~is_blank("item")).withColumnsRenamed(
        {"id": "change_id", "item": "sku"}
    )
    prices = (
        changes.filter(f"kind = {Kind.PRICE}")
        .withColumn(
            "fields", with_pushdown_barrier(parse_object("payload", f"precio {MONEY}"))
        )
        .filter("fields IS NOT NULL")
        .selectExpr(
            "change_id",
            "changed_at",
            "sku",
            "kind",
            f"CAST(zeroifnull(fields.precio) AS {MONEY}) AS price",
        )
    )
    stock_levels = changes.filter(f"kind = {Kind.STOCK}").selectExpr(
        "change_id",
        "changed_at",
        "sku",
        "kind",
        "store",
        f"CAST(zeroifnull(stock) AS {QUANTITY}) AS stock",
    )
    return prices.unionByName(stock_levels, allowMissingColumns=True).selectExpr(
        "struct(sku, kind, store) AS series",
        "change_id",
        "changed_at",
        "price",
        "stock",
    )


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Keep each change from ``get_value_changes`` that ``starts`` a period, plus the latest change in each series.

    Among changes with the same effective time only the last is kept, and it starts a period only if the value differs.
    A future change can still supersede the latest one and shift the end of the preceding period. All earlier
    periods are marked ``is_final``.
    """
    windowed = with_window_columns(
        slice_series(changes, "change_id"),
        "change_id",
        highest_before={"reached": "changed_at"},
        following={"next_at": "changed_at"},
    )
    deduplicated = windowed.selectExpr(
        "*",
        "greatest(changed_at, reached) AS valid_from",
        "next_at IS NULL AS is_newest",
    ).filter("is_newest OR next_at > valid_from")
    effective = (
        with_window_columns(
            deduplicated,
            "change_id",
            highest_before={"previous": "struct(change_id, price, stock)"},
        )
        .selectExpr(
            "*", "NOT (price <=> previous.price AND stock <=> previous.stock) AS starts"
        )
        .filter("starts OR is_newest")
    )
    return with_window_columns(
        effective,
        "change_id",
        following={"successor": "struct(valid_from, starts, is_newest)"},
    ).selectExpr(
        "change_id",
        "series.*",
        "price",
        "stock",
        "valid_from",
        "IF(successor.starts, successor.valid_from, NULL) AS valid_to",
        "starts",
        "successor.is_newest <=> false AS is_final",
    )


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Build contiguous periods from ``get_value_changes`` output. ``valid_to`` is exclusive, and null for the last."""
    return get_effective_changes(changes).filter("starts").drop("starts", "is_final")


def join_order_lines_to_history(
    orders: DataFrame, history: DataFrame, store: str
) -> DataFrame:
    """As-of join each order line to the list price and store stock at order time, or null if none was in effect.

    ``price_gap`` is the amount charged above the list price, and ``oversold`` flags a line whose quantity alone exceeds
    the stock. Lines and periods are sorted into one timeline per SKU to avoid a join explosion on hot SKUs.
    """
    order_lines = orders.select(
        "order_id", "created_at", F.posexplode("line_items").alias("position", "item")
    ).selectExpr(
        "struct(item.sku AS sku) AS series",
        "struct(created_at AS time, true AS is_line, order_id AS id, position) AS moment",
        "item.quantity",
        "item.price AS charged_price",
    )
    period_starts = history.filter(
        (F.col("kind") == Kind.PRICE) | (F.col("store") == store)
    ).selectExpr(
        "struct(sku) AS series",
        "struct(valid_from AS time, false AS is_line, change_id AS id, 0 AS position) AS moment",
        "price",
        "stock",
    )
    timeline = slice_series(
        order_lines.unionByName(period_starts, allowMissingColumns=True), "moment"
    )
    forward_fill_exprs = {
        f"last_{name}": f"IF({name} IS NULL, NULL, struct(moment.time, {name}))"
        for name in ("price", "stock")
    }
    return (
        with_window_columns(timeline, "moment", highest_before=forward_fill_exprs)
        .filter("moment.is_line")
        .selectExpr(
            "moment.id AS order_id",
            "moment.position + 1 AS line_no",
            "series.sku",
            "moment.time AS ordered_at",
            "quantity",
            "charged_price",
            "last_price.price AS list_price",
            "last_stock.stock",
        )
        .selectExpr("*", f"{_PRICE_GAP} AS price_gap", "quantity > stock AS oversold")
    )
