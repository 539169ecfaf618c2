"""Compare product, price and stock changes with the shop to decide what to create, patch or skip."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import SKU_KINDS, Kind
from tillbridge.functions.text import normalize_text
from tillbridge.operators.catalog import get_listings_by_sku, with_shop_defaults
from tillbridge.operators.changes import filter_pending, validate_and_compact
from tillbridge.operators.keyed import first_per_key, last_per_key
from tillbridge.operators.payloads import decode_valid_payloads
from tillbridge.operators.prices import get_backfill_prices
from tillbridge.schemas import MONEY, QUANTITY
from tillbridge.sources.workspace import materialize


class _FieldSpec(NamedTuple):
    """The change kind that sets a shop field, with SQL expressions for its target value and update condition."""

    kind: int
    value: str
    differs: str


# Names are never cleared, and a change without a category preserves the shop's categories. Except for the
# low-stock level, a null shop value means unknown and is treated as different from any other value.
_FIELD_SPECS = {
    "name": _FieldSpec(
        Kind.PRODUCT, "descripcion", "name IS NOT NULL AND NOT name <=> shop_name"
    ),
    "ean": _FieldSpec(Kind.PRODUCT, "coalesce(codean, '')", "NOT ean <=> shop_ean"),
    "short_description": _FieldSpec(
        Kind.PRODUCT,
        "coalesce(unidad, '')",
        "NOT short_description <=> shop_short_description",
    ),
    "low_stock_amount": _FieldSpec(
        Kind.PRODUCT,
        "nullifzero(stockmin)",
        "NOT low_stock_amount <=> shop_low_stock_amount",
    ),
    "remote_category_id": _FieldSpec(
        Kind.PRODUCT,
        "nullifzero(remote_category_id)",
        "array_position(shop_category_ids, remote_category_id) = 0",
    ),
    "regular_price": _FieldSpec(
        Kind.PRICE,
        f"CAST(zeroifnull(precio) AS {MONEY})",
        "NOT regular_price <=> shop_regular_price",
    ),
    "stock_quantity": _FieldSpec(
        Kind.STOCK,
        f"CAST(zeroifnull(stock) AS {QUANTITY})",
        "NOT stock_quantity <=> shop_stock_quantity",
    ),
}


def build_shop_view(shop_products: DataFrame) -> DataFrame:
    """Return one shop product per SKU, normalized so that null, '' and 0 do not trigger redundant patches."""
    return get_listings_by_sku(shop_products).select(
        "sku",
        "remote_id",
        *(
            normalize_text(name).alias(name)
            for name in ("name", "ean", "short_description")
        ),
        F.nullifzero("low_stock_amount").alias("low_stock_amount"),
        "category_ids",
        F.zeroifnull("regular_price").cast(MONEY).alias("regular_price"),
        F.zeroifnull("stock_quantity").cast(QUANTITY).alias("stock_quantity"),
    )


def with_shop_prefix(shop_view: DataFrame) -> DataFrame:
    """Prefix the shop view's value columns with ``shop_`` to avoid name collisions when joining to local values."""
    return shop_view.withColumnsRenamed(
        {
            name: f"shop_{name}"
            for name in shop_view.columns
            if name not in ("sku", "remote_id")
        }
    )


def build_patches(
    changes: DataFrame, shop_view: DataFrame, store: str, kind: int | None = None
) -> DataFrame:
    """Build the minimal patches that sync ``shop_view`` with valid changes, optionally limited to one kind.

    Only each SKU's latest product change, price change and stock change at ``store`` are used, and each yields at most
    one patch. ``changed`` lists the fields that hold new values; the other fields are null, and the ``shop_``
    columns hold the old values. A null ``low_stock_amount`` listed in ``changed`` means the field should be cleared.
    """
    relevant = changes.filter((F.col("kind") != Kind.STOCK) | (F.col("store") == store))
    if kind:
        latest = last_per_key(relevant.filter(F.col("kind") == kind), ["item"], ["id"])
    else:
        latest = last_per_key(relevant, ["item", "kind"], ["id"])
    specs = {
        name: spec for name, spec in _FIELD_SPECS.items() if kind in (None, spec.kind)
    }
    target_values = (
        latest if kind == Kind.STOCK else decode_valid_payloads(latest)
    ).selectExpr(
        "item AS sku",
        "id AS change_id",
        "kind",
        *(f"{spec.value} AS {name}" for name, spec in specs.items()),
    )
    update_conditions = {
        name: f"kind = {spec.kind} AND {spec.differs}" for name, spec in specs.items()
    }
    changed_fields_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in update_conditions.items()
    )
    patch_columns = {
        name: F.expr(f"IF({condition}, {name}, NULL)")
        for name, condition in update_conditions.items()
    }
    return (
        target_values.join(with_shop_prefix(shop_view), "sku")
        .filter(" OR ".join(update_conditions.values()))
        .withColumns(
            {
                "changed": F.expr(f"array_compact(array({changed_fields_sql}))"),
                **patch_columns,
            }
        )
    )


def get_missing_sku_changes(compacted: DataFrame, shop_view: DataFrame) -> DataFrame:
    """Return the compacted changes for SKUs that do not exist in the shop."""
    return compacted.join(shop_view.selectExpr("sku AS item"), "item", "left_anti")


def get_create_changes(missing_sku_changes: DataFrame) -> DataFrame:
    """Return the earliest change for each missing SKU, which is the one that creates the product."""
    return first_per_key(missing_sku_changes, ["item"], ["id"])


def build_new_products(
    missing_sku_changes: DataFrame, products: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build a complete shop product for each SKU returned by ``get_missing_sku_changes``.

    A change without a name is too incomplete to create a product, so it is ``backfilled`` from the catalog and
    the price list. Stock starts at 0 and is patched afterwards, like the SKU's other changes.
    """
    catalog = products.selectExpr(
        "sku AS item", "true AS is_product", "name", "unit", "ean", "min_stock"
    )
    backfill_prices = get_backfill_prices(prices, products).selectExpr(
        "sku AS item", "true AS is_priced", "price"
    )
    new_products = (
        decode_valid_payloads(get_create_changes(missing_sku_changes))
        .withColumn("backfilled", F.isnull("descripcion"))
        .join(catalog, "item", "left")
        .join(backfill_prices, "item", "left")
        .selectExpr(
            "item AS sku",
            "id AS change_id",
            "backfilled",
            "IF(backfilled AND is_product, name, descripcion) AS name",
            "IF(backfilled AND is_product, unit, unidad) AS short_description",
            "IF(backfilled AND is_product, ean, codean) AS ean",
            "IF(backfilled AND is_product, min_stock, stockmin) AS low_stock_amount",
            "remote_category_id",
            """CASE WHEN backfilled AND is_priced THEN price
                    WHEN backfilled AND is_product THEN 0 ELSE precio END AS regular_price""",
            "0 AS stock_quantity",
        )
    )
    return with_shop_defaults(new_products)


def route_changes(log: DataFrame, shop_view: DataFrame, store: str) -> DataFrame:
    """Assign each pending SKU change an action: rejected, superseded, create, after_create, update or noop.

    Actions are computed for the much smaller compacted set and joined back on the unique change id, so hot SKUs
    do not skew the join.
    """
    changes = filter_pending(log, SKU_KINDS)
    validated = materialize(validate_and_compact(changes))
    compacted = validated.filter("reason IS NULL")
    creates = get_create_changes(
        get_missing_sku_changes(compacted, shop_view)
    ).selectExpr("id", "'create' AS sent_as")
    updates = build_patches(compacted, shop_view, store).selectExpr(
        "change_id AS id", "'update' AS sent_as"
    )
    actions = (
        compacted.join(shop_view.selectExpr("sku AS item", "remote_id"), "item", "left")
        .join(creates.unionByName(updates), "id", "left")
        .selectExpr(
            "id",
            "coalesce(sent_as, IF(remote_id IS NULL, 'after_create', 'noop')) AS action",
            "remote_id",
        )
    )
    rejected = validated.filter("reason IS NOT NULL").selectExpr(
        "id", "'rejected' AS action"
    )
    return (
        changes.select("id")
        .join(actions.unionByName(rejected, allowMissingColumns=True), "id", "left")
        .selectExpr(
            "id AS change_id", "coalesce(action, 'superseded') AS action", "remote_id"
        )
    )
