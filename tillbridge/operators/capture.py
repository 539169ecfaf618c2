"""Change data capture (CDC): convert before/after images of back-office rows into change events for the shop.

Inserts always produce a change, updates only when a tracked column differs, and deletes are ignored. Duplicate images
count once; deduplication runs after filtering and projection, when there is less data to shuffle.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import Kind
from tillbridge.functions.text import fullmatch
from tillbridge.functions.times import utc_literal
from tillbridge.operators.catalog import with_categories
from tillbridge.operators.differences import where_different
from tillbridge.operators.keyed import lookup_join
from tillbridge.operators.numbering import number_rows
from tillbridge.operators.payloads import encode_payload, with_product_fields
from tillbridge.operators.prices import get_capture_prices
from tillbridge.settings import require

# SQL templates that normalize a column for comparison. Padding and null-versus-empty differences are not changes.
_COMPARE_AS_IS = "{}"
_COMPARE_AS_TEXT = "coalesce(rtrim({}), '')"
_COMPARE_AS_FLAG = "coalesce({}, 0)"
_COMPARE_AS_LEVEL = "coalesce({}, -1)"

TRACKED_COLUMNS = {
    "stock": {"stock": _COMPARE_AS_IS},
    "product": {
        "name": _COMPARE_AS_TEXT,
        "unit": _COMPARE_AS_TEXT,
        "line_code": _COMPARE_AS_TEXT,
        "ean": _COMPARE_AS_TEXT,
        "location": _COMPARE_AS_TEXT,
        "active": _COMPARE_AS_FLAG,
        "min_stock": _COMPARE_AS_LEVEL,
    },
    "price": {"price": _COMPARE_AS_IS, "unit_type": _COMPARE_AS_IS},
    "category": {
        "name": _COMPARE_AS_TEXT,
        "active": _COMPARE_AS_FLAG,
        "remote_id": _COMPARE_AS_IS,
    },
}

# Each entity's source table, and its key columns aliased to match the row image schema.
SNAPSHOT_TABLES = {
    "stock": "store_stock",
    "product": "products",
    "price": "unit_prices",
    "category": "categories",
}
_SNAPSHOT_KEYS = {
    "stock": "sku AS item, store, string(NULL) AS sale_unit",
    "product": "sku AS item, string(NULL) AS store, string(NULL) AS sale_unit",
    "price": "sku AS item, string(NULL) AS store, sale_unit",
    "category": "string(category_id) AS item, string(NULL) AS store, string(NULL) AS sale_unit",
}

_CHANGE_COLUMNS = ["image_id", "kind", "op", "changed_at", "item"]


def _capture_changes(
    images: DataFrame, entity: str, kind: int, insert_op: str, *value_exprs: str
) -> DataFrame:
    is_unchanged = " AND ".join(
        f"{template.format(f'old_row.{name}')} <=> {template.format(f'new_row.{name}')}"
        for name, template in TRACKED_COLUMNS[entity].items()
    )
    op_expr = f"IF(old_row IS NULL, '{insert_op}', 'U') AS op"
    return (
        images.filter(
            f"entity = '{entity}' AND new_row IS NOT NULL AND (old_row IS NULL OR NOT ({is_unchanged}))"
        )
        .selectExpr(
            "image_id", f"{kind} AS kind", op_expr, "changed_at", "item", *value_exprs
        )
        .distinct()
    )


def stock_changes(images: DataFrame) -> DataFrame:
    """Capture stock inserts and updates for all stores. ``stock`` is the new absolute level, not a delta."""
    return _capture_changes(
        images,
        "stock",
        Kind.STOCK,
        "C",
        "store",
        "old_row.stock AS old_stock",
        "new_row.stock",
    )


def product_changes(
    images: DataFrame, lines: DataFrame, categories: DataFrame
) -> DataFrame:
    """Capture product inserts and updates with their payload columns. Cost is not tracked."""
    value_exprs = [
        f"new_row.{name}"
        for name in ("name", "unit", "ean", "line_code", "min_stock", "active")
    ]
    changes = _capture_changes(images, "product", Kind.PRODUCT, "C", *value_exprs)
    return with_product_fields(
        with_categories(changes, lines, categories, spread_by=["image_id", "item"])
    ).select(
        *_CHANGE_COLUMNS,
        "descripcion",
        "unidad",
        "codean",
        "stockmin",
        "activo",
        "categoria",
        "remote_category_id",
    )


def price_changes(
    images: DataFrame, products: DataFrame, prices: DataFrame
) -> DataFrame:
    """Capture price inserts and updates for known products.

    The shop has one price per product, so each change uses the SKU's preferred price regardless of which row changed.
    If there is no preferred price, it falls back to the price of the changed row.
    """
    changes = _capture_changes(
        images, "price", Kind.PRICE, "I", "sale_unit", "new_row.price"
    )
    preferred_prices = (
        products.select("sku")
        .join(get_capture_prices(prices, products), "sku", "left")
        .selectExpr("sku AS item", "price AS best_price", "sale_unit AS best_unit")
    )
    return lookup_join(
        changes,
        preferred_prices,
        "item",
        spread_by=["image_id", "sale_unit", "price"],
        how="inner",
    ).selectExpr(
        *_CHANGE_COLUMNS,
        "coalesce(best_price, price) AS precio",
        "coalesce(trim(IF(best_price IS NULL, sale_unit, best_unit)), '') AS unidad",
    )


def category_changes(images: DataFrame) -> DataFrame:
    """Capture category inserts and updates to the name, active flag or shop id, with their payload columns."""
    value_exprs = [
        "coalesce(trim(new_row.name), '') AS descripcion",
        "new_row.remote_id",
        "coalesce(new_row.active, 0) AS activo",
    ]
    return _capture_changes(images, "category", Kind.CATEGORY, "I", *value_exprs)


def sale_inserts(images: DataFrame) -> DataFrame:
    """Return one log entry per new till sale."""
    sale_id = F.when(fullmatch("item", "[0-9]{1,18}"), F.col("item").try_cast("BIGINT"))
    return (
        images.filter("entity = 'sale' AND old_row IS NULL AND new_row IS NOT NULL")
        .select(
            "image_id",
            F.lit(Kind.TILL_SALE).alias("kind"),
            "changed_at",
            sale_id.alias("sale_id"),
        )
        .distinct()
    )


def to_log_rows(changes: DataFrame, kind: int) -> DataFrame:
    """Convert captured changes of one kind to pending sync log rows, with an ``image_id`` but no ``id`` yet."""
    if kind == Kind.STOCK:
        return changes.select(*_CHANGE_COLUMNS, "store", "stock")
    return changes.select(*_CHANGE_COLUMNS, encode_payload(kind).alias("payload"))


def capture_catalog_changes(
    images: Mapping[str, DataFrame],
    products: DataFrame,
    lines: DataFrame,
    categories: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Capture all stock, product, price and category changes as log rows. ``images`` is keyed by entity."""
    changes_by_kind = {
        Kind.STOCK: stock_changes(images["stock"]),
        Kind.PRODUCT: product_changes(images["product"], lines, categories),
        Kind.PRICE: price_changes(images["price"], products, prices),
        Kind.CATEGORY: category_changes(images["category"]),
    }
    log_dfs = (to_log_rows(changes, kind) for kind, changes in changes_by_kind.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), log_dfs
    )


def find_missed_stock_writes(images: DataFrame, stock: DataFrame) -> DataFrame:
    """Find stock images followed by a gap in the change feed, which left the shop with an incorrect stock level.

    Each after image must match the key's next before image or, for the last one, the current table row.
    Images are numbered globally in key order and self-joined on adjacent row numbers, because a window partitioned
    by key would put a hot SKU in a single task.
    """
    writes = images.filter("entity = 'stock' AND store IS NOT NULL").selectExpr(
        "item AS sku",
        "store",
        "image_id",
        "struct(old_row IS NOT NULL AS has_row, old_row.stock) AS found",
        "struct(new_row IS NOT NULL AS has_row, new_row.stock) AS written",
    )
    numbered = number_rows(writes.distinct(), ["sku", "store", "image_id"], "place")
    next_writes = numbered.selectExpr(
        "sku", "store", "place - 1 AS place", "image_id AS next_image_id", "found"
    )
    current_stock = stock.selectExpr("sku", "store", "true AS is_stored", "stock")
    write_pairs = numbered.drop("found").join(
        next_writes, ["sku", "store", "place"], "left"
    )
    last_writes = (
        write_pairs.filter("next_image_id IS NULL")
        .join(current_stock, ["sku", "store"], "left")
        .withColumn("found", F.expr("struct(is_stored IS NOT NULL AS has_row, stock)"))
    )
    return (
        write_pairs.filter("next_image_id IS NOT NULL")
        .unionByName(last_writes.select(write_pairs.columns))
        .filter("written <> found")
        .selectExpr(
            "image_id",
            "sku",
            "store",
            "written.stock AS written_stock",
            "next_image_id",
            "found.stock AS found_stock",
        )
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, entity: str, now: datetime
) -> DataFrame:
    """Derive row images from two snapshots of an entity's table, for sources without triggers or a change feed.

    Emits one image per inserted or updated row, with a null ``image_id``. Writes that cancel out are not detected.
    The snapshots are scanned several times, but are pruned to candidate changed rows before the join.
    """
    require(entity in TRACKED_COLUMNS, f"unknown entity {entity!r}")
    key = f"struct({_SNAPSHOT_KEYS[entity]}) AS key"
    row = f"struct({', '.join(TRACKED_COLUMNS[entity])})"
    old_rows = before.selectExpr(key, f"{row} AS old_row")
    new_rows = after.selectExpr(key, f"{row} AS new_row")
    old_rows, new_rows = where_different(old_rows, new_rows, "key")
    if entity == "price":
        # Price keys are not unique. A row has changed if no old row equals it; any old row with its key can be old_row.
        new_rows = new_rows.distinct().subtract(old_rows.distinct())
        old_rows = old_rows.groupBy("key").agg(F.expr("min(old_row) AS old_row"))
    return (
        new_rows.join(old_rows, "key", "left")
        .filter("NOT old_row <=> new_row")
        .withColumn("changed_at", utc_literal(now))
        .selectExpr(
            "bigint(NULL) AS image_id",
            "changed_at",
            f"'{entity}' AS entity",
            "key.*",
            "old_row",
            "new_row",
        )
    )
