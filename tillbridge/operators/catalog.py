"""Clean, enrich and paginate the back-office catalog, and map its products to shop products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import EAN_KEY
from tillbridge.functions.metadata import upsert_meta
from tillbridge.functions.text import sku_sort_keys, normalize_text, trim_whitespace
from tillbridge.operators.keyed import first_per_key, lookup_join
from tillbridge.operators.numbering import number_rows
from tillbridge.schemas import MONEY, QUANTITY
from tillbridge.settings import require

# The shop requires a name, so unnamed products default to this prefix followed by the SKU.
UNNAMED_PREFIX = "Producto "

PAGE_SIZE = 100


def clean_products(products: DataFrame) -> DataFrame:
    """Trim fixed-width padding, convert ``active`` to boolean and a zero ``min_stock`` to null, and add SKU digits."""
    trimmed_columns = {
        name: trim_whitespace(name)
        for name in ("name", "unit", "ean", "brand_code", "line_code")
    }
    return products.withColumns(
        {
            **trimmed_columns,
            "sku_digits": F.regexp_replace("sku", "[^0-9]", ""),
            "min_stock": F.nullifzero("min_stock"),
            "active": F.zeroifnull("active") != 0,
        }
    )


def with_categories(
    df: DataFrame, lines: DataFrame, categories: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Look up ``category_id`` and ``remote_category_id`` by ``line_code``. Both are null for unmatched rows."""
    category_lookup = lines.join(categories, "category_id").selectExpr(
        "line_code", "category_id", "remote_id AS remote_category_id"
    )
    return lookup_join(df, category_lookup, "line_code", spread_by)


def get_product_details(
    products: DataFrame, lines: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return every product with its local and remote category ids."""
    return with_categories(products, lines, categories, spread_by=["sku"])


def get_store_stock(stock: DataFrame, store: str) -> DataFrame:
    """Return the stock level of each SKU that has a row for the given store."""
    require(store, "the store is missing")
    return stock.filter(F.col("store") == store).select("sku", "stock")


def get_listings_by_sku(shop_products: DataFrame) -> DataFrame:
    """Deduplicate shop products by SKU, keeping the lowest id as the sync target and counting the SKU's ``matches``."""
    listings = shop_products.filter("sku IS NOT NULL").selectExpr(
        "sku",
        "id AS remote_id",
        "name",
        "ean",
        "short_description",
        "low_stock_amount",
        "regular_price",
        "stock_quantity",
        "coalesce(categories.id, array()) AS category_ids",
    )
    return first_per_key(
        listings, ["sku"], ["remote_id"], F.expr("count(*) AS matches")
    )


def match_shop_products(products: DataFrame, shop_products: DataFrame) -> DataFrame:
    """Left join catalog SKUs to their shop products. SKUs must match exactly."""
    return (
        products.select("sku")
        .join(get_listings_by_sku(shop_products), "sku", "left")
        .select(
            "sku",
            F.zeroifnull("matches").alias("matches"),
            "remote_id",
            trim_whitespace("name").alias("name"),
            "stock_quantity",
            "regular_price",
            trim_whitespace("ean").alias("ean"),
        )
    )


def with_shop_defaults(drafts: DataFrame) -> DataFrame:
    """Fill in the defaults that the shop requires. Drafts with a null or zero price get the status ``pending``."""
    return drafts.withColumns(
        {
            "name": F.coalesce(
                trim_whitespace("name"), F.concat(F.lit(UNNAMED_PREFIX), "sku")
            ),
            "short_description": normalize_text("short_description"),
            "ean": normalize_text("ean"),
            "low_stock_amount": F.nullifzero("low_stock_amount"),
            "remote_category_id": F.nullifzero("remote_category_id"),
            "regular_price": F.zeroifnull("regular_price").cast(MONEY),
            "stock_quantity": F.zeroifnull("stock_quantity").cast(QUANTITY),
            "status": F.expr("IF(regular_price <> 0, 'publish', 'pending')"),
        }
    )


def build_full_sync_plan(
    product_details: DataFrame,
    prices: DataFrame,
    stock: DataFrame,
    sku_mapping: DataFrame,
    store: str,
) -> DataFrame:
    """Build a full shop product per catalog product: an update if ``sku_mapping`` has its remote id, else a create.

    ``product_details`` comes from ``get_product_details`` and ``prices`` from ``get_catalog_prices``. There is no
    diff against the shop, so products that are already up to date are sent too.
    """
    drafts = (
        product_details.join(prices.select("sku", "price"), "sku", "left")
        .join(
            get_store_stock(stock, store).withColumnRenamed("stock", "stock_quantity"),
            "sku",
            "left",
        )
        .join(sku_mapping.select("sku", "remote_id"), "sku", "left")
        .selectExpr(
            "sku",
            "IF(remote_id IS NULL, 'create', 'update') AS action",
            "remote_id",
            "name",
            "unit AS short_description",
            "ean",
            "stock_quantity",
            "price AS regular_price",
            "min_stock AS low_stock_amount",
            "remote_category_id",
        )
    )
    return with_shop_defaults(drafts)


def upsert_ean(
    shop_products: DataFrame, products: DataFrame, new_entry_id: int
) -> DataFrame:
    """Upsert the catalog barcode into the metadata of each shop product whose SKU is in the catalog."""
    barcodes = products.select("sku", normalize_text("ean").alias("barcode"))
    matched = lookup_join(
        shop_products.select("id", "sku", "meta_data"),
        barcodes,
        "sku",
        spread_by=["id"],
        how="inner",
    )
    return matched.select(
        F.col("id").alias("remote_id"),
        upsert_meta(F.col("meta_data"), EAN_KEY, F.col("barcode"), new_entry_id).alias(
            "meta_data"
        ),
    )


def paginate_catalog(products: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return each SKU with its page number and position on the page, both 1-based, and the total page count."""
    require(size >= 1, "a page holds at least one SKU")
    numbered = number_rows(products.select("sku"), sku_sort_keys(), "place")
    return numbered.selectExpr(
        "sku",
        f"(place - 1) DIV {size:d} + 1 AS page_no",
        f"int((place - 1) % {size:d} + 1) AS slot",
        f"bigint({(numbered.count() + size - 1) // size}) AS total_pages",
    )


def count_pages(products: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return a single row with the product count and the total page count."""
    require(size >= 1, "a page holds at least one SKU")
    return products.selectExpr(
        "count(sku) AS products",
        f"(count(sku) + {size - 1:d}) DIV {size:d} AS total_pages",
    )


def get_sku_page(products: DataFrame, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """Return one page of SKUs. Unlike OFFSET, this never pulls earlier pages into one task, even for deep pages."""
    require(page >= 1, "pages count from 1")
    return paginate_catalog(products, size).filter(F.col("page_no") == page)
