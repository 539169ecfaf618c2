"""Codes and constants shared by the back office and the shop."""


class Kind:
    """Record types in the sync log."""

    TILL_SALE = 1
    PURCHASE = 2
    WEB_ORDER = 3
    PRODUCT = 6
    STOCK = 8
    PRICE = 9
    CATEGORY = 10


# Kinds whose item is a SKU. Category IDs can collide with SKUs, so filter on kind before using the item.
SKU_KINDS = (Kind.PRODUCT, Kind.STOCK, Kind.PRICE)
CHANGE_KINDS = (*SKU_KINDS, Kind.CATEGORY)

# Maps the string labels in legacy sync logs to numeric kinds.
LEGACY_KINDS = {
    "server-venta": Kind.TILL_SALE,
    "server-compra": Kind.PURCHASE,
    "web-venta": Kind.WEB_ORDER,
}

# Maps shop order statuses to ledger status codes.
ORDER_STATUS_CODES = {
    "pending": 1,
    "processing": 2,
    "on-hold": 3,
    "completed": 4,
    "cancelled": 5,
    "refunded": 6,
    "failed": 7,
}

# Price list unit types, and the default unit for quote lines whose SKU has no unit.
MAIN_UNIT = 1
SECOND_UNIT = 2
DEFAULT_UNIT = "UND"

# Shop metadata key for a product's barcode.
EAN_KEY = "_alg_ean"


class Endpoint:
    """Shop API endpoint paths."""

    ORDERS = "orders"
    PRODUCTS = "products"
    CATEGORIES = "products/categories"
    CUSTOMERS = "customers"
    WEBHOOKS = "webhooks"
    PRODUCT_LOOKUP = "products_advanced"
    PRODUCT_BATCH = "products/batch"
    CATEGORY_UPSERT = "upsert_categories"


# Maximum number of entries the shop accepts per request.
MAX_REQUEST_SIZE = 100

# An order in one of these statuses will not be paid, so its quote must be voided.
VOID_STATUSES = ("cancelled", "refunded", "failed")

# The webhook endpoint allows RATE_LIMIT requests per sender every RATE_SECONDS seconds.
RATE_LIMIT = 20
RATE_SECONDS = 5
