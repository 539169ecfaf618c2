"""Encode and decode product, price and category change payloads. The JSON keys are the sync log's wire format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import Kind
from tillbridge.functions.documents import (
    with_pushdown_barrier,
    parse_object,
    extract_fields,
)
from tillbridge.functions.text import blank_as_null, is_blank, strip_padding
from tillbridge.schemas import CHANGE_PAYLOAD

# Maps payload keys to column names for each kind, in serialization order.
PAYLOAD_KEYS = {
    Kind.PRODUCT: {
        "descripcion": "descripcion",
        "unidad": "unidad",
        "categoria": "categoria",
        "woocommerce_id_cat": "remote_category_id",
        "stockmin": "stockmin",
        "activo": "activo",
        "codean": "codean",
    },
    Kind.PRICE: {"precio": "precio", "unidad": "unidad"},
    Kind.CATEGORY: {
        "descripcion": "descripcion",
        "woocommerce_id": "remote_id",
        "activo": "activo",
    },
}

_COLUMN_BY_KEY = {
    key: column for keys in PAYLOAD_KEYS.values() for key, column in keys.items()
}
_TEXT_KEYS = ("descripcion", "unidad", "codean")


def with_product_fields(products: DataFrame) -> DataFrame:
    """Add the product payload columns. ``products`` must already include the category ids."""
    return products.withColumns(
        {
            "descripcion": strip_padding("name"),
            "unidad": strip_padding("unit"),
            "codean": strip_padding("ean"),
            "stockmin": F.col("min_stock"),
            "activo": F.zeroifnull("active"),
            "categoria": F.col("category_id"),
        }
    )


def encode_payload(kind: int) -> Column:
    """Serialize the kind's ``PAYLOAD_KEYS`` columns to JSON, including null fields."""
    fields = ", ".join(
        f"{column} AS {key}" for key, column in PAYLOAD_KEYS[kind].items()
    )
    return F.to_json(F.expr(f"struct({fields})"), {"ignoreNullFields": "false"})


def encode_products(products: DataFrame) -> DataFrame:
    """Build a product change payload for each row from ``get_product_details``, so the whole catalog can be queued."""
    return with_product_fields(products).select(
        "sku", encode_payload(Kind.PRODUCT).alias("payload")
    )


def _unpack_fields(changes: DataFrame, fields: Column) -> DataFrame:
    columns = {
        column: (
            blank_as_null(f"fields.{key}")
            if key in _TEXT_KEYS
            else F.expr(f"fields.{key}")
        )
        for key, column in _COLUMN_BY_KEY.items()
    }
    return changes.withColumn("fields", with_pushdown_barrier(fields)).withColumns(
        columns
    )


def decode_payloads(changes: DataFrame) -> DataFrame:
    """Add a typed column per payload key, and a ``state``: empty, corrupt or ok. Blank strings become null."""
    state = (
        F.when(F.isnotnull("fields"), "ok")
        .when(is_blank("payload"), "empty")
        .otherwise("corrupt")
    )
    return (
        _unpack_fields(changes, parse_object("payload", CHANGE_PAYLOAD))
        .withColumn("state", state)
        .drop("fields")
    )


def decode_valid_payloads(changes: DataFrame) -> DataFrame:
    """Decode already validated changes like ``decode_payloads``, without ``state``. Stock payloads are ignored."""
    fields = F.when(
        F.col("kind") != Kind.STOCK, extract_fields("payload", CHANGE_PAYLOAD)
    )
    return _unpack_fields(changes, fields).drop("fields")
