"""Build deduplicated shop listings from landed API pages, which may overlap and hold several versions of an entry."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge import schemas
from tillbridge.codes import Endpoint
from tillbridge.functions.documents import (
    split_json_array,
    with_pushdown_barrier,
    parse_array,
    extract_fields,
)
from tillbridge.functions.text import mask_api_keys
from tillbridge.operators.keyed import last_per_key
from tillbridge.settings import require


@dataclass(frozen=True)
class _ListingSpec:
    fields: str
    columns: tuple[str, ...]


_LISTING_SPECS = {
    Endpoint.ORDERS: _ListingSpec(
        schemas.LISTED_ORDER,
        (
            "id AS order_id",
            "* EXCEPT (id, line_items)",
            "coalesce(array_size(line_items), 0) AS item_count",
        ),
    ),
    Endpoint.PRODUCTS: _ListingSpec(
        schemas.LISTED_PRODUCT,
        (
            "id AS remote_id",
            "* EXCEPT (id, categories)",
            "to_json(categories, map('ignoreNullFields', 'false')) AS categories",
            "concat_ws(',', CAST(categories.id AS ARRAY<STRING>)) AS category_ids",
        ),
    ),
    Endpoint.CATEGORIES: _ListingSpec(
        schemas.LISTED_CATEGORY,
        ("id AS remote_id", "name", "slug", "count AS product_count"),
    ),
    Endpoint.CUSTOMERS: _ListingSpec(
        schemas.LISTED_CUSTOMER,
        (
            "id AS customer_id",
            "* EXCEPT (id)",
            "from_json(billing, 'city STRING').city AS billing_city",
            "from_json(shipping, 'city STRING').city AS shipping_city",
        ),
    ),
    Endpoint.WEBHOOKS: _ListingSpec(
        schemas.LISTED_WEBHOOK,
        (
            "id AS webhook_id",
            "status",
            "topic",
            "resource",
            "event",
            "concat_ws(',', hooks) AS hooks",
            "date_created",
            "date_modified",
        ),
    ),
}

LISTED_ENDPOINTS = tuple(_LISTING_SPECS)


def get_latest_entries(api_calls: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Parse the endpoint's pages and return the latest entry per id. Nulls are not filled from older versions."""
    entries = (
        api_calls.filter(F.col("endpoint") == endpoint)
        .select(
            "call_id",
            F.posexplode(parse_array("response", schema)).alias("position", "entry"),
        )
        .select("call_id", "position", "entry.*")
        .filter("id IS NOT NULL")
    )
    return last_per_key(entries, ["id"], ["call_id", "position"]).drop(
        "call_id", "position"
    )


def listing(api_calls: DataFrame, endpoint: str) -> DataFrame:
    """Return the latest orders, products, categories, customers or webhook subscriptions as flat columns."""
    require(
        endpoint in _LISTING_SPECS,
        f"no listing for {endpoint!r}; there are {', '.join(_LISTING_SPECS)}",
    )
    spec = _LISTING_SPECS[endpoint]
    return get_latest_entries(api_calls, endpoint, spec.fields).selectExpr(
        *spec.columns
    )


def find_unreadable_pages(api_calls: DataFrame, endpoint: str) -> DataFrame:
    """Return calls whose response is not a JSON array. API keys are masked because error pages may echo the URL."""
    return (
        api_calls.filter(F.col("endpoint") == endpoint)
        .filter(parse_array("response", "id BIGINT").isNull())
        .select(
            "call_id",
            "called_at",
            "endpoint",
            mask_api_keys("response").alias("response"),
        )
    )


def get_fetched_entries(pages: DataFrame) -> DataFrame:
    """Return a download's last ``entry`` per endpoint and id, with its position, ``label`` and ``copies`` count.

    Duplicate ids occur when the listing changes during pagination.
    """
    label = f"""CASE WHEN endpoint IN ('{Endpoint.ORDERS}', '{Endpoint.WEBHOOKS}') THEN fields.status
        WHEN endpoint = '{Endpoint.CUSTOMERS}' THEN fields.email ELSE fields.name END AS label"""
    fields = extract_fields(
        "entry", "id BIGINT, status STRING, email STRING, name STRING"
    )
    position_exprs = "bigint(page) AS page_no", "position + 1 AS slot"
    entries = (
        pages.select(
            "endpoint",
            "page",
            "attempts",
            F.posexplode(split_json_array("response")).alias("position", "entry"),
        )
        .withColumn("fields", with_pushdown_barrier(fields))
        .selectExpr(
            "endpoint",
            "fields.id AS remote_id",
            *position_exprs,
            "attempts",
            label,
            "entry",
        )
        .filter("remote_id IS NOT NULL")
    )
    latest = last_per_key(
        entries,
        ["endpoint", "remote_id"],
        ["page_no", "slot"],
        F.count("*").alias("copies"),
    )
    return latest.select(
        "endpoint",
        "remote_id",
        "page_no",
        "slot",
        "attempts",
        "copies",
        "label",
        "entry",
    )
