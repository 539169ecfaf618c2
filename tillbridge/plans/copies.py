"""Replication jobs: back office snapshots and exports, shop listings and the shop catalog mirror."""

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame

from tillbridge.functions.text import sku_sort_keys
from tillbridge.operators.answers import upsert_mirror
from tillbridge.operators.catalog import get_store_stock
from tillbridge.operators.keyed import anti_join
from tillbridge.operators.listings import listing, find_unreadable_pages
from tillbridge.operators.profiles import profile_columns
from tillbridge.schemas import TABLES
from tillbridge.settings import require
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.tables import TableSource, get_declared_schema

CATALOG_TABLES = (
    "products",
    "product_lines",
    "categories",
    "unit_prices",
    "store_stock",
    "exchange_rates",
)

SHOP_MIRROR = Table(
    "shop_mirror",
    f"{TABLES['shop_products']}, last_call_id BIGINT, origin STRING",
    replace=True,
)


def get_snapshot_table(name: str) -> Table:
    """Return the snapshot table definition for an input table."""
    return Table(f"snapshot_{name}", get_declared_schema(name), replace=True)


class SnapshotTables(TableSource):
    """Table source that exposes the latest snapshot in an output folder as input for other jobs."""

    def __init__(self, out: OutputFolder):
        super().__init__(out.spark)
        self.out = out

    def _scan(self, name: str) -> DataFrame:
        require(
            self.out.has(get_snapshot_table(name)), f"there is no snapshot of {name!r}"
        )
        return self.out.read(get_snapshot_table(name))


def take_snapshot(
    source: TableSource,
    out: OutputFolder,
    table_names: Sequence[str] = CATALOG_TABLES,
    filters: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Validate the tables, replace the previous snapshot in one commit, and return the new snapshot's column profile.

    ``filters`` optionally maps a table name to the column values that its copied rows must match.
    """
    filters = filters or {}
    require(
        set(filters) <= set(table_names), "a filter names a table that is not copied"
    )
    for name in table_names:
        source.check(name)
    out.write_all(
        {
            get_snapshot_table(name): source.read(name, filters.get(name))
            for name in table_names
        }
    )
    for name in table_names:
        out.write_manifest(get_snapshot_table(name))
    return reduce(
        DataFrame.unionByName,
        (
            profile_columns(out.read(get_snapshot_table(name)), name)
            for name in table_names
        ),
    )


def get_in_stock_export_table(store: str) -> Table:
    """Return the table definition for a store's in-stock export."""
    require(store, "the store is missing")
    return Table(
        f"in_stock_{quote(store, safe='')}", "sku STRING", replace=True, format="csv"
    )


def export_in_stock(stock: DataFrame, store: str, out: OutputFolder) -> DataFrame:
    """Export the store's in-stock SKUs as headerless CSV, superseding its previous export, and return them.

    SKUs are sorted numerically; a multi-file export preserves that order when read in filename order. Older exports
    are not deleted: the ``_manifest`` file in the export folder tells downstream tools which files are current.
    """
    skus = (
        get_store_stock(stock, store)
        .filter("stock > 0")
        .select("sku")
        .orderBy(sku_sort_keys())
    )
    exported = out.write(get_in_stock_export_table(store), skus)
    out.write_manifest(get_in_stock_export_table(store))
    # The CSV reader parses empty strings as null, but a SKU is never null.
    return exported.fillna("")


def get_unreadable_pages_table(endpoint: str) -> Table:
    """Return the quarantine table definition for an endpoint's unreadable listing pages."""
    schema = "call_id BIGINT, called_at TIMESTAMP_NTZ, endpoint STRING, response STRING"
    return Table(f"unreadable_{endpoint.replace('/', '_')}_pages", schema, replace=True)


def load_listings(
    calls: DataFrame, endpoints: Sequence[str], out: OutputFolder
) -> dict[str, DataFrame]:
    """Write each endpoint's listing from its landed pages, quarantine unreadable pages, and return the listings."""
    tables, writes = {}, {}
    for endpoint in endpoints:
        entries = listing(calls, endpoint)
        table_name = f"{endpoint.replace('/', '_')}_listing"
        tables[endpoint] = Table(
            table_name, entries.schema.toNullable().toDDL(), replace=True
        )
        writes |= {
            tables[endpoint]: entries,
            get_unreadable_pages_table(endpoint): find_unreadable_pages(
                calls, endpoint
            ),
        }
    out.write_all(writes)
    return {endpoint: out.read(table) for endpoint, table in tables.items()}


def load_listing(calls: DataFrame, endpoint: str, out: OutputFolder) -> DataFrame:
    """Run ``load_listings`` for a single endpoint and return its listing."""
    return load_listings(calls, [endpoint], out)[endpoint]


def update_mirror(
    shop_products: DataFrame, calls: DataFrame, out: OutputFolder
) -> DataFrame:
    """Insert downloaded products missing from the shop catalog mirror, then upsert the shop's batch responses."""
    mirror = out.read(SHOP_MIRROR)
    mirror = mirror.unionByName(
        anti_join(shop_products, mirror, "id"), allowMissingColumns=True
    )
    return out.write(SHOP_MIRROR, upsert_mirror(mirror, calls))
