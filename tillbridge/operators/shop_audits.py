"""Reconciliation checks between the shop and back office catalogs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import SKU_KINDS, Kind
from tillbridge.functions.text import blank_as_null, is_blank, trim_whitespace
from tillbridge.operators.changes import filter_pending
from tillbridge.operators.components import connected_components
from tillbridge.operators.keyed import last_per_key, lookup_join
from tillbridge.operators.patches import with_shop_prefix
from tillbridge.schemas import QUANTITY
from tillbridge.sources.workspace import materialize

# The fields that are checked for drift, and the kind of change that would correct each.
_DRIFT_FIELDS = {
    "name": Kind.PRODUCT,
    "ean": Kind.PRODUCT,
    "short_description": Kind.PRODUCT,
    "regular_price": Kind.PRICE,
    "stock_quantity": Kind.STOCK,
}


def catalog_drift(
    sync_plan: DataFrame, shop_view: DataFrame, sync_log: DataFrame, store: str
) -> DataFrame:
    """Return one row per SKU and field where the outputs of ``build_shop_view`` and ``build_full_sync_plan`` differ.

    If ``queued`` is false, no pending change affects the field, and only a full sync will correct the drift.
    """
    queued_kinds = (
        filter_pending(sync_log, SKU_KINDS)
        .filter((F.col("kind") != Kind.STOCK) | (F.col("store") == store))
        .groupBy(F.col("item").alias("sku"))
        .agg(
            *(F.expr(f"bool_or(kind = {kind}) AS queued_{kind}") for kind in SKU_KINDS)
        )
    )
    stack_args = ", ".join(
        f"'{name}', string({name}), string(shop_{name}), coalesce(queued_{kind}, false)"
        for name, kind in _DRIFT_FIELDS.items()
    )
    return (
        sync_plan.withColumn("name", trim_whitespace("name"))
        .join(with_shop_prefix(shop_view).drop("remote_id"), "sku")
        .join(queued_kinds, "sku", "left")
        .selectExpr(
            "sku",
            "remote_id",
            f"stack({len(_DRIFT_FIELDS)}, {stack_args}) AS (field, local_value, shop_value, queued)",
        )
        .filter("local_value <> shop_value")
        .select("sku", "field", "remote_id", "local_value", "shop_value", "queued")
    )


def find_orphan_products(shop_products: DataFrame, products: DataFrame) -> DataFrame:
    """Find shop products that no sync maintains or that are published but inactive, with the first ``problem`` found.

    A near miss is a SKU that fails to match only because of padding or leading zeros. A shadowed product shares its
    SKU with a lower-id product, which receives all the updates.
    """
    skus = (
        shop_products.groupBy("sku")
        .agg(F.expr("min(id) AS first_id"))
        .join(products.selectExpr("sku", "true AS is_product", "active"), "sku", "left")
        .withColumn("mended_sku", F.ltrim(trim_whitespace("sku"), F.lit("0")))
    )
    skus = lookup_join(
        skus,
        products.selectExpr("sku AS mended_sku", "true AS is_near"),
        "mended_sku",
        ["sku"],
    )
    problem = F.when(is_blank("sku"), "no_sku").otherwise(
        F.expr(
            """CASE WHEN is_product IS NULL THEN IF(is_near, 'near_miss', 'unknown_sku')
                    WHEN id > first_id THEN 'shadowed'
                    WHEN status = 'publish' AND coalesce(active, 0) = 0 THEN 'inactive' END"""
        )
    )
    return (
        lookup_join(
            shop_products.select("id", "sku", "status"), skus, "sku", spread_by=["id"]
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .selectExpr(
            "id AS remote_id",
            "sku",
            "problem",
            "CASE WHEN is_product THEN sku WHEN is_near THEN mended_sku END AS local_sku",
        )
    )


def hidden_stock_changes(
    sync_log: DataFrame, shop_view: DataFrame, store: str
) -> DataFrame:
    """Find the store's latest stock changes that another store's would supersede if compacted by item and operation."""
    is_target_store = F.col("store").eqNullSafe(store)
    latest_per_operation = (
        filter_pending(sync_log, [Kind.STOCK])
        .filter(~is_blank("item") & F.isnotnull("op"))
        .groupBy(F.col("item").alias("sku"), "op")
        .agg(
            F.max(F.when(is_target_store, F.col("id"))).alias("change_id"),
            F.max_by("stock", F.when(is_target_store, F.col("id"))).alias("stock"),
            F.max(F.when(~is_target_store, F.col("id"))).alias("hidden_by"),
        )
    )
    return (
        last_per_key(
            latest_per_operation.filter("change_id IS NOT NULL"), ["sku"], ["change_id"]
        )
        .filter("hidden_by > change_id")
        .selectExpr(
            "sku",
            "change_id",
            f"CAST(zeroifnull(stock) AS {QUANTITY}) AS stock",
            "hidden_by",
        )
        .join(
            shop_view.selectExpr("sku", "stock_quantity AS shop_stock"), "sku", "left"
        )
        .selectExpr("*", "coalesce(shop_stock > stock, false) AS oversells")
    )


def find_duplicate_groups(shop_products: DataFrame) -> DataFrame:
    """Find shop products that are transitively connected by shared SKUs or barcodes, and assign each to its group.

    To avoid pairwise comparison, all products with the same SKU form one node, identified by their lowest id. Each
    barcode links its nodes to the lowest of them, so the edge count never exceeds the product count.
    """
    ean = trim_whitespace("ean")
    match_keys = shop_products.select(
        "id",
        blank_as_null("sku").alias("sku"),
        F.when(ean.rlike("[^0]"), ean).alias("ean"),
    )
    sku_nodes = (
        match_keys.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(F.expr("min(id) AS sku_node"))
    )
    product_nodes = materialize(
        lookup_join(match_keys, sku_nodes, "sku", ["id"]).selectExpr(
            "id",
            "ean",
            "coalesce(sku_node, id) AS node",
            "id <=> sku_node AS is_first_of_sku",
        )
    )
    barcodes = product_nodes.filter("ean IS NOT NULL")
    shared_barcodes = (
        barcodes.groupBy("ean")
        .agg(F.expr("min(node) AS b"), F.expr("max(node) AS last"))
        .filter("b < last")
    )
    components = connected_components(
        lookup_join(barcodes, shared_barcodes, "ean", ["id"], "inner").selectExpr(
            "node AS a", "b"
        )
    )
    members = lookup_join(product_nodes, components, "node", ["id"]).selectExpr(
        "id", "is_first_of_sku", "coalesce(root, node) AS root"
    )
    groups = members.groupBy("root").agg(
        F.expr("min(id) AS group_id"),
        F.expr("count(*) AS group_size"),
        F.expr("count_if(is_first_of_sku) AS sku_count"),
    )
    return lookup_join(
        members, groups.filter("group_size > 1"), "root", ["id"], "inner"
    ).selectExpr("id AS remote_id", "group_id", "group_size", "sku_count")
