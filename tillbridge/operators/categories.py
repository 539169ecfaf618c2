"""Build category upserts for the shop, and map the shop's category ids back to local categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import Kind
from tillbridge.operators.changes import with_reject_reason
from tillbridge.operators.keyed import last_per_key, lookup_join
from tillbridge.operators.payloads import decode_valid_payloads, encode_payload


def build_category_upserts(changes: DataFrame) -> DataFrame:
    """Build an upsert from each category's latest change, skipping it if it has no name. Expects valid changes."""
    latest_changes = last_per_key(
        changes.select("item", "id", "kind", "payload"), ["item"], ["id"]
    )
    return (
        decode_valid_payloads(latest_changes)
        .filter("descripcion IS NOT NULL")
        .selectExpr(
            "item AS cod_cat_local",
            "id AS change_id",
            "descripcion AS name",
            "remote_id",
        )
    )


def find_invalid_category_changes(changes: DataFrame) -> DataFrame:
    """Return category changes that can never be sent, with the ``reason``. They would otherwise stay queued forever."""
    return (
        decode_valid_payloads(with_reject_reason(changes))
        .withColumn(
            "reason",
            F.expr("coalesce(reason, IF(descripcion IS NULL, 'blank_name', NULL))"),
        )
        .filter("reason IS NOT NULL")
        .select(*changes.columns, "reason")
    )


def link_categories(
    categories: DataFrame, changes: DataFrame, shop_ids: DataFrame
) -> DataFrame:
    """Set ``remote_id`` to the id returned by the shop for each category with pending changes.

    ``shop_ids`` has one ``shop_id`` per acknowledged ``category_id``. ``outcome`` is linked, retry (changes but no
    valid response) or idle. ``echo`` flags a changed id, whose write-back will be picked up by change capture.
    """
    pending_counts = changes.groupBy("item").agg(F.expr("count(*) AS changes"))
    is_linked = "changes > 0 AND shop_id IS NOT NULL"
    return (
        categories.selectExpr("*", "string(category_id) AS item")
        .join(pending_counts, "item", "left")
        .join(shop_ids, "category_id", "left")
        .selectExpr(
            "category_id",
            "name",
            "active",
            f"IF({is_linked}, shop_id, remote_id) AS remote_id",
            f"CASE WHEN {is_linked} THEN 'linked' WHEN changes > 0 THEN 'retry' ELSE 'idle' END AS outcome",
            "coalesce(changes, 0) AS pending_changes",
            f"coalesce({is_linked} AND NOT shop_id <=> remote_id, false) AS echo",
        )
    )


def merge_links(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert shop responses into the links. Each response has the ``shop_id`` of a category sent with ``sent_id``.

    A link stores only the category's shop id, the ids it has ``replaced``, and the latest acknowledged change id.
    The back office remains the source of truth for all other category fields.
    """
    updates = responses.selectExpr(
        "category_id", "shop_id AS new_id", "sent_id", "change_id AS new_change_id"
    )
    replaced_ids = "array_union(coalesce(replaced, array()), array_compact(array(nullif(sent_id, new_id))))"
    return links.join(updates, "category_id", "full").selectExpr(
        "category_id",
        "coalesce(new_id, shop_id) AS shop_id",
        f"{replaced_ids} AS replaced",
        "greatest(change_id, new_change_id) AS change_id",
    )


def _resolve_shop_id(id_column: str) -> Column:
    """Use the link's shop id, if any, when the back-office value in ``id_column`` is null, zero or a replaced id."""
    is_outdated = (
        f"zeroifnull({id_column}) = 0 OR array_contains(replaced, {id_column})"
    )
    return F.expr(f"IF(shop_id IS NOT NULL AND ({is_outdated}), shop_id, {id_column})")


def with_links(categories: DataFrame, links: DataFrame) -> DataFrame:
    """Return the current categories with ``remote_id`` resolved against the links."""
    joined = categories.join(links.drop("change_id"), "category_id", "left")
    return joined.withColumn("remote_id", _resolve_shop_id("remote_id")).select(
        categories.columns
    )


def get_unanswered_upserts(upserts: DataFrame, links: DataFrame) -> DataFrame:
    """Return unacknowledged upserts, with ``remote_id`` resolved so the shop does not create duplicate categories."""
    link_lookup = links.selectExpr(
        "string(category_id) AS cod_cat_local",
        "shop_id",
        "replaced",
        "change_id AS answered_id",
    )
    pending = upserts.join(link_lookup, "cod_cat_local", "left").filter(
        "answered_id IS NULL OR change_id > answered_id"
    )
    return pending.withColumn("remote_id", _resolve_shop_id("remote_id")).select(
        upserts.columns
    )


def with_linked_payloads(changes: DataFrame, links: DataFrame) -> DataFrame:
    """Backfill shop category ids in product payloads where missing at capture or outdated. Expects valid changes."""
    products = decode_valid_payloads(changes.filter(F.col("kind") == Kind.PRODUCT))
    linked = (
        lookup_join(
            products,
            links.selectExpr("category_id AS categoria", "shop_id", "replaced"),
            "categoria",
            ["id"],
        )
        .withColumn("remote_category_id", _resolve_shop_id("remote_category_id"))
        .withColumn("payload", encode_payload(Kind.PRODUCT))
    )
    return changes.filter(F.col("kind") != Kind.PRODUCT).unionByName(
        linked.select(changes.columns)
    )


def find_products_to_recategorize(
    product_details: DataFrame, listings: DataFrame
) -> DataFrame:
    """Find shop products that are not assigned to their catalog category.

    Category changes do not enqueue product changes, so these products are not reassigned automatically.
    ``replaced`` is the number of existing categories that the new one will overwrite.
    """
    return (
        product_details.filter("remote_category_id <> 0")
        .select("sku", "category_id", "remote_category_id")
        .join(listings, "sku")
        .filter("array_position(category_ids, remote_category_id) = 0")
        .selectExpr(
            "sku",
            "remote_id",
            "category_id",
            "remote_category_id",
            "array_size(category_ids) AS replaced",
        )
    )
