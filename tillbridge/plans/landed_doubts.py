"""Reconcile product batches in the landed shop calls whose responses were lost, and resend what the shop is missing.

Repairs go through the output folder's outbox like any other send. Products the job finds or creates are added to the
shop view, so the incremental sync patches them instead of creating duplicates. Run the two jobs sequentially.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.operators import doubts
from tillbridge.operators.doubts import ENTRY_KEY
from tillbridge.operators.entries import created_view, updated_view
from tillbridge.operators.keyed import (
    last_per_key,
    lookup_join,
    prune_by_keys,
    anti_join,
)
from tillbridge.plans.copies import update_mirror
from tillbridge.plans.outbox import RESULTS, SHOP_VIEW, Outbox, current_view
from tillbridge.schemas import HIGHEST_ID
from tillbridge.settings import SyncSettings
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.shop import Shop
from tillbridge.sources.tables import TableSource
from tillbridge.sources.workspace import materialize, scratch_space

# ``error`` is set if an entry's repair failed. The next run resolves the entry again and appends another row.
RESOLUTIONS = Table(
    "landed_resolutions",
    """call_id BIGINT, action STRING, entry_no INT, remote_id BIGINT, stale_fields STRING, resolution STRING,
    error STRING""",
    key="call_id",
)


def _get_latest_resolutions(resolutions: DataFrame) -> DataFrame:
    return last_per_key(resolutions, ENTRY_KEY, ["commit"]).drop("commit")


def read_resolutions(out: OutputFolder) -> DataFrame:
    """Return the latest resolution for each landed entry that needed reconciliation."""
    return _get_latest_resolutions(out.history(RESOLUTIONS))


def _entries(calls: DataFrame, out: OutputFolder) -> DataFrame:
    """Return the landed entries, ``in_doubt`` only if still unresolved, followed by the accepted outbox entries."""
    landed = doubts.landed_entries(calls)
    resolved = (
        out.read(RESOLUTIONS)
        .filter("error IS NULL")
        .selectExpr(*ENTRY_KEY, "true AS is_done")
    )
    landed = landed.join(resolved, ENTRY_KEY, "left").withColumn(
        "in_doubt", F.expr("in_doubt AND is_done IS NULL")
    )
    accepted = out.read(RESULTS).filter("error IS NULL AND action <> 'category'")
    outbox_entries = accepted.selectExpr(
        f"{HIGHEST_ID} AS call_id",
        "action",
        "0 AS entry_no",
        "entry",
        "false AS in_doubt",
    )
    return materialize(
        doubts.with_sent_values(
            landed.drop("is_done").unionByName(outbox_entries, allowMissingColumns=True)
        )
    )


def _get_current_products(
    entries: DataFrame, mirror: DataFrame, shop: Shop
) -> DataFrame:
    """Return the mirror or, for a live shop, the products looked up by SKU, using the mirror to map ids to SKUs."""
    if not shop.is_live:
        return mirror
    unconfirmed = entries.filter("in_doubt").select("sent.id", "sent.sku")
    skus = (
        mirror.join(unconfirmed.select("id").distinct(), "id")
        .select("sku")
        .union(unconfirmed.select("sku"))
    )
    return shop.find(skus.dropna())


def _with_errors(
    resolved: DataFrame, results: DataFrame, deferred: DataFrame
) -> DataFrame:
    failed = results.filter("error IS NOT NULL")
    create_errors = (
        failed.filter("action = 'create'")
        .unionByName(deferred)
        .selectExpr("item AS sku", "error AS create_error")
    )
    patch_errors = failed.filter("action = 'update'").selectExpr(
        "entry AS patch", "error AS patch_error"
    )
    joined = lookup_join(
        lookup_join(resolved, create_errors, "sku", ENTRY_KEY),
        patch_errors,
        "patch",
        ENTRY_KEY,
    )
    return joined.withColumn(
        "error", F.expr("IF(resolution = 'not_created', create_error, patch_error)")
    )


def reconcile_unanswered_sends(
    tables: TableSource, shop: Shop, settings: SyncSettings, out: OutputFolder
) -> DataFrame:
    """Resolve unconfirmed ``shop_calls`` entries, resend stale fields and missing products, and return the resolutions.

    Shop state comes from the live lookup, or else from the snapshot merged with all landed responses. Values sent by
    this folder's sync count as newer than any landed entry, and SKUs it has created are not created again.
    """
    calls = tables.read("shop_calls")
    with scratch_space(out.spark):
        outbox = Outbox(shop, settings.request_size, out)
        outbox.settle()
        out.consolidate(RESOLUTIONS, _get_latest_resolutions)
        mirror = update_mirror(
            tables.read("shop_products") if shop.is_live else shop.products, calls, out
        )
        entries = _entries(calls, out)
        products = _get_current_products(entries, mirror, shop)
        resolved = materialize(doubts.with_patches(doubts.resolve(entries, products)))

        repairs = doubts.repairs(resolved)
        missing_products = repairs.filter("action = 'create'")
        known_skus = prune_by_keys(
            out.read(SHOP_VIEW), resolved.select("sku")
        ).selectExpr("sku AS item")
        creates = outbox.hold_back(anti_join(missing_products, known_skus, "item"))
        skus = resolved.filter(
            "remote_id IS NOT NULL AND (action = 'create' OR patch IS NOT NULL)"
        ).select("sku")
        view = current_view(
            shop if shop.is_live else replace(shop, products=products), skus, out
        )
        with outbox.sending(
            creates.unionByName(repairs.filter("action = 'update'")), key="entry"
        ) as (commit, results):
            # If several products share a SKU, the view contains only the first.
            updates = results.filter("action = 'update'").join(
                view.select("remote_id"), "remote_id", "left_semi"
            )
            view_upserts = updated_view(view, updates).unionByName(
                created_view(results.filter("action = 'create'"))
            )
            commit.write_all(
                {
                    SHOP_VIEW: view_upserts,
                    RESOLUTIONS: _with_errors(resolved, results, outbox.failures()),
                }
            )
    return out.read_last(RESOLUTIONS)
