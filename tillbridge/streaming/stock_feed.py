"""Stock feed: the shop's target stock level per SKU, derived from back-office change data capture (CDC)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbridge.operators.capture import stock_changes
from tillbridge.operators.keyed import last_per_key, prune_by_keys
from tillbridge.operators.patches import build_shop_view
from tillbridge.schemas import QUANTITY
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.workspace import materialize, scratch_space
from tillbridge.streaming.runner import start_foreach_batch

STOCK_FEED = Table(
    "stock_feed",
    f"sku STRING, image_id BIGINT, stock_quantity {QUANTITY}, remote_id BIGINT, action STRING",
    key="sku",
    bucketed=True,
)


def _get_latest_per_sku(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, ["sku"], ["commit"]).drop("commit")


def read_stock_feed(out: OutputFolder) -> DataFrame:
    """Return the latest row for each SKU."""
    return _get_latest_per_sku(out.history(STOCK_FEED))


def update_stock_feed(
    cdc_df: DataFrame, shop_products_df: DataFrame, store: str, out: OutputFolder
) -> None:
    """Upsert CDC row images into the feed, keeping the highest image id so late or duplicate images have no effect.

    Only SKUs in ``cdc_df`` are looked up, compared with the shop and appended. Compaction removes old versions.
    """
    changes_df = stock_changes(cdc_df.filter(F.col("store") == store)).selectExpr(
        "item AS sku",
        "image_id",
        f"CAST(zeroifnull(stock) AS {QUANTITY}) AS stock_quantity",
    )
    out.consolidate(STOCK_FEED, _get_latest_per_sku)
    with scratch_space(out.spark):
        updates_df = materialize(last_per_key(changes_df, ["sku"], ["image_id"]))
        skus_df = updates_df.select("sku")
        existing_df = (
            prune_by_keys(out.read(STOCK_FEED), skus_df)
            .join(skus_df, "sku", "left_semi")
            .select(updates_df.columns)
        )
        shop_stock_df = build_shop_view(
            prune_by_keys(shop_products_df, skus_df)
        ).selectExpr("sku", "remote_id", "stock_quantity AS shown")
        action_expr = "CASE WHEN remote_id IS NULL THEN 'create' WHEN stock_quantity <> shown THEN 'update' ELSE 'noop' END"
        merged_df = (
            last_per_key(updates_df.unionByName(existing_df), ["sku"], ["image_id"])
            .join(shop_stock_df, "sku", "left")
            .selectExpr("* EXCEPT (shown)", f"{action_expr} AS action")
        )
        out.write(STOCK_FEED, merged_df)


def start_stock_feed(
    cdc_df: DataFrame,
    shop_products_df: DataFrame,
    store: str,
    out: OutputFolder,
    interval_seconds: int | None = None,
) -> StreamingQuery:
    """Start a query that updates the feed from a stream of CDC row images."""
    return start_foreach_batch(
        cdc_df,
        lambda batch_df: update_stock_feed(batch_df, shop_products_df, store, out),
        out,
        "stock_feed",
        interval_seconds,
    )
