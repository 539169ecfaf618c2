"""Filter, validate, compact and acknowledge the changes queued in the sync log.

Changes are ordered by id, since timestamps can tie or be out of order. The log is heavily skewed towards a few SKUs,
so every step aggregates before joining.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import CHANGE_KINDS, SKU_KINDS, Kind
from tillbridge.functions.documents import with_pushdown_barrier, is_json_object
from tillbridge.functions.text import fullmatch, is_blank, sku_sort_keys
from tillbridge.operators.keyed import (
    last_per_key,
    lookup_join,
    materialize_if_large,
    sparse_lookup_join,
)
from tillbridge.operators.numbering import top_n
from tillbridge.schemas import LOWEST_ID

# A change supersedes older ones with the same key. The store is included so one store's stock cannot mask another's.
CHANGE_KEY = ("item", "kind", "store")

# Identifies the shop value that a change updates. Only stock is scoped by store; other kinds ignore the store column.
SCOPE_KEY = ("item", "kind", f"IF(kind = {Kind.STOCK}, store, NULL) AS store")
SCOPE = f"struct({', '.join(SCOPE_KEY)}) AS scope"

# Sorting by a struct forces Spark to compare whole rows. Using this hash as the first join key speeds up the sort.
SCOPE_HASH = f"xxhash64(struct({', '.join(SCOPE_KEY)})) AS scope_hash"

CHANGE_COLUMNS = ("id", "kind", "changed_at", "item", "store", "stock", "payload", "op")


def is_pending(kinds: Sequence[int] = CHANGE_KINDS) -> Column:
    """Return a predicate that matches unsynced changes of the given kinds."""
    return F.expr(f"kind IN ({', '.join(map(str, kinds))}) AND synced_at IS NULL")


def filter_pending(log: DataFrame, kinds: Sequence[int] = CHANGE_KINDS) -> DataFrame:
    """Return unsynced changes of the given kinds."""
    return log.filter(is_pending(kinds)).select(*CHANGE_COLUMNS)


def _is_category_id() -> Column:
    return fullmatch("item", "0*[1-9][0-9]*")


def with_target(changes: DataFrame) -> DataFrame:
    """Keep changes with a valid SKU or category id, and add their ``target``: product or category."""
    is_category = F.col("kind") == Kind.CATEGORY
    valid = changes.filter(
        F.when(is_category, _is_category_id()).otherwise(~is_blank("item"))
    )
    return valid.withColumn(
        "target", F.when(is_category, "category").otherwise("product")
    )


def _blank_item_reason() -> Column:
    return F.when(is_blank("item"), "blank_item")


def _reject_reason() -> Column:
    return (
        _blank_item_reason()
        .when((F.col("kind") == Kind.CATEGORY) & ~_is_category_id(), "bad_category_id")
        .when(
            (F.col("kind") != Kind.STOCK) & ~is_json_object("payload"),
            "unreadable_payload",
        )
    )


def with_reject_reason(changes: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid changes."""
    return changes.withColumn("reason", with_pushdown_barrier(_reject_reason()))


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return changes with a valid item and, if their kind requires one, a well-formed payload.

    Apply this before compaction so that an invalid change never supersedes an older valid one.
    """
    return changes.filter(_reject_reason().isNull())


def compact_changes(changes: DataFrame, keys: Sequence[str] = CHANGE_KEY) -> DataFrame:
    """Return the latest change per key, with a count of the changes it has ``superseded``."""
    return last_per_key(
        changes.drop("superseded"), keys, ["id"], F.expr("count(*) - 1 AS superseded")
    )


def validate_and_compact(changes: DataFrame) -> DataFrame:
    """Return the compacted valid changes with a null ``reason``, plus every rejected change with its reason.

    The sync needs neither ``op`` nor the payload of stock changes. Dropping them leaves stock changes, the bulk of the
    log, with only numeric values, so Spark can use hash aggregation instead of sort aggregation.
    """

    def compact_valid(validated: DataFrame) -> DataFrame:
        keyed = validated.selectExpr("*", "IF(reason IS NULL, NULL, id) AS rejected_id")
        return last_per_key(keyed, [*CHANGE_KEY, "reason", "rejected_id"], ["id"]).drop(
            "rejected_id"
        )

    non_stock = with_reject_reason(changes.filter(f"kind <> {Kind.STOCK}").drop("op"))
    stock = (
        changes.filter(f"kind = {Kind.STOCK}")
        .drop("op", "payload")
        .withColumn("reason", _blank_item_reason())
    )
    return compact_valid(non_stock).unionByName(
        compact_valid(stock), allowMissingColumns=True
    )


def get_latest_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes to sync: the output of ``validate_and_compact`` without the rejected rows."""
    return validate_and_compact(changes).filter("reason IS NULL").drop("reason")


def get_next_batch(log: DataFrame, batch_size: int = 100) -> DataFrame:
    """Return the next batch for a throttled sync: compact by item, kind and operation, then take the oldest."""
    pending = filter_pending(log).filter("item IS NOT NULL AND op IS NOT NULL")
    return top_n(
        compact_changes(pending, ["item", "kind", "op"]).drop("superseded"),
        ["id"],
        batch_size,
    )


def get_latest_per_item(log: DataFrame, max_items: int = 50) -> DataFrame:
    """For the products with the most recent pending changes, return all log rows at each one's latest pending time."""
    changes = filter_pending(log, SKU_KINDS).filter("item IS NOT NULL")
    latest_times = changes.groupBy("item").agg(F.expr("max(changed_at) AS changed_at"))
    sort_keys = [key.desc() for key in (F.col("changed_at"), *sku_sort_keys("item"))]
    return log.join(
        F.broadcast(top_n(latest_times, sort_keys, max_items, "item_rank")),
        ["item", "changed_at"],
    )


def acknowledge(
    log: DataFrame, confirmed: DataFrame, keys: Sequence[str] = CHANGE_KEY
) -> DataFrame:
    """Return the log without the pending changes listed in ``confirmed.change_id`` or the changes they supersede.

    Newer changes with the same key are retained, as are all rows that are not pending changes.
    """
    handled = log.filter(is_pending()).join(
        materialize_if_large(confirmed.selectExpr("change_id AS id").distinct()), "id"
    )
    return drop_handled_changes(log, handled, keys)


def drop_handled_changes(
    log: DataFrame, handled: DataFrame, keys: Sequence[str] = CHANGE_KEY
) -> DataFrame:
    """Drop pending changes at or below the highest ``handled`` id for their key. ``keys`` are SQL expressions."""
    composite_key = F.expr(f"struct({', '.join(keys)}) AS key")
    pending = log.filter(is_pending()).select("*", composite_key)
    watermarks = handled.groupBy(composite_key).agg(F.expr("max(id) AS handled_id"))
    unhandled = lookup_join(pending, watermarks, "key", spread_by=["id"]).filter(
        "handled_id IS NULL OR id > handled_id"
    )
    return log.filter(~is_pending().eqNullSafe(True)).unionByName(
        unhandled.select(log.columns)
    )


def get_unhandled_changes(changes: DataFrame, handled: DataFrame) -> DataFrame:
    """Return changes above the highest ``handled`` id for their scope. Optimized for a mostly processed queue.

    An aggregation finds the scopes that still have unhandled changes, and only their changes are joined. ``changes``
    is therefore read twice and must return the same rows both times.
    """
    queued = changes.selectExpr(*SCOPE_KEY, "id AS last_id")
    watermarks = materialize_if_large(
        queued.unionByName(
            handled.selectExpr(*SCOPE_KEY, "id AS handled_id"), allowMissingColumns=True
        )
        .groupBy(*CHANGE_KEY)
        .agg(F.expr("max(last_id) AS last_id"), F.expr("max(handled_id) AS handled_id"))
        .filter("handled_id IS NULL OR last_id > handled_id")
        .selectExpr(SCOPE, "handled_id")
    )
    (min_watermark,) = watermarks.selectExpr(
        f"min(coalesce(handled_id, {LOWEST_ID}L))"
    ).first()
    candidates = changes.filter(F.isnull("id") | (F.col("id") >= min_watermark))
    joined = sparse_lookup_join(
        candidates.selectExpr("*", SCOPE), watermarks, "scope", spread_by=["id"]
    )
    return joined.filter("handled_id IS NULL OR id > handled_id").select(
        changes.columns
    )


def build_notifications(log: DataFrame) -> DataFrame:
    """Build one JSON message per log row, containing only its id. Also supports streaming DataFrames."""
    return log.selectExpr("id", "to_json(named_struct('ID', id)) AS message")
