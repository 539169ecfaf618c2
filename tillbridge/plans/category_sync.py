"""Category sync with shop calls made outside Spark: writes requests to a table and reads the landed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import MAX_REQUEST_SIZE, Kind
from tillbridge.operators import answers
from tillbridge.operators.categories import (
    build_category_upserts,
    link_categories,
    merge_links,
    find_invalid_category_changes,
)
from tillbridge.operators.changes import (
    acknowledge,
    is_pending,
    filter_pending,
    filter_valid_changes,
)
from tillbridge.operators.entries import category_entries
from tillbridge.operators.keyed import materialize_if_large, anti_join
from tillbridge.operators.numbering import number_rows
from tillbridge.plans.category_links import LINKS
from tillbridge.schemas import TABLES
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.workspace import materialize, scratch_space

REQUESTS = Table(
    "category_requests", "change_ids ARRAY<BIGINT>, request STRING", replace=True
)
REJECTS = Table(
    "category_rejects",
    "change_id BIGINT, item STRING, reason STRING, detail STRING, call_id BIGINT",
    replace=True,
)
CATEGORIES = Table(
    "categories",
    f"{TABLES['categories']}, outcome STRING, pending_changes BIGINT, echo BOOLEAN",
    replace=True,
)
BACKLOG = Table("category_backlog", TABLES["sync_log"], replace=True)


def _build_requests(upserts: DataFrame) -> DataFrame:
    body_expr = """concat('{"categories":[', concat_ws(',', rows.entry), ']}')"""
    return (
        number_rows(category_entries(upserts), ["change_id"], "place")
        .groupBy(F.ceil(F.col("place") / MAX_REQUEST_SIZE))
        .agg(F.expr("sort_array(collect_list(struct(change_id, entry))) AS rows"))
        .selectExpr("rows.change_id AS change_ids", f"{body_expr} AS request")
    )


def _build_rejects(changes: DataFrame) -> DataFrame:
    return find_invalid_category_changes(changes).selectExpr(
        "id AS change_id",
        "item",
        "reason",
        "payload AS detail",
        "bigint(NULL) AS call_id",
    )


def prepare_upserts(sync_log: DataFrame, out: OutputFolder) -> DataFrame:
    """Return the upserts for the pending category changes, and write invalid changes to the rejects table."""
    changes = materialize_if_large(filter_pending(sync_log, [Kind.CATEGORY]))
    out.write(REJECTS, _build_rejects(changes))
    return build_category_upserts(filter_valid_changes(changes))


def sync_categories(
    sync_log: DataFrame, categories: DataFrame, calls: DataFrame, out: OutputFolder
) -> DataFrame:
    """Write the requests, rejects, merged categories, links and backlog, and return the merged categories.

    A change is dequeued when it fails validation, or when the shop has accepted it or a newer change to the same
    category. It is also dequeued when a newer change has a blank name, so that a stale name is not sent instead.
    """
    with scratch_space(out.spark):
        queue = materialize_if_large(sync_log.filter(is_pending([Kind.CATEGORY])))
        changes = filter_pending(queue)
        results = materialize(
            answers.with_answered_changes(
                answers.category_results(calls), calls, changes
            )
        )
        succeeded, failed = answers.split_category_results(results)
        rejects = _build_rejects(changes)
        shop_errors = failed.selectExpr(
            "change_id", "item", "'shop_error' AS reason", "error AS detail", "call_id"
        )
        acknowledged_ids = succeeded.select("change_id").union(
            rejects.filter("reason = 'blank_name'").select("change_id")
        )
        merged = link_categories(
            categories, changes, answers.category_shop_ids(results)
        )
        new_ids = merged.filter("echo").selectExpr(
            "category_id", "remote_id AS shop_id", "bigint(NULL) AS change_id"
        )
        old_ids = categories.selectExpr("category_id", "remote_id AS sent_id")
        out.write_all(
            {
                REQUESTS: _build_requests(
                    build_category_upserts(filter_valid_changes(changes))
                ),
                REJECTS: rejects.unionByName(shop_errors),
                CATEGORIES: merged,
                LINKS: merge_links(
                    out.read(LINKS), new_ids.join(old_ids, "category_id")
                ),
                BACKLOG: anti_join(
                    acknowledge(queue, acknowledged_ids, ["item"]),
                    rejects.selectExpr("change_id AS id"),
                    "id",
                ),
            }
        )
    return out.read(CATEGORIES)
