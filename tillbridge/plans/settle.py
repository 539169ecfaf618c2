"""Repeat the incremental sync until it converges, meaning the shop has every change it will accept.

Each pass writes back the shop's category ids. A new id is itself a category change and produces a follow-up upsert
(counted in ``echoes``), which the next pass sends along with any failed changes.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.functions.text import blank_as_null
from tillbridge.plans.category_links import LINKS, LinkedTables
from tillbridge.plans.incremental_sync import (
    ACKNOWLEDGED,
    BACKLOG,
    REJECTS,
    RESULTS,
    IncrementalSync,
)
from tillbridge.sources.output import Table, create_empty_df

SYNC_PASSES = Table(
    "settling_passes",
    "pass_no INT, acknowledged BIGINT, rejected BIGINT, failed BIGINT, echoes BIGINT",
)


def _build_follow_up_upserts(
    old_categories: DataFrame, new_categories: DataFrame, links: DataFrame
) -> DataFrame:
    """Build an upsert with the current name for each category whose remote id has changed.

    A follow-up reuses the id of the change that caused it, since a new id could collide with the back office's next id.
    """
    return (
        new_categories.join(
            old_categories.selectExpr("category_id", "remote_id AS old_id"),
            "category_id",
        )
        .filter("NOT remote_id <=> old_id")
        .join(links, "category_id")
        .withColumn("name", blank_as_null("name"))
        .filter("name IS NOT NULL")
        .selectExpr(
            "string(category_id) AS cod_cat_local", "change_id", "name", "remote_id"
        )
    )


def sync_until_settled(sync: IncrementalSync, log: DataFrame) -> DataFrame:
    """Run sync passes until the number of remaining changes is zero or stops decreasing. Return one row per pass."""
    out = sync.out
    tables = LinkedTables(sync.tables, sync.out)
    changes = log
    follow_up_results = create_empty_df(out.spark, RESULTS.schema)
    report = create_empty_df(out.spark, SYNC_PASSES.schema)
    previous_remaining = None
    for pass_no in itertools.count(1):
        old_categories = tables.read("categories")
        sync.run(changes)
        follow_ups = _build_follow_up_upserts(
            old_categories, tables.read("categories"), out.read(LINKS)
        )
        accepted_follow_ups = follow_up_results.filter("error IS NULL").select("item")
        dfs_by_metric = {
            "acknowledged": out.read_last(ACKNOWLEDGED)
            .select("item")
            .union(accepted_follow_ups),
            "rejected": out.read_last(REJECTS),
            "failed": out.read(BACKLOG),
        }
        counts = {
            metric: df.agg(F.count("*")).scalar()
            for metric, df in dfs_by_metric.items()
        }
        pass_metrics = follow_ups.selectExpr(
            f"{pass_no} AS pass_no", "count(*) AS echoes"
        ).withColumns(counts)
        summary = out.write(SYNC_PASSES, pass_metrics)
        report = report.unionByName(summary)
        totals = summary.first()
        remaining = totals.failed + totals.echoes
        if remaining == 0 or (
            previous_remaining is not None and remaining >= previous_remaining
        ):
            return report
        changes = log.limit(0)
        follow_up_results = sync.send_categories(follow_ups, totals.echoes)
        previous_remaining = remaining
