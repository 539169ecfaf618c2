"""Sync log metrics: backlog size, backlog age and sources of load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import SKU_KINDS
from tillbridge.functions.text import is_blank
from tillbridge.operators.changes import filter_pending

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# A sketch has 2 ** SKETCH_BITS registers, which gives distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14

DAYS_PER_WEEK = 7


def _filter_sku_changes(log: DataFrame) -> DataFrame:
    return log.filter(F.col("kind").isin(*SKU_KINDS) & ~is_blank("item"))


def backlog_summary(log: DataFrame) -> DataFrame:
    """Summarize pending changes per kind and store: counts, time span, most changed item and compaction savings."""
    item_stats = (
        filter_pending(log)
        .groupBy("kind", "store", "item")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("min(changed_at) AS oldest"),
            F.expr("max(changed_at) AS newest"),
        )
        .withColumn("is_blank", is_blank("item"))
    )
    return item_stats.groupBy("kind", "store").agg(
        F.expr("sum(rows) AS changes"),
        F.expr("sum(IF(is_blank, rows, 0)) AS blank_items"),
        F.expr("count_if(NOT is_blank) AS distinct_items"),
        F.expr("sum(IF(is_blank, 0, rows - 1)) AS superseded"),
        F.expr(
            "min_by(item, struct(-rows, item)) FILTER (WHERE NOT is_blank) AS busiest_item"
        ),
        F.expr("min(oldest) AS oldest_at"),
        F.expr("max(newest) AS newest_at"),
    )


def compute_backlog_ages(log: DataFrame) -> DataFrame:
    """Compute max and approximate percentile ages of pending changes per kind, in seconds before the latest log row."""
    age = log.agg(F.max("changed_at")).scalar() - F.col("changed_at")
    return (
        filter_pending(log)
        .select("kind", age.cast("BIGINT").alias("age"))
        .groupBy("kind")
        .agg(
            F.expr("count(*) AS changes"),
            F.expr("max(age) AS max_age"),
            F.percentile_approx("age", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias(
                "ages"
            ),
        )
        .selectExpr(
            "kind",
            "changes",
            "max_age",
            "ages[0] AS p50_age",
            "ages[1] AS p90_age",
            "ages[2] AS p99_age",
        )
    )


def estimate_changed_skus(log: DataFrame) -> DataFrame:
    """Estimate the distinct changed SKUs per day and kind, for that day and for the trailing week.

    A single scan builds one HyperLogLog sketch per day and kind; weekly counts come from merging the daily sketches.
    """
    daily_sketches = (
        _filter_sku_changes(log)
        .groupBy(F.col("changed_at").cast("DATE").alias("day"), "kind")
        .agg(
            F.expr("count(*) AS rows"),
            F.hll_sketch_agg("item", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {DAYS_PER_WEEK - 1})) AS days_later"
        )
        .groupBy(F.date_add("day", "days_later").alias("change_day"), "kind")
        .agg(
            F.expr("max(rows) FILTER (WHERE days_later = 0) AS changes"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE days_later = 0) AS day_skus"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_skus"),
        )
        .filter("changes IS NOT NULL")
    )


def hot_skus(log: DataFrame, share_threshold: float = 0.001) -> DataFrame:
    """Return the SKUs whose share of all SKU changes exceeds ``share_threshold``.

    The counts are exact. Partial aggregation means that only per-SKU counts are shuffled, not individual changes.
    """
    counts = (
        _filter_sku_changes(log)
        .groupBy(F.col("item").alias("sku"))
        .agg(F.expr("count(*) AS estimated_changes"))
    )
    total = counts.agg(F.sum("estimated_changes")).scalar()
    return counts.withColumn("total_changes", total).filter(
        F.col("estimated_changes") > F.col("total_changes") * share_threshold
    )
