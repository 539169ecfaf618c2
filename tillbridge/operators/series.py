"""Skew-tolerant window functions over ordered series.

Partitioning a window by series alone would send a hot key to a single task. Instead, rows are range-partitioned into
evenly sized slices, and each window covers one segment: the rows of one series within one slice. Only the first and
last series of a slice can cross its boundaries, so two summary rows per slice are enough to carry values between
segments.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbridge.operators.keyed import materialize_if_large
from tillbridge.sources.workspace import materialize


def slice_series(df: DataFrame, order_col: str) -> DataFrame:
    """Range-partition rows into slices for ``with_window_columns``.

    The ``series`` column must be non-null, and ``order_col`` must be unique within each series.
    The slices are materialized so that slice assignments stay stable across recomputation.
    """
    partitioned = materialize_if_large(df).repartitionByRange("series", order_col)
    sliced = materialize(partitioned.withColumn("slice", F.spark_partition_id()))
    slice_bounds = materialize(
        sliced.groupBy("slice").agg(
            F.array(F.min("series"), F.max("series")).alias("ends")
        )
    )
    is_boundary_series = F.array_contains("ends", F.col("series"))
    return (
        sliced.join(F.broadcast(slice_bounds), "slice", "left")
        .withColumn("at_edge", is_boundary_series)
        .drop("ends")
    )


def with_window_columns(
    sliced: DataFrame,
    order_col: str,
    highest_before: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add per-series window columns to the output of ``slice_series``, which may have been filtered.

    Both mappings map a new column name to a SQL expression. ``highest_before`` computes the expression's maximum over
    all preceding rows. ``following`` takes its value from the next row (lead) and requires a non-null expression.
    The new column is null when no such row exists.
    """
    # ``at_edge`` is constant within a segment. Partitioning by it lets Spark push a later call's ``at_edge`` filter
    # below this window.
    segment_window = Window.partitionBy("series", "slice", "at_edge").orderBy(order_col)
    series_window = Window.partitionBy("series").orderBy("slice")
    segment_aggs = []
    carryover_cols = []
    window_cols = {}
    for name, expr in (highest_before or {}).items():
        segment_aggs.append(F.expr(f"max({expr}) AS {name}"))
        carryover_cols.append(
            F.max(name)
            .over(series_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(name)
        )
        window_cols[name] = F.greatest(
            F.max(F.expr(expr)).over(
                segment_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            name,
        )
    for name, expr in (following or {}).items():
        segment_aggs.append(F.expr(f"min_by({expr}, {order_col}) AS {name}"))
        carryover_cols.append(F.lead(name).over(series_window).alias(name))
        window_cols[name] = F.coalesce(F.lead(F.expr(expr)).over(segment_window), name)
    boundary_values = (
        sliced.filter("at_edge")
        .groupBy("series", "slice")
        .agg(*segment_aggs)
        .select("series", "slice", *carryover_cols)
    )
    return sliced.join(
        F.broadcast(boundary_values), ["series", "slice"], "left"
    ).withColumns(window_cols)
