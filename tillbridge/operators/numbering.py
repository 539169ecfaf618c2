"""Consecutive row numbering for tables of any size, and top-N rankings."""

import bisect
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbridge.settings import require
from tillbridge.sources.workspace import materialize

# A top-N result ends up in a single partition and may be broadcast. Use ``number_rows`` above this limit.
MAX_RANKED = 100_000


class RowNumbering:
    """Assign consecutive row numbers from ``after + 1`` in the column ``name``. ``order_by`` must have no ties.

    To avoid a single-partition sort, rows are range-partitioned, numbered locally and offset using partition counts.
    The sorted rows are materialized first, so the numbers stay stable under recomputation.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        name: str,
        after: int = 0,
    ):
        self._name, self.after = name, after
        self._ranged = materialize(
            rows.repartitionByRange(*order_by)
            .sortWithinPartitions(*order_by)
            .selectExpr(
                "*",
                "spark_partition_id() AS range_no",
                "monotonically_increasing_id() AS range_place",
            )
        )
        partition_stats = sorted(
            self._ranged.groupBy("range_no")
            .agg(F.min("range_place"), F.count("*"))
            .collect()
        )
        self._shifts = [0] * (
            partition_stats[-1].range_no + 1 if partition_stats else 1
        )
        self._starts, self.last = [], after
        for partition_id, min_monotonic_id, row_count in partition_stats:
            self._starts.append((self.last + 1, partition_id))
            self._shifts[partition_id] = self.last + 1 - min_monotonic_id
            self.last += row_count

    def rows(self) -> DataFrame:
        """Return all rows with their row numbers."""
        return self._numbered(self._ranged)

    def between(self, first: int, last: int) -> DataFrame:
        """Return the rows numbered ``first`` to ``last`` inclusive. The bounds are pushed down to the scan."""
        return self._numbered(
            self._ranged.filter(
                F.col("range_place").between(self._place(first), self._place(last))
            )
        )

    def _place(self, row_number: int) -> int:
        _, partition_id = self._starts[
            bisect.bisect_right(self._starts, row_number, key=lambda start: start[0])
            - 1
        ]
        return row_number - self._shifts[partition_id]

    def _numbered(self, partitioned_df: DataFrame) -> DataFrame:
        offset = F.expr(
            f"array({', '.join(f'{offset}L' for offset in self._shifts)})[range_no]"
        )
        return partitioned_df.withColumn(
            self._name, F.col("range_place") + offset
        ).drop("range_no", "range_place")


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the column ``name``. See ``RowNumbering``."""
    return RowNumbering(rows, order_by, name, after).rows()


def get_max_value(rows: DataFrame, column: str, default: int = 0) -> int:
    """Return the column's maximum, or ``default`` if it has no non-null values."""
    max_value = rows.agg(F.max(column)).first()[0]
    return default if max_value is None else max_value


def top_n(
    rows: DataFrame, order_by: Sequence[Column | str], n: int, name: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. Each task keeps at most ``n`` rows."""
    require(
        1 <= n <= MAX_RANKED, f"a ranking has at least one row and at most {MAX_RANKED}"
    )
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )
