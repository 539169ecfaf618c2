"""Read and write Parquet folders bucketed by key, so that joins on that key shuffle only the other side.

Spark reads bucketing metadata only from its catalog, so each folder is temporarily registered as an external table
while it is written or its scan is planned. Dropping an external table does not delete its files.
"""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BUCKET_BYTES = 32 << 20

# A key range spans every bucket. Small Parquet pages let a range scan skip most unrelated rows.
_PAGE_OPTIONS = {"parquet.page.row.count.limit": 5000}


def get_bucket_count(size_bytes: int) -> int:
    """Return the bucket count, rounded up to a power of two so that similarly sized parts can reuse one exchange."""
    return 2 ** math.ceil(math.log2(max(size_bytes / BUCKET_BYTES, 1)))


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillbridge_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, key: str, buckets: int, options: Mapping[str, object]
) -> None:
    """Write ``df`` to a new folder, bucketed and sorted by ``key``. ``path`` must include its URI scheme."""
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, **_PAGE_OPTIONS, **options)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read a folder written by ``write_bucketed``, exposing its bucketing to the Spark planner."""
    storage_clause = (
        f"USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
    )
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {storage_clause} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)
