"""Shared Spark utilities for corpus operators: surrogate keys, Arrow text UDFs and bounded sampling."""

import functools
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbridge.llm.texts import CHUNK_BYTES, chunk_ranges
from tillbridge.operators.numbering import number_rows
from tillbridge.sources.workspace import materialize, materialize_with_cleanup

# Maps column names to Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, object]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a batch size.

    Each task holds several off-heap copies of a batch, so Spark's 64 MB default strains memory on small executors.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def self_contained(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job(spark, ...)`` to materialize its result, delete temporary files and restore the session config."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args: object) -> DataFrame:
        had_batch_size = spark.conf.get(_BATCH_SETTING, None) is not None
        try:
            return materialize_with_cleanup(spark, lambda: job(spark, *args))
        finally:
            if not had_batch_size:
                spark.conf.unset(_BATCH_SETTING)

    return wrapper


def sanitized_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def document_id(name: str = "doc_id") -> Column:
    return F.col(name).cast("long").alias(name)


def with_surrogate_key(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the id, the text, the original ``row`` as a struct, and a unique ``key`` that preserves document order.

    Ids are used as keys if they are all unique and non-null. Otherwise row numbers are used, which requires a sort.
    """
    df = df.select(
        document_id(id_column), sanitized_text(text_column), F.struct("*").alias("row")
    )
    row_count, distinct_id_count = df.agg(
        F.count("*"), F.count_distinct(id_column)
    ).first()
    if row_count == distinct_id_count:
        return df.withColumn("key", F.col(id_column))
    materialized_df = materialize(
        df.withColumn("arrival", F.monotonically_increasing_id())
    )
    sort_keys = [
        F.col(id_column).asc_nulls_last(),
        F.xxhash64(text_column),
        F.xxhash64(F.col("row").cast("string")),
    ]
    return number_rows(materialized_df, [*sort_keys, "arrival"], "key").drop("arrival")


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def apply_text_udf(
    func: Callable[..., Columns],
    schema: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` to size-bounded chunks in an Arrow UDF, returning one struct per row."""
    configure_arrow_batch_size(SparkSession.active())
    output_schema = arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunk_ranges(columns[0])
        ]
        return pa.concat_arrays(
            [
                pa.record_batch(dict(result), output_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark as nondeterministic so the optimizer does not inline the UDF into filters and evaluate it twice.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(text, *extra_cols)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to row chunks holding ``chunk_bytes`` of ``text``. Each call may return any number of rows."""
    configure_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_ranges(batch["text"], chunk_bytes):
                yield pa.record_batch(dict(func(batch[chunk])), output_schema)

    return df.mapInArrow(process_partition, schema)


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows of a materialized DataFrame, sampled by ``doc_id`` hash, in deterministic order."""
    sample_key = hash_uniform("doc_id")
    # Pre-filter so that each task does not send its own ``limit`` rows to the final sort.
    fraction = 2 * limit / max(df.count(), 1)
    return (
        df.where(sample_key < fraction)
        .orderBy(sample_key, *df.columns)
        .limit(limit)
        .toArrow()
    )
