"""Readers for landing zone files: received webhook requests and downloaded pages from the shop's list endpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbridge.functions.documents import with_pushdown_barrier, parse_object
from tillbridge.functions.text import is_blank
from tillbridge.functions.times import from_instant
from tillbridge.schemas import TABLES

_IS_VALID_REQUEST = "request.request_id IS NOT NULL AND request.received_at IS NOT NULL AND request.ip IS NOT NULL"


def read_webhook_lines(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read JSON Lines request files into one row per line, with its ``file``, raw ``line`` and parsed ``request``."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
        with_pushdown_barrier(
            parse_object("value", TABLES["webhook_deliveries"])
        ).alias("request"),
    )


def is_raw_lines(df: DataFrame) -> bool:
    """Return whether ``df`` has the columns of raw webhook lines rather than extracted deliveries."""
    return df.columns == ["file", "line", "request"]


def extract_deliveries(lines_df: DataFrame) -> DataFrame:
    """Extract webhook deliveries from the valid lines, leaving request bodies unchanged."""
    return lines_df.filter(_IS_VALID_REQUEST).select("request.*")


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not JSON objects or lack a request id, timestamp or source IP."""
    return (
        lines_df.filter(f"NOT ({_IS_VALID_REQUEST})")
        .filter(~is_blank("line"))
        .select("file", "line")
    )


def read_page_files(spark: SparkSession, path: str, endpoint: str) -> DataFrame:
    """Read files containing one ``endpoint`` response each as API call records for the listing parsers.

    The last number in a file name is used as its ``call_id``, so later downloads must have higher numbers.
    """
    return spark.read.text(path, wholetext=True).select(
        F.regexp_extract("_metadata.file_name", r"([0-9]+)[^0-9]*$", 1)
        .try_cast("BIGINT")
        .alias("call_id"),
        from_instant(F.col("_metadata.file_modification_time")).alias("called_at"),
        F.lit(endpoint).alias("endpoint"),
        F.col("value").alias("response"),
    )
