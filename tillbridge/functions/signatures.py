"""HMAC-SHA256 (RFC 2104) built on Spark's native hash function, so webhook bodies never leave the JVM."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillbridge.settings import require

_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def _padded_key(spark: SparkSession, secret: str, pad: int) -> Column:
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
    # Use a scalar subquery on a one-row table: a literal would leak the key into query plans and event logs.
    return spark.createDataFrame(pa.table({"padded_key": [padded]})).scalar()


def _digest(key: Column, message: Column) -> Column:
    return F.unhex(F.sha2(F.concat(key, message), 256))


def compute_signature(spark: SparkSession, body: Column, secret: str) -> Column:
    """Compute the base64-encoded HMAC-SHA256 of the body's UTF-8 bytes, matching the shop's signing scheme."""
    require(secret, "the webhook secret is missing")
    inner_digest = _digest(_padded_key(spark, secret, _INNER_PAD), body.cast("BINARY"))
    return F.base64(_digest(_padded_key(spark, secret, _OUTER_PAD), inner_digest))
