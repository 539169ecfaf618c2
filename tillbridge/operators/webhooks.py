"""Header extraction, signature verification and classification for order webhook requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbridge.functions.documents import with_pushdown_barrier, is_json_object
from tillbridge.functions.signatures import compute_signature
from tillbridge.functions.text import fullmatch, null_as_empty

HEADER_PREFIX = "x-wc-webhook-"

# Matches the form-encoded body that the shop sends to test a new subscription.
_PING_PATTERN = "webhook_id=([0-9]+)"


def _get_header(name: str) -> Column:
    return F.try_element_at("headers", F.lit(HEADER_PREFIX + name))


def _has_media_type(media_type: str) -> Column:
    return fullmatch("content_type", f"(?is) *{media_type} *(;.*)?")


def _has_valid_signature(deliveries: DataFrame, secret: str) -> Column:
    return null_as_empty(_get_header("signature")) == compute_signature(
        deliveries.sparkSession, F.col("body"), secret
    )


def with_headers(deliveries: DataFrame) -> DataFrame:
    """Add the six webhook headers as columns. A missing signature becomes ''; other missing headers are null."""
    return deliveries.withColumns(
        {
            "webhook_id": _get_header("id"),
            "topic": _get_header("topic"),
            "resource": _get_header("resource"),
            "event": _get_header("event"),
            "delivery_id": _get_header("delivery-id"),
            "signature": null_as_empty(_get_header("signature")),
        }
    )


def with_body_digest(deliveries: DataFrame) -> DataFrame:
    """Add each body's size in bytes and SHA-256 digest, so a copy can be verified without reading the body."""
    return deliveries.selectExpr(
        "*",
        "bigint(octet_length(body)) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )


def precheck_outcome(deliveries: DataFrame, secret: str) -> Column:
    """Classify a request before parsing as empty, ping, not_json or bad_signature, or null if it should be parsed.

    Pings do not require a signature. The topic is ignored.
    """
    return (
        F.when(null_as_empty("body") == "", "empty")
        .when(
            _has_media_type("application/x-www-form-urlencoded")
            & F.col("body").rlike(_PING_PATTERN),
            "ping",
        )
        .when(~_has_media_type("application/json"), "not_json")
        .when(~_has_valid_signature(deliveries, secret), "bad_signature")
    )


def classify_requests(deliveries: DataFrame, secret: str) -> DataFrame:
    """Add each request's ``outcome``, and ``ping_id`` for pings. Supports streaming and does not deduplicate.

    A request with a null ``precheck_outcome`` is accepted if its body is a JSON object, and bad_json otherwise.
    """
    outcome = (
        precheck_outcome(deliveries, secret)
        .when(is_json_object("body"), "accepted")
        .otherwise("bad_json")
    )
    return deliveries.withColumn("outcome", with_pushdown_barrier(outcome)).withColumn(
        "ping_id",
        F.when(F.col("outcome") == "ping", F.regexp_extract("body", _PING_PATTERN, 1)),
    )


def count_signatures_per_sender(deliveries: DataFrame, secret: str) -> DataFrame:
    """Count non-empty requests per IP by signature status, with the times of the first and last invalid signature.

    Invalid signatures from an unknown IP indicate forgery; from the shop's own IP they suggest a misconfigured secret.
    """
    signature_status = (
        F.when(null_as_empty(_get_header("signature")) == "", "unsigned")
        .when(_has_valid_signature(deliveries, secret), "valid")
        .otherwise("wrong")
    )
    requests = deliveries.filter("body <> ''").select(
        "request_id", "ip", "received_at", signature_status.alias("state")
    )
    return (
        requests.distinct()
        .groupBy("ip")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(state = 'valid') AS valid_requests"),
            F.expr("count_if(state = 'unsigned') AS unsigned_requests"),
            F.expr("count_if(state = 'wrong') AS wrong_requests"),
            F.expr("min(received_at) FILTER (WHERE state = 'wrong') AS first_wrong_at"),
            F.expr("max(received_at) FILTER (WHERE state = 'wrong') AS last_wrong_at"),
        )
    )
