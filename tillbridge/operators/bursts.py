"""Detect request bursts with a sliding window, including bursts that cross a fixed-window boundary.

Timestamps are assigned to buckets as long as the window and also replicated into the next bucket, so each bucket has
the full lookback for its own timestamps. This limits skew: a high-volume IP is spread over one window partition per
bucket, and each partition has at most one row per microsecond.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import RATE_LIMIT, RATE_SECONDS
from tillbridge.operators.keyed import lookup_join, materialize_if_large
from tillbridge.settings import require


def _count_sliding_window_requests(
    requests: DataFrame, window_seconds: int
) -> DataFrame:
    """Compute sliding-window ``requests`` and ``first_at``, and fixed ``window_requests``, per IP and timestamp."""
    interval = f"INTERVAL {window_seconds} SECONDS"
    bucket_start = F.window("received_at", f"{window_seconds} seconds")["start"]
    timestamp_counts = (
        requests.groupBy("ip", "received_at")
        .agg(F.count("*").alias("times"))
        .withColumn("own_slice", bucket_start)
    )
    # Expanding frames run in linear time. A sliding frame would re-aggregate a dense burst for each of its rows.
    bucket_window = "PARTITION BY ip, slice ORDER BY received_at"
    expired_window = (
        f"{bucket_window} RANGE BETWEEN UNBOUNDED PRECEDING AND {interval} PRECEDING"
    )
    full_window = (
        f"{bucket_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        timestamp_counts.selectExpr(
            "*", f"explode(array(own_slice, own_slice + {interval})) AS slice"
        )
        .selectExpr("*", f"lead(received_at) OVER ({bucket_window}) AS next_at")
        .selectExpr(
            "*",
            f"sum(times) OVER ({bucket_window}) - zeroifnull(sum(times) OVER ({expired_window})) AS requests",
            f"coalesce(max(next_at) OVER ({expired_window}), min(received_at) OVER ({bucket_window})) AS first_at",
            f"sum(IF(slice = own_slice, times, 0)) OVER ({full_window}) AS window_requests",
        )
        .filter("slice = own_slice")
    )


def detect_sliding_window_bursts(
    deliveries: DataFrame, limit: int = RATE_LIMIT, window_seconds: int = RATE_SECONDS
) -> DataFrame:
    """Return each request whose IP made more than ``limit`` requests in the trailing window. Duplicate rows count once.

    The window excludes its start and includes all requests at its end. ``missed_by_windows`` is true when the fixed
    window containing the request stays within the limit, so the rate-limit monitor does not report it.
    """
    require(
        limit >= 0 and window_seconds >= 1,
        "the limit cannot be negative, and the span lasts at least a second",
    )
    requests = materialize_if_large(
        deliveries.select("request_id", "ip", "received_at").distinct()
    )
    join_key_expr = "struct(ip, received_at) AS instant"
    bursts = _count_sliding_window_requests(requests, window_seconds).filter(
        F.col("requests") > limit
    )
    bursts = bursts.selectExpr(
        join_key_expr,
        "requests",
        "first_at",
        f"window_requests <= {limit} AS missed_by_windows",
    )
    return lookup_join(
        requests.selectExpr("*", join_key_expr),
        bursts,
        "instant",
        ["request_id"],
        "inner",
    ).drop("instant")
