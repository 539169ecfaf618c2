"""Webhook endpoint monitors that count each request exactly once, however late it arrives.

Deduplication needs every request id ever seen, so state lives in output tables rather than an in-memory state store.
The tables are bucketed and sorted by key, so a batch of any size reads only the Parquet pages that may contain its
requests and windows, without shuffling them. New ids and updated windows are committed atomically, which makes
batch replays idempotent. Readers use the latest version of each window.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbridge.codes import RATE_LIMIT, RATE_SECONDS
from tillbridge.operators.keyed import (
    first_per_key,
    last_per_key,
    prune_by_keys,
    anti_join,
)
from tillbridge.operators.webhooks import classify_requests
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.workspace import materialize, scratch_space
from tillbridge.streaming.runner import start_foreach_batch

RATE_WINDOW = f"{RATE_SECONDS} seconds"


def epoch_seconds_sql(timestamp_expr: str) -> str:
    """Return a SQL expression that converts a ``TIMESTAMP_NTZ`` to whole seconds since the Unix epoch."""
    return f"CAST({timestamp_expr} - TIMESTAMP_NTZ '1970-01-01' AS BIGINT)"


@dataclass(frozen=True)
class _WindowedCounter:
    """Aggregates requests by the window start column ``start`` and the grouping column ``by``.

    ``totals`` maps additional columns to their aggregate functions, such as ``sum``. The ``windows`` table is keyed
    by window start in epoch seconds, because Spark doesn't push ``TIMESTAMP_NTZ`` filters down to Parquet.
    """

    counted: Table
    windows: Table
    start: str
    by: str
    totals: Mapping[str, str]

    def add(self, requests_df: DataFrame, output: OutputFolder) -> None:
        output.consolidate(self.counted)
        output.consolidate(self.windows, self.newest)
        with scratch_space(output.spark), output.commit() as commit:
            new_df = first_per_key(requests_df, ["request_id"], [self.start])
            new_df = materialize(
                new_df.withColumn(
                    self.windows.key, F.expr(epoch_seconds_sql(self.start))
                )
            )
            if output.has(self.counted):
                seen_ids_df = prune_by_keys(
                    output.read(self.counted), new_df.select("request_id")
                )
                new_df = materialize(anti_join(new_df, seen_ids_df, "request_id"))
            increments_df = self._combined(new_df.withColumn("requests", F.lit(1)))
            stored_windows_df = prune_by_keys(
                output.read(self.windows), new_df.select(self.windows.key)
            )
            previous_df = self.newest(
                stored_windows_df.join(increments_df, self._key, "left_semi")
            )
            commit.write_all(
                {
                    self.counted: new_df,
                    self.windows: self._combined(
                        increments_df.unionByName(previous_df)
                    ),
                }
            )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        return last_per_key(versions_df, self._key, ["requests"]).select(
            versions_df.columns
        )

    @property
    def _key(self) -> list[str]:
        return [self.windows.key, self.start, self.by]

    def _combined(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}({column}) AS {column}")
            for column, agg_func in self.totals.items()
        )
        return df.groupBy(self._key).agg(
            F.expr("sum(requests) AS requests"), *agg_exprs
        )


_RATE_COUNTER = _WindowedCounter(
    Table(
        "rate_counted_requests", "request_id BIGINT", key="request_id", bucketed=True
    ),
    Table(
        "request_rates",
        "ip STRING, window_start TIMESTAMP_NTZ, requests BIGINT, start_second BIGINT",
        key="start_second",
        bucketed=True,
    ),
    start="window_start",
    by="ip",
    totals={},
)
_HEALTH_COUNTER = _WindowedCounter(
    Table(
        "health_counted_requests", "request_id BIGINT", key="request_id", bucketed=True
    ),
    Table(
        "hourly_health",
        """hour_start TIMESTAMP_NTZ, outcome STRING, requests BIGINT, body_bytes BIGINT, last_at TIMESTAMP_NTZ,
        start_second BIGINT""",
        key="start_second",
        bucketed=True,
    ),
    start="hour_start",
    by="outcome",
    totals={"body_bytes": "sum", "last_at": "max"},
)


def _window_start(duration: str) -> Column:
    return F.window("received_at", duration)["start"]


def start_rate_limit_monitor(
    deliveries_df: DataFrame,
    output: OutputFolder,
    window: str = RATE_WINDOW,
    interval_seconds: int | None = None,
) -> StreamingQuery:
    """Count requests per IP address and window."""
    requests_df = deliveries_df.select(
        "request_id", "ip", _window_start(window).alias("window_start")
    )
    return start_foreach_batch(
        requests_df,
        lambda batch_df: _RATE_COUNTER.add(batch_df, output),
        output,
        "request_rates",
        interval_seconds,
    )


def read_bursts(output: OutputFolder, limit: int = RATE_LIMIT) -> DataFrame:
    """Return one row per IP and window over the limit. Counts only increase, so filtering can precede deduplication."""
    over_limit_df = output.read(_RATE_COUNTER.windows).filter(F.col("requests") > limit)
    return (
        _RATE_COUNTER.newest(over_limit_df)
        .drop("start_second")
        .withColumn("over_limit", F.col("requests") - limit)
    )


def start_health_monitor(
    deliveries_df: DataFrame,
    secret: str,
    output: OutputFolder,
    interval_seconds: int | None = None,
) -> StreamingQuery:
    """Count requests per outcome and hour. Requests are classified first, so bodies are never shuffled or stored."""
    requests_df = classify_requests(deliveries_df, secret).select(
        "request_id",
        "outcome",
        _window_start("1 hour").alias("hour_start"),
        F.expr("zeroifnull(octet_length(body)) AS body_bytes"),
        F.col("received_at").alias("last_at"),
    )
    return start_foreach_batch(
        requests_df,
        lambda batch_df: _HEALTH_COUNTER.add(batch_df, output),
        output,
        "hourly_health",
        interval_seconds,
    )


def read_health(output: OutputFolder) -> DataFrame:
    """Return the latest health metrics, one row per hour and outcome."""
    return _HEALTH_COUNTER.newest(output.read(_HEALTH_COUNTER.windows)).drop(
        "start_second"
    )
