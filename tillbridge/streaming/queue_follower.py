"""Incremental polling of a change queue in a database or stored table, using its ids as offsets.

Each poll reads the rows after the last offset in parallel id ranges, commits a copy of them atomically with the new
offset, and then syncs from that copy. An interruption at any point therefore neither skips nor duplicates a row, and
the source table's owner can safely delete rows that have been polled.

Ids are assigned before their transactions commit, so a row can arrive late with an id below the offset. Each poll
checks a short lookback window for such rows, and a periodic sweep reconciles all source ids with the polled ids.

Offsets are stored in the output folder, and a rate stream triggers the polls. A Python streaming data source could
store them in Spark's offset log instead, but could use neither Spark's JDBC reader nor its file systems.
"""

from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbridge.operators.changes import is_pending, with_reject_reason
from tillbridge.operators.differences import missing_ids
from tillbridge.operators.keyed import prune_by_keys, materialize_if_large, anti_join
from tillbridge.plans.incremental_sync import IncrementalSync, unhandled
from tillbridge.schemas import HIGHEST_ID, LOWEST_ID, TABLES
from tillbridge.settings import require
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.tables import IdRange
from tillbridge.sources.workspace import materialize, scratch_space
from tillbridge.streaming.runner import start_foreach_batch

POLL_SECONDS = 60

POLLED_ROWS = Table("polled_rows", f"poll_no BIGINT, {TABLES['sync_log']}", key="id")
QUEUE_OFFSET = Table(
    "queue_offset", "poll_no BIGINT, last_id BIGINT, is_synced BOOLEAN", replace=True
)


@dataclass(frozen=True)
class Polling:
    """Polling limits: at most ``max_rows`` rows per poll, read over up to ``id_ranges`` database connections.

    Transactions can commit out of id order, so each poll also checks the last ``look_back_ids`` ids before its offset
    for late-arriving rows. Rows older than this lookback window are picked up by a reconciliation sweep, which runs
    once every ``sweep_every`` catch-up cycles.
    """

    max_rows: int = 5_000_000
    id_ranges: int = 8
    look_back_ids: int = 1000
    sweep_every: int = 60

    def __post_init__(self) -> None:
        require(
            self.max_rows >= 1 and self.id_ranges >= 1,
            "a poll reads at least one row in at least one range",
        )
        require(
            self.look_back_ids >= 0, "a poll cannot look back a negative number of ids"
        )
        require(self.sweep_every >= 1, "there is at least one poll between two sweeps")


class _EmptyPollError(Exception):
    """Raised to abort a poll's commit when all of its rows were deleted before they could be copied."""


class QueueFollower:
    """Polls the sync's ``sync_log`` table. Only one poller may use an output folder at a time."""

    def __init__(
        self,
        sync: IncrementalSync,
        polling: Polling = Polling(),
        log_errors: bool = False,
    ):
        sync.tables.check("sync_log")
        self.sync = sync
        self.polling = polling
        self.log_errors = log_errors
        self.tables, self.out = sync.tables, sync.out
        self._times_caught_up = 0

    def catch_up(self) -> None:
        """Poll to the end of the queue, then run a reconciliation sweep if one is due."""
        while self.poll():
            pass
        self._times_caught_up += 1
        if self._times_caught_up % self.polling.sweep_every == 0:
            self.sweep()

    def sweep(self) -> int:
        """Backfill and sync all missed rows up to the offset as a single poll, and return the row count.

        Only the id column is fully scanned. A backfilled row never overwrites a newer change to the same value.
        """
        poll_no, last_id, is_synced = self.out.read(QUEUE_OFFSET).first() or (
            0,
            None,
            True,
        )
        if not is_synced:
            self._sync(poll_no, last_id)
        if last_id is None or not (sweep_range := self._span(LOWEST_ID, last_id)).rows:
            return 0
        with scratch_space(self.out.spark):
            log_df = self.tables.read_ids(
                "sync_log", sweep_range.first, sweep_range.last, self.polling.id_ranges
            )
            missing_ids_df = materialize(
                missing_ids(log_df, self.out.read(POLLED_ROWS), "id")
            )
            if missing_ids_df.isEmpty():
                return 0
            count = self._record(
                poll_no + 1,
                prune_by_keys(log_df, missing_ids_df).join(
                    missing_ids_df, "id", "left_semi"
                ),
                last_id,
            )
        if count:
            self._sync(poll_no + 1, last_id)
        return count

    def poll(self) -> bool:
        """Commit and sync the next batch, or retry the backlog if it is empty. Return whether more rows remain."""
        poll_no, last_id, is_synced = self.out.read(QUEUE_OFFSET).first() or (
            0,
            None,
            True,
        )
        if not is_synced:
            self._sync(poll_no, last_id)
            return True
        available_range = self._span(
            LOWEST_ID if last_id is None else last_id + 1, HIGHEST_ID
        )
        batch_range = self._within_limit(available_range)
        new_last_id = batch_range.last if batch_range.rows else last_id
        if new_last_id is not None and self._record(
            poll_no + 1, self._unseen(last_id, batch_range), new_last_id
        ):
            self._sync(poll_no + 1, new_last_id)
        else:
            self.sync.retry_backlog(self._error_time())
        return batch_range.rows < available_range.rows

    def _span(self, min_id: int, max_id: int) -> IdRange:
        return (
            self.tables.id_span("sync_log", min_id, max_id)
            if min_id <= max_id
            else IdRange(None, None, 0)
        )

    def _within_limit(self, id_range: IdRange) -> IdRange:
        """Truncate an id range to ``max_rows``. Ids have gaps, so the upper bound is re-estimated until it fits."""
        while id_range.rows > self.polling.max_rows and id_range.first < id_range.last:
            id_range = self._span(
                id_range.first,
                id_range.first
                + (id_range.last - id_range.first)
                * self.polling.max_rows
                // id_range.rows,
            )
        return id_range

    def _unseen(self, last_id: int | None, batch_range: IdRange) -> DataFrame:
        dfs = []
        if batch_range.rows:
            dfs.append(
                self.tables.read_ids(
                    "sync_log",
                    batch_range.first,
                    batch_range.last,
                    self.polling.id_ranges,
                )
            )
        if last_id is not None:
            lookback_start = max(last_id - self.polling.look_back_ids, LOWEST_ID)
            polled_df = self.out.read(POLLED_ROWS).filter(F.col("id") >= lookback_start)
            dfs.append(
                anti_join(
                    self.tables.read_ids("sync_log", lookback_start, last_id),
                    polled_df,
                    "id",
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def _record(self, poll_no: int, df: DataFrame, last_id: int) -> int:
        """Commit the batch and its offset atomically, unless the batch is empty. Return the row count."""
        if not df.isEmpty():
            with suppress(_EmptyPollError), self.out.commit() as commit:
                if not (
                    count := commit.write(
                        POLLED_ROWS, df.withColumn("poll_no", F.lit(poll_no))
                    ).count()
                ):
                    raise _EmptyPollError
                commit.write(
                    QUEUE_OFFSET, self._offset(poll_no, last_id, is_synced=False)
                )
                return count
        return 0

    def _sync(self, poll_no: int, last_id: int) -> None:
        self.sync.run(self.out.read_last(POLLED_ROWS), self._error_time())
        self.out.write(QUEUE_OFFSET, self._offset(poll_no, last_id, is_synced=True))
        self.out.consolidate(POLLED_ROWS)

    def _offset(self, poll_no: int, last_id: int, is_synced: bool) -> DataFrame:
        return self.out.spark.sql(
            f"SELECT {poll_no}L AS poll_no, {last_id}L AS last_id, {is_synced} AS is_synced"
        )

    def _error_time(self) -> datetime | None:
        return datetime.now(UTC) if self.log_errors else None


def start_polling(
    poller: QueueFollower, interval_seconds: int | None = POLL_SECONDS
) -> StreamingQuery:
    """Start a query that catches up at each interval, or just once without one. An overrun delays the next trigger."""
    rate_stream = (
        poller.out.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_foreach_batch(
        rate_stream,
        lambda _: poller.catch_up(),
        poller.out,
        "queue_polls",
        interval_seconds,
    )


def read_polled_rows(out: OutputFolder) -> DataFrame:
    """Return every row as polled, with its ``outcome``: ignored, unusable, handled, or waiting (for the shop)."""
    polled_df = out.read(POLLED_ROWS)
    waiting_df = materialize_if_large(
        unhandled(polled_df.filter(is_pending()), out).selectExpr(
            "id", "true AS is_waiting"
        )
    )
    outcome = (
        F.when(~is_pending().eqNullSafe(True), "ignored")
        .when(F.isnotnull("reason"), "unusable")
        .when(F.col("is_waiting"), "waiting")
        .otherwise("handled")
    )
    return (
        with_reject_reason(polled_df)
        .join(waiting_df, "id", "left")
        .select(*polled_df.columns, outcome.alias("outcome"))
    )
