"""Sync log maintenance jobs: compaction, acknowledgement of confirmed changes, and migration of legacy schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tillbridge.operators.answers import confirmed_changes
from tillbridge.operators.changes import (
    acknowledge,
    compact_changes,
    filter_pending,
    with_target,
)
from tillbridge.operators.migration import migrate, unknown_kinds
from tillbridge.plans.incremental_sync import unhandled
from tillbridge.schemas import QUANTITY, TABLES
from tillbridge.settings import require
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.workspace import scratch_space

COMPACTED_LOG = Table(
    "compacted_log",
    f"""id BIGINT, target STRING, item STRING, kind INT, store STRING, op STRING, changed_at TIMESTAMP_NTZ,
    stock {QUANTITY}, payload STRING, superseded BIGINT""",
    replace=True,
)
REMAINING_LOG = Table("remaining_log", TABLES["sync_log"], replace=True)
MIGRATED_LOG = Table("migrated_log", TABLES["sync_log"], replace=True)
UNKNOWN_KINDS = Table("unknown_kinds", "id BIGINT, kind STRING", replace=True)


def compact_log(log: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the latest pending change per item, kind and store."""
    return out.write(COMPACTED_LOG, with_target(compact_changes(filter_pending(log))))


def acknowledge_confirmed(
    log: DataFrame, calls: DataFrame, out: OutputFolder
) -> DataFrame:
    """Write the log, excluding changes confirmed by the landed calls and the changes they supersede."""
    with scratch_space(out.spark):
        return out.write(REMAINING_LOG, acknowledge(log, confirmed_changes(calls)))


def remove_handled(log: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the log rows not yet processed by this folder's incremental sync, as a replacement for the old queue."""
    with scratch_space(out.spark):
        return out.write(REMAINING_LOG, unhandled(log, out))


def migrate_logs(paths: Sequence[str], out: OutputFolder) -> DataFrame:
    """Merge stored logs of any schema version into one table with the current schema, and report unknown kinds."""
    require(paths, "there is no log to migrate")
    logs = [out.spark.read.parquet(path) for path in paths]
    out.write_all(
        {
            MIGRATED_LOG: reduce(DataFrame.unionByName, map(migrate, logs)),
            UNKNOWN_KINDS: reduce(DataFrame.unionByName, map(unknown_kinds, logs)),
        }
    )
    return out.read(MIGRATED_LOG)
