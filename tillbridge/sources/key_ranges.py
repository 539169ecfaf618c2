"""Deletes and upserts by key for range-partitioned tables. Only ranges containing an affected key are rewritten."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbridge.operators.differences import differing_keys
from tillbridge.operators.keyed import (
    prune_by_keys,
    build_in_predicate,
    anti_join_where,
)
from tillbridge.settings import require
from tillbridge.sources.output import Commit, Table
from tillbridge.sources.workspace import materialize


@dataclass(frozen=True)
class Deletion:
    """Delete the rows that match both ``keys`` and the ``among`` predicate, and insert any ``added`` rows."""

    table: Table
    keys: DataFrame
    among: str = "true"
    added: DataFrame | None = None

    def __post_init__(self) -> None:
        require(self.table.in_ranges, f"{self.table.name} is not stored in key ranges")

    def apply(self, commit: Commit) -> None:
        """Rewrite the affected ranges as part of ``commit``. This is a no-op with nothing to delete or insert."""
        key = self.table.key
        existing_df = commit.folder.by_range(self.table)
        keys_df = self.keys.toDF(key)
        to_delete_df = prune_by_keys(existing_df.filter(self.among), keys_df).join(
            keys_df, key, "left_semi"
        )
        affected_ranges = [
            name for (name,) in to_delete_df.select("key_range").distinct().collect()
        ]
        output_df = self.added
        if affected_ranges:
            retained_df = anti_join_where(
                existing_df.filter(
                    build_in_predicate("key_range", affected_ranges)
                ).drop("key_range"),
                self.among,
                keys_df,
                key,
            )
            output_df = (
                retained_df if output_df is None else retained_df.unionByName(output_df)
            )
        if output_df is not None:
            commit.replace_ranges(
                self.table, affected_ranges, output_df.repartitionByRange(key)
            )


def sync_table(table: Table, source_df: DataFrame, commit: Commit) -> None:
    """Make the table match ``source_df`` exactly, rewriting only the ranges that differ. Keys must be non-null."""
    changed_keys_df = materialize(
        differing_keys(commit.folder.read(table), source_df, table.key)
    )
    if not changed_keys_df.isEmpty():
        Deletion(
            table,
            changed_keys_df,
            added=prune_by_keys(source_df, changed_keys_df).join(
                changed_keys_df, table.key, "left_semi"
            ),
        ).apply(commit)
