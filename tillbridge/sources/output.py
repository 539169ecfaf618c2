"""An output directory that supports atomic multi-table commits.

Each write goes to a new subdirectory and becomes visible only once its commit marker exists::

    <root>/quotes/commit=00000002-1f3a9c07/part-....parquet
    <root>/quote_lines/commit=00000002-1f3a9c07/part-....parquet
    <root>/_commits/00000002-1f3a9c07

Data is never overwritten or deleted, so a job that fails midway leaves previously committed tables intact.
Small parts are periodically compacted into a commit whose name records the first commit it replaces.
Multiple jobs can share a directory, but each table supports only one writer at a time.
"""

import math
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache, partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbridge.operators.keyed import (
    broadcast_bytes,
    build_in_predicate,
    estimate_source_bytes,
)
from tillbridge.sources.buckets import get_bucket_count, read_bucketed, write_bucketed
from tillbridge.sources.workspace import (
    resolve_hadoop_path,
    list_names,
    read_lines,
    write_lines,
)

_COMMIT_NAME = re.compile(
    "(?P<number>[0-9]+)-[0-9a-f]+(?P<replaces>-whole|-from-(?P<first>[0-9]+))?(-in-(?P<buckets>[0-9]+))?"
)

# Rows per key range scale with table size in bytes, clamped to these bounds, so larger tables get larger files.
_TABLE_BYTES_PER_RANGE_ROW = 200_000
_RANGE_ROWS = (20_000, 2_000_000)

# Above this many uncached commits, listing all markers is cheaper than checking each one individually.
_MARKERS_ASKED_FOR = 16

# Lists a table's current data files, for readers that don't implement the commit protocol.
MANIFEST = "_manifest"

# Options that make the text formats round-trip losslessly.
FORMAT_OPTIONS = {
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "csv": {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "escape": '"',
        "multiLine": True,
    },
}


@dataclass(frozen=True)
class Table:
    """An output table definition. Each commit appends rows or, with ``replace``, supersedes the previous commit.

    Rows are sorted by ``key`` so that Parquet can skip pages that don't contain the requested keys.
    Large parts of a ``bucketed`` table can be joined on the key without a shuffle. With ``in_ranges``, each key range
    is stored in its own file, so a delete rewrites only the affected files.
    """

    name: str
    schema: str
    replace: bool = False
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    key: str | None = None
    bucketed: bool = False
    in_ranges: bool = False


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def _parse_commit_number(commit: str) -> int:
    return int(_COMMIT_NAME.fullmatch(commit)["number"])


def _parse_first_replaced_commit(commit: str) -> float:
    """Return the number of the first commit that this one replaces, or infinity if it replaces none."""
    match = _COMMIT_NAME.fullmatch(commit)
    return int(match["first"] or 0) if match["replaces"] else math.inf


def _parse_bucket_count(commit: str) -> int:
    return int(_COMMIT_NAME.fullmatch(commit)["buckets"] or 0)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> None:
    """Run independent steps concurrently and re-raise the first failure in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


class OutputFolder:
    """Reads and writes the committed tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str, max_parts: int = 24):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.max_parts = max_parts
        # Markers are never deleted, so this cache is refreshed only when a table contains an unknown commit.
        self._committed: set[str] = set()
        self._last_number: int | None = None
        self._numbering = threading.Lock()
        self._read_bucketed = cache(partial(read_bucketed, spark))
        self._read_lines = cache(partial(read_lines, spark))

    def has(self, table: Table) -> bool:
        """Return whether the table has any commits."""
        return bool(self.paths(table))

    def version(self, table: Table) -> int:
        """Return the table's latest commit number, or 0 if it has none. Versions are comparable across tables."""
        return max(map(_parse_commit_number, self._parts(table)), default=0)

    def paths(self, table: Table) -> list[str]:
        """Return the directories of the table's active commits, oldest first."""
        return [self.path(table, commit) for commit in self._parts(table)]

    def path(self, table: Table, commit: str) -> str:
        """Return the table's data directory for the given commit."""
        return f"{self.root}/{table.name}/commit={commit}"

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table that later commits don't affect. It is empty before the first commit."""
        return self.history(table).drop("commit")

    def read_last(self, table: Table) -> DataFrame:
        """Read the rows written by the table's latest commit. Compaction never changes them."""
        return self.load(table, self.paths(table)[-1:]).drop("commit")

    def history(self, table: Table) -> DataFrame:
        """Like ``read``, but add a ``commit`` column that orders rows from the oldest write to the latest."""
        return self.load(table, self.paths(table))

    def by_range(self, table: Table) -> DataFrame:
        """Like ``read``, but add each row's ``key_range`` name. Applies to ``in_ranges`` tables."""
        return self._scan(table, self.paths(table)).drop("commit")

    def load(self, table: Table, paths: list[str]) -> DataFrame:
        """Read the given directories of the table, including the ``commit`` column."""
        df = self._scan(table, paths)
        return df.drop("key_range") if table.in_ranges else df

    @contextmanager
    def commit(self, overwrite: bool = False) -> Iterator["Commit"]:
        """Open a commit whose writes become visible atomically on exit, or never if the block raises.

        With ``overwrite``, the new data replaces all existing rows of the tables written.
        """
        with self._commit(self._next_number(), "-whole" if overwrite else "") as commit:
            yield commit
        for table in commit.written:
            if table.bucketed and (
                size := self._size(table, commit.name)
            ) > broadcast_bytes(self.spark):
                self._merge(table, [commit.name], size)

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Commit a single table and return the new rows, read back from storage."""
        with self.commit() as commit:
            return commit.write(table, rows)

    def write_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Commit multiple tables atomically."""
        with self.commit() as commit:
            commit.write_all(tables)

    def consolidate(
        self,
        table: Table,
        deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact a table's recent small parts once more than ``max_parts`` precede the latest, to keep reads fast.

        An older part is included only if it is at most twice the combined size of the later ones, so each row is
        rewritten a logarithmic number of times. ``deduplicate`` receives the ``history`` being compacted and can drop
        rows that later ones supersede.
        """
        older_parts = self._parts(table)[:-1]
        selected_parts = []
        size = 0
        if len(older_parts) <= self.max_parts:
            return
        for part in reversed(older_parts):
            part_size = self._size(table, part)
            if selected_parts and part_size > 2 * size:
                break
            selected_parts = [part, *selected_parts]
            size = size + part_size
        if len(selected_parts) > 1:
            self._merge(table, selected_parts, size, deduplicate)

    def write_manifest(self, table: Table) -> str:
        """Write an ordered manifest of current data files, one table-relative path per line, and return its path."""
        replaced_files = set(self._replaced(table))
        files = [
            f"commit={commit}/{name}"
            for commit in self._parts(table)
            for name in sorted(list_names(self.spark, self.path(table, commit)))
            if not name.startswith(("_", ".")) and name not in replaced_files
        ]
        manifest_path = f"{self.root}/{table.name}/{MANIFEST}"
        write_lines(self.spark, manifest_path, files)
        return manifest_path

    def progress_path(self, query_name: str) -> str:
        """Return the checkpoint location for a streaming query's offsets and state."""
        return f"{self.root}/_progress/{query_name}"

    def replaced_path(self, table: Table) -> str:
        """Return the directory where each commit lists the earlier key ranges it replaces."""
        return f"{self.root}/{table.name}/_replaced"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path. The catalog would resolve a relative one against its warehouse directory."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, path)
        return fs.makeQualified(hadoop_path).toString()

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        schema = f"{table.schema}, commit STRING"
        if not paths:
            return create_empty_df(
                self.spark, f"{schema}, key_range STRING" if table.in_ranges else schema
            )
        commits = {path: path.rpartition("commit=")[2] for path in paths}
        scans = []
        if unbucketed_paths := [
            path for path, commit in commits.items() if not _parse_bucket_count(commit)
        ]:
            options = {
                "basePath": f"{self.root}/{table.name}",
                **FORMAT_OPTIONS.get(table.format, {}),
            }
            df = self.spark.read.load(unbucketed_paths, table.format, schema, **options)
            scans.append(
                df.to(StructType.fromDDL(schema)) if table.partition_by else df
            )
        for path, commit in commits.items():
            if num_buckets := _parse_bucket_count(commit):
                df = self._read_bucketed(
                    self.qualified(path), table.schema, table.key, num_buckets
                )
                scans.append(df.withColumn("commit", F.lit(commit)))
        if not table.in_ranges:
            return reduce(DataFrame.union, scans)
        df = reduce(
            DataFrame.union,
            (
                scan.withColumn("key_range", F.col("_metadata.file_name"))
                for scan in scans
            ),
        )
        replaced_ranges = self._replaced(table)
        return (
            df.filter(f"NOT {build_in_predicate('key_range', replaced_ranges)}")
            if replaced_ranges
            else df
        )

    def _replaced(self, table: Table) -> list[str]:
        commits = self._among_committed(
            set(list_names(self.spark, self.replaced_path(table)))
        )
        return [
            name
            for commit in commits
            for name in self._read_lines(f"{self.replaced_path(table)}/{commit}")
        ]

    def _size(self, table: Table, commit: str) -> int:
        fs, path = resolve_hadoop_path(self.spark, self.path(table, commit))
        return fs.getContentSummary(path).getLength()

    def _merge(
        self,
        table: Table,
        parts: list[str],
        size: int,
        deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        df = deduplicate(self.load(table, [self.path(table, part) for part in parts]))
        suffix = f"-from-{min(_parse_commit_number(parts[0]), _parse_first_replaced_commit(parts[0]))}"
        if table.bucketed and size > broadcast_bytes(self.spark):
            suffix += f"-in-{get_bucket_count(size)}"
        else:
            df = df.repartitionByRange(table.key) if table.key else df.hint("rebalance")
        with self._commit(_parse_commit_number(parts[-1]), suffix) as commit:
            commit.write_all({table: df})

    def _parts(self, table: Table) -> list[str]:
        """Return the table's active commits, oldest first."""
        parts = []
        commits = self._among_committed(self._commits_in(table.name))
        for commit in sorted(
            commits,
            key=lambda name: (
                _parse_commit_number(name),
                -_parse_first_replaced_commit(name),
                _parse_bucket_count(name),
                name,
            ),
        ):
            while parts and (
                table.replace
                or _parse_commit_number(parts[-1])
                >= _parse_first_replaced_commit(commit)
            ):
                parts.pop()
            parts.append(commit)
        return parts

    def _among_committed(self, commits: set[str]) -> set[str]:
        uncached_commits = commits - self._committed
        if len(uncached_commits) > _MARKERS_ASKED_FOR:
            self._committed.update(self._commits_in("_commits"))
        else:
            for commit in uncached_commits:
                fs, marker_path = resolve_hadoop_path(
                    self.spark, f"{self.root}/_commits/{commit}"
                )
                if fs.exists(marker_path):
                    self._committed.add(commit)
        return commits & self._committed

    def _next_number(self) -> int:
        """Allocate the next commit number. An empty file reserves each one, so only the first call needs a listing."""
        with self._numbering:
            if self._last_number is None:
                self._last_number = max(
                    map(_parse_commit_number, self._commits_in("_commits")), default=0
                )
            while True:
                self._last_number += 1
                fs, reservation_path = resolve_hadoop_path(
                    self.spark, f"{self.root}/_numbers/{self._last_number:08d}"
                )
                if not fs.exists(reservation_path):
                    fs.create(reservation_path, True).close()
                    return self._last_number

    @contextmanager
    def _commit(self, number: int, suffix: str) -> Iterator["Commit"]:
        commit = Commit(self, f"{number:08d}-{uuid.uuid4().hex[:8]}{suffix}")
        yield commit
        fs, marker_path = resolve_hadoop_path(
            self.spark, f"{self.root}/_commits/{commit.name}"
        )
        fs.create(marker_path, False).close()
        self._committed.add(commit.name)

    def _commits_in(self, subfolder: str) -> set[str]:
        names = (
            name.removeprefix("commit=")
            for name in list_names(self.spark, f"{self.root}/{subfolder}")
        )
        return {name for name in names if _COMMIT_NAME.fullmatch(name)}


@dataclass(frozen=True)
class Commit:
    """An in-progress commit. Each table can be written at most once per commit."""

    folder: OutputFolder
    name: str
    written: list[Table] = field(default_factory=list)

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write the rows in the table's schema and return them read back from storage, avoiding recomputation."""
        self._save(table, rows)
        return self.folder.load(table, [self.folder.path(table, self.name)]).drop(
            "commit"
        )

    def write_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.folder.spark,
            (partial(self._save, table, df) for table, df in tables.items()),
        )

    def replace_ranges(
        self, table: Table, key_ranges: list[str], rows: DataFrame
    ) -> None:
        """Write rows that replace the given key ranges of a table."""
        self._save(table, rows)
        if key_ranges:
            write_lines(
                self.folder.spark,
                f"{self.folder.replaced_path(table)}/{self.name}",
                key_ranges,
            )

    def _save(self, table: Table, rows: DataFrame) -> None:
        rows = rows.to(StructType.fromDDL(table.schema))
        path = self.folder.path(table, self.name)
        options = dict(FORMAT_OPTIONS.get(table.format, {}))
        if table.in_ranges:
            min_rows, max_rows = _RANGE_ROWS
            options["maxRecordsPerFile"] = min(
                max(
                    estimate_source_bytes(rows) // _TABLE_BYTES_PER_RANGE_ROW, min_rows
                ),
                max_rows,
            )
        if num_buckets := _parse_bucket_count(self.name):
            write_bucketed(
                rows, self.folder.qualified(path), table.key, num_buckets, options
            )
        else:
            rows = rows.sortWithinPartitions(table.key) if table.key else rows
            rows.write.save(
                path,
                table.format,
                partitionBy=list(table.partition_by) or None,
                **options,
            )
        self.written.append(table)
