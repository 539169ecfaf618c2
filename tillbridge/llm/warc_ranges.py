"""Split large archives into byte ranges that can be read in parallel with the same result as a sequential read.

From an arbitrary offset, a reader cannot tell whether the next valid record is top-level or embedded in another
record's payload, as with nested archives. Each fixed-size range is therefore scanned independently to find its first
record and the offset where parsing ends. A sequential pass over a file's scan results then accepts those that start
where the previous one ended and rescans the rest from the correct offset. Every split point is the start of a valid
record, so no gap is split. Gzip members are not splittable: one that spans many ranges is streamed by a single task.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tillbridge.llm.corpus import arrow_schema
from tillbridge.llm.warc_format import Archive, Record, salvage

# Size of the read-ahead buffer.
_WINDOW_BYTES = 4 << 20

_RANGE = "path STRING, start BIGINT, stop BIGINT"
_SURVEY = f"{_RANGE}, first BIGINT, end BIGINT"


class _BufferedFileView:
    """A sliceable view of an open file that buffers only the most recently read byte range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._held = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            size = min(max(stop - start, _WINDOW_BYTES), self._size - start)
            self._start, self._held = start, self._file.read_at(size, start)
        return self._held[start - self._start : stop - self._start]


@contextmanager
def open_archive(path: str) -> Iterator[Archive]:
    """Open a path from Spark's file listing using PyArrow's file systems."""
    filesystem, file_path = FileSystem.from_uri(quote(path, ":/@"))
    with filesystem.open_input_file(file_path) as file:
        yield _BufferedFileView(file)


def can_open(path: str) -> bool:
    """Return whether PyArrow can open the file. Some file systems are only supported by Spark."""
    try:
        with open_archive(path):
            return True
    except (pa.ArrowException, OSError):
        return False


def scan_range(
    archive: Archive, start: int, stop: int, max_record_bytes: int
) -> tuple[int | None, int]:
    """Return the offset of the range's first record (``None`` if it has none) and the offset where parsing ends."""
    entries = salvage(archive, max_record_bytes, start, stop)
    first_offset = None
    while True:
        try:
            entry = next(entries)
        except StopIteration as exc:
            return first_offset, exc.value
        if first_offset is None and isinstance(entry, Record):
            first_offset = entry.offset


def align_ranges(
    archive: Archive, scan_results: Iterable[tuple], max_record_bytes: int
) -> list[tuple[int, int]]:
    """Build record-aligned ranges covering the archive from scan results (``start``, ``stop``, ``first``, ``end``)."""
    split_points, offset = [0], 0
    for start, stop, first_offset, end_offset in sorted(scan_results):
        if offset >= stop:
            continue
        if offset not in (start, first_offset):
            first_offset, end_offset = scan_range(
                archive, offset, stop, max_record_bytes
            )
        if first_offset is not None and start > 0:
            split_points.append(first_offset)
        offset = end_offset
    return list(zip(split_points, [*split_points[1:], len(archive)]))


def _scan_ranges(
    schema: pa.Schema, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with open_archive(byte_range["path"]) as archive:
            first_offset, end_offset = scan_range(
                archive, byte_range["start"], byte_range["stop"], max_record_bytes
            )
        yield pa.RecordBatch.from_pylist(
            [byte_range | {"first": first_offset, "end": end_offset}], schema
        )


def split_into_ranges(
    files: DataFrame, range_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Split non-empty files (``path``, ``length``) into ranges (``path``, ``start``, ``stop``), about one per task."""
    schema = arrow_schema(_RANGE)

    def align_file_ranges(scan_results: pa.Table) -> pa.Table:
        path = scan_results["path"][0].as_py()
        offsets = scan_results.drop_columns("path").to_pydict()
        with open_archive(path) as archive:
            starts, stops = zip(
                *align_ranges(archive, zip(*offsets.values()), max_record_bytes)
            )
        return pa.table(
            {"path": [path] * len(starts), "start": starts, "stop": stops}, schema
        )

    fixed_ranges = files.selectExpr(
        "path", "length", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    )
    fixed_ranges = fixed_ranges.selectExpr(
        "path", "start", f"least(start + {range_bytes}L, length) AS stop"
    )
    num_partitions = max(fixed_ranges.count(), 1)
    return (
        fixed_ranges.repartition(num_partitions, "path", "start")
        .mapInArrow(
            partial(_scan_ranges, arrow_schema(_SURVEY), max_record_bytes), _SURVEY
        )
        .groupBy("path")
        .applyInArrow(align_file_ranges, _RANGE)
        .repartition(num_partitions, "path", "start")
    )
