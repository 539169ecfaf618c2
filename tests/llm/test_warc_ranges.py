"""Tests for reading WARC files by byte range, using synthetic, deliberately corrupted archives."""

import gzip
import random
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbridge.llm import warc, warc_ranges
from tillbridge.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    encode_record,
    gzip_member,
    salvage,
)
from tillbridge.llm.warc_ranges import can_open, open_archive, scan_range, align_ranges

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-06-05T12:00:00Z",
}
PLAIN_RECORD = encode_record(WARC_HEADERS, b"plain")
NESTED_RECORD = encode_record(
    WARC_HEADERS, PLAIN_RECORD + gzip_member(PLAIN_RECORD) + PLAIN_RECORD
)
VALID_SEGMENTS = [
    PLAIN_RECORD,
    NESTED_RECORD,
    gzip_member(PLAIN_RECORD),
    gzip_member(NESTED_RECORD, level=0),
    gzip_member(PLAIN_RECORD * 3),
    gzip_member(b""),
]
CORRUPT_SEGMENTS = [
    b"noise" * 200,
    PLAIN_RECORD[:-9],
    NESTED_RECORD[:-2],
    gzip_member(PLAIN_RECORD)[:-5],
    gzip_member(b"noise"),
    b"WARC/1.1\r\n",
]


def compute_ranges(archive, range_bytes):
    nominal_ranges = [
        (start, min(start + range_bytes, len(archive)))
        for start in range(0, len(archive), range_bytes)
    ]
    scan_results = [
        (*bounds, *scan_range(archive, *bounds, MAX_RECORD_BYTES))
        for bounds in nominal_ranges
    ]
    return align_ranges(archive, scan_results[::-1], MAX_RECORD_BYTES)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(VALID_SEGMENTS + CORRUPT_SEGMENTS), max_size=12),
    st.integers(1, 1500),
)
def test_range_reads_match_full_read_for_any_range_size(segments, range_bytes):
    archive = b"".join(segments)
    entries = [
        entry
        for bounds in compute_ranges(archive, range_bytes)
        for entry in salvage(archive, MAX_RECORD_BYTES, *bounds)
    ]
    assert entries == list(salvage(archive))


def test_range_exceeds_target_size_by_less_than_one_record():
    ranges = compute_ranges(NESTED_RECORD * 100, 5000)
    assert len(ranges) > 10 and max(
        stop - start for start, stop in ranges
    ) < 5000 + len(NESTED_RECORD)


def test_finds_version_line_across_search_block_boundary():
    for length in range(16370, 16400):
        gap, record = salvage(bytes(length) + PLAIN_RECORD)
        assert gap == Gap(0, length, "no version line") and record.block == b"plain"


def test_streams_file_with_bounded_memory(tmp_path, monkeypatch):
    monkeypatch.setattr(warc_ranges, "_WINDOW_BYTES", 1 << 16)
    record = encode_record(WARC_HEADERS, random.Random(0).randbytes(100_000))
    (tmp_path / "a.warc").write_bytes(
        (record + gzip_member(record)) * 50 + bytes(10**7) + record
    )
    with open_archive(f"file:{tmp_path}/a.warc") as archive:
        tracemalloc.start()
        entry_count, (_, peak_bytes) = (
            sum(1 for _ in salvage(archive)),
            tracemalloc.get_traced_memory(),
        )
        tracemalloc.stop()
    assert entry_count == 102 and peak_bytes < 2 * 10**6
    assert not can_open("unknown://host/a.warc")


def test_large_files_split_across_partitions_match_full_read(
    spark, tmp_path, configure
):
    files = {
        "mixed 100%.warc.gz": b"".join(
            random.Random(1).choices(VALID_SEGMENTS + CORRUPT_SEGMENTS, k=100)
        ),
        "one-member.warc.gz": gzip.compress(PLAIN_RECORD * 50, 0),
        "small.warc": PLAIN_RECORD,
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = warc.read_archives(spark, str(tmp_path)).collect()
    configure({"spark.sql.sources.binaryFile.maxLength": "4000"})
    range_read_df = warc.read_archives(spark, str(tmp_path), range_bytes=4000)
    rows = range_read_df.select(
        F.struct("*").alias("entry"), F.spark_partition_id().alias("task")
    ).collect()

    def sort_entries(entries):
        return sorted(entries, key=lambda entry: (entry.file, entry.offset))

    assert sort_entries(row.entry for row in rows) == sort_entries(expected) and any(
        entry.problem for entry in expected
    )
    assert len({row.task for row in rows if "mixed" in row.entry.file}) > 2
