"""Tests for reading and writing WARC files, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    with_conflicting_columns,
)
from tests.rows import make_df, values
from tillbridge.llm import queries, queries_sql, warc, warc_format
from tillbridge.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    gzip_member,
    salvage,
    sha256_label,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
NOON = datetime(2024, 6, 5, 12, tzinfo=UTC)
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-06-05T12:00:00Z",
}
BLOCKS = [
    random.Random(seed).randbytes(200) + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
    for seed in range(4)
]


def get_record_blocks(entries):
    return [entry.block for entry in entries if isinstance(entry, Record)]


@pytest.mark.parametrize("pack", [bytes, gzip_member])
@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 3), st.integers(0, 450), st.integers(0, 450), st.binary(max_size=9)
)
def test_salvage_isolates_corrupt_record_and_covers_every_byte(
    pack, corrupt_index, start, deleted_length, noise
):
    segments = [pack(encode_record(WARC_HEADERS, block)) for block in BLOCKS]
    segments[corrupt_index] = (
        segments[corrupt_index][:start]
        + noise
        + segments[corrupt_index][start + deleted_length :]
    )
    entries = list(salvage(archive := b"".join(segments)))
    assert get_record_blocks(entries) in (
        BLOCKS,
        BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :],
    )
    assert [0, *(entry.offset + entry.length for entry in entries)] == [
        *(entry.offset for entry in entries),
        len(archive),
    ]


def test_reads_archives_from_other_writers():
    sha1 = b"sha1:" + base64.b32encode(hashlib.sha1(b"old").digest())
    record = encode_record(WARC_HEADERS | {"Note": "folded\r\n\tline"}, b"old").replace(
        b"WARC/1.1", b"WARC/1.0"
    )
    record = record.replace(sha256_label(b"old").encode(), sha1)
    first, gap, last = salvage(
        gzip.compress(record + record.replace(b"\nold", b"\nnew") + record)
    )
    assert (first.fields["note"], gap.problem, last.block) == (
        "folded line",
        "wrong block digest",
        b"old",
    )


def test_skips_record_exceeding_decompressed_size_limit():
    oversized, valid = (
        gzip_member(encode_record(WARC_HEADERS, block))
        for block in (bytes(10**6), b"sound")
    )
    gap, record = salvage(oversized + valid, max_record_bytes=1000)
    assert (
        gap == Gap(0, len(oversized), "record too large") and record.block == b"sound"
    )


@pytest.mark.parametrize("portion", [1, 5000, 1 << 25])
def test_reads_all_records_from_single_gzip_member_of_any_size(monkeypatch, portion):
    monkeypatch.setattr(warc_format, "PORTION_BYTES", portion)
    monkeypatch.setattr(warc_format, "_READ_BYTES", 7)
    blocks = [random.Random(i).randbytes(i) for i in range(300)]
    records = [encode_record(WARC_HEADERS, block) for block in blocks]
    archive = gzip.compress(b"".join([*records[:100], b"noise" * 900, *records[100:]]))
    entries = list(salvage(archive, max_record_bytes=1000))
    assert (
        get_record_blocks(entries) == blocks
        and entries[100].problem == "no version line"
        and len(entries) == 301
    )
    *leading_entries, gap = salvage(archive[:-9000], max_record_bytes=1000)
    assert gap.problem and (
        portion > 5000 or get_record_blocks(leading_entries)[:200] == blocks[:200]
    )


def test_parses_very_long_header_field_ending_in_version_string():
    (record,) = salvage(
        encode_record(
            WARC_HEADERS | {"WARC-Target-URI": f"data:,{'x' * (5 << 20)}/WARC/1.1"},
            b"sound",
        )
    )
    assert record.block == b"sound"


def test_pages_round_trip_and_only_corrupt_record_is_lost(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "é" * 50, "é" * 50, "z" * (17 << 20)]
    rows = [
        (page_id, "https://a.example/ü\r\nWARC-Type: x" if page_id else None, html)
        for page_id, html in enumerate(htmls)
    ]
    warc.write_archives(
        make_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        f"{tmp_path}/crawl",
        NOON,
        archive_bytes=4000,
    )
    files = sorted((tmp_path / "crawl").glob("part-*"))
    assert len(files) > 2
    assert sum(
        gzip.decompress(file.read_bytes()).count(b"\r\nWARC-Type: ") for file in files
    ) == len(rows)

    records_df, gaps_df = warc.salvage_archives(
        spark, f"{tmp_path}/crawl", f"{tmp_path}/whole"
    )
    digests_df = warc.resolve_revisits(records_df).selectExpr(
        "int(fields['page-id']) AS id", "md5(payload) AS digest"
    )
    assert values(digests_df) == [
        (page_id, hashlib.md5((html or "").encode()).hexdigest())
        for page_id, _, html in rows
    ]
    assert set(values(records_df, "target_uri")) == {
        "about:blank",
        "https://a.example/%C3%BC%0D%0AWARC-Type:%20x",
    }
    assert (
        records_df.filter("record_type = 'revisit'").count() == 4 and gaps_df.isEmpty()
    )

    content = files[0].read_bytes()
    _, second, *remaining = salvage(content)
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.warc.gz").write_bytes(
        content[: second.offset + 30] + content[second.offset + 40 :]
    )
    records_df, gaps_df = warc.salvage_archives(
        spark, f"{tmp_path}/damaged", f"{tmp_path}/salvaged"
    )
    assert records_df.count() == 1 + len(remaining)
    assert values(gaps_df, "offset", "length") == [(second.offset, second.length - 10)]


def test_edge_case_pages_and_skewed_payloads_match_sql(spark, as_if_large, tmp_path):
    skewed_rows = [
        (900 - i, None, "<p>same</p>" * 10 if i % 3 else "s" * 99) for i in range(600)
    ]
    edge_case_rows = [
        (None, None, "<p>same</p>" * 10),
        (1, None, "t" * 100),
        (1, None, "t" * 100),
        (1, "", None),
    ]
    with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, skewed_rows + edge_case_rows)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)),
        tmp_path,
        queries_sql.ARCHIVED_PAGES,
    )


def test_sample_pages_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), data_dir, queries_sql.ARCHIVED_PAGES
    )
