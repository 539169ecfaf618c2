"""Write web pages to WARC archives with payload deduplication, and read archives that may be corrupt."""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbridge.llm.corpus import (
    arrow_schema,
    configure_arrow_batch_size,
    with_surrogate_key,
)
from tillbridge.llm.texts import CHUNK_BYTES, chunk_ranges
from tillbridge.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    encode_record,
    gzip_member,
    salvage,
    sha256_label,
    split_http,
)
from tillbridge.llm.warc_ranges import can_open, split_into_ranges, open_archive
from tillbridge.operators.keyed import lookup_join, bloom_filter_join
from tillbridge.settings import require
from tillbridge.sources.workspace import materialize

ARCHIVE_BYTES = 16 << 20
RANGE_BYTES = 64 << 20

# Approximate size of a record's row, excluding the payload.
_ROW_OVERHEAD_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_ENTRY_SCHEMA = """file STRING, offset BIGINT, length BIGINT, problem STRING, record_type STRING, record_id STRING,
    target_uri STRING, fields MAP<STRING, STRING>, payload BINARY, payload_bytes BIGINT, payload_digest STRING"""


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of each page that duplicates an earlier page's payload, along with that ``original`` page."""
    eligible_pages = pages.filter(F.octet_length("html") >= min_bytes)
    digests = materialize(
        eligible_pages.select(
            "key", "page_id", "url", F.unhex(F.sha2("html", 256)).alias("digest")
        )
    )
    original = F.min(F.struct("key", "page_id", "url")).alias("original")
    originals = digests.groupBy("digest").agg(original, F.count("*").alias("pages"))
    duplicates = lookup_join(
        digests.select("key", "digest"),
        originals.filter("pages > 1"),
        "digest",
        ["key"],
        "inner",
    )
    return duplicates.filter("key <> original.key").select("key", "original")


def _encode_page_record(crawl: uuid.UUID, date: str, page: dict) -> bytes:
    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(crawl, str(row['key'])).urn}>"

    def encode_uri(row: dict) -> str:
        return quote(row["url"] or "about:blank", _URI_SAFE_CHARS)

    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": sha256_label(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return encode_record(fields, http_header if original else http_header + payload)


def _build_archives(
    crawl: uuid.UUID, date: str, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack pages into archives of about ``size`` bytes, one per row, each with its trailing NUL byte removed."""

    def finalize_archive(archive: bytearray) -> pa.RecordBatch:
        # A gzip member ends with the high byte of its uncompressed size. If that is non-zero, append an empty member.
        archive += gzip_member(b"") if archive[-1] else b""
        return pa.record_batch(
            {"archive": pa.array([memoryview(archive)[:-1]], pa.binary())}
        )

    archive = bytearray()
    for batch in batches:
        for page in (
            page
            for chunk in chunk_ranges(batch["payload"])
            for page in batch[chunk].to_pylist()
        ):
            archive += gzip_member(_encode_page_record(crawl, date, page))
            if len(archive) >= size:
                yield finalize_archive(archive)
                archive = bytearray()
    if archive:
        yield finalize_archive(archive)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to gzipped WARC files in a new directory.

    Files keep Spark's ``part-*.txt`` names, because renaming would cost one driver call per file, plus a copy on an
    object store.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record
    and the rest become revisit records. Ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` fields. A null
    ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a null id is omitted and sorts last.
    Duplicate rows each get a record. Empty input produces a directory with no archives.
    """
    configure_arrow_batch_size(pages.sparkSession)
    keyed_pages = with_surrogate_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    pages = keyed_pages.select("key", "page_id", "row.url", "html")
    records = bloom_filter_join(
        pages, _find_revisits(pages, min_revisit_bytes), "key", "left"
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pack_pages = partial(
        _build_archives,
        uuid.uuid5(uuid.NAMESPACE_URL, f"{output_dir} {date}"),
        date,
        archive_bytes,
    )
    archives = records.selectExpr(
        "* EXCEPT (html)", "binary(html) AS payload"
    ).mapInArrow(pack_pages, "archive BINARY")
    # The text writer copies bytes verbatim, and its line separator restores the trailing NUL. This lets Spark commit
    # the files on any file system, so task retries leave no duplicates.
    archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(output_dir, "none", "\0")


def _to_entry(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return entry._asdict()
    fields, (http_headers, payload) = entry.fields, split_http(entry)
    size = len(payload)
    digest = hashlib.sha256(payload).hexdigest()
    if fields["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        payload = None
        size = (
            int(content_length)
            if content_length.isdecimal() and len(content_length) < 19
            else None
        )
        digest = digest.lower() if algorithm == "sha256" and len(digest) == 64 else None
    return {
        "offset": entry.offset,
        "length": entry.length,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "fields": list(fields.items()),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _read_file_entries(max_record_bytes: int, files: pa.RecordBatch) -> Iterator[dict]:
    for path, content in zip(files["path"].to_pylist(), files["content"]):
        for entry in salvage(content.as_py(), max_record_bytes):
            yield _to_entry(entry) | {"file": path}


def _read_range_entries(
    max_record_bytes: int, ranges: pa.RecordBatch
) -> Iterator[dict]:
    for byte_range in ranges.to_pylist():
        with open_archive(byte_range["path"]) as archive:
            for entry in salvage(
                archive, max_record_bytes, byte_range["start"], byte_range["stop"]
            ):
                yield _to_entry(entry) | {"file": byte_range["path"]}


def _entries(
    schema: pa.Schema, read: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in (row for batch in batches for row in read(batch)):
        rows.append(row)
        buffered_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload") or b"")
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read a directory's ``.warc``, ``.warc.gz`` and ``part-*`` files into one row per valid record or gap.

    Every row has a ``file`` and a byte ``offset`` and ``length``. A gap (a corrupt byte range) adds only ``problem``.
    A record adds its type, id, target URI, all header ``fields``, and its ``payload`` with size and SHA-256. A revisit
    record has a null payload and takes the size and digest from its headers.

    Files larger than ``range_bytes`` are parsed twice, in ranges of about that size, which yields the same rows without
    any task loading the whole file. This requires a file system PyArrow can open; otherwise each file must fit in a
    task's memory.
    """
    require(range_bytes >= 1, "a range has at least one byte")
    configure_arrow_batch_size(spark)

    def read_entries(df: DataFrame, read: Callable) -> DataFrame:
        return df.mapInArrow(
            partial(
                _entries, arrow_schema(_ENTRY_SCHEMA), partial(read, max_record_bytes)
            ),
            _ENTRY_SCHEMA,
        )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "{*.warc,*.warc.gz,part-*}")
        .load(input_dir)
    )
    is_large = F.col("length") > range_bytes
    large_files = files.filter(is_large).select("path", "length")
    if not (sample_file := large_files.first()) or not can_open(sample_file.path):
        return read_entries(files.select("path", "content"), _read_file_entries)
    small_file_entries = read_entries(
        files.filter(~is_large).select("path", "content"), _read_file_entries
    )
    return small_file_entries.union(
        read_entries(
            split_into_ranges(large_files, range_bytes, max_record_bytes),
            _read_range_entries,
        )
    )


def salvage_archives(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the archives once into a new Parquet table, and return its valid records and its quarantined gaps."""
    entries = read_archives(spark, input_dir).withColumn(
        "quarantined", F.col("problem").isNotNull()
    )
    entries.write.partitionBy("quarantined").parquet(output_dir)
    stored_entries = spark.read.schema(entries.schema).parquet(output_dir)
    gaps = stored_entries.filter("quarantined").select(
        "file", "offset", "length", "problem"
    )
    return stored_entries.filter("NOT quarantined").drop("quarantined", "problem"), gaps


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit record's payload from the response it refers to, or null if that response is missing."""
    revisits = records.filter("record_type = 'revisit'").withColumn(
        "original", F.col("fields")["warc-refers-to"]
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS original", "payload"
    )
    payloads = responses.join(
        revisits.select("original").distinct(), "original"
    ).dropDuplicates(["original"])
    resolved = lookup_join(
        revisits.drop("payload"), payloads, "original", ["file", "offset"]
    ).drop("original")
    return records.filter("record_type <> 'revisit'").unionByName(resolved)
