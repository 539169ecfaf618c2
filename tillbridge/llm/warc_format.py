"""WARC record encoding (ISO 28500) and a parser that recovers from corruption.

An archive is a sequence of records, either uncompressed or each in its own gzip member. Validation covers the gzip
checksum, version line, required fields, content length, trailing line breaks and block digest. After a failure, the
parser skips to the next gzip member or version line that starts a valid record and reports the skipped bytes as a gap.
Large members, such as an entire archive gzipped at once, are decompressed and parsed as a stream.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Generator, Iterator, Mapping
from typing import NamedTuple, Protocol

# Larger records are reported as gaps, because they could exhaust a task's memory.
MAX_RECORD_BYTES = 1 << 30

# Decompression chunk size. A smaller gzip member yields its records only after its checksum is verified.
PORTION_BYTES = 32 << 20

_BLANK_LINE = b"\r\n\r\n"
_GZIP_START, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_ANY_START = re.compile(re.escape(_GZIP_START) + b"|" + _VERSION_LINE.pattern)
_HEAD_END = re.compile(re.escape(_BLANK_LINE) + b"|\r\n" + _VERSION_LINE.pattern)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGESTS = {"md5", "sha1", "sha256", "sha512"}
_READ_BYTES = 1 << 14


class Archive(Protocol):
    """Archive contents, as bytes or a file view that supports slicing."""

    def __len__(self) -> int: ...

    def __getitem__(self, byte_range: slice, /) -> bytes: ...


class Record(NamedTuple):
    """A valid record and its byte range in the archive. Field names are lowercased."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range containing no valid record, with the first validation error found in it."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


class _TruncatedRecordError(_CorruptRecordError):
    """Raised when the input ends before the record is complete."""


def sha256_label(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record, omitting null fields and adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha256_label(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE))


def gzip_member(content: bytes, level: int = 1) -> bytes:
    return zlib.compress(content, level, _GZIP_FORMAT)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def split_http(record: Record) -> tuple[dict[str, str], bytes]:
    """Split a record's block into HTTP headers and payload. For non-HTTP records, the whole block is the payload."""
    if not record.fields.get("content-type", "").startswith("application/http"):
        return {}, record.block
    header, _, payload = record.block.partition(_BLANK_LINE)
    return parse_fields(header), payload


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check the block against a hex or Base32 digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _parse_plain_record(data: bytes, start: int, max_bytes: int) -> Record:
    if not _VERSION_LINE.match(data, start):
        raise (
            _TruncatedRecordError
            if len(data) - start < len("WARC/1.1\r\n")
            else _CorruptRecordError
        )("no version line")
    if not (terminator := _HEAD_END.search(data, start + 1, start + max_bytes)):
        raise (
            _TruncatedRecordError
            if len(data) - start < max_bytes
            else _CorruptRecordError
        )("bad header")
    if (
        terminator[0] != _BLANK_LINE
        or data[start : terminator.start()].lower().count(b"\r\nwarc-type:") > 1
    ):
        raise _CorruptRecordError("header cut off by the next record")
    fields = parse_fields(data[start : terminator.start()])
    if not _REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad header")
    block_end = terminator.end() + int(fields["content-length"])
    if block_end - start > max_bytes:
        raise _CorruptRecordError("record too large")
    if not data.startswith(_BLANK_LINE, block_end):
        raise (
            _TruncatedRecordError
            if len(data) < block_end + len(_BLANK_LINE)
            else _CorruptRecordError
        )("wrong length")
    block = data[terminator.end() : block_end]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, block_end + len(_BLANK_LINE) - start, fields, block)


class _GzipMember:
    """A streaming reader for the gzip member at an offset. ``length`` counts the compressed bytes consumed so far."""

    def __init__(self, data: Archive, start: int):
        self._data = data
        self._start = start
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)
        self.length = 0

    def _portion(self, size: int) -> bytes:
        content = bytearray()
        while len(content) < size and not self._inflater.eof:
            offset = self._start + self.length
            if not (chunk := self._data[offset : offset + _READ_BYTES]):
                raise _CorruptRecordError("gzip member cut off")
            try:
                content += self._inflater.decompress(chunk)
            except zlib.error:
                raise _CorruptRecordError("bad gzip member") from None
            self.length += len(chunk) - len(self._inflater.unused_data)
        return bytes(content)

    def entries(self, max_record_bytes: int) -> Iterator[Record | Gap]:
        """Yield the member's records and gaps, buffering at most one decompressed chunk plus one record."""
        content, offset, problem = b"", 0, None
        while offset < len(content) or not self._inflater.eof:
            try:
                record = _parse_plain_record(content, offset, max_record_bytes)
            except _CorruptRecordError as error:
                if isinstance(error, _TruncatedRecordError) and not self._inflater.eof:
                    content, offset = (
                        content[offset:]
                        + self._portion(max(PORTION_BYTES, len(content) - offset)),
                        0,
                    )
                else:
                    problem, next_match = problem or str(error), _VERSION_LINE.search(
                        content, offset + 1
                    )
                    offset = (
                        next_match.start()
                        if next_match
                        else max(offset + 1, len(content) - len("WARC/1.1\r"))
                    )
                continue
            if problem:
                yield Gap(self._start, self.length, problem)
            yield record._replace(offset=self._start, length=self.length)
            offset, problem = offset + record.length, None
        if problem:
            yield Gap(self._start, self.length, problem)


def _read_record_at(data: Archive, start: int, max_bytes: int) -> Record:
    """Read the uncompressed record at ``start``, doubling the read size until the record is complete."""
    size = _READ_BYTES
    while True:
        try:
            return _parse_plain_record(
                data[start : start + size], 0, max_bytes
            )._replace(offset=start)
        except _TruncatedRecordError:
            if start + size >= len(data):
                raise
            size *= 2


def _find_next_record_start(data: Archive, start: int, stop: int) -> int:
    """Return the offset of the first gzip header or version line in the range, or ``stop`` if there is none."""
    for offset in range(start, stop, _READ_BYTES):
        if match := _ANY_START.search(
            data[offset : offset + _READ_BYTES + len("WARC/1.1\r")]
        ):
            return min(offset + match.start(), stop)
    return stop


def salvage(
    data: Archive,
    max_record_bytes: int = MAX_RECORD_BYTES,
    start: int = 0,
    stop: int | None = None,
) -> Generator[Record | Gap, None, int]:
    """Yield an archive's records and gaps in order. Entries inside a gzip member report the member's offset.

    Given a byte range, yield the entries that start within it and return the offset where the last one ends.
    """
    offset = start
    stop = len(data) if stop is None else stop
    gap = None
    while offset < stop:
        try:
            is_gzip = data[offset : offset + len(_GZIP_START)] == _GZIP_START
            member_or_record = (
                _GzipMember(data, offset)
                if is_gzip
                else _read_record_at(data, offset, max_record_bytes)
            )
            for entry in (
                member_or_record.entries(max_record_bytes)
                if is_gzip
                else [member_or_record]
            ):
                if gap:
                    yield gap._replace(length=offset - gap.offset)
                gap = None
                yield entry
            offset += member_or_record.length
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(data, offset + 1, stop)
    if gap:
        yield gap._replace(length=offset - gap.offset)
    return offset
