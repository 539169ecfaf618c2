"""Vectorized word splitting, line splitting and hashing, using NumPy on the byte buffers of an Arrow column."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# Tasks process this many bytes of text at a time, which bounds memory use and is CPU cache friendly.
CHUNK_BYTES = 2 << 20

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into a flat array of positions and the range index of each position."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_indices))
        + (starts - counts_to_offsets(counts)[:-1])[range_indices],
        range_indices,
    )


def split_by_total_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of items whose total size is at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, limit + (ends[start - 1] if start else 0), "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def chunk_ranges(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a string column into row slices of about ``chunk_bytes`` bytes. An oversized text gets its own slice."""
    return split_by_total_size(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def get_byte_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and value offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def as_list(column: pa.Array) -> list:
    """Convert a column that has no nulls to a Python list; several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def get_code_point_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and value offsets of a string column that has no nulls."""
    utf32_bytes = get_byte_buffers(column)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), counts_to_offsets(
        pc.utf8_length(column).to_numpy()
    )


def decode_multibyte_code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the two- to four-byte UTF-8 sequences at the given offsets into code points."""
    lead_bytes = data[starts].astype(np.int32)
    lengths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> lengths)
    for byte_index in (1, 2, 3):
        incomplete = np.flatnonzero(lengths > byte_index)
        code_points[incomplete] = (
            code_points[incomplete] << 6 | data[starts[incomplete] + byte_index] & 0x3F
        )
    return code_points


def categories(code_points: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Return the Unicode category of each distinct code point, and each input's index into that list."""
    is_present = np.bincount(code_points) > 0
    return [
        unicodedata.category(chr(code_point))
        for code_point in np.flatnonzero(is_present)
    ], (np.cumsum(is_present) - 1)[code_points]


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges in text order. The spans of text ``i`` have indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values by text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def remaining(self) -> np.ndarray:
        """Return the number of spans from each span (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))


class TextBuffer:
    """A string column stored as one contiguous UTF-8 byte array, with each text terminated by a newline."""

    def __init__(self, column: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            column.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, self.bounds = get_byte_buffers(terminated_texts)
        self._padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.data = self._padded[: len(data)]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal runs of bytes where ``mask`` is true. The mask must be false for newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return ByteSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> ByteSpans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(
            (self.data != ord(" "))
            & ((self.data < ord("\t")) | (self.data > ord("\r")))
        )

    def terms(self) -> ByteSpans:
        """Return the spans of Unicode letters, marks and digits, i.e. words without punctuation."""
        lowercased = self.data | 0x20
        is_term_byte = (
            (lowercased - np.uint8(ord("a")) < 26)
            | (self.data - np.uint8(ord("0")) < 10)
            | (self.data >= 0x80)
        )
        multibyte_starts = np.flatnonzero(self.data >= 0xC0)
        category_names, category_indices = categories(
            decode_multibyte_code_points(self.data, multibyte_starts)
        )
        separator_starts = multibyte_starts[
            np.array([name[0] not in "LMN" for name in category_names], bool)[
                category_indices
            ]
        ]
        for byte_index, min_lead_byte in enumerate((0xC0, 0xC0, 0xE0, 0xF0)):
            is_term_byte[
                separator_starts[self.data[separator_starts] >= min_lead_byte]
                + byte_index
            ] = False
        return self.runs(is_term_byte)

    def lines(self) -> ByteSpans:
        """Return the spans of all lines, including empty ones, without their trailing newlines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return ByteSpans(
            np.concatenate([[0], ends[:-1] + 1]),
            ends,
            np.searchsorted(ends, self.bounds),
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def strings(self, spans: ByteSpans) -> pa.Array:
        """Extract the spans as an Arrow string array."""
        offsets = np.concatenate(
            [np.column_stack([spans.starts, spans.ends]).ravel(), [len(self.data)]]
        )
        return array_from_buffers(self.data, offsets, pa.string()).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        lengths = spans.ends - spans.starts
        hashes = (
            mix64(uint64_view[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_spans] - 1) // 8
        block_indices = indices_within_groups(extra_block_counts) + 1
        block_starts = (
            np.repeat(spans.starts[long_spans], extra_block_counts) + 8 * block_indices
        )
        blocks = (
            uint64_view[block_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(spans.ends[long_spans], extra_block_counts)
                    - block_starts,
                    8,
                )
            ]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(blocks) + block_indices.astype(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(extra_block_counts)[:-1],
        )
        return mix64(hashes)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` hashes starting at each position. Callers must skip windows that overrun a text."""
    window_hashes = hashes.copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes[:-shift] += hashes[shift:]
    return mix64(window_hashes)


def count_hashes_per_owner(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's (owner, hash) occurrence count and a mask of first occurrences."""
    keys = hashes + owners.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    sorted_keys = keys[order]
    group_starts = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    )[: len(keys)]
    group_sizes = np.diff(group_starts, append=len(keys))
    counts = np.empty(len(keys), np.int64)
    is_first = np.zeros(len(keys), bool)
    counts[order] = np.repeat(group_sizes, group_sizes)
    is_first[np.minimum.reduceat(order, group_starts)] = True
    return counts, is_first
