"""Document-level text statistics used by the quality rules and the quality classifier."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillbridge.llm.texts import (
    WHITE_SPACE,
    TextBuffer,
    categories,
    decode_multibyte_code_points,
    count_hashes_per_owner,
    rolling_hashes,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Letters in caseless scripts and combining marks count as lowercase.
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL, _OTHER = range(
    len(CHARACTER_CLASSES)
)
_CLASS_OF_CATEGORY = {
    "Lu": _UPPER,
    "Lt": _UPPER,
    "L": _LOWER,
    "M": _LOWER,
    "N": _DIGIT,
    "Z": _SPACE,
    "P": _PUNCTUATION,
}
_ASCII_CLASSES = {
    string.ascii_lowercase: _LOWER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
    WHITE_SPACE.decode(): _SPACE,
    ".,;:!?'\"()-": _PUNCTUATION,
    SYMBOLS + "+/=@[\\]^_`{}~": _SYMBOL,
}


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise with the denominator clamped to at least 1, so that 0 / 0 returns 0."""
    return numerator / np.maximum(denominator, 1)


class TextStatistics:
    """Per-text counts for a text column, computed lazily on first access.

    Words are delimited by ASCII whitespace, and lines by line feeds.
    """

    def __init__(self, column: pa.Array):
        self._texts = TextBuffer(column)
        self._words = self._texts.words()
        self.n_words = self._words.counts

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return self._texts.hashes(self._words)

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        data = self._texts.data
        offsets = self._texts.bounds.tolist()
        return np.array(
            [
                np.bincount(data[start : end - 1], minlength=256)
                for start, end in zip(offsets, offsets[1:])
            ]
        )

    def occurrences(self, characters: str) -> np.ndarray:
        """Count the total occurrences of the given ASCII characters in each text."""
        return self._byte_counts[:, list(characters.encode())].sum(axis=1)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The number of code points in each text, excluding ASCII whitespace."""
        char_counts = self._byte_counts[:, :0x80].sum(axis=1) + self._byte_counts[
            :, 0xC0:
        ].sum(axis=1)
        return char_counts - self.occurrences(WHITE_SPACE.decode())

    @cached_property
    def character_classes(self) -> np.ndarray:
        """The number of characters in each of ``CHARACTER_CLASSES``, one row per text."""
        starts = np.flatnonzero(self._texts.data >= 0xC0)
        category_names, category_indices = categories(
            decode_multibyte_code_points(self._texts.data, starts)
        )
        class_ids = [
            _CLASS_OF_CATEGORY.get(name, _CLASS_OF_CATEGORY.get(name[0], _OTHER))
            for name in category_names
        ]
        counts = np.zeros((len(self._texts), len(CHARACTER_CLASSES)), np.int64)
        np.add.at(
            counts,
            (
                np.searchsorted(self._texts.bounds, starts, "right") - 1,
                np.array(class_ids, int)[category_indices],
            ),
            1,
        )
        for characters, class_id in _ASCII_CLASSES.items():
            counts[:, class_id] += self.occurrences(characters)
        counts[:, _OTHER] += self._byte_counts[:, :0x80].sum(axis=1) - self.occurrences(
            "".join(_ASCII_CLASSES)
        )
        return counts

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line in the same text."""
        lines = self._texts.lines()
        _, is_first = count_hashes_per_owner(self._texts.hashes(lines), lines.owners)
        has_word = (
            np.diff(np.searchsorted(self._words.starts, lines.ends), prepend=0) > 0
        )
        return lines.totals(has_word & ~is_first)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by repeated ``REPEAT_WINDOW``-word n-grams, including their first occurrence."""
        starts = np.flatnonzero(self._words.remaining() >= REPEAT_WINDOW)
        ngram_counts, _ = count_hashes_per_owner(
            rolling_hashes(self._word_hashes, REPEAT_WINDOW)[starts],
            self._words.owners[starts],
        )
        is_covered = np.zeros(len(self._word_hashes), bool)
        repeat_starts = starts[ngram_counts > 1]
        for offset in range(REPEAT_WINDOW):
            is_covered[repeat_starts + offset] = True
        return self._words.totals(is_covered)

    def features(self) -> dict[str, np.ndarray]:
        """Return topic-independent counts and ratios that describe the structure of each text."""
        words = self._words
        hashes = self._word_hashes
        n_words = self.n_words
        lengths = words.ends - words.starts
        n_lines = self.occurrences("\n") + 1
        frequencies, is_first = count_hashes_per_owner(hashes, words.owners)
        max_frequency = np.zeros(len(n_words), np.int64)
        np.maximum.at(max_frequency, words.owners, frequencies)
        is_adjacent_repeat = (hashes == np.roll(hashes, -1)) & (words.remaining() > 1)
        class_shares = safe_divide(
            self.character_classes, self.character_classes.sum(axis=1, keepdims=True)
        )
        return {
            "words": n_words,
            "words_per_line": n_words / n_lines,
            "word_length": safe_divide(self.word_chars, n_words),
            "short_words": safe_divide(words.totals(lengths <= 3), n_words),
            "long_words": safe_divide(words.totals(lengths >= 15), n_words),
            "distinct_words": safe_divide(words.totals(is_first), n_words),
            "commonest_word": safe_divide(max_frequency, n_words),
            "stutters": safe_divide(words.totals(is_adjacent_repeat), n_words),
            "repeated_words": safe_divide(self.n_repeat_words, n_words),
            "duplicate_lines": self.n_dup_lines / n_lines,
            "full_stops": safe_divide(self.occurrences("."), n_words),
            "commas": safe_divide(self.occurrences(","), n_words),
            "exclamations": safe_divide(self.occurrences("!?"), n_words),
            **dict(zip(CHARACTER_CLASSES, class_shares.T)),
        }
