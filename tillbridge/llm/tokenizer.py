"""Load tokenizer files and apply them to distinct pre-tokens instead of full texts.

A pre-token is a span of text whose boundaries no token crosses: here, a word with its leading whitespace, or the
punctuation after a word. Encoding pre-tokens independently gives the same ids as encoding the full text, and because
pre-tokens repeat, the tokenizer library only has to process a small fraction of the corpus.
"""

import os
import string
import unicodedata
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tillbridge.llm.texts import (
    as_list,
    get_byte_buffers,
    byte_lookup_table,
    decode_multibyte_code_points,
    array_from_buffers,
)

# Split before these characters when they follow a letter, and before whitespace that follows any visible ASCII.
_PUNCTUATION = '.,;:!?#$%&*)]"'
_WHITESPACE = " \n"

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# Synthetic text covering every kind of split, used to check that pre-token encoding matches full-text encoding.
_PROBE_TEXT = f"It's  a {_LATIN_LETTERS}, 12.5 x.\n\nÉté; 中文 ok!\r\n end {' '.join(f'word{mark}' for mark in _PUNCTUATION)} "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Tokenizer(ABC):
    """Splits texts into pre-tokens and encodes them without special tokens, truncation or padding."""

    # Prefix that the tokenizer prepends to non-empty texts.
    prefix = ""

    def __init__(self, no_split_chars: set[str]):
        """Disable splitting before ``no_split_chars``, which may share a token with the preceding letter."""
        self._cuts_before = byte_lookup_table(
            "".join(set(_WHITESPACE + _PUNCTUATION) - no_split_chars).encode()
        )

    @abstractmethod
    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token ids of each pre-token."""

    @abstractmethod
    def encode_whole(self, text: str) -> list[int]:
        """Encode a full text directly with the underlying library."""

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts in order, and each text's offsets into them."""
        texts = texts.cast(pa.string())
        if self.prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", self.prefix), texts, ""
            )
        data, offsets = get_byte_buffers(texts)
        positions = np.flatnonzero(self._cuts_before[data[1:]]) + 1
        prev_bytes = data[positions - 1]
        is_split = ((prev_bytes | 0x20) - np.uint8(ord("a")) < 26) | (
            (data[positions] <= 0x20) & (prev_bytes - np.uint8(0x21) < 0x5E)
        )
        multibyte_indices = np.flatnonzero(prev_bytes >= 0x80)
        is_split[multibyte_indices] = _ends_in_letter(
            data, positions[multibyte_indices]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions[is_split]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return array_from_buffers(
            data, boundaries, pa.string()
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def agrees_on(self, text: str) -> bool:
        """Check whether encoding the text's pre-tokens gives the same ids as encoding the full text."""
        pre_tokens = as_list(self.split(pa.array([text]))[0].dictionary_decode())
        return [
            token_id for ids in self.encode(pre_tokens) for token_id in ids
        ] == self.encode_whole(text)


def _ends_in_letter(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Check whether the non-ASCII character before each offset is a letter in Unicode 3.2, which all libraries support."""
    starts = ends - 2
    for _ in range(2):
        starts -= data[starts] < 0xC0
    code_points, inverse_indices = np.unique(
        decode_multibyte_code_points(data, starts), return_inverse=True
    )
    is_letter = [
        unicodedata.ucd_3_2_0.category(char)[0] == "L" and char.isalpha()
        for char in map(chr, code_points)
    ]
    return np.array(is_letter, bool)[inverse_indices]


class SentencePieceTokenizer(Tokenizer):
    """Tokenizer for a SentencePiece ``.model`` file that uses BPE with byte fallback and no input normalization."""

    prefix = " "

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        char_pairs = {
            pair for piece in pieces for pair in zip(piece, piece[1:].replace("▁", " "))
        }
        super().__init__(
            {
                char
                for prev_char, char in char_pairs
                if prev_char.isalpha() or (char in _WHITESPACE and prev_char != "▁")
            }
        )

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        # SentencePiece prepends a space to every input. A newline never merges, so it isolates the pre-token from it.
        num_prefix_tokens = len(self.encode_whole("\n"))
        return [
            ids[num_prefix_tokens:]
            for ids in self._model.encode(
                ["\n" + text for text in pre_tokens], num_threads=1
            )
        ]

    def encode_whole(self, text: str) -> list[int]:
        return self._model.encode(text)


class JsonTokenizer(Tokenizer):
    """Tokenizer for a ``tokenizers`` JSON file whose pre-tokenizer splits letters from whitespace and punctuation."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        super().__init__({char for token in added_tokens for char in token[1:]})
        # Normalization and pre-tokenization cost more than BPE itself. For Latin-letter words they only remap each
        # character, so a fast path sends these words straight to the model, provided it is correct on the probe text.
        self._spelling = {ord(letter): self._spell(letter) for letter in _LATIN_LETTERS}
        self._spelling[ord(" ")] = self._spell(" a").removesuffix(self._spell("a"))
        self._has_shortcut = not any(map(self._is_plain, added_tokens))
        self._has_shortcut = self._has_shortcut and self.agrees_on(_PROBE_TEXT)

    def _spell(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    @staticmethod
    def _is_plain(text: str) -> bool:
        return text != " " and text.rstrip(_LATIN_LETTERS) in ("", " ")

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(text.translate(self._spelling))]
                if self._has_shortcut and self._is_plain(text)
                else self.encode_whole(text)
            )
            for text in pre_tokens
        ]

    def encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class BroadcastTokenizer:
    """Reads a tokenizer file on the driver and broadcasts it, so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        classes_by_suffix = {".model": SentencePieceTokenizer, ".json": JsonTokenizer}
        if Path(path).suffix not in classes_by_suffix:
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer file")
        self._kind = classes_by_suffix[Path(path).suffix]
        content = Path(path).read_bytes()
        if not self._kind(content).agrees_on(_PROBE_TEXT):
            raise ValueError(
                f"{path} has tokens that reach across words, so it cannot be applied to pre-tokens"
            )
        self._content = spark.sparkContext.broadcast(content)
        self._loaded = None

    def get(self) -> Tokenizer:
        """Return the tokenizer, loading it lazily once per task."""
        self._loaded = self._loaded or self._kind(self._content.value)
        return self._loaded
