"""SentencePiece encoding and decoding that exactly matches the output of the sentencepiece library.

Texts are split at every boundary that no piece can span, which includes most spaces and punctuation. Each distinct
segment in a chunk is encoded once, using ``prefix_table``. Both directions are map-only, so there is no shuffle, and
only the vocabulary is broadcast.
"""

import itertools
import pickle
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbridge.llm.corpus import (
    Columns,
    document_id,
    map_text_chunks,
    configure_arrow_batch_size,
    sanitized_text,
)
from tillbridge.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    SentencePieceModel,
    parse_model,
)
from tillbridge.llm.prefix_table import PrefixEncoder
from tillbridge.llm.texts import (
    counts_to_offsets,
    get_byte_buffers,
    get_code_point_buffers,
    expand_ranges,
    array_from_buffers,
)
from tillbridge.settings import require

_ID_BYTES = 4

# Matches the surrogates that Python's "surrogateescape" handler emits for invalid UTF-8 bytes.
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with one model. Lookup tables are built lazily on first use."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._kinds = np.array(model.kinds, np.int8)
        self._unknown = model.kinds.index(UNKNOWN)
        normal_ids = np.flatnonzero(self._kinds == NORMAL).tolist()
        self._ids = {
            model.pieces[token].replace(SPACE_MARK, " "): token for token in normal_ids
        }
        require(
            set("".join(self._ids)) <= self._ids.keys(),
            "the model has pieces of characters that are no pieces",
        )

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        ranks = {text: -self._model.scores[token] for text, token in self._ids.items()}
        return PrefixEncoder(self._ids, ranks, self._unknown)

    @cached_property
    def _can_cut(self) -> np.ndarray:
        """Lookup table by (byte, previous byte), true for character boundaries where no piece contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[0x80:0xC0] = False
        for prev_byte, next_byte in {
            pair for text in self._ids for pair in itertools.pairwise(text.encode())
        }:
            can_split[next_byte, prev_byte] = False
        return can_split.ravel()

    @cached_property
    def _surfaces(self) -> list[bytes]:
        """The surface form (decoded bytes) of each token id."""
        special_surfaces = {UNKNOWN: self._model.unknown_text, CONTROL: ""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece.replace(SPACE_MARK, " ")).encode()
            )
            for piece, kind in zip(self._model.pieces, self._model.kinds)
        ]

    @cached_property
    def _surface_column(self) -> pa.Array:
        """The ``_surfaces`` followed by their start-of-text variants, which omit any added leading space."""
        prefixes = {NORMAL: b" "} if self._model.adds_space else {}
        start_surfaces = (
            text.removeprefix(prefixes.get(kind, b""))
            for text, kind in zip(self._surfaces, self._model.kinds)
        )
        return pa.array([*self._surfaces, *start_surfaces], pa.binary())

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            sorted(np.flatnonzero(self._kinds == BYTE), key=self._surfaces.__getitem__),
            np.int32,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. The array must not contain nulls."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self._model.adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        data, text_offsets = get_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[1:].astype(np.uint16) << 8 | data[:-1]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = array_from_buffers(
            data, segment_offsets, pa.string()
        ).dictionary_encode()
        ids, id_offsets = get_byte_buffers(
            self._encode_stretches(segments.dictionary).take(segments.indices)
        )
        list_offsets = (
            id_offsets[np.searchsorted(segment_offsets, text_offsets)] // _ID_BYTES
        )
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), ids.view(np.int32)
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as bytes. Out-of-vocabulary characters fall back to their UTF-8 byte ids."""
        data, (code_points, offsets) = get_byte_buffers(segments)[
            0
        ], get_code_point_buffers(segments)
        tokens, positions = self._encoder.encode(code_points, offsets)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        oov_indices = np.flatnonzero(tokens == self._unknown)
        counts = np.ones(len(tokens), np.int64)
        counts[oov_indices] = (
            char_offsets[positions[oov_indices] + 1]
            - char_offsets[positions[oov_indices]]
        )
        ids = np.repeat(tokens, counts)
        ids[ids == self._unknown] = self._byte_ids[
            data[
                expand_ranges(
                    char_offsets[positions[oov_indices]], counts[oov_indices]
                )[0]
            ]
        ]
        return array_from_buffers(
            ids.view(np.uint8),
            _ID_BYTES * counts_to_offsets(counts)[np.searchsorted(positions, offsets)],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        vocab_size = len(self._kinds)
        tokens = ids.flatten().fill_null(-1).to_numpy()
        tokens = np.where((tokens >= 0) & (tokens < vocab_size), tokens, self._unknown)
        is_visible = self._kinds[tokens] != CONTROL
        visible_indices = np.append(np.flatnonzero(is_visible), len(tokens))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        tokens[first_visible[first_visible < offsets[1:]]] += vocab_size
        surfaces = self._surface_column.take(tokens)
        data, byte_offsets = get_byte_buffers(surfaces)
        if is_visible.all():
            with suppress(pa.ArrowInvalid):
                return array_from_buffers(
                    data, byte_offsets[offsets], pa.binary()
                ).cast(pa.string())
        texts = (
            _decode_with_replacement(surfaces[start:end].to_pylist())
            for start, end in itertools.pairwise(offsets)
        )
        return pa.array(texts, pa.string())


def _decode_with_replacement(surfaces: list[bytes]) -> str:
    """Decode as UTF-8, replacing each invalid byte with U+FFFD. A character cannot span a control token."""
    parts = (
        b"".join(run).decode(errors="surrogateescape")
        for _, run in itertools.groupby(surfaces, bool)
    )
    return _ESCAPED_BYTE.sub("\ufffd", "".join(parts))


class _PickledByValue:
    """Serializes a broadcast value with its class definitions, so executors do not need the package installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _broadcast_codec(spark: SparkSession, model_file: str) -> Broadcast:
    """Read the model on the driver and broadcast its codec. Python workers reuse it and its caches across tasks."""
    return spark.sparkContext.broadcast(
        _PickledByValue(SentencePieceCodec(parse_model(Path(model_file).read_bytes())))
    )


def encode_documents(docs_df: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each document's full text, without BOS or EOS ids.

    A null or empty text yields no ids. Strings such as ``<s>`` are plain text. Duplicate rows are encoded separately.
    """
    codec = _broadcast_codec(docs_df.sparkSession, model_file)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"doc_id": chunk["doc_id"], "ids": codec.value.encode(chunk["text"])}

    return map_text_chunks(
        docs_df.select(document_id(), sanitized_text()),
        encode_chunk,
        "doc_id BIGINT, ids ARRAY<INT>",
    )


def decode_documents(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, which need not come from the encoder, and return ``doc_id`` and ``text``.

    A null list decodes to an empty string. BOS and EOS ids are skipped, null or out-of-vocabulary ids decode as the
    unknown token, and each invalid UTF-8 byte becomes U+FFFD.
    """
    configure_arrow_batch_size(encoded_df.sparkSession)
    codec = _broadcast_codec(encoded_df.sparkSession, model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.value.decode(batch["ids"])}
            )

    ids_df = encoded_df.select(
        document_id(), F.col("ids").try_cast("ARRAY<INT>").alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")


def round_trip(docs_df: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode each document in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text.

    The decoded text equals the input, except that the SentencePiece space marker, U+2581, becomes a space.
    """
    codec = _broadcast_codec(docs_df.sparkSession, model_file)

    def encode_and_decode(chunk: pa.RecordBatch) -> Columns:
        ids = codec.value.encode(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "ids": ids,
            "decoded": codec.value.decode(ids),
        }

    return map_text_chunks(
        docs_df.select(document_id(), sanitized_text()),
        encode_and_decode,
        "doc_id BIGINT, ids ARRAY<INT>, decoded STRING",
    )
