"""Count tokens without storing token ids: encode each distinct pre-token once, then sum the counts per document."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.llm.corpus import (
    Columns,
    map_text_chunks,
    apply_text_udf,
    with_surrogate_key,
)
from tillbridge.llm.texts import as_list
from tillbridge.llm.tokenizer import BroadcastTokenizer
from tillbridge.sources.workspace import materialize

# Byte limits for broadcasting the most frequent pre-tokens. Pre-tokens over the maximum length are never broadcast.
BROADCAST_BYTES = 10 << 20
_MAX_BROADCAST_PRE_TOKEN_LENGTH = 256

# Use larger chunks than usual, because the join with the broadcast pre-tokens is repeated for every chunk.
_CHUNK_BYTES = 4 << 20
_ENCODE_BATCH_SIZE = 20_000


def _count_pre_tokens(tokenizer: BroadcastTokenizer, chunk: pa.RecordBatch) -> Columns:
    pre_tokens, _ = tokenizer.get().split(chunk["text"])
    return {
        "pre_token": pre_tokens.dictionary,
        "occurrences": np.bincount(pre_tokens.indices.to_numpy()),
    }


def _count_pieces(tokenizer: BroadcastTokenizer, pre_tokens: pa.Array) -> Columns:
    batches = (
        pre_tokens[start : start + _ENCODE_BATCH_SIZE]
        for start in range(0, len(pre_tokens), _ENCODE_BATCH_SIZE)
    )
    return {
        "pieces": [
            len(ids)
            for batch in batches
            for ids in tokenizer.get().encode(as_list(batch))
        ]
    }


def _build_vocabulary(documents: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and token count (``pieces``)."""
    schema = "pre_token STRING, occurrences BIGINT"
    return (
        map_text_chunks(
            documents.select("text"),
            partial(_count_pre_tokens, tokenizer),
            schema,
            _CHUNK_BYTES,
        )
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn(
            "pieces",
            apply_text_udf(
                partial(_count_pieces, tokenizer), "pieces INT", "pre_token"
            )["pieces"],
        )
    )


def _get_most_frequent_pre_tokens(vocabulary: DataFrame, budget_bytes: int) -> pa.Table:
    """Return the most frequent pre-tokens that fit in ``budget_bytes``, using a histogram to avoid a global sort."""
    frequency_bucket = F.floor(8 * F.log2("occurrences"))
    candidates = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_LENGTH
    )
    bytes_per_bucket = candidates.groupBy(frequency_bucket).agg(
        F.sum(F.octet_length("pre_token") + 8)
    )
    cutoff_bucket = -1
    for bucket, bucket_bytes in sorted(bytes_per_bucket.collect(), reverse=True):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            cutoff_bucket = bucket
            break
    return (
        candidates.filter(frequency_bucket > cutoff_bucket)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_document_frequencies(
    tokenizer: BroadcastTokenizer, commonest: Broadcast, chunk: pa.RecordBatch
) -> Columns:
    """Emit, per document, a summary row for its broadcast pre-tokens and a ``frequency`` row for each other one."""
    pre_tokens, offsets = tokenizer.get().split(chunk["text"])
    distinct_pre_tokens = pre_tokens.dictionary
    num_docs = len(chunk)
    doc_indices = np.repeat(np.arange(num_docs), np.diff(offsets))
    packed_pairs, frequency = np.unique(
        doc_indices << 32 | pre_tokens.indices.to_numpy(), return_counts=True
    )
    doc_indices = packed_pairs >> 32
    pre_token_indices = packed_pairs & 0xFFFFFFFF

    lookup_indices = pc.index_in(
        distinct_pre_tokens, commonest.value["pre_token"].cast(pa.string())
    )
    piece_counts = (
        commonest.value["pieces"]
        .take(lookup_indices)
        .fill_null(0)
        .to_numpy()[pre_token_indices]
    )
    unmatched_indices = np.flatnonzero(
        lookup_indices.is_null().to_numpy(zero_copy_only=False)[pre_token_indices]
    )
    token_counts = np.bincount(doc_indices, frequency * piece_counts, num_docs).astype(
        np.int64
    )

    def pad_with_nulls(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([values, pa.nulls(len(unmatched_indices), values.type)])

    # Summary rows have frequency 0, so any match is harmless. Using the document key as their join key avoids skew.
    return {
        "key": pa.concat_arrays(
            [chunk["key"], chunk["key"].take(doc_indices[unmatched_indices])]
        ),
        "pre_token": pa.concat_arrays(
            [
                chunk["key"].cast(pa.string()),
                distinct_pre_tokens.take(pre_token_indices[unmatched_indices]),
            ]
        ),
        "frequency": np.concatenate(
            [np.zeros(num_docs, np.int64), frequency[unmatched_indices]]
        ),
        "document": pad_with_nulls(
            pc.make_struct(
                chunk["doc_id"],
                pc.binary_length(chunk["text"]).cast(pa.int64()),
                token_counts,
                field_names=["doc_id", "n_bytes", "tokens"],
            )
        ),
    }


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 4096,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    Counts exactly match the tokenizer library's for the full text, excluding BOS and EOS tokens. The token count of
    each distinct pre-token is computed once and joined to the per-document pre-token frequencies. Frequent pre-tokens
    would be hot keys, so they use a map-side join against a broadcast table of at most ``broadcast_bytes``. The rest
    use a shuffle join, so the broadcast size never affects the counts.

    Null and empty texts have 0 bytes and 0 tokens. Duplicate rows are counted and returned separately.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)
    documents = with_surrogate_key(docs).select("key", "doc_id", "text")
    vocabulary = materialize(_build_vocabulary(documents, tokenizer))
    frequent_pre_tokens = spark.sparkContext.broadcast(
        _get_most_frequent_pre_tokens(vocabulary, broadcast_bytes)
    )
    schema = """key BIGINT, pre_token STRING, frequency BIGINT,
        document STRUCT<doc_id: BIGINT, n_bytes: BIGINT, tokens: BIGINT>"""
    return (
        map_text_chunks(
            documents,
            partial(_count_document_frequencies, tokenizer, frequent_pre_tokens),
            schema,
            _CHUNK_BYTES,
        )
        .join(vocabulary.select("pre_token", "pieces"), "pre_token", "left")
        .groupBy("key")
        .agg(
            F.max("document.doc_id").alias("doc_id"),
            F.max("document.n_bytes").alias("n_bytes"),
            F.sum(
                F.coalesce("document.tokens", F.col("frequency") * F.col("pieces"))
            ).alias("n_tokens"),
        )
        .select(
            "doc_id",
            "n_bytes",
            "n_tokens",
            (F.col("n_tokens") > limit).alias("over_limit"),
        )
    )
