"""Exact top-k BM25 search with integer scores.

A score is the inner product of the query's term weights and the document's term impacts. Documents are
hash-partitioned into bounded-size shards, each indexed by a ball tree, and queries into blocks. A single job searches
every (shard, block) pair, and each task emits only its top-k hits per query. Neither side is collected to the driver.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Terms are identified by a
64-bit hash.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbridge.llm.ball_tree import BallTree, SparseVectors
from tillbridge.llm.corpus import (
    Columns,
    arrow_schema,
    map_text_chunks,
    with_surrogate_key,
)
from tillbridge.llm.texts import (
    TextBuffer,
    counts_to_offsets,
    byte_lookup_table,
    count_hashes_per_owner,
)
from tillbridge.operators.keyed import lookup_join
from tillbridge.settings import require
from tillbridge.sources.workspace import materialize

# Limits on the average number of rows and (row, term) pairs per document shard and per query block.
SHARD_DOCUMENTS, SHARD_TERMS = 16_000, 600_000
BLOCK_QUERIES, BLOCK_TERMS = 2_000, 100_000

# Size, in 64-bit words, of the query term bitmap. Document terms whose bit is not set are dropped.
_TERM_FILTER_WORDS = 1 << 18

# Number of shards whose top-k hits are merged in one task.
_SHARDS_PER_MERGE = 1000

_IS_TERM_BYTE = byte_lookup_table(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
)
_HITS_SCHEMA = (
    "query BIGINT, item_id BIGINT, key BIGINT, doc_id BIGINT, score BIGINT, shard INT"
)


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent.

    Given ``N`` documents with at least one term and ``L`` terms in total, a term with document frequency ``df`` has
    weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of ``n`` terms has length norm
    ``m = 100 - b + b * n * N div L``, and a term with frequency ``tf`` in that document has impact
    ``10 ** 9 * tf div (1000 * tf + k1 * m)``.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        require(
            self.k1_tenths >= 0 and 0 <= self.b_percent <= 100,
            "k1 cannot be negative, and b is a percentage",
        )


def _hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return each term's hash and row index."""
    texts = TextBuffer(pc.ascii_lower(column))
    spans = texts.runs(_IS_TERM_BYTE[texts.data])
    return texts.hashes(spans), spans.owners


def _extract_query_terms(chunk: pa.RecordBatch) -> Columns:
    terms, row_indices = _hash_terms(chunk["text"])
    first_idx = count_hashes_per_owner(terms, row_indices)[1]
    rows = chunk.select(["key", "item_id"]).take(row_indices[first_idx])
    return {
        "query": rows["key"],
        "item_id": rows["item_id"],
        "term": terms[first_idx].view(np.int64),
    }


def _build_term_filter(query_terms: DataFrame) -> np.ndarray:
    word_index = F.expr(f"shiftright(term, 6) & {_TERM_FILTER_WORDS - 1}").alias("word")
    words = (
        query_terms.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(term & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_TERM_FILTER_WORDS, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _build_postings(wanted: Broadcast, chunk: pa.RecordBatch) -> Columns:
    hashes, row_indices = _hash_terms(chunk["text"])
    terms = hashes.view(np.int64)
    matched = np.flatnonzero(
        wanted.value[terms >> 6 & _TERM_FILTER_WORDS - 1] >> (terms & 63) & 1
    )
    term_freqs, first_idx = count_hashes_per_owner(
        hashes[matched], row_indices[matched]
    )
    offsets = counts_to_offsets(
        np.bincount(row_indices[matched[first_idx]], minlength=len(chunk))
    ).astype(np.int32)
    return {
        "key": chunk["key"],
        "doc_id": chunk["doc_id"],
        "n_terms": np.bincount(row_indices, minlength=len(chunk)),
        "terms": pa.ListArray.from_arrays(offsets, terms[matched[first_idx]]),
        "times": pa.ListArray.from_arrays(
            offsets, term_freqs[first_idx].astype(np.int32)
        ),
    }


def _vectors(
    terms: pa.ListArray, values: np.ndarray, vocabulary: pa.Array
) -> SparseVectors:
    """Build a sparse vector from each row's positive values, with one dimension per vocabulary term."""
    dimensions = (
        pc.index_in(terms.flatten(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    mask = (dimensions >= 0) & (values > 0)
    return SparseVectors(
        counts_to_offsets(mask)[counts_to_offsets(terms.value_lengths().to_numpy())],
        dimensions[mask],
        values[mask],
    )


def _search_shard(
    ranking: BM25Params, count: int, schema: pa.Schema, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if not (len(shard) and len(block)):
        return schema.empty_table()
    shard = shard.sort_by("key")
    doc_terms = shard["terms"].combine_chunks()
    query_terms = block["terms"].combine_chunks()
    tf = pc.list_flatten(shard["times"]).to_numpy().astype(np.int64)
    norms = np.repeat(shard["norm"].to_numpy(), doc_terms.value_lengths().to_numpy())
    vocabulary = query_terms.flatten().unique()
    tree = BallTree(
        _vectors(
            doc_terms, 10**9 * tf // (1000 * tf + ranking.k1_tenths * norms), vocabulary
        ),
        len(vocabulary),
    )
    weights = pc.list_flatten(block["weights"]).to_numpy()
    doc_idx, scores = tree.search(
        _vectors(query_terms, weights, vocabulary), min(count, len(shard))
    )

    query_idx, hit_idx = np.nonzero(scores)
    queries = block.select(["query", "item_id"])
    docs = shard.select(["key", "doc_id", "shard"])
    key, doc_id, shard_id = docs.take(doc_idx[query_idx, hit_idx]).columns
    return pa.table(
        [
            *queries.take(query_idx).columns,
            key,
            doc_id,
            scores[query_idx, hit_idx],
            shard_id,
        ],
        schema,
    )


def _weight_query_terms(
    query_terms: DataFrame, postings: DataFrame, num_docs: int
) -> DataFrame:
    """For each ``query``, return its ``terms`` that occur in the corpus and their IDF ``weights``."""
    idf = F.expr(
        f"floor(1000 * ln({2 * num_docs + 2}D / (2 * count(*) + 1))) AS weight"
    )
    weights = materialize(
        postings.select(F.explode("terms").alias("term")).groupBy("term").agg(idf)
    )
    return (
        lookup_join(query_terms, weights, "term", ["query"], "inner")
        .groupBy("query", "item_id")
        .agg(F.collect_list(F.struct("term", "weight")).alias("weighted"))
        .selectExpr(
            "query", "item_id", "weighted.term AS terms", "weighted.weight AS weights"
        )
    )


def _estimate_partitions(
    df: DataFrame, max_rows: int, max_terms: int
) -> tuple[int, int]:
    num_rows, num_terms = df.selectExpr(
        "count(*)", "zeroifnull(sum(size(terms)))"
    ).first()
    return num_rows, max(
        math.ceil(num_rows / max_rows), math.ceil(num_terms / max_terms), 1
    )


def _top_k_per_query(
    hits: DataFrame, count: int, *extra_partition_exprs: str
) -> DataFrame:
    rank_window = Window.partitionBy(
        "query", *map(F.expr, extra_partition_exprs)
    ).orderBy(F.desc("score"), "key")
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= count
    )


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    count: int = 50,
    ranking: BM25Params = BM25Params(),
) -> DataFrame:
    """Return the top ``count`` documents per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` must have ``item_id`` and ``text`` columns. Repeated terms in a query count once. Only positive scores
    are returned, so a query may yield fewer rows, and null or empty text yields none. Ties are broken by ``doc_id``,
    nulls last. Duplicate documents are counted in the corpus statistics and ranked separately; duplicate queries each
    get their own results. The result is empty if either input is empty.
    """
    require(count >= 1, "a search returns at least one document")
    keyed_queries = with_surrogate_key(
        queries.select("item_id", "text"), "item_id"
    ).drop("row")
    query_terms = materialize(
        map_text_chunks(
            keyed_queries,
            _extract_query_terms,
            "query BIGINT, item_id BIGINT, term BIGINT",
        )
    )
    term_filter = docs.sparkSession.sparkContext.broadcast(
        _build_term_filter(query_terms)
    )
    schema = "key BIGINT, doc_id BIGINT, n_terms BIGINT, terms ARRAY<BIGINT>, times ARRAY<INT>"
    texts = with_surrogate_key(docs.select("doc_id", "text")).drop("row")
    postings = materialize(
        map_text_chunks(texts, partial(_build_postings, term_filter), schema)
    )
    num_docs, total_terms = postings.selectExpr(
        "count_if(n_terms > 0)", "greatest(sum(n_terms), 1)"
    ).first()

    b = ranking.b_percent
    length_norm = F.expr(
        f"{100 - b} + CAST(n_terms AS DECIMAL(12)) * {b * num_docs}BD DIV {total_terms}BD"
    )
    indexed_docs = (
        postings.filter("size(terms) > 0")
        .withColumn("norm", length_norm)
        .drop("n_terms")
    )
    weighted_queries = materialize(_weight_query_terms(query_terms, postings, num_docs))
    _, num_shards = _estimate_partitions(indexed_docs, SHARD_DOCUMENTS, SHARD_TERMS)
    num_queries, num_blocks = _estimate_partitions(
        weighted_queries, BLOCK_QUERIES, BLOCK_TERMS
    )
    num_merge_groups = math.ceil(num_shards / _SHARDS_PER_MERGE)

    doc_shards = indexed_docs.selectExpr(
        "*",
        f"int(pmod(xxhash64(key), {num_shards})) AS shard",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    query_blocks = weighted_queries.repartition(
        max(min(num_queries, num_merge_groups), 1), "query"
    ).selectExpr(
        "*",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
        f"int(pmod(xxhash64(query), {num_blocks})) AS block",
    )
    tiles = doc_shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    hits = tiles.applyInArrow(
        partial(_search_shard, ranking, count, arrow_schema(_HITS_SCHEMA)), _HITS_SCHEMA
    )
    if num_merge_groups > 1:
        hits = _top_k_per_query(hits, count, f"shard % {num_merge_groups}")
    return _top_k_per_query(hits, count).select("item_id", "rank", "doc_id", "score")
