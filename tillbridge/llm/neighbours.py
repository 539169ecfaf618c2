"""Approximate nearest neighbour search using randomly rotated one-bit quantization (Gao and Long, SIGMOD 2024).

Each vector is encoded as the sign bits of its rotated residual from the centroid. Together with two scalars, the
residual's norm and its alignment with the code, this gives an unbiased inner product estimate and an error bound. A
search scans only the codes and scalars, comparing every shard with every query block in a single job. Original vectors
are fetched for reranking only when the error bound cannot rule them out.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbridge.llm.corpus import arrow_schema
from tillbridge.llm.texts import (
    get_byte_buffers,
    indices_within_groups,
    array_from_buffers,
)
from tillbridge.operators.keyed import lookup_join, bloom_filter_join
from tillbridge.settings import require
from tillbridge.sources.workspace import materialize

# Limits on the average number of code bits per shard and query vector components per block.
SHARD_BITS, QUERY_BLOCK_VALUES = 1 << 23, 1 << 20

# Number of distance estimates a task holds in memory at a time.
_MAX_ESTIMATES_PER_BATCH = 1 << 21

# Allows for rounding error in the single-precision estimates.
_ROUNDING_TOLERANCE = 1e-5

_CANDIDATES_SCHEMA = (
    "query_id BIGINT, vec_id BIGINT, at_least DOUBLE, likely_within DOUBLE"
)


@dataclass(frozen=True)
class Quantizer:
    """The ``centroid`` of all vectors and a random ``rotation`` with one output dimension per code bit."""

    centroid: np.ndarray
    rotation: np.ndarray

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the vectors as rows of a float64 matrix, zero-padded to at least the index dimension."""
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros(
            (len(vectors), max(len(self.centroid), lengths.max(initial=0)))
        )
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix

    def rotate(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's distance from the centroid and its normalized, rotated residual."""
        residuals = matrix - np.pad(
            self.centroid, (0, matrix.shape[1] - len(self.centroid))
        )
        radius = np.linalg.norm(residuals, axis=1)
        directions = (
            residuals[:, : len(self.centroid)]
            / np.where(radius > 0, radius, 1)[:, None]
        )
        return radius, directions.astype(np.float32) @ self.rotation


@dataclass(frozen=True)
class VectorIndex:
    """A quantized vector index.

    ``entries`` has the columns ``vec_id``, ``embedding``, ``digest``, ``code``, ``radius`` and ``alignment``.
    """

    quantizer: Quantizer
    entries: DataFrame


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping null ids and vectors that are null, zero or not entirely finite."""
    is_finite_sql = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    is_valid_sql = f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(embedding, value -> value <> 0)"
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        is_valid_sql
    )


def _encode(quantizer: Quantizer, vectors: pa.Array) -> pa.Array:
    radius, directions = quantizer.rotate(quantizer.matrix(vectors))
    codes = np.packbits(directions > 0, axis=1)
    alignment = np.where(
        radius > 0,
        np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1]),
        np.float32(1),
    )
    packed = array_from_buffers(
        codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [packed, radius, alignment], ["code", "radius", "alignment"]
    )


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> VectorIndex:
    """Build a quantized index of all valid vectors.

    Codes use one bit per dimension, with a minimum of ``min_bits`` to reduce error. Shorter vectors are zero-padded.
    """
    vectors = filter_valid_vectors(vectors)
    means = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.avg("col").cast("float"))
        .collect()
    )
    centroid = np.array([mean for _, mean in sorted(means)])
    num_bits = 64 * math.ceil(max(min_bits, len(centroid), 1) / 64)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, len(centroid)))
    ).Q.T
    quantizer = Quantizer(centroid, rotation.astype(np.float32))

    def encode(column: pa.Array) -> pa.Array:
        return _encode(quantizer, column)

    encoded = F.arrow_udf(encode, "code BINARY, radius DOUBLE, alignment FLOAT")(
        "embedding"
    ).alias("encoded")
    entries = vectors.select("*", encoded).selectExpr(
        *vectors.columns, "xxhash64(embedding) AS digest", "encoded.*"
    )
    return VectorIndex(quantizer, materialize(entries))


def _drop_excess_duplicates(shard: pa.Table, count: int) -> pa.Table:
    """Keep the lowest ``count + 1`` ids per distinct vector; the extra one allows for excluding the query's own id."""
    shard = shard.sort_by([("digest", "ascending"), ("vec_id", "ascending")])
    digests = shard["digest"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    unique_idx = np.flatnonzero(
        np.append(True, (digests[1:] != digests[:-1]) | (ids[1:] != ids[:-1]))
    )
    return shard.take(
        unique_idx[
            indices_within_groups(np.unique(digests[unique_idx], return_counts=True)[1])
            <= count
        ]
    )


def _scan(
    quantizer: Quantizer,
    count: int,
    confidence: float,
    schema: pa.Schema,
    shard: pa.Table,
    block: pa.Table,
) -> pa.Table:
    """Return each query's candidate neighbours in a shard, with two bounds on the squared distance.

    ``at_least`` is a lower bound that holds with high probability. ``likely_within`` is the estimate plus a third of
    the error bound, because the smallest of many estimates are biased low.
    """
    if not (len(shard) and len(block)):
        return schema.empty_table()
    shard = _drop_excess_duplicates(shard, count)
    ids, radius, alignment = (
        shard[name].to_numpy() for name in ("vec_id", "radius", "alignment")
    )
    signs = (
        np.unpackbits(get_byte_buffers(shard["code"].combine_chunks())[0]).reshape(
            len(shard), -1
        )
        * np.float32(2)
        - 1
    )
    num_bits = signs.shape[1]
    unique_idx = np.unique(ids, return_index=True)[1]
    error_bound = (
        confidence * np.sqrt(np.maximum(1 / alignment**2 - 1, 0) / (num_bits - 1))
        + _ROUNDING_TOLERANCE
    )
    batches = []
    for queries in block.to_batches(max(_MAX_ESTIMATES_PER_BATCH // len(shard), 1)):
        query_ids = queries["vec_id"].to_numpy()
        query_radius, directions = quantizer.rotate(
            quantizer.matrix(queries["embedding"])
        )
        scale = np.outer(2 * query_radius, radius)
        cosine = directions @ signs.T / (alignment * math.sqrt(num_bits))
        lower_bound = (
            (query_radius**2)[:, None] + radius**2 - scale * (cosine + error_bound)
        )
        lower_bound[query_ids[:, None] == ids] = np.nan
        upper_estimate = lower_bound + scale * (4 / 3 * error_bound)
        threshold = np.inf
        if len(unique_idx) > count:
            threshold = np.partition(upper_estimate[:, unique_idx], count - 1)[
                :, count - 1 : count
            ]
        query_idx, entry_idx = pairs = np.nonzero(lower_bound <= threshold)
        batches.append(
            pa.record_batch(
                [
                    query_ids[query_idx],
                    ids[entry_idx],
                    lower_bound[pairs],
                    upper_estimate[pairs],
                ],
                schema,
            )
        )
    return pa.Table.from_batches(batches)


def find_candidates(
    index: VectorIndex, queries: DataFrame, count: int, confidence: float
) -> DataFrame:
    """Return the candidate (``query_id``, ``vec_id``) pairs to rerank. ``queries`` should already be materialized."""
    num_shards = max(
        math.ceil(
            index.entries.count() * index.quantizer.rotation.shape[1] / SHARD_BITS
        ),
        1,
    )
    num_blocks = math.ceil(
        queries.selectExpr("greatest(sum(size(embedding)), 1)").first()[0]
        / QUERY_BLOCK_VALUES
    )
    code_shards = index.entries.drop("embedding").selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {num_shards}) AS shard",
        f"explode(sequence(0L, {num_blocks - 1}L)) AS block",
    )
    query_blocks = queries.selectExpr(
        "*",
        f"explode(sequence(0L, {num_shards - 1}L)) AS shard",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
    )
    scan = partial(
        _scan, index.quantizer, count, confidence, arrow_schema(_CANDIDATES_SCHEMA)
    )
    candidates = (
        code_shards.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(scan, _CANDIDATES_SCHEMA)
    )
    min_bounds = (F.min(name).alias(name) for name in ("at_least", "likely_within"))
    candidates = materialize(candidates.groupBy("query_id", "vec_id").agg(*min_bounds))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("likely_within"))
    thresholds = (
        candidates.withColumn("place", rank)
        .filter(f"place = {count}")
        .selectExpr("query_id", "likely_within AS far")
    )
    shortlist = lookup_join(candidates, thresholds, "query_id", ["vec_id"]).filter(
        "far IS NULL OR at_least <= far"
    )
    return shortlist.select("query_id", "vec_id")


def search(
    index: VectorIndex, queries: DataFrame, count: int = 10, confidence: float = 3.0
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each query.

    The columns are ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. The score is the exact double-precision
    Euclidean distance between the original vectors, with ties broken by the smaller id. A query never matches its own
    id. The error bound is ``confidence`` standard deviations wide: at 3, a few per thousand borderline neighbours are
    missed.

    Invalid queries yield no rows, and queries with too few candidates yield fewer than ``count``. A duplicate id, in
    the queries or in the index, counts once, at the minimum distance across its rows.
    """
    require(
        count >= 1 and confidence >= 0,
        "a search needs a number of neighbours and a confidence from 0",
    )
    queries = materialize(filter_valid_vectors(queries).distinct())
    pairs = materialize(find_candidates(index, queries, count, confidence))
    candidate_ids = pairs.select("vec_id").distinct()
    embeddings = bloom_filter_join(
        index.entries.select("vec_id", "embedding"),
        candidate_ids,
        "vec_id",
        "left_semi",
    ).distinct()
    pairs = lookup_join(pairs, embeddings, "vec_id", ["query_id"], "inner")
    pairs = lookup_join(
        pairs, queries.toDF("query_id", "query"), "query_id", ["vec_id"], "inner"
    )
    diffs_sql = "zip_with(query, embedding, (a, b) -> zeroifnull(double(a)) - zeroifnull(double(b)))"
    score = F.expr(
        f"min(sqrt(aggregate({diffs_sql}, 0D, (total, part) -> total + part * part))) AS score"
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    ranked = (
        pairs.groupBy("query_id", "vec_id")
        .agg(score)
        .select("query_id", rank, "vec_id", "score")
    )
    return ranked.filter(F.col("rank") <= count)
