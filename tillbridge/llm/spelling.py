"""Spelling variants: link each word to a much more frequent word at edit distance 1, then follow the links to a root.

The vocabulary is range-partitioned in ``count_trie`` order into shards with equal word counts. Each task builds the
trie for one shard, and each word is routed only to the shards its search can reach. A leaf larger than one shard is
split across several. Only the shard boundaries are collected to the driver.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.llm.corpus import (
    Columns,
    map_text_chunks,
    apply_text_udf,
    sanitized_text,
)
from tillbridge.llm.count_trie import CountTrie, WordArray
from tillbridge.llm.texts import TextBuffer, expand_ranges
from tillbridge.operators.keyed import lookup_join
from tillbridge.settings import require
from tillbridge.sources.workspace import observe_counts, materialize

# Upper bounds on the average number of words and characters per shard.
SHARD_WORDS, SHARD_CHARACTERS = 60_000, 2_000_000

# Chunk size, in bytes, for routing words to shards.
_ROUTED_BYTES = 1 << 17

# UTF-8 lead byte for U+00C0 to U+00FF.
_LATIN_1_LEAD = 0xC3

_PAIRS = "word STRING, n BIGINT, near STRING, near_n BIGINT"


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for detecting spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A preferred form must be at least
    ``ratio`` times as frequent as its variant.
    """

    min_length: int = 5
    min_count: int = 3
    ratio: float = 2

    def __post_init__(self):
        require(
            self.min_length >= 1 and self.min_count >= 1,
            "a word has at least one character and one occurrence",
        )
        require(
            self.ratio > 1,
            "a form must be more frequent than its variant, or forms could lead in a circle",
        )


def _count_occurrences(min_length: int, chunk: pa.RecordBatch) -> Columns:
    texts = TextBuffer(pc.ascii_lower(chunk["text"]))
    is_lead_byte = texts.data == _LATIN_1_LEAD
    tokens = texts.strings(
        texts.runs(
            (texts.data - np.uint8(ord("a")) < 26)
            | is_lead_byte
            | np.roll(is_lead_byte, 1)
        )
    )
    words, counts = (
        tokens.filter(pc.greater_equal(pc.utf8_length(tokens), min_length))
        .value_counts()
        .flatten()
    )
    return {"word": words, "n": counts}


def count_words(
    docs_df: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return each ``word`` that meets the length and frequency minimums, with its count ``n`` over the full texts.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, with ASCII letters lowercased. Null text has no words.
    """
    counts_df = map_text_chunks(
        docs_df.select(sanitized_text()),
        partial(_count_occurrences, config.min_length),
        "word STRING, n BIGINT",
    )
    return (
        counts_df.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= config.min_count)
    )


def _compute_trie_paths(words: pa.Array) -> Columns:
    return {"path": WordArray(words).paths}


def _route_to_shards(borders: np.ndarray, chunk: pa.RecordBatch) -> Columns:
    """Emit one row per word and reachable shard. Each word is a member of one of the shards that hold its leaf."""
    words = WordArray(chunk["text"])
    n_shards = len(borders) + 1

    def get_shard_ranges(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_shard = np.searchsorted(borders, paths)
        return first_shard, np.searchsorted(borders, paths, "right") - first_shard + 1

    word_indices, paths = map(np.concatenate, zip(*words.reachable_paths()))
    reachable_shards, path_indices = expand_ranges(*get_shard_ranges(paths))
    row_indices, shard_ids = np.divmod(
        pc.unique(word_indices[path_indices] * n_shards + reachable_shards).to_numpy(),
        n_shards,
    )
    first_shard, shard_counts = get_shard_ranges(words.paths)
    assigned_shards = first_shard + chunk["draw"].to_numpy() % shard_counts
    word, n = chunk.select(["text", "n"]).take(row_indices).columns
    return {
        "shard": shard_ids,
        "is_member": shard_ids == assigned_shards[row_indices],
        "word": word,
        "n": n,
    }


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one shard's word pairs at edit distance 1. Member rows must come first; the rest are streamed."""
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if not batch["is_member"][-1].as_py():
            break
    if not buffered_batches:
        return
    members = pa.concat_batches(
        [batch.filter(batch["is_member"]) for batch in buffered_batches]
    )
    trie = CountTrie(WordArray(members["word"]))
    for batch in itertools.chain(buffered_batches, batches):
        for query_indices, match_indices in trie.near_words(WordArray(batch["word"])):
            queries = batch.take(query_indices)
            matches = members.take(match_indices)
            columns = [queries["word"], queries["n"], matches["word"], matches["n"]]
            yield pa.record_batch(columns, names=["word", "n", "near", "near_n"])


def find_near_pairs(words: DataFrame) -> DataFrame:
    """Find all pairs of distinct words (``word``, ``n``) one code point insertion, deletion or substitution apart.

    Each pair is returned once, in either order, as ``word``, ``n``, ``near``, ``near_n``. Null and empty words are
    ignored. The number of pairs per word is bounded by its length and the alphabet size, so the output grows linearly.
    """
    words = words.filter("word <> ''").selectExpr("word AS text", "bigint(n) AS n")
    paths_df = materialize(
        words.withColumn(
            "path", apply_text_udf(_compute_trie_paths, "path BIGINT", "text")["path"]
        )
    )
    n_words, n_chars = paths_df.selectExpr(
        "count(*)", "zeroifnull(sum(length(text)))"
    ).first()
    n_shards = max(
        math.ceil(n_words / SHARD_WORDS), math.ceil(n_chars / SHARD_CHARACTERS), 1
    )
    probabilities = [shard / n_shards for shard in range(1, n_shards)]
    borders = np.array(
        (
            paths_df.approxQuantile("path", probabilities, 0.05 / n_shards)
            if probabilities
            else []
        ),
        np.int64,
    )
    schema = "shard INT, is_member BOOLEAN, word STRING, n BIGINT"
    routed_df = map_text_chunks(
        paths_df.withColumn("draw", F.xxhash64("text")),
        partial(_route_to_shards, borders),
        schema,
        _ROUTED_BYTES,
    )
    sharded_df = routed_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        F.desc("is_member")
    )
    return sharded_df.mapInArrow(_search_shard, _PAIRS)


def _resolve_roots(links_df: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping, doubling the hops covered on each iteration."""
    while True:
        next_hop_df = links_df.selectExpr("word AS root", "root AS further")
        joined_df, observation = observe_counts(
            lookup_join(links_df, next_hop_df, "root", ["word"]),
            moved="further IS NOT NULL",
        )
        links_df = materialize(
            joined_df.selectExpr("word", "coalesce(further, root) AS root")
        )
        if not observation.get["moved"]:
            return links_df


def group_variants(
    words: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each of the distinct words (``word``, ``n``).

    ``form`` is the most frequent of the word's ``n_near`` neighbours at edit distance 1, with ties broken by code point
    order, or null if no neighbour is frequent enough. ``root`` is the end of the chain of forms, or the word itself if
    it has no form.
    """
    words = materialize(words.select("word", "n"))
    symmetric_pairs_expr = "inline(array(struct(word, near, near_n), struct(near AS word, word AS near, n AS near_n)))"
    neighbours_df = (
        find_near_pairs(words)
        .selectExpr(symmetric_pairs_expr)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-near_n AS rarity, near)) AS best"),
        )
    )
    form_n = -F.col("best.rarity")
    has_form = (form_n >= F.col("n") * config.ratio) & (form_n > F.col("n"))
    forms_df = materialize(
        words.join(neighbours_df, "word", "left").select(
            "word",
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(has_form, F.col("best.near")).alias("form"),
            F.when(has_form, form_n).alias("form_n"),
        )
    )
    roots_df = _resolve_roots(
        forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    joined_df = forms_df.join(roots_df, "word", "left")
    return joined_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_spelling_variants(
    docs_df: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Run ``count_words``, then ``group_variants``. Duplicate rows each count; input without words returns no rows."""
    return group_variants(count_words(docs_df, config), config)
