"""Near-duplicate detection using bottom-k MinHash sketches (Broder, 1997), verified on the full shingle sets.

1. Deduplicate identical shingle sets, so any number of exact duplicates costs no more than one document.
2. Build inverted lists from the sketch values. Only documents that share a list can match.
3. Within each list, estimate similarity from the sketch of each pair's union and prune clearly dissimilar pairs.
4. Verify the documents that remain connected by exact Jaccard similarity on their full sets.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbridge.llm.corpus import Columns, map_text_chunks, with_surrogate_key
from tillbridge.llm.linking import find_linked_components
from tillbridge.llm.sketches import (
    are_similar,
    fingerprints,
    may_be_similar,
    shingle_sets,
    max_allowed_misses,
)
from tillbridge.operators.keyed import lookup_join, bloom_filter_join
from tillbridge.settings import require
from tillbridge.sources.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents with at least ``percent`` Jaccard similarity on ``shingle_words``-word shingles.

    Sketches are used only to generate candidates. ``risk`` bounds the false negative probability for a pair exactly at
    the threshold; it is far lower for more similar pairs. A larger ``sketch_size`` yields fewer false candidates.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    risk: float = 1e-7

    def __post_init__(self):
        require(self.shingle_words >= 1, "a shingle has at least one word")
        require(1 <= self.percent <= 100, "the similarity is a percentage")
        require(1 <= self.sketch_size <= 500, "a sketch has 1 to 500 values")
        require(0 < self.risk < 1, "the risk is a probability")
        require(
            self.misses(self.sketch_size) < self.sketch_size,
            "so low a similarity needs a larger sketch",
        )

    def misses(self, sample: int) -> int:
        """Return the maximum number of mismatches allowed among ``sample`` sketch values.

        ``risk`` is split evenly between the inverted lists and the similarity estimate.
        """
        return max_allowed_misses(sample, self.percent / 100, self.risk / 2)


def _compute_sketches(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    shingles = shingle_sets(chunk["text"], similarity.shingle_words)
    return {
        "key": chunk["key"],
        "doc_id": chunk["doc_id"],
        "n_shingles": shingles.value_lengths(),
        "fingerprint": fingerprints(shingles),
        "sketch": pc.list_slice(shingles, 0, similarity.sketch_size),
    }


def _compute_shingle_sets(
    similarity: SimilarityConfig, chunk: pa.RecordBatch
) -> Columns:
    shingles = shingle_sets(chunk["text"], similarity.shingle_words)
    return {"group": chunk["component"], "key": chunk["key"], "items": shingles}


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate's ``key`` to its ``original``, the minimum key with the same shingle set."""
    doc_fingerprints = sketches.filter("n_shingles > 0").select("fingerprint", "key")
    originals = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("original"), F.count("*").alias("documents")
    )
    duplicates = lookup_join(
        doc_fingerprints,
        originals.filter("documents > 1"),
        "fingerprint",
        ["key"],
        "inner",
    )
    return duplicates.filter("key <> original").select("key", "original")


def _build_inverted_lists(
    originals: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build inverted lists (``group``, ``key``) such that every matching pair shares at least one list.

    Matching documents share at least ``needed`` sketch values, so each can skip its ``needed - 1`` most frequent ones.
    Common phrases and boilerplate therefore produce no lists, except among documents that contain little else. Lists
    with identical members are deduplicated.
    """
    min_overlap = similarity.sketch_size - similarity.misses(similarity.sketch_size)
    required_overlap_sql = f"int(least({min_overlap}, (n_shingles * {similarity.percent} + 99) DIV 100)) AS needed"
    entries = originals.selectExpr(
        "key", required_overlap_sql, "explode(sketch) AS group"
    )
    shared_values = (
        entries.groupBy("group")
        .agg(F.count("*").alias("documents"))
        .filter("documents > 1")
    )
    frequency_window = Window.partitionBy("key").orderBy(F.desc("documents"), "group")
    inverted_lists = materialize(
        lookup_join(entries, shared_values, "group", ["key"], "inner")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place >= needed")
        .select("group", "key")
    )
    distinct_lists = (
        inverted_lists.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.min("key").alias("first"),
            F.bit_xor(F.xxhash64("key")).alias("members"),
        )
        .filter("size > 1")
        .groupBy("members", "first", "size")
        .agg(F.min("group").alias("group"))
    )
    return lookup_join(
        inverted_lists, distinct_lists.select("group"), "group", ["key"], "inner"
    )


def _cluster_duplicates(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketch_schema = "key BIGINT, doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, sketch ARRAY<BIGINT>"
    texts = documents.select("key", "doc_id", "text")
    sketches = materialize(
        map_text_chunks(texts, partial(_compute_sketches, similarity), sketch_schema)
    )
    exact_duplicates = materialize(_find_exact_duplicates(sketches))
    originals = bloom_filter_join(
        sketches, exact_duplicates.select("key"), "key", "left_anti"
    )

    inverted_lists = _build_inverted_lists(originals, similarity)
    max_misses = [
        similarity.misses(sample) for sample in range(2 * similarity.sketch_size + 1)
    ]
    grouped_sketches = originals.selectExpr("key", "sketch AS items").join(
        inverted_lists, "key"
    )
    candidates = find_linked_components(
        grouped_sketches, partial(may_be_similar, similarity.sketch_size, max_misses)
    )

    shingle_schema = "group BIGINT, key BIGINT, items ARRAY<BIGINT>"
    shingles = map_text_chunks(
        bloom_filter_join(texts.drop("doc_id"), candidates, "key"),
        partial(_compute_shingle_sets, similarity),
        shingle_schema,
    )
    components = find_linked_components(
        shingles, partial(are_similar, similarity.percent), similarity.percent
    )
    components = components.toDF("original", "component")

    members = sketches.select("key", "doc_id", "n_shingles").join(
        exact_duplicates, "key", "left"
    )
    members = lookup_join(
        members.withColumn("original", F.coalesce("original", "key")),
        components,
        "original",
        ["key"],
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "original"))
    )
    representatives = members.groupBy("component").agg(
        F.min("key").alias("first_key"), F.min("doc_id").alias("component_id")
    )
    return lookup_join(members, representatives, "component", ["key"]).withColumn(
        "kept", F.col("key") == F.col("first_key")
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum ``doc_id`` in the document's connected component, and the document with that id is
    kept. Text shorter than a shingle counts as one shingle. Text that is null or has no words has no shingles, matches
    nothing and is kept. Among duplicate rows that contain words, only one is kept.
    """
    return _cluster_duplicates(with_surrogate_key(docs), similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, with all their columns."""
    documents = with_surrogate_key(docs)
    duplicate_keys = (
        _cluster_duplicates(documents, similarity).filter("NOT kept").select("key")
    )
    return bloom_filter_join(
        documents.select("key", "row"), duplicate_keys, "key", "left_anti"
    ).select("row.*")
