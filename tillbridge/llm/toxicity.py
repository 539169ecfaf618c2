"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderation provides positive (toxic) labels but no negative (clean) ones. Given the class prior, the negative risk can
still be estimated as the loss on unlabelled documents minus the contribution of the positives. Overfitting drives this
estimate below zero, so training applies a non-negativity correction.

The model is linear in binary features (``cues``): words, word prefixes, and signature hashes shared by near-duplicates.
During word feature selection, each group of near-duplicates is weighted as a single document. Otherwise every word of a
heavily duplicated text would appear predictive.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.llm.boosted_trees import sigmoid
from tillbridge.llm.corpus import (
    Columns,
    bounded_sample,
    document_id,
    map_text_chunks,
    sanitized_text,
    with_surrogate_key,
)
from tillbridge.llm.sketches import shingle_sets
from tillbridge.llm.texts import (
    GOLDEN_RATIO_64,
    ByteSpans,
    TextBuffer,
    counts_to_offsets,
    count_hashes_per_owner,
)
from tillbridge.operators.keyed import lookup_join, bloom_filter_join
from tillbridge.settings import require
from tillbridge.sources.workspace import materialize

# Length in bytes of the prefix used as a word's stem, so that inflected forms share a feature.
_STEM_BYTES = 5

# A signature is a text's smallest word-shingle hashes. Texts that share enough of them are near-duplicates.
_SIGNATURE_WORDS = 4
_SIGNATURE_VALUES = 8
_SHARED_BY_COPIES = 3

# Approximate limit on the non-zero features of unlabelled rows per training task.
SHARD_CUES = 2_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on up to ``max_confirmed`` positive documents and all unlabelled ones.

    The model uses every feature that is at least ``min_lift`` times as frequent in positives as in clean text. More
    positives mean more candidate features and more chance correlations, so a feature's log-likelihood ratio must also
    exceed the log of the positive count by ``evidence_margin``. Features are selected independently, so ties have no
    effect.

    Each of the ``rounds`` runs ``steps`` optimiser steps on every shard of the unlabelled rows, then averages the
    parameters across shards (McDonald, Hall and Mann, 2010).
    """

    min_lift: float = 4.0
    evidence_margin: float = 1.0
    max_confirmed: int = 100_000
    rounds: int = 2
    steps: int = 200
    learning_rate: float = 0.1
    l2: float = 1e-6

    def __post_init__(self):
        require(
            min(self.max_confirmed, self.rounds, self.steps) >= 1,
            "training needs rows, rounds and steps",
        )
        require(
            self.min_lift >= 1, "a cue is more common in toxic documents than in others"
        )


@dataclass(frozen=True)
class Examples:
    """A sparse binary feature matrix with ``count`` rows, stored as COO indices in ``rows`` and ``columns``.

    ``copies`` is the number of documents each row represents, one by default. Rows are L2-normalised so that a row with
    thousands of features does not saturate the sigmoid on the first step.
    """

    rows: np.ndarray
    columns: np.ndarray
    count: int
    copies: np.ndarray | None = None

    @classmethod
    def from_patterns(cls, patterns: pa.Table) -> "Examples":
        """Build examples from distinct feature lists (``cues``) and counts (``copies``), in deterministic order."""
        patterns = patterns.sort_by("digest")
        feature_lists = patterns["cues"].combine_chunks()
        counts = patterns["copies"].to_numpy()
        return cls(
            feature_lists.value_parent_indices().to_numpy(),
            feature_lists.flatten().to_numpy(),
            len(feature_lists),
            counts,
        )

    @cached_property
    def _scales(self) -> np.ndarray:
        return 1 / np.sqrt(np.maximum(np.bincount(self.rows, minlength=self.count), 1))

    def margins(self, parameters: np.ndarray) -> np.ndarray:
        """Return the logit for each row. The last parameter is the bias."""
        return (
            self._scales * np.bincount(self.rows, parameters[self.columns], self.count)
            + parameters[-1]
        )

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient. The mean equals the sigmoid loss when all rows are negative."""
        scores = sigmoid(self.margins(parameters))
        weighted_scores = (
            scores / self.count
            if self.copies is None
            else scores * self.copies / self.copies.sum()
        )
        margin_grads = weighted_scores * (1 - scores)
        weight_grads = np.bincount(
            self.columns, (margin_grads * self._scales)[self.rows], len(parameters) - 1
        )
        return weighted_scores.sum(), np.append(weight_grads, margin_grads.sum())


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: ``cues`` holds the sorted feature hashes, ``parameters`` their weights followed by the bias."""

    cues: np.ndarray
    parameters: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(_build_examples(self.cues, texts).margins(self.parameters))


def compute_risk_terms(
    positives: Examples, unlabelled: Examples, prior: float, parameters: np.ndarray
) -> tuple[tuple[float, np.ndarray], tuple[float, np.ndarray]]:
    """Estimate the positive and negative risk under the sigmoid loss, each as a (risk, gradient) pair."""
    (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = (
        positives.mean_score(parameters),
        unlabelled.mean_score(parameters),
    )
    return (prior * (1 - positive_mean), -prior * positive_grad), (
        unlabelled_mean - prior * positive_mean,
        unlabelled_grad - prior * positive_grad,
    )


def minimise_risk(
    positives: Examples,
    unlabelled: Examples,
    start: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the sum of ``compute_risk_terms`` with Adam. While the negative risk is below zero, only increase it."""
    parameters = start.copy()
    momentum = np.zeros(len(start))
    variance = np.zeros(len(start))
    for step in range(1, config.steps + 1):
        (_, positive_grad), (negative_risk, negative_grad) = compute_risk_terms(
            positives, unlabelled, prior, parameters
        )
        gradient = (
            positive_grad + negative_grad if negative_risk >= 0 else -negative_grad
        )
        gradient[:-1] += config.l2 * parameters[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        scale = np.sqrt(variance / (1 - 0.999**step)) + 1e-12
        parameters -= config.learning_rate * momentum / (1 - 0.9**step) / scale
    return parameters


def init_parameters(cues: int, prior: float) -> np.ndarray:
    """Return zero weights and a bias that makes every score equal the prior."""
    return np.append(np.zeros(cues), np.log(prior / (1 - prior)))


def _extract_word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct words and stems, with the row index of each hash."""
    texts = TextBuffer(pc.utf8_lower(column))
    words = texts.terms()
    hashes = texts.hashes(words)
    row_indices = words.owners
    is_first = count_hashes_per_owner(hashes, row_indices)[1]
    has_stem = is_first & (words.ends - words.starts >= _STEM_BYTES)
    stems = (
        texts.hashes(
            ByteSpans(
                words.starts[has_stem],
                words.starts[has_stem] + _STEM_BYTES,
                words.bounds,
            )
        )
        * GOLDEN_RATIO_64
    )
    is_first_stem = count_hashes_per_owner(stems, row_indices[has_stem])[1]
    features = np.concatenate([hashes[is_first], stems[is_first_stem]]).view(np.int64)
    return features, np.concatenate(
        [row_indices[is_first], row_indices[has_stem][is_first_stem]]
    )


def _compute_signatures(column: pa.Array) -> pa.ListArray:
    return pc.list_slice(shingle_sets(column, _SIGNATURE_WORDS), 0, _SIGNATURE_VALUES)


def _build_examples(vocabulary: np.ndarray, texts: pa.Array) -> Examples:
    (features, row_indices), signatures = _extract_word_features(
        texts
    ), _compute_signatures(texts)
    features = np.concatenate([features, signatures.flatten().to_numpy()])
    row_indices = np.concatenate(
        [row_indices, signatures.value_parent_indices().to_numpy()]
    )
    col_indices = (
        pc.index_in(features, pa.array(vocabulary, pa.int64())).fill_null(-1).to_numpy()
    )
    packed_indices = np.sort(
        row_indices[col_indices >= 0] << 32 | col_indices[col_indices >= 0]
    )
    return Examples(packed_indices >> 32, packed_indices & 0xFFFFFFFF, len(texts))


def _compute_chunk_signatures(chunk: pa.RecordBatch) -> Columns:
    return {
        "key": chunk["key"],
        "doc_id": chunk["doc_id"],
        "signature": _compute_signatures(chunk["text"]),
    }


def _count_words(chunk: pa.RecordBatch) -> Columns:
    features, row_indices = _extract_word_features(chunk["text"])
    encoded = pa.array(features).dictionary_encode()
    weights = chunk["weight"].to_numpy()[row_indices]
    return {
        "cue": encoded.dictionary,
        "weight": np.bincount(encoded.indices.to_numpy(), weights),
    }


def _featurize_chunk(cues: np.ndarray, chunk: pa.RecordBatch) -> Columns:
    examples = _build_examples(cues, chunk["text"])
    offsets = counts_to_offsets(
        np.bincount(examples.rows, minlength=len(chunk))
    ).astype(np.int32)
    return {
        "key": chunk["key"],
        "cues": pa.ListArray.from_arrays(offsets, examples.columns.astype(np.int32)),
    }


def _filter_features_by_lift(
    positive_counts: DataFrame,
    corpus_counts: DataFrame,
    totals: tuple,
    prior: float,
    config: TrainingConfig,
) -> DataFrame:
    """Select the features that are significantly more frequent in positive texts than in clean ones.

    The inputs give each ``cue``'s ``weight`` in the positives and in the whole corpus, and ``totals`` gives the total
    document weight of each set. A feature's negative rate is estimated from its corpus rate by removing the positives'
    contribution. Significance uses a binomial likelihood ratio, which stays valid for features present in most texts.
    """
    positive_total, corpus_total = totals
    counts = positive_counts.toDF("cue", "found").join(
        corpus_counts.toDF("cue", "anywhere"), "cue"
    )
    # Round to single precision so that non-deterministic summation order does not affect the selection.
    positive_rate, corpus_rate = (
        (F.col(name) / total).cast("float")
        for name, total in (("found", positive_total), ("anywhere", corpus_total))
    )
    negative_rate = (corpus_rate - prior * positive_rate) / (1 - prior)
    absence_term = F.when(
        positive_rate < 1,
        (1 - positive_rate) * (F.log1p(-positive_rate) - F.log1p(-corpus_rate)),
    ).otherwise(0)
    llr = positive_total * (
        positive_rate * F.ln(positive_rate / corpus_rate) + absence_term
    )
    is_predictive = (positive_rate >= config.min_lift * negative_rate) & (
        llr >= math.log1p(positive_total) + config.evidence_margin
    )
    return counts.filter(is_predictive).select("cue")


def _compute_duplicate_weights(
    signature_hashes: DataFrame, hash_counts: DataFrame
) -> DataFrame:
    """Return a ``weight`` of 1 / group size for each ``key`` that has near-duplicates."""
    shared_hashes = lookup_join(
        signature_hashes, hash_counts.filter("weight > 1"), "cue", ["key"], "inner"
    )
    group_size = F.expr(
        f"get(sort_array(collect_list(weight), false), least({_SHARED_BY_COPIES}, signature_size) - 1)"
    )
    return (
        shared_hashes.groupBy("key", "signature_size")
        .agg((1 / group_size).alias("weight"))
        .dropna()
        .select("key", "weight")
    )


def _select_features(
    texts: DataFrame,
    signatures: DataFrame,
    positive_keys: DataFrame,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    def sum_by_feature(df: DataFrame) -> DataFrame:
        return df.groupBy("cue").agg(F.sum("weight").alias("weight"))

    def with_weights(df: DataFrame) -> DataFrame:
        return bloom_filter_join(df, weights, "key", "left").fillna({"weight": 1.0})

    signature_hashes = signatures.selectExpr(
        "key",
        "size(signature) AS signature_size",
        "explode(signature) AS cue",
        "1D AS weight",
    )
    hash_counts = materialize(sum_by_feature(signature_hashes))
    weights = materialize(
        _compute_duplicate_weights(signature_hashes.drop("weight"), hash_counts)
    )
    (num_positives, positive_weight), (num_docs, corpus_weight) = (
        with_weights(df.select("key"))
        .selectExpr("count(*)", "float(sum(weight))")
        .first()
        for df in (positive_keys, signatures)
    )
    signature_features = _filter_features_by_lift(
        sum_by_feature(signature_hashes.join(positive_keys, "key")),
        hash_counts,
        (num_positives, num_docs),
        prior,
        config,
    )

    # Assume toxic documents are duplicated as often as confirmed ones. Cap the prior so clean ones keep some weight.
    weighted_prior = min(
        prior * (positive_weight / num_positives) / (corpus_weight / num_docs),
        (1 + prior) / 2,
    )
    positive_counts, corpus_counts = (
        sum_by_feature(
            map_text_chunks(with_weights(df), _count_words, "cue BIGINT, weight DOUBLE")
        )
        for df in (texts.join(positive_keys, "key"), texts)
    )
    word_features = _filter_features_by_lift(
        positive_counts,
        corpus_counts,
        (positive_weight, corpus_weight),
        weighted_prior,
        config,
    )
    return np.unique(
        word_features.union(signature_features).toArrow()["cue"].to_numpy()
    )


def _count_feature_patterns(featurized: DataFrame, *keys: str) -> DataFrame:
    return (
        featurized.groupBy(*keys, "cues")
        .agg(F.count("*").alias("copies"))
        .withColumn("digest", F.xxhash64("cues"))
    )


def _fit(
    featurized: DataFrame,
    positive_keys: DataFrame,
    cues: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit by parameter averaging. Shards are random and disjoint, so each shard's risk estimates the overall risk."""
    positives = Examples.from_patterns(
        _count_feature_patterns(featurized.join(positive_keys, "key")).toArrow()
    )
    num_shards = max(
        math.ceil(featurized.selectExpr("sum(size(cues))").first()[0] / SHARD_CUES), 1
    )
    patterns = materialize(
        _count_feature_patterns(
            featurized.withColumn("shard", F.pmod(F.xxhash64("key"), num_shards)),
            "shard",
        )
    )
    parameters = init_parameters(cues, prior)

    def fit_shard(shard: pa.Table) -> pa.Table:
        fitted = minimise_risk(
            positives, Examples.from_patterns(shard), parameters, prior, config
        )
        return pa.table({"place": np.arange(len(fitted)), "value": fitted})

    for _ in range(config.rounds):
        shard_parameters = patterns.groupBy("shard").applyInArrow(
            fit_shard, "place BIGINT, value DOUBLE"
        )
        means = (
            shard_parameters.groupBy("place")
            .agg(F.avg("value").cast("float").alias("value"))
            .toArrow()
        )
        parameters = means.sort_by("place")["value"].to_numpy().astype(float)
    return parameters


def train_toxicity_model(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model using confirmed toxic ``doc_id`` values as positives and all documents as the unlabelled set.

    ``prior`` is the fraction of documents that are toxic, estimated for example from an audited sample. Confirmed ids
    are deduplicated, and those that match no document are ignored. With no positives, every score equals the prior.
    """
    require(0 < prior < 1, "the share of toxic documents lies between 0 and 1")
    keyed_docs = with_surrogate_key(docs.select("doc_id", "text")).drop("row")
    signatures = materialize(
        map_text_chunks(
            keyed_docs,
            _compute_chunk_signatures,
            "key BIGINT, doc_id BIGINT, signature ARRAY<BIGINT>",
        )
    )
    ids = confirmed_ids.select(document_id()).distinct()
    labelled = materialize(
        lookup_join(
            signatures.select("doc_id", "key"), ids, "doc_id", ["key"], "left_semi"
        )
    )
    if not len(sample := bounded_sample(labelled, config.max_confirmed)):
        return ToxicityModel(np.zeros(0, np.int64), init_parameters(0, prior))
    texts = keyed_docs.drop("doc_id")
    positive_keys = F.broadcast(
        docs.sparkSession.createDataFrame(sample.select(["key"]))
    )
    vocabulary = _select_features(texts, signatures, positive_keys, prior, config)
    featurized = materialize(
        map_text_chunks(
            texts, partial(_featurize_chunk, vocabulary), "key BIGINT, cues ARRAY<INT>"
        )
    )
    return ToxicityModel(
        vocabulary, _fit(featurized, positive_keys, len(vocabulary), prior, config)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` from 0 to 1 for its full text. Higher is more likely toxic.

    Null or empty text gets the same score as any text with no known features. Duplicate rows get identical scores.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"doc_id": chunk["doc_id"], "score": model.scores(chunk["text"])}

    return map_text_chunks(
        docs.select(document_id(), sanitized_text()),
        score_chunk,
        "doc_id BIGINT, score DOUBLE",
    )
