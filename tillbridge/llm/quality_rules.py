"""Rule-based quality filters on document length, repetition and similarity to a language in the corpus.

A language reference consists of two distributions, over character classes and over the most common words, averaged
across the documents in that language that pass the base rules and resemble prose. Junk documents therefore cannot
create or skew a reference, regardless of their volume. A document is kept if both of its distributions are close to
the same reference by Jensen-Shannon distance: either the reference for its own ``lang``, or any other that clearly
represents natural language. No labels are required.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbridge.llm.corpus import (
    Columns,
    document_id,
    map_text_chunks,
    apply_text_udf,
    sanitized_text,
)
from tillbridge.llm.statistics import (
    CHARACTER_CLASSES,
    SYMBOLS,
    TextStatistics,
    safe_divide,
)
from tillbridge.llm.texts import TextBuffer
from tillbridge.settings import require

# References are serialized with every task, so their number is capped. Exceeding the cap raises an error.
MAX_LANGUAGES = 2000

# Approximate character class distribution of prose in any script.
PROSE_CHAR_DISTRIBUTION = np.array([0.77, 0.03, 0.01, 0.15, 0.036, 0.002, 0.002])

# Thresholds for natural language: the maximum distance from ``PROSE_CHAR_DISTRIBUTION``, and the allowed range for the
# combined frequency of common words, which rules out lists.
_PLAIN_DISTANCE, _COMMON_SHARE = 0.25, (0.1, 0.85)

# Values of the ``kind`` column in the reference counts.
_DOCUMENTS, _CHARACTER_CLASS, _WORD = range(3)

_VERDICT_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, character_distance DOUBLE, word_distance DOUBLE"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Distances range from 0 to 1, and the values here apply to long texts.

    Histograms of short texts are subject to sampling noise. Below the ``*_to_compare`` minimums the comparison is
    skipped, and above them the threshold is widened to allow for that noise. A text counts as prose if its character
    distribution is within ``max_prose_distance`` of ``PROSE_CHAR_DISTRIBUTION``, which also holds for scripts without
    spaces.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    common_words: int = 24
    min_characters_to_compare: int = 100
    min_words_to_compare: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.2
    max_prose_distance: float = 0.38

    def __post_init__(self):
        require(self.common_words >= 1, "a reference needs at least one word")

    def base_failed(self, stats: TextStatistics) -> np.ndarray:
        is_repetitive = (
            100 * stats.n_repeat_words > self.max_repeated_percent * stats.n_words
        )
        return (stats.n_words < self.min_words) | is_repetitive


@dataclass(frozen=True)
class LanguageReference:
    """Character class and word distributions. ``word_shares`` has a bin per common word, then one for all others."""

    character_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray

    @property
    def is_plain_language(self) -> bool:
        """Whether this reference is close enough to prose to apply to documents with a different or null ``lang``."""
        is_near_prose = (
            jensen_shannon_distance(
                self.character_shares[None], PROSE_CHAR_DISTRIBUTION
            )[0]
            <= _PLAIN_DISTANCE
        )
        return (
            is_near_prose
            and _COMMON_SHARE[0] <= 1 - self.word_shares[-1] <= _COMMON_SHARE[1]
        )


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the distance of each row of counts from the reference distribution, from 0 (identical) to 1 (disjoint)."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    probs = safe_divide(histograms, histograms.sum(axis=1, keepdims=True))
    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _lower_case_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased words without punctuation, and the word count of each text."""
    lowercased = TextBuffer(pc.utf8_lower(texts))
    terms = lowercased.terms()
    return lowercased.strings(terms).dictionary_encode(), terms.counts


def _sum_reference_histograms(rules: QualityRules, chunk: pa.RecordBatch) -> Columns:
    """Sum the chunk's histograms per language. Each document has weight 1, regardless of its length."""
    stats = TextStatistics(chunk["text"])
    is_eligible = ~rules.base_failed(stats)
    is_eligible &= (
        jensen_shannon_distance(stats.character_classes, PROSE_CHAR_DISTRIBUTION)
        <= rules.max_prose_distance
    )
    class_shares = safe_divide(
        stats.character_classes, stats.character_classes.sum(axis=1, keepdims=True)
    )
    languages = chunk["lang"].dictionary_encode()
    parts = []
    for lang_id in range(len(languages.dictionary)):
        row_indices = np.flatnonzero(
            is_eligible & (languages.indices.to_numpy() == lang_id)
        )
        words, word_counts = _lower_case_words(chunk["text"].take(row_indices))
        weights = np.bincount(
            words.indices.to_numpy(),
            np.repeat(safe_divide(1, word_counts), word_counts),
        )
        parts += [
            (lang_id, _DOCUMENTS, pa.array([""]), [len(row_indices)]),
            (
                lang_id,
                _CHARACTER_CLASS,
                pa.array(CHARACTER_CLASSES),
                class_shares[row_indices].sum(axis=0),
            ),
            (lang_id, _WORD, words.dictionary, weights),
        ]
    lang_ids, kinds, names, weights = zip(*parts)
    sizes = [len(part) for part in names]
    return {
        "lang": languages.dictionary.take(np.repeat(lang_ids, sizes)),
        "kind": np.repeat(kinds, sizes),
        "name": pa.concat_arrays(names),
        "weight": np.concatenate(weights),
    }


def fit_references(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageReference]:
    """Fit a reference for each ``lang`` that has eligible documents, using exact counts over all of them."""
    texts_df = docs_df.select(F.col("lang").cast("string"), sanitized_text()).filter(
        "lang IS NOT NULL"
    )
    counts_df = map_text_chunks(
        texts_df,
        partial(_sum_reference_histograms, rules),
        "lang STRING, kind INT, name STRING, weight DOUBLE",
    )
    # Round to float so that the summation order, which varies between runs, does not affect tie-breaking.
    totals_df = counts_df.groupBy("name", "lang", "kind").agg(
        F.sum("weight").cast("float").alias("weight")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang", "kind").orderBy(F.desc("weight"), "name")
    )
    doc_count = F.max(F.when(F.col("kind") == _DOCUMENTS, F.col("weight"))).over(
        Window.partitionBy("lang")
    )
    rows_per_kind = max(rules.common_words, len(CHARACTER_CLASSES))
    top_ranked_df = (
        totals_df.withColumn("place", rank)
        .filter(F.col("place") <= rows_per_kind)
        .withColumn("documents", doc_count)
        .filter(F.col("documents") > 0)
        .selectExpr("lang", "kind", "place", "name", "weight / documents")
        .limit(3 * rows_per_kind * (MAX_LANGUAGES + 1))
    )
    shares = defaultdict(lambda: defaultdict(dict))
    for language, kind, _, name, value in sorted(top_ranked_df.collect()):
        shares[language][kind][name] = value
    require(
        len(shares) <= MAX_LANGUAGES, f"lang names more than {MAX_LANGUAGES} languages"
    )

    def build_reference(
        share_by_class: dict[str, float], share_by_word: dict[str, float]
    ) -> LanguageReference:
        common_words = list(share_by_word)[: rules.common_words]
        word_shares = [share_by_word[word] for word in common_words]
        word_shares.append(max(0.0, 1 - sum(word_shares)))
        return LanguageReference(
            np.array([share_by_class[name] for name in CHARACTER_CLASSES]),
            common_words,
            np.array(word_shares),
        )

    return {
        language: build_reference(by_kind[_CHARACTER_CLASS], by_kind[_WORD])
        for language, by_kind in shares.items()
    }


def _word_distances(
    words: pa.DictionaryArray,
    word_counts: np.ndarray,
    references: list[LanguageReference],
) -> Iterator[np.ndarray]:
    """For each reference, yield the distance between its word distribution and that of each text."""
    vocabulary = pa.array(
        sorted({word for reference in references for word in reference.words}),
        pa.string(),
    )
    word_ids = (
        pc.index_in(words.dictionary, vocabulary)
        .fill_null(-1)
        .to_numpy()[words.indices.to_numpy()]
    )
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)[word_ids >= 0]
    word_ids = word_ids[word_ids >= 0]
    for reference in references:
        other_bin = len(reference.words)
        bins = pc.index_in(
            vocabulary, pa.array(reference.words, pa.string())
        ).fill_null(other_bin)
        flat_counts = np.bincount(
            text_indices * (other_bin + 1) + bins.to_numpy()[word_ids],
            minlength=len(word_counts) * (other_bin + 1),
        )
        histograms = flat_counts.reshape(len(word_counts), other_bin + 1)
        histograms[:, other_bin] = word_counts - histograms[:, :other_bin].sum(axis=1)
        yield jensen_shannon_distance(histograms, reference.word_shares)


def _excess_distance(
    distance: np.ndarray, threshold: float, n_bins: int, sample_size: np.ndarray
) -> np.ndarray:
    """Return the squared distance minus the squared threshold and an allowance for sampling noise.

    Under sampling noise alone, the squared distance is approximately a chi-squared variable divided by ``8 ln 2``
    times the sample size. The allowance is its mean plus four standard deviations.
    """
    return (
        distance**2
        - threshold**2
        - safe_divide(n_bins + 4 * np.sqrt(2 * n_bins), sample_size) / (8 * np.log(2))
    )


def _evaluate_rules(
    references: dict[str, LanguageReference],
    rules: QualityRules,
    texts: pa.Array,
    lang: pa.Array,
) -> Columns:
    stats, (words, word_counts) = TextStatistics(texts), _lower_case_words(texts)
    class_counts = stats.character_classes
    char_counts = stats.character_classes.sum(axis=1)
    has_enough_chars = char_counts >= rules.min_characters_to_compare
    has_enough_words = word_counts >= rules.min_words_to_compare

    def compute_char_excess(distance: np.ndarray, threshold: float) -> np.ndarray:
        return np.where(
            has_enough_chars,
            _excess_distance(distance, threshold, class_counts.shape[1], char_counts),
            -1,
        )

    best_char_distance = jensen_shannon_distance(class_counts, PROSE_CHAR_DISTRIBUTION)
    best_word_distance = np.zeros(len(texts))
    min_excess = np.full(len(texts), np.inf)
    for (reference_lang, reference), word_distance in zip(
        references.items(), _word_distances(words, word_counts, [*references.values()])
    ):
        char_distance = jensen_shannon_distance(
            class_counts, reference.character_shares
        )
        word_excess = np.where(
            has_enough_words,
            _excess_distance(
                word_distance, rules.max_word_distance, rules.common_words, word_counts
            ),
            -1,
        )
        excess = np.maximum(
            compute_char_excess(char_distance, rules.max_character_distance),
            word_excess,
        )
        is_same_lang = (
            pc.equal(lang, reference_lang)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_closer = (excess < min_excess) & (is_same_lang | reference.is_plain_language)
        min_excess[is_closer], best_char_distance[is_closer] = (
            excess[is_closer],
            char_distance[is_closer],
        )
        best_word_distance[is_closer] = word_distance[is_closer]
    has_reference = min_excess < np.inf
    is_outlier = (
        np.where(
            has_reference,
            min_excess,
            compute_char_excess(best_char_distance, rules.max_prose_distance),
        )
        > 0
    )
    base_failed = rules.base_failed(stats)
    return {
        "n_words": stats.n_words,
        "word_chars": stats.word_chars,
        "n_symbols": stats.occurrences(SYMBOLS),
        "n_dup_lines": stats.n_dup_lines,
        "n_repeat_words": stats.n_repeat_words,
        "base_failed": base_failed,
        "kept": ~(base_failed | is_outlier),
        "character_distance": pa.array(best_char_distance, mask=~has_enough_chars),
        "word_distance": pa.array(
            best_word_distance, mask=~(has_enough_words & has_reference)
        ),
    }


def _verdict_column(
    docs_df: DataFrame,
    references: dict[str, LanguageReference] | None,
    rules: QualityRules,
) -> Column:
    references = fit_references(docs_df, rules) if references is None else references
    evaluate = partial(_evaluate_rules, references, rules)
    return apply_text_udf(
        evaluate, _VERDICT_SCHEMA, sanitized_text(), F.col("lang").cast("string")
    ).alias("verdict")


def apply_quality_rules(
    docs_df: DataFrame,
    references: dict[str, LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, counts (see ``TextStatistics``), ``base_failed``, ``kept`` and both distances per document.

    If ``references`` is omitted, they are fitted on the input documents. Null or empty text has no words and fails
    the base rules. If a text is too short for a comparison, that distance is null and cannot cause a rejection. A text
    with no applicable reference is compared only against ``PROSE_CHAR_DISTRIBUTION``. Ties between references go to
    the first. Duplicate rows are evaluated individually and get the same result.
    """
    return docs_df.select(
        document_id(), _verdict_column(docs_df, references, rules)
    ).select("doc_id", "verdict.*")


def drop_rejected(
    docs_df: DataFrame,
    references: dict[str, LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass ``apply_quality_rules``, with all their columns. No text is shuffled."""
    evaluated_df = docs_df.select(
        F.struct("*").alias("row"), _verdict_column(docs_df, references, rules)
    )
    return evaluated_df.filter("verdict.kept").select("row.*")
