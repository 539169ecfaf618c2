import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    assert_matches_sql,
    make_documents_df,
    longer_than_a_chunk,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.rows import make_df, values
from tillbridge.llm import quality_classifier, queries, queries_sql
from tillbridge.llm.boosted_trees import BoostingParams, fit_forest
from tillbridge.llm.quality_rules import (
    apply_quality_rules,
    drop_rejected,
    fit_references,
    jensen_shannon_distance,
)
from tillbridge.llm.statistics import SYMBOLS, TextStatistics

RUSSIAN_LIKE = {
    "syllables": "да ну ти ло ру са ме".split(),
    "common": "и в не на я".split(),
}


def counted_by_hand(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a a a ", "a", "é#", " ", "\n", "\r"]), max_size=40
        ).map("".join),
        min_size=1,
    )
)
def test_text_statistics_match_python_reference(texts):
    stats = TextStatistics(pa.array(texts))
    columns = (
        stats.n_words,
        stats.word_chars,
        stats.occurrences(SYMBOLS),
        stats.n_dup_lines,
        stats.n_repeat_words,
    )
    assert list(zip(*columns)) == list(map(counted_by_hand, texts))
    assert stats.character_classes.sum(axis=1).tolist() == list(map(len, texts))


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [7, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_rejects_only_documents_matching_no_language_reference(spark):
    valid_rows = [(i, " ".join(generate_words(i, 30 + 9 * i)), "aa") for i in range(40)]
    valid_rows += [
        (100 + i, " ".join(generate_words(i, 200, **RUSSIAN_LIKE)), "bb")
        for i in range(12)
    ]
    valid_edge_rows = [
        (200, " ".join(generate_words("mislabelled", 200, **RUSSIAN_LIKE)), "aa"),
        (201, " ".join(generate_words("unlabelled", 200)), None),
        (
            202,
            " ".join(generate_words("rare language", 200, common=["xa", "xo"])),
            "cc",
        ),
        (
            203,
            " ".join(generate_words("too short to compare", 25, common=["xa", "xo"])),
            "aa",
        ),
    ]
    spam_rows = [
        (300, " ".join(generate_words("shouted", 200)).upper(), "aa"),
        (301, "$$$ ".join(generate_words("symbols", 200)), None),
        (
            302,
            " ".join(word for word in generate_words("keywords", 300) if len(word) > 3),
            "aa",
        ),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, valid_rows + valid_edge_rows + spam_rows)
    )
    references = fit_references(docs)
    assert references.keys() == {"aa", "bb", "cc"}
    assert set(references["bb"].words[:5]) == set(RUSSIAN_LIKE["common"])
    result_df = apply_quality_rules(docs, references)
    assert values(result_df.filter("NOT kept AND NOT base_failed"), "doc_id") == [
        300,
        301,
        302,
    ]
    assert sorted(drop_rejected(docs).collect()) == sorted(
        docs.filter("doc_id < 300").collect()
    )


def test_edge_case_rows_fall_back_to_default_prose_reference(spark):
    def build_expected_row(doc_id, text):
        counts = counted_by_hand(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        return (doc_id, *counts, failed, not failed, len(text or "") >= 100, None)

    rows = [*make_edge_case_rows(), (200, longer_than_a_chunk())]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    result_df = result_df.withColumn(
        "character_distance", result_df.character_distance.isNotNull()
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        build_expected_row(*row) for row in rows
    )


@pytest.mark.parametrize(
    ("rows", "lang"), [(9, "und"), (10, "und"), (100, "und"), (300, "aa")]
)
def test_spam_does_not_create_or_skew_language_references(spark, rows, lang):
    def make_spam_text(seed):
        return "$$$ ".join(generate_words(seed, 200)).upper()

    cjk_text = "\n".join(
        "".join(generate_words(line, 8, "山水日月木", "的，")) + "。"
        for line in range(30)
    )
    valid_rows = [(i, " ".join(generate_words(i, 200)), "aa") for i in range(200)]
    valid_rows += [
        (200, " ".join(generate_words("rare", 200, **RUSSIAN_LIKE)), "bb"),
        (201, cjk_text, "cc"),
    ]
    lang_tags = ["aa", None, "zz", *[lang] * rows]
    docs = make_documents_df(
        spark,
        valid_rows
        + [(1000 + i, make_spam_text(i), tag) for i, tag in enumerate(lang_tags)],
    )
    assert values(drop_rejected(docs), "doc_id") == list(range(202))


def test_references_and_distances_match_python_implementation(spark):
    def js_distance(p, q):
        p, q = (
            {key: count / sum(counts.values()) for key, count in counts.items()}
            for counts in (p, q)
        )
        terms = (
            (dist[key], p.get(key, 0) + q.get(key, 0))
            for dist in (p, q)
            for key in dist
            if dist[key]
        )
        return math.sqrt(
            sum(prob * math.log2(2 * prob / prob_sum) for prob, prob_sum in terms) / 2
        )

    def sum_normalized(histograms):
        return sum(
            (
                Counter({key: hist[key] / hist.total() for key in hist})
                for hist in histograms
            ),
            Counter(),
        )

    texts = [
        " ".join(
            generate_words(i, 60 + 20 * i, common=list("abcdefghijklmnopqrstuvwx"))
        )
        for i in range(30)
    ]
    class_counts = [Counter(map(str.isspace, text)) for text in texts]
    word_counts = [
        Counter(word if len(word) == 1 else "other" for word in text.split())
        for text in texts
    ]
    result_df = apply_quality_rules(
        make_documents_df(
            spark, [(doc_id, text, "aa") for doc_id, text in enumerate(texts)]
        )
    )
    for doc_id, *actual in values(
        result_df.filter("kept"), "doc_id", "character_distance", "word_distance"
    ):
        assert actual == pytest.approx(
            [
                js_distance(hists[doc_id], sum_normalized(hists))
                for hists in (class_counts, word_counts)
            ],
            abs=1e-4,
        )
    assert result_df.filter("kept").count() == len(texts)


def test_quality_rules_match_sql_and_sample_corpus_labels(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.BASE_QUALITY_COUNTS)
    labelled_df = result_df.filter("NOT base_failed").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = Counter(values(labelled_df, "quality", "kept"))
    assert (
        outcomes[1, False] <= 0.01 * outcomes[1, True]
        and outcomes[0, False] > 3 * outcomes[0, True]
    )


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    features = np.random.default_rng(1).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(
        features[:2000], labels[:2000].astype(float), BoostingParams(trees=20, depth=3)
    )
    assert (
        (forest.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.97

    def predict_by_traversal(row):
        margin = forest.base
        for feature, threshold, leaf in zip(
            forest.feature, forest.threshold, forest.leaf
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf[node - len(feature)]
        return 1 / (1 + math.exp(-margin))

    assert forest.probabilities(features[:50]) == pytest.approx(
        [predict_by_traversal(row) for row in features[:50]]
    )


def test_split_maximizes_gain_and_breaks_ties_by_feature_index():
    rng = np.random.default_rng(2)
    features = rng.integers(8, size=(400, 3))[:, [0, 1, 1, 2]].astype(float)
    labels = (features[:, 1] + rng.normal(size=400) > 4).astype(float)
    forest = fit_forest(features, labels, BoostingParams(trees=1, depth=1))
    prior = 1 / (1 + math.exp(-forest.base))

    def score_split(left):
        return sum(
            (prior - labels[mask]).sum() ** 2 / (mask.sum() * prior * (1 - prior) + 2)
            for mask in (left, ~left)
        )

    splits = [(feature, value) for feature in range(4) for value in range(8)]
    best_split = max(
        splits, key=lambda split: score_split(features[:, split[0]] <= split[1])
    )
    assert (
        forest.feature[0, 0],
        int(forest.threshold[0, 0]),
    ) == best_split and best_split[0] == 1


def test_scores_edge_case_rows_with_missing_conflicting_or_single_class_labels(spark):
    features_df = quality_classifier.extract_features(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    )

    def train_and_score(*labels, **options):
        model = quality_classifier.train_quality_model(
            features_df, make_df(spark, "doc_id BIGINT, label INT", labels), **options
        )
        return values(quality_classifier.score_quality(features_df, model), "score")

    assert train_and_score((1, None), (None, 1), (999, 1)) == [0.5] * len(
        make_edge_case_rows()
    )
    assert train_and_score((1, 0), (1, 1)) == [0.5] * len(make_edge_case_rows())
    assert all(
        0.5 < score < 1 for score in train_and_score((0, 1), (100, 1), max_rows=1)
    )


def test_classifier_accuracy_on_held_out_sample_documents(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    pairs = values(
        scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert sum(label == predicted for label, predicted in pairs) > 0.95 * len(pairs)
