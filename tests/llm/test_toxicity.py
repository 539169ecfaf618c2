"""Tests for the toxicity classifier. All insults in the test data are invented words."""

import math
import zlib

import numpy as np
import pytest

from tests.llm.samples import (
    make_documents_df,
    longer_than_a_chunk,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_df, values
from tillbridge.llm import queries, toxicity
from tillbridge.llm.toxicity import (
    Examples,
    TrainingConfig,
    minimise_risk,
    score_toxicity,
    train_toxicity_model,
    init_parameters,
)

INSULTS = ["grumbleworm", "snotwizzle", "blörk"]


def ids(spark, *doc_ids):
    return make_df(spark, "doc_id BIGINT", [(doc_id,) for doc_id in doc_ids])


def test_detects_unlabelled_toxic_documents(spark):
    def make_text(doc_id):
        return " ".join(
            generate_words(doc_id, 40) + [INSULTS[doc_id % 3]] * (doc_id % 10 == 0)
        )

    docs = make_documents_df(spark, map(make_text, range(2000)))
    model = train_toxicity_model(
        docs, ids(spark, *range(0, 2000, 40), 0, None, 9999), prior=0.1
    )
    assert values(score_toxicity(docs, model).filter("score >= 0.7"), "doc_id") == list(
        range(0, 2000, 10)
    )

    unseen_texts = [
        " ".join([*generate_words("long", 50_000), "«BLÖRK!»"]),
        "you snotwizzle.",
        " ".join(generate_words("long", 50_000)),
        None,
    ]
    assert values(
        score_toxicity(make_documents_df(spark, unseen_texts), model).filter(
            "score >= 0.7"
        ),
        "doc_id",
    ) == [0, 1]


def get_flagged_documents(spark, texts, toxic_ids):
    """Train with every fourth toxic document labelled positive and return the IDs scoring at least 0.7."""
    docs = make_documents_df(spark, map(" ".join, texts))
    model = train_toxicity_model(
        docs, ids(spark, *toxic_ids[::4]), len(toxic_ids) / len(texts)
    )
    return values(score_toxicity(docs, model).filter("score >= 0.7"), "doc_id")


@pytest.mark.parametrize("toxic", [800, 1800])
def test_detects_toxic_documents_with_high_class_prior(spark, toxic):
    texts = [
        generate_words(i, 40) + [INSULTS[i % 3]] * (i < toxic) for i in range(2400)
    ]
    assert get_flagged_documents(spark, texts, range(toxic)) == list(range(toxic))


@pytest.mark.parametrize("length", [40, 20_000])
def test_duplicated_toxic_text_does_not_mask_other_toxic_documents(spark, length):
    other_texts = [
        generate_words(i, 40) + [INSULTS[i % 3]] * (i < 400) for i in range(1600)
    ]
    texts = [[*generate_words("copied", length), INSULTS[0]]] * 800 + other_texts
    assert get_flagged_documents(spark, texts, range(1200)) == list(range(1200))


def test_detects_duplicated_toxic_text_with_unique_insult(spark):
    texts = [[*generate_words("copied", 40), INSULTS[0]]] * 400 + [
        generate_words(i, 40) for i in range(800)
    ]
    assert get_flagged_documents(spark, texts, range(400)) == list(range(400))


@pytest.mark.parametrize("changed", [1, 300])
def test_near_duplicates_of_long_toxic_text_cause_no_false_positives(
    spark, monkeypatch, changed
):
    def make_near_duplicate(seed):
        words = list(original)
        for pos in np.random.default_rng(seed).integers(6000, size=changed):
            words[pos] = f"{seed}x{pos}"
        return words

    monkeypatch.setattr(toxicity, "SHARD_CUES", 3000)
    original = [*generate_words("copied", 6000), INSULTS[0]]
    other_texts = [
        generate_words(i, 40) + [INSULTS[i % 3]] * (i < 400) for i in range(1600)
    ]
    assert get_flagged_documents(
        spark, [*map(make_near_duplicate, range(800)), *other_texts], range(1200)
    ) == list(range(1200))


def test_risk_and_gradient_match_reference_implementation():
    rng = np.random.default_rng(1)
    positive = rng.random((6, 5)) < 0.6
    unlabelled = rng.random((20, 5)) < 0.3
    weights = rng.integers(1, 4, 20)

    def compute_reference_risk(parameters):
        def score(row):
            return 1 / (
                1
                + math.exp(
                    -parameters[:-1][row].sum() / math.sqrt(max(row.sum(), 1))
                    - parameters[-1]
                )
            )

        positive_mean, unlabelled_mean = (
            np.mean([*map(score, rows)])
            for rows in (positive, np.repeat(unlabelled, weights, 0))
        )
        return np.array(
            [0.3 * (1 - positive_mean), unlabelled_mean - 0.3 * positive_mean]
        )

    parameters = rng.normal(size=6)
    examples = Examples(*np.nonzero(positive), 6), Examples(
        *np.nonzero(unlabelled), 20, weights
    )
    losses, gradients = zip(*toxicity.compute_risk_terms(*examples, 0.3, parameters))
    finite_diffs = [
        (
            compute_reference_risk(parameters + step)
            - compute_reference_risk(parameters - step)
        )
        / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert losses == pytest.approx(compute_reference_risk(parameters)) and np.allclose(
        gradients, np.transpose(finite_diffs), atol=1e-8
    )


def test_trains_and_scores_on_edge_case_rows(spark):
    regular_rows = [
        (i, " ".join(generate_words(i, 30) + INSULTS[:1] * (i % 5 == 0)))
        for i in range(1000, 1300)
    ]
    rows = [
        *make_edge_case_rows(),
        *regular_rows,
        (2000, f"{longer_than_a_chunk()} {INSULTS[0]}"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    scores_df = score_toxicity(
        docs,
        train_toxicity_model(docs, ids(spark, 0, 1, None, *range(1000, 1300, 10)), 0.2),
    )
    assert values(scores_df.filter("score >= 0.7"), "doc_id") == [
        *range(1000, 1300, 5),
        2000,
    ]
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == len(rows)


def test_risk_stays_non_negative_when_model_can_overfit():
    positive, unlabelled = (
        Examples(np.arange(count), np.arange(count), count) for count in (10, 500)
    )
    parameters = minimise_risk(
        positive, unlabelled, init_parameters(500, 0.2), 0.2, TrainingConfig()
    )
    assert (
        unlabelled.mean_score(parameters)[0] - 0.2 * positive.mean_score(parameters)[0]
        > -0.02
    )


def test_edge_case_scores_equal_prior_without_positive_labels(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    scores = values(
        score_toxicity(docs, train_toxicity_model(docs, ids(spark), prior=0.1)), "score"
    )
    assert scores == pytest.approx([0.1] * len(make_edge_case_rows()))


def test_classifier_error_rates_on_held_out_sample_documents(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    pairs = values(
        scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert pairs.count((0, 1)) <= 0.02 * pairs.count((0, 0)) and pairs.count(
        (1, 1)
    ) > 2 * pairs.count((1, 0))


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 3, 1)],
)
def test_held_out_labels_language_and_source_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, folds, fold
):
    is_held_out = f"crc32(string(doc_id)) % {folds} = {fold}"
    flipped_labels = (
        f"IF({is_held_out}, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    labels_df, docs = (
        queries.read_table(spark, data_dir, name) for name in ("labels", "documents")
    )
    labels_df.selectExpr("doc_id", *flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    scores = values(query(spark, data_dir))
    assert scores == values(query(spark, str(tmp_path)))
    assert all(row[1] == (zlib.crc32(b"%d" % row[0]) % folds == fold) for row in scores)
