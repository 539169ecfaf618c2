"""Test approximate queries against exact results."""

import bisect
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_rows
from tests.rows import make_df, make_tables, values
from tests.sql import run_sql
from tillbridge.functions.text import WHITE_SPACE
from tillbridge.operators import suggestions
from tillbridge.operators.suggestions import suggest_categories
from tillbridge.queries import catalog, catalog_sql, sync


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    return make_tables(
        spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=2)
    ).folder


def test_age_percentiles_are_within_rank_tolerance(spark, folder):
    _, log = run_sql(folder, "SELECT kind, changed_at, synced_at FROM sync_log")
    max_changed_at = max(changed_at for _, changed_at, _ in log)
    estimates = sync.backlog_age_percentiles(spark, folder).collect()
    assert sorted(row.kind for row in estimates) == [6, 8, 9, 10]
    for row in estimates:
        delays = (
            max_changed_at - changed_at
            for kind, changed_at, synced_at in log
            if kind == row.kind and not synced_at
        )
        ages = sorted(delay // timedelta(seconds=1) for delay in delays)
        assert (row.changes, row.max_age) == (len(ages), ages[-1])
        for quantile, age in {
            0.5: row.p50_age,
            0.9: row.p90_age,
            0.99: row.p99_age,
        }.items():
            assert age in ages
            assert bisect.bisect_right(ages, age) / len(ages) >= quantile - 0.005
            assert bisect.bisect_left(ages, age) / len(ages) <= quantile + 0.005


def test_distinct_sku_counts_are_within_five_percent(spark, folder):
    skus_by_day_and_kind = defaultdict(list)
    _, log = run_sql(
        folder,
        "SELECT changed_at::DATE, kind, item FROM sync_log WHERE kind IN (6, 8, 9)",
    )
    for day, kind, item in log:
        if (item or "").strip(WHITE_SPACE):
            skus_by_day_and_kind[day, kind].append(item)
    estimates = sync.distinct_changed_skus(spark, folder).collect()
    change_counts = {key: len(skus) for key, skus in skus_by_day_and_kind.items()}
    assert {
        (row.change_day, row.kind): row.changes for row in estimates
    } == change_counts
    for row in estimates:
        for days, estimate in {1: row.day_skus, 7: row.week_skus}.items():
            exact = len(
                {
                    sku
                    for offset in range(days)
                    for sku in skus_by_day_and_kind[
                        row.change_day - timedelta(offset), row.kind
                    ]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_suggestions_beat_majority_class_baseline_on_held_out_products(spark, data_dir):
    labels_sql = f"""SELECT category_id FROM ({catalog_sql.PRODUCT_DETAILS})
        WHERE category_id IS NOT NULL AND sku[-1] NOT IN ('0', '5')"""
    label_counts = Counter(label for (label,) in run_sql(data_dir, labels_sql)[1])
    predictions = catalog.suggest_categories(spark, data_dir).collect()
    assert all(
        row.suggested_category_id in label_counts and 0 <= row.confidence <= 1
        for row in predictions
    )

    held_out = [row for row in predictions if row.known_category_id is not None]
    model_correct = sum(
        row.suggested_category_id == row.known_category_id for row in held_out
    )
    baseline_correct = sum(
        row.known_category_id == label_counts.most_common(1)[0][0] for row in held_out
    )
    assert model_correct > 2 * baseline_correct


def test_suggestions_ignore_case_padding_and_held_out_labels(spark):
    def predict(*rows):
        details = make_df(spark, "sku STRING, name STRING, category_id BIGINT", rows)
        predictions = suggest_categories(
            details, held_out=F.col("sku").startswith("held")
        )
        return values(predictions, "sku", "suggested_category_id", "confidence")

    training_rows = [
        ("1", "Pan dulce", 4),
        ("2", "Pan integral", 4),
        ("3", "Jabón suave", 5),
    ]
    baseline = predict(
        *training_rows,
        ("held", "jabón dulce", 4),
        ("new", "pan", None),
        ("odd", "12", None),
        ("x", "\t", None),
    )
    assert [row[:2] for row in baseline] == [("held", 5), ("new", 4), ("odd", 4)]
    assert (
        predict(
            *training_rows,
            ("held", " JABÓN DULCE\xa0", 9),
            ("new", "PAN", None),
            ("odd", "12", None),
        )
        == baseline
    )
    assert predict(("held", "Pan", 4)) == [("held", None, None)]
    assert predict(("1", "12", -7), ("held", "Pan", 4)) == [("held", -7, 1)]


def test_hashing_feature_count_is_independent_of_category_count(spark, monkeypatch):
    feature_counts = []
    original_hashing_tf = suggestions.HashingTF
    monkeypatch.setattr(
        suggestions,
        "HashingTF",
        lambda **kwargs: feature_counts.append(kwargs["numFeatures"])
        or original_hashing_tf(**kwargs),
    )
    monkeypatch.setattr(suggestions, "Pipeline", lambda stages: 1 / 0)
    for num_categories in (3, 1100):
        with pytest.raises(ZeroDivisionError):
            suggest_categories(
                spark.range(num_categories).selectExpr(
                    "id AS sku", "'Pan' AS name", "id AS category_id"
                ),
                F.lit(False),
            )
    assert feature_counts == [suggestions.WORD_BUCKETS] * 2
