import random
import string
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.samples import (
    assert_matches_sql,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.rows import make_df, values
from tillbridge.llm import linking, near_dedup, queries, queries_sql
from tillbridge.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillbridge.llm.sketches import may_be_similar, intersection_sizes
from tillbridge.operators import components


def shingles(text, width):
    words = words_of(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    component_labels = list(range(len(texts)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 100 * len(left & right) >= similarity.percent * len(
                left | right
            ):
                merged_labels = {component_labels[i], component_labels[j]}
                component_labels = [
                    min(merged_labels) if label in merged_labels else label
                    for label in component_labels
                ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_labels)
    ]


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return words


def test_intersection_sizes_match_set_intersections():
    rng = random.Random(1)
    left, right = (
        [sorted(rng.sample(range(60), rng.randint(1, 30))) for _ in range(num_rows)]
        for num_rows in (5, 7)
    )
    assert intersection_sizes(pa.array(left), pa.array(right)).tolist() == [
        [len({*a} & {*b}) for b in right] for a in left
    ]


def test_sketch_filter_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    similarity = SimilarityConfig()
    rng = random.Random(1)
    allowed_misses = [similarity.misses(sample_size) for sample_size in range(129)]
    for _ in range(200):
        hashes = [rng.getrandbits(62) for _ in range(1000)]
        full_sketch, *subset_sketches = (
            sorted(subset)[:64] for subset in (hashes, hashes[:800], hashes[:150])
        )
        assert may_be_similar(
            64, allowed_misses, pa.array([full_sketch]), pa.array(subset_sketches)
        ).tolist() == [[True, False]]


@pytest.mark.parametrize(
    ("similarity", "block"),
    [(SimilarityConfig(3, 85), 8), (SimilarityConfig(), linking.BLOCK_MEMBERS)],
)
def test_clusters_match_brute_force(
    spark, as_if_large, configure, monkeypatch, similarity, block
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", block)
    distinct_words = [f"w{i}" for i in range(104)]
    long_doc = generate_words("sliding", 600)
    edited_docs = [
        apply_random_edits(generate_words("crowd", 150), i, i % 6) for i in range(70)
    ]
    sliding_window_docs = [long_doc[start : start + 200] for start in range(0, 400, 12)]
    boilerplate_docs = [
        generate_words("footer", 100) + generate_words(i, 5 + i) for i in range(40)
    ]
    threshold_docs = [
        [f"{word}-{end}" for word in distinct_words[:stop]]
        for end in (83, 84, 86, 87)
        for stop in (end, 102, 104)
    ]
    short_docs = [
        ["A"],
        ["a"],
        ["a", "B"],
        ["a", "b"],
        ["É"],
        ["é"],
        ["a", "b", "c"],
        ["x"] * 9,
        ["x"] * 90,
        [],
        [],
    ]
    texts = [
        " ".join(words)
        for words in (
            *edited_docs,
            *sliding_window_docs,
            *boilerplate_docs,
            *threshold_docs,
            *short_docs,
        )
    ]
    random.Random(1).shuffle(texts)
    result_df = find_near_duplicates(
        make_documents_df(spark, texts).coalesce(2), similarity
    )
    assert values(result_df) == brute_force_near_duplicates(texts, similarity)


def test_clusters_are_not_split_when_edges_exceed_task_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    texts = [
        " ".join(apply_random_edits(generate_words(i % 3, 200), i, 1))
        for i in range(90)
    ]
    expected = brute_force_near_duplicates(texts, SimilarityConfig(3, 85))
    assert sum(is_kept for *_, is_kept in expected) == 3
    assert (
        values(
            find_near_duplicates(
                make_documents_df(spark, texts), SimilarityConfig(3, 85)
            )
        )
        == expected
    )


def test_large_cluster_uses_linear_comparisons_and_small_blocks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 20)
    log_path = tmp_path / "comparisons"

    def compare_and_count(left, right):
        with log_path.open("a") as file:
            print(len(left) * len(right), file=file)
        return intersection_sizes(left, right) > 0

    members_df = make_df(
        spark,
        "group BIGINT, key BIGINT, items ARRAY<BIGINT>",
        [(1, key, [7]) for key in range(2000)],
    )
    assert list(
        Counter(
            values(
                linking.find_linked_components(members_df, compare_and_count, 80),
                "component",
            )
        ).values()
    ) == [2000]
    comparison_counts = list(map(int, log_path.read_text().split()))
    assert max(comparison_counts) < 45**2 and sum(comparison_counts) < 2000 * 25


def test_comparisons_scale_linearly_for_pages_sharing_a_template(
    spark, monkeypatch, tmp_path
):
    def track_comparisons(func_name):
        compare = getattr(near_dedup, func_name)
        log_path = tmp_path / func_name

        def compare_and_count(*args):
            with log_path.open("a") as file:
                print(len(args[-2]) * len(args[-1]), file=file)
            return compare(*args)

        monkeypatch.setattr(near_dedup, func_name, compare_and_count)
        log_path.touch()
        return log_path

    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 50)
    log_paths = [track_comparisons("may_be_similar"), track_comparisons("are_similar")]
    template = generate_words("template", 160)
    pages = [template + generate_words(doc_id, 30) for doc_id in range(1900)]
    texts = [
        " ".join(words) for words in (*pages, *(page[:-1] for page in pages[:100]))
    ]
    actual = values(
        find_near_duplicates(make_documents_df(spark, texts)), "doc_id", "component_id"
    )
    assert actual == [(doc_id, doc_id % 1900) for doc_id in range(2000)]
    assert all(
        sum(map(int, log_path.read_text().split())) < 2000 * 60
        for log_path in log_paths
    )


def test_deduplicates_edge_case_rows_and_keeps_all_empty_texts(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(set(docs.collect()))


def test_sample_corpus_clusters_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), data_dir, queries_sql.NEAR_DUPLICATES
    )


def test_rejects_sketch_too_small_for_similarity_threshold():
    with pytest.raises(ValueError, match="larger sketch"):
        SimilarityConfig(percent=10)
