import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.rows import values
from tillbridge.llm import queries
from tillbridge.llm.chaining import SeedRun, find_collinear_chains, extend, winnow
from tillbridge.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)


def make_unique_words(prefix, count=30):
    return [f"{prefix}-{i}" for i in range(count)]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 9), max_size=12), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_winnow_selects_minimum_hash_per_window_within_each_text(texts, window_size):
    hashes = [value for text in texts for value in text]
    remaining = [len(text) - pos for text in texts for pos in range(len(text))]
    windows = [
        range(start, start + window_size)
        for start, count in enumerate(remaining)
        if count >= window_size
    ]
    expected = {
        pos
        for window in windows
        for pos in window
        if hashes[pos] == min(hashes[i] for i in window)
    }
    assert (
        set(winnow(np.array(hashes, np.uint64), np.array(remaining), window_size))
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 200), st.integers(0, 500), st.integers(0, 30)),
        min_size=1,
        max_size=7,
    )
)
def test_first_collinear_chain_has_highest_score(run_specs):
    runs = []
    for x_gap, y, span in run_specs:
        runs.append(
            SeedRun(x_gap + (runs[-1].x + runs[-1].span if runs else 0), y, span)
        )

    def score_chain(chain):
        gaps = [
            (b.x - a.x - a.span, b.y - a.y - a.span)
            for a, b in itertools.pairwise(chain)
        ]
        return (
            sum(run.span + 12 for run in chain) - 0.05 * sum(map(sum, gaps))
            if all(y > 0 for _, y in gaps)
            else -1
        )

    chains = find_collinear_chains(runs, 12)
    candidates = (
        chain
        for size in range(1, len(runs) + 1)
        for chain in itertools.combinations(runs, size)
    )
    assert score_chain(chains[0]) == pytest.approx(max(map(score_chain, candidates)))
    assert sorted(itertools.chain(*chains)) == runs


def test_alignment_extends_across_edits_and_ends_at_best_score():
    a = list(range(60))
    b = [*a[:10], -1, *a[11:25], -2, -3, *a[25:40], *a[41:50], -4, 51, -5, -6]
    assert extend(a, b, 0, 0, edit_cost=5) == (50, 51, 4)


def test_keeps_exact_and_fuzzy_duplicate_passages_only_in_first_document(
    spark, as_if_large
):
    passage = generate_words("passage", 50)
    long_passage = generate_words("long", 200)
    halves = (generate_words("one half", 40), generate_words("other half", 40))
    fuzzy_copy = [
        *long_passage[:30],
        "changed",
        *long_passage[31:70],
        "two",
        "more",
        *long_passage[70:110],
        *make_unique_words("gap", 12),
        *long_passage[122:],
    ]
    texts = [
        [
            *make_unique_words("a"),
            *passage,
            *make_unique_words("b"),
            *long_passage,
            *make_unique_words("c"),
            *halves[0],
            *make_unique_words("d"),
            *["la"] * 150,
        ],
        [
            *make_unique_words("e"),
            *halves[1],
            *make_unique_words("f", 60),
            *make_unique_words("f", 60),
        ],
        [*make_unique_words("g"), *passage, *make_unique_words("h"), *passage],
        [*make_unique_words("i"), *fuzzy_copy, *make_unique_words("j")],
        [*make_unique_words("k"), *passage[:49], *make_unique_words("l")],
        [*long_passage[100:], *make_unique_words("m"), *long_passage[:100]],
        [*make_unique_words("n"), *halves[0], *halves[1], *make_unique_words("o")],
        random.Random(1).sample(long_passage, len(long_passage)),
        [*make_unique_words("p"), *["la"] * 150, *make_unique_words("q")],
        [*make_unique_words("chorus") * 9, *make_unique_words("r", 5)],
        [*make_unique_words("chorus") * 9, *make_unique_words("r", 5)],
    ]
    remaining_words = {
        2: make_unique_words("g") + make_unique_words("h"),
        3: make_unique_words("i") + make_unique_words("j"),
        5: make_unique_words("m"),
        6: make_unique_words("n") + make_unique_words("o"),
        8: make_unique_words("p") + make_unique_words("q"),
    }
    remaining_words[10] = []
    results = sorted(
        find_repeated_passages(make_documents_df(spark, map(" ".join, texts))).collect()
    )
    assert [row.text for row in results] == [
        " ".join(remaining_words.get(i, text)) for i, text in enumerate(texts)
    ]
    assert [row.removed_words for row in results] == [
        0,
        0,
        100,
        202,
        0,
        200,
        80,
        0,
        150,
        0,
        275,
    ]
    assert list(map(tuple, results[3].passages)) == [(30, 232, 0, 110, 310, 15)]
    assert [span.source_doc_id for span in results[6].passages] == [0, 1]


def test_deduplicates_common_passage_across_partitions(spark, as_if_large):
    passage = " ".join(generate_words("everywhere", 51))
    texts = [f"é{i}\n{passage}\n\t{i}🙂  end{i}\n" for i in range(900)]
    result_df = find_repeated_passages(make_documents_df(spark, texts).repartition(7))
    expected = [(i, f"é{i}\n{i}🙂  end{i}\n") for i in range(1, 900)]
    assert values(result_df, "doc_id", "text") == [(0, texts[0]), *expected]


def test_preserves_edge_case_rows_except_exact_duplicates(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    assert Counter(remove_repeated_passages(docs).collect()) == Counter(
        set(docs.collect())
    )


def test_removes_all_exact_repeats_and_no_unrelated_text_from_sample_corpus(
    spark, data_dir
):
    rows_by_id = {
        row.doc_id: row for row in queries.repeated_passages(spark, data_dir).collect()
    }
    seen_by_width = {50: set(), 12: set()}
    for doc_id, text in values(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        words, repeated = words_of(text), {}
        for width, seen in seen_by_width.items():
            ngram_hashes = [
                hash(tuple(words[start : start + width]))
                for start in range(len(words) - width + 1)
            ]
            starts = [
                start
                for start, ngram_hash in enumerate(ngram_hashes)
                if ngram_hash in seen
            ]
            repeated[width] = {
                pos for start in starts for pos in range(start, start + width)
            }
            seen.update(ngram_hashes)
        removed = {
            pos
            for span in rows_by_id[doc_id].passages
            for pos in range(span.start, span.end)
        }
        assert repeated[50] <= removed and (repeated[12] or not removed)
        assert words_of(rows_by_id[doc_id].text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def test_removes_exact_repeat_despite_earlier_partial_matches(spark, as_if_large):
    texts, expected = [], []
    for case in range(12):
        passage = generate_words(f"quoted {case}", 51)
        # In odd-numbered cases, every seed of the passage first occurs in one of the two short quotes.
        quotes = [passage[:49], passage[2:] if case % 2 else []]
        for words in (*quotes, passage, passage):
            texts.append(
                [
                    *make_unique_words(f"before{len(texts)}"),
                    *words,
                    *make_unique_words(f"after{len(texts)}"),
                ]
            )
        expected.append((51, " ".join(texts[-1][:30] + texts[-1][81:])))
    results = sorted(
        find_repeated_passages(make_documents_df(spark, map(" ".join, texts))).collect()
    )
    assert [(row.removed_words, row.text) for row in results[3::4]] == expected
    assert not any(
        row.removed_words for row in results[0::4] + results[1::4] + results[2::8]
    )
    assert all(
        list(map(tuple, row.passages)) == [(30, 81, row.doc_id - 1, 30, 81, 0)]
        for row in results[3::8]
    )


def test_removes_all_exact_repeats_in_overlapping_quotes_and_periodic_texts(spark):
    rng = random.Random(5)
    originals = [generate_words(f"origin {i}", 75) for i in range(30)]
    texts = [
        ["la"] * 55,
        ["la"] * 400,
        make_unique_words("verse", 7) * 9,
        make_unique_words("verse", 7) * 60,
    ]
    for i in range(300):
        length = rng.randint(40, 49 if i < 60 else 60)
        start = rng.randint(0, 75 - length)
        texts.append(
            [
                *make_unique_words(f"a{i}", rng.randint(0, 3)),
                *rng.choice(originals)[start : start + length],
            ]
        )
    seen = set()
    for words, row in zip(
        texts,
        sorted(
            find_repeated_passages(
                make_documents_df(spark, map(" ".join, texts))
            ).collect()
        ),
    ):
        ngrams = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        repeated = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(50)
        }
        assert repeated <= {
            pos for span in row.passages for pos in range(span.start, span.end)
        }
        for span in row.passages:
            source = texts[span.source_doc_id][span.source_start : span.source_end]
            assert span.source_doc_id < row.doc_id and (
                span.edits or source == words[span.start : span.end]
            )
        seen.update(ngrams)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, word_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (word_a != word_b))
            )
    return row[-1]


def test_removes_most_passages_with_90_percent_edit_similarity(spark):
    rng, texts = random.Random(1), []
    for case in range(120):
        passage = generate_words(f"passage {case}", 100)
        fuzzy_copy = list(passage)
        for pos in (
            range(95, 0, -10)
            if case % 2
            else sorted(rng.sample(range(100), 10), reverse=True)
        ):
            fuzzy_copy[pos : pos + 1] = rng.choice(
                [[], [f"new{pos}"], [f"new{pos}", fuzzy_copy[pos]]]
            )
        assert edit_distance(passage, fuzzy_copy) <= 10
        texts += [
            [
                *make_unique_words(f"{case}{side}"),
                *words,
                *make_unique_words(f"{side}{case}"),
            ]
            for side, words in zip("ab", (passage, fuzzy_copy))
        ]
    result_df = find_repeated_passages(make_documents_df(spark, map(" ".join, texts)))
    removed_counts = [
        count for _, count in values(result_df, "doc_id", "removed_words")
    ]
    assert not any(removed_counts[::2])
    assert all(
        sum(count >= 50 for count in counts) >= 0.9 * 60
        for counts in (removed_counts[1::4], removed_counts[3::4])
    )
