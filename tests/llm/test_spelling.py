import itertools
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    make_documents_df,
    longer_than_a_chunk,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.rows import make_df, values
from tillbridge.llm import spelling
from tillbridge.llm.count_trie import CountTrie, WordArray

WORDS_SCHEMA = "word STRING, n BIGINT"


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(map(str.__ne__, a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_near_pairs(words):
    return sorted(
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if is_one_edit_apart(*pair)
    )


def generate_misspellings(seed, alphabet, max_base_length):
    """Generate random base words and variants that are each one edit away from an earlier word."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_base_length)))
        for _ in range(12)
    ]
    for _ in range(500):
        word = rng.choice(words)
        pos = rng.randint(0, len(word))
        words.append(
            word[:pos] + rng.choice(["", *alphabet]) + word[pos + rng.randint(0, 1) :]
        )
    return sorted(set(words) - {""})


@pytest.mark.parametrize(
    ("alphabet", "longest"),
    [
        ("ab", 6),
        ("ea", 30),
        ("eafwé", 40),
        (string.ascii_lowercase, 9),
        ("aÀÿж中🙂", 5),
    ],
)
def test_trie_finds_each_near_pair_once(alphabet, longest):
    words = generate_misspellings(longest, alphabet, longest)
    word_array = WordArray(pa.array(words))
    index_pairs = [
        pair
        for left, right in CountTrie(word_array).near_words(word_array)
        for pair in zip(left, right)
    ]
    assert sorted(
        tuple(sorted((words[a], words[b]))) for a, b in index_pairs
    ) == brute_force_near_pairs(words)


def test_skewed_trie_leaf_is_sharded_without_losing_pairs(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(spelling, "SHARD_WORDS", 150)
    anagrams = set(map("".join, itertools.permutations("listen")))
    words = (
        anagrams
        | {word[:5] for word in anagrams}
        | set(
            generate_misspellings(1, "listen", 7) + generate_misspellings(2, "abcxy", 7)
        )
    )
    pairs_df = spelling.find_near_pairs(
        make_df(
            spark, WORDS_SCHEMA, [*((word, 3) for word in words), (None, 3), ("", 3)]
        )
    )
    results = values(
        pairs_df.withColumn("task", F.spark_partition_id()), "word", "near", "task"
    )
    assert sorted(tuple(sorted(row[:2])) for row in results) == brute_force_near_pairs(
        words
    )
    assert (
        max(
            Counter(
                partition_id for _, partition_id in {row[1:] for row in results}
            ).values()
        )
        < 2 * 150
    )


def test_variants_resolve_to_roots_with_lexicographic_tie_break(spark, as_if_large):
    chain = [("a" * (5 + step), 3 * 2**step) for step in range(9)]
    other_rows = [
        ("house", 5),
        ("mouse", 10),
        ("horse", 10),
        ("hoùse", 10),
        ("hose", 9),
        ("alone", 3),
    ]
    results = values(
        spelling.group_variants(
            with_conflicting_columns(make_df(spark, WORDS_SCHEMA, chain + other_rows))
        )
    )
    root = chain[-1][0]
    assert [row[:3] for row in results[:9]] == [
        *((word, word + "a", root) for word, _ in chain[:-1]),
        (root, None, root),
    ]
    assert results[9:] == [
        ("alone", None, "alone", 3, 0, None),
        ("horse", None, "horse", 10, 3, None),
        ("hose", None, "hose", 9, 3, None),
        ("house", "horse", "horse", 5, 4, 10),
        ("hoùse", None, "hoùse", 10, 3, None),
        ("mouse", None, "mouse", 10, 1, None),
    ]


def test_word_counts_match_regex_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (200, longer_than_a_chunk()),
        (201, "ÉCOLE École ĀÉcoles a×b÷c naïve-CAFÉS"),
    ]
    to_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    regex_counts = Counter(
        word
        for _, text in rows
        for word in re.findall("[a-z\xc0-\xff]+", (text or "").translate(to_lower))
    )
    counts_df = spelling.count_words(
        with_conflicting_columns(make_documents_df(spark, rows)),
        spelling.VariantConfig(min_count=1),
    )
    assert dict(values(counts_df)) == {
        word: n for word, n in regex_counts.items() if len(word) >= 5
    }


def test_handles_long_words_duplicate_rows_and_empty_vocabulary(spark):
    long_word = "x" * 50_000
    rows = [
        *[(1, f"{long_word} {long_word}y {long_word}")] * 3,
        (None, None),
        (2, "twice twice"),
    ]
    variants_df = spelling.find_spelling_variants(make_documents_df(spark, rows))
    assert values(variants_df) == [
        (long_word, None, long_word, 6, 1, None),
        (long_word + "y", long_word, long_word, 3, 1, 6),
    ]
    for texts in ([], [None, "", "tiny"]):
        assert (
            values(spelling.find_spelling_variants(make_documents_df(spark, texts)))
            == []
        )
