import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    assert_matches_sql,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from tests.rows import values
from tillbridge.llm import queries, queries_sql
from tillbridge.llm.apportionment import allocate_capped_shares, sainte_lague
from tillbridge.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_quotas,
    cycle_weights,
    sample_mix,
    sample_sharded_mix,
)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=6).filter(any), st.integers(0, 60)
)
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
            )
        ] += 1
    assert sainte_lague(list(map(Fraction, votes)), seats) == allocated


def test_redistributes_excess_until_no_share_exceeds_cap():
    assert allocate_capped_shares(1000, [5, 2, 1, 2, 0], [30, 300, 3000, 3000, 9]) == [
        30,
        300,
        Fraction(670, 3),
        Fraction(1340, 3),
        0,
    ]
    assert allocate_capped_shares(1000, [1, 1], [0, 10]) == [0, 10]


def test_shard_quotas_are_proportional_to_mix_weights():
    source_sizes = {"b": 10**12, None: 10**12, "B": 2 * 10**12, "é": 0}
    block_words = 2048
    quotas = plan_quotas(
        source_sizes,
        MixConfig(cycle_weights(5, 2, 1), shards=7, block_words=block_words),
    )
    for source, weight in {"B": 5, "b": 2, "é": 0, None: 5}.items():
        target, shard_quotas = quotas[source]
        assert target == pytest.approx(4 * 10**12 * weight / 12)
        assert all(
            abs(num_blocks - target / block_words / 7) < 2
            for num_blocks in shard_quotas
        )


def test_whole_document_sampling_meets_targets_regardless_of_partitioning(
    spark, as_if_large, configure
):
    rng = random.Random(1)
    sources = (
        ["hot"] * 1500 + ["mid"] * 400 + [None] * 90 + ["tiny"] * 10 + ["unwanted"] * 20
    )
    rows = [
        (doc_id, "w " * rng.randint(1, 40), None, source)
        for doc_id, source in enumerate(sources)
    ]
    docs = make_documents_df(spark, rows)
    config = MixConfig(
        {"hot": 10, "mid": 8, None: 1, "tiny": 5}, shards=4, block_words=3
    )
    mixed_rows = values(mix_sources(docs, config))

    words_per_source = Counter()
    copy_counts = defaultdict(set)
    targets = {}
    words_per_shard = Counter()
    for source, (_, doc_words, _, target, sampled_words, shards) in zip(
        sources, mixed_rows
    ):
        words_per_source[source], targets[source] = (
            words_per_source[source] + sampled_words,
            target,
        )
        copy_counts[source].add(sampled_words / doc_words)
        for shard in shards:
            words_per_shard[source, shard] += doc_words
    assert copy_counts == {
        "hot": {0, 1},
        "mid": {2, 3},
        None: {1, 2},
        "tiny": {3},
        "unwanted": {0},
    }
    assert all(
        abs(words_per_source[source] - target) <= 25
        for source, target in targets.items()
    )
    assert all(
        abs(sampled_words - targets[source] / 4) <= 45
        for (source, _), sampled_words in words_per_shard.items()
    )

    assert values(mix_sources(docs, replace(config, seed=1))) != mixed_rows
    configure({"spark.sql.shuffle.partitions": "3"})
    assert values(sample_mix(docs.repartition(5), config), "doc_id") == [
        row[0] for row in mixed_rows for _ in row[5]
    ]


def test_single_source_samples_each_non_blank_edge_case_row_once(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    expected = Counter(row for row in docs.collect() if words_of(row.text))
    assert (
        Counter(sample_mix(docs, MixConfig(cycle_weights(1), block_words=1)).collect())
        == expected
    )


def test_sample_corpus_sizes_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.source_mix(spark, data_dir), data_dir, queries_sql.SOURCE_SIZES
    )


def test_truncates_last_document_to_quota_and_assigns_shards_to_copies(spark):
    docs = make_documents_df(
        spark, [(1, " a\tb\n c  d e ", None, "small"), (2, "w " * 19, None, "large")]
    )
    config = MixConfig(
        {"small": 13, "large": 11}, shards=3, block_words=1, cut_last=True
    )
    assert values(mix_sources(docs, config), "taken") == [11, 13]
    assert values(
        sample_sharded_mix(docs.selectExpr("*", "9 AS shard"), config),
        "doc_id",
        "copy",
        "shard",
        "text",
    ) == [
        (1, 0, 0, " a\tb\n c  d e "),
        (1, 1, 1, " a\tb\n c  d e "),
        (1, 2, 2, " a\tb\n c"),
        (2, 0, 1, " ".join("w" * 11)),
    ]


def test_smallest_sample_corpus_meets_targets_within_tolerance(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    mixed_df = queries.source_mix(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    totals = values(mixed_df.groupBy("source", "target").sum("taken"))
    assert all(
        sampled_words == pytest.approx(target, rel=0.02)
        for _, target, sampled_words in totals
    )
