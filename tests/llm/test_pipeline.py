import inspect
import itertools
import subprocess
import sys
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_df, values
from tillbridge.llm import (
    chaining,
    mixing,
    packing,
    queries,
    sketches,
    statistics,
    tokenizer,
    warc_format,
)
from tillbridge.sources.workspace import materialize

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "benchmark": "item_id BIGINT, text STRING",
}


def test_each_stage_consumes_previous_stage_output(spark):
    def make_text(*segments):
        return " ".join(
            word
            for seed, count in segments
            for word in (seed, *generate_words(seed, count), seed)
        )

    scenario_rows = [
        (1001, make_text(("original", 300)), "aa", "a"),
        (1002, make_text(("original", 300)) + " and more", "aa", "b"),
        (1003, make_text(("first", 100), ("shared", 60)), "aa", "b"),
        (1004, make_text(("second", 100), ("shared", 60), ("end", 20)), "aa", "b"),
        (1005, make_text(("shouted", 100)).upper(), "aa", "b"),
    ]
    clean_rows = [
        (2000 + i, make_text((f"plain{i}", 100)), "aa", "b") for i in range(20)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*scenario_rows, *clean_rows, *make_edge_case_rows()])
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_dtypes or name == "packing"
        results[name] = docs

    retained_ids = [13, 100, 1001, 1003, 1004, *range(2000, 2020)]
    assert values(results["quality_rules"], "doc_id") == sorted(
        [*retained_ids, 100, 1002]
    )
    assert (
        values(results["near_dedup"], "doc_id")
        == values(results["substring_dedup"], "doc_id")
        == retained_ids
    )
    deduped_text = make_text(("second", 100), ("end", 20))
    assert values(
        results["substring_dedup"].filter("doc_id = 1004"), "text", "n_chars"
    ) == [(deduped_text, len(deduped_text))]
    copy_counts = Counter(values(results["mixing"], "doc_id"))
    assert copy_counts[1001] == 3 and copy_counts[13] == 1
    assert (
        Counter(values(results["packing"].filter("piece = 0"), "doc_id")) == copy_counts
    )
    copies, shards, sequence_ids = zip(
        *values(
            results["packing"].filter("doc_id = 1001"), "copy", "shard", "sequence_id"
        )
    )
    assert copies == (0, 1, 2) and len(set(shards)) == len(set(sequence_ids)) == 3


@pytest.mark.parametrize("dealt_by", ["mixing", "packing"])
def test_each_packed_sequence_has_one_shard_and_no_duplicate_documents(spark, dealt_by):
    rows = [
        (
            doc_id,
            " ".join(generate_words(doc_id, 5 + doc_id % 40)),
            None,
            str(doc_id % 4),
        )
        for doc_id in range(400)
    ]
    config = mixing.MixConfig(
        {"0": 12, "1": 2, "2": 1, "3": 1}, shards=4, block_words=8
    )
    mixed_df = mixing.sample_sharded_mix(make_documents_df(spark, rows), config)
    tokenizer_path = tokenizer.get_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = packing.tokenize_and_split(
        mixed_df, tokenizer_path, capacity=64, carried=["shard", "copy"]
    )
    packed_df = materialize(
        packing.pack_shards(
            pieces_df, 4 if dealt_by == "packing" else None, capacity=64
        )
    )
    sequences = defaultdict(list)
    for sequence_id, *piece in values(
        packed_df, "sequence_id", "offset", "length", "shard", "doc_id"
    ):
        sequences[sequence_id].append(piece)
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths, shards, doc_ids in (
        zip(*sequence_pieces) for sequence_pieces in sequences.values()
    ):
        assert [*offsets, sum(lengths)] == [0, *itertools.accumulate(lengths)] and sum(
            lengths
        ) <= 64
        assert len(set(shards)) == 1 and len(set(doc_ids)) == len(doc_ids)
    key_cols = ["doc_id", "copy", "shard"][: 3 if dealt_by == "mixing" else 2]
    assert values(packed_df.filter("piece = 0"), *key_cols) == values(
        mixed_df, *key_cols
    )


@pytest.mark.parametrize("rows", [[], [{}, {}]], ids=["empty", "all null"])
def test_all_queries_handle_empty_and_all_null_tables(spark, tmp_path, rows):
    for table_name, schema in TABLE_SCHEMAS.items():
        make_df(spark, schema, rows).write.parquet(f"{tmp_path}/{table_name}.parquet")
    functions = (
        function for _, function in inspect.getmembers(queries, inspect.isfunction)
    )
    jobs = [
        job
        for job in functions
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    ]
    expected = {corpus_pipeline.run: 0} | dict.fromkeys(jobs, len(rows))
    expected |= {queries.nearest_neighbours: 0, queries.ranked_documents: 0}
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda job: len(job(spark, str(tmp_path)).collect()), expected
        )
        assert dict(zip(expected, row_counts)) == expected and len(expected) == 13


def test_executor_code_unpickles_without_package_installed():
    executor_callables = (
        chaining.align_chain,
        sketches.shingle_sets,
        statistics.TextStatistics,
        tokenizer.JsonTokenizer,
        warc_format.salvage,
    )
    unpickle_script = "import pickle, sys; sys.modules['tillbridge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_callables),
        check=True,
    )
