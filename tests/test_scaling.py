"""Test operators for large or skewed tables against brute-force results, and check query plans."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_rows
from tests.costs import count_shuffled_rows
from tests.rows import make_df, make_tables, values
from tests.sql import assert_matches_sql
from tests.test_queries_match_sql import SQL_STATEMENTS
from tillbridge.cli import QUERIES
from tillbridge.functions.text import sku_sort_keys
from tillbridge.operators import components
from tillbridge.operators.keyed import (
    first_per_key,
    split_into_buckets,
    is_broadcastable,
    last_per_key,
    lookup_join,
    prune_by_keys,
    bloom_filter_join,
)
from tillbridge.operators.numbering import RowNumbering, number_rows
from tillbridge.sources.workspace import materialize


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    schema = "key STRING, a INT, b INT, value STRING"
    df = make_df(
        spark, schema, [(None, 1, 2, None), (None, 1, 1, "x"), ("k", 0, 0, "y")]
    )
    assert values(last_per_key(df, ["key"], ["a", "b"])) == [
        ("k", 0, 0, "y"),
        (None, 1, 2, None),
    ]
    assert values(first_per_key(df, ["key"], ["a", "b"], F.count("*"))) == [
        ("k", 0, 0, "y", 1),
        (None, 1, 1, "x", 2),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "id * 10 AS value")
    assert values(lookup_join(df, lookup_df, "key", ["id"], how)) == values(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_plain_join(spark, as_if_large, how):
    df = spark.range(9000).selectExpr("nullif(id, 14) AS key", "id")
    lookup_df = spark.range(0, 12_000, 7).selectExpr("id AS key", "id * 10 AS value")
    assert values(bloom_filter_join(df, lookup_df, "key", how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_balances_hot_and_null_keys_across_partitions(spark, as_if_large):
    skewed_df = spark.range(24_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    joined_df = lookup_join(
        skewed_df,
        spark.range(24_000).selectExpr("id AS key", "id AS value"),
        "key",
        ["id"],
    )
    partition_sizes = values(
        joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("value")
        ),
        "rows",
    )
    assert max(partition_sizes) < 1.2 * 24_000 / 8


def test_broadcasts_only_tables_known_to_be_small(spark, configure, capsys):
    small_df, large_df = (
        materialize(spark.range(0, num_rows, 1, 1).withColumnRenamed("id", "key"))
        for num_rows in (10, 50_000)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    assert (
        is_broadcastable(small_df)
        and not is_broadcastable(large_df)
        and not is_broadcastable(spark.createDataFrame([(1,)], "key BIGINT"))
    )
    assert "Broadcast" in get_query_plan(
        lookup_join(large_df, small_df, "key", ["key"]), capsys
    )
    assert "Broadcast" not in get_query_plan(
        lookup_join(large_df, large_df, "key", ["key"]), capsys
    )
    assert prune_by_keys(large_df, small_df).count() == 10
    assert prune_by_keys(large_df, large_df) is large_df


def test_skips_range_pruning_when_table_is_not_much_larger_than_key_set(
    spark, as_if_large
):
    df = spark.range(60_000)
    keys_df = spark.range(0, 60_000, 3)
    assert count_shuffled_rows(spark, lambda: prune_by_keys(df, keys_df)) <= 20_000
    assert values(prune_by_keys(df, keys_df), "id") == list(range(0, 60_000, 3))


def test_range_filters_exclude_only_gaps_that_reduce_io(spark, as_if_large, capsys):
    keys_df = spark.range(0, 30_000, 5).union(spark.range(900_000, 930_000, 5))
    pruned_df = prune_by_keys(spark.range(10**6), keys_df)
    assert set(re.findall(r"<= (\d+)", get_query_plan(pruned_df, capsys))) == {
        "29995",
        "929995",
    }
    assert values(pruned_df, "id") == values(keys_df, "id")


def test_each_bucket_spans_multiple_files_for_parallel_reads(spark, as_if_large):
    buckets = split_into_buckets(spark.range(3000), "id", 3)
    assert sorted(
        key for bucket_df in buckets for key in values(bucket_df, "id")
    ) == list(range(3000))
    assert all(
        len(values(bucket_df.select(F.input_file_name()).distinct())) > 1
        for bucket_df in buckets
    )


def test_row_numbers_are_contiguous_across_ranges(spark, as_if_large):
    skus = [str(number) for number in random.Random(1).sample(range(200_000), 3000)]
    numbered_df = number_rows(
        make_df(spark, "sku STRING", [(sku,) for sku in skus]),
        sku_sort_keys(),
        "place",
        after=2**40,
    )
    assert len(numbered_df.inputFiles()) > 1
    assert values(numbered_df, "place", "sku") == list(
        enumerate(sorted(skus, key=int), 2**40 + 1)
    )


def test_row_number_bounds_are_pushed_down_to_scan(spark, as_if_large, capsys):
    slice_df = RowNumbering(spark.range(0, 6000, 2), ["id"], "place").between(700, 1600)
    assert values(slice_df) == [
        (2 * row_number - 2, row_number) for row_number in range(700, 1601)
    ]
    slice_df.explain("formatted")
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(range_place.*LessThanOrEqual\(range_place",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize(
    "key",
    [
        "id * id - 9000000",
        "concat('o\\'\\\\é', id)",
        "timestamp_ntz '2024-06-05' + make_interval(0, 0, 0, 0, 0, 0, id)",
    ],
)
@pytest.mark.parametrize("count", [0, 300, 6000])
def test_prune_by_keys_returns_matching_rows(spark, configure, key, count):
    df = spark.range(50_000).selectExpr("id", f"{key} AS key")
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    keys_df = spark.range(0, 7 * count, 7).selectExpr(
        f"explode(array({key}, {key}, NULL)) AS key"
    )
    assert values(prune_by_keys(df, keys_df), "id") == list(range(0, 7 * count, 7))


@pytest.mark.parametrize("edges_per_task", [40, components.EDGES_PER_TASK])
def test_connected_components_match_brute_force(
    spark, as_if_large, configure, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    configure({"spark.sql.shuffle.partitions": "3"})
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    random_edges = [(rng.randint(-300, -1), rng.randint(-300, -1)) for _ in range(140)]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *chain_edges[:5],
        (2**62, -(2**62)),
        (5000, 5000),
    ]

    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected.update(dict.fromkeys(merged, merged))
    roots_df = components.connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges)
    )
    actual = [
        nodes
        for _, nodes in roots_df.groupBy("root").agg(F.collect_list("node")).collect()
    ]
    assert sorted(map(sorted, actual)) == sorted(
        sorted(nodes) for nodes in set(expected.values()) if len(nodes) > 1
    )


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory):
    return make_tables(
        spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=3)
    ).folder


@pytest.mark.parametrize(
    "name",
    [
        "acknowledge_changes",
        "change_capture",
        "duplicate_listing_groups",
        "ledger_integrity",
        "orphan_shop_products",
        "purge_orders",
        "quote_lines",
        "sync_progress",
        "upsert_ean",
    ],
)
def test_large_table_code_paths_match_reference_sql(
    spark, as_if_large, awkward_folder, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_folder), awkward_folder, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        "backfill_new_products",
        "backlog_summary",
        "catalog_drift",
        "hidden_stock_changes",
        "ledger_integrity",
        "missed_order_recovery",
        "order_stock_shortfall",
        "price_policy_conflicts",
        "product_patches",
        "quote_lines",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_windows_and_collect_list(
    spark, data_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, data_dir), capsys)
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop|Window|collect_list", plan
    )


def test_request_body_is_scanned_and_hashed_once(spark, data_dir, capsys):
    plan = get_query_plan(QUERIES["daily_web_takings"](spark, data_dir), capsys)
    assert len(re.findall(r"FileScan parquet \[[^]]*body", plan)) == 1
    assert plan.count("sha2(") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    QUERIES["capture_stock_changes"](spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(entity,stock)" in plan
    assert (
        "old_row:struct<stock:decimal(15,4)>,new_row:struct<stock:decimal(15,4)>"
        in plan
    )
