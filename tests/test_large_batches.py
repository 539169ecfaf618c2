"""Test 50,000-key batches against bucketed state: reads scale with batch size and history is never shuffled."""

import pytest
from pyspark.sql import functions as F

from tests.costs import count_shuffled_rows
from tests.rows import INTAKE_SETTINGS, NOON, delivery, make_df, order, values
from tillbridge.operators.keyed import prune_by_keys
from tillbridge.plans import order_intake
from tillbridge.sources import output
from tillbridge.sources.output import OutputFolder, Table, create_empty_df
from tillbridge.sources.workspace import materialize
from tillbridge.streaming import monitors

KEYS, NEW = 50_000, 10**7
SEEN_TABLE = Table("seen", "id BIGINT, value BIGINT", key="id", bucketed=True)
TIMESTAMP_EXPR = "TIMESTAMP_NTZ '2024-06-05' + make_dt_interval(0, 0, 0, 5 * id)"


def batch_ids(spark):
    """Return a batch of keys, half already in the history and half new."""
    return spark.range(KEYS // 2).union(spark.range(NEW, NEW + KEYS // 2))


def intake(spark, tables):
    deliveries = [delivery(key, order(key)) for key in values(batch_ids(spark), "id")]
    batch = materialize(make_df(spark, "webhook_deliveries", deliveries))
    return lambda out: order_intake.take_in_orders(
        batch, tables, INTAKE_SETTINGS, out, NOON
    )


def make_rates_job(spark, tables):
    batch = materialize(
        batch_ids(spark).selectExpr(
            "id AS request_id", "'a' AS ip", f"{TIMESTAMP_EXPR} AS window_start"
        )
    )
    return lambda out: monitors._RATE_COUNTER.add(batch, out)


def make_health_job(spark, tables):
    metric_exprs = "'a' AS outcome", "1L AS body_bytes", f"{TIMESTAMP_EXPR} AS last_at"
    batch = materialize(
        batch_ids(spark).selectExpr(
            "id AS request_id", f"{TIMESTAMP_EXPR} AS hour_start", *metric_exprs
        )
    )
    return lambda out: monitors._HEALTH_COUNTER.add(batch, out)


@pytest.fixture
def little_broadcast(spark, configure):
    # Hadoop's I/O counters do not include vectored reads.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "true")
    configure(
        {
            "parquet.hadoop.vectored.io.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "100k",
        }
    )


def test_sparse_key_lookup_does_not_shuffle_bucketed_table(
    spark, tmp_path, little_broadcast
):
    out = OutputFolder(spark, tmp_path / "it's out", max_parts=1)
    for start, end in (
        (0, 300_000),
        (300_000, 600_000),
        (600_000, 900_000),
        (900_000, 900_010),
    ):
        out.consolidate(SEEN_TABLE)
        out.write(
            SEEN_TABLE, spark.range(start, end).selectExpr("id", "id * 7 AS value")
        )
    keys = materialize(spark.range(3, 10**6, 20))
    actual = []
    agg_exprs = F.count("*"), F.sum(F.col("value") - 7 * F.col("id"))
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.extend(
                prune_by_keys(out.read(SEEN_TABLE), keys).agg(*agg_exprs).first()
            ),
        )
        < 7 * KEYS
    )
    assert (
        actual == [45_001, 0]
        and out.read(SEEN_TABLE).count() == 900_010
        and out.read_last(SEEN_TABLE).count() == 10
    )
    assert not spark.catalog.listTables()


def test_commit_versions_are_sequential_across_writers_without_listing_commits(
    spark, out, monkeypatch
):
    other_out = OutputFolder(spark, out.root)
    empty_df = create_empty_df(spark, SEEN_TABLE.schema)
    for writer in (out, other_out):
        writer.write(SEEN_TABLE, empty_df)
    listed_paths = []
    original_list_names = output.list_names
    monkeypatch.setattr(
        output,
        "list_names",
        lambda *args: listed_paths.append(args[1]) or original_list_names(*args),
    )
    for expected_version, writer in enumerate(
        (other_out, other_out, out, other_out), 3
    ):
        writer.write(SEEN_TABLE, empty_df)
        assert out.version(SEEN_TABLE) == expected_version
    assert not any(path.endswith("_commits") for path in listed_paths)
