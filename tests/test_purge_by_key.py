"""Test that a purge rewrites only the affected ID ranges."""

from pathlib import Path

import pytest

from tests.costs import sum_byte_counters
from tests.rows import (
    INTAKE_SETTINGS,
    NOON,
    EXCHANGE_RATE_ROW,
    append_file,
    delivery,
    make_df,
    make_ledger_row,
    make_tables,
    order,
    values,
)
from tillbridge.plans.order_intake import LEDGER, QUOTE_LINES, QUOTES
from tillbridge.plans.order_lifecycle import read_booked_orders, run_lifecycle
from tillbridge.plans.order_upkeep import (
    PURGED_DOCS,
    PURGED_LOG,
    purge_orders,
    renew_copies,
)
from tillbridge.sources.key_ranges import Deletion
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.workspace import materialize

ROWS_TABLE = Table(
    "rows", "id BIGINT, kind BIGINT", key="id", bucketed=True, in_ranges=True
)


def orders(spark, *order_ids):
    return materialize(
        make_df(spark, "order_id BIGINT", [(order_id,) for order_id in order_ids])
    )


def test_purge_bytes_written_do_not_scale_with_table_size(spark, tmp_path):
    def materialize_with_schema(table_name, df):
        return materialize(
            df.unionByName(make_df(spark, table_name), allowMissingColumns=True)
        )

    def measure_purge_bytes(*order_ids):
        orders_df = orders(spark, *order_ids)
        bytes_before = sum_byte_counters(spark, "bytesWritten")
        purge_orders(log_df, docs_df, orders_df, out)
        return sum_byte_counters(spark, "bytesWritten") - bytes_before

    purge_bytes = []
    for size in (100_000, 1_000_000):
        out, ids_df = OutputFolder(spark, tmp_path / str(size)), spark.range(size)
        log_df = materialize_with_schema(
            "sync_log",
            ids_df.selectExpr("id", "3 AS kind", "id AS sale_id", "id AS quote_id"),
        )
        docs_df = materialize_with_schema(
            "trade_docs", ids_df.selectExpr("id AS doc_id", "'quote' AS doc_type")
        )
        intake_df = ids_df.coalesce(1).selectExpr(
            f"id + {size} AS order_id", f"id + {size} AS quote_id"
        )
        out.write_all(dict.fromkeys((QUOTES, QUOTE_LINES, LEDGER), intake_df))
        initial_copy_bytes = measure_purge_bytes()
        purge_bytes.append(measure_purge_bytes(7, size + 7))
        assert measure_purge_bytes(7) < initial_copy_bytes / 100
        tables = (PURGED_LOG, PURGED_DOCS, QUOTES, QUOTE_LINES, LEDGER)
        assert [out.read(table).count() for table in tables] == [size - 1] * 5
    assert purge_bytes[1] < 1.2 * purge_bytes[0]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_deletes_persist_across_compaction_aborted_commits_and_new_readers(
    spark, tmp_path, configure, broadcast_bytes
):
    def delete_rows(commit, *ids):
        Deletion(ROWS_TABLE, orders(spark, *ids), "kind = 0").apply(commit)

    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    out = OutputFolder(spark, tmp_path / "out", max_parts=1)
    deleted_ids = set()
    for part, ids in enumerate(
        [(0, 1, 44_000), (2, 50_000), (0, 4, 50_002, 100_000), (6,)]
    ):
        out.write(
            ROWS_TABLE,
            spark.range(50_000 * part, 50_000 * (part + 1)).selectExpr(
                "id", "id % 2 AS kind"
            ),
        )
        with out.commit() as commit:
            delete_rows(commit, *ids)
        out.consolidate(ROWS_TABLE)
        deleted_ids |= {row_id for row_id in ids if row_id % 2 == 0}
    with pytest.raises(InterruptedError), out.commit() as commit:
        delete_rows(commit, 8)
        raise InterruptedError

    expected = sorted(set(range(200_000)) - deleted_ids)
    assert (
        sorted(
            OutputFolder(spark, out.root).read(ROWS_TABLE).toArrow()["id"].to_pylist()
        )
        == expected
    )
    manifest = Path(out.write_manifest(ROWS_TABLE))
    manifest_df = spark.read.parquet(
        *(str(manifest.parent / name) for name in manifest.read_text().split())
    )
    assert sorted(manifest_df.toArrow()["id"].to_pylist()) == expected


def test_copies_load_new_rows_incrementally_and_updates_on_refresh(spark, out):
    log = [make_ledger_row(5, 7, 10), make_ledger_row(6, 8, 11)]
    docs = [(10, "quote"), (11, "quote"), (90, "sale")]
    purge_orders(
        make_df(spark, "sync_log", log),
        make_df(spark, "trade_docs", docs),
        orders(spark, 7),
        out,
    )
    log = make_df(
        spark, "sync_log", [*log, make_ledger_row(7, 9, 12), make_ledger_row(8, 10, 13)]
    )
    quotes = [(10, "quote"), (11, "quote", NOON), (12, "quote"), (13, "quote")]
    docs = make_df(spark, "trade_docs", [*quotes, (91, "sale")])
    remaining_log_df, remaining_docs_df = purge_orders(log, docs, orders(spark, 9), out)
    assert (values(remaining_log_df, "id"), values(remaining_docs_df, "doc_id")) == (
        [6, 8],
        [11, 13, 90, 91],
    )

    renew_copies(log, docs, out)
    remaining_log_df, remaining_docs_df = purge_orders(
        log, docs, orders(spark, 10), out
    )
    assert (
        values(remaining_log_df, "id"),
        values(remaining_docs_df, "doc_id", "issued_at"),
    ) == ([6], [(11, NOON), (91, None)])


def test_purges_late_back_office_ledger_row_for_cancelled_order(spark, tmp_path, out):
    tables = make_tables(spark, tmp_path / "tables", exchange_rates=[EXCHANGE_RATE_ROW])
    cancellation_df = make_df(
        spark, "webhook_deliveries", [delivery(1, order(7, status="cancelled"))]
    )
    run_lifecycle(cancellation_df, tables, INTAKE_SETTINGS, out, NOON)
    append_file(
        tables, "sync_log", [make_ledger_row(1, 7, None), make_ledger_row(2, 8, None)]
    )
    run_lifecycle(cancellation_df.limit(0), tables, INTAKE_SETTINGS, out, NOON)
    assert values(read_booked_orders(out), "order_id", "purged") == [
        (7, True),
        (8, False),
    ]


def test_refresh_rewrites_only_ranges_with_updated_deleted_or_late_rows(spark, out):
    def make_log(missing_id, updated_id):
        ids_df = spark.range(1_000_000).filter(f"id <> {missing_id}")
        df = ids_df.selectExpr(
            "id",
            "3 AS kind",
            "id AS sale_id",
            f"IF(id = {updated_id}, 5, 1) AS status_code",
        )
        return materialize(
            df.unionByName(make_df(spark, "sync_log"), allowMissingColumns=True)
        )

    def measure_refresh_bytes(log_df):
        bytes_before = sum_byte_counters(spark, "bytesWritten")
        renew_copies(log_df, make_df(spark, "trade_docs"), out)
        return sum_byte_counters(spark, "bytesWritten") - bytes_before

    initial_df = make_log(missing_id=9, updated_id=-1)
    updated_df = make_log(missing_id=600_000, updated_id=11)
    initial_copy_bytes = measure_refresh_bytes(initial_df)
    purge_orders(initial_df, make_df(spark, "trade_docs"), orders(spark, 7), out)
    assert measure_refresh_bytes(updated_df) < initial_copy_bytes / 10
    actual_df, expected_df = (
        df.select("id", "status_code")
        for df in (out.read(PURGED_LOG), updated_df.filter("id <> 7"))
    )
    assert (
        actual_df.count() == expected_df.count()
        and actual_df.exceptAll(expected_df).isEmpty()
    )
