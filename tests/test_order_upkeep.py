import sqlite3
import sys
from contextlib import closing
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.rows import (
    INTAKE_SETTINGS,
    NOON,
    EXCHANGE_RATE_ROW,
    append_file,
    time_at,
    delivery,
    make_df,
    make_ledger_row,
    make_tables,
    order,
    values,
)
from tillbridge.cli import main
from tillbridge.plans import order_upkeep
from tillbridge.plans.order_intake import (
    LEDGER,
    QUOTE_LINES,
    QUOTES,
    read_stored_orders,
    take_in_orders,
)
from tillbridge.plans.order_upkeep import MERGED_LEDGER
from tillbridge.settings import ServiceSettings
from tillbridge.sources.database import Database, TargetTable
from tillbridge.sources.output import OutputFolder
from tillbridge.streaming.service import run_service


def test_merge_ledger_keeps_first_entry_per_order(spark, out):
    log_df = make_df(
        spark,
        "sync_log",
        [
            make_ledger_row(2, 7, 11),
            make_ledger_row(1, 7, None),
            make_ledger_row(3, None, 12),
        ],
    )
    new_entries_df = make_df(
        spark, MERGED_LEDGER.schema, [(7, 20, 5, NOON), (8, 21, 2, NOON)]
    )
    assert values(order_upkeep.merge_ledger(log_df, new_entries_df, out)) == [
        (7, None, None, time_at(1), False),
        (8, 21, 2, NOON, True),
    ]
    second_merge_df = order_upkeep.merge_ledger(
        log_df, make_df(spark, MERGED_LEDGER.schema, [(8, 99, 4, time_at(9))]), out
    )
    assert values(second_merge_df) == [
        (7, None, None, time_at(1), False),
        (8, 21, 2, NOON, False),
    ]


def test_purge_deletes_ledger_rows_and_quotes_but_keeps_sales_with_same_id(spark, out):
    pos_sale = {"id": 5, "kind": 1, "changed_at": NOON, "sale_id": 7}
    ledger_rows = [
        make_ledger_row(1, 7, 10),
        make_ledger_row(2, 7, None),
        make_ledger_row(3, 8, 10),
        make_ledger_row(4, None, 11),
    ]
    log_df = make_df(
        spark,
        "sync_log",
        [*ledger_rows, pos_sale, {"id": 6, "changed_at": NOON, "sale_id": 7}],
    )
    docs_df = make_df(
        spark, "trade_docs", [(10, "quote"), (10, "sale"), (11, "quote"), (7, "quote")]
    )
    orders_df = make_df(spark, "order_id BIGINT", [(7,), (7,), (None,), (99,)])
    for _ in range(2):
        log_df, docs_df = order_upkeep.purge_orders(log_df, docs_df, orders_df, out)
        assert values(log_df, "id") == [3, 4, 5, 6]
        assert values(docs_df, "doc_id", "doc_type") == [
            (7, "quote"),
            (10, "sale"),
            (11, "quote"),
        ]


def test_purged_order_is_not_reingested_and_its_quote_id_is_not_reused(
    spark, tmp_path, out
):
    tables = make_tables(spark, tmp_path / "tables", exchange_rates=[EXCHANGE_RATE_ROW])
    deliveries = [delivery(1, order(6)), delivery(2, order(7))]
    take_in_orders(
        make_df(spark, "webhook_deliveries", deliveries),
        tables,
        INTAKE_SETTINGS,
        out,
        NOON,
    )
    order_upkeep.purge_orders(
        tables.read("sync_log"),
        tables.read("trade_docs"),
        make_df(spark, "order_id BIGINT", [(7,)]),
        out,
    )
    assert [
        values(out.read(table), "quote_id") for table in (QUOTES, QUOTE_LINES, LEDGER)
    ] == [[1]] * 3

    take_in_orders(
        make_df(spark, "webhook_deliveries", [*deliveries, delivery(3, order(8))]),
        tables,
        INTAKE_SETTINGS,
        out,
        NOON,
    )
    assert values(read_stored_orders(out), "order_id", "quote_id") == [(6, 1), (8, 3)]


class SqliteBackOffice:
    """SQLite test double for the back-office database. Its ledger table uses different column names."""

    def __init__(self, path, out):
        self.path = path = str(path)
        self.run(
            f"CREATE TABLE quotes (quote_id INTEGER PRIMARY KEY, {', '.join(out.read(QUOTES).columns[1:])})"
        )
        self.run(
            f"CREATE TABLE quote_lines ({', '.join(out.read(QUOTE_LINES).columns)})"
        )
        self.run(
            "CREATE TABLE log (sale_id, quote_id, status_code, kind, UNIQUE (sale_id, kind))"
        )

        def connect():
            sqlite3.register_adapter(Decimal, str)
            sqlite3.register_adapter(datetime, datetime.isoformat)
            return sqlite3.connect(path, timeout=60)

        self.database = Database(
            connect,
            ledger=TargetTable("log", {"order_id": "sale_id", "recorded_at": None}),
        )

    def run(self, sql):
        with closing(sqlite3.connect(self.path)) as connection, connection:
            return connection.execute(sql).fetchall()


def test_publish_uses_one_transaction_per_order_and_is_idempotent(
    spark, tmp_path, out, monkeypatch
):
    items = [
        {"sku": "1", "quantity": 1, "price": 2},
        {"sku": "x'); --", "quantity": 1, "price": 3},
    ]
    deliveries_df = make_df(
        spark,
        "webhook_deliveries",
        [delivery(1, order(7)), delivery(2, order(8, line_items=items))],
    )
    take_in_orders(
        deliveries_df,
        make_tables(spark, tmp_path / "tables", exchange_rates=[EXCHANGE_RATE_ROW]),
        INTAKE_SETTINGS,
        out,
        NOON,
    )
    back_office = SqliteBackOffice(tmp_path / "office.sqlite", out)
    back_office.run("INSERT INTO log VALUES (7, NULL, NULL, 1)")
    back_office.run(
        "CREATE TRIGGER outage BEFORE INSERT ON log WHEN new.sale_id = 8 BEGIN SELECT RAISE(FAIL, 'down'); END"
    )

    first_attempt_df = order_upkeep.publish_quotes(back_office.database, out)
    assert values(first_attempt_df) == [
        (7, 1, 1, "published", None),
        (8, 2, None, "failed", "IntegrityError: down"),
    ]
    assert back_office.run(
        "SELECT quote_id FROM quotes UNION ALL SELECT quote_id FROM quote_lines"
    ) == [(1,), (1,)]

    back_office.run("DROP TRIGGER outage")
    monkeypatch.setitem(
        sys.modules, "back_office", SimpleNamespace(LIVE=back_office.database)
    )
    main(["publish", "--output", out.root, "--database", "back_office:LIVE"])
    assert values(out.read_last(order_upkeep.PUBLICATIONS), "order_id", "outcome") == [
        (8, "published")
    ]

    rerun_df = back_office.database.publish(
        out.read(QUOTES), out.read(QUOTE_LINES), out.read(LEDGER)
    )
    assert values(rerun_df, "database_quote_id", "outcome") == [
        (1, "already_there"),
        (2, "already_there"),
    ]
    assert back_office.run(
        "SELECT quote_id, sku, amount FROM quote_lines ORDER BY quote_id, line_no"
    ) == [
        (1, "1", "11.80"),
        (2, "1", "2.00"),
        (2, "x'); --", "3.00"),
    ]
    assert back_office.run("SELECT * FROM log WHERE kind = 3 ORDER BY 1") == [
        (7, 1, 2, 3),
        (8, 2, 2, 3),
    ]


@pytest.mark.parametrize("last_id_query", [None, "SELECT last_insert_rowid()"])
def test_publish_handles_id_collision_without_modifying_existing_quote(
    spark, tmp_path, out, last_id_query
):
    tables = make_tables(
        spark,
        tmp_path / "tables",
        exchange_rates=[EXCHANGE_RATE_ROW],
        webhook_deliveries=[delivery(1, order(7))],
    )
    take_in_orders(
        tables.read("webhook_deliveries"), tables, INTAKE_SETTINGS, out, NOON
    )
    back_office = SqliteBackOffice(tmp_path / "office.sqlite", out)
    back_office.run("INSERT INTO quotes (quote_id, clerk) VALUES (1, 'ANA')")

    outcomes_df = order_upkeep.publish_quotes(
        replace(back_office.database, last_id_query=last_id_query), out
    )
    assert values(outcomes_df) == [(7, 1, 2, "published", None)]
    assert back_office.run("SELECT quote_id, clerk FROM quotes") == [
        (1, "ANA"),
        (2, "WEB"),
    ]
    assert back_office.run(
        "SELECT quote_id FROM quote_lines UNION ALL SELECT quote_id FROM log"
    ) == [(2,), (2,)]


def test_service_publishes_each_batch_without_resubmitting_orders(spark, tmp_path):
    out = OutputFolder(spark, tmp_path / "out", max_parts=1)
    tables = make_tables(spark, tmp_path / "tables", exchange_rates=[EXCHANGE_RATE_ROW])
    append_file(tables, "webhook_deliveries", [delivery(1, order(8))])
    append_file(
        tables, "webhook_deliveries", [delivery(2, order(8)), delivery(3, order(7))]
    )
    back_office = SqliteBackOffice(tmp_path / "office.sqlite", out)

    delivery_stream = tables.stream("webhook_deliveries", 1)
    settings = ServiceSettings(INTAKE_SETTINGS, sync_enabled=False)
    run_service(
        delivery_stream,
        None,
        tables,
        None,
        settings,
        out,
        keep_running=False,
        database=back_office.database,
    )
    assert back_office.run("SELECT sale_id, quote_id FROM log ORDER BY 2") == [
        (8, 1),
        (7, 2),
    ]
    assert values(out.read(order_upkeep.PUBLICATIONS), "outcome") == ["published"] * 2


def test_target_table_rejects_unsafe_sql_identifiers():
    with pytest.raises(ValueError, match="plain SQL name"):
        TargetTable("quotes; DROP TABLE quotes")
    with pytest.raises(ValueError, match="plain SQL name"):
        TargetTable("quotes", {"note": "note) --"})
