from decimal import Decimal

from tests.rows import (
    INTAKE_SETTINGS,
    NOON,
    EXCHANGE_RATE_ROW,
    time_at,
    delivery,
    make_df,
    make_ledger_row,
    make_tables,
    order,
    values,
)
from tillbridge.cli import main
from tillbridge.plans.order_intake import (
    LEDGER,
    QUOTE_LINES,
    QUOTES,
    REJECTS,
    read_stored_orders,
)
from tillbridge.plans.order_lifecycle import read_booked_orders, run_lifecycle
from tillbridge.plans.order_upkeep import PURGED_DOCS, PURGED_LOG


def test_cancelled_orders_are_purged_from_both_ledgers_and_restored_only_by_newer_request(
    spark, tmp_path, out
):
    initial_orders = [
        order(1, status="refunded"),
        order(3),
        order(4),
        order(4, status="cancelled"),
        order(5, status="failed"),
    ]
    tables = make_tables(
        spark,
        tmp_path / "tables",
        exchange_rates=[EXCHANGE_RATE_ROW],
        sync_log=[
            make_ledger_row(1, 1, 10),
            make_ledger_row(2, 1, 14),
            make_ledger_row(3, 2, 10),
            make_ledger_row(4, 2, 9),
        ],
        trade_docs=[
            {"doc_id": 9, "doc_type": "quote", "gross": 5, "doc_lines": [{}, {}]},
            (10, "quote"),
            (10, "sale"),
        ],
        webhook_deliveries=[
            delivery(request_id, body)
            for request_id, body in enumerate(initial_orders, 1)
        ],
    )
    for _ in range(2):
        main(["lifecycle", "--tables", tables.folder, "--output", out.root])
        assert values(read_booked_orders(out)) == [
            (1, "back_office", True, 0, 0, 0, 0),
            (2, "back_office", False, 2, 1, 2, 5),
            (3, "intake", False, 1, 1, 1, Decimal("11.80")),
            (4, "intake", True, 0, 0, 0, 0),
            (5, "intake", True, 0, 0, 0, 0),
        ]
        assert [
            values(out.read(table), "quote_id")
            for table in (QUOTES, QUOTE_LINES, LEDGER)
        ] == [[11]] * 3
        assert values(out.read(REJECTS), "request_id") == [1, 4]

    # Order 5's request arrives late: intake has not seen it, but it predates the request that triggered the purge.
    new_deliveries = [
        delivery(6, order(1)),
        delivery(7, order(4)),
        delivery(8, order(5), received_at=time_at(0)),
    ]
    run_lifecycle(
        make_df(spark, "webhook_deliveries", new_deliveries),
        tables,
        INTAKE_SETTINGS,
        out,
        NOON,
    )
    assert values(read_stored_orders(out), "order_id", "quote_id", "request_id") == [
        (1, 14, 6),
        (3, 11, 2),
        (4, 15, 7),
    ]
    assert values(read_booked_orders(out).filter("purged"), "order_id") == [5]
    assert values(out.read(PURGED_LOG), "id") == [3, 4]
    assert values(out.read(PURGED_DOCS), "doc_id", "doc_type") == [
        (9, "quote"),
        (10, "sale"),
    ]
