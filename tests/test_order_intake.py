import json
import shutil
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.rows import (
    INTAKE_SETTINGS,
    NOON,
    EXCHANGE_RATE_ROW,
    SAMPLE_SECRET,
    append_file,
    time_at,
    call,
    delivery,
    make_df,
    make_ledger_row,
    make_tables,
    order,
    sign,
    values,
)
from tillbridge.operators.orders import validate_requests
from tillbridge.operators.webhooks import classify_requests
from tillbridge.plans import order_intake
from tillbridge.plans.order_intake import (
    LEDGER,
    QUARANTINE,
    QUOTE_LINES,
    QUOTES,
    REJECTS,
    UNREADABLE_LINES,
)
from tillbridge.sources.output import Commit

# Synthetic customer and order data.
SAMPLE_ORDER = order(
    501,
    total="33.30",
    billing={"first_name": "ANA", "last_name": "PRUEBA", "company": ""},
    meta_data=[
        {"key": "_billing_ruc", "value": "20000000001"},
        {"key": "billing_comprobante", "value": "Boleta"},
        {"key": "billing_dni", "value": "0000001"},
        {"key": "billing_dni", "value": "0000002"},
    ],
    line_items=[
        {"sku": "11", "quantity": 2, "price": 4.3, "total": "99.00"},
        {"sku": "12", "quantity": 3, "price": 3.333333},
        {"sku": "11", "quantity": 0.5, "price": 9.39},
    ],
    shipping_lines=[
        {"method_title": "Recogida en LOCAL", "total": "0.00"},
        {"method_title": "Reparto", "total": "10.00"},
        {"method_title": "recogidalocal", "total": "0"},
    ],
)


@pytest.fixture
def tables(spark, tmp_path):
    return make_tables(
        spark,
        tmp_path / "tables",
        exchange_rates=[
            EXCHANGE_RATE_ROW,
            {"rate_date": NOON, "official": None},
            {"rate_date": time_at(-86_400), "official": 9},
        ],
        trade_docs=[
            {"doc_id": 40, "doc_type": "quote"},
            {"doc_id": 90, "doc_type": "sale"},
        ],
        sync_log=[
            make_ledger_row(1, 100, 40),
            {"id": 2, "kind": 1, "changed_at": NOON, "sale_id": 7},
        ],
        unit_prices=[
            ("11", "BLS", 2, 1),
            ("11", "CJA  ", 1, 9),
            ("11", None, 1, 9),
            ("0", "KG", 1, 1),
        ],
    )


def run_intake(tables, out, *deliveries, settings=INTAKE_SETTINGS):
    order_intake.take_in_orders(
        make_df(out.spark, "webhook_deliveries", deliveries),
        tables,
        settings,
        out,
        NOON,
    )


def test_classifies_requests_by_first_matching_rule(spark):
    form_kwargs = {
        "content_type": "application/x-www-form-urlencoded; charset=UTF-8",
        "headers": None,
    }
    cases = [
        (delivery(1, None), "empty"),
        (delivery(2, "v=2&webhook_id=07&webhook_id=8", **form_kwargs), "ping"),
        (delivery(3, "a=1", **form_kwargs), "not_json"),
        (delivery(4, order(1), content_type=None), "not_json"),
        (delivery(5, order(1), headers={}), "bad_signature"),
        (
            delivery(
                6, order(1) + " ", headers={"x-wc-webhook-signature": sign(order(1))}
            ),
            "bad_signature",
        ),
        (delivery(7, order(1)[:-1]), "bad_json"),
        (delivery(8, "[]"), "bad_json"),
        (
            delivery(9, "{}", content_type=" Application/JSON ; charset=UTF-8"),
            "accepted",
        ),
    ]
    deliveries_df = make_df(
        spark, "webhook_deliveries", [request for request, _ in cases]
    )
    expected = [(request["request_id"], outcome) for request, outcome in cases]
    classified_df = classify_requests(deliveries_df, SAMPLE_SECRET)
    assert values(classified_df, "request_id", "outcome") == expected
    assert (
        values(
            validate_requests(deliveries_df, INTAKE_SETTINGS), "request_id", "outcome"
        )
        == expected
    )
    assert values(classified_df.filter("ping_id IS NOT NULL"), "ping_id") == ["07"]


def test_missing_secret_raises(spark):
    with pytest.raises(ValueError, match="secret"):
        classify_requests(make_df(spark, "webhook_deliveries"), "")


def test_query_plans_do_not_leak_secret(tables, capsys):
    validate_requests(tables.read("webhook_deliveries"), INTAKE_SETTINGS).explain(
        "extended"
    )
    plans = capsys.readouterr().out.lower()
    assert SAMPLE_SECRET not in plans
    for pad in (0, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in SAMPLE_SECRET.encode()).hex() not in plans


def test_intake_writes_quote_header_lines_and_ledger_row(tables, out):
    run_intake(tables, out, delivery(1, SAMPLE_ORDER))

    (header,) = out.read(QUOTES).collect()
    assert header.asDict() == {
        "quote_id": 41,
        "issued_at": datetime(2024, 6, 5, 23, 36, 48),
        "processed_at": datetime(2024, 6, 5, 23, 36, 48),
        "store": "01",
        "customer": "10001",
        "net": Decimal("28.22"),
        "tax": Decimal("5.08"),
        "gross": Decimal("33.30"),
        "tax_rate": 18,
        "currency": "S",
        "fx_rate": Decimal("3.75"),
        "note": "VENTA ECOMMERCE - TIPO:Boleta - RUC:  - RazonSocial:  - DNI: 0000001 - NOMBRES: ANA PRUEBA",
        "payment_code": "01",
        "clerk": INTAKE_SETTINGS.clerk,
        "status": " ",
        "terms_code": "00",
        "invoice_name": INTAKE_SETTINGS.invoice_name,
        "invoice_id": "0",
    }
    lines_df = out.read(QUOTE_LINES)
    assert values(
        lines_df, "line_no", "sku", "unit", "quantity", "amount", "status"
    ) == [
        (1, "11", "CJA", 2, Decimal("8.60"), " "),
        (2, "12", "UND", 3, Decimal("10.00"), " "),
        (3, "11", "CJA", Decimal("0.5"), Decimal("4.70"), " "),
        (4, "0", "UND", 1, Decimal("10.00"), ""),
        (5, "0", "UND", 1, 0, ""),
    ]
    common_predicate = "quote_id = 41 AND store = '01' AND tax_rate = 18 AND out_quantity = quantity AND out_unit = unit"
    assert lines_df.filter(common_predicate).count() == 5
    assert values(out.read(LEDGER)) == [(501, 41, 2, NOON, 3, 1, 3)]


def test_intake_applies_settings_to_quote(tables, out):
    settings = replace(
        INTAKE_SETTINGS,
        store="07",
        customer="9",
        tax_rate=Decimal(11),
        shipping_sku="55",
        time_zone="Asia/Tokyo",
    )
    run_intake(tables, out, delivery(1, SAMPLE_ORDER), settings=settings)
    assert values(out.read(QUOTES), "store", "customer", "net", "issued_at") == [
        ("07", "9", 30, datetime(2024, 6, 5, 9, 36, 48))
    ]
    assert values(
        out.read(QUOTE_LINES).filter("line_no = 4"), "sku", "store", "tax_rate"
    ) == [("55", "07", 11)]


def test_intake_stores_orders_and_reject_reasons_idempotently(tables, out):
    deliveries = [
        delivery(1, order(7, total="1.00"), headers={}),
        delivery(2, order(7, total="12abc")),
        delivery(4, order(7, total="3.00"), received_at=time_at(3)),
        delivery(3, order(7, total="2.00", status="cancelled")),
        delivery(3, order(7, total="2.00", status="cancelled")),
        delivery(5, order(100)),
        delivery(6, order(8, line_items=[])),
        delivery(7, order("8")),
        delivery(8, order(8, date_created="2024-06-31T10:15:00")),
        delivery(9, order(6, status="draft")),
        delivery(10, "webhook_id=3", content_type="application/x-www-form-urlencoded"),
    ]
    for _ in range(2):
        run_intake(tables, out, *deliveries)
        stored_df = order_intake.read_stored_orders(out)
        assert values(
            stored_df, "order_id", "quote_id", "request_id", "status_code"
        ) == [(6, 41, 9, None), (7, 42, 3, 5)]
        assert values(
            out.read(REJECTS), "request_id", "stage", "reason", "order_id"
        ) == [
            (1, "webhook", "bad_signature", None),
            (2, "order", "bad_total", 7),
            (4, "order", "duplicate", 7),
            (5, "order", "duplicate", 100),
            (6, "order", "no_items", 8),
            (7, "order", "no_id", None),
            (8, "order", "bad_date", 8),
        ]

    run_intake(tables, out, delivery(11, order(1)), delivery(12, order(6)))
    assert values(out.read(LEDGER), "order_id", "quote_id") == [
        (1, 43),
        (6, 41),
        (7, 42),
    ]


def test_rejected_order_is_stored_once_exchange_rate_is_available(spark, tmp_path, out):
    tables = make_tables(spark, tmp_path / "tables")
    deliveries = [delivery(1, order(7)), delivery(2, order(7))]
    run_intake(tables, out, *deliveries)
    assert values(out.read(REJECTS), "request_id", "reason") == [
        (1, "no_rate"),
        (2, "duplicate"),
    ]
    assert out.read(QUOTES).isEmpty()

    append_file(tables, "exchange_rates", [{"rate_date": NOON}])
    run_intake(tables, out, *deliveries)
    assert values(
        order_intake.read_stored_orders(out), "order_id", "quote_id", "fx_rate"
    ) == [(7, 1, None)]


def test_order_write_is_atomic(tables, out, monkeypatch):
    original_save = Commit._save

    def fail_on_quote_lines(commit, table, df):
        if table == QUOTE_LINES:
            raise OSError("disk full")
        original_save(commit, table, df)

    with monkeypatch.context() as patched:
        patched.setattr(Commit, "_save", fail_on_quote_lines)
        with pytest.raises(OSError, match="disk full"):
            run_intake(tables, out, delivery(1, order(7)))
    assert not any(map(out.has, (QUOTES, QUOTE_LINES, LEDGER)))

    run_intake(tables, out, delivery(1, order(7)))
    assert [out.read(table).count() for table in (QUOTES, QUOTE_LINES, LEDGER)] == [
        1,
        1,
        1,
    ]


def test_order_recovered_from_api_page_is_stored_exactly_once(spark, tables, out):
    append_file(
        tables,
        "shop_calls",
        [
            call(
                1,
                "orders",
                f"[{SAMPLE_ORDER},{order(100)},{order(7)},{order(8, total='')}]",
            )
        ],
    )
    deliveries_df = make_df(
        spark,
        "webhook_deliveries",
        [delivery(1, SAMPLE_ORDER, headers={}), delivery(2, order(7))],
    )
    for _ in range(2):
        order_intake.store_missed_orders(
            deliveries_df, tables, INTAKE_SETTINGS, out, NOON
        )
    run_intake(tables, out, delivery(3, SAMPLE_ORDER))

    (stored_order,) = order_intake.read_stored_orders(out).collect()
    assert (
        stored_order.order_id,
        stored_order.quote_id,
        stored_order.request_id,
        stored_order.net,
    ) == (501, 41, None, Decimal("28.22"))
    assert "DNI: 0000001" in stored_order.note
    assert out.read(QUOTE_LINES).count() == 5
    assert values(out.read(REJECTS), "request_id", "reason") == [(3, "duplicate")]


def test_quarantine_is_partitioned_by_stage_and_idempotent(spark, tables, out):
    unsigned_delivery = delivery(
        1, "🌵" * 150, headers={}, received_at=time_at(0.000001)
    )
    deliveries_df = make_df(
        spark,
        "webhook_deliveries",
        [unsigned_delivery, delivery(2, order(100)), delivery(3, order(7))],
    )
    for _ in range(2):
        order_intake.quarantine_rejects(deliveries_df, tables, INTAKE_SETTINGS, out)
    assert values(out.read(QUARANTINE), "request_id", "rejected_at", "excerpt") == [
        (1, time_at(0.000001), "🌵" * 100),
        (2, time_at(2), None),
    ]
    (folder,) = out.paths(QUARANTINE)
    records_by_partition = {
        file.parent.name: json.loads(file.read_text())
        for file in Path(folder).glob("*/*.json")
    }
    assert {
        partition: record["reason"]
        for partition, record in records_by_partition.items()
    } == {
        "stage=webhook": "bad_signature",
        "stage=order": "duplicate",
    }


def test_load_requests_preserves_bodies_and_records_malformed_lines(tmp_path, out):
    bodies = ['{"a": "ñ🌵"}\r\n\t\x02\\', "", None]
    lines = [
        json.dumps(delivery(request_id, body), default=datetime.isoformat)
        for request_id, body in enumerate(bodies)
    ]
    malformed_lines = [lines[0][:-9], '{"ip":"192.0.2.1"}']
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "a.jsonl").write_text("\n".join([*lines, "", *malformed_lines]))
    shutil.copy(landing_dir / "a.jsonl", landing_dir / "again.jsonl")

    requests_df = order_intake.load_requests(str(landing_dir), out)
    assert values(
        requests_df, "request_id", "received_at", "body", "signature", "topic"
    ) == [
        (request_id, time_at(request_id), body, sign(body or ""), None)
        for request_id, body in enumerate(bodies)
    ]
    assert values(out.read(UNREADABLE_LINES), "line") == sorted(malformed_lines * 2)
