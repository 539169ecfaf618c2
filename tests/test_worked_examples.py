"""Test reports on small synthetic datasets against hand-calculated results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.rows import (
    NOON,
    time_at,
    call,
    make_change,
    delivery,
    make_df,
    image,
    make_ledger_row,
    make_tables,
    order,
    make_stock_change,
    values,
)
from tillbridge.cli import QUERIES
from tillbridge.operators import reports

SIGNATURE_HEADER = "x-wc-webhook-signature"


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **rows: QUERIES[name](
        spark, make_tables(spark, tmp_path / name, **rows).folder
    )


def test_signature_results_are_aggregated_per_sender(query):
    invalid_delivery = delivery(4, "{}", headers={SIGNATURE_HEADER: "AAAA"})
    deliveries = [
        delivery(1, "any text", content_type="text/plain"),
        delivery(2, "{}", headers={}),
        delivery(3, "{}", headers={SIGNATURE_HEADER: ""}),
        invalid_delivery,
        invalid_delivery,
        delivery(5, "{} ", headers=delivery(0, "{}")["headers"]),
        delivery(6, "{}", ip="192.0.2.2"),
        delivery(7, "", ip="192.0.2.3"),
    ]
    assert values(query("verify_signatures", webhook_deliveries=deliveries)) == [
        ("192.0.2.1", 5, 1, 2, 2, time_at(4), time_at(5)),
        ("192.0.2.2", 1, 1, 0, 0, None, None),
    ]


def test_product_listing_keeps_latest_record_without_merging_fields(query):
    categories = [
        {"id": 7, "name": "Food"},
        {"id": None, "name": "?"},
        {"id": 3, "name": "Bread"},
    ]
    pages = [
        call(
            1,
            "products",
            [
                {"id": 1, "name": "Old", "sku": "5", "price": "1.00"},
                {"id": 2, "sku": "5"},
            ],
        ),
        call(
            2,
            "products",
            [
                {"id": 1, "name": "First"},
                {"id": 1, "name": " Last", "categories": categories},
                {"sku": "9"},
            ],
        ),
        call(3, "products", '[{"id":1,"name":"Cut'),
    ]
    listing_df = query("shop_product_listing", shop_calls=pages)
    assert values(listing_df, "remote_id", "name", "sku", "price", "category_ids") == [
        (1, " Last", None, None, "7,3"),
        (2, None, "5", None, ""),
    ]


def test_customer_and_webhook_listings_flatten_addresses_and_hooks(query):
    pages = [
        call(
            1,
            "customers",
            [
                {
                    "id": 4,
                    "email": "Ana@example.com ",
                    "billing": {"city": "Lima"},
                    "shipping": None,
                }
            ],
        ),
        call(
            2,
            "webhooks",
            [
                {"id": 4, "status": "active", "hooks": ["old"]},
                {"id": 5, "status": "disabled"},
            ],
        ),
        call(3, "webhooks", [{"id": 4, "status": "paused", "hooks": ["b", None, "a"]}]),
    ]
    (customer,) = query("shop_customer_listing", shop_calls=pages).collect()
    assert (customer.email, customer.billing_city, customer.shipping) == (
        "Ana@example.com ",
        "Lima",
        None,
    )
    assert json.loads(customer.billing)["city"] == "Lima"
    webhooks_df = query("shop_webhook_listing", shop_calls=pages)
    assert values(webhooks_df, "webhook_id", "status", "hooks") == [
        (4, "paused", "b,a"),
        (5, "disabled", ""),
    ]


def test_only_ledger_rows_mark_orders_as_synced(query):
    page = call(
        1, "orders", [{"id": 7, "line_items": [{}, {}], "total": "x"}, {"id": 8}]
    )
    log = [
        make_ledger_row(1, 7, 1),
        make_ledger_row(2, 7, 2),
        make_ledger_row(3, 8, 3, kind=1),
        make_ledger_row(4, 9, 4),
    ]
    status_df = query("order_sync_status", shop_calls=[page], sync_log=log)
    assert values(status_df, "order_id", "synced", "total", "item_count") == [
        (7, True, "x", 2),
        (8, False, None, 0),
    ]


def test_every_pending_change_is_routed(query):
    log = [
        make_stock_change(1, "1", 9),
        make_stock_change(2, "1", 6),
        make_stock_change(3, "1", 9, store="02"),
        make_change(4, 9, "1", {"precio": 2}),
        make_change(5, 9, "1", "{bad"),
        make_change(6, 9, "2", {"precio": 2}),
        make_stock_change(7, "2", 1),
        make_stock_change(8, " ", 1),
        make_stock_change(9, "1", 1, synced_at=NOON),
        make_change(10, 10, "1", {}),
    ]
    shop_products = [
        {"id": 12, "sku": "1"},
        {"id": 11, "sku": "1", "stock_quantity": 5, "regular_price": 2},
    ]
    assert values(
        query("route_actions", sync_log=log, shop_products=shop_products)
    ) == [
        (1, "superseded", None),
        (2, "update", 11),
        (3, "noop", 11),
        (4, "noop", 11),
        (5, "rejected", None),
        (6, "create", None),
        (7, "after_create", None),
        (8, "rejected", None),
    ]


def test_each_inserted_sale_is_captured_once(query):
    sale = {"gross": -1}
    sale_insert = image(1, "sale", "007", None, sale)
    ignored_images = [
        image(4, "sale", "8", sale, sale),
        image(5, "sale", "8", sale, None),
        image(6, "stock", "8", None, sale),
    ]
    images = [
        sale_insert,
        sale_insert,
        image(2, "sale", "7 ", None, sale),
        image(3, "sale", "1" * 19, None, sale),
        *ignored_images,
    ]
    captured_df = query("capture_sale_inserts", row_images=images)
    assert values(captured_df) == [
        (1, 1, time_at(1), 7),
        (2, 1, time_at(2), None),
        (3, 1, time_at(3), None),
    ]


def test_latest_changes_are_ranked_by_timestamp_and_include_ties(query):
    older_changes = [
        make_stock_change(log_id, str(log_id), 1, changed_at=time_at(-log_id))
        for log_id in range(100, 160)
    ]
    log = [
        make_stock_change(1, "9", 1, changed_at=time_at(50)),
        make_stock_change(2, "9", 1),
        make_change(3, 10, "9", changed_at=time_at(50), synced_at=NOON),
        make_stock_change(4, "10", 1, changed_at=time_at(50)),
        make_stock_change(5, "11", 1, changed_at=time_at(99), synced_at=NOON),
    ]
    expected = [
        (1, 2),
        (3, 2),
        (4, 1),
        *((log_id, log_id - 97) for log_id in range(100, 148)),
    ]
    assert (
        values(
            query("latest_change_per_item", sync_log=log + older_changes),
            "id",
            "item_rank",
        )
        == expected
    )


def test_next_batch_is_selected_after_compacting_entire_log(query):
    log = [
        make_stock_change(1, "1", 1, op="C"),
        make_stock_change(2, "1", 1),
        make_stock_change(3, "2", 1, op=None),
        make_stock_change(4, "", 1),
        *(make_stock_change(log_id, str(log_id), 1) for log_id in range(100, 250)),
        make_stock_change(900, "1", 1, store="02"),
    ]
    assert values(query("next_change_batch", sync_log=log), "row_no", "id") == list(
        enumerate([1, 4, *range(100, 198)], 1)
    )


def test_batch_can_be_accepted_with_partial_failures(query):
    request = json.dumps({"create": [{}], "update": [{}, {}]})
    calls = [
        call(
            1,
            "products/batch",
            {"update": [{"id": 1}, {"id": 2, "error": {"code": "x"}}]},
            request=request,
        ),
        call(
            2,
            "products/batch",
            {"create": [{"id": 1}]},
            request=request,
            run_id="2024-06-05",
        ),
        call(
            3,
            "products/batch",
            "<html>",
            request='{"create":[],"update":[{}]}',
            run_id="2024-06-05",
        ),
        call(4, "products/batch", {}, request=request[:-1]),
    ]
    assert values(query("check_batch_results", shop_calls=calls)) == [
        (1, "create", 1, 0, 0, False, False),
        (1, "update", 2, 2, 1, True, False),
        (2, "create", 1, 1, 0, True, True),
        (2, "update", 2, 0, 0, True, False),
        (3, "update", 1, 0, 0, False, False),
    ]


def test_latest_products_respects_limit(spark, query):
    products = [(str(sku),) for sku in range(8000, 10_100)]
    assert values(query("latest_products", products=products), "row_no", "sku") == [
        (row_no, str(10_100 - row_no)) for row_no in range(1, 251)
    ]
    assert (
        reports.latest_products(make_df(spark, "products", products), 2000).count()
        == 2000
    )


def test_cutoff_applies_to_recent_sales_but_not_recent_quotes(query):
    cutoff = datetime(2023, 11, 30, 8)
    documents = [
        {
            "doc_id": doc_id,
            "doc_type": doc_type,
            "store": store,
            "processed_at": processed_at,
        }
        for doc_type in ("sale", "quote")
        for doc_id, store, processed_at in [
            (1, "01", time_at(9)),
            (2, "01", NOON),
            (3, "01", NOON),
            (4, "01", cutoff),
            (5, "01", None),
            (6, "02", NOON),
        ]
    ]
    assert values(query("recent_sales", trade_docs=documents), "row_no", "sale_id") == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    assert values(
        query("recent_quotes", trade_docs=documents), "row_no", "quote_id"
    ) == [
        (1, 1),
        (2, 3),
        (3, 2),
        (4, 4),
        (5, 5),
    ]


def test_pending_skus_depend_only_on_latest_run(query):
    calls = [
        call(
            1,
            "products/batch",
            {"update": [{"id": 1, "sku": "9"}]},
            run_id="2024-06-01",
        ),
        call(
            2,
            "products/batch",
            {"create": [{"id": 2, "sku": "10"}]},
            run_id="2024-06-05",
        ),
        call(3, "products/batch", {"update": [{"id": 3, "sku": "11"}]}),
    ]
    pending_df = query(
        "next_pending_skus", shop_calls=calls, products=[("11",), ("10",), ("9",)]
    )
    assert values(pending_df, "row_no", "sku") == [(1, "9"), (2, "11")]


def test_stale_status_compares_first_ledger_row_with_latest_valid_delivery(query):
    log = [
        make_ledger_row(1, 7, 70, status_code=2),
        make_ledger_row(2, 7, 71, status_code=5),
        make_ledger_row(3, 8, 80, status_code=2),
        make_ledger_row(4, 9, 90, status_code=2),
    ]
    deliveries = [
        delivery(1, order(7)),
        delivery(2, order(7, status="cancelled")),
        delivery(3, order(7, status="completed"), headers={}),
        delivery(4, order(8)),
        delivery(5, order(9, status="lost")),
    ]
    assert values(
        query("stale_order_status", sync_log=log, webhook_deliveries=deliveries)
    ) == [
        (7, 70, 2, "cancelled", 5, time_at(2), True),
        (9, 90, 2, "lost", None, time_at(5), False),
    ]


def test_amount_audit_rounds_half_away_from_zero(query):
    valid_amounts = {"gross": 118, "tax_rate": 18, "net": 100, "tax": 18}
    documents = [
        {
            "doc_id": 1,
            "doc_type": "quote",
            "doc_lines": [{"amount": 118}, {"amount": None}],
        }
        | valid_amounts,
        {"doc_id": 2, "doc_type": "quote"} | valid_amounts,
        {"doc_id": 2, "doc_type": "sale"} | valid_amounts,
        {
            "doc_id": 3,
            "doc_type": "sale",
            "gross": -0.03,
            "tax_rate": 20,
            "net": -0.02,
            "tax": -0.01,
        },
        {"doc_id": 4, "doc_type": "sale", "gross": 5, "tax_rate": -1},
    ]
    assert values(query("document_amount_audit", trade_docs=documents)) == [
        ("quote", 2, 118, 100, 18, False, 0, True),
        ("sale", 3, *map(Decimal, ("-0.03", "-0.03", "-0.01")), True, None, False),
    ]


def test_backlog_is_aggregated_by_kind_and_store(query):
    items = ["9", "9", "10", "10", "10 ", " ", None]
    log = [
        *(make_stock_change(log_id, item, 1) for log_id, item in enumerate(items)),
        make_change(20, 9, ""),
        make_change(21, 6, "1", synced_at=NOON),
    ]
    assert values(query("backlog_summary", sync_log=log)) == [
        (8, "01", 7, 2, 3, 2, "10", time_at(0), time_at(6)),
        (9, None, 1, 1, 0, 0, None, time_at(20), time_at(20)),
    ]


def test_hot_skus_exceed_one_thousandth_of_changes(query):
    items = ["hot"] * 995 + ["warm"] * 5 + [str(i) for i in range(3000)] + [" "] * 50
    log = [
        *(make_stock_change(i, item, 1) for i, item in enumerate(items)),
        make_change(9000, 10, "hot"),
    ]
    assert values(query("hot_skus", sync_log=log)) == [
        ("hot", 995, 4000),
        ("warm", 5, 4000),
    ]


def test_products_are_recategorized_with_new_shop_category_id(query):
    recategorized_df = query(
        "recategorize_products",
        categories=[(4, "Food", 1, 304), (5, "Toys", 1, 0)],
        product_lines=[("L4", 4), ("L5", 5)],
        products=[
            {"sku": sku, "line_code": line_code}
            for sku, line_code in zip("12345", ("L4", "L4", "L4", "L5", "L4"))
        ],
        shop_products=[
            {"id": 11, "sku": "1", "categories": [{"id": 304}, {"id": 1}]},
            {"id": 12, "sku": "2", "categories": [{"id": 904}]},
            {"id": 13, "sku": "3"},
            {"id": 14, "sku": "4"},
        ],
        sync_log=[make_change(1, 10, "4", {})],
        shop_calls=[call(1, "upsert_categories", [{"id": 904, "cod_cat_local": 4}])],
    )
    assert values(recategorized_df) == [("1", 11, 4, 904, 2), ("3", 13, 4, 904, 0)]


def test_counts_failed_and_unparseable_calls_per_day_and_endpoint(query):
    calls = [
        call(1, "orders", []),
        call(2, "orders", "<html>"),
        call(3, "orders", None, error_text="timeout"),
        call(4, "products/batch", []),
        call(86_400, "orders", [{"id": 1}]),
    ]
    assert values(query("shop_call_health", shop_calls=calls)) == [
        (date(2024, 6, 5), "orders", 3, 1, 1),
        (date(2024, 6, 5), "products/batch", 1, 0, 1),
        (date(2024, 6, 6), "orders", 1, 0, 0),
    ]
