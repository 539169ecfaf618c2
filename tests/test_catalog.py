import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import make_df, values
from tillbridge.operators import catalog, payloads, prices


def test_catalog_capture_and_backfill_rank_prices_differently(spark):
    products = make_df(
        spark, "products", [{"sku": sku, "unit": "UND  ", "cost": 4} for sku in "12345"]
    )
    unit_prices = make_df(
        spark,
        "unit_prices",
        [
            *[("1", "BLS", 1, 9), ("1", "UND", 1, 2)],
            *[("2", "BLS", 2, 9), ("2", "UND", 3, 2)],
            *[("3", "UND", 1, None), ("3", "BLS", 2, 9)],
            *[
                ("4", None, 1, 1),
                ("4", "KG", 1, None),
                ("4", "KG ", 1, 0),
                ("4", "KG ", 1, 0),
            ],
            ("unknown", "UND", None, 6),
        ],
    )
    assert values(
        prices.get_catalog_prices(unit_prices, products), "sku", "price", "from_cost"
    ) == [
        ("1", 9, False),
        ("2", 2, False),
        ("3", 4, True),
        ("4", 0, False),
    ]
    assert values(prices.get_capture_prices(unit_prices, products), "sku", "price") == [
        ("1", 2),
        ("2", 9),
        ("3", None),
        ("4", 0),
    ]
    assert values(
        prices.get_backfill_prices(unit_prices, products), "sku", "price", "tier"
    ) == [
        ("1", 2, 1),
        ("2", 2, 3),
        ("3", None, 1),
        ("4", 0, 2),
        ("unknown", 6, 4),
    ]
    assert values(prices.find_price_conflicts(unit_prices, products)) == [
        ("1", 9, 2, 2, 2),
        ("2", 2, 9, 2, 2),
    ]


def test_payload_serialization_format_is_stable(spark):
    products = make_df(
        spark,
        "products",
        [{"sku": "1", "name": ' Té "X"\\\t\x1f/🌵  ', "min_stock": 0}],
    )
    details = catalog.get_product_details(
        products, make_df(spark, "product_lines"), make_df(spark, "categories")
    )
    assert values(payloads.encode_products(details), "payload") == [
        '{"descripcion":"Té \\"X\\"\\\\\\t\\'
        + 'u001F/🌵","unidad":"","categoria":null,"woocommerce_id_cat":null,'
        '"stockmin":0.0000,"activo":0,"codean":""}'
    ]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.none() | st.text(), st.none() | st.decimals(-(10**10), 10**10, places=4)
        ),
        min_size=20,
    )
)
def test_payloads_round_trip_except_for_trimming(spark, rows):
    products = make_df(
        spark,
        "products",
        [
            {"sku": str(sku), "name": name, "min_stock": min_stock}
            for sku, (name, min_stock) in enumerate(rows)
        ],
    )
    details = products.selectExpr(
        "*", "7L AS category_id", "bigint(NULL) AS remote_category_id"
    )
    cleaned_names = dict(values(catalog.clean_products(products), "sku", "name"))
    for row in payloads.decode_payloads(payloads.encode_products(details)).collect():
        name, min_stock = rows[int(row.sku)]
        assert json.loads(row.payload)["descripcion"] == (name or "").strip(" ")
        assert (row.state, row.descripcion, row.stockmin, row.categoria) == (
            "ok",
            cleaned_names[row.sku] or None,
            min_stock,
            7,
        )


def test_empty_and_corrupt_payloads_are_flagged_and_decode_to_nulls(spark):
    # The malformed payloads are synthetic.
    raw_payloads = [
        None,
        "\xa0",
        '{"precio":5',
        '{"precio":5,"unidad":"a\x02"}',
        ' {"precio":5.10,"unidad":" "}\n',
    ]
    decoded = payloads.decode_payloads(
        make_df(spark, "id INT, payload STRING", enumerate(raw_payloads))
    )
    assert values(decoded, "id", "state", "precio", "unidad") == [
        (0, "empty", None, None),
        (1, "empty", None, None),
        (2, "corrupt", None, None),
        (3, "corrupt", None, None),
        (4, "ok", Decimal("5.10"), None),
    ]


def test_paginates_skus_in_numeric_order(spark):
    products = make_df(spark, "products", [(str(sku),) for sku in range(95, 106)])
    assert values(
        catalog.get_sku_page(products, page=2, size=4), "slot", "sku", "total_pages"
    ) == [
        (1, "99", 3),
        (2, "100", 3),
        (3, "101", 3),
        (4, "102", 3),
    ]
    assert values(catalog.count_pages(products, size=11)) == [(11, 1)]
