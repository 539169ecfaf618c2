"""Random synthetic test tables with nulls, duplicates, ties, whitespace padding and malformed JSON.

Values are drawn from small pools to make collisions frequent. Only the table keys are guaranteed to be valid.
"""

import json
import random

from tests.rows import time_at, sign

SAMPLE_SKUS = [
    "1",
    "2",
    "3",
    "9",
    "10",
    "11",
    "12",
    "99",
    "100",
    "007",
    " 1",
    "1\t",
    "A-1",
    "ñ",
    'a,"b',
    "",
    " ",
    "0",
]
TEXTS = [
    None,
    "",
    " ",
    "\xa0",
    "Pan",
    "Pan  ",
    " pan",
    'Té "X"\\',
    "a\tb\r\n",
    "a\x02\x1f",
    " 🌵　",
    "100%",
]
UNITS = [None, "", "UND", "UND  ", " UND", "und", "BLS", "CJA"]
BARCODES = [None, "", "  ", "000", "775", " 775", "776", "777", "1", "0775"]
LEVELS = [None, 0, 0, 1, 5, -1, 2.5, 0.0001]
AMOUNTS = [None, 0, 0.01, 0.03, 1.5, 2, 11.8, -4.13, 99999.99]
STORES = ["01", "01", "01", "02", "1", "01 "]
LINES = [None, "L1", "L2", "L3", "L4", "L1 ", "L9"]
SHOP_CATEGORIES = [None, 0, 301, 302, 303]
STATUSES = [
    None,
    "pending",
    "processing",
    "cancelled",
    "refunded",
    "failed",
    "Cancelled",
    "draft",
]
TOTALS = ["10", "11.80", "0.005", "-3.335", "0", "59.00", "999999999999999.995", "7.5"]
BAD_TOTALS = [
    None,
    "",
    "12,50",
    "1e3",
    "5.",
    ".5",
    " 5",
    "5\n",
    "+5",
    "1234567890123456",
]
DATES = ["2024-06-05T18:36:48", "2024-06-05T23:59:59", "2024-02-29T00:00:00"]
BAD_DATES = [
    None,
    "",
    "2023-02-29T00:00:00",
    "2024-06-05 18:36:48",
    "2024-06-05T18:36:48Z",
    "2024-6-5T18:36:48",
]


class _RowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.15 else default

    def some(self, pool, fraction):
        return [value for value in pool if self.random.random() < fraction]

    def many(self, factory, max_size):
        return self.mostly(
            [factory() for _ in range(self.random.randint(1, max_size))], [None, []]
        )

    def ids(self, count):
        return self.random.sample(range(1, 3 * count), count)

    def time(self):
        return time_at(
            self.pick([0, 1, 2.5, 4.999999, 5, 3600, 86_400, -3 * 86_400, 9 * 86_400])
        )

    def with_copies(self, rows):
        return rows + self.some(rows, 0.2)

    def sparse(self, fields):
        return {
            key: value for key, value in fields.items() if self.random.random() > 0.04
        }

    def as_json(self, value):
        text = json.dumps(value, ensure_ascii=self.pick([True, False]))
        edge_cases = [
            None,
            "",
            " \n",
            text[:-1],
            text + "x",
            f" {text}\n",
            text + text,
            "<html>",
            "null",
            "7",
            "{}",
            "[]",
        ]
        return self.mostly(text, [*edge_cases, text.replace("Pan", "P\x02n")])

    def product_row(self):
        pick = self.pick
        return {
            "name": pick(TEXTS),
            "unit": pick(UNITS),
            "ean": pick(BARCODES),
            "line_code": pick(LINES),
            "min_stock": pick(LEVELS),
            "active": pick([None, 0, 1, 1, 2]),
            "location": pick(TEXTS),
            "cost": pick(AMOUNTS),
        }

    def image_row(self):
        pick = self.pick
        extra_fields = {
            "unit_type": pick([None, 1, 2]),
            "price": pick(AMOUNTS),
            "stock": pick(LEVELS),
        }
        return self.product_row() | extra_fields | {"remote_id": pick(SHOP_CATEGORIES)}

    def image(self, image_id):
        old_row = self.image_row()
        new_row = old_row | dict(self.some(list(self.image_row().items()), 0.3))
        return {
            "image_id": image_id,
            "changed_at": self.time(),
            "entity": self.pick(
                ["stock", "stock", "product", "price", "category", "sale", "other"]
            ),
            "item": self.pick([*SAMPLE_SKUS, "9" * 18, "9" * 19]),
            "store": self.pick([None, *STORES]),
            "sale_unit": self.pick(UNITS),
            "old_row": self.mostly(old_row, [None, None, {}]),
            "new_row": self.mostly(new_row, [None, {}]),
        }

    def log_row(self, row_id):
        pick = self.pick
        payload = {
            "descripcion": pick(TEXTS),
            "unidad": pick(UNITS),
            "codean": pick(BARCODES),
            "categoria": pick([None, 1, 2]),
            "woocommerce_id_cat": pick(SHOP_CATEGORIES),
            "stockmin": pick(LEVELS),
            "activo": pick([None, 0, 1]),
            "precio": pick(AMOUNTS),
            "woocommerce_id": pick(SHOP_CATEGORIES),
            "PRECIO": 77,
        }
        return {
            "id": row_id,
            "kind": pick([None, 1, 2, 3, 3, 6, 6, 8, 8, 8, 9, 9, 10, 10]),
            "changed_at": self.time(),
            "item": pick([None, *SAMPLE_SKUS]),
            "store": pick([None, None, *STORES]),
            "stock": pick(LEVELS),
            "payload": self.as_json(self.sparse(payload)),
            "op": pick([None, "U", "U", "C"]),
            "sale_id": pick([None, *range(1, 12)]),
            "quote_id": pick([None, *range(1, 40)]),
            "status_code": pick([None, 1, 2, 2, 2, 2, 2, 2, 4, 4, 5, 7]),
            "synced_at": self.mostly(None, [self.time()]),
        }

    def order(self):
        pick = self.pick
        meta_keys = [
            None,
            "billing_ruc",
            "_billing_ruc",
            "billing_dni",
            "BILLING_DNI",
            "billing_comprobante",
        ]
        shipping_titles = [
            None,
            "",
            "Reparto",
            "Recogida en LOCAL",
            "recogidalocal",
            "recogida\nlocal",
        ]
        fields = {
            "id": self.mostly(self.random.randint(1, 70), [None, "5", 5.5]),
            "status": pick(STATUSES),
            "date_created": self.mostly(pick(DATES), BAD_DATES),
            "total": self.mostly(pick(TOTALS), BAD_TOTALS),
            "customer_id": pick([None, 0, 8]),
            "billing": self.mostly(
                self.sparse({name: pick(TEXTS) for name in ("first_name", "company")}),
                [None],
            ),
            "meta_data": self.many(
                lambda: self.sparse({"key": pick(meta_keys), "value": pick(TEXTS)}), 5
            ),
            "line_items": self.many(
                lambda: {
                    "sku": pick([None, *SAMPLE_SKUS]),
                    "quantity": pick(LEVELS),
                    "price": pick([*AMOUNTS, 0.333335]),
                },
                4,
            ),
            "shipping_lines": self.many(
                lambda: {
                    "method_title": pick(shipping_titles),
                    "total": pick(TOTALS + BAD_TOTALS),
                },
                3,
            ),
        }
        return self.sparse(fields)

    def delivery(self, request_id):
        body = self.mostly(
            self.as_json(self.order()),
            ["webhook_id=07", "a=1&webhook_id=x", "WEBHOOK_ID=1"],
        )
        signature = self.mostly(
            sign(body or ""), [None, "", sign("other"), sign(body or "").rstrip("=")]
        )
        form_content_type = "application/x-www-form-urlencoded"
        content_types = [
            None,
            "text/plain",
            " Application/JSON ; x=1",
            "application/json5",
            form_content_type,
        ]
        return {
            "request_id": request_id,
            "received_at": self.time(),
            "ip": self.pick(["192.0.2.1", "192.0.2.1", "192.0.2.2", ""]),
            "content_type": self.mostly("application/json", content_types),
            "headers": self.mostly(
                {"x-wc-webhook-signature": signature, "x-wc-webhook-topic": None},
                [None, {}],
            ),
            "body": body,
        }

    def categories(self):
        return self.many(
            lambda: {
                "id": self.pick(SHOP_CATEGORIES),
                "name": self.pick([None, "Pan"]),
            },
            2,
        )

    def shop_product(self, remote_id):
        pick = self.pick
        return {
            "id": remote_id,
            "name": pick(TEXTS),
            "sku": pick([None, "01", " 02 ", *SAMPLE_SKUS]),
            "stock_quantity": pick(LEVELS),
            "regular_price": pick(AMOUNTS),
            "status": pick([None, "publish", "publish", "pending"]),
            "short_description": pick(UNITS),
            "low_stock_amount": pick(LEVELS),
            "ean": pick(BARCODES),
            "categories": self.categories(),
            "meta_data": self.many(
                lambda: {
                    "id": pick([None, 1]),
                    "key": pick([None, "_alg_ean", "x"]),
                    "value": "v",
                },
                3,
            ),
        }

    def product_result(self):
        pick = self.pick
        success_fields = {
            "sku": pick([None, *SAMPLE_SKUS]),
            "name": pick(TEXTS),
            "regular_price": pick(AMOUNTS),
            "error": None,
        }
        error_fields = {"error": {"code": "refused", "message": pick(TEXTS)}}
        id_field = {"id": pick([None, 0, *range(1, 30)])}
        return self.sparse(
            id_field
            | self.mostly(success_fields, [error_fields, success_fields | error_fields])
        )

    def page_entry(self):
        pick = self.pick
        fields = {
            "id": self.mostly(self.random.randint(1, 6), [None, "1", 1.5]),
            "name": pick(TEXTS),
            "email": pick(TEXTS),
            "status": pick([None, "active", "error", "created"]),
            "count": pick([None, 0, 4]),
            "stock_quantity": pick(LEVELS),
            "categories": self.categories(),
            "hooks": self.many(lambda: pick([None, "", "a", "b"]), 3),
            "billing": pick([None, {}, {"city": pick(TEXTS), "phone": None}]),
            "cod_cat_local": pick([None, 1, 2, 3, 9, 77]),
            "error": self.mostly(None, ["name is taken"]),
        }
        return self.sparse(fields)

    def call(self, call_id, log_ids):
        list_endpoints = [
            "orders",
            "products",
            "products/categories",
            "customers",
            "webhooks",
        ]
        endpoint = self.pick(
            [*list_endpoints, "products/batch", "products/batch", "upsert_categories"]
        )

        def make_payload():
            if endpoint == "products/batch":
                return {
                    action: self.many(self.product_result, 3)
                    for action in self.some(["update", "create"], 0.8)
                }
            return self.many(self.order if endpoint == "orders" else self.page_entry, 4)

        errors = [
            "",
            "url?k=ck_madeup1&s=cs_made_up2\nstock_quantity CK_A cs_ éck_x",
            "ck_XXXXX",
        ]
        return {
            "call_id": call_id,
            "called_at": self.time(),
            "endpoint": endpoint,
            "run_id": self.pick([None, None, "2024-06-01", "2024-06-02", ""]),
            "change_ids": self.many(
                lambda: self.mostly(self.pick(log_ids), [None, log_ids[0], -1]), 5
            ),
            "request": self.as_json(make_payload()),
            "response": self.as_json(make_payload()),
            "error_text": self.mostly(None, errors),
        }

    def document(self, doc_id, doc_type):
        pick = self.pick
        return {
            "doc_id": doc_id,
            "doc_type": doc_type,
            "store": pick([None, *STORES]),
            "customer": pick([None, "10001", "10001", "10001 "]),
            "net": pick([10, *AMOUNTS]),
            "tax": pick([1.8, *AMOUNTS]),
            "gross": pick(AMOUNTS),
            "tax_rate": pick([None, 0, 18, 18, 20, 10.55, -1, 999.99]),
            "processed_at": self.mostly(self.time(), [None]),
            "doc_lines": self.many(
                lambda: self.mostly({"amount": pick(AMOUNTS)}, [None]), 2
            ),
        }


def generate_edge_case_rows(seed):
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    pick, log_ids = generator.pick, generator.ids(260)
    prices = [
        (pick(SAMPLE_SKUS), pick(UNITS), pick([None, 1, 2, 3]), pick(AMOUNTS))
        for _ in range(45)
    ]
    return {
        "products": [
            {"sku": sku} | generator.product_row()
            for sku in generator.some(SAMPLE_SKUS, 0.75)
        ],
        "product_lines": [
            (line, pick([None, 1, 2, 3, 77])) for line in ("L1", "L2", "L3", "L4")
        ],
        "categories": [
            (category_id, pick(TEXTS), pick([None, 0, 1]), pick(SHOP_CATEGORIES))
            for category_id in (1, 2, 3, 7, 9)
        ],
        "unit_prices": generator.with_copies(prices),
        "store_stock": [
            (sku, store, pick(LEVELS))
            for store in ("01", "02", "1")
            for sku in generator.some(SAMPLE_SKUS, 0.8)
        ],
        "exchange_rates": generator.with_copies(
            [(generator.time(), pick(LEVELS), pick(LEVELS)) for _ in range(12)]
        ),
        "trade_docs": [
            generator.document(doc_id, doc_type)
            for doc_type in ("quote", "sale", "Quote")
            for doc_id in generator.some(range(1, 50), 0.7)
        ],
        "sync_log": [generator.log_row(row_id) for row_id in log_ids],
        "row_images": generator.with_copies(
            [generator.image(image_id) for image_id in generator.ids(250)]
        ),
        "webhook_deliveries": generator.with_copies(
            [generator.delivery(request_id) for request_id in generator.ids(400)]
        ),
        "shop_products": [
            generator.shop_product(remote_id) for remote_id in generator.ids(20)
        ],
        "shop_calls": [
            generator.call(call_id, log_ids) for call_id in generator.ids(90)
        ],
    }
