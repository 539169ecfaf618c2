"""Explicit schemas for the input tables and their embedded JSON documents. Schema inference is never used.

Timestamps are ``TIMESTAMP_NTZ`` in UTC. Document schemas use the original JSON keys and include only the
fields that the jobs read.
"""

# The range of a BIGINT.
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

MONEY = "DECIMAL(18,2)"
QUANTITY = "DECIMAL(15,4)"
TAX_RATE = "DECIMAL(5,2)"
FX_RATE = "DECIMAL(10,4)"

METADATA = "ARRAY<STRUCT<id BIGINT, key STRING, value STRING>>"
CATEGORY_LIST = "ARRAY<STRUCT<id BIGINT, name STRING>>"

# CDC before or after image of a row from any back-office table. Each entity populates only its own fields.
ROW_IMAGE = f"""STRUCT<name STRING, unit STRING, ean STRING, line_code STRING, min_stock {QUANTITY}, active INT,
    location STRING, cost {MONEY}, unit_type INT, price {MONEY}, stock {QUANTITY}, remote_id BIGINT, gross {MONEY}>"""

TABLES = {
    "products": f"""sku STRING, name STRING, unit STRING, ean STRING, brand_code STRING, line_code STRING,
        min_stock {QUANTITY}, active INT, location STRING, cost {MONEY}, avg_cost {MONEY}, stock {QUANTITY}""",
    "product_lines": "line_code STRING, category_id BIGINT",
    "categories": "category_id BIGINT, name STRING, active INT, remote_id BIGINT",
    "unit_prices": f"sku STRING, sale_unit STRING, unit_type INT, price {MONEY}",
    "store_stock": f"sku STRING, store STRING, stock {QUANTITY}",
    "exchange_rates": f"rate_date TIMESTAMP_NTZ, official {FX_RATE}, parallel {FX_RATE}",
    "trade_docs": f"""doc_id BIGINT, doc_type STRING, issued_at TIMESTAMP_NTZ, store STRING, customer STRING,
        net {MONEY}, tax {MONEY}, gross {MONEY}, tax_rate {TAX_RATE}, currency STRING, fx_rate {FX_RATE},
        note STRING, payment_code STRING, clerk STRING, status STRING, transfer_status STRING, terms_code STRING,
        processed_at TIMESTAMP_NTZ, invoice_name STRING, invoice_id STRING,
        doc_lines ARRAY<STRUCT<sku STRING, unit STRING, quantity {QUANTITY}, amount {MONEY}>>""",
    "sync_log": f"""id BIGINT, kind INT, changed_at TIMESTAMP_NTZ, item STRING, store STRING, stock {QUANTITY},
        payload STRING, op STRING, sale_id BIGINT, quote_id BIGINT, status_code INT, synced_at TIMESTAMP_NTZ""",
    "row_images": f"""image_id BIGINT, changed_at TIMESTAMP_NTZ, entity STRING, item STRING, store STRING,
        sale_unit STRING, old_row {ROW_IMAGE}, new_row {ROW_IMAGE}""",
    "webhook_deliveries": """request_id BIGINT, received_at TIMESTAMP_NTZ, ip STRING, content_type STRING,
        headers MAP<STRING, STRING>, body STRING""",
    "shop_products": f"""id BIGINT, name STRING, sku STRING, stock_quantity {QUANTITY}, regular_price {MONEY},
        price STRING, status STRING, manage_stock BOOLEAN, short_description STRING, description STRING,
        low_stock_amount {QUANTITY}, ean STRING, date_created STRING, categories {CATEGORY_LIST},
        meta_data {METADATA}""",
    "shop_calls": """call_id BIGINT, called_at TIMESTAMP_NTZ, endpoint STRING, page INT, run_id STRING,
        change_ids ARRAY<BIGINT>, request STRING, response STRING, error_text STRING""",
}

# Order payload parsed by intake.
ORDER = f"""id BIGINT, status STRING, date_created STRING, total STRING,
    billing STRUCT<first_name STRING, last_name STRING, company STRING>,
    meta_data ARRAY<STRUCT<key STRING, value STRING>>,
    line_items ARRAY<STRUCT<sku STRING, quantity {QUANTITY}, price DECIMAL(18,6)>>,
    shipping_lines ARRAY<STRUCT<method_title STRING, total STRING>>"""

# Records from the shop's paginated list endpoints. Customer addresses are read as strings to preserve all fields.
LISTED_ORDER = """id BIGINT, status STRING, date_created STRING, date_modified STRING, date_completed STRING,
    customer_id BIGINT, customer_ip_address STRING, total STRING, created_via STRING,
    line_items ARRAY<STRUCT<id BIGINT>>"""
LISTED_PRODUCT = f"""id BIGINT, name STRING, date_created STRING, sku STRING, short_description STRING,
    price STRING, stock_quantity {QUANTITY}, categories {CATEGORY_LIST}"""
LISTED_CATEGORY = "id BIGINT, name STRING, slug STRING, count BIGINT"
LISTED_CUSTOMER = """id BIGINT, first_name STRING, last_name STRING, email STRING, username STRING,
    date_created STRING, billing STRING, shipping STRING"""
LISTED_WEBHOOK = """id BIGINT, status STRING, topic STRING, resource STRING, event STRING, hooks ARRAY<STRING>,
    date_created STRING, date_modified STRING"""

# Shop API responses to write requests. Errors are read as strings regardless of their structure.
_PRODUCT_RESULTS = f"""ARRAY<STRUCT<id BIGINT, sku STRING, name STRING, stock_quantity {QUANTITY},
    regular_price {MONEY}, error STRING>>"""
PRODUCT_BATCH = f"create {_PRODUCT_RESULTS}, update {_PRODUCT_RESULTS}"
CATEGORY_RESULT = (
    "id BIGINT, name STRING, cod_cat_local BIGINT, status STRING, error STRING"
)

# Union of the fields in product, price and category change payloads.
CHANGE_PAYLOAD = f"""descripcion STRING, unidad STRING, codean STRING, categoria BIGINT, woocommerce_id_cat BIGINT,
    stockmin {QUANTITY}, activo INT, precio {MONEY}, woocommerce_id BIGINT"""
