"""DuckDB reference SQL for the listing, export and snapshot queries."""

from tillbridge.queries.shared_sql import (
    CALL_RESULTS,
    extract_integer_sql,
    json_if_type_sql,
    latest_entries_sql,
    trim_or_empty_sql,
)

LATEST_PRODUCTS = """
SELECT sku, (row_number() OVER (ORDER BY length(sku) DESC, sku DESC))::INT AS row_no, line_code, ean, unit, name,
       avg_cost, stock
FROM products QUALIFY row_no <= 250
"""

RECENT_SALES = """
SELECT doc_id AS sale_id, (row_number() OVER (ORDER BY processed_at DESC, doc_id DESC))::INT AS row_no, processed_at,
       store, customer, net, tax, gross, tax_rate, currency, fx_rate, note, transfer_status, payment_code, clerk,
       terms_code, invoice_name
FROM trade_docs WHERE doc_type = 'sale' AND store = '01' AND processed_at > TIMESTAMP '2023-11-30 08:00:00'
QUALIFY row_no <= 50
"""

RECENT_QUOTES = """
SELECT doc_id AS quote_id, (row_number() OVER (ORDER BY processed_at DESC NULLS LAST, doc_id DESC))::INT AS row_no,
       issued_at, store, customer, net, tax, gross, tax_rate, currency, fx_rate, note, payment_code, clerk, status,
       terms_code, processed_at, invoice_name, invoice_id
FROM trade_docs WHERE doc_type = 'quote' AND store = '01'
QUALIFY row_no <= 50
"""

RECENT_RATES = """
SELECT (row_number() OVER (ORDER BY rate_date DESC, official DESC NULLS LAST, parallel DESC NULLS LAST))::INT AS row_no,
       rate_date, official, parallel
FROM exchange_rates QUALIFY row_no <= 50
"""

EXPORT_IN_STOCK = """
SELECT sku, row_number() OVER (ORDER BY length(sku), sku) AS line_no FROM store_stock WHERE store = '01' AND stock > 0
"""

_SNAPSHOT_COLUMNS = {
    "products": "sku name unit ean brand_code line_code min_stock active location cost avg_cost stock",
    "product_lines": "line_code category_id",
    "categories": "category_id name active remote_id",
    "unit_prices": "sku sale_unit unit_type price",
    "store_stock": "sku store stock",
    "exchange_rates": "rate_date official parallel",
}

SNAPSHOT_LOCAL_TABLES = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ("{column}" IS NULL) AS null_count,
           count(*) FILTER (trim("{column}"::VARCHAR, ' ') = '') AS blank_count
    FROM {table}
    """ for table, columns in _SNAPSHOT_COLUMNS.items() for column in columns.split())

SHOP_PRODUCT_LISTING = f"""
SELECT id AS remote_id, entry ->> 'name' AS name, entry ->> 'date_created' AS date_created, entry ->> 'sku' AS sku,
       entry ->> 'short_description' AS short_description, entry ->> 'price' AS price,
       (entry ->> 'stock_quantity')::DECIMAL(15,4) AS stock_quantity,
       to_json(from_json(entry -> 'categories', '[{{"id": "BIGINT", "name": "VARCHAR"}}]'))::VARCHAR AS categories,
       coalesce(array_to_string(entry ->> '$.categories[*].id', ','), '') AS category_ids
FROM ({latest_entries_sql("products")})
"""

SHOP_CATEGORY_LISTING = f"""
SELECT id AS remote_id, entry ->> 'name' AS name, entry ->> 'slug' AS slug, {extract_integer_sql("entry", "count")} AS product_count
FROM ({latest_entries_sql("products/categories")})
"""

SHOP_CUSTOMER_LISTING = f"""
SELECT id AS customer_id, entry ->> 'first_name' AS first_name, entry ->> 'last_name' AS last_name,
       entry ->> 'email' AS email, entry ->> 'username' AS username, entry ->> 'date_created' AS date_created,
       entry ->> 'billing' AS billing, entry ->> 'shipping' AS shipping, entry ->> '$.billing.city' AS billing_city,
       entry ->> '$.shipping.city' AS shipping_city
FROM ({latest_entries_sql("customers")})
"""

SHOP_WEBHOOK_LISTING = f"""
SELECT id AS webhook_id, entry ->> 'status' AS status, entry ->> 'topic' AS topic, entry ->> 'resource' AS resource,
       entry ->> 'event' AS event, coalesce(array_to_string(entry ->> '$.hooks[*]', ','), '') AS hooks,
       entry ->> 'date_created' AS date_created, entry ->> 'date_modified' AS date_modified
FROM ({latest_entries_sql("webhooks")})
"""

CHECK_BATCH_RESULTS = f"""
WITH batches AS (
    SELECT call_id, run_id, {json_if_type_sql("request", "OBJECT")} AS asked, {json_if_type_sql("response", "OBJECT")} AS answer,
           unnest(['create', 'update']) AS action
    FROM shop_calls WHERE endpoint = 'products/batch')
SELECT call_id, action, json_array_length(asked -> action)::INT AS sent,
       coalesce(json_array_length(answer -> action), 0)::INT AS returned,
       coalesce(list_count((answer -> action) ->> '$[*].error'), 0)::INT AS errors,
       CASE WHEN run_id IS NULL THEN returned = sent
            ELSE coalesce(json_exists(answer, '$.create[0]') OR json_exists(answer, '$.update[0]'), false)
       END AS accepted,
       returned = sent AND errors = 0 AS clean
FROM batches WHERE sent > 0
"""

SHOP_CALL_HEALTH = f"""
SELECT called_at::DATE AS call_day, endpoint, count(*) AS calls, count(error_text) AS failed_calls,
       count(*) FILTER (error_text IS NULL AND CASE endpoint WHEN 'products/batch' THEN {json_if_type_sql("response", "OBJECT")}
                                                             ELSE {json_if_type_sql("response", "ARRAY")} END IS NULL)
           AS unreadable_calls
FROM shop_calls GROUP BY call_day, endpoint
"""

SHOP_MIRROR_UPSERT = f"""
WITH winners AS (
    SELECT {extract_integer_sql("result", "id")} AS id, result, call_id FROM ({CALL_RESULTS})
    WHERE endpoint = 'products/batch' AND id > 0 AND (result ->> 'error') IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY call_id DESC, position DESC) = 1)
SELECT id AS remote_id, sku, name, regular_price, stock_quantity, 'kept' AS origin, NULL::BIGINT AS last_call_id
FROM shop_products ANTI JOIN winners USING (id)
UNION ALL
SELECT id, result ->> 'sku', result ->> 'name', (result ->> 'regular_price')::DECIMAL(18,2),
       (result ->> 'stock_quantity')::DECIMAL(15,4),
       CASE WHEN id IN (SELECT id FROM shop_products) THEN 'updated' ELSE 'inserted' END, call_id
FROM winners
"""

REDACTED_ERROR_LOG = r"""
SELECT call_id, endpoint AS origin, called_at AS logged_at, 'ERROR' AS level,
       regexp_replace(error_text, '\b(c[ks]_)\w+', '\1XXXXX', 'g') AS message,
       len(regexp_extract_all(error_text, '\bc[ks]_\w+'))::INT AS keys_masked
FROM shop_calls WHERE error_text IS NOT NULL
"""


def _stale_field_sql(field: str, sent_value: str, shop_value: str) -> str:
    has_field = f"json_exists(entry, '$.{field}')"
    last_write_seq = (
        f"max(CASE WHEN {has_field} THEN turn END) OVER (PARTITION BY remote_id)"
    )
    return f"CASE WHEN remote_id IS NOT NULL AND turn = {last_write_seq} AND {sent_value} <> {shop_value} THEN '{field}' END"


def _stale_numeric_field_sql(field: str, numeric_type: str) -> str:
    return _stale_field_sql(
        field,
        f"coalesce((entry ->> '{field}')::{numeric_type}, 0)",
        f"coalesce({field}, 0)",
    )


SETTLE_SENDS_IN_DOUBT = f"""
WITH shop AS MATERIALIZED ({SHOP_MIRROR_UPSERT}),
batches AS (
    SELECT call_id, {json_if_type_sql("request", "OBJECT")} AS asked, {json_if_type_sql("response", "OBJECT")} AS answer
    FROM shop_calls WHERE endpoint = 'products/batch'),
lists AS (
    SELECT call_id, 'create' AS action, asked -> '$.create[*]' AS sent, answer -> '$.create[*]' AS results FROM batches
    UNION ALL SELECT call_id, 'update', asked -> '$.update[*]', answer -> '$.update[*]' FROM batches),
entries AS (SELECT *, unnest(sent) AS entry, generate_subscripts(sent, 1)::INT AS entry_no FROM lists),
named AS (
    SELECT call_id, action, entry_no, entry, entry_no > coalesce(len(results), 0) AS in_doubt,
           row_number() OVER (ORDER BY call_id, action, entry_no) AS turn,
           CASE WHEN action = 'create' THEN first_id ELSE {extract_integer_sql("entry", "id")} END AS id
    FROM entries LEFT JOIN (SELECT sku, min(remote_id) AS first_id FROM shop GROUP BY sku) ON sku = (entry ->> 'sku')),
compared AS (
    SELECT *, concat_ws(',', {_stale_field_sql("name", trim_or_empty_sql("entry ->> 'name'"), trim_or_empty_sql("name"))},
                        {_stale_numeric_field_sql("regular_price", "DECIMAL(18,2)")},
                        {_stale_numeric_field_sql("stock_quantity", "DECIMAL(15,4)")}) AS stale_fields
    FROM named LEFT JOIN shop ON remote_id = id)
SELECT call_id, action, entry_no, remote_id, stale_fields,
       CASE WHEN stale_fields <> '' THEN 'patch' WHEN remote_id IS NOT NULL THEN 'settled'
            WHEN action = 'create' THEN 'not_created' ELSE 'gone' END AS resolution
FROM compared WHERE in_doubt
"""
