"""DuckDB reference SQL for the order queries, using the trial settings."""

from tillbridge.queries.shared_sql import (
    VALUE_PERIODS,
    extract_integer_sql,
    json_if_type_sql,
    net_and_tax_sql,
    latest_entries_sql,
    trim_or_empty_sql,
)
from tillbridge.queries.trial import RUN_TIME
from tillbridge.settings import IntakeSettings

# Dummy secret used to sign sample deliveries. These queries are only valid for deliveries signed with it.
SAMPLE_SECRET = "test-secret"


def _key(pad: int) -> str:
    return f"unhex('{bytes(byte ^ pad for byte in SAMPLE_SECRET.encode().ljust(64, bytes(1))).hex()}')"


def _parse_amount_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,15}}(\.[0-9]+)?') THEN ({text})::DECIMAL(18,2) END"


def _validated_orders_sql(documents: str) -> str:
    """Build SQL that adds typed order fields and a validation result to a query with a JSON ``doc`` column."""
    return rf"""
    SELECT *,
           {extract_integer_sql("doc", "id")} AS order_id,
           doc ->> 'status' AS status,
           coalesce(json_array_length(doc -> 'line_items'), 0)::INT AS item_count,
           {_parse_amount_sql("doc ->> 'total'")} AS gross,
           CASE WHEN regexp_full_match(doc ->> 'date_created', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(doc ->> 'date_created', '%Y-%m-%dT%H:%M:%S') END AS shop_time,
           timezone('UTC', timezone('America/Lima', shop_time)) AS created_at,
           list_position(['pending', 'processing', 'on-hold', 'completed', 'cancelled', 'refunded', 'failed'], status)
               AS status_code,
           CASE WHEN order_id IS NULL THEN 'no_id' WHEN item_count = 0 THEN 'no_items'
                WHEN gross IS NULL THEN 'bad_total' WHEN created_at IS NULL THEN 'bad_date' ELSE 'ok' END AS verdict
    FROM ({documents})
    """


_NET, _TAX = net_and_tax_sql("gross")

_REQUESTS = f"""
    SELECT *, coalesce(headers['x-wc-webhook-signature'], '') AS signature,
           to_base64(unhex(sha256({_key(0x5C)} || unhex(sha256({_key(0x36)} || encode(body)))))) AS right_signature,
           lower(trim(split_part(content_type, ';', 1), ' ')) AS media_type
    FROM (SELECT DISTINCT ON (request_id) * FROM webhook_deliveries)
"""

_CLASSIFIED = f"""
    SELECT *, CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN media_type = 'application/x-www-form-urlencoded' AND regexp_matches(body, 'webhook_id=[0-9]') THEN 'ping'
        WHEN media_type IS DISTINCT FROM 'application/json' THEN 'not_json'
        WHEN signature <> right_signature THEN 'bad_signature'
        WHEN {json_if_type_sql("body", "OBJECT")} IS NULL THEN 'bad_json'
        ELSE 'accepted' END AS outcome
    FROM ({_REQUESTS})
"""

_ACCEPTED = f"""
    SELECT request_id, received_at, {json_if_type_sql("body", "OBJECT")} AS doc FROM classified WHERE outcome = 'accepted'
"""

_INTAKE = f"""
WITH classified AS MATERIALIZED ({_CLASSIFIED}),
parsed AS MATERIALIZED ({_validated_orders_sql(_ACCEPTED)}),
ledger AS (SELECT * FROM sync_log WHERE kind = 3 AND sale_id IS NOT NULL),
entries AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY id) = 1),
winners AS (
    SELECT * FROM parsed WHERE verdict = 'ok' AND order_id NOT IN (SELECT sale_id FROM ledger)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, request_id) = 1),
stored AS (
    SELECT *, {_NET} AS net, {_TAX} AS tax,
           (SELECT coalesce(max(doc_id), 0) FROM trade_docs WHERE doc_type = 'quote')
               + row_number() OVER (ORDER BY order_id) AS quote_id,
           (SELECT official FROM exchange_rates ORDER BY rate_date DESC, official DESC NULLS LAST LIMIT 1) AS fx_rate
    FROM winners WHERE EXISTS (SELECT 1 FROM exchange_rates))
"""

CLASSIFY_WEBHOOKS = f"""
SELECT request_id, outcome,
       CASE WHEN outcome = 'ping' THEN regexp_extract(body, 'webhook_id=([0-9]+)', 1) END AS ping_id
FROM ({_CLASSIFIED})
"""

VERIFY_SIGNATURES = f"""
SELECT ip, count(*) AS requests,
       count(*) FILTER (signature = right_signature) AS valid_requests,
       count(*) FILTER (signature = '') AS unsigned_requests,
       count(*) FILTER (signature NOT IN ('', right_signature)) AS wrong_requests,
       min(received_at) FILTER (signature NOT IN ('', right_signature)) AS first_wrong_at,
       max(received_at) FILTER (signature NOT IN ('', right_signature)) AS last_wrong_at
FROM ({_REQUESTS}) WHERE body <> '' GROUP BY ip
"""

RATE_LIMIT_WINDOWS = """
SELECT ip, time_bucket(INTERVAL 5 SECOND, received_at, TIMESTAMP '1970-01-01') AS window_start,
       count(DISTINCT request_id) AS requests, requests - 20 AS over_limit
FROM webhook_deliveries GROUP BY ip, window_start HAVING requests > 20
"""

SLIDING_REQUEST_BURSTS = f"""
WITH requests AS (SELECT DISTINCT request_id, ip, received_at FROM webhook_deliveries),
counted AS (
    SELECT own.*, count(*) AS requests, min(other.received_at) AS first_at
    FROM requests own JOIN requests other ON other.ip = own.ip AND other.received_at <= own.received_at
                                             AND other.received_at > own.received_at - INTERVAL 5 SECOND
    GROUP BY ALL)
SELECT counted.*, window_start IS NULL AS missed_by_windows
FROM counted LEFT JOIN ({RATE_LIMIT_WINDOWS}) fixed
    ON fixed.ip = counted.ip AND window_start = time_bucket(INTERVAL 5 SECOND, received_at, TIMESTAMP '1970-01-01')
WHERE counted.requests > 20
"""

WEBHOOK_HEALTH_STREAM = f"""
SELECT date_trunc('hour', received_at) AS hour_start, outcome, count(*) AS requests,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, max(received_at) AS last_at
FROM ({_CLASSIFIED}) GROUP BY hour_start, outcome
"""

PARSE_ORDERS = f"{_INTAKE} SELECT request_id, order_id, status, item_count, gross, created_at, verdict FROM parsed"

ORDER_INTAKE = f"""{_INTAKE}
SELECT order_id, quote_id, request_id, created_at AS issued_at, gross, net, tax, fx_rate, status_code FROM stored
"""

ORDER_REJECTS = f"""{_INTAKE}
SELECT request_id, received_at AS rejected_at, 'webhook' AS stage, outcome AS reason, NULL::BIGINT AS order_id,
       CASE WHEN outcome = 'bad_signature' THEN left(body, 100) END AS excerpt
FROM classified WHERE outcome NOT IN ('ping', 'accepted')
UNION ALL
SELECT request_id, received_at, 'order',
       CASE WHEN verdict <> 'ok' THEN verdict
            WHEN request_id IN (SELECT request_id FROM winners) THEN 'no_rate' ELSE 'duplicate' END,
       order_id, NULL
FROM parsed WHERE request_id NOT IN (SELECT request_id FROM stored)
"""


def _metadata_value_sql(key: str) -> str:
    matching_entries = f"list_filter(json_extract(doc, '$.meta_data[*]'), lambda entry: (entry ->> 'key') = '{key}')"
    return f"coalesce({matching_entries}[1] ->> 'value', '')"


QUOTE_HEADERS = f"""{_INTAKE}
SELECT order_id, {_metadata_value_sql("billing_comprobante")} AS receipt_type, {_metadata_value_sql("billing_ruc")} AS tax_id,
       {_metadata_value_sql("billing_dni")} AS personal_id,
       concat('VENTA ECOMMERCE - TIPO:', receipt_type, ' - RUC: ', tax_id,
              ' - RazonSocial: ', doc ->> '$.billing.company', ' - DNI: ', personal_id,
              ' - NOMBRES: ', doc ->> '$.billing.first_name', ' ', doc ->> '$.billing.last_name') AS note,
       created_at AS processed_at, '01' AS store, '10001' AS customer, 18::DECIMAL(5,2) AS tax_rate, 'S' AS currency,
       '01' AS payment_code, '00' AS terms_code, ' ' AS status, '0' AS invoice_id,
       '{IntakeSettings.clerk}' AS clerk, '{IntakeSettings.invoice_name}' AS invoice_name
FROM stored
"""

QUOTE_LINES = f"""{_INTAKE},
lists AS (SELECT order_id, doc -> '$.line_items[*]' AS items, doc -> '$.shipping_lines[*]' AS shipping FROM stored),
items AS (
    SELECT order_id, position, item ->> 'sku' AS sku, (item ->> 'quantity')::DECIMAL(15,4) AS quantity,
           (item ->> 'price')::DECIMAL(23,6) AS price
    FROM (SELECT order_id, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM lists)),
units AS (
    SELECT sku, trim(sale_unit, ' ') AS unit FROM unit_prices WHERE sale_unit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY unit_type IS DISTINCT FROM 1, unit) = 1),
lines AS (
    SELECT order_id, 1 AS part, position, sku, coalesce(unit, 'UND') AS unit, quantity,
           round(quantity * price, 2)::DECIMAL(18,2) AS amount, ' ' AS status
    FROM items LEFT JOIN units USING (sku)
    UNION ALL
    SELECT order_id, 2, position, '0', 'UND', 1, {_parse_amount_sql("method ->> 'total'")}, ''
    FROM (SELECT order_id, unnest(shipping) AS method, generate_subscripts(shipping, 1) AS position FROM lists)
    WHERE NOT regexp_matches(coalesce(method ->> 'method_title', ''), '(?i)recogida[^\\r\\n]+local'))
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY part, position))::INT AS line_no, sku, unit,
       quantity::DECIMAL(15,4) AS quantity, amount, status
FROM lines
"""

ORDER_LEDGER_MERGE = f"""{_INTAKE}
SELECT sale_id AS order_id, quote_id, status_code, changed_at AS recorded_at, false AS is_new FROM entries
UNION ALL
SELECT order_id, quote_id, status_code, TIMESTAMP '{RUN_TIME}', true FROM stored
"""

PURGE_ORDERS = """
WITH ledger AS (SELECT * FROM sync_log WHERE kind = 3),
purged AS (SELECT * FROM ledger WHERE sale_id IN (SELECT sale_id FROM ledger WHERE status_code IN (5, 7)))
SELECT 'ledger' AS record_type, id AS record_id, id IN (SELECT id FROM purged) AS removed, NULL::INT AS lines_left
FROM ledger
UNION ALL
SELECT 'quote', doc_id, removed, CASE WHEN removed THEN 0 ELSE coalesce(len(doc_lines), 0) END::INT
FROM (SELECT *, EXISTS (SELECT 1 FROM purged WHERE quote_id = doc_id) AS removed FROM trade_docs)
WHERE doc_type = 'quote'
"""

ORDER_SYNC_STATUS = f"""
SELECT id AS order_id, EXISTS (SELECT 1 FROM sync_log WHERE kind = 3 AND sale_id = listed.id) AS synced,
       entry ->> 'status' AS status, entry ->> 'date_created' AS date_created,
       entry ->> 'date_modified' AS date_modified, entry ->> 'date_completed' AS date_completed,
       {extract_integer_sql("entry", "customer_id")} AS customer_id, entry ->> 'customer_ip_address' AS customer_ip_address,
       entry ->> 'total' AS total, entry ->> 'created_via' AS created_via,
       coalesce(json_array_length(entry -> 'line_items'), 0)::INT AS item_count
FROM ({latest_entries_sql("orders")}) listed
"""

MISSED_ORDER_RECOVERY = f"""{_INTAKE}
SELECT order_id, status, item_count, created_at, gross, {_NET} AS net, {_TAX} AS tax, verdict
FROM ({_validated_orders_sql(f"SELECT entry AS doc FROM ({latest_entries_sql('orders')})")})
WHERE order_id NOT IN (SELECT sale_id FROM ledger UNION ALL SELECT order_id FROM parsed WHERE verdict = 'ok')
"""

STORE_MISSED_ORDERS = f"""
SELECT order_id,
       (SELECT coalesce(max(doc_id), 0) FROM trade_docs WHERE doc_type = 'quote')
           + row_number() OVER (ORDER BY order_id) AS quote_id,
       created_at AS issued_at, item_count, gross, net, tax
FROM ({MISSED_ORDER_RECOVERY}) WHERE verdict = 'ok' AND EXISTS (SELECT 1 FROM exchange_rates)
"""

STALE_ORDER_STATUS = f"""{_INTAKE},
newest AS (
    SELECT * FROM parsed WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, request_id DESC) = 1)
SELECT order_id, quote_id, entries.status_code AS ledger_code, status, newest.status_code AS shop_code,
       received_at AS seen_at, coalesce(shop_code IN (5, 6, 7), false) AS needs_void
FROM entries JOIN newest ON order_id = sale_id
WHERE entries.status_code IS DISTINCT FROM newest.status_code
"""

LEDGER_INTEGRITY = """
WITH ledger AS (SELECT id AS record_id, sale_id AS order_id, quote_id FROM sync_log WHERE kind = 3),
quotes AS (SELECT * FROM trade_docs WHERE doc_type = 'quote')
SELECT 'no_order' AS fault, * FROM ledger WHERE order_id IS NULL
UNION ALL
SELECT 'repeated_order', * FROM ledger WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_id) > 1
UNION ALL
SELECT 'no_quote_id', * FROM ledger WHERE quote_id IS NULL
UNION ALL
SELECT 'missing_quote', * FROM ledger WHERE quote_id IS NOT NULL AND quote_id NOT IN (SELECT doc_id FROM quotes)
UNION ALL
SELECT 'shared_quote', * FROM ledger
WHERE quote_id IN (SELECT quote_id FROM ledger GROUP BY quote_id HAVING count(DISTINCT order_id) > 1)
UNION ALL
SELECT 'unlisted_quote', doc_id, NULL, doc_id FROM quotes
WHERE customer = '10001' AND NOT EXISTS (SELECT 1 FROM ledger WHERE quote_id = doc_id)
"""

_EXPECTED_NET, _EXPECTED_TAX = net_and_tax_sql("gross", "tax_rate")

DOCUMENT_AMOUNT_AUDIT = f"""
SELECT * FROM (
    SELECT doc_type, doc_id, gross, {_EXPECTED_NET} AS expected_net, {_EXPECTED_TAX} AS expected_tax,
           net IS DISTINCT FROM expected_net OR tax IS DISTINCT FROM expected_tax AS split_wrong,
           CASE WHEN doc_type = 'quote'
                THEN coalesce(list_sum(list_transform(doc_lines, lambda line: line.amount)), 0)
           END::DECIMAL(28,2) AS lines_total,
           doc_type = 'quote' AND lines_total <> gross AS lines_wrong
    FROM trade_docs WHERE gross IS NOT NULL AND tax_rate >= 0)
WHERE split_wrong OR lines_wrong
"""

ORDER_STOCK_SHORTFALL = f"""{_INTAKE},
items AS (
    SELECT order_id, item ->> 'sku' AS sku, (item ->> 'quantity')::DECIMAL(15,4) AS quantity
    FROM (SELECT order_id, unnest(doc -> '$.line_items[*]') AS item FROM stored)),
demand AS (
    SELECT sku, sum(quantity)::DECIMAL(25,4) AS ordered, count(DISTINCT order_id) AS order_count
    FROM items WHERE {trim_or_empty_sql("sku")} <> '' AND quantity IS NOT NULL GROUP BY sku)
SELECT sku, ordered, order_count, greatest(coalesce(stock, 0), 0)::DECIMAL(15,4) AS available,
       (ordered - available)::DECIMAL(25,4) AS shortfall, sku IN (SELECT sku FROM products) AS in_catalog
FROM demand LEFT JOIN (SELECT * FROM store_stock WHERE store = '01') USING (sku)
WHERE ordered > available
"""

DAILY_WEB_TAKINGS = f"""{_INTAKE}
SELECT shop_time::DATE AS order_day, status_code, count(*) AS order_count, sum(gross)::DECIMAL(28,2) AS gross,
       sum(net)::DECIMAL(28,2) AS net, sum(tax)::DECIMAL(28,2) AS tax
FROM stored GROUP BY order_day, status_code
"""

ORDER_LIFECYCLE = f"""{_INTAKE},
newest AS (
    FROM parsed WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, request_id DESC) = 1),
books AS (
    SELECT *, order_id IN (SELECT order_id FROM newest WHERE status IN ('cancelled', 'refunded', 'failed')) AS purged
    FROM (SELECT sale_id AS order_id, quote_id, 'back_office' AS origin FROM ledger
          UNION ALL SELECT order_id, quote_id, 'intake' FROM stored)),
quotes AS (
    SELECT doc_id AS quote_id, coalesce(len(doc_lines), 0) AS lines, gross FROM trade_docs WHERE doc_type = 'quote'
    UNION ALL
    SELECT quote_id, count(*), gross FROM stored JOIN ({QUOTE_LINES}) USING (order_id) GROUP BY quote_id, gross),
remaining AS (FROM quotes ANTI JOIN (FROM books WHERE purged) USING (quote_id))
SELECT order_id, origin, purged, sum(kept)::BIGINT AS ledger_rows, count(lines) AS quotes_left,
       coalesce(sum(lines), 0)::BIGINT AS lines_left, coalesce(sum(gross), 0)::DECIMAL(28,2) AS gross_left
FROM (SELECT *, count(*) FILTER (NOT purged) AS kept FROM books GROUP BY ALL) LEFT JOIN remaining USING (quote_id)
GROUP BY order_id, origin, purged
"""

ORDERS_AGAINST_HISTORY = f"""{_INTAKE},
periods AS MATERIALIZED ({VALUE_PERIODS}),
lists AS (SELECT order_id, created_at, doc -> '$.line_items[*]' AS items FROM stored),
lines AS (
    SELECT order_id, position::INT AS line_no, item ->> 'sku' AS sku, created_at AS ordered_at,
           (item ->> 'quantity')::DECIMAL(15,4) AS quantity, (item ->> 'price')::DECIMAL(18,6) AS charged_price
    FROM (SELECT order_id, created_at, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM lists))
SELECT l.*, p.price AS list_price, s.stock,
       round(quantity * (charged_price::DECIMAL(22,6) - p.price), 2)::DECIMAL(28,2) AS price_gap,
       quantity > s.stock AS oversold
FROM lines l
LEFT JOIN (FROM periods WHERE kind = 9) p
    ON p.sku = l.sku AND ordered_at >= p.valid_from AND ordered_at < coalesce(p.valid_to, 'infinity')
LEFT JOIN (FROM periods WHERE kind = 8 AND store = '01') s
    ON s.sku = l.sku AND ordered_at >= s.valid_from AND ordered_at < coalesce(s.valid_to, 'infinity')
"""
