"""DuckDB reference SQL for the catalog queries, assuming the trial settings."""

from tillbridge.queries.shared_sql import (
    CALL_RESULTS,
    FIRST_LISTINGS,
    LINE_CATEGORIES,
    PENDING,
    first_price_sql,
    json_number_sql,
    json_string_sql,
    trim_or_empty_sql,
    trim_sql,
)
from tillbridge.queries.sync_sql import BACKFILL_TIER, CATEGORY_SYNC

CLEAN_PRODUCTS = f"""
SELECT sku, regexp_replace(sku, '[^0-9]', '', 'g') AS sku_digits, {trim_sql("name")} AS name, {trim_sql("unit")} AS unit,
       {trim_sql("ean")} AS ean, {trim_sql("brand_code")} AS brand_code, {trim_sql("line_code")} AS line_code,
       nullif(min_stock, 0) AS min_stock, coalesce(active <> 0, false) AS active
FROM products
"""

PRODUCT_DETAILS = f"""
SELECT sku, name, unit, ean, brand_code, line_code, min_stock, active, category_id, remote_category_id
FROM products LEFT JOIN ({LINE_CATEGORIES}) USING (line_code)
"""

ENCODE_PAYLOADS = f"""
SELECT sku, concat(
    '{{"descripcion":', {json_string_sql("name")}, ',"unidad":', {json_string_sql("unit")},
    ',"categoria":', {json_number_sql("category_id")},
    ',"woocommerce_id_cat":', {json_number_sql("remote_category_id")},
    ',"stockmin":', {json_number_sql("min_stock")}, ',"activo":', coalesce(active, 0),
    ',"codean":', {json_string_sql("ean")}, '}}') AS payload
FROM ({PRODUCT_DETAILS})
"""

_CATALOG_ROWS = first_price_sql(
    "CASE WHEN unit_type = 1 THEN 1 WHEN base THEN 2 ELSE 3 END"
)
_CAPTURE_ROWS = first_price_sql(
    "CASE WHEN unit_type = 1 AND base THEN 1 WHEN unit_type = 1 THEN 2 WHEN unit_type = 2 AND base THEN 3 ELSE 4 END"
)

CATALOG_PRICE = f"""
SELECT sku, sale_unit, tier, coalesce(first.price, cost) AS price, first.price IS NULL AS from_cost
FROM ({_CATALOG_ROWS}) first
"""

CAPTURE_PRICE = f"SELECT sku, sale_unit, tier, price FROM ({_CAPTURE_ROWS})"

BACKFILL_PRICE = f"SELECT sku, sale_unit, tier, price FROM ({first_price_sql(BACKFILL_TIER, 'LEFT JOIN')})"

PRICE_POLICY_CONFLICTS = f"""
WITH a AS ({_CATALOG_ROWS}), b AS ({CAPTURE_PRICE}), c AS ({BACKFILL_PRICE})
SELECT sku, a.price AS catalog_price, b.price AS capture_price, c.price AS backfill_price, price_rows
FROM a JOIN b USING (sku) JOIN c USING (sku)
JOIN (SELECT sku, count(*) AS price_rows FROM unit_prices GROUP BY sku) USING (sku)
WHERE a.price IS DISTINCT FROM b.price OR a.price IS DISTINCT FROM c.price
"""

SALE_UNIT = """
SELECT sku, coalesce(min(trim(sale_unit, ' ')) FILTER (unit_type = 1), min(trim(sale_unit, ' '))) AS sale_unit
FROM unit_prices u WHERE u.sale_unit IS NOT NULL GROUP BY sku
"""

CATALOG_PAGES = """
SELECT sku, place // 100 + 1 AS page_no, (place % 100 + 1)::INT AS slot,
       ceil(count(*) OVER () / 100)::BIGINT AS total_pages
FROM (SELECT sku, row_number() OVER (ORDER BY length(sku), sku) - 1 AS place FROM products)
"""

CATALOG_PAGE_COUNT = "SELECT count(*) AS products, ceil(count(*) / 100)::BIGINT AS total_pages FROM products"

MATCH_REMOTE = f"""
SELECT p.sku, (SELECT count(*) FROM shop_products WHERE sku = p.sku) AS matches, id AS remote_id,
       {trim_sql("s.name")} AS name, stock_quantity, regular_price, {trim_sql("s.ean")} AS ean
FROM products p LEFT JOIN ({FIRST_LISTINGS}) s ON s.sku = p.sku
"""

UPSERT_EAN = f"""
WITH listed AS (
    SELECT id AS remote_id, meta_data, {trim_or_empty_sql("p.ean")} AS barcode,
           list_position(list_transform(meta_data, lambda entry: entry.key), '_alg_ean') AS first
    FROM shop_products JOIN products p USING (sku))
SELECT remote_id, entry_no::INT AS entry_no, entry.id AS meta_id, entry.key AS meta_key,
       CASE WHEN entry_no = first THEN barcode ELSE entry.value END AS meta_value
FROM (SELECT *, unnest(meta_data) AS entry, generate_subscripts(meta_data, 1) AS entry_no FROM listed)
UNION ALL
SELECT remote_id, (coalesce(len(meta_data), 0) + 1)::INT, 269384, '_alg_ean', barcode FROM listed WHERE first IS NULL
"""

FULL_SYNC = f"""
SELECT sku, CASE WHEN id IS NULL THEN 'create' ELSE 'update' END AS action, id AS remote_id,
       coalesce({trim_sql("name")}, 'Producto ' || sku) AS name, {trim_or_empty_sql("unit")} AS short_description,
       {trim_or_empty_sql("ean")} AS ean, coalesce(stock, 0)::DECIMAL(15,4) AS stock_quantity,
       coalesce(price, 0)::DECIMAL(18,2) AS regular_price,
       CASE WHEN regular_price = 0 THEN 'pending' ELSE 'publish' END AS status,
       nullif(min_stock, 0) AS low_stock_amount, nullif(remote_category_id, 0) AS remote_category_id
FROM ({PRODUCT_DETAILS})
LEFT JOIN (SELECT sku, min(id) AS id FROM shop_products GROUP BY sku) USING (sku)
LEFT JOIN (SELECT sku, stock FROM store_stock WHERE store = '01') USING (sku)
LEFT JOIN ({CATALOG_PRICE}) USING (sku)
"""

_RETURNED = f"""
    SELECT DISTINCT run_id, result ->> 'sku' AS sku FROM ({CALL_RESULTS})
    WHERE endpoint = 'products/batch' AND sku IS NOT NULL
"""

MARK_SYNCED = f"""
SELECT sku, sku IN (SELECT sku FROM ({_RETURNED}) WHERE run_id = (SELECT max(run_id) FROM shop_calls)) AS done
FROM products
"""

NEXT_PENDING_SKUS = f"""
SELECT sku, (row_number() OVER (ORDER BY length(sku), sku))::INT AS row_no
FROM ({MARK_SYNCED}) WHERE NOT done QUALIFY row_no <= 50
"""

RESUMABLE_FULL_SYNC = f"""
SELECT sku, (row_number() OVER (ORDER BY length(sku), sku) - 1) // 50 + 1 AS batch_no, action, remote_id,
       regular_price, stock_quantity, status
FROM ({FULL_SYNC}) JOIN ({MARK_SYNCED}) USING (sku) WHERE NOT done
"""

SYNC_PROGRESS = f"""
WITH returned AS MATERIALIZED ({_RETURNED}),
counted AS (
    SELECT run_id, calls, (SELECT count(*) FROM products) AS total,
           (SELECT count(*) FROM returned r JOIN products USING (sku) WHERE r.run_id = runs.run_id) AS done,
           (SELECT sku FROM products WHERE sku NOT IN (SELECT sku FROM returned r WHERE r.run_id = runs.run_id)
            ORDER BY length(sku), sku LIMIT 1) AS next_sku
    FROM (SELECT run_id, count(*) AS calls FROM shop_calls WHERE run_id IS NOT NULL GROUP BY run_id) runs)
SELECT run_id, calls, total, done,
       (((20000 * done + total) // nullif(2 * total, 0)) * 0.01)::DECIMAL(5,2) AS percent_done, next_sku
FROM counted
"""

CATALOG_DRIFT = f"""
WITH pairs AS (
    SELECT f.sku, remote_id, unnest([
        {{field: 'name', kind: 6, local_value: f.name, shop_value: {trim_or_empty_sql("s.name")}}},
        {{field: 'ean', kind: 6, local_value: f.ean, shop_value: {trim_or_empty_sql("s.ean")}}},
        {{field: 'short_description', kind: 6, local_value: f.short_description,
          shop_value: {trim_or_empty_sql("s.short_description")}}},
        {{field: 'regular_price', kind: 9, local_value: f.regular_price::VARCHAR,
          shop_value: coalesce(s.regular_price::VARCHAR, '0.00')}},
        {{field: 'stock_quantity', kind: 8, local_value: f.stock_quantity::VARCHAR,
          shop_value: coalesce(s.stock_quantity::VARCHAR, '0.0000')}}], recursive := true)
    FROM ({FULL_SYNC}) f JOIN shop_products s ON s.id = f.remote_id)
SELECT sku, field, remote_id, {trim_or_empty_sql("local_value")} AS local_value, shop_value,
       EXISTS (SELECT 1 FROM ({PENDING}) c WHERE c.item = sku AND c.kind = pairs.kind AND (c.kind <> 8 OR store = '01'))
           AS queued
FROM pairs WHERE {trim_or_empty_sql("pairs.local_value")} <> shop_value
"""

ORPHAN_SHOP_PRODUCTS = f"""
SELECT * FROM (
    SELECT id AS remote_id, s.sku,
           CASE WHEN {trim_or_empty_sql("s.sku")} = '' THEN 'no_sku'
                WHEN same.sku IS NULL AND near.sku IS NOT NULL THEN 'near_miss'
                WHEN same.sku IS NULL THEN 'unknown_sku'
                WHEN id > min(id) OVER (PARTITION BY s.sku) THEN 'shadowed'
                WHEN status = 'publish' AND coalesce(same.active, 0) = 0 THEN 'inactive' END AS problem,
           coalesce(same.sku, near.sku) AS local_sku
    FROM shop_products s
    LEFT JOIN products same ON same.sku = s.sku
    LEFT JOIN products near ON near.sku = ltrim({trim_sql("s.sku")}, '0'))
WHERE problem IS NOT NULL
"""

DUPLICATE_LISTING_GROUPS = f"""
WITH RECURSIVE listed AS (SELECT id, nullif({trim_or_empty_sql("sku")}, '') AS sku, {trim_or_empty_sql("ean")} AS ean FROM shop_products),
spokes AS (
    SELECT id, min(id) OVER (PARTITION BY sku) AS hub FROM listed WHERE sku IS NOT NULL
    UNION
    SELECT id, min(id) OVER (PARTITION BY ean) FROM listed WHERE ltrim(ean, '0') <> ''),
links AS (SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes),
reached (id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE b > origin),
grouped AS (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)
SELECT id AS remote_id, group_id, count(*) OVER same_group AS group_size,
       count(DISTINCT sku) OVER same_group AS sku_count
FROM grouped JOIN listed USING (id)
WINDOW same_group AS (PARTITION BY group_id)
QUALIFY group_size > 1
"""

RECATEGORIZE_PRODUCTS = f"""
WITH linked AS ({CATEGORY_SYNC})
SELECT sku, s.id AS remote_id, category_id, linked.remote_id AS remote_category_id,
       coalesce(len(s.categories), 0)::INT AS replaced
FROM products JOIN product_lines USING (line_code) JOIN linked USING (category_id)
JOIN ({FIRST_LISTINGS}) s USING (sku)
WHERE linked.remote_id <> 0
  AND NOT coalesce(list_contains(list_transform(s.categories, lambda entry: entry.id), linked.remote_id), false)
"""
