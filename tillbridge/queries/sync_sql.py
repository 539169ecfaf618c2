"""Expected results of the sync queries in DuckDB SQL, using the trial settings."""

from tillbridge.queries.shared_sql import (
    CALL_RESULTS,
    FIRST_LISTINGS,
    IS_VALID_CHANGE,
    PENDING,
    VALUE_PERIODS,
    first_price_sql,
    extract_integer_sql,
    json_if_type_sql,
    trim_or_empty_sql,
    trim_sql,
)

BACKFILL_TIER = "CASE WHEN unit_type = 1 AND base THEN 1 WHEN unit_type = 1 THEN 2 WHEN base THEN 3 ELSE 4 END"

_DECODED = f"""
    SELECT *, nullif({trim_sql("doc ->> 'descripcion'")}, '') AS descripcion,
           nullif({trim_sql("doc ->> 'unidad'")}, '') AS unidad, nullif({trim_sql("doc ->> 'codean'")}, '') AS codean,
           {extract_integer_sql("doc", "categoria")} AS categoria, {extract_integer_sql("doc", "woocommerce_id_cat")} AS remote_category_id,
           (doc ->> 'stockmin')::DECIMAL(15,4) AS stockmin, {extract_integer_sql("doc", "activo")}::INT AS activo,
           (doc ->> 'precio')::DECIMAL(18,2) AS precio, {extract_integer_sql("doc", "woocommerce_id")} AS remote_id
    FROM (SELECT *, CASE WHEN kind <> 8 THEN {json_if_type_sql("payload", "OBJECT")} END AS doc FROM sync_log)
"""

# Shared CTEs: valid pending SKU changes, the latest change for each field group, and the shop's products.
COUNTED_CHANGES = f"""
WITH counted AS MATERIALIZED (
    SELECT *, item AS sku FROM ({_DECODED})
    WHERE kind IN (6, 8, 9) AND synced_at IS NULL AND {trim_or_empty_sql("item")} <> '' AND (kind = 8 OR doc IS NOT NULL)),
compacted AS (SELECT * FROM counted QUALIFY id = max(id) OVER (PARTITION BY sku, kind, store)),
last_product AS (SELECT * FROM counted WHERE kind = 6 QUALIFY id = max(id) OVER (PARTITION BY sku)),
last_price AS (SELECT * FROM counted WHERE kind = 9 QUALIFY id = max(id) OVER (PARTITION BY sku)),
last_stock AS (SELECT * FROM counted WHERE kind = 8 AND store = '01' QUALIFY id = max(id) OVER (PARTITION BY sku)),
shop AS ({FIRST_LISTINGS}),
creating AS (SELECT * FROM compacted ANTI JOIN shop USING (sku) QUALIFY id = min(id) OVER (PARTITION BY sku))
"""

PENDING_CHANGES = f"""
SELECT id, kind, changed_at, item, store, stock, payload, op,
       CASE WHEN kind = 10 THEN 'category' ELSE 'product' END AS target
FROM ({PENDING})
WHERE CASE WHEN kind = 10 THEN regexp_full_match(item, '[0-9]+') AND ltrim(item, '0') <> ''
           ELSE {trim_or_empty_sql("item")} <> '' END
"""

COMPACT_CHANGES = f"""
SELECT id, target, item, kind, store, op, changed_at, stock, payload, count(*) OVER same_key - 1 AS superseded
FROM ({PENDING_CHANGES})
WINDOW same_key AS (PARTITION BY item, kind, store)
QUALIFY id = max(id) OVER same_key
"""

NEXT_CHANGE_BATCH = f"""
SELECT id, (row_number() OVER (ORDER BY id))::INT AS row_no, kind, changed_at, store, item, stock, payload, op
FROM sync_log
WHERE id IN (SELECT max(id) FROM ({PENDING}) WHERE item IS NOT NULL AND op IS NOT NULL GROUP BY item, kind, op)
QUALIFY row_no <= 100
"""

LATEST_CHANGE_PER_ITEM = f"""
SELECT id, item_rank, item, kind, changed_at, store, stock
FROM sync_log JOIN (
    SELECT *, (row_number() OVER (ORDER BY changed_at DESC, length(item) DESC, item DESC))::INT AS item_rank
    FROM (SELECT item, max(changed_at) AS changed_at FROM ({PENDING}) WHERE kind <> 10 AND item IS NOT NULL
          GROUP BY item)) USING (item, changed_at)
WHERE item_rank <= 50
"""

DECODE_PAYLOADS = f"""
SELECT id, kind, CASE WHEN {trim_or_empty_sql("payload")} = '' THEN 'empty' WHEN doc IS NULL THEN 'corrupt' ELSE 'ok' END AS state,
       descripcion, unidad, codean, categoria, remote_category_id, stockmin, activo, precio, remote_id
FROM ({_DECODED}) WHERE kind IN (6, 9, 10)
"""

CATEGORY_PAYLOADS = f"""
SELECT item AS cod_cat_local, id AS change_id, descripcion AS name, remote_id
FROM ({_DECODED})
WHERE doc IS NOT NULL AND id IN (SELECT id FROM ({PENDING_CHANGES}) WHERE kind = 10)
QUALIFY id = max(id) OVER (PARTITION BY item) AND descripcion IS NOT NULL
"""

CATEGORY_SYNC = f"""
WITH answers AS (
    SELECT {extract_integer_sql("result", "cod_cat_local")} AS category_id, {extract_integer_sql("result", "id")} AS shop_id
    FROM ({CALL_RESULTS})
    WHERE endpoint = 'upsert_categories' AND shop_id IS NOT NULL AND (result ->> 'status') IS DISTINCT FROM 'error'
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY call_id DESC, position DESC) = 1),
judged AS (
    SELECT *, CASE WHEN pending_changes = 0 THEN 'idle' WHEN shop_id IS NULL THEN 'retry' ELSE 'linked' END AS outcome
    FROM (SELECT *, (SELECT count(*) FROM ({PENDING}) WHERE kind = 10 AND item = category_id::VARCHAR)
                        AS pending_changes
          FROM categories)
    LEFT JOIN answers USING (category_id))
SELECT category_id, name, active, CASE WHEN outcome = 'linked' THEN shop_id ELSE judged.remote_id END AS remote_id,
       outcome, pending_changes, outcome = 'linked' AND shop_id IS DISTINCT FROM judged.remote_id AS echo
FROM judged
"""

PRODUCT_PATCHES = f"""{COUNTED_CHANGES},
compared AS (
    SELECT sku, c.id AS change_id, s.id AS remote_id,
           nullif(descripcion, {trim_or_empty_sql("s.name")}) AS name,
           nullif(coalesce(codean, ''), {trim_or_empty_sql("s.ean")}) AS ean,
           nullif(coalesce(unidad, ''), {trim_or_empty_sql("s.short_description")}) AS short_description,
           nullif(stockmin, 0) AS level,
           level IS DISTINCT FROM nullif(s.low_stock_amount, 0) AS level_differs,
           list_transform(s.categories, lambda entry: entry.id) AS category_ids,
           CASE WHEN NOT coalesce(list_contains(category_ids, remote_category_id), false)
                THEN nullif(remote_category_id, 0) END AS category
    FROM last_product c JOIN shop s USING (sku))
SELECT sku, change_id, remote_id,
       concat_ws(',', CASE WHEN name IS NOT NULL THEN 'name' END, CASE WHEN ean IS NOT NULL THEN 'ean' END,
                 CASE WHEN short_description IS NOT NULL THEN 'short_description' END,
                 CASE WHEN level_differs THEN 'low_stock_amount' END,
                 CASE WHEN category IS NOT NULL THEN 'remote_category_id' END) AS changed,
       name, ean, short_description, CASE WHEN level_differs THEN level END AS low_stock_amount,
       category AS remote_category_id
FROM compared WHERE changed <> ''
"""

PRICE_PATCHES = f"""{COUNTED_CHANGES}
SELECT sku, c.id AS change_id, s.id AS remote_id, coalesce(s.regular_price, 0)::DECIMAL(18,2) AS shop_price,
       coalesce(precio, 0)::DECIMAL(18,2) AS regular_price
FROM last_price c JOIN shop s USING (sku) WHERE coalesce(precio, 0) <> shop_price
"""

STOCK_PATCHES = f"""{COUNTED_CHANGES}
SELECT sku, c.id AS change_id, s.id AS remote_id, coalesce(s.stock_quantity, 0)::DECIMAL(15,4) AS shop_stock,
       coalesce(stock, 0)::DECIMAL(15,4) AS stock_quantity
FROM last_stock c JOIN shop s USING (sku) WHERE coalesce(stock, 0) <> shop_stock
"""

_PATCHED = " UNION ALL ".join(
    f"SELECT sku, change_id FROM ({patches})"
    for patches in (PRODUCT_PATCHES, PRICE_PATCHES, STOCK_PATCHES)
)

FIRST_CREATE_PER_SKU = (
    f"{COUNTED_CHANGES} SELECT sku, id AS change_id, kind, store FROM creating"
)

BACKFILL_NEW_PRODUCTS = f"""{COUNTED_CHANGES},
drafts AS (
    SELECT c.sku, id, descripcion IS NULL AS backfilled, remote_category_id,
           CASE WHEN p.sku IS NULL THEN {{name: descripcion, unit: unidad, ean: codean, level: stockmin}}
                ELSE {{name: p.name, unit: p.unit, ean: p.ean, level: p.min_stock}} END AS source,
           coalesce(CASE WHEN b.sku IS NOT NULL THEN b.price WHEN p.sku IS NULL THEN precio END, 0) AS price
    FROM creating c
    LEFT JOIN products p ON p.sku = c.sku AND descripcion IS NULL
    LEFT JOIN ({first_price_sql(BACKFILL_TIER, "LEFT JOIN")}) b ON b.sku = c.sku AND descripcion IS NULL)
SELECT sku, id AS change_id, backfilled, coalesce({trim_sql("source.name")}, 'Producto ' || sku) AS name,
       {trim_or_empty_sql("source.unit")} AS short_description, {trim_or_empty_sql("source.ean")} AS ean,
       nullif(source.level, 0) AS low_stock_amount, nullif(remote_category_id, 0) AS remote_category_id,
       price::DECIMAL(18,2) AS regular_price, 0::DECIMAL(15,4) AS stock_quantity,
       CASE WHEN price = 0 THEN 'pending' ELSE 'publish' END AS status
FROM drafts
"""

ROUTE_ACTIONS = f"""{COUNTED_CHANGES},
routed AS (
    SELECT c.id AS change_id, s.id AS shop_id, CASE
        WHEN c.id NOT IN (SELECT id FROM counted) THEN 'rejected'
        WHEN c.id NOT IN (SELECT id FROM compacted) THEN 'superseded'
        WHEN c.id IN (SELECT id FROM creating) THEN 'create'
        WHEN s.id IS NULL THEN 'after_create'
        WHEN c.id IN (SELECT change_id FROM ({_PATCHED})) THEN 'update'
        ELSE 'noop' END AS action
    FROM ({PENDING}) c LEFT JOIN shop s ON s.sku = c.item WHERE kind <> 10)
SELECT change_id, action, CASE WHEN action IN ('update', 'noop') THEN shop_id END AS remote_id FROM routed
"""

INCREMENTAL_SYNC = f"""{COUNTED_CHANGES},
starts AS (
    SELECT sku, id AS remote_id, name, ean, short_description, low_stock_amount, regular_price, stock_quantity
    FROM shop SEMI JOIN counted USING (sku)
    UNION ALL
    SELECT sku, NULL, name, ean, short_description, low_stock_amount, regular_price, stock_quantity
    FROM ({BACKFILL_NEW_PRODUCTS}))
SELECT sku, s.remote_id,
       CASE WHEN s.remote_id IS NULL THEN 'create' WHEN sku IN (SELECT sku FROM ({_PATCHED})) THEN 'update'
            ELSE 'noop' END AS action,
       {trim_or_empty_sql("coalesce(d.descripcion, s.name)")} AS name,
       {trim_or_empty_sql("CASE WHEN d.id IS NULL THEN s.ean ELSE d.codean END")} AS ean,
       {trim_or_empty_sql("CASE WHEN d.id IS NULL THEN s.short_description ELSE d.unidad END")} AS short_description,
       nullif(CASE WHEN d.id IS NULL THEN s.low_stock_amount ELSE d.stockmin END, 0) AS low_stock_amount,
       coalesce(CASE WHEN p.id IS NULL THEN s.regular_price ELSE p.precio END, 0)::DECIMAL(18,2) AS regular_price,
       coalesce(CASE WHEN q.id IS NULL THEN s.stock_quantity ELSE q.stock END, 0)::DECIMAL(15,4) AS stock_quantity
FROM starts s LEFT JOIN last_product d USING (sku) LEFT JOIN last_price p USING (sku) LEFT JOIN last_stock q USING (sku)
"""

ACKNOWLEDGE_CHANGES = f"""
WITH acknowledged AS (
    SELECT *, id IN (SELECT change_ids[position] FROM ({CALL_RESULTS}) WHERE (result ->> 'error') IS NULL) AS confirmed
    FROM ({PENDING})),
carried AS (
    SELECT id, count(DISTINCT call_id) AS calls FROM (SELECT call_id, unnest(change_ids) AS id FROM shop_calls)
    GROUP BY id)
SELECT id, kind, item, store, op, coalesce(calls, 0) AS attempts
FROM acknowledged LEFT JOIN carried USING (id)
QUALIFY NOT coalesce(bool_or(confirmed) OVER (PARTITION BY item, kind, store ORDER BY id DESC), false)
"""

STUCK_CHANGES = rf"""
WITH backlog AS ({ACKNOWLEDGE_CHANGES}),
refused AS (
    SELECT change_ids[position] AS id, count(*) OVER (PARTITION BY id) AS refusals, called_at AS last_refused_at,
           coalesce(result ->> '$.error.message', result ->> 'error') AS message
    FROM ({CALL_RESULTS}) WHERE (result ->> 'error') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY call_id DESC, position DESC) = 1)
SELECT id, kind, item, store, refusals, last_refused_at,
       regexp_replace(message, '\b(c[ks]_)\w+', '\1XXXXX', 'g') AS last_error
FROM backlog JOIN refused USING (id)
"""

HIDDEN_STOCK_CHANGES = f"""
WITH changes AS (SELECT * FROM ({PENDING}) WHERE kind = 8 AND {trim_or_empty_sql("item")} <> '' AND op IS NOT NULL),
ours AS (SELECT * FROM changes WHERE store = '01' QUALIFY id = max(id) OVER (PARTITION BY item)),
hidden AS (
    SELECT item AS sku, ours.id AS change_id, coalesce(ours.stock, 0)::DECIMAL(15,4) AS stock,
           max(other.id) AS hidden_by
    FROM ours JOIN changes other USING (item, op)
    WHERE other.store IS DISTINCT FROM '01' AND other.id > ours.id GROUP BY ALL)
SELECT hidden.*, CASE WHEN id IS NOT NULL THEN coalesce(stock_quantity, 0) END::DECIMAL(15,4) AS shop_stock,
       coalesce(shop_stock > stock, false) AS oversells
FROM hidden LEFT JOIN ({FIRST_LISTINGS}) USING (sku)
"""

BACKLOG_SUMMARY = f"""
SELECT kind, store, count(*) AS changes, count(*) - count(named) AS blank_items,
       count(DISTINCT named) AS distinct_items, changes - blank_items - distinct_items AS superseded,
       first(named ORDER BY item_rows DESC, named) FILTER (named IS NOT NULL) AS busiest_item,
       min(changed_at) AS oldest_at, max(changed_at) AS newest_at
FROM (SELECT *, CASE WHEN {trim_or_empty_sql("item")} <> '' THEN item END AS named,
             count(*) OVER (PARTITION BY kind, store, item) AS item_rows
      FROM ({PENDING}))
GROUP BY kind, store
"""

HOT_SKUS = f"""
SELECT item AS sku, count(*) AS estimated_changes, (sum(count(*)) OVER ())::BIGINT AS total_changes
FROM sync_log WHERE kind IN (6, 8, 9) AND {trim_or_empty_sql("item")} <> ''
GROUP BY item QUALIFY estimated_changes * 1000 > total_changes
"""

CATALOG_HISTORY = VALUE_PERIODS

# Post-sync shop values for each changed SKU, limited to those that don't depend on how the changes are batched.
SYNCED_VALUES = f"""{COUNTED_CHANGES}
SELECT sku, s.id AS remote_id, last_change_id,
       CASE WHEN p.id IS NOT NULL THEN coalesce(p.precio, 0) WHEN s.id IS NOT NULL THEN coalesce(s.regular_price, 0)
       END::DECIMAL(18,2) AS regular_price,
       CASE WHEN q.id IS NOT NULL THEN coalesce(q.stock, 0) WHEN s.id IS NOT NULL THEN coalesce(s.stock_quantity, 0)
       END::DECIMAL(15,4) AS stock_quantity,
       CASE WHEN d.id IS NOT NULL THEN coalesce(d.codean, '') WHEN s.id IS NOT NULL THEN {trim_or_empty_sql("s.ean")} END AS ean
FROM (SELECT sku, max(id) AS last_change_id FROM counted GROUP BY sku)
LEFT JOIN shop s USING (sku) LEFT JOIN last_product d USING (sku) LEFT JOIN last_price p USING (sku)
LEFT JOIN last_stock q USING (sku)
"""

FOLLOW_QUEUE_STREAM = f"""
SELECT id, kind, item, store,
       CASE WHEN id NOT IN (SELECT id FROM ({PENDING})) THEN 'ignored' WHEN {IS_VALID_CHANGE} THEN 'handled'
            ELSE 'unusable' END AS outcome,
       regular_price, stock_quantity, ean
FROM sync_log LEFT JOIN ({SYNCED_VALUES}) ON id = last_change_id
"""
