"""DuckDB reference SQL for the change capture queries."""

from tillbridge.queries.catalog_sql import CAPTURE_PRICE
from tillbridge.queries.shared_sql import (
    FIRST_LISTINGS,
    LINE_CATEGORIES,
    extract_integer_sql,
    json_if_type_sql,
    json_number_sql,
    json_string_sql,
)
from tillbridge.queries.sync_sql import (
    BACKFILL_NEW_PRODUCTS,
    CATEGORY_SYNC,
    INCREMENTAL_SYNC,
)


def _changed_rows_sql(entity: str, change_condition: str, insert_op: str) -> str:
    return f"""
    SELECT DISTINCT ON (image_id) *, CASE WHEN old_row IS NULL THEN '{insert_op}' ELSE 'U' END AS op
    FROM row_images WHERE entity = '{entity}' AND new_row IS NOT NULL AND (old_row IS NULL OR {change_condition})
    """


def _any_text_differs_sql(*names: str) -> str:
    return " OR ".join(
        f"rtrim(coalesce(old_row.{name}, ''), ' ') <> rtrim(coalesce(new_row.{name}, ''), ' ')"
        for name in names
    )


def _any_value_differs_sql(*names: str) -> str:
    return " OR ".join(
        f"old_row.{name} IS DISTINCT FROM new_row.{name}" for name in names
    )


_ACTIVE_DIFFERS = "coalesce(old_row.active, 0) <> coalesce(new_row.active, 0)"
_PRODUCT_DIFFERS = f"""{_any_text_differs_sql("name", "unit", "line_code", "ean", "location")} OR {_ACTIVE_DIFFERS}
    OR coalesce(old_row.min_stock, -1) <> coalesce(new_row.min_stock, -1)"""

CAPTURE_STOCK_CHANGES = f"""
SELECT image_id, 8 AS kind, op, changed_at, item, store, new_row.stock AS stock
FROM ({_changed_rows_sql("stock", _any_value_differs_sql("stock"), "C")})
"""

CAPTURE_PRODUCT_CHANGES = f"""
SELECT image_id, 6 AS kind, op, changed_at, item, coalesce(trim(new_row.name, ' '), '') AS descripcion,
       coalesce(trim(new_row.unit, ' '), '') AS unidad, coalesce(trim(new_row.ean, ' '), '') AS codean,
       new_row.min_stock AS stockmin, coalesce(new_row.active, 0) AS activo, category_id AS categoria,
       remote_category_id
FROM ({_changed_rows_sql("product", _PRODUCT_DIFFERS, "C")}) LEFT JOIN ({LINE_CATEGORIES}) l ON l.line_code = new_row.line_code
"""

CAPTURE_PRICE_CHANGES = f"""
SELECT image_id, 9 AS kind, op, changed_at, item, coalesce(best.price, new_row.price) AS precio,
       coalesce(trim(CASE WHEN best.price IS NULL THEN w.sale_unit ELSE best.sale_unit END, ' '), '') AS unidad
FROM ({_changed_rows_sql("price", _any_value_differs_sql("price", "unit_type"), "I")}) w LEFT JOIN ({CAPTURE_PRICE}) best ON best.sku = item
WHERE item IN (SELECT sku FROM products)
"""

CAPTURE_CATEGORY_CHANGES = f"""
SELECT image_id, 10 AS kind, op, changed_at, item, coalesce(trim(new_row.name, ' '), '') AS descripcion,
       new_row.remote_id AS remote_id, coalesce(new_row.active, 0) AS activo
FROM ({_changed_rows_sql("category", f"{_any_text_differs_sql('name')} OR {_ACTIVE_DIFFERS} OR {_any_value_differs_sql('remote_id')}", "I")})
"""

CAPTURE_SALE_INSERTS = """
SELECT DISTINCT image_id, 1 AS kind, changed_at,
       CASE WHEN regexp_full_match(item, '[0-9]{1,18}') THEN item::BIGINT END AS sale_id
FROM row_images WHERE entity = 'sale' AND old_row IS NULL AND new_row IS NOT NULL
"""

CHANGE_CAPTURE = f"""
WITH changes AS (
    SELECT *, NULL::VARCHAR AS payload FROM ({CAPTURE_STOCK_CHANGES})
    UNION ALL BY NAME
    SELECT *, concat('{{"descripcion":', {json_string_sql("descripcion")}, ',"unidad":', {json_string_sql("unidad")},
                     ',"categoria":', {json_number_sql("categoria")},
                     ',"woocommerce_id_cat":', {json_number_sql("remote_category_id")},
                     ',"stockmin":', {json_number_sql("stockmin")}, ',"activo":', activo,
                     ',"codean":', {json_string_sql("codean")}, '}}') AS payload
    FROM ({CAPTURE_PRODUCT_CHANGES})
    UNION ALL BY NAME
    SELECT *, concat('{{"precio":', {json_number_sql("precio")}, ',"unidad":', {json_string_sql("unidad")}, '}}') AS payload
    FROM ({CAPTURE_PRICE_CHANGES})
    UNION ALL BY NAME
    SELECT *, concat('{{"descripcion":', {json_string_sql("descripcion")}, ',"woocommerce_id":', {json_number_sql("remote_id")},
                     ',"activo":', activo, '}}') AS payload
    FROM ({CAPTURE_CATEGORY_CHANGES}))
SELECT image_id, (SELECT coalesce(max(id), 0) FROM sync_log) + row_number() OVER (ORDER BY image_id) AS id, kind, op,
       changed_at, item, store, stock, payload
FROM changes
"""

MISSED_STOCK_WRITES = """
WITH writes AS (
    SELECT DISTINCT ON (image_id) *, item AS sku FROM row_images WHERE entity = 'stock' AND store IS NOT NULL),
links AS (
    SELECT *, lead(image_id) OVER same_key AS next_image_id, lead(old_row) OVER same_key AS next_row
    FROM writes WINDOW same_key AS (PARTITION BY sku, store ORDER BY image_id))
SELECT image_id, sku, store, new_row.stock AS written_stock, next_image_id,
       CASE WHEN next_image_id IS NULL THEN s.stock ELSE next_row.stock END AS found_stock
FROM links LEFT JOIN store_stock s USING (sku, store)
WHERE written_stock IS DISTINCT FROM found_stock
   OR (new_row IS NULL) <> CASE WHEN next_image_id IS NULL THEN s.sku IS NULL ELSE next_row IS NULL END
"""

# Each stage reads the previous stage's output through a CTE that shadows the source table of the same name.
CATALOG_ROUND_TRIP = f"""
WITH linked_categories AS MATERIALIZED ({CATEGORY_SYNC}),
new_changes AS MATERIALIZED (WITH categories AS (FROM linked_categories) FROM ({CHANGE_CAPTURE})),
whole_log AS MATERIALIZED (FROM sync_log UNION ALL BY NAME SELECT * EXCLUDE (image_id) FROM new_changes)
FROM (
    WITH sync_log AS (FROM whole_log),
    applied AS (
        SELECT item AS sku, nullif({extract_integer_sql("doc", "woocommerce_id_cat")}, 0) AS category
        FROM (SELECT *, {json_if_type_sql("payload", "OBJECT")} AS doc FROM sync_log WHERE kind = 6 AND synced_at IS NULL)
        WHERE doc IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY item)),
    lists AS (
        SELECT sku, list_transform(categories, lambda entry: entry.id) AS ids FROM ({FIRST_LISTINGS})
        UNION ALL SELECT sku, [remote_category_id] FROM ({BACKFILL_NEW_PRODUCTS}))
    SELECT synced.*, (SELECT count(*) FROM new_changes WHERE kind <> 10 AND item = synced.sku) AS captured,
           CASE WHEN category IS NULL OR list_contains(ids, category) THEN coalesce(array_to_string(ids, ','), '')
                ELSE category::VARCHAR END AS category_ids
    FROM ({INCREMENTAL_SYNC}) synced LEFT JOIN applied USING (sku) LEFT JOIN lists USING (sku))
"""
