"""Shared DuckDB SQL fragments. Each table is expected to be registered as a view of the same name."""


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\p{Z}\x09-\x0d\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def trim_or_empty_sql(expr: str) -> str:
    """Build SQL that trims a string and replaces null with ''."""
    return f"coalesce({trim_sql(expr)}, '')"


def json_if_type_sql(expr: str, json_type: str) -> str:
    """Build SQL that parses a string as JSON of type ``json_type`` (OBJECT or ARRAY), or yields null otherwise."""
    return f"(CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = '{json_type}' THEN {expr}::JSON END END)"


def json_string_sql(expr: str) -> str:
    """Build SQL that JSON-encodes a string character by character, trimming spaces and treating null as ''."""
    escaped = r"""CASE WHEN c IN ('"', '\') THEN '\' || c
        WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn-fr'[unicode(c) - 7]
        WHEN unicode(c) BETWEEN 0 AND 31 THEN '\' || printf('u%04X', unicode(c)) ELSE c END"""
    characters = f"list_transform(string_split(coalesce(trim({expr}, ' '), ''), ''), lambda c: {escaped})"
    return f"""concat('"', array_to_string({characters}, ''), '"')"""


def json_number_sql(expr: str) -> str:
    """Build SQL that JSON-encodes a number."""
    return f"coalesce({expr}::VARCHAR, 'null')"


def extract_integer_sql(document: str, key: str) -> str:
    """Build SQL that extracts a JSON key's value if it is an integer, or yields null otherwise."""
    return (
        f"CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast({document} ->> '{key}' AS BIGINT) END"
    )


def net_and_tax_sql(gross: str, rate: str = "18") -> tuple[str, str]:
    """Build SQL that splits gross into net and tax, using integer cents because DuckDB divides decimals as doubles."""
    cents = f"(abs({gross})::DECIMAL(30,2) * 100)::HUGEINT"
    basis_points = f"({rate}::DECIMAL(10,2) * 100)::HUGEINT"

    def prorate_sql(weight: str) -> str:
        rounded = f"(2 * {cents} * {weight} + 10000 + {basis_points}) // (2 * (10000 + {basis_points}))"
        return f"((sign({gross}) * ({rounded}))::DECIMAL(30,0) * 0.01)::DECIMAL(18,2)"

    return prorate_sql("10000"), prorate_sql(basis_points)


def latest_entries_sql(endpoint: str) -> str:
    """Build SQL that selects the latest ``entry`` per ``id`` from the endpoint's response pages."""
    return f"""
    SELECT {extract_integer_sql("entry", "id")} AS id, entry
    FROM (
        SELECT call_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
        FROM (SELECT call_id, {json_if_type_sql("response", "ARRAY")} -> '$[*]' AS entries
              FROM shop_calls WHERE endpoint = '{endpoint}'))
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY call_id DESC, position DESC) = 1
    """


def first_price_sql(tier: str, join_type: str = "JOIN") -> str:
    """Build SQL that selects each SKU's first price row, ordered by the ``tier`` expression.

    The expression can reference ``base``, which is true for rows in the product's base unit.
    """
    return f"""
    SELECT sku, sale_unit, {tier} AS tier, price, cost
    FROM (SELECT sku, trim(sale_unit, ' ') AS sale_unit, unit_type, price, cost,
                 trim(u.sale_unit, ' ') = trim(unit, ' ') AS base
          FROM unit_prices u {join_type} products USING (sku))
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY tier, sale_unit NULLS LAST, price NULLS LAST) = 1
    """


# One row per result of each landed write call, with its 1-based position in the call.
CALL_RESULTS = f"""
    SELECT call_id, called_at, endpoint, run_id, change_ids, unnest(results) AS result,
           generate_subscripts(results, 1) AS position
    FROM (
        SELECT *, CASE endpoint
            WHEN 'products/batch' THEN list_concat({json_if_type_sql("response", "OBJECT")} -> '$.create[*]',
                                                   {json_if_type_sql("response", "OBJECT")} -> '$.update[*]')
            WHEN 'upsert_categories' THEN {json_if_type_sql("response", "ARRAY")} -> '$[*]' END AS results
        FROM shop_calls)
"""

FIRST_LISTINGS = "SELECT * FROM shop_products QUALIFY row_number() OVER (PARTITION BY sku ORDER BY id) = 1"

LINE_CATEGORIES = """
    SELECT line_code, category_id, remote_id AS remote_category_id
    FROM product_lines JOIN categories USING (category_id)
"""

PENDING = "SELECT * FROM sync_log WHERE kind IN (6, 8, 9, 10) AND synced_at IS NULL"

# True if a change has a valid item and, where its kind requires one, a parseable payload.
IS_VALID_CHANGE = f"""coalesce(
    CASE WHEN kind = 10 THEN regexp_full_match(item, '0*[1-9][0-9]*') ELSE {trim_or_empty_sql("item")} <> '' END
    AND (kind = 8 OR {json_if_type_sql("payload", "OBJECT")} IS NOT NULL), false)"""

# Validity periods for each price and stock level (SCD Type 2).
VALUE_PERIODS = f"""
WITH changes AS (
    SELECT id, item AS sku, kind, CASE WHEN kind = 8 THEN store END AS store, changed_at,
           CASE WHEN kind = 9 THEN coalesce(try_cast(doc ->> 'precio' AS DECIMAL(18,2)), 0) END AS price,
           CASE WHEN kind = 8 THEN coalesce(stock, 0) END AS stock
    FROM (SELECT *, {json_if_type_sql("payload", "OBJECT")} AS doc FROM sync_log)
    WHERE {trim_or_empty_sql("item")} <> '' AND (kind = 8 OR kind = 9 AND doc IS NOT NULL)),
timed AS (SELECT *, max(changed_at) OVER (PARTITION BY sku, kind, store ORDER BY id) AS valid_from FROM changes),
survivors AS (FROM timed QUALIFY id = max(id) OVER (PARTITION BY sku, kind, store, valid_from)),
starts AS (
    FROM survivors
    QUALIFY coalesce(price, stock)
        IS DISTINCT FROM lag(coalesce(price, stock)) OVER (PARTITION BY sku, kind, store ORDER BY id))
SELECT id AS change_id, sku, kind, store, price, stock, valid_from,
       lead(valid_from) OVER (PARTITION BY sku, kind, store ORDER BY id) AS valid_to
FROM starts
"""
