"""Strict JSON parsing and serialization of explicit nulls.

``from_json`` alone is too permissive for potentially malformed input: it ignores anything after the first value,
and returns the same result for a syntax error as for an empty object. A truncated payload would then parse as
"no price" and zero the price in the shop. To prevent this, a sentinel is appended before parsing. The parser
reaches it only if the input is exactly one well-formed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end of document"
_CORRUPT_RECORD_COLUMN = "flawed_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def _parse_wrapped(
    prefix: str, json_col: Column | str, suffix: str, schema: str
) -> Column:
    return F.from_json(
        F.concat(F.lit(prefix), json_col, F.lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )


def is_json_object(json_col: Column | str) -> Column:
    """Check that the input is a single well-formed JSON object, without materializing its values. Never null."""
    parsed = _parse_wrapped(
        "[",
        json_col,
        f',{{"{_END_SENTINEL}":1}}]',
        f"ARRAY<STRUCT<`{_END_SENTINEL}` INT>>",
    )
    return parsed.eqNullSafe(
        F.expr(
            f"array(named_struct('{_END_SENTINEL}', int(NULL)), named_struct('{_END_SENTINEL}', 1))"
        )
    )


def extract_fields(json_col: Column | str, schema: str) -> Column:
    """Extract the schema's fields from a string known to be a JSON object. Fields with a type mismatch are null."""
    return F.from_json(json_col, schema, _STRICT_JSON_OPTIONS)


def _parse_strict(json_col: Column | str, data_type: str) -> Column:
    """Parse JSON in a single pass, returning null unless it is well-formed and fully matches ``data_type``."""
    schema = f"value ARRAY<{data_type}>, `{_END_SENTINEL}` INT, {_CORRUPT_RECORD_COLUMN} STRING"
    parsed = _parse_wrapped(
        '{"value":[', json_col, f',null],"{_END_SENTINEL}":1}}', schema
    )

    def is_valid(record: Column) -> Column:
        is_single_value = (F.array_size(record["value"]) == 2) & F.get(
            record["value"], 1
        ).isNull()
        return (
            is_single_value
            & record[_END_SENTINEL].isNotNull()
            & record[_CORRUPT_RECORD_COLUMN].isNull()
        )

    return F.get(F.filter(F.array(parsed), is_valid), 0)["value"][0]


def parse_object(json_col: Column | str, schema: str) -> Column:
    """Parse a JSON object into a struct, or return null for any other input. Fields with a type mismatch are null."""
    fallback = F.when(is_json_object(json_col), extract_fields(json_col, schema))
    return F.coalesce(_parse_strict(json_col, f"STRUCT<{schema}>"), fallback)


def split_json_array(json_col: Column | str) -> Column:
    """Split a string known to be a JSON array into one string per element."""
    return F.get(_parse_wrapped("[", json_col, "]", "ARRAY<ARRAY<STRING>>"), 0)


def parse_array(json_col: Column | str, schema: str) -> Column:
    """Parse a JSON array into structs with the given schema, or return null for any other input.

    One element with a schema mismatch would invalidate a typed parse of the array, so fall back to per-element parsing.
    """
    is_well_formed = _parse_wrapped(
        '{"value":', json_col, f',"{_END_SENTINEL}":1}}', f"`{_END_SENTINEL}` INT"
    )[_END_SENTINEL].isNotNull()
    fallback = F.transform(
        F.when(is_well_formed, split_json_array(json_col)),
        lambda element: extract_fields(element, schema),
    )
    return F.coalesce(_parse_strict(json_col, f"ARRAY<STRUCT<{schema}>>"), fallback)


def entries(array: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return F.ifnull(array, F.array())


def array_size_or_zero(array: Column | str) -> Column:
    """Return the size of the array, or 0 if it is null."""
    return F.zeroifnull(F.array_size(array))


def explicit_null(value: Column) -> Column:
    """Make ``to_json`` write the value even when null. The shop clears null fields and keeps omitted ones."""
    return F.coalesce(value.cast("variant"), F.parse_json(F.lit("null")))


def with_pushdown_barrier(value: Column) -> Column:
    """Prevent predicate pushdown from recomputing an expensive expression. Select the result as its own column.

    Spark pushes a filter below a projection by inlining the projected expression once per reference.
    Filters on a generator's output are not pushed down, and exploding a one-element array leaves the rows unchanged.
    """
    return F.explode(F.array(value))
