"""Helpers for shop metadata. Keys can repeat, so it stays an array, and a key's first entry takes precedence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbridge.functions.documents import entries
from tillbridge.functions.text import null_as_empty


def _first_index(metadata: Column, key: str) -> Column:
    """Return the zero-based index of the key's first entry, or -1 if the key is missing."""
    return (F.array_position(metadata["key"], key) - 1).cast("INT")


def make_meta_entry(entry_id: int, key: str, value: Column) -> Column:
    """Build a metadata entry struct."""
    return F.struct(
        F.lit(entry_id).cast("BIGINT").alias("id"),
        F.lit(key).alias("key"),
        value.alias("value"),
    )


def get_meta_value(metadata: Column, key: str) -> Column:
    """Return the value of the key's first entry, or an empty string if it is missing or null."""
    return null_as_empty(F.get(metadata["value"], _first_index(metadata, key)))


def upsert_meta(metadata: Column, key: str, value: Column, new_id: int) -> Column:
    """Update the key's first entry, or append a new entry if the key is missing. Other entries are unchanged."""
    metadata = entries(metadata)
    match_index = _first_index(metadata, key)
    updated = F.transform(
        metadata,
        lambda entry, index: F.when(
            index == match_index, entry.withField("value", value)
        ).otherwise(entry),
    )
    return F.when(match_index >= 0, updated).otherwise(
        F.concat(metadata, F.array(make_meta_entry(new_id, key, value)))
    )
