"""Migrate sync logs from legacy schemas, which have fewer columns and store ``kind`` as a string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbridge.codes import LEGACY_KINDS
from tillbridge.schemas import TABLES


def _parse_kind_code() -> Column:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {code}" for name, code in LEGACY_KINDS.items()
    )
    return F.expr(
        f"CASE trim(string(kind)) {when_clauses} ELSE try_cast(string(kind) AS INT) END"
    )


def migrate(log: DataFrame) -> DataFrame:
    """Convert a log to the current schema. Missing columns and unrecognized kinds (``unknown_kinds``) become null."""
    source_columns = {
        **{name: F.col(name) for name in log.columns},
        "kind": _parse_kind_code(),
    }
    return log.select(
        [
            source_columns.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(TABLES["sync_log"])
        ]
    )


def unknown_kinds(log: DataFrame) -> DataFrame:
    """Return the id and kind of each row whose non-null kind is neither a known legacy name nor an integer."""
    return log.filter(F.isnotnull("kind") & _parse_kind_code().isNull()).selectExpr(
        "id", "string(kind) AS kind"
    )
