"""Sink for the retailer's live database, using one transaction per order.

Spark's JDBC writer commits per partition and table, so a clerk could open a quote that has no lines yet. Instead, each
task holds one DB-API connection and writes an order to all three tables atomically. Clerks also create quotes, so the
database generates the quote ids; the id assigned by intake is only used to join outcomes back to the intake tables.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.settings import require

OUTCOMES = "order_id BIGINT, quote_id BIGINT, database_quote_id BIGINT, outcome STRING, error STRING"


@dataclass(frozen=True)
class TargetTable:
    """A table to insert into. ``columns`` maps source column names to target names, or to ``None`` to omit them."""

    name: str
    columns: Mapping[str, str | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in (self.name, *filter(None, self.columns.values())):
            require(
                re.fullmatch(r"\w+(\.\w+)*", name), f"{name!r} is not a plain SQL name"
            )

    def column(self, name: str) -> str | None:
        """Return the target name for a source column, or ``None`` if the column is omitted."""
        return self.columns.get(name, name)


@dataclass(frozen=True)
class Database:
    """Target database for publishing quotes.

    ``connect`` runs on the executors and must return a DB-API connection with autocommit disabled.
    ``placeholder`` is that connection's bind parameter marker. Add a unique index on the ledger's order id and kind
    so that concurrent attempts of the same task cannot both succeed.

    The quote table must generate its own ids. Each new id is read from ``cursor.lastrowid`` or, for databases that
    do not set it, from ``last_id_query``, which must be scoped to the connection, e.g. ``SELECT lastval()``.
    """

    connect: Callable[[], Any]
    quotes: TargetTable = TargetTable("quotes")
    lines: TargetTable = TargetTable("quote_lines")
    ledger: TargetTable = TargetTable("order_ledger")
    placeholder: str = "?"
    connections: int = 4
    last_id_query: str | None = None

    def publish(
        self, quotes: DataFrame, lines: DataFrame, ledger: DataFrame
    ) -> DataFrame:
        """Publish each order and return its ``outcome``: published, already_there or failed.

        Failed orders are rolled back and have an ``error``. ``database_quote_id`` is the quote's id in the database.
        The inserts run as a side effect of evaluating the result, so write it out once and read the saved copy.
        """

        def nest_as_struct(rows: DataFrame, name: str) -> DataFrame:
            return rows.selectExpr("quote_id", f"struct(*) AS {name}")

        def publish_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                with closing(self.connect()) as connection:
                    outcomes = [
                        self._publish_order(connection, order)
                        for order in batch.to_pylist()
                    ]
                types = {
                    "database_quote_id": pa.int64(),
                    "outcome": pa.string(),
                    "error": pa.string(),
                }
                arrays = {
                    name: pa.array([row.get(name) for row in outcomes], dtype)
                    for name, dtype in types.items()
                }
                yield pa.record_batch(
                    {
                        "order_id": batch["order_id"],
                        "quote_id": batch["quote_id"],
                        **arrays,
                    }
                )

        # All lines of a quote come from a single request, which bounds the size of collect_list.
        lines_by_quote = (
            nest_as_struct(lines, "line")
            .groupBy("quote_id")
            .agg(F.expr("sort_array(collect_list(line)) AS lines"))
        )
        return (
            nest_as_struct(ledger, "entry")
            .join(nest_as_struct(quotes, "header"), "quote_id")
            .join(lines_by_quote, "quote_id")
            .selectExpr("entry.order_id", "*")
            .repartition(self.connections, "quote_id")
            .mapInArrow(publish_partition, OUTCOMES)
        )

    def _publish_order(self, connection: Any, order: dict) -> dict:
        ledger_entry = order["entry"]
        cursor = connection.cursor()
        key_columns = [
            name for name in ("order_id", "kind") if self.ledger.column(name)
        ]
        predicate = " AND ".join(
            f"{self.ledger.column(name)} = {self.placeholder}" for name in key_columns
        )
        try:
            lookup_sql = f"SELECT {self.ledger.column('quote_id') or 'NULL'} FROM {self.ledger.name} WHERE {predicate}"
            cursor.execute(lookup_sql, [ledger_entry[name] for name in key_columns])
            if existing_rows := cursor.fetchall():
                quote_id = existing_rows[0][0]
            else:
                quote_id = self._insert_header(cursor, order["header"])
                for target, rows in (
                    (self.lines, order["lines"]),
                    (self.ledger, [ledger_entry]),
                ):
                    cursor.executemany(
                        *self._insert(
                            target, [row | {"quote_id": quote_id} for row in rows]
                        )
                    )
            connection.commit()
        except Exception as exc:
            connection.rollback()
            return {"outcome": "failed", "error": f"{type(exc).__name__}: {exc}"}
        outcome = "already_there" if existing_rows else "published"
        return {
            "outcome": outcome,
            "database_quote_id": None if quote_id is None else int(quote_id),
        }

    def _insert_header(self, cursor: Any, header: dict) -> int:
        """Insert a quote header without its id and return the database-generated id."""
        header_without_id = {
            name: value for name, value in header.items() if name != "quote_id"
        }
        statement, (values,) = self._insert(self.quotes, [header_without_id])
        cursor.execute(statement, values)
        if self.last_id_query:
            cursor.execute(self.last_id_query)
        quote_id = cursor.fetchone()[0] if self.last_id_query else cursor.lastrowid
        require(
            quote_id,
            "the database did not report the new quote's id; set last_id_query",
        )
        return int(quote_id)

    def _insert(self, target: TargetTable, rows: list[dict]) -> tuple[str, list[list]]:
        names = [name for name in rows[0] if target.column(name)]
        columns = ", ".join(map(target.column, names))
        placeholders = ", ".join([self.placeholder] * len(names))
        statement = f"INSERT INTO {target.name} ({columns}) VALUES ({placeholders})"
        return statement, [[row[name] for name in names] for row in rows]
