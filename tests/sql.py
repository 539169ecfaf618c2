"""Comparing a query's result with the same question put to DuckDB."""

import json
import os
from collections import Counter

import duckdb

from tillbridge.schemas import TABLES


def run_sql(folder, sql):
    """The column names and the rows of a statement over the folder's tables."""
    with duckdb.connect() as database:
        for name in TABLES:
            path = f"{folder}/{name}.parquet"
            database.execute(
                f"CREATE VIEW {name} AS FROM '{f'{path}/*.parquet' if os.path.isdir(path) else path}'"
            )
        cursor = database.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result, folder, sql, json_columns=()):
    """Same columns and exactly the same rows. ``json_columns`` may be laid out differently."""
    columns, expected = run_sql(folder, sql)
    assert result.columns == columns

    def comparable(row):
        return tuple(
            (
                json.dumps(json.loads(value), sort_keys=True)
                if name in json_columns and value
                else value
            )
            for name, value in zip(columns, row)
        )

    found = (row.values() for row in result.toArrow().to_pylist())
    assert Counter(map(comparable, found)) == Counter(map(comparable, expected))
