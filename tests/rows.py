"""Helpers for building small input tables. All people, orders and secrets are synthetic test data."""

import base64
import hmac
import json
import os
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbridge.queries.orders_sql import SAMPLE_SECRET
from tillbridge.schemas import TABLES
from tillbridge.settings import IntakeSettings
from tillbridge.sources.tables import ParquetTables

INTAKE_SETTINGS = IntakeSettings(SAMPLE_SECRET)
NOON = datetime(2024, 6, 5, 12)
EXCHANGE_RATE_ROW = {"rate_date": NOON, "official": 3.75}


def time_at(seconds):
    return NOON + timedelta(seconds=seconds)


@cache
def _arrow_schema(schema):
    return to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))


def _coerce_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if pa.types.is_struct(arrow_type):
        return {
            name: _coerce_value(child, arrow_type.field(name).type)
            for name, child in value.items()
        }
    if pa.types.is_list(arrow_type):
        return [_coerce_value(element, arrow_type.value_type) for element in value]
    return value


def _arrow_table(schema, rows):
    arrow_schema = _arrow_schema(schema)
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    )
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(arrow_schema)) for row in row_dicts], arrow_schema
    )


def make_df(spark, schema, rows=()):
    """Build a DataFrame from dicts or tuples. ``schema`` is a table name or DDL string; missing fields are null."""
    return spark.createDataFrame(
        _arrow_table(schema, rows), StructType.fromDDL(TABLES.get(schema, schema))
    )


def append_file(tables, table_name, rows):
    """Append rows to a table as a new Parquet file, timestamped so that streams read files in append order."""
    table_dir = f"{tables.folder}/{table_name}.parquet"
    os.makedirs(table_dir, exist_ok=True)
    file_index = len(os.listdir(table_dir))
    pq.write_table(_arrow_table(table_name, rows), f"{table_dir}/_unfinished")
    os.utime(f"{table_dir}/_unfinished", (time_at(file_index).timestamp(),) * 2)
    os.rename(f"{table_dir}/_unfinished", f"{table_dir}/part-{file_index}.parquet")


def make_tables(spark, data_dir, **rows):
    """Create all input tables in ``data_dir``. Each table is empty unless rows are given for it."""
    tables = ParquetTables(spark, data_dir)
    for table_name in TABLES:
        append_file(tables, table_name, rows.pop(table_name, ()))
    assert not rows, f"unknown tables: {rows}"
    return tables


def values(df, *columns):
    """Collect sorted rows (nulls last) as tuples, or as scalars if a single column is requested."""
    rows = df.select(*columns or df.columns).collect()
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def sign(body, secret=SAMPLE_SECRET):
    return base64.b64encode(
        hmac.digest(secret.encode(), body.encode(), "sha256")
    ).decode()


def order(order_id, **overrides):
    """Build the JSON body of a valid order."""
    defaults = {
        "id": order_id,
        "status": "processing",
        "date_created": "2024-06-05T18:36:48",
        "total": "11.80",
        "line_items": [{"sku": "1", "quantity": 1, "price": 11.8}],
    }
    return json.dumps(defaults | overrides)


def delivery(request_id, body, **overrides):
    """Build a correctly signed webhook request row. ``received_at`` increases with ``request_id``."""
    defaults = {
        "request_id": request_id,
        "received_at": time_at(request_id),
        "ip": "192.0.2.1",
        "content_type": "application/json",
        "headers": {"x-wc-webhook-signature": sign(body or "")},
        "body": body,
    }
    return defaults | overrides


def make_change(change_id, kind, item, payload=None, **overrides):
    """Build a pending sync log row."""
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    defaults = {
        "id": change_id,
        "kind": kind,
        "changed_at": time_at(change_id),
        "item": item,
        "payload": payload_text,
        "op": "U",
    }
    return defaults | overrides


def make_stock_change(change_id, sku, stock, store="01", **overrides):
    return make_change(change_id, 8, sku, stock=stock, store=store, **overrides)


def make_ledger_row(row_id, order_id, quote_id, **overrides):
    return {
        "id": row_id,
        "kind": 3,
        "changed_at": time_at(row_id),
        "sale_id": order_id,
        "quote_id": quote_id,
    } | overrides


def image(image_id, entity, item, old_row, new_row, **overrides):
    defaults = {
        "image_id": image_id,
        "changed_at": time_at(image_id),
        "entity": entity,
        "item": item,
    }
    return defaults | {"old_row": old_row, "new_row": new_row} | overrides


def call(call_id, endpoint, response, **overrides):
    """Build a row for an ingested shop API call. Responses other than strings and None are serialized as JSON."""
    response_text = (
        response
        if response is None or isinstance(response, str)
        else json.dumps(response)
    )
    return {
        "call_id": call_id,
        "called_at": time_at(call_id),
        "endpoint": endpoint,
        "response": response_text,
    } | overrides
