import json
from decimal import Decimal

import pytest

from tests.rows import values
from tests.sql import run_sql
from tillbridge.queries import catalog, catalog_sql
from tillbridge.settings import SyncSettings

SKUS = [str(number) for number in range(90, 115)]
BATCHES_OF_TEN = SyncSettings(full_sync_batch_size=10)


def test_sample_payloads_match_reference_sql(spark, data_dir):
    columns, rows = run_sql(data_dir, catalog_sql.FULL_SYNC)
    expected_by_sku = {row[0]: dict(zip(columns, row)) for row in rows}
    for sku, action, payload in catalog.product_payloads(spark, data_dir).collect():
        entry = json.loads(payload, parse_float=Decimal)
        categories = entry.pop("categories")
        assert entry.pop("manage_stock") is True
        mapped_fields = {
            "action": action,
            "remote_id": entry.pop("id", None),
            "ean": entry.pop("meta_data")[0]["value"],
            "remote_category_id": categories[0]["id"] if categories else None,
        }
        assert entry | mapped_fields == expected_by_sku.pop(sku)
    assert not expected_by_sku
