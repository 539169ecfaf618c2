import json
from collections import Counter

import pytest
from tests.rows import image, values
from tests.sql import run_sql
from tillbridge.functions.text import WHITE_SPACE
from tillbridge.plans import settle
from tillbridge.queries import sync as sync_queries
from tillbridge.queries import sync_sql

BREAD_PRODUCT = {
    "id": 11,
    "sku": "1",
    "name": "Pan ",
    "ean": None,
    "short_description": "UND",
    "low_stock_amount": 5,
    "regular_price": 2,
    "stock_quantity": 5,
    "categories": [{"id": 301}],
}
SALT_PRODUCT = {"id": 12, "sku": "2", "name": "Sal", "stock_quantity": None}


def test_sample_log_sync_converges_in_two_rounds(spark, data_dir):
    first_round, second_round = sorted(
        sync_queries.sync_until_settled(spark, data_dir).collect()
    )
    assert (
        first_round.failed,
        second_round.failed,
        second_round.rejected,
        second_round.echoes,
    ) == (0, 0, 0, 0)
    assert second_round.acknowledged == first_round.echoes > 0


def test_each_eligible_sample_log_entry_is_sent_exactly_once(spark, data_dir):
    def get_expected_rows(sql, action, fields="NULL", remote_id="remote_id"):
        return run_sql(
            data_dir,
            f"SELECT change_id, '{action}', {remote_id}, {fields} FROM ({sql})",
        )[1]

    api_fields_expr = "replace(replace(changed, 'ean', 'meta_data'), 'remote_category_id', 'categories')"
    sent_rows = sync_queries.send_batches(spark, data_dir).collect()
    assert Counter(
        (row.change_id, row.action, row.remote_id, row.fields) for row in sent_rows
    ) == Counter(
        get_expected_rows(sync_sql.CATEGORY_PAYLOADS, "category")
        + get_expected_rows(sync_sql.BACKFILL_NEW_PRODUCTS, "create", remote_id="NULL")
        + get_expected_rows(
            sync_sql.PRODUCT_PATCHES,
            "update",
            f"array_to_string(list_sort(split({api_fields_expr}, ',')), ',')",
        )
        + get_expected_rows(sync_sql.PRICE_PATCHES, "update", "'regular_price'")
        + get_expected_rows(sync_sql.STOCK_PATCHES, "update", "'stock_quantity'")
    )
    batch_sizes = Counter(
        (row.batch_key, row.action, row.endpoint) for row in sent_rows
    )
    assert max(batch_sizes.values()) <= 100
    assert len(batch_sizes) == len({row.batch_key for row in sent_rows})
    assert all(
        (endpoint == "upsert_categories") == (action == "category")
        for _, action, endpoint in batch_sizes
    )
    assert all(json.loads(row.entry).get("id") == row.remote_id for row in sent_rows)
