import json

import pytest

from tests.rows import (
    NOON,
    call,
    make_change,
    make_df,
    make_ledger_row,
    make_stock_change,
    values,
)
from tillbridge.operators.changes import compact_changes, filter_pending
from tillbridge.plans import category_sync, log_upkeep


def test_compaction_deduplicates_per_store_and_kind_and_is_idempotent(spark, out):
    changes = [
        make_stock_change(1, "5", 1, op="C"),
        make_stock_change(2, "5", 2, changed_at=NOON),
        make_stock_change(3, "5", 3, store="02"),
        make_change(4, 6, "5"),
        make_change(5, 10, "5"),
        make_change(6, 10, "00"),
        make_change(7, 9, "\t"),
        make_stock_change(8, "5", 9, synced_at=NOON),
    ]
    compacted = log_upkeep.compact_log(make_df(spark, "sync_log", changes), out)
    assert values(compacted, "id", "target", "superseded") == [
        (2, "product", 1),
        (3, "product", 0),
        (4, "product", 0),
        (5, "category", 0),
    ]
    assert values(compact_changes(compacted), "id") == [2, 3, 4, 5]


def test_acknowledgement_retains_newer_failed_and_unrelated_rows(spark, out):
    same_key_rows = [
        make_stock_change(change_id, "5", change_id) for change_id in (1, 2, 3)
    ]
    other_rows = [
        make_stock_change(0, "5", 1, store=None),
        make_change(4, 9, "5"),
        make_change(5, 6, "5"),
        make_ledger_row(6, 1, 1),
    ]
    null_item_rows = [make_change(7, 10, None), make_change(8, 10, None)]
    log = make_df(spark, "sync_log", [*same_key_rows, *other_rows, *null_item_rows])
    response = {
        "update": [{"id": 1, "error": {"code": "refused"}}, {"id": 1}],
        "create": [{"id": 1}],
    }
    calls = [
        call(1, "products/batch", response, change_ids=[2, 4, 6, 5]),
        call(2, "products/batch", json.dumps(response)[:-1], change_ids=[3]),
        call(3, "upsert_categories", [{"id": 1, "error": None}], change_ids=[8]),
    ]
    for _ in range(2):
        log = log_upkeep.acknowledge_confirmed(
            log, make_df(spark, "shop_calls", calls), out
        )
        assert values(log, "id") == [0, 3, 4, 5, 6]


def test_migration_adds_columns_maps_legacy_kinds_and_reports_unknown_kinds(
    spark, tmp_path, out
):
    kinds = [
        "server-venta",
        "server-compra",
        "web-venta  ",
        "8",
        None,
        "web-compra",
        "3.5",
    ]
    legacy_log = make_df(
        spark,
        "id INT, kind STRING, changed_at TIMESTAMP_NTZ",
        [(*row, NOON) for row in enumerate(kinds)],
    )
    legacy_log.write.parquet(str(tmp_path / "old"))
    make_df(spark, "sync_log", [make_stock_change(9, "5", 1)]).write.parquet(
        str(tmp_path / "current")
    )

    migrated = log_upkeep.migrate_logs(
        [str(tmp_path / "old"), str(tmp_path / "current")], out
    )
    assert migrated.dtypes == make_df(spark, "sync_log").dtypes
    assert [kind for _, kind in values(migrated, "id", "kind")] == [
        1,
        2,
        3,
        8,
        None,
        None,
        None,
        8,
    ]
    assert values(out.read(log_upkeep.UNKNOWN_KINDS)) == [(5, "web-compra"), (6, "3.5")]
    assert values(
        log_upkeep.migrate_logs(out.paths(log_upkeep.MIGRATED_LOG), out)
    ) == values(migrated)


def test_category_sync_links_confirmed_categories_and_keeps_failures_pending(
    spark, out
):
    bulk_changes = [
        make_change(change_id, 10, str(change_id), {"descripcion": "Other"})
        for change_id in range(100, 600)
    ]
    changes = [
        make_change(1, 10, "4", {"descripcion": "Food"}),
        make_change(2, 10, "4", {"descripcion": "Food & drink"}),
        make_change(3, 10, "5", {"descripcion": "Toys", "woocommerce_id": 305}),
        make_change(4, 10, "6", '{"descripcion":"Pe'),
    ]
    log = make_df(spark, "sync_log", [*changes, *bulk_changes])
    categories = make_df(
        spark,
        "categories",
        [(4, "Food", 1, None), (5, "Toys", 1, 305), (7, "Pets", 1, 307)],
    )
    results = [
        {"id": 904, "cod_cat_local": 4, "status": "created"},
        {"id": 0, "cod_cat_local": 5, "status": "error", "error": "name is taken"},
        {"id": 907, "cod_cat_local": 7, "status": "exists"},
    ]
    calls = make_df(
        spark, "shop_calls", [call(1, "upsert_categories", results, change_ids=[2, 3])]
    )

    merged = category_sync.sync_categories(log, categories, calls, out)
    assert values(merged, "category_id", "remote_id", "outcome", "echo") == [
        (4, 904, "linked", True),
        (5, 305, "retry", False),
        (7, 307, "idle", False),
    ]
    assert values(filter_pending(out.read(category_sync.BACKLOG)), "id") == [
        3,
        *range(100, 600),
    ]
    rejects = out.read(category_sync.REJECTS)
    assert values(rejects, "change_id", "reason") == [
        (3, "shop_error"),
        (4, "unreadable_payload"),
    ]
    requests = [
        json.loads(body)["categories"]
        for body in values(out.read(category_sync.REQUESTS), "request")
    ]
    assert max(map(len, requests)) == 100
    assert sorted(
        entry["cod_cat_local"] for entries in requests for entry in entries
    ) == [4, 5, *range(100, 600)]

    rerun_result = category_sync.sync_categories(log, merged, calls, out)
    assert values(rerun_result, "category_id", "remote_id", "echo") == [
        (4, 904, False),
        (5, 305, False),
        (7, 307, False),
    ]


@pytest.mark.parametrize(
    ("answers", "backlog"),
    [
        ([{"id": 905, "cod_cat_local": 5}], [1, 3]),
        (
            [{"cod_cat_local": 5, "status": "error"}, {"id": 904, "cod_cat_local": 4}],
            [2, 3],
        ),
        ([{"id": 906, "cod_cat_local": 6}], [1, 2, 3]),
    ],
    ids=["short", "reordered", "not asked for"],
)
def test_response_acknowledges_only_the_change_with_matching_category_id(
    spark, out, answers, backlog
):
    log = make_df(
        spark,
        "sync_log",
        [
            make_change(change_id, 10, item, {"descripcion": "Food"})
            for change_id, item in enumerate("456", 1)
        ],
    )
    calls = make_df(
        spark, "shop_calls", [call(1, "upsert_categories", answers, change_ids=[1, 2])]
    )
    category_sync.sync_categories(
        log, make_df(spark, "categories", [(4,), (5,), (6,)]), calls, out
    )
    assert values(out.read(category_sync.BACKLOG), "id") == backlog


def test_blank_name_supersedes_older_changes_but_corrupt_payload_does_not(spark, out):
    old_payload = {"descripcion": "Old"}
    blank_payload = {"descripcion": " "}
    changes = [
        make_change(10, 10, "4", old_payload, store="02"),
        make_change(11, 10, "4", blank_payload),
        make_change(12, 10, "5", old_payload),
        make_change(13, 10, "5", "{"),
    ]
    category_sync.sync_categories(
        make_df(spark, "sync_log", changes),
        make_df(spark, "categories"),
        make_df(spark, "shop_calls"),
        out,
    )
    assert values(out.read(category_sync.BACKLOG), "id") == [12]
