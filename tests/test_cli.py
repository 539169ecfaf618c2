import json
import uuid
from datetime import datetime
from pathlib import Path

import pytest

from tests.rows import (
    EXCHANGE_RATE_ROW,
    append_file,
    make_change,
    delivery,
    make_df,
    image,
    make_ledger_row,
    make_tables,
    order,
    make_stock_change,
    values,
)
from tillbridge.cli import main
from tillbridge.plans import log_upkeep, order_intake, order_upkeep
from tillbridge.sources.output import OutputFolder


@pytest.fixture
def tables(spark, tmp_path):
    return make_tables(
        spark,
        tmp_path / "tables",
        exchange_rates=[EXCHANGE_RATE_ROW],
        products=[("1", "Pan"), ("2", "Sal")],
        store_stock=[("1", "01", 3)],
        shop_products=[{"id": 11, "sku": "1"}],
        sync_log=[make_ledger_row(1, 100, 40)],
        row_images=[image(1, "stock", "1", None, {"stock": 3}, store="01")],
        webhook_deliveries=[delivery(1, order(7))],
    )


@pytest.fixture
def run(tables, out, capsys):
    def run_command(*arguments):
        main(
            [
                *arguments,
                "--tables",
                tables.folder,
                *([] if arguments[0] == "query" else ["--output", out.root]),
            ]
        )
        return capsys.readouterr().out.strip()

    return run_command


def test_intake_then_serve_from_landed_files(run, out, tmp_path):
    assert run("intake", "--store", "07") == "stored 1 orders"
    lines = [
        json.dumps(delivery(order_id, order(order_id)), default=datetime.isoformat)
        for order_id in (7, 8)
    ]
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "a.jsonl").write_text("\n".join(lines))
    assert "orders_stored" in run(
        "serve", "--once", "--no-sync", "--landed", str(tmp_path / "landed")
    )
    assert values(order_intake.read_stored_orders(out), "order_id", "store") == [
        (7, "07"),
        (8, "01"),
    ]


@pytest.mark.parametrize("command", [["intake"], ["serve", "--once", "--no-sync"]])
def test_truncated_landed_line_is_recorded_once(run, out, tmp_path, command):
    # The second line is deliberately truncated.
    line = json.dumps(delivery(1, order(7)), default=datetime.isoformat)
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "a.jsonl").write_text(f"{line}\n{line[:40]}")
    for _ in range(2):
        run(*command, "--landed", str(tmp_path / "landed"))
    assert values(order_intake.read_stored_orders(out), "order_id") == [7]
    assert values(out.read(order_intake.DAMAGED_LINES), "line") == [line[:40]]


def test_sync_write_remaining_excludes_processed_changes(spark, tables, run, out):
    append_file(
        tables,
        "sync_log",
        [
            make_stock_change(2, "1", 5),
            make_stock_change(3, "1", 6),
            make_change(4, 9, "1", "{bad"),
            make_change(5, 2, "1"),
        ],
    )
    run("sync", "--dry-run", "--write-remaining")
    dry_run_out = OutputFolder(spark, f"{out.root}/dry-run")
    assert values(dry_run_out.read(log_upkeep.REMAINING_LOG), "id") == [1, 5]
    append_file(
        tables,
        "sync_log",
        [make_stock_change(6, "1", 7), make_stock_change(0, "1", 7, store="02")],
    )
    assert values(
        log_upkeep.remove_handled(tables.read("sync_log"), dry_run_out), "id"
    ) == [0, 1, 5, 6]


def test_reads_tables_listed_in_jdbc_config_from_database(spark, run, tmp_path):
    # Use Spark's bundled Derby as an embedded in-memory database, so no server is started.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    stock = make_df(
        spark, "ITEM INT, SHOP STRING, QTY INT", [(8, "01", 2), (9, "01", 0)]
    )
    stock.coalesce(1).write.option("createTableColumnTypes", "SHOP VARCHAR(8)").jdbc(
        url, "LEVELS"
    )
    column_mapping = '{ sku = "ITEM", store = "SHOP", stock = "QTY" }'
    (tmp_path / "office.toml").write_text(
        f'url = "{url}"\n[tables.store_stock]\nname = "LEVELS"\ncolumns = {column_mapping}'
    )
    export_dir = run("export", "--store", "01", "--jdbc", str(tmp_path / "office.toml"))
    assert [file.read_text() for file in Path(export_dir).glob("*.csv")] == ["8\n"]


def test_full_sync_export_purge_and_query(spark, run, out, tmp_path):
    assert (
        run("full-sync", "--dry-run", "--run-id", "monday")
        == "2 of 2 products are done (100.00%)"
    )
    assert [
        file.read_text() for file in Path(run("export", "--store", "01")).glob("*.csv")
    ] == ["1\n"]

    (tmp_path / "orders.csv").write_text("100\n")
    run("purge", "--orders", str(tmp_path / "orders.csv"))
    assert (
        out.has(order_upkeep.PURGED_LOG) and out.read(order_upkeep.PURGED_LOG).isEmpty()
    )

    assert "accepted" in run("query", "classify_webhooks")
    run("query", "latest_products", "--save", str(tmp_path / "saved"))
    assert values(spark.read.parquet(str(tmp_path / "saved")), "row_no", "sku") == [
        (1, "2"),
        (2, "1"),
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["intake"], "secret is missing"),
        (["sync"], "--shop-url or --dry-run"),
        (["sync", "--shop-url", "https://shop.example"], "key or secret is missing"),
        (
            ["full-sync", "--dry-run", "--run-id", "monday", "--batch-size", "5"],
            "10 to 100",
        ),
        (["export"], "--store"),
    ],
)
def test_invalid_invocation_exits_with_error_and_writes_nothing(
    run, out, capsys, monkeypatch, arguments, message
):
    for name in ("WEBHOOK_SECRET", "SHOP_KEY"):
        monkeypatch.delenv(f"TILLBRIDGE_{name}", raising=False)
    with pytest.raises(SystemExit):
        run(*arguments)
    assert message in capsys.readouterr().err
    assert not Path(out.root).exists()
