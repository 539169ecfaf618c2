"""Multi-batch streaming tests covering late data, duplicates, restarts and replays."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    INTAKE_SETTINGS,
    EXCHANGE_RATE_ROW,
    SAMPLE_SECRET,
    append_file,
    time_at,
    make_change,
    delivery,
    image,
    make_ledger_row,
    make_tables,
    order,
    make_stock_change,
    values,
)
from tillbridge.plans import order_intake
from tillbridge.settings import ServiceSettings
from tillbridge.sources.output import OutputFolder
from tillbridge.streaming import flows, monitors, service, stock_feed
from tillbridge.streaming.runner import await_all, start_foreach_batch


@pytest.fixture
def out(spark, tmp_path):
    """Return an output folder that compacts as often as possible, so the tests also cover compaction."""
    return OutputFolder(spark, tmp_path / "out", max_parts=1)


def stop_after_first_batch(monkeypatch, job_name, start_query):
    """Fail a micro-batch after it commits its tables but before its offsets, so a restart replays it."""
    run_job = getattr(flows, job_name)

    def run_then_fail(*args):
        run_job(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(flows, job_name, run_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            start_query().awaitTermination()


def test_orders_are_stored_once_across_batches_replays_and_restarts(
    spark, tmp_path, out, monkeypatch
):
    initial_rows = [
        delivery(5, order(7)),
        delivery(6, order(100)),
        delivery(7, order(8), headers={}),
    ]
    tables = make_tables(
        spark,
        tmp_path / "tables",
        exchange_rates=[EXCHANGE_RATE_ROW],
        sync_log=[make_ledger_row(1, 100, None)],
        webhook_deliveries=initial_rows,
    )

    def start_query():
        return flows.start_order_intake(
            tables.stream("webhook_deliveries", 1), tables, INTAKE_SETTINGS, out
        )

    stop_after_first_batch(monkeypatch, "take_in_orders", start_query)
    late_duplicate = delivery(1, order(7, total="1.00"), received_at=time_at(-(10**8)))
    append_file(
        tables,
        "webhook_deliveries",
        [
            *initial_rows,
            late_duplicate,
            delivery(2, order(3), received_at=time_at(-(10**8))),
        ],
    )
    start_query().awaitTermination()

    orders_df = order_intake.with_duplicate_counts(
        order_intake.read_stored_orders(out), out
    )
    assert values(orders_df, "order_id", "quote_id", "request_id", "duplicates") == [
        (3, 2, 2, 0),
        (7, 1, 5, 1),
    ]
    assert values(out.read(order_intake.QUOTE_LINES), "quote_id") == [1, 2]
    assert values(out.read(order_intake.REJECTS), "request_id") == [1, 6, 7]


def test_stock_feed_keeps_highest_image_id_per_sku(spark, tmp_path, out):
    def make_stock_image(image_id, sku, stock, store="01"):
        return image(
            image_id, "stock", sku, {"stock": -1}, {"stock": stock}, store=store
        )

    tables = make_tables(
        spark,
        tmp_path / "tables",
        shop_products=[
            {"id": 11, "sku": "1", "stock_quantity": 5},
            {"id": 12, "sku": "2"},
        ],
        row_images=[
            make_stock_image(5, "1", 7),
            make_stock_image(6, "2", 3),
            make_stock_image(7, "3", 1),
        ],
    )
    for _ in range(2):
        images_df = tables.stream("row_images", 1)
        stock_feed.start_stock_feed(
            images_df, tables.read("shop_products"), "01", out
        ).awaitTermination()
        new_images = [
            make_stock_image(1, "1", 5),
            make_stock_image(8, "2", None),
            make_stock_image(9, "1", 5, "02"),
            make_stock_image(10, "1", -1),
        ]
        append_file(tables, "row_images", new_images)
    assert values(stock_feed.read_stock_feed(out)) == [
        ("1", 5, 7, 11, "update"),
        ("2", 8, 0, 12, "noop"),
        ("3", 7, 1, None, "create"),
    ]


def test_emits_one_notification_per_log_row_across_restarts(spark, tmp_path, out):
    tables = make_tables(
        spark,
        tmp_path / "tables",
        sync_log=[make_ledger_row(1, 7, 7), make_change(2, None, None)],
    )
    for _ in range(2):
        flows.start_notifications(tables.stream("sync_log"), out).awaitTermination()
        append_file(tables, "sync_log", [{"id": 2**62, "changed_at": time_at(0)}])
    assert values(flows.read_notifications(out)) == [
        (log_id, f'{{"ID":{log_id}}}') for log_id in (1, 2, 2**62)
    ]


def make_delivery_burst(first_id, count, offset_seconds, ip="192.0.2.1"):
    return [
        delivery(request_id, "{}", received_at=time_at(offset_seconds), ip=ip)
        for request_id in range(first_id, first_id + count)
    ]


def test_rate_limit_monitor_counts_late_requests_once_across_restarts_without_state_store(
    spark, tmp_path, out
):
    initial_rows = [
        *make_delivery_burst(0, 21, 4.999),
        *make_delivery_burst(100, 20, 5),
        *make_delivery_burst(200, 20, 0, ip="192.0.2.2"),
        *make_delivery_burst(300, 21, 86_400),
    ]
    tables = make_tables(spark, tmp_path / "tables", webhook_deliveries=initial_rows)
    for _ in range(4):
        monitor = monitors.start_rate_limit_monitor(
            tables.stream("webhook_deliveries"), out
        )
        monitor.awaitTermination()
        assert not monitor.lastProgress.stateOperators
        append_file(
            tables,
            "webhook_deliveries",
            [
                *initial_rows,
                *make_delivery_burst(400, 2, 0),
                *make_delivery_burst(400, 2, 0),
            ],
        )
    assert values(monitors.read_bursts(out)) == [
        ("192.0.2.1", time_at(0), 23, 3),
        ("192.0.2.1", time_at(86_400), 21, 1),
    ]


def test_hourly_health_metrics_persist_across_restarts(spark, tmp_path, out):
    initial_rows = [delivery(1, '{"ñ":1}'), delivery(3600, None)]
    tables = make_tables(spark, tmp_path / "tables", webhook_deliveries=initial_rows)
    for _ in range(2):
        monitors.start_health_monitor(
            tables.stream("webhook_deliveries"), SAMPLE_SECRET, out
        ).awaitTermination()
        append_file(tables, "webhook_deliveries", [*initial_rows, delivery(2, "{}")])
    assert values(monitors.read_health(out)) == [
        (time_at(0), "accepted", 2, 10, time_at(2)),
        (time_at(3600), "empty", 1, 0, time_at(3600)),
    ]


@pytest.fixture
def busy_tables(spark, tmp_path):
    ping = delivery(4, "webhook_id=1", content_type="application/x-www-form-urlencoded")
    # The API key in the forged body is a dummy value.
    forged = delivery(3, "key=ck_madeup1", headers={})
    return make_tables(
        spark,
        tmp_path / "tables",
        exchange_rates=[EXCHANGE_RATE_ROW],
        shop_products=[{"id": 11, "sku": "1"}],
        webhook_deliveries=[delivery(1, order(7)), delivery(2, order(7)), forged, ping],
        sync_log=[
            make_stock_change(1, "1", 7),
            make_stock_change(2, "3", 0),
            make_change(3, 9, "1", "{bad"),
        ],
    )


def test_service_validates_before_starting_and_runs_with_sync_disabled(
    spark, busy_tables, out
):
    deliveries_df = busy_tables.stream("webhook_deliveries")
    log_df = busy_tables.stream("sync_log")
    with pytest.raises(ValueError, match="needs a shop"):
        service.run_service(
            deliveries_df,
            log_df,
            busy_tables,
            None,
            ServiceSettings(INTAKE_SETTINGS),
            out,
        )
    assert not spark.streams.active

    settings = ServiceSettings(INTAKE_SETTINGS, sync_enabled=False)
    service.run_service(
        deliveries_df, None, busy_tables, None, settings, out, keep_running=False
    )
    assert values(service.get_service_totals(out).filter("total > 0"), "measure") == [
        "orders_stored",
        "requests_refused",
    ]


def test_failed_query_stops_other_queries(spark, busy_tables, out):
    log_df = busy_tables.stream("sync_log")
    healthy_query = start_foreach_batch(
        log_df, lambda batch_df: batch_df.count(), out, "steady", interval_seconds=60
    )
    failing_query = start_foreach_batch(
        log_df, lambda batch_df: 1 / 0, out, "failing", interval_seconds=60
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_all(healthy_query, failing_query)
    assert not spark.streams.active
