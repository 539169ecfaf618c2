"""Run a job: python -m tillbridge COMMAND --tables FOLDER --output FOLDER.

Secrets come from the environment, so that they show up in no process list: TILLBRIDGE_WEBHOOK_SECRET for order
intake, TILLBRIDGE_SHOP_KEY and TILLBRIDGE_SHOP_SECRET for the shop's API, and TILLBRIDGE_JDBC_PASSWORD for --jdbc.
"""

import argparse
import inspect
import logging
import os
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from decimal import Decimal
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbridge.operators.listings import LISTED_ENDPOINTS
from tillbridge.plans import (
    change_capture,
    copies,
    log_upkeep,
    order_intake,
    order_upkeep,
    sent_products,
    settle,
)
from tillbridge.plans.catalog_history import SERIES_TAILS, extend_history
from tillbridge.plans.full_sync import FullSync
from tillbridge.plans.incremental_sync import BACKLOG, IncrementalSync
from tillbridge.plans.landed_doubts import reconcile_unanswered_sends
from tillbridge.plans.live_queue import drain_queue
from tillbridge.plans.order_lifecycle import run_lifecycle
from tillbridge.plans.outbox import IN_DOUBT
from tillbridge.plans.round_trip import run_round_trip
from tillbridge.plans.shop_download import download_shop
from tillbridge.plans.two_writers import get_writer_progress
from tillbridge.queries import capture, catalog, orders, reports, sync
from tillbridge.session import build_session
from tillbridge.settings import IntakeSettings, ServiceSettings, SyncSettings, require
from tillbridge.sources.database import Database
from tillbridge.sources.landing import read_webhook_lines
from tillbridge.sources.output import OutputFolder
from tillbridge.sources.pages import Paging
from tillbridge.sources.protocol import dry_run
from tillbridge.sources.rest import RestClient
from tillbridge.sources.shop import Shop
from tillbridge.sources.tables import (
    DatabaseTable,
    JdbcTables,
    LiveTables,
    ParquetTables,
)
from tillbridge.streaming import flows
from tillbridge.streaming.queue_follower import (
    POLL_SECONDS,
    Polling,
    QueueFollower,
    start_polling,
)
from tillbridge.streaming.runner import await_all
from tillbridge.streaming.service import run_service, get_service_totals

QUERIES = {
    name: function
    for module in (orders, capture, sync, catalog, reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


class _Run:
    """Settings and resources built from one invocation's options. Spark starts lazily on first use."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.now = datetime.now(UTC)

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def tables(self) -> ParquetTables:
        folder = self.options.tables
        table_names = dict(self.options.table_name)
        if not self.options.jdbc:
            return ParquetTables(self.spark, folder, table_names)
        jdbc_config = tomllib.loads(Path(self.options.jdbc).read_text())
        require(
            {"url", "tables"} <= jdbc_config.keys(),
            f"{self.options.jdbc} must give a url and tables",
        )
        if password := os.environ.get("TILLBRIDGE_JDBC_PASSWORD"):
            jdbc_config["password"] = password
        jdbc_config["tables"] = {
            name: DatabaseTable(**table)
            for name, table in jdbc_config["tables"].items()
        }
        return LiveTables(JdbcTables(self.spark, **jdbc_config), folder, table_names)

    @cached_property
    def out(self) -> OutputFolder:
        # A dry run acknowledges changes without sending them, so it must not share tables with real runs.
        subfolder = "/dry-run" if getattr(self.options, "dry_run", False) else ""
        return OutputFolder(self.spark, self.options.output + subfolder)

    def given(self, settings_cls: type) -> dict:
        """Return the CLI options that match fields of a settings dataclass, omitting None values."""
        values = {
            field.name: getattr(self.options, field.name, None)
            for field in fields(settings_cls)
        }
        return {name: value for name, value in values.items() if value is not None}

    def intake_settings(self) -> IntakeSettings:
        return IntakeSettings.from_environment(**self.given(IntakeSettings))

    def sync_settings(self) -> SyncSettings:
        return SyncSettings(**self.given(SyncSettings))

    def client(self) -> RestClient:
        credentials = (
            os.environ.get(f"TILLBRIDGE_SHOP_{name}", "") for name in ("KEY", "SECRET")
        )
        return RestClient(self.options.shop_url, *credentials)

    def shop(self) -> Shop:
        if self.options.dry_run:
            return Shop(dry_run, self.tables.read("shop_products"), **self.given(Shop))
        require(self.options.shop_url, "give --shop-url or --dry-run")
        client = self.client()
        return Shop(client.send, client.lookup, **self.given(Shop))

    def database(self) -> Database:
        database = pkgutil.resolve_name(self.options.database)
        require(
            isinstance(database, Database), f"{self.options.database} is not a Database"
        )
        return database

    def deliveries(self, streaming: bool) -> DataFrame:
        if self.options.landed:
            return read_webhook_lines(self.spark, self.options.landed, streaming)
        return (self.tables.stream if streaming else self.tables.read)(
            "webhook_deliveries"
        )


def _print_purge_manifests(out: OutputFolder) -> None:
    print(
        out.write_manifest(order_upkeep.PURGED_LOG),
        out.write_manifest(order_upkeep.PURGED_DOCS),
        sep="\n",
    )


def _intake(run: _Run) -> None:
    """store the new orders among the webhook deliveries"""
    settings = run.intake_settings()
    job = (
        order_intake.store_missed_orders
        if run.options.missed
        else order_intake.take_in_orders
    )
    job(run.deliveries(streaming=False), run.tables, settings, run.out, run.now)
    print(f"stored {run.out.read_last(order_intake.LEDGER).count()} orders")


def _lifecycle(run: _Run) -> None:
    """store the new orders, and purge those that the shop has called off"""
    settings = run.intake_settings()
    run_lifecycle(
        run.deliveries(streaming=False), run.tables, settings, run.out, run.now
    )
    _print_purge_manifests(run.out)


def _publish(run: _Run) -> None:
    """write the stored orders into the live database, one transaction each"""
    order_upkeep.publish_quotes(run.database(), run.out).groupBy(
        "outcome"
    ).count().show()


def _capture(run: _Run) -> None:
    """append the back office's writes to the change log"""
    if run.options.follow:
        images_df = run.tables.stream("row_images")
        flows.start_change_capture(
            images_df, run.tables, run.out, run.options.follow
        ).awaitTermination()
        return
    if run.options.since_snapshot:
        snapshot_tables = ParquetTables(
            run.spark, run.options.since_snapshot, run.tables.names
        )
        captured_df = change_capture.capture_differences(
            snapshot_tables, run.tables, run.out, run.now
        )
    else:
        captured_df = change_capture.capture_changes(
            run.tables.read("row_images"), run.tables, run.out
        )
    print(f"captured {captured_df.count()} changes")


def _sync(run: _Run) -> None:
    """send the pending changes of the sync log and of the captured change log to the shop"""
    settings, shop = run.sync_settings(), run.shop()
    # A dry run reads the changes captured by real runs, unless it runs its own capture.
    capture_folder = (
        None
        if run.options.capture or run.options.follow
        else OutputFolder(run.spark, run.options.output)
    )
    job = IncrementalSync(run.tables, shop, settings, run.out, capture_folder)
    log_df = run.tables.read("sync_log")
    if run.options.capture:
        change_capture.capture_changes(
            run.tables.read("row_images"), run.tables, run.out
        )
    if run.options.until_settled:
        settle.sync_until_settled(job, log_df).show()
    else:
        job.run(log_df, log_errors_at=run.now)
    if run.options.write_remaining:
        log_upkeep.remove_handled(run.tables.read("sync_log"), run.out)
        print(*run.out.paths(log_upkeep.REMAINING_LOG))
    print(f"{run.out.read(BACKLOG).count()} changes are left")
    if interval := run.options.follow:
        images_df = run.tables.stream("row_images")
        await_all(
            flows.start_capture_and_sync(images_df, job, interval),
            flows.start_backlog_retries(job, interval),
        )


def _follow(run: _Run) -> None:
    """poll the change queue by id, stored or in the database, and sync what each poll finds"""
    settings = run.sync_settings()
    polling_config = Polling(**run.given(Polling))
    shop = run.shop()
    require(run.options.interval >= 1, "the interval is at least one second")
    poller = QueueFollower(
        IncrementalSync(run.tables, shop, settings, run.out),
        polling_config,
        log_errors=True,
    )
    start_polling(
        poller, None if run.options.once else run.options.interval
    ).awaitTermination()
    print(f"{run.out.read(BACKLOG).count()} changes are left")


def _settle(run: _Run) -> None:
    """settle the product sends whose answers were lost, and send what the shop turns out to lack"""
    settings, shop = run.sync_settings(), run.shop()
    reconcile_unanswered_sends(run.tables, shop, settings, run.out).groupBy(
        "resolution", "error"
    ).count().show()


def _status(run: _Run) -> None:
    """show how far the sync has got with each writer's changes, and how many sends are in doubt"""
    get_writer_progress(run.out).show()
    print(
        f"{run.out.read(BACKLOG).count()} changes are left, and {run.out.read(IN_DOUBT).count()} sends in doubt"
    )
    print(
        f"{sent_products.creates(run.out).filter('in_doubt').count()} creates of full syncs are in doubt"
    )


def _download(run: _Run) -> None:
    """download the shop's listings page by page, or resume a download"""
    endpoints = run.options.listing or LISTED_ENDPOINTS
    page_size = run.options.page_size
    page_sizes = {} if page_size is None else dict.fromkeys(endpoints, page_size)
    paging_config = Paging(
        page_sizes,
        dict.fromkeys(endpoints, dict(run.options.filter)),
        **run.given(Paging),
    )
    print(
        f"{download_shop(run.client(), paging_config, run.out, run.options.run_id, endpoints).count()} pages are written"
    )


def _round_trip(run: _Run) -> None:
    """link categories, capture the back office's writes, send them, and write the remaining queue"""
    settings, shop = run.sync_settings(), run.shop()
    run_round_trip(
        IncrementalSync(run.tables, shop, settings, run.out),
        run.tables.read("row_images"),
    )
    print(f"{run.out.read(BACKLOG).count()} changes are left")


def _drain(run: _Run) -> None:
    """send the changes that are queued in the live database, and delete the handled ones from it"""
    require(run.options.jdbc, "give --jdbc, which names the database and its tables")
    require(
        not run.options.dry_run,
        "a dry run must delete no changes; use sync --dry-run --jdbc instead",
    )
    settings, shop = run.sync_settings(), run.shop()
    print(
        f"deleted {drain_queue(run.tables.database, shop, settings, run.out)} changes"
    )


def _history(run: _Run) -> None:
    """add the log's price and stock changes to the lasting history"""
    rebuilt_count = extend_history(run.tables.read("sync_log"), run.out)
    print(
        f"extended {run.out.read_last(SERIES_TAILS).count()} series, and rebuilt {rebuilt_count} of them for late changes"
    )


def _full_sync(run: _Run) -> None:
    """send the whole catalog to the shop, or resume a run"""
    settings, shop = run.sync_settings(), run.shop()
    progress = (
        FullSync(run.tables, shop, settings, run.out, run.options.run_id).run().first()
    )
    print(
        f"{progress.done} of {progress.total} products are done ({progress.percent_done or 0}%)"
    )


def _serve(run: _Run) -> None:
    """run order intake and the catalog sync continuously"""
    settings = ServiceSettings(
        run.intake_settings(), run.sync_settings(), **run.given(ServiceSettings)
    )
    shop = run.shop() if settings.sync_enabled else None
    poll_by_id = run.options.by_id or (
        run.options.jdbc and "sync_log" in run.tables.database.tables
    )
    log_df = (
        run.tables.stream("sync_log")
        if settings.sync_enabled and not poll_by_id
        else None
    )
    database = run.database() if run.options.database else None
    deliveries_df = run.deliveries(streaming=True)
    run_service(
        deliveries_df,
        log_df,
        run.tables,
        shop,
        settings,
        run.out,
        not run.options.once,
        database,
    )
    get_service_totals(run.out).show()


def _export(run: _Run) -> None:
    """export the SKUs in stock at a store as CSV"""
    copies.export_in_stock(run.tables.read("store_stock"), run.options.store, run.out)
    print(*run.out.paths(copies.get_in_stock_export_table(run.options.store)))


def _snapshot(run: _Run) -> None:
    """copy the catalog tables and print a manifest of the copy"""
    copies.take_snapshot(run.tables, run.out).show(100)


def _purge(run: _Run) -> None:
    """write the sync log, the trade documents and the stored orders without the listed ones"""
    order_ids_df = run.spark.read.csv(
        run.options.orders, "order_id BIGINT", mode="FAILFAST"
    )
    log_df = run.tables.read("sync_log")
    trade_docs_df = run.tables.read("trade_docs")
    if run.options.renew_copies:
        order_upkeep.renew_copies(log_df, trade_docs_df, run.out)
    order_upkeep.purge_orders(log_df, trade_docs_df, order_ids_df, run.out)
    _print_purge_manifests(run.out)


def _migrate(run: _Run) -> None:
    """merge sync logs of older layouts into one of the current layout"""
    row_count = log_upkeep.migrate_logs(run.options.logs, run.out).count()
    print(
        f"migrated {row_count} rows, {run.out.read(log_upkeep.UNKNOWN_KINDS).count()} of them of an unknown kind"
    )


def _query(run: _Run) -> None:
    """show or save the result of a report, or of a trial run of a job"""
    query = QUERIES[run.options.name]
    settings_param = inspect.signature(query).parameters.get("settings")
    settings_factories = {
        IntakeSettings | None: run.intake_settings,
        SyncSettings: run.sync_settings,
    }
    kwargs = (
        {"settings": settings_factories[settings_param.annotation]()}
        if settings_param
        else {}
    )
    result_df = query(run.spark, run.options.tables, **kwargs)
    if run.options.save:
        result_df.write.parquet(run.options.save)
    else:
        result_df.show(run.options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    def make_parent(*parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False, parents=parents)

    output = make_parent()
    tables = make_parent()
    store = make_parent()
    intake = make_parent()
    rate_limit = make_parent()
    rate_limit.add_argument("--parallel-requests", type=int)
    rate_limit.add_argument(
        "--pause",
        dest="request_pause_seconds",
        type=float,
        metavar="SECONDS",
        help="between requests",
    )
    shop = make_parent(rate_limit)
    output.add_argument(
        "--output", required=True, help="the folder for the job's tables and progress"
    )
    tables.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    tables.add_argument(
        "--table-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "STORED_AS"),
        help="another file name",
    )
    tables.add_argument(
        "--jdbc",
        metavar="FILE",
        help="a TOML file that names tables to read from a database instead",
    )
    store.add_argument("--store", help="the store that supplies the shop")
    intake.add_argument(
        "--landed",
        help="read deliveries from this folder of JSON lines, not from the table",
    )
    intake.add_argument("--tax-rate", type=Decimal, help="in percent")
    for name in (
        "--customer",
        "--shipping-sku",
        "--time-zone",
        "--clerk",
        "--invoice-name",
    ):
        intake.add_argument(name)
    target_group = shop.add_mutually_exclusive_group()
    target_group.add_argument("--shop-url", help="the base address of the shop's API")
    target_group.add_argument(
        "--dry-run",
        action="store_true",
        help="compare with the shop_products table; send nothing",
    )

    parser = argparse.ArgumentParser(prog="tillbridge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[_Run], None], *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("intake", _intake, tables, output, store, intake).add_argument(
        "--missed",
        action="store_true",
        help="instead, store the orders on landed pages that no webhook delivered",
    )
    add_command("lifecycle", _lifecycle, tables, output, store, intake)
    add_command("publish", _publish, output).add_argument(
        "--database",
        required=True,
        metavar="MODULE:NAME",
        help="a Database object in a module of your own",
    )

    mode_group = add_command(
        "capture", _capture, tables, output
    ).add_mutually_exclusive_group()
    mode_group.add_argument(
        "--follow",
        type=int,
        metavar="SECONDS",
        help="keep running, with a batch this often",
    )
    mode_group.add_argument(
        "--since-snapshot",
        metavar="FOLDER",
        help="compare with earlier tables instead of using images",
    )

    sync_parser = add_command("sync", _sync, tables, output, store, shop)
    sync_parser.add_argument(
        "--capture", action="store_true", help="first capture the new row images"
    )
    sync_parser.add_argument(
        "--until-settled",
        action="store_true",
        help="repeat until the backlog stops shrinking",
    )
    sync_parser.add_argument(
        "--write-remaining",
        action="store_true",
        help="write the sync log without what is handled",
    )
    sync_parser.add_argument(
        "--follow",
        type=int,
        metavar="SECONDS",
        help="then keep capturing and syncing row images",
    )

    follow_parser = add_command("follow", _follow, tables, output, store, shop)
    follow_parser.add_argument(
        "--interval", type=int, default=POLL_SECONDS, metavar="SECONDS"
    )
    follow_parser.add_argument(
        "--once", action="store_true", help="follow the queue to its end, and stop"
    )
    for name in ("--max-rows", "--id-ranges", "--look-back-ids", "--sweep-every"):
        follow_parser.add_argument(name, type=int)

    download_parser = add_command("download", _download, output, rate_limit)
    download_parser.add_argument(
        "--shop-url", required=True, help="the base address of the shop's API"
    )
    download_parser.add_argument(
        "--run-id",
        required=True,
        help="the same id resumes a download; a new one starts over",
    )
    download_parser.add_argument(
        "--listing", action="append", choices=LISTED_ENDPOINTS, help="by default all"
    )
    download_parser.add_argument("--page-size", type=int)
    download_parser.add_argument(
        "--filter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    add_command("settle", _settle, tables, output, store, shop)
    add_command("status", _status, output)
    add_command("round-trip", _round_trip, tables, output, store, shop)
    add_command("drain", _drain, tables, output, store, shop)
    add_command("history", _history, tables, output)

    full_sync_parser = add_command("full-sync", _full_sync, tables, output, store, shop)
    full_sync_parser.add_argument(
        "--run-id",
        required=True,
        help="the same id resumes a run; a new one starts over",
    )
    full_sync_parser.add_argument("--batch-size", dest="full_sync_batch_size", type=int)
    full_sync_parser.add_argument(
        "--blank-descriptions",
        action="store_true",
        help="also empty descriptions and tags",
    )

    serve_parser = add_command("serve", _serve, tables, output, store, intake, shop)
    serve_parser.add_argument("--no-sync", dest="sync_enabled", action="store_false")
    serve_parser.add_argument(
        "--sync-interval", dest="sync_interval_seconds", type=int, metavar="SECONDS"
    )
    serve_parser.add_argument(
        "--database",
        metavar="MODULE:NAME",
        help="publish orders as they come; see publish",
    )
    serve_parser.add_argument(
        "--by-id",
        action="store_true",
        help="follow a stored sync log by id, as one in the database is",
    )
    serve_parser.add_argument(
        "--once", action="store_true", help="work off what has arrived, and end"
    )

    add_command("export", _export, tables, output).add_argument(
        "--store", required=True
    )
    add_command("snapshot", _snapshot, tables, output)
    purge_parser = add_command("purge", _purge, tables, output)
    purge_parser.add_argument("--orders", required=True, help="a CSV list of order ids")
    purge_parser.add_argument(
        "--renew-copies",
        action="store_true",
        help="also pick up edits and deletions of older rows",
    )
    add_command("migrate", _migrate, output).add_argument(
        "logs", nargs="+", help="stored logs, as Parquet"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    query_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with an error message before any work starts if a setting is invalid."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbridge").setLevel(logging.INFO)
    try:
        options.handler(_Run(options))
    except ValueError as exc:
        parser.error(str(exc))
