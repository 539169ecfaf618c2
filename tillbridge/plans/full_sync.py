"""Full sync: send a complete shop product for every catalog product.

A run is identified by its ``run_id``. Rerunning with the same id sends only the products the shop has not confirmed,
so an interrupted run resumes and rejected products are retried. A new id resends everything.

Product creation is idempotent. With a live shop, previously unmatched SKUs are looked up again. A shop snapshot is
supplemented with the products that either sync has since created from the same output folder, and a create whose
response was lost is deferred until it is reconciled (see ``sent_products``).
"""

import logging
import math
import time
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import MAX_REQUEST_SIZE
from tillbridge.functions.text import sku_sort_keys
from tillbridge.operators.catalog import (
    build_full_sync_plan,
    match_shop_products,
    get_product_details,
)
from tillbridge.operators.entries import full_sync_entries
from tillbridge.operators.keyed import anti_join, anti_join_where
from tillbridge.operators.numbering import RowNumbering
from tillbridge.operators.prices import get_catalog_prices
from tillbridge.operators.progress import mark_done, summarize_progress
from tillbridge.plans.category_links import LinkedTables
from tillbridge.plans.outbox import SENT, creates_in_doubt, known_products
from tillbridge.plans.sent_products import PORTION, RESULTS, creates, settle_creates
from tillbridge.schemas import MONEY, QUANTITY
from tillbridge.settings import SyncSettings, require
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.protocol import Lookup
from tillbridge.sources.shop import Shop
from tillbridge.sources.tables import TableSource
from tillbridge.sources.workspace import scratch_space

_log = logging.getLogger(__name__)

SKU_MAPPING = Table(
    "sku_mapping",
    f"""run_id STRING, sku STRING, matches BIGINT, remote_id BIGINT, name STRING, stock_quantity {QUANTITY},
    regular_price {MONEY}, ean STRING""",
    partition_by=("run_id",),
)
PROGRESS = Table(
    "full_sync_progress",
    "run_id STRING, sku STRING, done BOOLEAN",
    partition_by=("run_id",),
)

# By default, the first commit has a fixed number of batches. Later ones adapt to shop throughput to meet this interval.
_INITIAL_BATCHES_PER_LANE = 25
_SECONDS_PER_COMMIT = 300


def read_product_details(tables: TableSource) -> DataFrame:
    """Return the catalog products with their category ids."""
    return get_product_details(
        tables.read("products"), tables.read("product_lines"), tables.read("categories")
    )


def read_plan(tables: TableSource, mapping: DataFrame, store: str) -> DataFrame:
    """Return the data a full sync sends for each product, given the mapping from SKU to shop id."""
    prices = get_catalog_prices(tables.read("unit_prices"), tables.read("products"))
    return build_full_sync_plan(
        read_product_details(tables), prices, tables.read("store_stock"), mapping, store
    )


class FullSync:
    """A single resumable run of the full sync."""

    def __init__(
        self,
        tables: TableSource,
        shop: Shop,
        settings: SyncSettings,
        out: OutputFolder,
        run_id: str,
    ):
        require(run_id, "the run id is missing")
        self.tables = LinkedTables(tables, out)
        self.shop = shop
        self.settings = settings
        self.out = out
        self.run_id = run_id

    def run(self, batches_per_commit: int | None = None) -> DataFrame:
        """Send each pending product once, in batches ordered by SKU, and return the ``progress`` summary.

        Results and progress are committed every few minutes, or every ``batches_per_commit`` batches. If the run is
        interrupted, only the products sent since the last commit are left unconfirmed.
        """
        require(
            batches_per_commit is None or batches_per_commit >= 1,
            "a commit holds at least one batch",
        )
        with scratch_space(self.out.spark):
            completed = self._read(PROGRESS).filter("done")
            plan = anti_join(
                read_plan(
                    self.tables, self._current_mapping(completed), self.settings.store
                ),
                completed,
                "sku",
            )
            if self._is_ahead_of_snapshot():
                plan = anti_join_where(
                    plan, "action = 'create'", creates_in_doubt(self.out), "sku"
                )
            for batches in self._portions(
                plan, "sent", self.settings.full_sync_batch_size, batches_per_commit
            ):
                self._send(batches)
        return self.progress()

    def map_catalog(self) -> DataFrame:
        """Map each catalog SKU to its shop product. Lookups are checkpointed and not repeated within a run."""
        with scratch_space(self.out.spark):
            unmapped_skus = anti_join(
                self.tables.read("products").select("sku"),
                self._read(SKU_MAPPING),
                "sku",
            )
            chunks = (
                self._portions(unmapped_skus, "looked up", MAX_REQUEST_SIZE)
                if self.shop.is_live
                else [unmapped_skus]
            )
            for skus in chunks:
                self.out.write(
                    SKU_MAPPING,
                    self._tagged(match_shop_products(skus, self.shop.find(skus))),
                )
        return self._read(SKU_MAPPING)

    def settle_doubts(self, shop_products: DataFrame | Lookup) -> None:
        """Reconcile unconfirmed creates against a lookup or a newer product snapshot, so that ``run`` can send them.

        A run with a live lookup does this automatically. A run with a snapshot cannot detect that a create failed.
        """
        with scratch_space(self.out.spark):
            skus = self.in_doubt()
            settle_creates(
                self.out,
                match_shop_products(
                    skus, replace(self.shop, products=shop_products).find(skus)
                ),
            )

    def in_doubt(self) -> DataFrame:
        """Return the SKUs with an unconfirmed create from this or an earlier run."""
        return creates(self.out).filter("in_doubt").select("sku")

    def record_done(self, skus: DataFrame) -> None:
        """Mark SKUs synced elsewhere as done, such as those returned in a run's landed calls."""
        self.out.write(PROGRESS, self._tagged(skus.selectExpr("sku", "true AS done")))

    def results(self) -> DataFrame:
        """Return each product sent in this run, with the shop's result."""
        return self._read(RESULTS)

    def progress(self) -> DataFrame:
        """Return one row with the ``total`` product count, the ``done`` count and ``percent_done``."""
        return summarize_progress(
            mark_done(self.tables.read("products"), self._read(PROGRESS).filter("done"))
        )

    def _is_ahead_of_snapshot(self) -> bool:
        return not self.shop.is_live and (self.out.has(PORTION) or self.out.has(SENT))

    def _current_mapping(self, completed: DataFrame) -> DataFrame:
        saved_mapping = self._read(SKU_MAPPING)
        mapping = self.map_catalog()
        if not (self.shop.is_live or self._is_ahead_of_snapshot()):
            return mapping
        # A create may have reached the shop just before an interruption. Repeat the lookup to avoid a duplicate.
        unmatched = anti_join(
            saved_mapping.filter("remote_id IS NULL"), completed, "sku"
        )
        mapping = anti_join(mapping, unmatched, "sku").unionByName(
            match_shop_products(unmatched, self.shop.find(unmatched))
        )
        if self.shop.is_live:
            settle_creates(self.out, mapping)
            return mapping
        settle_creates(self.out, mapping.filter("remote_id IS NOT NULL"))
        known_ids = (
            creates(self.out)
            .select("sku", "remote_id")
            .union(known_products(self.out).select("sku", "remote_id"))
        )
        known_ids = known_ids.groupBy("sku").agg(F.min("remote_id").alias("own_id"))
        return mapping.join(known_ids, "sku", "left").selectExpr(
            "sku", "coalesce(remote_id, own_id) AS remote_id"
        )

    def _portions(
        self,
        df: DataFrame,
        log_verb: str,
        batch_size: int,
        batches_per_chunk: int | None = None,
    ) -> Iterator[DataFrame]:
        """Yield the rows in SKU order with their ``batch_no``, in chunks sized to take a few minutes to process."""
        numbering = RowNumbering(df, sku_sort_keys(), "place")
        total, processed = numbering.last, 0
        num_batches = (
            batches_per_chunk or _INITIAL_BATCHES_PER_LANE * self.shop.parallel_requests
        )
        while processed < total:
            start_time = time.monotonic()
            end_row = min(total, processed + num_batches * batch_size)
            chunk = numbering.between(processed + 1, end_row)
            yield chunk.selectExpr("*", f"(place - 1) DIV {batch_size} + 1 AS batch_no")
            processed = end_row
            _log.info(
                "run %s has %s %d of %d products",
                self.run_id,
                log_verb,
                processed,
                total,
            )
            num_batches = batches_per_chunk or math.ceil(
                num_batches * _SECONDS_PER_COMMIT / (time.monotonic() - start_time)
            )

    def _send(self, batches: DataFrame) -> None:
        self.out.write(PORTION, self._tagged(batches))
        entries = full_sync_entries(batches, self.settings)
        with self.out.commit() as commit:
            results = commit.write(
                RESULTS, self._tagged(self.shop.deliver_batches(entries))
            )
            commit.write(
                PROGRESS, results.selectExpr("run_id", "sku", "error IS NULL AS done")
            )

    def _read(self, table: Table) -> DataFrame:
        return (
            self.out.read(table).filter(F.col("run_id") == self.run_id).drop("run_id")
        )

    def _tagged(self, df: DataFrame) -> DataFrame:
        return df.withColumn("run_id", F.lit(self.run_id))
