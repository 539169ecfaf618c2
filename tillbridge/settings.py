"""Job settings, validated on construction so that invalid values fail before a job starts."""

import os
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Self
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from tillbridge.codes import MAX_REQUEST_SIZE

# The store that supplies the shop's stock, and the customer account used for web orders.
SHOP_STORE = "01"
WEB_CUSTOMER = "10001"

MIN_FULL_SYNC_BATCH = 10

SECRET_VARIABLE = "TILLBRIDGE_WEBHOOK_SECRET"


def require(condition: object, message: str) -> None:
    """Raise ``ValueError`` with ``message`` if ``condition`` is falsy."""
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class IntakeSettings:
    """Settings for webhook verification and order ingestion."""

    secret: str = field(repr=False)
    store: str = SHOP_STORE
    customer: str = WEB_CUSTOMER
    tax_rate: Decimal = Decimal(18)
    shipping_sku: str = "0"
    time_zone: str = "America/Lima"
    clerk: str = "WEB"
    invoice_name: str = "Venta online"

    def __post_init__(self) -> None:
        require(self.secret, "the webhook secret is missing")
        require(self.store, "the store is missing")
        require(self.customer, "the web customer is missing")
        require(
            0 <= self.tax_rate < 1000,
            "the tax rate is a percentage from 0 to below 1000",
        )
        require(
            round(self.tax_rate, 2) == self.tax_rate,
            "the tax rate has at most two decimals",
        )
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"unknown time zone {self.time_zone!r}") from None

    @classmethod
    def from_environment(cls, **settings: object) -> Self:
        """Create settings with the secret from the required ``TILLBRIDGE_WEBHOOK_SECRET`` environment variable."""
        return cls(os.environ.get(SECRET_VARIABLE, ""), **settings)


@dataclass(frozen=True)
class SyncSettings:
    """Payload and batching settings for syncing to the shop.

    ``request_size`` applies to the incremental sync and ``full_sync_batch_size`` to the full sync.
    ``changes_per_commit`` is the number of changes each of the shop's ``parallel_requests`` tasks processes before the
    incremental sync commits the results.
    ``fill_category_ids`` backfills a changed product's shop category id if it was unknown at capture time.
    ``blank_descriptions`` makes the full sync clear each product's description and tags.
    ``ean_meta_id`` is the id assigned to a new barcode entry in a product's metadata.
    """

    store: str = SHOP_STORE
    request_size: int = MAX_REQUEST_SIZE
    full_sync_batch_size: int = 50
    changes_per_commit: int = 100_000
    fill_category_ids: bool = True
    blank_descriptions: bool = False
    ean_meta_id: int = 269384

    def __post_init__(self) -> None:
        require(self.store, "the store is missing")
        require(self.changes_per_commit >= 1, "a commit holds at least one change")
        require(
            1 <= self.request_size <= MAX_REQUEST_SIZE,
            f"a request holds 1 to {MAX_REQUEST_SIZE} entries",
        )
        require(
            MIN_FULL_SYNC_BATCH <= self.full_sync_batch_size <= MAX_REQUEST_SIZE,
            f"a full-sync batch holds {MIN_FULL_SYNC_BATCH} to {MAX_REQUEST_SIZE} products",
        )


@dataclass(frozen=True)
class ServiceSettings:
    """Combined settings for the intake and sync streaming jobs."""

    intake: IntakeSettings
    sync: SyncSettings = SyncSettings()
    sync_enabled: bool = True
    sync_interval_seconds: int = 60

    def __post_init__(self) -> None:
        require(
            self.sync_interval_seconds >= 1, "the sync interval is at least one second"
        )
