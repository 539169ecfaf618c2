from decimal import Decimal

import pytest

from tests.rows import INTAKE_SETTINGS, SAMPLE_SECRET
from tillbridge.queries import orders
from tillbridge.settings import IntakeSettings, ServiceSettings, SyncSettings


@pytest.mark.parametrize(
    ("make", "message"),
    [
        (lambda: IntakeSettings(""), "secret"),
        (lambda: IntakeSettings(None), "secret"),
        (lambda: IntakeSettings(SAMPLE_SECRET, store=""), "store"),
        (lambda: IntakeSettings(SAMPLE_SECRET, tax_rate=Decimal(-1)), "tax rate"),
        (
            lambda: IntakeSettings(SAMPLE_SECRET, tax_rate=Decimal("18.005")),
            "two decimals",
        ),
        (
            lambda: IntakeSettings(SAMPLE_SECRET, time_zone="America/Nowhere"),
            "time zone",
        ),
        (lambda: SyncSettings(store=""), "store"),
        (lambda: SyncSettings(request_size=101), "1 to 100"),
        (lambda: SyncSettings(full_sync_batch_size=9), "10 to 100"),
        (lambda: SyncSettings(full_sync_batch_size=101), "10 to 100"),
        (lambda: ServiceSettings(INTAKE_SETTINGS, sync_interval_seconds=0), "interval"),
    ],
)
def test_invalid_setting_raises(make, message):
    with pytest.raises(ValueError, match=message):
        make()


def test_defaults():
    settings = ServiceSettings(INTAKE_SETTINGS)
    assert (
        settings.sync_enabled,
        settings.sync_interval_seconds,
        settings.sync.full_sync_batch_size,
    ) == (True, 60, 50)


def test_repr_omits_secret():
    assert SAMPLE_SECRET not in repr(ServiceSettings(INTAKE_SETTINGS))


def test_query_raises_when_secret_env_var_is_unset(monkeypatch):
    monkeypatch.delenv("TILLBRIDGE_WEBHOOK_SECRET")
    with pytest.raises(ValueError, match="secret is missing"):
        orders.classify_webhooks(None, "unused")
