"""Test shop API requests and lookups. URLs and API keys are fake, and no network calls are made."""

import io
import json
import subprocess
import sys
import urllib.request

import pytest

from tests.rows import make_df, values
from tillbridge.sources.rest import RestClient

ENTRIES_SCHEMA = (
    "change_id BIGINT, action STRING, item STRING, remote_id BIGINT, entry STRING"
)


def creates(spark, count):
    rows = [
        (sku, "create", str(sku), None, json.dumps({"sku": str(sku)}))
        for sku in range(count)
    ]
    return make_df(spark, ENTRIES_SCHEMA, rows)


def test_rest_client_keeps_credentials_out_of_url(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        authorization = request.get_header("Authorization")
        calls.append(
            (
                request.get_method(),
                request.full_url,
                request.data,
                authorization,
                timeout,
            )
        )
        return io.BytesIO(b"[]")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = RestClient("https://shop.example/api/", "ck_a", "cs_b")
    assert (
        client.send("products/batch", '{"ñ":1}') == client.lookup(["1", "a&b"]) == "[]"
    )
    assert calls == [
        (
            "POST",
            "https://shop.example/api/products/batch",
            '{"ñ":1}'.encode(),
            "Basic Y2tfYTpjc19i",
            30,
        ),
        (
            "GET",
            "https://shop.example/api/products_advanced?skus=1%2Ca%26b",
            None,
            "Basic Y2tfYTpjc19i",
            30,
        ),
    ]
    assert "cs_b" not in repr(client)
    with pytest.raises(ValueError, match="https"):
        RestClient("http://shop.example", "ck_a", "cs_b")
