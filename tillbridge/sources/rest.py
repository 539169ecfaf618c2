"""A client for the shop's REST API that posts payloads, looks up products and fetches paginated results."""

import base64
import socket
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field

from tillbridge.codes import Endpoint
from tillbridge.settings import require
from tillbridge.sources.protocol import NotApplied


@dataclass(frozen=True)
class RestClient:
    """Calls the API at ``base_url``. Credentials are sent in a header to keep them out of URLs and error messages."""

    base_url: str
    key: str = field(repr=False)
    secret: str = field(repr=False)
    timeout_seconds: float = 30

    def __post_init__(self) -> None:
        require(
            self.base_url.startswith("https://"),
            "the shop's address must start with https://",
        )
        require(self.key and self.secret, "the shop's API key or secret is missing")

    def send(self, endpoint: str, body: str) -> str:
        """POST a JSON body and return the response text."""
        try:
            return self._call(endpoint, body.encode())
        except urllib.error.URLError as exc:
            is_client_error = (
                isinstance(exc, urllib.error.HTTPError) and 400 <= exc.code < 500
            )
            if is_client_error or isinstance(
                exc.reason, ConnectionRefusedError | socket.gaierror
            ):
                raise NotApplied(exc) from None
            raise

    def lookup(self, skus: list[str]) -> str:
        """Look up products by SKU."""
        return self._call(
            f"{Endpoint.PRODUCT_LOOKUP}?{urllib.parse.urlencode({'skus': ','.join(skus)})}"
        )

    def count_pages(self, endpoint: str, params: Mapping[str, object]) -> int:
        """Return the total page count from the ``X-WP-TotalPages`` header, which is sent with every page."""
        with self._open(f"{endpoint}?{urllib.parse.urlencode(params)}") as response:
            return int(response.headers["X-WP-TotalPages"])

    def fetch_page(self, endpoint: str, params: Mapping[str, object]) -> str:
        """Fetch one page from a paginated endpoint."""
        return self._call(f"{endpoint}?{urllib.parse.urlencode(params)}")

    def _call(self, path: str, body: bytes | None = None) -> str:
        with self._open(path, body) as response:
            return response.read().decode("utf-8-sig")

    def _open(self, path: str, body: bytes | None = None):
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{path}",
            body,
            {"Content-Type": "application/json"},
        )
        credentials = base64.b64encode(f"{self.key}:{self.secret}".encode()).decode()
        request.add_unredirected_header("Authorization", f"Basic {credentials}")
        return urllib.request.urlopen(request, timeout=self.timeout_seconds)
