"""A Spark data source for the shop's paginated endpoints. Each partition fetches its pages sequentially."""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tillbridge.codes import MAX_REQUEST_SIZE, Endpoint
from tillbridge.settings import require
from tillbridge.sources.protocol import Attempts, as_json_array, paced, with_retries

# The shop's default page sizes.
_USUAL_PAGE_SIZE = 10
_PAGE_SIZES = {Endpoint.WEBHOOKS: 1}

_FETCHED = "endpoint STRING, page INT, called_at TIMESTAMP_NTZ, response STRING, attempts INT, error_text STRING"


class Fetcher(Protocol):
    """A client for the shop's paginated endpoints. Implementations must be picklable and raise on failed requests."""

    def count_pages(self, endpoint: str, params: Mapping[str, object]) -> int:
        """Return the endpoint's total page count for the given query parameters."""

    def fetch_page(self, endpoint: str, params: Mapping[str, object]) -> str:
        """Return the response body of the page selected by the query parameters."""


@dataclass(frozen=True)
class Paging:
    """Pagination, throttling and retry settings. ``page_sizes`` and the API ``filters`` are keyed by endpoint.

    At most ``parallel_requests`` run concurrently, each followed by a delay of ``request_pause_seconds``. A page that
    fails or cannot be parsed is retried up to ``retries`` times.
    """

    page_sizes: Mapping[str, int] = field(default_factory=dict)
    filters: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    parallel_requests: int = 4
    request_pause_seconds: float = 0
    retries: int = 5
    retry_pause_seconds: float = 5
    pages_per_commit: int = 5000

    def __post_init__(self) -> None:
        require(
            min(self.parallel_requests, self.pages_per_commit) >= 1,
            "pages are fetched at least one at a time",
        )
        require(
            min(self.retries, self.request_pause_seconds, self.retry_pause_seconds)
            >= 0,
            "no count is negative",
        )
        sizes = self.page_sizes.values()
        require(
            all(1 <= size <= MAX_REQUEST_SIZE for size in sizes),
            f"a page has 1 to {MAX_REQUEST_SIZE} entries",
        )
        require(
            all(
                {"page", "per_page"}.isdisjoint(params)
                for params in self.filters.values()
            ),
            "paging is no filter",
        )

    def parameters(self, endpoint: str) -> dict[str, object]:
        """Return the query parameters shared by all pages of an endpoint."""
        page_size = self.page_sizes.get(
            endpoint, _PAGE_SIZES.get(endpoint, _USUAL_PAGE_SIZE)
        )
        return {**self.filters.get(endpoint, {}), "per_page": page_size}

    def attempt(self, request: Callable[[], object]) -> Attempts:
        """Execute a request with the configured throttling and retries."""
        return with_retries(
            paced(request, self.request_pause_seconds),
            self.retries,
            self.retry_pause_seconds,
        )


class _PageReader(DataSourceReader):
    def __init__(self, fetcher: Fetcher, paging: Paging, pages: list[tuple[str, int]]):
        self.fetcher = fetcher
        self.paging = paging
        self.pages = pages

    def partitions(self) -> list[InputPartition]:
        num_partitions = max(min(self.paging.parallel_requests, len(self.pages)), 1)
        return [
            InputPartition(self.pages[index::num_partitions])
            for index in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for endpoint, page in partition.value:
            yield endpoint, page, datetime.now(UTC).replace(tzinfo=None), *self._fetch(
                endpoint, page
            )

    def _fetch(self, endpoint: str, page: int) -> Attempts:
        params = {**self.paging.parameters(endpoint), "page": page}
        return self.paging.attempt(
            lambda: as_json_array(self.fetcher.fetch_page(endpoint, params))
        )


class ShopPagesDataSource:
    """A data source for one fetcher. The fetcher is pickled with it, keeping credentials out of options and plans."""

    def __init__(self, spark: SparkSession, fetcher: Fetcher, paging: Paging):
        self.spark = spark
        self.fetcher = fetcher
        self.paging = paging
        self.format = source_name = f"shop_pages_{uuid.uuid4().hex}"

        class Source(DataSource):
            @classmethod
            def name(cls) -> str:
                return source_name

            def schema(self) -> str:
                return _FETCHED

            def reader(self, schema: StructType) -> DataSourceReader:
                return _PageReader(fetcher, paging, json.loads(self.options["pages"]))

        spark.dataSource.register(Source)

    def count(self, endpoint: str) -> int:
        """Return the endpoint's current page count. Raise if all retries fail."""
        attempts = self.paging.attempt(
            lambda: self.fetcher.count_pages(endpoint, self.paging.parameters(endpoint))
        )
        return attempts.value_or_raise(f"counting the pages of {endpoint}")

    def read(self, pages: Sequence[tuple[str, int]]) -> DataFrame:
        """Return one row per endpoint and page number, with ``attempts`` and either ``response`` or ``error_text``.

        Every evaluation of the DataFrame fetches the pages, so write it once and read the stored copy.
        """
        return self.spark.read.load(format=self.format, pages=json.dumps(list(pages)))
