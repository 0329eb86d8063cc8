"""Fetch pages from many hosts concurrently, with per-host rate limiting."""

import http.client
import math
import random
import time
import urllib.parse
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.functions.charsets import decode_page
from touchline.functions.urls import extract_authority
from touchline.scaling.scratch import PartitionedScratchTable
from touchline.schemas import FETCH_LOG

# Status logged when a request gets no response.
NO_RESPONSE_STATUS = 500
HEADERS = {"User-Agent": "touchline", "Accept": "text/html"}
PAGES_PER_BATCH = 100
MAX_REDIRECTS = 30

_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_REQUEST_ERRORS = (OSError, ValueError, http.client.HTTPException)
# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_INDEX_MASK = 2**33 - 1


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """Fetch a page and return its status and body, without raising on request errors.

    Follows up to ``MAX_REDIRECTS`` redirects, preserving cookies. Longer chains, redirect loops and non-HTTP(S) URLs
    return ``NO_RESPONSE_STATUS``. A redirect without a ``Location`` header is treated as the final response.
    """
    opener = urllib.request.build_opener(
        _PassthroughErrorProcessor, urllib.request.HTTPCookieProcessor
    )
    with suppress(*_REQUEST_ERRORS):
        url = urllib.parse.quote(url, _URL_SAFE_CHARS)
        for _ in range(1 + MAX_REDIRECTS):
            if not url.lower().startswith(("http://", "https://")):
                break
            with opener.open(
                urllib.request.Request(url, headers=HEADERS), timeout=timeout
            ) as resp:
                location = resp.headers["Location"]
                if resp.status not in _REDIRECT_STATUSES or not location:
                    return resp.status, (
                        _decode_body(resp)
                        if resp.status < 300
                        else _read_error_body(resp)
                    )
            # Headers are decoded as Latin-1, so encoding as Latin-1 recovers the original bytes.
            url = urllib.parse.urljoin(
                url, urllib.parse.quote(location, _URL_SAFE_CHARS, "latin-1")
            )
    return NO_RESPONSE_STATUS, None


class _PassthroughErrorProcessor(urllib.request.HTTPErrorProcessor):
    """Pass error and redirect responses through to the caller unchanged."""

    def http_response(
        self, request: urllib.request.Request, response: http.client.HTTPResponse
    ):
        return response

    https_response = http_response


def _decode_body(response: http.client.HTTPResponse) -> str:
    """Decode the response body with the charset detected from its bytes or headers."""
    return decode_page(response.read(), response.headers.get_content_charset())[1]


def _read_error_body(response: http.client.HTTPResponse) -> str | None:
    """Return an error response's body, or None if it is empty or unreadable, so the status can still be logged."""
    with suppress(*_REQUEST_ERRORS):
        return _decode_body(response) or None
    return None


@dataclass(frozen=True)
class Fetcher:
    """Distributed, rate-limited page fetcher.

    Attributes:
        wait: Minimum and maximum delay in seconds before each request on a connection.
        timeout: Request timeout in seconds.
        connections_per_host: Number of tasks that share a host's URLs. Higher values increase the load on the host.
        pages_per_task: Approximate number of pages fetched by the largest task in a wave. See :func:`split_into_waves`.
        get: Function that fetches a single URL.
        sleep: Function used to wait between requests.
    """

    wait: tuple[float, float] = (1.0, 2.0)
    timeout: float = 10.0
    connections_per_host: int = 1
    pages_per_task: int = 2_000
    get: Callable[[str, float], tuple[int, str | None]] = http_get
    sleep: Callable[[float], None] = time.sleep

    def prepare(self, urls: DataFrame) -> DataFrame:
        """Hook for subclasses to join extra request columns. Called once by :func:`split_into_waves` before any wave."""
        return urls

    def fetch(self, urls: DataFrame, first_page_id: int = 1) -> DataFrame:
        """Return a fetch log with one row per ``url``. Every action refetches, so write it once and read it back."""
        num_partitions, partition_id = _assign_fetch_partitions(
            urls, self.connections_per_host
        )
        requests = urls.withColumn(
            "host", extract_authority(F.col("url"))
        ).repartitionById(num_partitions, partition_id)
        fetch_log = requests.mapInArrow(self.fetch_in_turn, FETCH_LOG)
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        return fetch_log.withColumn(
            "page_id",
            first_page_id + row_index * num_partitions + F.spark_partition_id(),
        )

    def fetch_in_turn(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch a partition's URLs, sequentially within each host and concurrently across hosts."""
        schema = to_arrow_schema(FETCH_LOG)
        for batch in batches:
            for start in range(0, len(batch), PAGES_PER_BATCH):
                urls_by_host = defaultdict(list)
                for row in (
                    batch.select(["host", "url"])
                    .slice(start, PAGES_PER_BATCH)
                    .to_pylist()
                ):
                    urls_by_host[row["host"]].append(row["url"])
                with ThreadPoolExecutor(len(urls_by_host)) as pool:
                    host_logs = pool.map(
                        lambda urls: list(map(self._fetch_one, urls)),
                        urls_by_host.values(),
                    )
                yield pa.RecordBatch.from_pylist(
                    [row for log in host_logs for row in log], schema
                )

    def _fetch_one(self, url: str) -> dict:
        self.sleep(random.uniform(*self.wait))
        status, html = self.get(url, self.timeout)
        return {
            "url": url,
            "status": status,
            "html": html,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        }


def split_into_waves(urls: DataFrame, fetcher: Fetcher) -> Iterator[DataFrame]:
    """Split materialized URLs into batches (waves) to fetch sequentially. Empty input yields one empty wave.

    This spreads a large host over many short tasks without exceeding its concurrency limit.
    If an executor is lost, only those short tasks need to be retried.
    """
    _, partition_id = _assign_fetch_partitions(urls, fetcher.connections_per_host)
    max_partition_size = (
        urls.groupBy(partition_id).count().select(F.max("count")).first()[0] or 1
    )
    requests = fetcher.prepare(urls)
    if (num_waves := math.ceil(max_partition_size / fetcher.pages_per_task)) == 1:
        yield requests
        return
    requests_with_wave = requests.withColumn(
        "_wave", F.pmod(F.xxhash64(F.lit("wave"), "url"), num_waves)
    )
    yield from PartitionedScratchTable(requests_with_wave.repartition("_wave"), "_wave")


def _assign_fetch_partitions(
    urls: DataFrame, connections_per_host: int
) -> tuple[int, Column]:
    """Return the partition count and each URL's partition ID. A host's connections map to consecutive partitions."""
    # Use a fixed count, because size-based coalescing would put hours of waiting into a single task.
    num_partitions = urls.sparkSession.sparkContext.defaultParallelism
    base_id = F.pmod(F.xxhash64(extract_authority(F.col("url"))), num_partitions)
    return num_partitions, F.pmod(
        base_id + F.pmod(F.xxhash64("url"), connections_per_host), num_partitions
    ).cast("int")
