"""Fetch pages from the live cost service in parallel on the executors.

Requires ``urllib3``, which is imported lazily when a fetch runs.
"""

import json
import time
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from costlake.schema import REPORT_KEY, RESPONSE_PAGES
from costlake.shipping import ship_package
from costlake.storage import materialize_sequentially, staged

_BATCH_BYTES = 8 * 1024 * 1024
_BYTES_PER_ROW = 256
_MAX_WAVE_GROWTH = 4


class CredentialError(RuntimeError):
    """A token could not be obtained before the first request. Nothing was fetched."""


def build_query_body(start: date, end: date) -> dict:
    """Build the request body for daily usage costs from ``start`` to ``end``, inclusive."""
    return {
        "type": "Usage",
        "timeframe": "Custom",
        "timePeriod": {
            "from": f"{start}T00:00:00+00:00",
            "to": f"{end}T23:59:59+00:00",
        },
        "dataset": {"granularity": "Daily"},
    }


@dataclass(frozen=True)
class HttpSettings:
    """Connection settings for the cost service. This is the only state serialized to tasks.

    Attributes:
        url_template: The query URL, with a ``{scope_id}`` placeholder for the scope path. It may
            also include ``{run_id}`` to trace requests in the service's logs.
        get_token: Returns a bearer token. Called once before a fetch as a check, then in each task,
            and again if the service rejects the token. Tokens never appear in query plans or logs.
        archive_path: A folder that the raw pages of every fetch are appended to, for replays,
            streaming and audits. If unset, pages are kept only for the duration of the load.
        max_connections: Maximum number of concurrent requests across the cluster.
        items_per_task: Approximate number of work items a connection fetches before its pages are
            written, and therefore how many it must refetch if an executor is lost.
        wave_seconds: Target duration of a wave (one batch of work items). If the service responds
            faster, waves grow until they take about this long. Set to 0 for a fixed wave size.
        attempts: Maximum attempts per request on throttling, timeouts or server errors. Backoff
            doubles from ``backoff_seconds`` up to ``max_backoff_seconds``, unless the service
            sends a ``Retry-After`` header.
        open_pool: Factory for the ``urllib3`` pool manager, for proxies or private certificates.
    """

    url_template: str
    get_token: Callable[[], str] = field(repr=False)
    archive_path: str | None = None
    max_connections: int = 8
    items_per_task: int = 500
    attempts: int = 5
    backoff_seconds: float = 2
    max_backoff_seconds: float = 120
    first_page_timeout: float = 60
    later_page_timeout: float = 300
    open_pool: Callable[[], object] | None = None
    wave_seconds: float = 60


class HttpTransport(HttpSettings):
    """Fetches every work item over HTTP and materializes the pages before they are read."""

    def fetch(self, work_items: DataFrame) -> DataFrame:
        """Fetch work items in waves, materializing each wave before starting the next.

        Only successful task attempts are committed, so task retries do not duplicate pages.

        Raises:
            CredentialError: If the first ``get_token`` call fails. Later failures only fail the
                affected work item.
        """
        _fetch_token(self)
        ship_package(work_items.sparkSession)
        sorted_items = work_items.select(*REPORT_KEY).distinct().orderBy(*REPORT_KEY)
        id_columns = {
            "_part": spark_partition_id(),
            "_id": monotonically_increasing_id(),
        }
        with staged(sorted_items.withColumns(id_columns), "work") as items:
            return materialize_sequentially(self._waves(items), "pages")

    def _waves(self, items: DataFrame) -> Iterator[DataFrame]:
        fetch_items = partial(_fetch_items, HttpSettings(**vars(self)))
        queue = _WorkQueue(items)
        wave_size = min_wave_size = self.max_connections * self.items_per_task
        while True:
            start_time = time.monotonic()
            pages = queue.take(wave_size, self.max_connections).mapInArrow(
                fetch_items, RESPONSE_PAGES
            )
            if self.archive_path:
                with staged(pages, "wave") as staged_pages:
                    staged_pages.write.mode("append").parquet(self.archive_path)
                    yield staged_pages
            else:
                yield pages
            if not queue:
                return
            growth_factor = min(
                self.wave_seconds / (time.monotonic() - start_time), _MAX_WAVE_GROWTH
            )
            wave_size = max(min_wave_size, int(wave_size * growth_factor))


class _WorkQueue:
    """An ordered queue of staged work items. ``_id`` increases and is contiguous per ``_part``."""

    def __init__(self, items: DataFrame):
        self._items = items
        partition_bounds = (
            items.groupBy("_part").agg(F.min("_id"), F.max("_id")).collect()
        )
        self._left = deque(
            range(min_id, max_id + 1) for _, min_id, max_id in sorted(partition_bounds)
        )

    def __bool__(self) -> bool:
        return bool(self._left)

    def take(self, size: int, num_tasks: int) -> DataFrame:
        """Dequeue up to ``size`` items, split evenly across tasks. Only their files are scanned."""
        id_ranges, item_count = [], 0
        while self._left and item_count < size:
            available_ids = self._left.popleft()
            ids = available_ids[: size - item_count]
            if remaining_ids := available_ids[len(ids) :]:
                self._left.appendleft(remaining_ids)
            id_ranges.append((ids, item_count))
            item_count += len(ids)
        if not item_count:
            return self._items.select(*REPORT_KEY).limit(0)
        item_id = col("_id")
        position = coalesce(
            *(
                when(item_id < ids.stop, item_id - ids.start + offset)
                for ids, offset in id_ranges
            )
        )
        return (
            self._items.where(item_id.between(id_ranges[0][0].start, ids[-1]))
            .repartitionById(num_tasks, (position * num_tasks / item_count).cast("int"))
            .sortWithinPartitions("_id")
            .select(*REPORT_KEY)
        )


def _fetch_token(settings: HttpSettings) -> str:
    try:
        token = settings.get_token()
    except Exception as exc:
        raise CredentialError(f"could not get a token: {exc!r}") from exc
    if not token:
        raise CredentialError("could not get a token: it is empty")
    return token


def _fetch_items(
    settings: HttpSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    client = _Client(settings)
    schema = to_arrow_schema(RESPONSE_PAGES)
    items = (item for batch in batches for item in batch.to_pylist())
    buffer, buffered_bytes = [], 0
    for page in (page for item in items for page in client.walk(item)):
        buffer.append(page)
        buffered_bytes += _BYTES_PER_ROW + len(page["body"] or "")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


class _Response(NamedTuple):
    http_status: int | None = None
    fetch_error: str | None = None
    body: str | None = None

    def next_link(self, is_first: bool) -> str | None:
        """Return the next-page link, if any. Pagination stops if the first page has no columns."""
        try:
            properties = json.loads(self.body)["properties"]
            link = properties["nextLink"]
        except (ValueError, KeyError, TypeError):
            return None
        lacks_columns = is_first and properties.get("columns") is None
        return (
            link
            if self.fetch_error is None and isinstance(link, str) and not lacks_columns
            else None
        )


class _Client:
    """A per-task HTTP client for the cost service."""

    def __init__(self, settings: HttpSettings):
        import urllib3

        self._settings = settings
        self._pool = (settings.open_pool or urllib3.PoolManager)()
        self._failure = urllib3.exceptions.HTTPError
        self._token = None

        class RetryWithInitialBackoff(urllib3.Retry):
            """The standard retry policy, with backoff also applied before the first retry."""

            def get_backoff_time(self) -> float:
                return min(
                    self.backoff_factor * 2 ** (len(self.history) - 1), self.backoff_max
                )

        self._retry = RetryWithInitialBackoff(
            total=settings.attempts - 1,
            status_forcelist={429, *range(500, 600)},
            allowed_methods=None,
            backoff_factor=settings.backoff_seconds,
            backoff_max=settings.max_backoff_seconds,
            raise_on_status=False,
        )

    def walk(self, item: dict) -> Iterator[dict]:
        """Yield the pages of a work item, stopping after the first without a next-page link."""
        for page_no, response in enumerate(self._answers(item), start=1):
            fetched_at = datetime.now(timezone.utc)
            yield {
                **item,
                "page_no": page_no,
                "fetched_at": fetched_at,
                **response._asdict(),
            }

    def _answers(self, item: dict) -> Iterator[_Response]:
        settings = self._settings
        scope = quote(item["scope_id"].strip("/"))
        first_url = settings.url_template.format(scope_id=scope, run_id=item["run_id"])
        query = build_query_body(item["window_start"], item["window_end"])
        response = self._ask("POST", first_url, settings.first_page_timeout, query)
        yield response
        visited_urls = set()
        while link := response.next_link(is_first=not visited_urls):
            url = _resolve_same_origin_url(first_url, link)
            if url is None:
                response = _Response(fetch_error="the link leads away from the service")
            elif url in visited_urls:
                response = _Response(
                    fetch_error="the link leads back to an earlier page"
                )
            else:
                visited_urls.add(url)
                response = self._ask("GET", url, settings.later_page_timeout)
            yield response

    def _ask(
        self, method: str, url: str, timeout: float, query: dict | None = None
    ) -> _Response:
        response = self._send(method, url, timeout, query)
        if response.http_status == 401:
            self._token = None
            response = self._send(method, url, timeout, query)
        return response

    def _send(
        self, method: str, url: str, timeout: float, query: dict | None
    ) -> _Response:
        try:
            self._token = self._token or _fetch_token(self._settings)
            response = self._pool.request(
                method,
                url,
                json=query,
                headers={"Authorization": f"Bearer {self._token}"},
                timeout=timeout,
                retries=self._retry,
                redirect=False,
            )
        except CredentialError as exc:
            return _Response(401, str(exc))
        except self._failure as exc:
            return _Response(fetch_error=str(exc))
        error = (
            None if 200 <= response.status < 300 else f"HTTP status {response.status}"
        )
        return _Response(
            response.status, error, response.data.decode("utf-8-sig", "replace")
        )


def _resolve_same_origin_url(base_url: str, link: str) -> str | None:
    """Resolve ``link``, or return None if following it would leak the token to another origin."""
    try:
        url = urljoin(base_url, link)
        origins = {
            (
                parts.scheme,
                parts.hostname,
                parts.port or {"https": 443}.get(parts.scheme, 80),
            )
            for parts in map(urlsplit, (base_url, url))
        }
    except ValueError:
        return None
    return url if len(origins) == 1 and "\\" not in urlsplit(url).netloc else None
