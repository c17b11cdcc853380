"""Tests for the HTTP transport, using a fake connection with scripted responses.

All URLs, tokens and responses are dummy test values. No port is opened.
"""

import io
import json
import time

import pyarrow.parquet as pq
import pytest

import costlake
from costlake.session import overriding
from costlake.sources.transport import scan_pages
from tests.helpers import (
    SCOPE,
    body,
    frame,
    march,
    page,
    physical_plan,
    count_scratch_entries,
    values,
)

urllib3 = pytest.importorskip("urllib3")

FIRST_PAGE_PATH = f"/{SCOPE}/query?v=1"


class ScriptedService:
    """Fake service that logs requests and returns each path's responses in order, repeating the last."""

    def __init__(self, tmp_path, responses_by_path, fails_at=()):
        self.journal = tmp_path / "requests.jsonl"
        self.script = responses_by_path
        self.fails_at = fails_at

    def requests(self):
        return [json.loads(line) for line in self.journal.read_text().splitlines()]

    def open_pool(self):
        service = self

        class FakeConnection(urllib3.connection.HTTPConnection):
            def request(self, method, url, body=None, headers=None, **options):
                entry = {
                    "method": method,
                    "url": url,
                    "body": body and json.loads(body),
                }
                entry |= {"token": headers["Authorization"], "at": time.time()}
                with service.journal.open("a") as request_log:
                    request_log.write(json.dumps(entry) + "\n")
                responses = service.script[url]
                self.answer = responses.pop(0) if len(responses) > 1 else responses[0]

            def getresponse(self):
                if self.answer is TimeoutError:
                    raise TimeoutError
                status, text, *headers = self.answer
                return urllib3.HTTPResponse(
                    io.BytesIO(text.encode()), dict(headers), status
                )

        class FakeConnectionPool(urllib3.HTTPConnectionPool):
            ConnectionCls = FakeConnection

        manager = urllib3.PoolManager()
        manager.pool_classes_by_scheme = {"http": FakeConnectionPool}
        return manager

    def transport(self, **options):
        self.issued = 0
        return costlake.HttpTransport(
            "http://costs.invalid/{scope_id}/query?v=1",
            self.next_token,
            open_pool=self.open_pool,
            **{"backoff_seconds": 0, **options},
        )

    def next_token(self):
        self.issued += 1
        if self.issued in self.fails_at:
            raise ConnectionError("the sign-in service is down")
        return f"made-up-{self.issued}"


def fetch(spark, service, **options):
    return service.transport(**options).fetch(
        frame(spark, "response_pages", [page(None)])
    )


def test_load_follows_pagination_and_requests_each_page_once(spark, tmp_path):
    responses_by_path = {
        FIRST_PAGE_PATH: [
            (200, body([[1.5, 20250301, "USD"]], "http://costs.invalid:80/second"))
        ],
        "/second": [(200, body(None, "/third", columns=None))],
        "/third": [(200, body([[2.5, 20250302, "USD"]], ""))],
    }
    service = ScriptedService(tmp_path, responses_by_path)
    path = str(tmp_path / "table")
    scratch_before = count_scratch_entries(spark)
    result = costlake.load_range(
        spark, service.transport(), f"/{SCOPE}", path, march(1), march(2)
    )

    assert count_scratch_entries(spark) - scratch_before == {"load-log": 1}
    assert result.success
    assert values(costlake.daily_table(spark, path).read(), "PreTaxCost") == [
        (1.5,),
        (2.5,),
    ]
    first_request, *later_requests = service.requests()
    assert [
        (request["method"], request["url"])
        for request in [first_request, *later_requests]
    ] == [
        ("POST", FIRST_PAGE_PATH),
        ("GET", "/second"),
        ("GET", "/third"),
    ]
    assert first_request["body"]["timePeriod"] == {
        "from": "2025-03-01T00:00:00+00:00",
        "to": "2025-03-02T23:59:59+00:00",
    }
    assert "made-up" not in physical_plan(result.summary)


def test_archives_pages_from_every_fetch(spark, tmp_path):
    service = ScriptedService(tmp_path, {FIRST_PAGE_PATH: [(200, body())]})
    archive_path = str(tmp_path / "pages")
    for _ in range(2):
        assert fetch(spark, service, archive_path=archive_path).count() == 1
    assert spark.read.parquet(archive_path).count() == len(service.requests()) == 2


def test_honors_retry_after_and_retries_transient_failures(spark, tmp_path):
    responses = [
        (429, "", ("Retry-After", "1")),
        (503, ""),
        TimeoutError,
        (200, body()),
    ]
    service = ScriptedService(tmp_path, {FIRST_PAGE_PATH: responses})
    pages_df = fetch(spark, service)
    assert values(pages_df, "page_no", "http_status", "fetch_error") == [(1, 200, None)]
    throttled, retried, _, _ = service.requests()
    assert retried["at"] - throttled["at"] >= 1


def test_refreshes_token_after_401(spark, tmp_path):
    service = ScriptedService(tmp_path, {FIRST_PAGE_PATH: [(401, ""), (200, body())]})
    assert values(fetch(spark, service), "http_status") == [(200,)]
    # The credential check before the fetch consumes the first token.
    assert [request["token"] for request in service.requests()] == [
        "Bearer made-up-2",
        "Bearer made-up-3",
    ]


def test_backoff_applies_from_first_retry(spark, tmp_path):
    service = ScriptedService(
        tmp_path, {FIRST_PAGE_PATH: [(429, ""), (429, ""), (200, body())]}
    )
    fetch(spark, service, backoff_seconds=0.3)
    first_ts, second_ts, third_ts = (request["at"] for request in service.requests())
    assert second_ts - first_ts >= 0.3 and third_ts - second_ts >= 0.6


def test_credential_error_aborts_before_any_request(spark, tmp_path):
    service = ScriptedService(tmp_path, {}, fails_at=[1])
    with pytest.raises(costlake.CredentialError, match="sign-in service is down"):
        fetch(spark, service)
    assert not service.journal.exists()


def test_token_error_during_fetch_fails_only_one_work_item(spark, tmp_path):
    responses_by_path = {f"/{scope}/query?v=1": [(200, body())] for scope in "ab"}
    work_items_df = frame(
        spark, "response_pages", [page(None, scope_id=scope) for scope in "ab"]
    )
    service = ScriptedService(tmp_path, responses_by_path, fails_at=[2, 3])
    pages_df = service.transport(max_connections=1).fetch(work_items_df)
    (_, status, error), successful_page = values(
        pages_df, "scope_id", "http_status", "fetch_error"
    )
    assert (
        status == 401
        and "sign-in service is down" in error
        and successful_page == ("b", 200, None)
    )


def test_each_batch_is_written_before_next_is_fetched(spark, tmp_path):
    service = ScriptedService(tmp_path, {FIRST_PAGE_PATH: [(200, body())]})
    archive_path = tmp_path / "archive"
    work_items_df = frame(
        spark, "response_pages", [page(None, run_id=run_id) for run_id in range(20)]
    )
    options = {
        "max_connections": 1,
        "items_per_task": 10,
        "archive_path": str(archive_path),
    }
    assert values(
        service.transport(**options).fetch(work_items_df), "run_id"
    ) == values(work_items_df, "run_id")
    first_write_ts = min(file.stat().st_mtime for file in archive_path.glob("part-*"))
    assert (
        0 < sum(request["at"] > first_write_ts for request in service.requests()) < 20
    )
    assert len(service.requests()) == 20


@pytest.mark.parametrize(("seconds", "sizes"), [(0, [1, 4, 4, 4, 4]), (3600, [4, 13])])
def test_batches_are_contiguous_and_grow_when_under_target_duration(
    spark, tmp_path, seconds, sizes
):
    service = ScriptedService(tmp_path, {FIRST_PAGE_PATH: [(200, body())]})
    archive_path = tmp_path / "archive"
    work_items_df = frame(
        spark, "response_pages", [page(None, run_id=run_id) for run_id in range(17)]
    )
    options = {
        "max_connections": 1,
        "items_per_task": 4,
        "archive_path": str(archive_path),
    }
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        service.transport(**options, wave_seconds=seconds).fetch(work_items_df)
    batches = sorted(
        pq.read_table(file)["run_id"].to_pylist()
        for file in archive_path.glob("part-*")
    )
    assert [run_id for batch in batches for run_id in batch] == list(range(17))
    assert sorted(map(len, batches)) == sizes
    assert service.transport().fetch(work_items_df.limit(0)).isEmpty()


def test_persistent_failures_produce_error_rows_without_blocking_other_items(
    spark, tmp_path
):
    failures_by_scope = {
        "busy": (500, ""),
        "denied": (403, ""),
        "proxy": (200, "<html>"),
        "slow": TimeoutError,
    }
    responses_by_path = {
        f"/{scope}/query?v=1": [response]
        for scope, response in failures_by_scope.items()
    }
    service = ScriptedService(
        tmp_path, responses_by_path | {FIRST_PAGE_PATH: [(200, body())]}
    )
    work_items_df = frame(
        spark,
        "response_pages",
        [page(None, scope_id=s) for s in [*failures_by_scope, SCOPE]],
    )
    pages_df = scan_pages(work_items_df, service.transport(), str(tmp_path / "pages"))

    assert values(pages_df, "scope_id", "outcome", "http_status") == [
        ("busy", "error", 500),
        ("denied", "error", 403),
        ("proxy", "unreadable", 200),
        ("slow", "error", None),
        (SCOPE, "last", 200),
    ]
    requested_urls = [request["url"] for request in service.requests()]
    assert [requested_urls.count(url) for url in responses_by_path] == [5, 1, 1, 5]


@pytest.mark.parametrize(
    ("link", "requests"),
    [
        ("http://elsewhere.invalid/next", 1),
        ("http://costs.invalid:81/next", 1),
        ("/next", 2),
    ],
)
def test_cross_origin_or_circular_links_fail_report(spark, tmp_path, link, requests):
    responses = [(200, body([], link))]
    service = ScriptedService(
        tmp_path, {FIRST_PAGE_PATH: responses, "/next": responses}
    )
    *successful_pages, (last_page_no, error) = values(
        fetch(spark, service), "page_no", "fetch_error"
    )
    assert (
        len(successful_pages) == len(service.requests()) == requests == last_page_no - 1
    )
    assert error.startswith("the link leads")
