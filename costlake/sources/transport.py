"""Interchangeable transports that return a DataFrame of response pages for a set of work items."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from costlake.schema import PAGE_KEY, REPORT_FIELDS, REPORT_KEY
from costlake.sources.pages import resolve_page_chains
from costlake.storage import write_and_read_back, release

_PREFILTER_BUCKETS = 1 << 20


class Transport(Protocol):
    def fetch(self, work_items: DataFrame) -> DataFrame:
        """Return the pages for ``work_items``, and possibly others, as ``schema.RESPONSE_PAGES``.

        A failed request produces a row with a ``fetch_error``, never an exception. The result is
        read more than once, so reading it must not call the service again. If it comes from
        ``materialize``, the load releases it afterwards.
        """


def prefilter_pages(
    pages: DataFrame, requested: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep pages whose ``key`` is in ``requested``, without shuffling response bodies.

    Only the requested hash buckets are broadcast, so the fixed bucket count bounds the broadcast
    size. Hash collisions may let a few false positives through.
    """
    bucket = pmod(
        F.hash(*(col(name).cast(REPORT_FIELDS[name]) for name in key)),
        lit(_PREFILTER_BUCKETS),
    )
    requested_buckets = broadcast(requested.select(bucket.alias("_cell")).distinct())
    return pages.join(requested_buckets, bucket == col("_cell"), "left_semi")


@dataclass(frozen=True)
class RecordedTransport:
    """Replays recorded pages, so a table can be rebuilt without calling the service."""

    pages: DataFrame

    def fetch(self, work_items: DataFrame) -> DataFrame:
        return prefilter_pages(self.pages, work_items, REPORT_KEY)


def scan_pages(work_items: DataFrame, transport: Transport, path: str) -> DataFrame:
    """Follow each work item's pagination links and write the pages once to a table at ``path``.

    Returns one row per requested page. Each work item ends in exactly one row whose ``outcome``
    is not ``more``, so failures are recorded as data and do not block other items.
    """
    pages = transport.fetch(work_items)
    columns = ("outcome", "fetched_at", "http_status", "fetch_error", "body")
    stored_pages = write_and_read_back(
        resolve_page_chains(pages, work_items).select(*PAGE_KEY, *columns), path
    )
    release(pages)
    return stored_pages
