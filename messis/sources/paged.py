"""Fetching a paged JSON service for a table of keys, in parallel.

Each distinct key is fetched by the executor that holds it: the first page
comes from ``first_url(key)``, and either next-link spelling is followed until
a page has none. Pages are emitted as rows shaped like the raw credit pages
(request_key, attempt, page_no, fetched_at, http_status, body); a failed page
stops its attempt, and up to ``attempts`` attempts are made per key. The
``fetch(url) -> (status, body)`` function is injected, so the job runs against
a live service, a mirror or files.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

PAGE_SCHEMA = "request_key string, attempt int, page_no int, fetched_at timestamp, http_status int, body string"


def _next_link(body: str | None) -> str | None:
    try:
        doc = json.loads(body) if body else None
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    return doc.get("@odata.nextLink") or doc.get("odata.nextLink")


def fetch_pages(keys: DataFrame, key: str, first_url: Callable[[str], str],
                fetch: Callable[[str], tuple[int, str | None]], attempts: int = 3,
                partitions: int | None = None) -> DataFrame:
    """Fetch every distinct key's pages; returns one row per page fetched.

    A link that leads back to a page of the same attempt counts as a failed page with status 508, so that a
    service that runs in circles ends the attempt.
    """
    distinct = keys.select(key).where(f"`{key}` is not null").distinct()
    parts = partitions or max(1, keys.sparkSession.sparkContext.defaultParallelism)
    distinct = distinct.repartition(parts, key)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for k in pdf[key].astype(str):
                rows = []
                for attempt in range(1, attempts + 1):
                    url, seen, page, status = first_url(k), set(), 0, 200
                    while url and status == 200:
                        status, body = (508, None) if url in seen else fetch(url)
                        seen.add(url)
                        page += 1
                        rows.append((k, attempt, page, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), int(status), body))
                        url = _next_link(body)
                    if status == 200:
                        break
                yield pd.DataFrame(rows, columns=["request_key", "attempt", "page_no", "fetched_at", "http_status", "body"])

    return distinct.mapInPandas(run, PAGE_SCHEMA)
