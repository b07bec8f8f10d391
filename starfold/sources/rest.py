"""REST fan-out: fetch one resource per id in parallel, with bounded retries, as rows of responses.

``spark.range`` spreads the ids over ``partitions`` tasks, which also caps concurrent calls. Each
attempt becomes one row ``(store_id, fetched_at, status, body)``, failed ones included, so nothing is
silently lost. Spark may re-run a task, so write the responses once (``write_table``) and clean from
that copy rather than from this lazy plan.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# A fetch function takes an id and returns (HTTP status, body text or None).
Fetch = Callable[[int], tuple[int, str | None]]

RESPONSE_SCHEMA = "store_id bigint, fetched_at timestamp_ntz, status int, body string"
NETWORK_ERROR = 599  # stands for a call that got no response
RETRY_STATUSES = (429, 500, 502, 503, 504, NETWORK_ERROR)


def http_fetcher(base_url: str, headers: dict[str, str] | None = None, timeout: float = 10.0) -> Fetch:
    """GET ``base_url + id`` with the caller's headers (for example an API key header)."""
    def fetch(i: int) -> tuple[int, str | None]:
        request = urllib.request.Request(f"{base_url}{i}", headers=headers or {})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException) as err:  # refused, timed out, reset or cut off
            return NETWORK_ERROR, json.dumps({"message": str(err)})
    return fetch


def count_from_endpoint(url: str, field: str = "number_stores", headers: dict[str, str] | None = None,
                        timeout: float = 10.0) -> int:
    """The number of resources, read once from a count endpoint."""
    request = urllib.request.Request(url, headers=headers or {})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return int(json.loads(response.read().decode("utf-8"))[field])


def fetch_all(spark: SparkSession, n: int, fetch: Fetch, partitions: int = 8, max_attempts: int = 3,
              backoff_seconds: float = 0.5) -> DataFrame:
    """Responses for ids ``0 .. n-1``: every attempt is a row; an id is retried (with growing pauses)
    while its status is a retryable failure, at most ``max_attempts`` times."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i in batch["id"]:
                for attempt in range(max_attempts):
                    status, body = fetch(int(i))
                    rows.append((int(i), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), int(status), body))
                    if status not in RETRY_STATUSES:
                        break
                    time.sleep(backoff_seconds * (2 ** attempt))
            yield pd.DataFrame(rows, columns=["store_id", "fetched_at", "status", "body"])

    return spark.range(0, n, numPartitions=max(1, min(partitions, n))).mapInPandas(run, RESPONSE_SCHEMA)
