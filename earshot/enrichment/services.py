"""Lookup services: callables that map a DataFrame of store ids to one response per id."""

from __future__ import annotations

import http.client
import itertools
import threading
import time
import urllib.parse
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, concat, lit

from earshot.enrichment.answers import latest_answers
from earshot.operators.sizes import fits_in_broadcast, estimate_input_bytes

DEFAULT_LOOKUP_URL = "https://lookup.example/lookup"

# Filter the log by id before ranking it when the ids are at most this fraction of its byte size.
_SMALL_ID_FRACTION = 0.04

# Maps (itunes_id) to (itunes_id, response_id, attempts, body, failure). If there is no response,
# body is null and failure holds the reason.
LookupService = Callable[[DataFrame], DataFrame]

# Returns the response body for a URL. Raises on failure and is called from multiple threads.
Fetch = Callable[[str], str]


def request_url(base_url: str = DEFAULT_LOOKUP_URL) -> Column:
    """Build the lookup URL for each row's `itunes_id`."""
    return concat(lit(f"{base_url}?id="), "itunes_id").alias("request_url")


@dataclass(frozen=True)
class RecordedService:
    """Replays each id's latest response from a response log. Requires no network access."""

    log: DataFrame

    def __call__(self, ids: DataFrame) -> DataFrame:
        log = self.log
        if _SMALL_ID_FRACTION * estimate_input_bytes(log) >= estimate_input_bytes(
            ids
        ) and fits_in_broadcast(ids):
            log = log.join(broadcast(ids), "itunes_id", "left_semi")
        # Use a sort-merge join: the responses are already sorted by id and too wide to broadcast.
        return ids.join(
            latest_answers(log).hint("merge"), "itunes_id", "left"
        ).selectExpr(
            "itunes_id",
            "response_id",
            "1 AS attempts",
            "body",
            "if(body IS NULL, 'no answer on record', NULL) AS failure",
        )


@dataclass(frozen=True)
class RemoteService:
    """Calls a service from the executors, with at most `workers * threads` requests in flight.

    `connect` is called once per task and returns that task's `Fetch`. A failed request is retried
    with exponential backoff; after `max_attempts` its id gets a null body and processing
    continues. `workers` defaults to the number of cores in the cluster.

    Jobs request roughly `chunk_ids` ids at a time and persist the responses after each chunk. This
    limits the number of requests repeated after a lost task or an interrupted run.
    """

    connect: Callable[[], Fetch]
    base_url: str = DEFAULT_LOOKUP_URL
    workers: int | None = None
    threads: int = 8
    max_attempts: int = 3
    first_pause_seconds: float = 0.5
    chunk_ids: int = 20_000

    def __call__(self, ids: DataFrame) -> DataFrame:
        num_partitions = (
            self.workers or ids.sparkSession.sparkContext.defaultParallelism
        )
        requests = ids.select("itunes_id", request_url(self.base_url))
        # Repartition by URL: after `distinct`, Spark would skip a shuffle by id and coalesce.
        responses = requests.repartition(num_partitions, "request_url").mapInArrow(
            _make_batch_caller(
                self.connect, self.threads, self.max_attempts, self.first_pause_seconds
            ),
            "itunes_id string, attempts int, body string, failure string",
        )
        return responses.withColumn("response_id", lit(None).cast("bigint"))


def _make_batch_caller(
    connect: Callable[[], Fetch],
    num_threads: int,
    max_attempts: int,
    initial_backoff_seconds: float,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch = connect()

        def fetch_with_retry(url: str) -> tuple[int, str | None, str | None]:
            for attempt in itertools.count(1):
                try:
                    return attempt, fetch(url), None
                except Exception as exc:
                    if attempt >= max_attempts:
                        return attempt, None, repr(exc)
                time.sleep(initial_backoff_seconds * 2 ** (attempt - 1))

        response_type = pa.struct(
            {"attempts": pa.int32(), "body": pa.string(), "failure": pa.string()}
        )
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                responses = pa.array(
                    list(pool.map(fetch_with_retry, batch["request_url"].to_pylist())),
                    response_type,
                )
                response_batch = pa.RecordBatch.from_struct_array(responses)
                yield response_batch.add_column(0, "itunes_id", batch["itunes_id"])

    return call_service


def http_client(timeout_seconds: float = 10.0) -> Callable[[], Fetch]:
    """Return an HTTP GET `connect` for `RemoteService`, with persistent per-thread connections.

    Any non-2xx status is treated as a failure, including redirects. No proxy is used.
    """

    def connect() -> Fetch:
        thread_local = threading.local()

        def fetch(url: str) -> str:
            target = urllib.parse.urlsplit(urllib.parse.quote(url, safe=":/?="))
            connections = vars(thread_local)
            if target.netloc not in connections:
                is_http = target.scheme == "http"
                connection_cls = (
                    http.client.HTTPConnection
                    if is_http
                    else http.client.HTTPSConnection
                )
                connections[target.netloc] = connection_cls(
                    target.netloc, timeout=timeout_seconds
                )
            try:
                connections[target.netloc].request(
                    "GET", f"{target.path or '/'}?{target.query}"
                )
                response = connections[target.netloc].getresponse()
                body = response.read()
            except Exception:
                connections.pop(target.netloc).close()
                raise
            if response.status // 100 != 2:
                raise ConnectionError(f"HTTP status {response.status}")
            return body.decode("utf-8", errors="replace")

        return fetch

    return connect
