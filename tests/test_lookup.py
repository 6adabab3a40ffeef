"""Tests for metadata lookups using fake services, with no network access."""

import json
import threading
import time
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from earshot.enrichment import lookup
from earshot.enrichment.answer_store import AnswerStore
from earshot.enrichment.services import RemoteService, http_client
from earshot.jobs import JOBS
from earshot.staging.documents import FetchedDocuments
from earshot.storage.table import Table
from tests.support import make_df, get_physical_plan, rows, run_sql, settings


def make_ids_df(spark, *ids: str):
    return make_df(spark, "itunes_id string", [(itunes_id,) for itunes_id in ids])


def make_flaky_service(**options) -> RemoteService:
    """Create a fake service where the requested ID selects the response or failure mode."""

    def connect():
        calls = Counter()

        def fetch(url: str) -> str:
            key = url.partition("?id=")[2]
            calls[key] += 1
            if key == "down" or (key == "flaky" and calls[key] < 3):
                raise TimeoutError(key)
            results = (
                [] if key == "empty" else [{"collectionId": key}, {"collectionId": 0}]
            )
            return "<html>" if key == "busy" else json.dumps({"results": results})

        return fetch

    return RemoteService(connect, workers=2, first_pause_seconds=0, **options)


def test_retries_only_failed_requests(spark, tmp_path):
    ids = make_ids_df(spark, "busy", "down", "empty", "fine", "flaky")
    responses = lookup.fetch_and_store_responses(
        ids, make_flaky_service(), str(tmp_path)
    )
    assert rows(responses.drop("request_url")) == [
        ("busy", 1, "error", None),
        ("down", 3, "error", None),
        ("empty", 1, "empty", None),
        ("fine", 1, "found", "fine"),
        ("flaky", 3, "found", "flaky"),
    ]


def test_requests_use_all_workers_with_bounded_concurrency(spark):
    def connect():
        partition_id = TaskContext.get().partitionId()
        in_flight = set()

        def fetch(_: str) -> str:
            in_flight.add(threading.get_ident())
            time.sleep(0.01)
            response = json.dumps([partition_id, len(in_flight)])
            in_flight.remove(threading.get_ident())
            return response

        return fetch

    ids = spark.range(200).selectExpr("string(id) AS itunes_id").distinct()
    responses = (
        RemoteService(connect, workers=4, threads=3)(ids).select("body").collect()
    )
    partition_ids, concurrency = zip(*(json.loads(body) for (body,) in responses))
    assert (len(partition_ids), len(set(partition_ids)), max(concurrency)) == (
        200,
        4,
        3,
    )


def test_failed_ids_are_quarantined_or_abort_the_run(spark, tmp_path):
    staging = str(tmp_path)
    service = make_flaky_service(max_attempts=1)
    assert lookup.fetch_documents(
        make_ids_df(spark, "1"), service, staging, True
    ).all_succeeded

    ids = make_ids_df(spark, "busy", "down", "empty", "2")
    with pytest.raises(lookup.LookupFailed, match="2 ids failed"):
        lookup.fetch_documents(ids, service, staging, fail_on_error=True)
    staged = FetchedDocuments(spark, staging)
    assert rows(staged.read()) == [("1", '{"collectionId":"1"}')]

    report = lookup.fetch_documents(ids, service, staging)
    assert (
        report == lookup.LookupReport(found=1, empty=1, error=2)
        and not report.all_succeeded
    )
    assert rows(staged.read()) == [("2", '{"collectionId":"2"}')]
    assert rows(Table(spark, staging, lookup.FAILED_IDS).read()) == [
        ("busy", None, "the answer is not JSON"),
        ("down", None, "TimeoutError('down')"),
    ]


@pytest.mark.parametrize(("limit", "kept"), [(None, 3), (0, 3), (2, 2), (9, 3)])
def test_limit_ids_uses_lexicographic_order(spark, limit, kept):
    limited_df = lookup.limit_ids(make_ids_df(spark, "9", "10", "011"), limit)
    assert rows(limited_df) == [("011",), ("10",), ("9",)][:kept]


def test_skips_requests_for_stored_documents(spark, tmp_path):
    requested_ids = []

    def service(ids):
        requested_ids.extend(rows(ids))
        return make_flaky_service()(ids)

    stored = make_df(
        spark, "itunes_id string, document string", [("1", "{}"), ("2", None)]
    )
    store = Table(spark, str(tmp_path), lookup.OUTCOMES)
    outcomes = lookup.fetch_missing_documents(
        make_ids_df(spark, "1", "2", "down"), stored, service, store
    )
    assert requested_ids == [("2",), ("down",)]
    assert rows(outcomes.select("outcome")) == [("error",), ("found",), ("stored",)]


def test_rerun_requests_only_empty_and_failed_ids(spark, awkward_dir, tmp_path):
    lookup.fetch_missing_metadata(spark, awkward_dir, str(tmp_path))
    rerun_df = lookup.fetch_missing_metadata(spark, awkward_dir, str(tmp_path))
    expected = run_sql(
        awkward_dir,
        "SELECT itunes_id, replace(outcome, 'found', 'stored') AS outcome, collection_id"
        " FROM fetch_missing_metadata",
    )
    assert rows(rerun_df.select("itunes_id", "outcome", "collection_id")) == rows(
        expected
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


class CrashingSpyService:
    """Test spy that records requested IDs and crashes once, on its second chunk."""

    chunk_ids = 8

    def __init__(self):
        self.asked, self.chunks = [], 0

    def __call__(self, ids):
        self.chunks += 1
        if self.chunks == 2:
            raise SimulatedCrash
        self.asked += [itunes_id for (itunes_id,) in ids.collect()]
        return make_flaky_service()(ids)


@pytest.mark.parametrize("way", ["documents", "answers", "store"])
def test_resumed_run_requests_only_remaining_ids(spark, tmp_path, way):
    id_values = ["down", "empty", *map(str, range(18))]
    ids = make_ids_df(spark, *id_values)
    service = CrashingSpyService()
    location = str(tmp_path)

    def fetch_and_count_found() -> int:
        if way == "documents":
            return lookup.fetch_documents(ids, service, location).found
        if way == "answers":
            service.base_url = make_flaky_service().base_url
            return (
                lookup.fetch_and_store_responses(ids, service, location)
                .filter("outcome = 'found'")
                .count()
            )
        store = AnswerStore(spark, location)
        assert store.sync(ids, service) == 1
        return store.documents().count()

    with pytest.raises(SimulatedCrash):
        fetch_and_count_found()
    assert 0 < len(service.asked) < len(id_values)
    assert fetch_and_count_found() == 18 and sorted(service.asked) == sorted(id_values)


def test_sync_retries_only_unresolved_ids(spark, tmp_path):
    store = AnswerStore(spark, str(tmp_path))
    for batch_ids in (
        ["down", "empty", "flaky", "gone"],
        ["down", "empty", "flaky", "new"],
    ):
        store.sync(make_ids_df(spark, *batch_ids), make_flaky_service())
    assert rows(store.summary()) == [
        ("down", 1, 2, 6, "error", None),
        ("empty", 1, 2, 2, "empty", None),
        ("flaky", 1, 1, 3, "found", "flaky"),
        ("gone", 1, 1, 1, "found", "gone"),
        ("new", 2, 2, 1, "found", "new"),
    ]


@pytest.mark.parametrize(
    "name", ["fetch_metadata_trial", "fetch_missing_metadata", "dimension_upsert"]
)
def test_jobs_use_injected_service(spark, awkward_dir, name):
    def service(_):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        JOBS[name](spark, awkward_dir, service=service)


@pytest.mark.parametrize("broadcast_limit", ["10m", "8k"])
def test_trial_run_filters_log_before_ranking(spark, data_dir, broadcast_limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        plan = get_physical_plan(lookup.fetch_metadata_trial(spark, data_dir))
    assert "LeftSemi, BuildRight" in plan.rpartition("WindowGroupLimit")[2]


def test_http_client_url_encodes_ids_and_reuses_connection(monkeypatch):
    connection_events = []

    class FakeConnection:
        def __init__(self, host: str, timeout: float):
            connection_events.append(host)

        def request(self, _: str, target: str) -> None:
            if target.endswith("drop"):
                raise ConnectionResetError
            status = 503 if "busy" in target else 200
            self.answer = SimpleNamespace(status=status, read=target.encode)

        def getresponse(self):
            return self.answer

        def close(self) -> None:
            connection_events.append("closed")

    monkeypatch.setattr("http.client.HTTPSConnection", FakeConnection)
    fetch = http_client()()
    url = "https://lookup.example/x?id="
    for failing_id in ("busy", "drop"):
        assert fetch(f"{url}1 &é#") == "/x?id=1%20%26%C3%A9%23"
        with pytest.raises(ConnectionError):
            fetch(url + failing_id)
    assert fetch(f"{url}2") == "/x?id=2"
    assert connection_events == ["lookup.example", "closed", "lookup.example"]
