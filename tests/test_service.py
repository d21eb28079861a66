"""Test fetching without network access, using dummy URLs and a dummy API key."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from email.message import Message
from urllib.response import addinfourl

import pyarrow.parquet as pq
import pytest

from stationflow import schemas
from stationflow.jobs.fetch import fetch, fetch_and_land
from stationflow.scratch import Scratch
from stationflow.sources import http_client
from stationflow.sources.http_client import MAX_REDIRECTS, HttpResponse
from stationflow.sources.landing import Landing, read_json_files
from stationflow.sources.service import LiveService, RecordedService
from tests.builders import column, make_dataframe, response
from tests.shuffles import planned_shuffles

BASE_URL = "https://weather.example/locations/"
API_KEY = "made-up-key"


def make_orders(spark, *station_codes):
    day = {"start_datetime": "2025-02-17T00:00:00Z"}
    rows = [
        {"request_id": n, "station_code": c, **day} for n, c in enumerate(station_codes)
    ]
    return make_dataframe(spark, schemas.REQUESTS, rows)


def test_live_fetch_sends_each_valid_request_once_and_never_persists_api_key(
    spark, tmp_path
):
    call_log_path = tmp_path / "calls.jsonl"

    def transport(url, headers):
        from pyspark import TaskContext

        with call_log_path.open("a") as log:
            log.write(
                json.dumps([url, headers, TaskContext.get().partitionId()]) + "\n"
            )
        if "loop" in url:
            return HttpResponse(302, location=url)
        if "gone" in url:
            return HttpResponse(404)
        return HttpResponse(None) if "slow" in url else HttpResponse(200, body="é")

    landing = Landing(spark, str(tmp_path / "landing"))
    station_codes = ["", "gone", "slow", "loop", *[f"0{n}" for n in range(20)]]
    service = LiveService(BASE_URL, API_KEY, transport=transport, orders_per_chunk=8)
    fetch_and_land(make_orders(spark, *station_codes[:8]), service, landing)
    report = fetch_and_land(make_orders(spark, *station_codes), service, landing)

    failures = ["invalid", "http_error", "http_error", "too_many_redirects"]
    assert column(report, "outcome", "request_id") == failures + ["ok"] * 20
    assert column(report, "body_bytes", "request_id") == [None] * 4 + [2] * 20
    assert column(landing.failed_requests.read(), "outcome", "request_id") == failures
    assert landing.responses().count() == 20

    urls, headers, partition_ids = zip(
        *map(json.loads, call_log_path.read_text().splitlines())
    )
    assert len(urls) == 22 + MAX_REDIRECTS + 1
    assert (
        f"{BASE_URL}07?datetime=2025-02-17T00%3A00%3A00Z%2F2025-02-18T00%3A00%3A00Z"
        in urls
    )
    assert all(sent_headers == {"Authorization": API_KEY} for sent_headers in headers)
    assert 1 < len(set(partition_ids)) <= 5
    for path in tmp_path.rglob("part-*.parquet"):
        assert API_KEY not in str(pq.read_table(path).to_pylist())
    assert API_KEY not in repr(LiveService(BASE_URL, API_KEY))


def test_api_key_is_not_forwarded_on_cross_host_redirect():
    responses_by_url = {
        f"{BASE_URL}1": HttpResponse(307, "../moved"),
        "https://weather.example/moved": HttpResponse(301, "https://cdn.example/1"),
        "https://cdn.example/1": HttpResponse(200, body="{}"),
    }
    auth_header_sent = []

    def transport(url, headers):
        auth_header_sent.append("Authorization" in headers)
        return responses_by_url[url]

    assert http_client.get(f"{BASE_URL}1", API_KEY, transport) == (
        HttpResponse(200, body="{}"),
        2,
    )
    assert auth_header_sent == [True, True, False]


@pytest.mark.parametrize("location", [None, "file:///etc/hostname", "http://[broken"])
def test_redirect_without_valid_http_url_is_not_followed(location):
    redirect = HttpResponse(302, location)
    assert http_client.get(BASE_URL, API_KEY, lambda url, headers: redirect) == (
        redirect,
        0,
    )


@pytest.mark.parametrize(
    ("status", "expected"),
    [
        (200, HttpResponse(200, body="é")),
        (302, HttpResponse(302, "/next")),
        (None, HttpResponse(None)),
    ],
)
def test_network_transport_returns_response_without_following_redirects(
    monkeypatch, status, expected
):
    def fake_https_open(handler, request):
        assert request.full_url == f"{BASE_URL}%2001?datetime=a%2Fb"
        assert request.get_header("Authorization") == API_KEY
        if status is None:
            raise urllib.error.URLError(TimeoutError())
        headers = Message()
        headers["Location"] = "/next"
        http_response = addinfourl(
            io.BytesIO("é".encode()), headers, request.full_url, status
        )
        http_response.msg = ""
        return http_response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_https_open)
    assert (
        http_client.send(f"{BASE_URL} 01?datetime=a%2Fb", {"Authorization": API_KEY})
        == expected
    )


def test_landing_deduplicates_response_shared_by_multiple_requests(spark, tmp_path):
    redirects = [response(n, None, 302, request_id=n, redirect_id=9) for n in (0, 1)]
    service = RecordedService(
        make_dataframe(spark, schemas.RESPONSES, [*redirects, response(9, "{}")])
    )
    landing = Landing(spark, str(tmp_path))
    for _ in range(2):
        fetch_and_land(make_orders(spark, "a", "b", "unanswered"), service, landing)
    assert landing.responses().collect() == [(9, 200, "{}")]
    assert column(landing.failed_requests.read(), "outcome") == ["no_answer"]


def test_json_files_are_read_whole_with_id_from_filename(spark, tmp_path):
    (tmp_path / "7.json").write_text('{\n"a": 1\n}\n')
    (tmp_path / "notes.txt").write_text("no document")
    assert read_json_files(spark, str(tmp_path)).collect() == [
        (7, 200, '{\n"a": 1\n}\n')
    ]


def test_recorded_bodies_are_shuffled_once(spark):
    response_rows = [
        response(1, None, 302, request_id=0, redirect_id=2),
        response(2, "{}"),
    ]
    service = RecordedService(make_dataframe(spark, schemas.RESPONSES, response_rows))
    with Scratch(spark) as scratch, planned_shuffles(spark) as shuffles:
        fetched_df = fetch(make_orders(spark, "01", "02", ""), service, scratch)
        assert column(fetched_df, "outcome", "request_id") == [
            "ok",
            "no_answer",
            "invalid",
        ]
        assert column(fetched_df, "body", "request_id") == ["{}", None, None]
    assert sum("body" in columns for columns in shuffles) == 1
