"""Queries that fetch and land requested station-days, using recorded responses by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.jobs.fetch import fetch_and_land
from stationflow.operators.documents import parse_responses
from stationflow.schemas import POINT
from stationflow.scratch import new_scratch_path
from stationflow.sources import requests
from stationflow.sources.inputs import InputTables
from stationflow.sources.landing import Landing
from stationflow.sources.service import LiveService, RecordedService


def build_requests(
    spark: SparkSession,
    data_dir: str,
    base_url: str = "https://weather.example/locations/",
) -> DataFrame:
    """Return each request's URL and one-day range, or the reason it cannot be sent."""
    prepared_requests = requests.build_requests(
        InputTables(spark, data_dir).requests(), base_url
    )
    return prepared_requests.select("request_id", "url", "datetime_range", "problem")


def fetch_coverages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land the response bodies, record failures, and return each request's outcome."""
    inputs = InputTables(spark, data_dir)
    landing = Landing(spark, new_scratch_path(spark, "landing"))
    return fetch_and_land(
        inputs.requests(), RecordedService(inputs.responses()), landing
    )


def fetch_live_service(
    spark: SparkSession, data_dir: str, service: LiveService | None = None
) -> DataFrame:
    """Fetch and land response bodies from a live ``service``, and return each request's outcome.

    If ``service`` is None, no calls are made and the requests are joined to the recorded responses.
    """
    if service is None:
        return fetch_coverages(spark, data_dir)
    landing = Landing(spark, new_scratch_path(spark, "landing"))
    return fetch_and_land(InputTables(spark, data_dir).requests(), service, landing)


def read_coverage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land successful response bodies as files, then read back the station and size of each."""
    landing = Landing(spark, new_scratch_path(spark, "landing"))
    landing.land(InputTables(spark, data_dir).responses())
    return parse_responses(landing.responses(), measures=()).select(
        "response_id", "is_document", "identifier", *POINT, "n_times"
    )
