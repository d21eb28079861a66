"""Fetch requested station-days from the weather service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, octet_length, when

from stationflow.operators.documents import is_success
from stationflow.scratch import Scratch
from stationflow.sources.http_client import MAX_REDIRECTS
from stationflow.sources.landing import Landing
from stationflow.sources.requests import build_requests
from stationflow.sources.service import Service, split_into_chunks
from stationflow.sources.tables import append_in_order


def fetch(requests: DataFrame, service: Service, scratch: Scratch) -> DataFrame:
    """Send the requests and return each with its ``outcome`` and final response, if any.

    The outcome is ``ok``, ``http_error``, ``too_many_redirects``, ``no_answer``, or ``invalid``
    for a request that was not sent. Responses are materialized eagerly, so reusing the result
    does not call the service again.
    """
    http_requests = build_requests(requests, service.base_url)
    valid = http_requests.filter(isnull("problem"))
    invalid = http_requests.filter(isnotnull("problem"))
    responses = service.answer(valid, scratch)
    # Use an anti join; an outer join would reshuffle every response body just to find these rows.
    unanswered = valid.join(responses.select("request_id"), "request_id", "left_anti")
    has_final_response = col("n_redirects") <= MAX_REDIRECTS
    outcome = (
        when(isnotnull("problem"), "invalid")
        .when(isnull("response_id"), "no_answer")
        .when(~has_final_response, "too_many_redirects")
        .when(is_success(), "ok")
        .otherwise("http_error")
    )
    response_columns = ("response_id", "http_status", "n_redirects", "body")
    return scratch.keep(
        responses.unionByName(
            unanswered.unionByName(invalid), allowMissingColumns=True
        ).select(
            *requests.columns,
            outcome.alias("outcome"),
            *[
                when(has_final_response, col(name)).alias(name)
                for name in response_columns
            ],
            when(outcome == "ok", octet_length("body").cast("long")).alias(
                "body_bytes"
            ),
        )
    )


def fetch_and_land(
    requests: DataFrame, service: Service, landing: Landing
) -> DataFrame:
    """Write each successful body to the landing zone once, record failures, and return all outcomes.

    Requests are processed in batches, with outcomes written last. A rerun skips requests that
    already have an outcome, so a failed request is retried only if resubmitted as a new one.
    """
    spark = requests.sparkSession
    failures_table = landing.failed_requests
    is_ok = col("outcome") == "ok"
    with landing.writing():
        for batch in split_into_chunks(
            landing.outcomes.unseen(requests), service.orders_per_chunk
        ):
            with Scratch(spark) as scratch:
                fetched = fetch(batch, service, scratch)
                bodies = fetched.filter(is_ok).dropDuplicates(["response_id"])
                append_in_order(
                    spark,
                    (landing.bodies, landing.unlanded(bodies)),
                    (failures_table, failures_table.unseen(fetched.filter(~is_ok))),
                    (landing.outcomes, fetched),
                )
    return landing.outcomes.read().join(requests, "request_id", "left_semi")
