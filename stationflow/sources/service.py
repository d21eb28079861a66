"""Weather service clients, backed by the live HTTP API or a table of recorded responses."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from typing import Protocol
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema

from stationflow.schemas import BIGINT, INT, TEXT, schema
from stationflow.scratch import Scratch
from stationflow.sources import http_client
from stationflow.sources.http_client import MAX_REDIRECTS, REDIRECT_STATUSES, Transport

FINAL_RESPONSES = schema(
    request_id=BIGINT, response_id=BIGINT, http_status=INT, n_redirects=INT, body=TEXT
)

# Hop counts that divide redirect resolution into stages. Only unresolved chains enter the next stage.
_REDIRECT_STAGE_BOUNDS = (0, 3, MAX_REDIRECTS + 1)


def split_into_chunks(orders: DataFrame, chunk_size: int | None) -> list[DataFrame]:
    """Split ``orders`` into chunks of about ``chunk_size`` rows, or one chunk if no size is given."""
    n_chunks = round(orders.count() / chunk_size) if chunk_size else 1
    if n_chunks <= 1:
        return [orders]
    return [
        orders.where(pmod(F.hash("request_id"), n_chunks) == i) for i in range(n_chunks)
    ]


class Service(Protocol):
    base_url: str
    orders_per_chunk: int | None

    def answer(self, requests: DataFrame, scratch: Scratch) -> DataFrame:
        """Return valid requests that get a final response, with the ``FINAL_RESPONSES`` columns added.

        ``n_redirects`` exceeds ``MAX_REDIRECTS`` if the redirect chain does not end within the limit.
        """


@dataclass(frozen=True)
class RecordedService:
    """Serves recorded responses from a table in which ``redirect_id`` points to the next response."""

    responses: DataFrame
    base_url: str = ""
    orders_per_chunk: int | None = None

    def answer(self, requests: DataFrame, scratch: Scratch) -> DataFrame:
        """Follow each request's redirect chain until it resolves or exceeds the redirect limit.

        The traversal carries only IDs. Bodies are joined last so they are shuffled at most once.
        """
        valid_targets = self.responses.select(col("response_id").alias("redirect_id"))
        redirects = scratch.keep(
            self.responses.where(col("http_status").isin(*REDIRECT_STATUSES))
            .select("response_id", "redirect_id")
            .join(valid_targets, "redirect_id", "left_semi")
        )
        chains = (
            self.responses.groupBy("request_id")
            .agg(F.min("response_id").alias("response_id"), lit(0).alias("n_redirects"))
            .join(requests, "request_id", "left_semi")
        )
        resolved_chains = []
        for start_hop, end_hop in pairwise(_REDIRECT_STAGE_BOUNDS):
            for _ in range(start_hop, end_hop):
                chains = chains.join(redirects, "response_id", "left").selectExpr(
                    "request_id",
                    "coalesce(redirect_id, response_id) AS response_id",
                    "n_redirects + int(redirect_id IS NOT NULL) AS n_redirects",
                )
            stage_result = scratch.keep(chains)
            resolved_chains.append(
                stage_result.where(stage_result.n_redirects < end_hop)
            )
            chains = stage_result.where(stage_result.n_redirects == end_hop)
            if end_hop > MAX_REDIRECTS or chains.isEmpty():
                break
        final_responses = reduce(DataFrame.union, resolved_chains, chains)
        bodies = self.responses.select("response_id", "http_status", "body")
        return scratch.keep(requests.join(final_responses, "request_id")).join(
            bodies, "response_id"
        )


@dataclass(frozen=True)
class LiveService:
    """Fetches responses over HTTP, with at most ``max_parallel`` concurrent requests and no retries.

    Each response uses its request's ID as ``response_id``. The API key is passed in the task closure
    and never appears in a column, query plan or file. Responses are materialized per chunk, so a
    failed task repeats only its own requests within that chunk.
    """

    base_url: str
    api_key: str = field(repr=False)
    max_parallel: int = 5
    transport: Transport = http_client.send
    orders_per_chunk: int | None = 10_000

    def answer(self, requests: DataFrame, scratch: Scratch) -> DataFrame:
        # Pickle the client by value so that executors do not need this package installed.
        cloudpickle.register_pickle_by_value(http_client)
        get = http_client.get
        api_key = self.api_key
        transport = self.transport
        arrow_schema = to_arrow_schema(FINAL_RESPONSES)

        def fetch_responses(batches):
            for batch in batches:
                for request in batch.to_pylist():
                    query = urlencode({"datetime": request["datetime_range"]})
                    response, n_redirects = get(
                        f"{request['url']}?{query}", api_key, transport
                    )
                    request_id = request["request_id"]
                    row = (
                        request_id,
                        request_id,
                        response.status,
                        n_redirects,
                        response.body,
                    )
                    yield pa.record_batch(
                        [[value] for value in row], schema=arrow_schema
                    )

        request_params = requests.select("request_id", "url", "datetime_range")
        response_chunks = [
            scratch.keep(
                chunk.repartition(self.max_parallel).mapInArrow(
                    fetch_responses, FINAL_RESPONSES
                )
            )
            for chunk in split_into_chunks(request_params, self.orders_per_chunk)
        ]
        return requests.join(reduce(DataFrame.union, response_chunks), "request_id")
