"""Daily load and backfill jobs that fetch requested station-days and store their readings."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from stationflow.files import SharedPath
from stationflow.jobs.fetch import fetch
from stationflow.jobs.ingest import COMPLETE, ResponseLoader
from stationflow.jobs.refresh import refresh_load
from stationflow.operators.completeness import find_complete_orders, order_time_bounds
from stationflow.scratch import Scratch
from stationflow.sources.inputs import ensure_parallelism
from stationflow.sources.service import Service
from stationflow.sources.store import Store
from stationflow.spans import utc


def _read_run_log(store: Store, loader: ResponseLoader) -> DataFrame:
    load_filter = (col("loaded_at") == loader.loaded_at) & (col("id_kind") == "request")
    return (
        store.run_log.read()
        .filter(load_filter)
        .withColumnRenamed("response_id", "request_id")
    )


def load_day(
    store: Store, requests: DataFrame, service: Service, start: str
) -> DataFrame:
    """Fetch and load all requests for ``start`` in strict mode; return totals per station code.

    Each request is one run, identified by its request id in the run log and the quarantine. That
    id is also the tiebreaker when two runs return the same reading. Failed runs are not retried.
    """
    day_requests = requests.filter(
        (col("start_datetime") == start) & (col("station_code") != "")
    )
    with Scratch(store.spark) as scratch:
        loader = ResponseLoader(
            store,
            ensure_parallelism(fetch(day_requests, service, scratch)),
            scratch,
            by_request=True,
        )
        loader.run(log_runs=True)

    succeeded = col("outcome") == "loaded"
    return (
        _read_run_log(store, loader)
        .join(day_requests.select("request_id", "station_code"), "request_id")
        .groupBy("station_code")
        .agg(
            count("*").alias("n_runs"),
            count_if(~succeeded).alias("n_failed"),
            F.sum(when(succeeded, col("n_collected")).otherwise(0)).alias(
                "n_collected"
            ),
            F.sum("n_inserted").alias("n_inserted"),
        )
    )


def backfill(store: Store, requests: DataFrame, service: Service) -> DataFrame:
    """Fetch and load missing or incomplete station-days; return the run log row for every request.

    Station-hours with new readings are refreshed, even those too old for the scheduled refresh.
    A marker file is created before the load writes and marked done once its hourly averages are
    stored, so the next backfill can finish the refresh for an interrupted one.
    """
    marker_dir = SharedPath(store.spark, f"{store.path}/_backfills")
    with Scratch(store.spark) as scratch:
        with store.writing():
            readings = store.readings.read_days(
                store.readings.partitions_of(order_time_bounds(requests))
            )
            complete = scratch.keep(
                find_complete_orders(requests, store.stations.read(), readings)
            )
        fetched = fetch(
            requests.join(complete, "request_id", "left_anti"), service, scratch
        )
        skipped = complete.withColumn("outcome", lit(COMPLETE))
        runs = ensure_parallelism(fetched).unionByName(
            skipped, allowMissingColumns=True
        )
        loader = ResponseLoader(store, runs, scratch, by_request=True)

        with store.writing():
            marker_json = json.dumps([loader.loaded_at.isoformat(), loader.days])
            marker_dir.child(f"{uuid.uuid4().hex}.open").write_text(marker_json)
            loader.run(log_runs=True)
            for name in [
                name for name in marker_dir.data_names() if name.endswith(".open")
            ]:
                loaded_at, days = json.loads(marker_dir.child(name).read_text())
                refresh_load(store, utc(loaded_at), days)
                marker_dir.child(name).move_to(
                    marker_dir.child(name.replace(".open", ".done"))
                )
    return _read_run_log(store, loader)
