"""Load queries. Unless noted, the store is seeded with the input stations and readings."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from stationflow.functions.instants import DAY, utc_day
from stationflow.jobs import staged
from stationflow.jobs.daily import backfill, load_day
from stationflow.jobs.ingest import ResponseLoader, ingest, upsert_stations
from stationflow.jobs.refresh import refresh_window
from stationflow.operators.documents import parse_responses
from stationflow.operators.summaries import compute_station_inventory
from stationflow.parallel import run_concurrently
from stationflow.plans.workspace import (
    MANUAL_REFRESH_WINDOW,
    create_scratch_store,
    create_seeded_store,
    with_station,
)
from stationflow.schemas import MEASURES, POINT, READING_KEY
from stationflow.scratch import Scratch, materialize
from stationflow.sources.inputs import InputTables
from stationflow.sources.service import RecordedService
from stationflow.sources.store import Store
from stationflow.spans import Span, utc, utc_now


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the error-free responses and return all stored readings."""
    inputs = InputTables(spark, data_dir)
    store = create_seeded_store(spark, inputs)
    ingest(store, inputs.responses_to_parse())
    return with_station(store.scan_readings(), store).select(
        *POINT, "observed_at", "location_id", *MEASURES, "inserted_at"
    )


def ingest_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all usable data and return all stored readings, with new rows flagged."""
    inputs = InputTables(spark, data_dir)
    loaded_at = utc_now()
    store = create_seeded_store(spark, inputs)
    ingest(store, inputs.responses_to_parse(), lenient=True, loaded_at=loaded_at)
    is_new = col("inserted_at").eqNullSafe(loaded_at).alias("is_new")
    return with_station(store.scan_readings(), store).select(
        *POINT, "observed_at", "station_code", *MEASURES, is_new
    )


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a strict load's run log: outcome, rows received and rows inserted per response."""
    inputs = InputTables(spark, data_dir)
    store = create_seeded_store(spark, inputs)
    ingest(store, inputs.responses_to_parse(), log_runs=True)
    return store.run_log.read().drop("id_kind", "n_hours", "loaded_at")


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt a load twice, rerun it and return the station inventory.

    The first attempt stops after writing stations. The second stops partway through writing
    readings, with all files staged but only every other day's published. Each attempt depends
    only on the input and the stored state.
    """
    inputs = InputTables(spark, data_dir)
    store = create_seeded_store(spark, inputs)
    responses = inputs.responses_to_parse()
    with store.writing(), Scratch(spark) as scratch:
        ResponseLoader(store, responses, scratch).store_stations()
    with store.writing(), Scratch(spark) as scratch:
        loader = ResponseLoader(store, responses, scratch)
        loader.store_stations()
        store.readings.publish(
            store.readings.stage(loader.unseen_readings()).data_entries()[::2]
        )
    ingest(store, responses)
    stations = store.stations.read().select(*POINT, "station_code", "location_id")
    return compute_station_inventory(stations, store.scan_readings())


def ingest_overlapping_runs(
    spark: SparkSession, data_dir: str, n_loads: int = 5
) -> DataFrame:
    """Run concurrent loads against one store and return reading counts per station-day.

    Parsing runs in parallel, while writes are serialised. ``n_inserted`` is the sum of the insert
    counts reported by the loads.
    """
    inputs = InputTables(spark, data_dir)
    store = create_seeded_store(spark, inputs)
    group_keys = ["location_id", "obs_day"]

    def count_by_station_day(readings: DataFrame) -> DataFrame:
        return (
            readings.withColumn("obs_day", utc_day("observed_at"))
            .groupBy(group_keys)
            .count()
        )

    def load_shard(shard: int) -> DataFrame:
        responses = inputs.responses_to_parse().filter(
            pmod("response_id", n_loads) == shard
        )
        with Scratch(spark) as scratch:
            store_handle = Store(spark, store.path, patience=DAY)
            result = ResponseLoader(store_handle, responses, scratch).run(log_runs=True)
            return materialize(count_by_station_day(result.added))

    shard_counts = run_concurrently(
        spark, *[partial(load_shard, shard) for shard in range(n_loads)]
    )
    insert_counts = (
        reduce(DataFrame.union, shard_counts)
        .groupBy(group_keys)
        .agg(F.sum("count").alias("n"))
    )
    daily_counts = count_by_station_day(store.scan_readings()).join(
        insert_counts, group_keys, "left"
    )
    return with_station(daily_counts, store).selectExpr(
        *POINT,
        "obs_day",
        "location_id",
        "count AS n_readings",
        "coalesce(n, 0) AS n_inserted",
    )


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and return each request's outcome and counts of readings and hours added."""
    inputs = InputTables(spark, data_dir)
    service = RecordedService(inputs.responses())
    runs = backfill(create_seeded_store(spark, inputs), inputs.requests(), service)
    return runs.select("request_id", "outcome", "n_inserted", "n_hours")


def daily_scheduled_load(
    spark: SparkSession, data_dir: str, start: str = "2025-02-17T00:00:00Z"
) -> DataFrame:
    """Run one day's loads against the recorded responses and return totals per station code."""
    inputs = InputTables(spark, data_dir)
    service = RecordedService(inputs.responses())
    return load_day(
        create_seeded_store(spark, inputs), inputs.requests(), service, start
    )


def documents_to_hourly(
    spark: SparkSession, data_dir: str, window: Span = MANUAL_REFRESH_WINDOW
) -> DataFrame:
    """Run the pipeline end to end on an empty store: load, refresh and return the hourly table."""
    store = create_scratch_store(spark)
    ingest(store, InputTables(spark, data_dir).responses_to_parse())
    refresh_window(store, window)
    hourly = with_station(store.scan_hourly(), store)
    return hourly.select(*POINT, "hour_bucket", "station_code", *MEASURES)


def upsert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create a station for each valid response and return the station table."""
    inputs = InputTables(spark, data_dir)
    store = create_scratch_store(spark, inputs.locations())
    with Scratch(spark) as scratch:
        valid_responses = parse_responses(inputs.responses_to_parse()).filter(
            "is_sound"
        )
        upsert_stations(store, valid_responses, scratch)
    return store.stations.read().select(
        *POINT, "location_id", "station_code", "station_name", "first_response_id"
    )


def insert_new_readings(
    spark: SparkSession, data_dir: str, loaded_at: str = "2025-02-22T00:00:00Z"
) -> DataFrame:
    """Append staged rows whose key is not already stored and return the readings table."""
    inputs = InputTables(spark, data_dir)
    store = create_seeded_store(spark, inputs)
    staged.insert_new_readings(store, inputs.staged_readings(), utc(loaded_at))
    return store.scan_readings()


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged corrections and return the readings table with each row's merge action."""
    inputs = InputTables(spark, data_dir)
    loaded_at = utc_now()
    store = create_seeded_store(spark, inputs)
    # The load timestamp identifies changed rows, so it must not collide with any stored row's.
    # File statistics resolve this check without scanning the rows.
    while store.scan_readings().filter(col("inserted_at") == loaded_at).count():
        loaded_at += loaded_at.resolution
    changes = staged.merge_corrections(
        store, inputs.staged_readings(), Scratch(spark), loaded_at
    )
    return (
        store.scan_readings()
        .filter(~col("inserted_at").eqNullSafe(loaded_at))
        .withColumn("merge_action", lit("kept"))
        .unionByName(changes)
        .select("observed_at", "location_id", *MEASURES, "merge_action")
    )
