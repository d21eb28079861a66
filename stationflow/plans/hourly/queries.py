"""Hourly averages of the input readings. Refreshes start from an empty hourly table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationflow.functions.instants import SLOT
from stationflow.jobs import refresh
from stationflow.operators import rollup
from stationflow.plans.workspace import (
    MANUAL_REFRESH_WINDOW,
    create_scratch_store,
    create_rollup_store,
)
from stationflow.schemas import HOURLY, MEASURES, STATION_HOUR
from stationflow.sources.inputs import InputTables
from stationflow.spans import ALL_TIME, Span, utc, utc_now


def hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each measure per station and hour."""
    return rollup.hourly_averages(InputTables(spark, data_dir).readings())


def refresh_hourly_window(
    spark: SparkSession, data_dir: str, window: Span = MANUAL_REFRESH_WINDOW
) -> DataFrame:
    """Run one manual refresh and return the stored hourly table."""
    store = create_rollup_store(spark, InputTables(spark, data_dir))
    refresh.refresh_window(store, window)
    return store.scan_hourly()


def refresh_hourly_policy(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[str] = ("2025-02-15T06:30", "2025-02-20T06:50", "2025-02-20T07:00"),
) -> DataFrame:
    """Run the scheduled refresh at each timestamp in ``runs`` and return the hourly table."""
    store = create_rollup_store(spark, InputTables(spark, data_dir))
    for run_at in runs:
        refresh.refresh_trailing(store, utc(run_at))
    return refresh.with_last_refresh(store)


def hourly_change_feed(
    spark: SparkSession,
    data_dir: str,
    first_run: str = "2025-02-20T00:50",
    last_run: str = "2025-02-20T02:00",
) -> DataFrame:
    """Return the station-hours each ten-minute refresh inserted or updated as readings arrived."""
    readings = InputTables(spark, data_dir).readings()
    store = create_scratch_store(spark)
    run_at, pending = utc(first_run), readings
    while run_at <= utc(last_run):
        store.readings.append(pending.filter(rollup.is_loaded_by(run_at)))
        refresh.refresh_trailing(store, run_at, publish=True)
        run_at, pending = run_at + SLOT, readings.filter(readings.inserted_at > run_at)
    feed = store.hourly_changes.read()
    return feed.select(
        "refreshed_at", *STATION_HOUR, "change_kind", "n_readings", *MEASURES
    )


def refresh_changed_buckets(
    spark: SparkSession,
    data_dir: str,
    first_refresh_at: str = "2025-02-18T12:00",
    window: Span = MANUAL_REFRESH_WINDOW,
) -> DataFrame:
    """Return the hourly table after a full refresh and an incremental refresh of changed hours."""
    store = create_rollup_store(spark, InputTables(spark, data_dir))
    now = utc_now()
    refresh.refresh_window(store, ALL_TIME, as_of=utc(first_refresh_at))
    refresh.refresh_changed(store, window, refreshed_at=now)
    recomputed = (col("refreshed_at") == now).alias("recomputed")
    return store.hourly.read().select(*HOURLY.names, recomputed)


def replay_refresh_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a history of manual refreshes and return the hourly table with stale rows flagged."""
    inputs = InputTables(spark, data_dir)
    store = create_rollup_store(spark, inputs)
    latest_calls = refresh.replay_manual_refreshes(store, inputs.refresh_calls())
    stored = store.hourly.read()
    stale = rollup.find_stale_hours(store.scan_readings(), stored).withColumn(
        "is_stale", lit(True)
    )
    return (
        stored.join(latest_calls, "hour_bucket")
        .join(stale, STATION_HOUR, "left")
        .fillna({"is_stale": False})
        .select("hour_bucket", "location_id", "call_id", *MEASURES, "is_stale")
    )


def lookup_hourly(
    spark: SparkSession, data_dir: str, span: Span = Span("2025-02-17", "2025-02-18")
) -> DataFrame:
    """Return the stored hourly weather for the turbines' stations during ``span``."""
    inputs = InputTables(spark, data_dir)
    store = create_rollup_store(spark, inputs)
    refresh.refresh_window(store, ALL_TIME)
    return store.lookup_hourly(inputs.turbines(), span)


def hours_missed_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-hours loaded too late for the scheduled refresh. These need a manual refresh."""
    readings = InputTables(spark, data_dir).readings()
    return rollup.find_hours_missed_by_policy(
        readings, refresh.DEFAULT_POLICY.months_back
    )
