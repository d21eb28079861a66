"""Each query replays an input table into an inbox and returns the streaming job's output table.

The job stops after each delivered batch and resumes from its checkpoint for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.plans.workspace import (
    create_scratch_store,
    create_seeded_store,
    with_station,
)
from stationflow.schemas import MEASURES, POINT
from stationflow.scratch import new_scratch_path
from stationflow.sources.inputs import InputTables
from stationflow.spans import utc
from stationflow.streaming import gusts, hourly, loading, monitoring
from stationflow.streaming.inbox import ReplaySource, Inbox, replay
from stationflow.streaming.turbine_weather import TurbineWeatherJoin

DEFAULT_DELIVERY_COUNT = 3


def _create_inbox(spark: SparkSession, schema: StructType) -> Inbox:
    return Inbox(spark, new_scratch_path(spark, "inbox"), schema)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    now: str = "2025-02-20T06:30",
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Ingest the response stream with the clock fixed at ``now`` and return the hourly table."""
    inputs = InputTables(spark, data_dir)
    inbox = _create_inbox(spark, schemas.RESPONSES)
    store = create_seeded_store(spark, inputs)
    job = loading.ingest_responses(store, inbox.stream(), clock=lambda: utc(now))
    replay(job, [ReplaySource(inbox, inputs.responses(), "response_id")], deliveries)
    return with_station(store.scan_hourly(), store).select(
        *POINT, "hour_bucket", *MEASURES
    )


def stream_first_wins(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Stream staged rows into a readings table, keeping the first per station and timestamp."""
    inputs = InputTables(spark, data_dir)
    inbox = _create_inbox(spark, schemas.STAGED_READINGS)
    store = create_scratch_store(spark, inputs.locations())
    job = loading.insert_staged_rows(store, inbox.stream())
    replay(job, [ReplaySource(inbox, inputs.staged_readings(), "batch_id")], deliveries)
    return store.scan_readings()


def stream_hourly_averages(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Update hourly averages incrementally from readings replayed in ingestion order."""
    inbox = _create_inbox(spark, schemas.READINGS)
    table = hourly.open_running_hourly_table(spark, new_scratch_path(spark, "hourly"))
    job = hourly.maintain_hourly_averages(table, inbox.stream())
    replay(
        job,
        [ReplaySource(inbox, InputTables(spark, data_dir).readings(), "inserted_at")],
        deliveries,
    )
    return table.read().select("hour_bucket", "location_id", "n_readings", *MEASURES)


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Return each station's latest conditions after streaming the staged rows."""
    inbox = _create_inbox(spark, schemas.STAGED_READINGS)
    table = monitoring.open_conditions_table(
        spark, new_scratch_path(spark, "conditions")
    )
    job = monitoring.maintain_latest_conditions(table, inbox.stream())
    replay(
        job,
        [
            ReplaySource(
                inbox, InputTables(spark, data_dir).staged_readings(), "batch_id"
            )
        ],
        deliveries,
    )
    return table.read()


def stream_load_health(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Compute the failure rate of the response stream over one-hour sliding windows."""
    inbox = _create_inbox(spark, schemas.RESPONSES)
    table = monitoring.open_health_table(spark, new_scratch_path(spark, "health"))
    job = monitoring.maintain_load_health(table, inbox.stream())
    replay(
        job,
        [ReplaySource(inbox, InputTables(spark, data_dir).responses(), "response_id")],
        deliveries,
    )
    return table.read()


def stream_gust_episodes(
    spark: SparkSession,
    data_dir: str,
    strong_ms: float = 20.0,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Track episodes of strong gusts in readings replayed in ingestion order."""
    inputs = InputTables(spark, data_dir)
    inbox = _create_inbox(spark, schemas.READINGS)
    table = gusts.open_episode_table(spark, new_scratch_path(spark, "episodes"))
    job = gusts.maintain_gust_episodes(
        table, inbox.stream(), inputs.limits(), strong_ms
    )
    replay(job, [ReplaySource(inbox, inputs.readings(), "inserted_at")], deliveries)
    return table.read()


def stream_turbine_weather(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Join turbine reports to weather readings from two streams that advance independently."""
    inputs = InputTables(spark, data_dir)
    turbine_inbox = _create_inbox(spark, schemas.TURBINE_OUTPUT)
    weather_inbox = _create_inbox(spark, schemas.READINGS)
    stream_join = TurbineWeatherJoin(spark, new_scratch_path(spark, "turbine-weather"))
    job = stream_join.maintain(
        turbine_inbox.stream(), weather_inbox.stream(), inputs.turbines()
    )
    sources = [
        ReplaySource(turbine_inbox, inputs.turbine_output(), "measured_at"),
        ReplaySource(weather_inbox, inputs.readings(), "inserted_at"),
    ]
    replay(job, sources, deliveries)
    return stream_join.pairs.read()
