"""Streaming ingestion. The batch jobs are idempotent, so replayed micro-batches add no duplicates."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from stationflow.jobs.ingest import ingest
from stationflow.jobs.refresh import DEFAULT_POLICY, RefreshPolicy, refresh_changed_days
from stationflow.jobs.staged import insert_new_readings
from stationflow.sources.inputs import ensure_parallelism
from stationflow.sources.store import Store
from stationflow.spans import utc_now
from stationflow.streaming.inbox import run_stream
from stationflow.streaming.sinks import foreach_batch


def ingest_responses(
    store: Store,
    responses: DataFrame,
    policy: RefreshPolicy = DEFAULT_POLICY,
    clock: Callable[[], datetime] = utc_now,
) -> DataStreamWriter:
    """Ingest each batch with strict validation, then refresh changed days in the policy window.

    Nothing runs until a file arrives. If the source can be idle for long, schedule ``catch_up``
    instead.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest(store, ensure_parallelism(batch_df))
        refresh_changed_days(store, policy.window(clock()))

    return foreach_batch(responses, store.readings, "responses", ingest_batch)


def catch_up(
    store: Store,
    responses: DataFrame,
    policy: RefreshPolicy = DEFAULT_POLICY,
    clock: Callable[[], datetime] = utc_now,
) -> None:
    """Ingest pending responses once, and advance the refresh window even if there are none."""
    run_stream(ingest_responses(store, responses, policy, clock))
    refresh_changed_days(store, policy.window(clock()))


def insert_staged_rows(store: Store, staged_df: DataFrame) -> DataStreamWriter:
    """Insert the first row to arrive per station and timestamp, using arrival time as load time."""

    def insert_batch(batch_df: DataFrame, _: int) -> None:
        insert_new_readings(store, batch_df, loaded_at=col("received_at"))

    return foreach_batch(staged_df, store.readings, "staged", insert_batch)
