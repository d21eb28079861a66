"""Scratch stores used by the built-in queries to run their jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.jobs.setup import create_store
from stationflow.scratch import new_scratch_path
from stationflow.sources.inputs import InputTables
from stationflow.sources.store import Store
from stationflow.spans import Span

MANUAL_REFRESH_WINDOW = Span("2025-02-01", "2025-02-19")


def create_scratch_store(
    spark: SparkSession,
    locations: DataFrame | None = None,
    readings: DataFrame | None = None,
) -> Store:
    return create_store(spark, new_scratch_path(spark, "store"), locations, readings)


def create_seeded_store(spark: SparkSession, inputs: InputTables) -> Store:
    """Create a store seeded with a copy of the input stations and readings."""
    return create_scratch_store(spark, inputs.locations(), inputs.readings())


def create_rollup_store(spark: SparkSession, inputs: InputTables) -> Store:
    """Create a store that has an empty hourly table and reads the input readings in place."""
    return Store(
        spark, new_scratch_path(spark, "store"), readings=inputs.reading_table()
    )


def with_station(df: DataFrame, store: Store) -> DataFrame:
    return df.join(store.stations.read(), "location_id")
