"""Create a store and import existing tables into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationflow.sources.store import Store
from stationflow.sources.tables import append_in_order


def create_store(
    spark: SparkSession,
    path: str,
    locations: DataFrame | None = None,
    readings: DataFrame | None = None,
) -> Store:
    """Create the station, reading and hourly tables if missing, and import the given rows.

    Rows whose key already exists are skipped, so setup is idempotent and safe to retry.
    Stations are written before readings to preserve referential integrity.
    """
    store = Store(spark, path)
    with store.writing():
        for table in (store.stations, store.readings, store.hourly):
            table.create()
        appends = []
        if locations is not None:
            stations = locations.withColumn("first_response_id", lit(None).cast("long"))
            appends.append((store.stations, store.stations.unseen(stations)))
        if readings is not None:
            appends.append((store.readings, store.readings.unseen(readings)))
        append_in_order(spark, *appends)
    return store
