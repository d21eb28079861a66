"""Geospatial queries on stations and turbines, using great-circle distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import neighbours
from stationflow.sources.inputs import InputTables


def nearest_stations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest reporting stations for each turbine."""
    inputs = InputTables(spark, data_dir)
    return neighbours.nearest_stations(
        inputs.turbines(), inputs.locations(), inputs.readings(), k
    )


def weather_at_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly wind, pressure and temperature at turbines from stations within 50 km."""
    inputs = InputTables(spark, data_dir)
    return neighbours.interpolate_weather_at_turbines(
        inputs.turbines(), inputs.locations(), inputs.readings(), inputs.limits()
    )


def station_wind_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind correlation between nearby stations, to choose a fallback when one fails."""
    inputs = InputTables(spark, data_dir)
    return neighbours.compute_wind_correlation(
        inputs.locations(), inputs.readings(), inputs.limits()
    )


def station_sites(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = neighbours.SAME_SITE_RADIUS_KM,
) -> DataFrame:
    """Group station ids into sites when they share a code or are within ``radius_km``."""
    return neighbours.group_stations_into_sites(
        InputTables(spark, data_dir).locations(), radius_km
    )
