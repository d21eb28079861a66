"""Wind aggregations: mean vectors, wind roses and power density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    degrees,
    floor,
    hypot,
    pmod,
    radians,
    sin,
    when,
)

from stationflow.functions.instants import hour_bucket
from stationflow.functions.limits import MeasureLimits
from stationflow.schemas import DIRECTION, PRESSURE, TEMPERATURE, WIND

ZERO_CELSIUS_IN_KELVIN = 273.15
# The specific gas constant of dry air, in J/(kg K).
DRY_AIR_CONSTANT = 287.05
CALM_SECTOR = -1
# A mean vector with a magnitude below this, in m/s, has no meaningful direction.
_CALM_WIND_TOLERANCE = 1e-6


def compute_hourly_wind_vector(readings: DataFrame, limits: MeasureLimits) -> DataFrame:
    """Compute the mean wind vector per station-hour, so 350 and 10 degrees average to north."""
    angle, speed = radians(DIRECTION), col(WIND)
    east = col("east_ms")
    north = col("north_ms")
    magnitude = hypot("east_ms", "north_ms")
    bearing = F.round(pmod(degrees(atan2(-east, -north)), 360.0), 3)
    return (
        readings.filter(limits.are_plausible(DIRECTION, WIND))
        .groupBy("location_id", hour_bucket())
        .agg(
            count("*").alias("n_readings"),
            avg(-speed * sin(angle)).alias("east_ms"),
            avg(-speed * cos(angle)).alias("north_ms"),
        )
        .withColumn("vector_speed", magnitude)
        .withColumn(
            "from_degrees",
            when(magnitude >= _CALM_WIND_TOLERANCE, F.abs(bearing % 360)),
        )
    )


def wind_rose(
    readings: DataFrame, limits: MeasureLimits, n_sectors: int = 12
) -> DataFrame:
    """Compute wind frequency and speed per station and sector. Sector 0 is centred on north."""
    direction = col(DIRECTION)
    sector_width = 360 / n_sectors
    sector = when((direction == 0) | (col(WIND) == 0), CALM_SECTOR).otherwise(
        pmod(floor((direction + sector_width / 2) / sector_width), n_sectors).cast(
            "int"
        )
    )
    station_total = F.sum("n_readings").over(Window.partitionBy("location_id"))
    return (
        readings.filter(limits.are_plausible(DIRECTION, WIND))
        .groupBy("location_id", sector.alias("sector"))
        .agg(
            count("*").alias("n_readings"),
            avg(WIND).alias("mean_wind"),
            F.max(WIND).alias("max_wind"),
        )
        .withColumn("share", col("n_readings") / station_total)
        .select("location_id", "sector", "n_readings", "share", "mean_wind", "max_wind")
    )


def air_density(pressure_hpa: Column, celsius: Column) -> Column:
    """Return the density of dry air in kg/m3, or null at or below absolute zero."""
    kelvin = celsius + ZERO_CELSIUS_IN_KELVIN
    return when(kelvin > 0, 100 * pressure_hpa / (DRY_AIR_CONSTANT * kelvin))


def compute_wind_power_density(readings: DataFrame, limits: MeasureLimits) -> DataFrame:
    """Compute the mean wind power density per station-hour, in W/m2.

    Power is cubic in wind speed, so it is computed per reading before averaging.
    """
    density = air_density(col(PRESSURE), col(TEMPERATURE))
    return (
        readings.filter(limits.are_plausible(WIND, PRESSURE, TEMPERATURE))
        .filter(col(TEMPERATURE) > -ZERO_CELSIUS_IN_KELVIN)
        .groupBy("location_id", hour_bucket())
        .agg(
            count("*").alias("n_readings"),
            avg(density).alias("air_density"),
            avg(0.5 * density * F.pow(WIND, 3)).alias("power_density"),
        )
    )
