"""Data quality checks on the input readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationflow.models.anomalies import score_readings
from stationflow.operators import completeness, neighbours, quality, verification
from stationflow.sources.inputs import InputTables


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside their measure's normal range."""
    inputs = InputTables(spark, data_dir)
    return quality.find_range_violations(inputs.readings(), inputs.limits())


def inconsistent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose measures contradict each other."""
    return quality.find_inconsistent_readings(InputTables(spark, data_dir).readings())


def sudden_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausibly large changes between consecutive values."""
    inputs = InputTables(spark, data_dir)
    return quality.sudden_steps(inputs.readings(), inputs.limits())


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor reports the same value twelve or more times."""
    return quality.find_stuck_sensors(InputTables(spark, data_dir).readings())


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly temperature with the median of the stations within 50 km."""
    inputs = InputTables(spark, data_dir)
    return neighbours.compare_temperature_to_neighbours(
        inputs.locations(), inputs.readings(), inputs.limits()
    )


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temporal, cross-measure and spatial anomaly scores for each reading."""
    inputs = InputTables(spark, data_dir)
    return score_readings(inputs.readings(), inputs.locations())


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness per station and day."""
    return completeness.daily_completeness(InputTables(spark, data_dir).readings())


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's ten-minute time series."""
    return completeness.find_reading_gaps(InputTables(spark, data_dir).readings())


def backfill_requests(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 10),
    end_day: date = date(2025, 2, 21),
) -> DataFrame:
    """Return the incomplete station-days that need to be backfilled."""
    inputs = InputTables(spark, data_dir)
    return completeness.backfill_requests(
        inputs.locations(), inputs.readings(), inputs.requests(), first_day, end_day
    )


def weather_forecast_errors(
    spark: SparkSession, data_dir: str, lead_step_hours: int = 6
) -> DataFrame:
    """Compute weather forecast errors per station, measure and lead time."""
    inputs = InputTables(spark, data_dir)
    return verification.compute_forecast_errors(
        inputs.weather_forecasts(), inputs.readings(), inputs.limits(), lead_step_hours
    )
