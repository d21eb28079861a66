"""Queries that join energy production and consumption to weather readings and model them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.models.day_ahead import farm_history, forecast_days_ahead
from stationflow.models.meter_usage import fit_usage_regressions
from stationflow.models.turbine_power import backtest_power
from stationflow.operators import energy
from stationflow.sources.inputs import InputTables
from stationflow.spans import utc


def _read_turbine_inputs(inputs: InputTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return inputs.turbine_output(), inputs.turbines(), inputs.readings()


def turbine_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each turbine measurement to its station's latest reading in the preceding 30 minutes."""
    return energy.with_latest_weather(
        *_read_turbine_inputs(InputTables(spark, data_dir))
    )


def farm_hourly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy production and wind speed per wind farm and market hour."""
    inputs = InputTables(spark, data_dir)
    return energy.compute_farm_hourly_production(
        *_read_turbine_inputs(inputs), inputs.limits()
    )


def turbine_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each running turbine's power curve over station wind speed, in 0.5 m/s bins."""
    inputs = InputTables(spark, data_dir)
    return energy.power_curves(
        energy.running_with_weather(*_read_turbine_inputs(inputs), inputs.limits())
    )


def turbine_power_model(
    spark: SparkSession, data_dir: str, train_before: str = "2025-02-19T00:00:00Z"
) -> DataFrame:
    """Predict turbine power from station weather for held-out days, alongside the actual power."""
    inputs = InputTables(spark, data_dir)
    return backtest_power(
        *_read_turbine_inputs(inputs), inputs.limits(), utc(train_before)
    )


def farm_day_ahead_forecast(
    spark: SparkSession, data_dir: str, first_day: str = "2025-02-19"
) -> DataFrame:
    """Forecast hourly farm energy for market days from ``first_day``, as of noon the day before."""
    inputs = InputTables(spark, data_dir)
    return forecast_days_ahead(
        farm_history(*_read_turbine_inputs(inputs), inputs.limits()), utc(first_day)
    )


def meter_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly electricity usage in each station's area to that station's weather."""
    inputs = InputTables(spark, data_dir)
    return energy.join_usage_with_weather(
        inputs.meter_readings(), inputs.readings(), inputs.limits()
    )


def meter_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of hourly electricity usage on temperature for each meter."""
    inputs = InputTables(spark, data_dir)
    return fit_usage_regressions(
        inputs.meter_readings(), inputs.readings(), inputs.limits()
    )
