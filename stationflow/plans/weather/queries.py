"""Statistics and models for the input readings. The input limits define the plausible values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.models.regimes import with_regime
from stationflow.models.weibull import fit_weibull
from stationflow.models.wind_forecast import backtest_wind
from stationflow.operators import series, sketches, summaries, wind
from stationflow.sources.inputs import InputTables
from stationflow.spans import utc


def hourly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, median, spread, first and last value per station, hour and measure."""
    return summaries.hourly_statistics(InputTables(spark, data_dir).readings())


def hourly_wind_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vector-averaged wind per station and hour."""
    inputs = InputTables(spark, data_dir)
    return wind.compute_hourly_wind_vector(inputs.readings(), inputs.limits())


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings per station and day, using the appropriate aggregate for each measure."""
    inputs = InputTables(spark, data_dir)
    return summaries.compute_daily_summary(inputs.readings(), inputs.limits())


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build continuous hourly series of wind, pressure and temperature, filling short gaps."""
    inputs = InputTables(spark, data_dir)
    return series.fill_hourly_gaps(inputs.readings(), inputs.limits())


def trailing_day_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour wind statistics and the three-hour pressure tendency per reading."""
    inputs = InputTables(spark, data_dir)
    return series.compute_trailing_day_statistics(inputs.readings(), inputs.limits())


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per station for each of twelve direction sectors."""
    inputs = InputTables(spark, data_dir)
    return wind.wind_rose(inputs.readings(), inputs.limits())


def wind_power_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind power density per station and hour."""
    inputs = InputTables(spark, data_dir)
    return wind.compute_wind_power_density(inputs.readings(), inputs.limits())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each measure across all stations."""
    return sketches.estimate_measure_quantiles(InputTables(spark, data_dir).readings())


def weibull_wind_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each station's wind speed."""
    inputs = InputTables(spark, data_dir)
    return fit_weibull(inputs.readings(), inputs.limits())


def weather_regimes(
    spark: SparkSession, data_dir: str, n_regimes: int = 6
) -> DataFrame:
    """Cluster station-hours into weather regimes by wind, pressure and temperature."""
    inputs = InputTables(spark, data_dir)
    hourly_means = summaries.compute_hourly_means(
        inputs.readings(), inputs.limits(), **summaries.CONDITIONS
    )
    return with_regime(hourly_means, list(summaries.CONDITIONS), n_regimes)


def wind_speed_forecast(
    spark: SparkSession, data_dir: str, train_before: str = "2025-02-19T00:00:00Z"
) -> DataFrame:
    """Return one-hour-ahead wind forecasts and observed wind speeds for the held-out hours."""
    inputs = InputTables(spark, data_dir)
    return backtest_wind(inputs.readings(), inputs.limits(), utc(train_before))
