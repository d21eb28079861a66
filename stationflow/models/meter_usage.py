"""Per-meter linear regression of electricity usage on temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from stationflow.functions.limits import MeasureLimits
from stationflow.operators.energy import hourly_meter_usage
from stationflow.operators.summaries import compute_hourly_means
from stationflow.schemas import STATION_HOUR, TEMPERATURE

# A temperature range of at most this many degrees is treated as constant, so no slope is fitted.
_CONSTANT_TOLERANCE = 1e-6


def fit_usage_regressions(
    meter_readings: DataFrame,
    readings: DataFrame,
    limits: MeasureLimits,
    min_hours: int = 24,
) -> DataFrame:
    """Fit hourly usage on temperature by least squares; return coefficients and RMSE per meter.

    The fit uses only mergeable moments, so a meter's rows are never collected in one place.
    """
    slope = try_divide("covariance", "temperature_variance")
    residual_variance = greatest(
        col("usage_variance") - slope * col("covariance"), lit(0.0)
    )
    return (
        hourly_meter_usage(meter_readings)
        .join(
            compute_hourly_means(readings, limits, temperature=TEMPERATURE),
            STATION_HOUR,
        )
        .groupBy("meter_id")
        .agg(
            count("*").alias("n_hours"),
            (F.max("temperature") - F.min("temperature")).alias("span"),
            avg("temperature").alias("mean_temperature"),
            avg("usage_kwh").alias("mean_usage"),
            var_pop("temperature").alias("temperature_variance"),
            var_pop("usage_kwh").alias("usage_variance"),
            covar_pop("temperature", "usage_kwh").alias("covariance"),
        )
        .filter((col("n_hours") >= min_hours) & (col("span") > _CONSTANT_TOLERANCE))
        .select(
            "meter_id",
            "n_hours",
            (col("mean_usage") - slope * col("mean_temperature")).alias("kwh_at_zero"),
            slope.alias("kwh_per_degree"),
            sqrt(residual_variance).alias("rmse_kwh"),
        )
    )
