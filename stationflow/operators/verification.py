"""Verification of weather forecasts against station observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, sqrt

from stationflow.functions.instants import HOUR, elapsed, hour_bucket
from stationflow.functions.limits import MeasureLimits
from stationflow.functions.reshape import stack_rows
from stationflow.schemas import FORECAST_MEASURES, STATION_HOUR


def compute_forecast_errors(
    forecasts: DataFrame,
    readings: DataFrame,
    limits: MeasureLimits,
    lead_step_hours: int = 6,
) -> DataFrame:
    """Compute forecast bias, MAE and RMSE per station, measure and lead time bucket.

    Each plausible forecast is compared with the mean of the plausible readings for its hour.
    Resent forecasts are deduplicated, and those issued after their valid time are excluded.
    """
    observed = readings.groupBy("location_id", hour_bucket()).agg(
        *[
            avg(limits.plausible(name)).alias(f"observed_{name}")
            for name in FORECAST_MEASURES
        ]
    )
    errors = {
        m: [limits.plausible(m) - col(f"observed_{m}")] for m in FORECAST_MEASURES
    }
    n_steps = floor(elapsed("issued_at", "valid_at", lead_step_hours * HOUR))
    lead_hours = (n_steps * lead_step_hours).cast("int").alias("lead_hours")
    error = col("error")
    return (
        forecasts.filter("valid_at >= issued_at")
        .distinct()
        .select("*", hour_bucket("valid_at"))
        .join(observed, STATION_HOUR)
        .select("location_id", lead_hours, stack_rows(errors, "measure_name", "error"))
        .filter(error.isNotNull())
        .groupBy("location_id", "measure_name", "lead_hours")
        .agg(
            count("*").alias("n_pairs"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rms_error"),
        )
    )
