"""Day-ahead forecasts of hourly energy for each wind farm.

A forecast is issued at noon UTC for the 24 hours of the next market day. It uses production and
station weather from the 24 hours before the issue time, or from the latest such period in which
the farm reported. All farms share one linear model of *load* (energy divided by capacity), so
farms with little history benefit from the pooled data.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    col,
    cos,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    sequence,
    sin,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from stationflow.functions.instants import (
    DAY,
    HOUR,
    day_fraction,
    elapsed,
    floor_timestamp,
    hour_bucket,
    to_micros,
    add_duration,
)
from stationflow.functions.limits import MeasureLimits
from stationflow.functions.numbers import clamp, finite_or_null
from stationflow.models.regression import fit_ridge
from stationflow.operators.energy import compute_turbine_hourly_energy
from stationflow.operators.temporal import rows_through_current
from stationflow.schemas import PRESSURE, STATION_HOUR, WIND
from stationflow.scratch import materialize
from stationflow.spans import EPOCH, Span

# Time between issuing a forecast and the start of its market day.
LEAD_TIME = 12 * HOUR
_RIDGE_PENALTY = 0.05
# Weather is correlated across farms, so the effective sample size grows with days, not rows. With
# this many days of training data, the model and the persistence baseline are weighted equally.
_SHRINKAGE_PRIOR_DAYS = 5
_FARM_HOUR = ["farm_id", "hour_bucket"]


def farm_history(
    turbine_output: DataFrame,
    turbines: DataFrame,
    readings: DataFrame,
    limits: MeasureLimits,
) -> DataFrame:
    """Aggregate energy, capacity, wind and pressure per farm-hour over all reporting turbines.

    A turbine without a valid rated power falls back to its running maximum hourly energy.
    """
    running_window = rows_through_current(
        Window.partitionBy("turbine_id").orderBy("hour_bucket")
    )
    peak = greatest(F.max("energy_kwh").over(running_window), lit(0.0))
    load = zeroifnull(try_divide("actual_kwh", "reporting_kw"))
    weather = readings.groupBy("location_id", hour_bucket()).agg(
        avg(limits.plausible(WIND)).alias("wind"),
        avg(limits.plausible(PRESSURE)).alias("pressure"),
    )
    return (
        compute_turbine_hourly_energy(turbine_output, turbines)
        .withColumn(
            "rated_kw",
            when(finite_or_null("rated_kw") > 0, col("rated_kw")).otherwise(peak),
        )
        .join(weather, STATION_HOUR, "left")
        .groupBy(*_FARM_HOUR)
        .agg(
            F.sum("energy_kwh").alias("actual_kwh"),
            F.sum("rated_kw").alias("reporting_kw"),
            avg("wind").alias("wind"),
            avg("pressure").alias("pressure"),
        )
        .withColumn("load", clamp(load, 0.0, 1.0))
    )


def _build_forecast_inputs(history: DataFrame, first_issue_time: datetime) -> DataFrame:
    """Build point-in-time inputs, with one row per farm, issue time and hour of the next day.

    Issue times are ``first_issue_time`` and each noon following any farm's report (one per day at
    most). From ``first_issue_time`` on, inputs are forward-filled for farms that stop reporting.
    """

    def last_non_null(name: str) -> Column:
        return max_by(name, when(isnotnull(name), col("hour_bucket")))

    next_noon = add_duration(
        floor_timestamp(add_duration("hour_bucket", LEAD_TIME), DAY), DAY - LEAD_TIME
    )
    later_issues_df = (
        history.filter(next_noon > first_issue_time)
        .select(unix_micros(next_noon))
        .distinct()
    )
    issue_times = [
        to_micros(first_issue_time - EPOCH),
        *(ts for (ts,) in later_issues_df.collect()),
    ]
    issue_times = transform(lit(issue_times), timestamp_micros)
    known_at = col("known_at")
    next_known_at = col("news_at")
    farm_window = Window.partitionBy("farm_id").orderBy(known_at)
    fill_times = F.filter(
        issue_times,
        lambda ts: (ts > known_at) & (next_known_at.isNull() | (ts < next_known_at)),
    )

    day_start = unix_micros("issued_at") + to_micros(LEAD_TIME)
    target_hours = sequence(
        day_start, day_start + to_micros(DAY - HOUR), lit(to_micros(HOUR))
    )
    measures = ("load", "wind", "pressure")
    return (
        history.groupBy("farm_id", next_noon.alias("known_at"))
        .agg(
            F.max("reporting_kw").alias("capacity_kw"),
            *[avg(name).alias(f"mean_{name}") for name in measures],
            *[last_non_null(name).alias(f"last_{name}") for name in measures],
        )
        .withColumn("news_at", lead(known_at).over(farm_window))
        .withColumn("issued_at", explode(array_prepend(fill_times, known_at)))
        .withColumn("hour_bucket", explode(transform(target_hours, timestamp_micros)))
    )


def _build_features() -> dict[str, Column]:
    """Build features scaled by roughly their typical spread, with 0 as the neutral value."""
    decay = exp(-elapsed("known_at", "hour_bucket", DAY))
    time_of_day = 2 * math.pi * day_fraction("hour_bucket")

    def clamp_to_unit(expression: str) -> Column:
        return clamp(expr(expression), -1.0, 1.0)

    return {
        "mean_load": col("mean_load"),
        "load_trend": decay * expr("last_load - mean_load"),
        "wind_trend": decay * clamp_to_unit("(last_wind - mean_wind) / 10"),
        "pressure_trend": decay * clamp_to_unit("(last_pressure - mean_pressure) / 20"),
        "morning": sin(time_of_day),
        "midnight": cos(time_of_day),
    }


def forecast_days_ahead(history: DataFrame, first_day: datetime) -> DataFrame:
    """Forecast market days starting at ``first_day`` (a midnight) from ``farm_history`` output.

    The model is trained only on hours that ended by the first issue time. Each row also includes
    ``persistence_kwh``, a baseline that carries the last day's mean load forward, and
    ``actual_kwh``, which is null until the hour has been reported.
    """
    history = materialize(history)
    actuals_df = history.select(*_FARM_HOUR, "actual_kwh", "load")
    inputs_df = _build_forecast_inputs(history, first_day - LEAD_TIME).join(
        actuals_df, _FARM_HOUR, "left"
    )
    is_training = Span(end=first_day - LEAD_TIME).contains("hour_bucket") & isnotnull(
        "load"
    )
    train_df = inputs_df.filter(is_training)
    features = _build_features()
    model = fit_ridge(train_df, features, expr("load - mean_load"), _RIDGE_PENALTY)
    n_days = train_df.select("hour_bucket").distinct().count() / (DAY / HOUR)
    model_weight = n_days / (n_days + _SHRINKAGE_PRIOR_DAYS)

    load = col("mean_load") + model_weight * model.predict(features)
    capacity = col("capacity_kw")
    return inputs_df.filter(Span(first_day).contains("hour_bucket")).select(
        *_FARM_HOUR,
        "issued_at",
        capacity,
        (clamp(load, 0.0, 1.0) * capacity).alias("forecast_kwh"),
        (col("mean_load") * capacity).alias("persistence_kwh"),
        "actual_kwh",
    )
