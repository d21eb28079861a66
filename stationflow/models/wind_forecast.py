"""Hour-ahead forecasts of mean wind speed at each station.

One linear model, shared by all stations, predicts the change from the previous hour. It therefore
works for new stations too, and falls back to persistence when there is no training data.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    sin,
    when,
)

from stationflow.functions.instants import HOUR, day_fraction, hour_bucket, add_duration
from stationflow.functions.limits import MeasureLimits
from stationflow.functions.numbers import clamp
from stationflow.models.regression import LinearModel, fit_ridge
from stationflow.schemas import STATION_HOUR, WIND
from stationflow.spans import Span

# Changes beyond this many m/s are mostly sensor spikes, so clamp them to limit their influence.
_MAX_WIND_CHANGE = 4.0
_MAX_WIND_SPEED = 30.0
_RIDGE_PENALTY = 1e-3


def build_forecast_inputs(readings: DataFrame, limits: MeasureLimits) -> DataFrame:
    """Build lagged inputs and any ``actual_wind`` for the hour after each hour with wind data."""
    station_window = Window.partitionBy("location_id").orderBy("hour_bucket")

    def wind_at(offset: int) -> Column:
        hour, wind = (
            lead(name, offset).over(station_window) for name in ("hour_bucket", "wind")
        )
        return when(hour == add_duration("hour_bucket", offset * HOUR), wind)

    return (
        readings.filter(limits.are_plausible(WIND))
        .groupBy("location_id", hour_bucket())
        .agg(
            avg(WIND).alias("wind"),
            max_by(WIND, "observed_at").alias("closing_wind"),
            (F.min(WIND) / 2 + F.max(WIND) / 2).alias("midrange"),
        )
        .select(
            "location_id",
            add_duration("hour_bucket", HOUR).alias("hour_bucket"),
            wind_at(1).alias("actual_wind"),
            col("wind").alias("previous_wind"),
            wind_at(-1).alias("earlier_wind"),
            "closing_wind",
            "midrange",
        )
    )


def _clamped_wind_change(wind_col: str) -> Column:
    return clamp(
        col(wind_col) - col("previous_wind"), -_MAX_WIND_CHANGE, _MAX_WIND_CHANGE
    )


def _build_features() -> dict[str, Column]:
    time_of_day = 2 * math.pi * day_fraction("hour_bucket")
    return {
        "level": clamp(col("previous_wind"), 0.0, _MAX_WIND_SPEED),
        "closing": _clamped_wind_change("closing_wind"),
        "trend": _clamped_wind_change("earlier_wind"),
        # A spike shifts the midrange away from the mean and is not expected to recur.
        "spike": _clamped_wind_change("midrange"),
        "morning": sin(time_of_day),
        "midnight": cos(time_of_day),
    }


def fit_wind_model(readings: DataFrame, limits: MeasureLimits) -> LinearModel:
    train_df = build_forecast_inputs(readings, limits).filter(isnotnull("actual_wind"))
    return fit_ridge(
        train_df, _build_features(), _clamped_wind_change("actual_wind"), _RIDGE_PENALTY
    )


def forecast_wind(
    readings: DataFrame, limits: MeasureLimits, model: LinearModel
) -> DataFrame:
    """Forecast the hour after each hour with wind data, including the upcoming unobserved hour."""
    predicted = greatest(
        col("previous_wind") + model.predict(_build_features()), lit(0.0)
    )
    return build_forecast_inputs(readings, limits).select(
        *STATION_HOUR, "actual_wind", "previous_wind", predicted.alias("predicted_wind")
    )


def backtest_wind(
    readings: DataFrame, limits: MeasureLimits, train_before: datetime
) -> DataFrame:
    """Fit on the readings before ``train_before`` and forecast the observed hours from then on."""
    model = fit_wind_model(
        readings.filter(Span(end=train_before).contains("observed_at")), limits
    )
    recent_readings = readings.filter(
        Span(train_before - 2 * HOUR).contains("observed_at")
    )
    forecasts = forecast_wind(recent_readings, limits, model)
    return forecasts.filter(
        Span(train_before).contains("hour_bucket") & isnotnull("actual_wind")
    )
