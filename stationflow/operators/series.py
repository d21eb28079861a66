"""Hourly resampling, gap filling and rolling statistics for station time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from stationflow.functions.instants import (
    DAY,
    HOUR,
    elapsed,
    hour_bucket,
    hour_start,
    to_micros,
)
from stationflow.functions.limits import MeasureLimits
from stationflow.operators.temporal import rows_through_current
from stationflow.schemas import GUST, PRESSURE, STATION_HOUR, TEMPERATURE, WIND

# Roles of a reading's time-shifted copies in trailing statistics, in sort order for equal timestamps.
_LEAVING, _EARLIER_PRESSURE, _CURRENT = range(3)
_OFFSET_BY_ROLE = (DAY, 3 * HOUR, 0 * HOUR)


def fill_hourly_gaps(
    readings: DataFrame,
    limits: MeasureLimits,
    measures: Sequence[str] = (WIND, PRESSURE, TEMPERATURE),
    max_gap_hours: int = 6,
) -> DataFrame:
    """Resample each measure to hourly means, from a station's first to its last plausible value.

    Gaps between observed hours at most ``max_gap_hours`` apart are linearly interpolated, and
    longer gaps stay null. ``origin`` marks each hour as observed, interpolated or missing.
    """
    window = Window.partitionBy("location_id", "measure_name").orderBy("hour_bucket")
    mean = col("mean")
    step = col("step")
    span = col("span")
    hours_to_next = elapsed("hour_bucket", lead("hour_bucket").over(window), HOUR).cast(
        "long"
    )
    is_observed = step == 0
    can_interpolate = span <= max_gap_hours
    interpolated = mean + (col("next_mean") - mean) * step / span
    origin = (
        when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    hour = timestamp_micros(unix_micros("hour_bucket") + step * to_micros(HOUR))
    return (
        readings.groupBy("location_id", hour_bucket())
        .agg(*[avg(limits.plausible(name)).alias(name) for name in measures])
        .unpivot(STATION_HOUR, list(measures), "measure_name", "mean")
        .filter(mean.isNotNull())
        .withColumns(
            {
                "next_mean": lead(mean).over(window),
                "span": coalesce(hours_to_next, lit(1)),
            }
        )
        .withColumn("step", explode(sequence(lit(0), span - 1)))
        .select(
            "location_id",
            "measure_name",
            hour.alias("hour_bucket"),
            when(is_observed, mean)
            .when(can_interpolate, interpolated)
            .alias("hourly_value"),
            origin.alias("origin"),
        )
    )


def _wind_aggregates(wind: Column, gust: Column) -> dict[str, Column]:
    return {"n": count(wind), "sum": F.sum(wind), "gust": F.max(gust)}


def _aggregate_preceding_hours(readings: DataFrame) -> DataFrame:
    """Compute wind aggregates over the 23 hours preceding each station-hour."""
    preceding_hours = (
        Window.partitionBy("location_id")
        .orderBy(unix_micros("hour_bucket"))
        .rangeBetween(to_micros(HOUR - DAY), -to_micros(HOUR))
    )
    hourly_aggs = _wind_aggregates(col("wind"), col("gust"))
    merge_aggs = {"n": F.sum("n"), "sum": F.sum("sum"), "gust": F.max("gust")}
    return (
        readings.groupBy("location_id", hour_bucket())
        .agg(*[agg.alias(name) for name, agg in hourly_aggs.items()])
        .select(
            *STATION_HOUR,
            *[
                agg.over(preceding_hours).alias(f"middle_{name}")
                for name, agg in merge_aggs.items()
            ],
        )
    )


def compute_trailing_day_statistics(
    readings: DataFrame, limits: MeasureLimits
) -> DataFrame:
    """Compute trailing 24-hour wind statistics and the 3-hour pressure change for each reading.

    A sliding window frame would re-aggregate all of its rows for every reading. Instead, the 24
    hours are split into the remainder of the same hour a day earlier (tail), 23 whole hours
    (middle), and the current hour so far (head). Each reading is also replicated at offsets of one
    day and three hours, so that two running aggregates within a station-hour cover both partial
    hours. The cost is linear in the number of readings, regardless of their frequency.
    """
    cleaned_readings = readings.select(
        "location_id",
        "observed_at",
        limits.plausible(WIND).alias("wind"),
        limits.plausible(GUST).alias("gust"),
        limits.plausible(PRESSURE).alias("pressure"),
    )
    role = col("role")
    shifted_at = col("at")
    hour_window = Window.partitionBy(*STATION_HOUR)
    forward = hour_window.orderBy(shifted_at, role)
    backward = hour_window.orderBy(shifted_at.desc(), role.desc())

    def running_aggregates(prefix: str, target_role: int, window) -> dict[str, Column]:
        wind, gust = (when(role == target_role, col(name)) for name in ("wind", "gust"))
        aggs = _wind_aggregates(wind, gust)
        return {
            f"{prefix}_{name}": agg.over(rows_through_current(window))
            for name, agg in aggs.items()
        }

    def sum_partials(name: str) -> Column:
        tail, middle, head = (
            zeroifnull(f"{prefix}_{name}") for prefix in ("tail", "middle", "head")
        )
        return tail + middle + head

    offsets = lit([to_micros(offset) for offset in _OFFSET_BY_ROLE])
    earlier_pressure = lag(when(role == _EARLIER_PRESSURE, col("pressure"))).over(
        forward
    )
    pressure_change = when(
        lag(shifted_at).over(forward) == shifted_at, col("pressure") - earlier_pressure
    )
    return (
        cleaned_readings.select("*", posexplode(offsets).alias("role", "delay"))
        .withColumn("at", timestamp_micros(unix_micros("observed_at") + col("delay")))
        .withColumn("hour_bucket", hour_start(shifted_at))
        .repartition(*STATION_HOUR)
        .withColumns(
            {
                **running_aggregates("head", _CURRENT, forward),
                "pressure_change": pressure_change,
            }
        )
        .filter(role != _EARLIER_PRESSURE)
        .withColumns(running_aggregates("tail", _LEAVING, backward))
        .filter(role == _CURRENT)
        .join(_aggregate_preceding_hours(cleaned_readings), STATION_HOUR)
        .select(
            "location_id",
            shifted_at.alias("observed_at"),
            sum_partials("n").alias("n_wind"),
            try_divide(sum_partials("sum"), sum_partials("n")).alias("mean_wind"),
            greatest("tail_gust", "middle_gust", "head_gust").alias("max_gust"),
            "pressure_change",
        )
    )
