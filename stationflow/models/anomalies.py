"""Anomaly scoring to detect sensor faults that pass the fixed range checks.

Each reading has four kinds of *signals*: spikes relative to adjacent readings, consistency with
the other measures, deviation from neighbouring stations, and flatline duration. Each signal's
baseline is estimated from all readings. A reading's score is the largest absolute robust z-score
among its signals.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log1p,
    percentile,
    rint,
    when,
    zeroifnull,
)

from stationflow.functions.instants import SLOT, elapsed, hour_bucket
from stationflow.functions.numbers import clamp, finite_or_null
from stationflow.operators.neighbours import NEIGHBOUR_RADIUS_KM
from stationflow.operators.spatial import assign_areas, as_points
from stationflow.operators.temporal import assign_overlapping_blocks
from stationflow.schemas import (
    DIRECTION,
    GUST,
    MAX_TEMPERATURE,
    MEASURES,
    MIN_TEMPERATURE,
    PRESSURE,
    READING_KEY,
    STATION_HOUR,
    TEMPERATURE,
    WIND,
)
from stationflow.scratch import materialize

ANOMALY_THRESHOLD = 8.0

_TEMPORAL_MEASURES = [name for name in MEASURES if name != DIRECTION]
_SPATIAL_MEASURES = (WIND, PRESSURE, TEMPERATURE)
_FLATLINE_MEASURES = (DIRECTION, WIND, TEMPERATURE)
# Baselines use exact percentiles of signals rounded to 0.01 and clamped to +-100, so each
# aggregation buffer holds at most 20,001 counters.
_TAIL, _RESOLUTION, _BOUND = 0.05, 0.01, 100.0
# Lower bound on a signal's scale, roughly the resolution of a sensor.
_MIN_SCALE = 0.1


def _trimmed_mean(
    n: Column, total: Column, min_value: Column, max_value: Column
) -> Column:
    """Return the mean excluding the minimum and maximum, or null for fewer than three values."""
    return when(n > 2, (total - min_value - max_value) / (n - 2))


def _hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute trimmed means, value ranges and any flatline values per station-hour."""
    aggregations = {
        f"level_{name}": _trimmed_mean(
            count(name), F.sum(name), F.min(name), F.max(name)
        )
        for name in _SPATIAL_MEASURES
    }
    for name in _FLATLINE_MEASURES:
        value_range = F.max(name) - F.min(name)
        aggregations[f"movement_{name}"] = value_range
        aggregations[f"flat_{name}"] = when(
            (value_range == 0) & (count(name) >= 5), F.min(name)
        )
    return readings.groupBy("location_id", hour_bucket()).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )


def _neighbour_levels(
    hourly_df: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Compute the trimmed mean of nearby stations' levels for each station-hour.

    Levels are pre-aggregated by area to avoid a pairwise station join, even in dense networks.
    """
    station_areas, nearby_areas = assign_areas(
        as_points(stations, "location_id"), radius_km / 2, radius_km
    )
    station_areas = station_areas.withColumnRenamed("id", "location_id")
    levels = [f"level_{name}" for name in _SPATIAL_MEASURES]
    partial_aggs = [
        f"{fn}({x}) AS {fn}_{x}"
        for x in levels
        for fn in ("count", "sum", "min", "max")
    ]

    def merge_partials(level: str) -> Column:
        n = F.sum(f"count_{level}")
        total = F.sum(f"sum_{level}")
        return _trimmed_mean(
            n, total, F.min(f"min_{level}"), F.max(f"max_{level}")
        ).alias(level)

    with_area_df = hourly_df.join(station_areas, "location_id")
    neighbourhood_df = (
        with_area_df.groupBy(F.col("area").alias("nearby_area"), "hour_bucket")
        .agg(*map(F.expr, partial_aggs))
        .join(nearby_areas, "nearby_area")
        .groupBy("area", "hour_bucket")
        .agg(*map(merge_partials, levels))
    )
    return (
        with_area_df.select(*STATION_HOUR, "area")
        .join(neighbourhood_df, ["area", "hour_bucket"])
        .drop("area")
    )


def _expected_flatline_variation(hourly_df: DataFrame) -> DataFrame:
    """Estimate how much a station's values would normally vary over each run of flatline hours."""
    station_window = Window.partitionBy("location_id")
    ordered_window = station_window.orderBy("hour_bucket")
    change_flags = {}
    run_ids = {}
    expected_variation = {}
    for name in _FLATLINE_MEASURES:
        flat_value = F.col(f"flat_{name}")
        run_col = f"stretch_{name}"
        change_flags[run_col] = coalesce(
            flat_value != lag(flat_value).over(ordered_window), lit(True)
        )
        run_ids[run_col] = count_if(run_col).over(ordered_window)
        # Average on a log scale to limit the influence of occasional sentinel values.
        typical_range = expm1(avg(log1p(f"movement_{name}")).over(station_window))
        n_hours = count("*").over(Window.partitionBy("location_id", run_col))
        expected_variation[f"missed_{name}"] = n_hours * typical_range
    columns = [
        *STATION_HOUR,
        *expected_variation,
        *[f"flat_{name}" for name in _FLATLINE_MEASURES],
    ]
    return (
        hourly_df.withColumns(change_flags)
        .withColumns(run_ids)
        .withColumns(expected_variation)
        .select(columns)
    )


def _spike_magnitudes() -> dict[str, Column]:
    """Return each measure's minimum absolute difference from adjacent readings within 10 minutes."""
    window = Window.partitionBy("location_id", "block").orderBy("observed_at")
    is_adjacent = {
        offset: F.abs(
            elapsed("observed_at", lag("observed_at", offset).over(window), SLOT)
        )
        <= 1
        for offset in (-1, 1)
    }

    def abs_diff(name: str, offset: int) -> Column:
        return when(
            is_adjacent[offset], F.abs(F.col(name) - lag(name, offset).over(window))
        )

    return {
        f"spike_{name}": least(abs_diff(name, -1), abs_diff(name, 1))
        for name in _TEMPORAL_MEASURES
    }


def _compute_signals(
    readings: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    finite_df = readings.select(
        *READING_KEY, *[finite_or_null(name).alias(name) for name in MEASURES]
    )
    hourly_df = materialize(_hourly_stats(finite_df))
    spikes = _spike_magnitudes()
    context_df = _expected_flatline_variation(hourly_df).join(
        _neighbour_levels(hourly_df, stations, radius_km), STATION_HOUR, "left"
    )
    signal_exprs = [
        f"log1p(abs({GUST})) - log1p(abs({WIND})) AS gust_factor",
        f"{TEMPERATURE} - ({MIN_TEMPERATURE} + {MAX_TEMPERATURE}) / 2 AS temperature_range",
        f"greatest(abs({DIRECTION} - 180) - 180, 0) AS off_compass",
        *[f"{name} - level_{name} AS offset_{name}" for name in _SPATIAL_MEASURES],
        *[
            f"if({name} = flat_{name}, missed_{name}, 0) AS frozen_{name}"
            for name in _FLATLINE_MEASURES
        ],
    ]
    return (
        assign_overlapping_blocks(finite_df, lookback=SLOT, lookahead=SLOT)
        .withColumns(spikes)
        .filter("is_own")
        .select("*", hour_bucket())
        .join(context_df, STATION_HOUR, "left")
        .selectExpr(*READING_KEY, *spikes, *signal_exprs)
    )


def _signal_baselines(signals: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each signal's median and a percentile-based scale that is robust to outliers."""
    names = [name for name in signals.columns if name not in READING_KEY]
    quantised_cols = [
        rint(clamp(F.col(name), -_BOUND, _BOUND) / _RESOLUTION) for name in names
    ]
    row = signals.agg(
        *[percentile(col, [_TAIL, 0.5, 1 - _TAIL]) for col in quantised_cols]
    ).first()
    baselines = {}
    for name, percentiles in zip(names, row):
        low, median, high = (value * _RESOLUTION for value in percentiles or (0, 0, 0))
        scale = max(high - median, median - low) / NormalDist().inv_cdf(1 - _TAIL)
        baselines[name] = (median, max(scale, _MIN_SCALE))
    return baselines


def score_readings(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return one row per reading with its ``anomaly_score``, ``main_signal`` and ``is_anomaly``."""
    signals = materialize(_compute_signals(readings, stations, radius_km))
    scores = [
        F.expr(
            f"struct(abs({name} - {median!r}D) / {scale!r}D AS score, '{name}' AS name)"
        )
        for name, (median, scale) in _signal_baselines(signals).items()
    ]
    score = zeroifnull("worst.score")
    return signals.withColumn("worst", greatest(*scores)).select(
        *READING_KEY,
        score.alias("anomaly_score"),
        when(score > 0, F.col("worst.name")).alias("main_signal"),
        (score >= threshold).alias("is_anomaly"),
    )
