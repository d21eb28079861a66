"""Aggregations of readings: hourly statistics, daily summaries and inventories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    exists,
    lit,
    max_by,
    min_by,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from stationflow.functions.instants import hour_bucket, slot_start, utc_day
from stationflow.functions.limits import MeasureLimits
from stationflow.functions.numbers import is_finite, middle
from stationflow.functions.reshape import stack_rows
from stationflow.operators.ordered import compute_exact_median
from stationflow.operators.skew import MAX_COLLECTED_GROUP_SIZE, aggregate_by_group_size
from stationflow.schemas import (
    GUST,
    MAX_TEMPERATURE,
    MEASURES,
    MIN_TEMPERATURE,
    PRESSURE,
    STATION_HOUR,
    TEMPERATURE,
    WIND,
)

# The three measures that determine wind power, keyed by output column name.
CONDITIONS = {"wind": WIND, "pressure": PRESSURE, "temperature": TEMPERATURE}


def compute_hourly_means(
    readings: DataFrame, limits: MeasureLimits, **measures: str
) -> DataFrame:
    """Compute hourly means of ``measures``, using only readings where all of them are plausible."""
    return (
        readings.filter(limits.are_plausible(*measures.values()))
        .groupBy("location_id", hour_bucket())
        .agg(*[avg(measure).alias(name) for name, measure in measures.items()])
    )


def compute_daily_summary(readings: DataFrame, limits: MeasureLimits) -> DataFrame:
    """Aggregate plausible values into means, temperature extremes and max gust per station-day."""
    gust = limits.plausible(GUST)
    gust_sort_key = when(gust.isNotNull(), struct(-gust, "observed_at"))
    return readings.groupBy("location_id", utc_day("observed_at").alias("obs_day")).agg(
        count("*").alias("n_readings"),
        *[
            avg(limits.plausible(m)).alias(f"mean_{name}")
            for name, m in CONDITIONS.items()
        ],
        F.min(limits.plausible(MIN_TEMPERATURE)).alias("min_temperature"),
        F.max(limits.plausible(MAX_TEMPERATURE)).alias("max_temperature"),
        F.max(gust).alias("max_gust"),
        F.min(gust_sort_key)["observed_at"].alias("max_gust_at"),
    )


def hourly_statistics(
    readings: DataFrame, largest_gathered: int = MAX_COLLECTED_GROUP_SIZE
) -> DataFrame:
    """Compute summary statistics of the finite values per station, hour and measure.

    The statistics are count, min, max, exact median, standard deviation, and first and last value.

    Normal-sized station-hours are collected into a sorted array. Skewed ones use partial
    aggregation and a distributed median. An hour has only six timestamps on the ten-minute grid,
    so skew detection only needs to count the rare off-grid readings.
    """
    rows = readings.select("location_id", hour_bucket(), "observed_at", *MEASURES)
    strategies = _statistics_from_arrays, _statistics_from_aggregates
    off_grid = rows.filter(rows.observed_at != slot_start("observed_at"))
    return aggregate_by_group_size(
        rows, off_grid.select(STATION_HOUR), *strategies, largest_gathered
    )


def _statistics_from_arrays(rows: DataFrame) -> DataFrame:
    values, n = col("values"), col("n_values")

    def sum_squared_deviations(total: Column) -> Column:
        def add_squared_deviation(acc: Column, value: Column) -> Column:
            deviation = value - total / n
            return acc + deviation * deviation

        return aggregate(values, lit(0.0), add_squared_deviation)

    sum_of_squares = aggregate(
        values, lit(0.0), lambda acc, x: acc + x, finish=sum_squared_deviations
    )
    series = stack_rows(
        {name: [f"hour.{name}"] for name in MEASURES}, "measure_name", "cells"
    )
    return (
        rows.groupBy(*STATION_HOUR)
        .agg(sort_array(collect_list(struct("observed_at", *MEASURES))).alias("hour"))
        .select(*STATION_HOUR, series)
        .filter(exists("cells", is_finite))
        .withColumn("values", F.filter("cells", is_finite))
        .withColumns({"n_values": array_size(values), "ascending": sort_array(values)})
        .select(
            *STATION_HOUR,
            "measure_name",
            n.cast("long"),
            array_min(values).alias("min_value"),
            array_max(values).alias("max_value"),
            middle("ascending").alias("median_value"),
            when(n > 1, sqrt(sum_of_squares / (n - 1))).alias("stddev_value"),
            element_at(values, 1).alias("opening_value"),
            element_at(values, -1).alias("closing_value"),
        )
    )


def _statistics_from_aggregates(rows: DataFrame) -> DataFrame:
    group_keys = [*STATION_HOUR, "measure_name"]
    unpivoted = rows.unpivot(
        [*STATION_HOUR, "observed_at"], list(MEASURES), "measure_name", "value"
    )
    unpivoted = unpivoted.filter(is_finite("value"))
    medians = compute_exact_median(unpivoted, group_keys, "value").selectExpr(
        *group_keys, "median AS median_value"
    )
    return (
        unpivoted.groupBy(*group_keys)
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            stddev_samp("value").alias("stddev_value"),
            min_by("value", "observed_at").alias("opening_value"),
            max_by("value", "observed_at").alias("closing_value"),
        )
        .join(medians, group_keys)
    )


def get_earliest_readings(readings: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` readings by time, then station. Each task keeps only its top N."""
    return readings.orderBy("observed_at", "location_id").limit(n_rows)


def extent_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's reading count and first and last timestamps."""
    return [
        count("*").alias("n_readings"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    ]


def compute_day_inventory(readings: DataFrame) -> DataFrame:
    """Compute the reading count, station count and time range for each UTC day."""
    return (
        readings.groupBy(utc_day("observed_at").alias("obs_day"))
        .agg(*extent_aggregates(), count_distinct("location_id").alias("n_locations"))
        .select("obs_day", "n_readings", "n_locations", "first_at", "last_at")
    )


def compute_station_inventory(
    stations: DataFrame, readings: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return every station with its reading count, time range and any ``extra_aggs``."""
    reading_stats = readings.groupBy("location_id").agg(
        *extent_aggregates(), *extra_aggs
    )
    joined = stations.join(reading_stats, "location_id", "left").fillna(
        {"n_readings": 0}
    )
    return joined.select(*stations.columns, *reading_stats.columns[1:])
