"""Rule-based data quality checks on stored readings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lag,
    last,
    lead,
    lit,
    unix_micros,
    when,
)

from stationflow.functions.instants import SLOT, add_duration
from stationflow.functions.limits import MeasureLimits
from stationflow.functions.numbers import finite_or_null, is_finite
from stationflow.functions.reshape import stack_rows
from stationflow.operators.temporal import (
    rows_before_current,
    merge_intervals,
    assign_overlapping_blocks,
    rows_through_current,
)
from stationflow.schemas import (
    DIRECTION,
    GUST,
    MAX_TEMPERATURE,
    MEASURES,
    MIN_TEMPERATURE,
    READING_KEY,
    TEMPERATURE,
    WIND,
)

# Each rule is a pair of measures where the first must not exceed the second.
CONSISTENCY_RULES = {
    "wind_above_gust": (WIND, GUST),
    "minimum_above_air": (MIN_TEMPERATURE, TEMPERATURE),
    "air_above_maximum": (TEMPERATURE, MAX_TEMPERATURE),
}


def _station_block_window() -> WindowSpec:
    return Window.partitionBy("location_id", "block").orderBy("observed_at")


def find_range_violations(readings: DataFrame, limits: MeasureLimits) -> DataFrame:
    """Return one row per value that is ``not_finite``, ``too_low`` or ``too_high``, ignoring nulls."""
    value = col("measured_value")
    violation = (
        when(~is_finite(value), "not_finite")
        .when(value < col("min_value"), "too_low")
        .otherwise("too_high")
    )
    invalid_values = {
        name: when(~limits.are_plausible(name), col(name)) for name in MEASURES
    }
    measure_columns = {
        name: (column, lit(limits[name].min_value))
        for name, column in invalid_values.items()
    }
    return (
        readings.filter(coalesce(*invalid_values.values()).isNotNull())
        .select(
            *READING_KEY,
            stack_rows(measure_columns, "measure_name", "measured_value", "min_value"),
        )
        .filter(value.isNotNull())
        .select(*READING_KEY, "measure_name", value, violation.alias("violation"))
    )


def find_inconsistent_readings(readings: DataFrame) -> DataFrame:
    """Return each ``CONSISTENCY_RULES`` violation and its excess, comparing finite values only."""
    excess = {
        rule: finite_or_null(low) - finite_or_null(high)
        for rule, (low, high) in CONSISTENCY_RULES.items()
    }
    rule_rows = stack_rows(
        {rule: [amount] for rule, amount in excess.items()}, "rule_name", "excess"
    )
    inconsistent_readings = readings.filter(greatest(*excess.values()) > 0)
    return inconsistent_readings.select(*READING_KEY, rule_rows).filter("excess > 0")


def sudden_steps(readings: DataFrame, limits: MeasureLimits) -> DataFrame:
    """Find changes exceeding ``max_step`` between consecutive finite values at most ten minutes apart."""
    max_steps = {
        m: limits[m].max_step for m in MEASURES if math.isfinite(limits[m].max_step)
    }
    preceding_rows = rows_before_current(_station_block_window())
    observed_at = col("observed_at")
    window_columns, step_columns = {}, {}
    # If no measure has a limit, use an infinite one so that the empty result keeps its schema.
    for name, max_step in (max_steps or {WIND: math.inf}).items():
        value = finite_or_null(name)
        window_columns[f"{name}_at"] = F.max(when(value.isNotNull(), observed_at)).over(
            preceding_rows
        )
        window_columns[f"{name}_step"] = value - last(value, ignorenulls=True).over(
            preceding_rows
        )
        step_columns[name] = (
            f"{name}_at",
            f"{name}_step",
            F.abs(f"{name}_step") > max_step,
        )
    return (
        assign_overlapping_blocks(readings, lookback=SLOT)
        .withColumns(window_columns)
        .filter(
            col("is_own")
            & reduce(
                or_, [exceeds_limit for _, _, exceeds_limit in step_columns.values()]
            )
        )
        .select(
            *READING_KEY,
            stack_rows(
                step_columns, "measure_name", "previous_at", "step_size", "large"
            ),
        )
        .filter(col("large") & (col("previous_at") >= add_duration(observed_at, -SLOT)))
        .select(
            "location_id", "measure_name", "observed_at", "previous_at", "step_size"
        )
    )


def find_stuck_sensors(
    readings: DataFrame,
    measures: Sequence[str] = (DIRECTION, WIND, TEMPERATURE),
    min_readings: int = 12,
) -> DataFrame:
    """Find runs of at least ``min_readings`` equal values, each within ten minutes of the previous.

    Run segments are detected per station-hour. Only a segment that starts in the previous hour or
    includes its hour's last reading can be part of a longer run, so at most two segments per
    station-hour need merging.
    """
    if min_readings < 2:
        raise ValueError("a run has at least two readings")
    segments = _find_constant_segments(readings, measures)
    runs = merge_intervals(
        segments.filter(
            isnull("enclosing_block") | (col("n_repeats") + 1 >= min_readings)
        ),
        ["location_id", "measure_name", "enclosing_block"],
        timedelta(microseconds=1),
        (F.sum("n_repeats") + 1).alias("n_readings"),
        F.max("stuck_value").alias("stuck_value"),
    )
    return runs.filter(col("n_readings") >= min_readings).drop("enclosing_block")


def _find_constant_segments(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Find segments of consecutive readings with the same value, per station-hour.

    A segment starts at the reading being repeated, so adjacent segments of a run share a timestamp.
    ``enclosing_block`` is null for a segment that may continue in another hour.
    """
    window = _station_block_window()
    observed_at = col("observed_at")
    previous_at = lag(observed_at).over(window)
    is_contiguous = previous_at >= add_duration(observed_at, -SLOT)
    is_at_boundary = lead(observed_at).over(window).isNull() | (
        unix_micros(previous_at) < col("block")
    )

    def is_repeated(name: str) -> Column:
        return is_contiguous & (finite_or_null(name) == lag(name).over(window))

    def last_changed_at(name: str) -> Column:
        changed_at = when(col(f"{name}_repeats"), None).otherwise(observed_at)
        return F.max(changed_at).over(rows_through_current(window))

    measure_columns = {
        name: (name, f"{name}_repeats", f"{name}_since") for name in measures
    }
    return (
        assign_overlapping_blocks(readings, lookback=SLOT)
        .withColumns(
            {"previous_at": previous_at, "at_edge": is_at_boundary}
            | {f"{name}_repeats": is_repeated(name) for name in measures}
        )
        .withColumns({f"{name}_since": last_changed_at(name) for name in measures})
        .filter("is_own")
        .select(
            "*",
            stack_rows(
                measure_columns, "measure_name", "stuck_value", "repeats", "since"
            ),
        )
        .filter("repeats")
        .groupBy("location_id", "block", "measure_name", "since", "stuck_value")
        .agg(
            F.min("previous_at").alias("first_at"),
            F.max(observed_at).alias("last_at"),
            count("*").alias("n_repeats"),
            when(~bool_or("at_edge"), col("block")).alias("enclosing_block"),
        )
    )
