"""Time series utilities.

Raw rows are only sorted within a station and hour, so a heavily skewed station is spread across
many tasks. Windows partitioned by station alone run on rows already aggregated to slots, hours
or days, so their partition size is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    last,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from stationflow.functions.instants import HOUR, hour_start, to_micros, add_duration


def rows_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _hour_block(time_col: Column | str) -> Column:
    return unix_micros(hour_start(time_col))


def _explode_overlapping_blocks(
    time_col: str, lookback: timedelta, lookahead: timedelta
) -> Column:
    start = _hour_block(add_duration(time_col, -lookahead))
    stop = unix_micros(time_col) + to_micros(lookback)
    return explode(sequence(start, stop, lit(to_micros(HOUR))))


def assign_overlapping_blocks(
    readings: DataFrame, lookback: timedelta, lookahead: timedelta = timedelta(0)
) -> DataFrame:
    """Assign each reading to its hourly ``block`` and replicate it to nearby blocks.

    ``is_own`` flags the original row. Each block contains all the lookback and lookahead rows its
    original rows need. Rows are repartitioned here, while they are still narrow, so windows
    partitioned by station and block need no further shuffle.
    """
    return (
        readings.withColumn(
            "block", _explode_overlapping_blocks("observed_at", lookback, lookahead)
        )
        .repartition("location_id", "block")
        .withColumn("is_own", col("block") == _hour_block("observed_at"))
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each left row to the latest right row with the same key, at most ``tolerance`` older.

    Unmatched left rows are kept with nulls. Both sides are unioned and sorted per join key and
    hour, so the work stays linear regardless of how dense either side is.
    """
    payload = struct(*[name for name in right.columns if name not in join_keys])
    block = _explode_overlapping_blocks(right_time_col, tolerance, timedelta(0)).alias(
        "block"
    )
    right_rows = right.select(
        *join_keys, block, col(right_time_col).alias("at"), payload.alias("offer")
    )
    left_rows = left.withColumns(
        {"block": _hour_block(left_time_col), "at": col(left_time_col)}
    )
    window = Window.partitionBy(*join_keys, "block").orderBy("at", isnull("offer"))
    latest = col("latest")
    is_within_tolerance = latest[right_time_col] >= add_duration("at", -tolerance)
    return (
        left_rows.unionByName(
            right_rows.dropna(subset=join_keys), allowMissingColumns=True
        )
        .withColumn(
            "latest", last("offer", ignorenulls=True).over(rows_through_current(window))
        )
        .filter(isnull("offer"))
        .withColumn("latest", when(is_within_tolerance, latest))
        .select(*left.columns, "latest.*")
    )


def merge_intervals(
    intervals: DataFrame, group_keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge ``[first_at, last_at]`` intervals that are less than ``gap`` apart within each group."""
    window = Window.partitionBy(*group_keys).orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(rows_before_current(window))
    return (
        intervals.withColumn(
            "is_start", col("first_at") >= add_duration(prev_max_end, gap)
        )
        .withColumn("number", count_if("is_start").over(window))
        .groupBy(*group_keys, "number")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *aggregates,
        )
        .drop("number")
    )
