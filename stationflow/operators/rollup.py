"""Hourly averages per station, with change detection and refresh helpers for the stored rollup."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    make_ym_interval,
    struct,
    timestamp_micros,
    unix_date,
)

from stationflow.functions.instants import (
    DAY,
    HOUR,
    ceil_timestamp,
    hour_bucket,
    hour_start,
    to_micros,
    to_utc_ntz,
)
from stationflow.schemas import MEASURES, STATION_HOUR


def hourly_averages(
    readings: DataFrame, *extra_aggregates: Column, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute each measure's arithmetic mean and any ``extra_aggregates`` per station and UTC hour.

    All measures are averaged the same way: directions of 350 and 10 degrees give 180, and minima
    and maxima are averaged too. Nulls are ignored, NaN propagates, and empty hours produce no row.
    """
    means = [avg(name).alias(name) for name in measures]
    return readings.groupBy(hour_bucket(), "location_id").agg(*means, *extra_aggregates)


def change_detection_aggregates() -> list[Column]:
    """Return a row count and checksum that detect new or updated readings, regardless of load time."""
    # xxhash64 skips nulls, so include a null indicator for each measure.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in MEASURES)
    row_hash = expr(f"xxhash64(observed_at, inserted_at, {hash_inputs})")
    return [count("*").alias("n_readings"), bit_xor(row_hash).alias("checksum")]


def is_loaded_by(as_of: Column | datetime) -> Column:
    """Return whether a reading was loaded by ``as_of``. A null load time always counts as loaded."""
    return isnull("inserted_at") | (col("inserted_at") <= as_of)


def _compute_hourly_checksums(readings: DataFrame) -> DataFrame:
    return hourly_averages(readings, *change_detection_aggregates(), measures=())


def find_stale_hours(
    readings: DataFrame,
    stored_hours: DataFrame,
    rollup_fn: Callable[[DataFrame], DataFrame] = _compute_hourly_checksums,
) -> DataFrame:
    """Find station-hours whose stored row is missing or, where ``was_stored`` is true, stale.

    The result has every column that ``rollup_fn`` computes per hour, which must include the
    ``change_detection_aggregates``.
    """
    fingerprint = struct("n_readings", "checksum")
    stored_fingerprints = stored_hours.select(
        *STATION_HOUR, fingerprint.alias("stored_marks")
    )
    return (
        rollup_fn(readings)
        .join(stored_fingerprints, STATION_HOUR, "left")
        .filter(~fingerprint.eqNullSafe(col("stored_marks")))
        .withColumn("was_stored", isnotnull("stored_marks"))
        .drop("stored_marks")
    )


def align_windows_to_hours(refresh_calls: DataFrame) -> DataFrame:
    """Shrink each refresh window to whole hours, setting ``is_refused`` if none remain."""
    first_hour = ceil_timestamp("window_start", HOUR)
    end_hour = hour_start("window_end")
    return refresh_calls.withColumns(
        {
            "first_hour": first_hour,
            "end_hour": end_hour,
            "is_refused": coalesce(first_hour >= end_hour, lit(False)),
        }
    )


def get_last_refresh_per_hour(
    refresh_calls: DataFrame, days: Sequence[str]
) -> DataFrame:
    """Return the latest refresh call covering each hour of the given UTC ``days``."""
    day, hour = col("day"), col("hour_bucket")
    start_micros = unix_date(day) * lit(to_micros(DAY)) + col(
        "hour_of_day"
    ) * to_micros(HOUR)
    is_outside_window = (hour < col("first_hour")) | (hour >= col("end_hour"))
    return (
        align_windows_to_hours(refresh_calls)
        .withColumn("day", explode(lit(list(days)).cast("array<date>")))
        .withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
        .withColumn("hour_bucket", timestamp_micros(start_micros))
        .filter(~coalesce(is_outside_window, lit(False)))
        .groupBy(hour)
        .agg(F.max(struct("called_at", "call_id")).alias("call"))
        .select("hour_bucket", "call.*")
    )


def find_hours_missed_by_policy(
    readings: DataFrame, lookback_months: int = 1
) -> DataFrame:
    """Find station-hours with readings that arrived too late for the scheduled refresh's lookback."""
    lookback_start = to_utc_ntz("inserted_at") - make_ym_interval(
        months=lit(lookback_months)
    )
    is_missed = to_utc_ntz(hour_start("observed_at")) < lookback_start
    return (
        readings.groupBy("location_id", hour_bucket())
        .agg(
            count_if(is_missed).alias("n_missed"),
            count("*").alias("n_readings"),
            F.max("inserted_at").alias("last_inserted_at"),
        )
        .filter("n_missed > 0")
    )
