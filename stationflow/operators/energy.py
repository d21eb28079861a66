"""Turbine and meter time series joined with weather readings from their stations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stationflow.functions.instants import SLOT, hour_bucket, add_duration, slot_start
from stationflow.functions.limits import MeasureLimits
from stationflow.functions.numbers import finite_or_null, is_finite
from stationflow.operators.ordered import keep_first_per_key
from stationflow.operators.skew import ROWS_PER_SALT
from stationflow.operators.summaries import CONDITIONS, compute_hourly_means
from stationflow.operators.temporal import asof_join
from stationflow.schemas import DIRECTION, READING_KEY, STATION_HOUR, TEMPERATURE, WIND
from stationflow.scratch import materialize


def filter_valid_reports(turbine_output: DataFrame) -> DataFrame:
    """Return the power reports with a non-null timestamp and a finite power value."""
    return turbine_output.filter(isnotnull("measured_at") & is_finite("power_kw"))


def deduplicate_reports(turbine_output: DataFrame) -> DataFrame:
    """Deduplicate valid reports by turbine and timestamp, keeping the maximum power.

    ``is_running`` is true only if every duplicate reports a running state.
    """
    is_running = coalesce(col("run_state").rlike(r"(?i)^ *running *\z"), lit(False))
    return (
        filter_valid_reports(turbine_output)
        .groupBy("turbine_id", "measured_at")
        .agg(
            F.max("power_kw").alias("power_kw"),
            bool_and(is_running).alias("is_running"),
        )
    )


def hourly_meter_usage(meter_readings: DataFrame) -> DataFrame:
    """Sum usage per meter, station and hour, keeping the highest usage for duplicate periods."""
    valid_readings = meter_readings.filter(
        isnotnull("location_id") & isnotnull("period_start") & is_finite("usage_kwh")
    )
    return (
        keep_first_per_key(
            valid_readings,
            ["meter_id", "period_start"],
            [desc("usage_kwh"), "location_id"],
        )
        .groupBy("meter_id", "location_id", hour_bucket("period_start"))
        .agg(F.sum("usage_kwh").alias("usage_kwh"))
    )


def with_latest_weather(
    turbine_output: DataFrame,
    turbines: DataFrame,
    readings: DataFrame,
    tolerance: timedelta = timedelta(minutes=30),
    turbines_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """As-of join each measurement to its station's latest reading, at most ``tolerance`` old.

    Stations with many turbines are salted, and their readings are replicated for each salt.
    A turbine without a station gets its own salt.
    """
    n_salts = ceil(count("*") / turbines_per_salt).alias("n_salts")
    # Materialize the salt counts so the join reads a plain scan, which lets Spark split a hot key.
    salt_counts = materialize(turbines.groupBy("location_id").agg(n_salts))
    turbine_stations = turbines.join(salt_counts, "location_id").select(
        "turbine_id", "location_id", "n_salts"
    )
    turbine_hash = xxhash64("turbine_id")
    salted_reports = (
        deduplicate_reports(turbine_output)
        .join(turbine_stations, "turbine_id", "left")
        .withColumn("salt", coalesce(pmod(turbine_hash, "n_salts"), turbine_hash))
        .drop("is_running", "n_salts")
    )
    salts = explode(sequence(lit(0), col("n_salts") - 1)).alias("salt")
    salted_weather = readings.join(salt_counts, "location_id").select(
        *READING_KEY, DIRECTION, *CONDITIONS.values(), salts
    )
    join_key = ["location_id", "salt"]
    return asof_join(
        salted_reports,
        salted_weather,
        join_key,
        "measured_at",
        "observed_at",
        tolerance,
    ).drop("salt")


def with_recent_readings(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each report to all of its station's readings taken less than ten minutes before it.

    A reading can match reports in its own slot and, unless it falls on a slot boundary, the next.
    An equi-join on those slots leaves few candidate pairs for the range filter to discard.
    """
    observed_at = col("observed_at")
    measured_at = col("measured_at")
    valid_until = add_duration(observed_at, SLOT - timedelta(microseconds=1))
    slots = array_distinct(array(slot_start(observed_at), slot_start(valid_until)))
    return (
        reports.withColumn("slot", slot_start(measured_at))
        .join(readings.withColumn("slot", explode(slots)), ["location_id", "slot"])
        .filter(measured_at.between(observed_at, valid_until))
        .drop("slot")
    )


def running_with_weather(
    turbine_output: DataFrame,
    turbines: DataFrame,
    readings: DataFrame,
    limits: MeasureLimits,
) -> DataFrame:
    """Join running-state measurements to their turbine and the reading at the start of their slot.

    The reading must have a plausible wind speed. ``rated_kw`` is null unless finite and positive.
    """
    rated_kw = finite_or_null("rated_kw")
    return (
        deduplicate_reports(turbine_output)
        .filter("is_running")
        .join(
            turbines.withColumn("rated_kw", when(rated_kw > 0, rated_kw)), "turbine_id"
        )
        .withColumn("observed_at", slot_start("measured_at"))
        .join(readings.filter(limits.are_plausible(WIND)), READING_KEY)
    )


def power_curves(running_reports: DataFrame, bins_per_ms: int = 2) -> DataFrame:
    """Compute mean power per turbine and wind-speed bin from ``running_with_weather`` output."""
    wind_bin = floor(bins_per_ms * col(WIND)).alias("wind_bin")
    return running_reports.groupBy("turbine_id", wind_bin).agg(
        count("*").alias("n_measurements"),
        avg(WIND).alias("mean_wind"),
        avg("power_kw").alias("mean_kw"),
        (avg("power_kw") / F.max("rated_kw")).alias("load_factor"),
    )


def compute_turbine_hourly_energy(
    turbine_output: DataFrame, turbines: DataFrame
) -> DataFrame:
    """Compute hourly energy from the hour's mean power for each turbine that belongs to a farm."""
    return (
        deduplicate_reports(turbine_output)
        .groupBy("turbine_id", hour_bucket("measured_at"))
        .agg(avg("power_kw").alias("energy_kwh"))
        .join(turbines.filter(isnotnull("farm_id")), "turbine_id")
    )


def compute_farm_hourly_production(
    turbine_output: DataFrame,
    turbines: DataFrame,
    readings: DataFrame,
    limits: MeasureLimits,
) -> DataFrame:
    """Compute each farm's hourly energy and the mean wind at its reporting turbines' stations."""
    return (
        compute_turbine_hourly_energy(turbine_output, turbines)
        .join(compute_hourly_means(readings, limits, wind=WIND), STATION_HOUR, "left")
        .groupBy("farm_id", "hour_bucket")
        .agg(
            count("*").alias("n_turbines"),
            F.sum("energy_kwh").alias("energy_kwh"),
            avg("wind").alias("mean_wind"),
        )
    )


def join_usage_with_weather(
    meter_readings: DataFrame, readings: DataFrame, limits: MeasureLimits
) -> DataFrame:
    """Join hourly electricity usage per station area to the station's mean temperature and wind."""
    weather = readings.groupBy("location_id", hour_bucket()).agg(
        avg(limits.plausible(TEMPERATURE)).alias("temperature"),
        avg(limits.plausible(WIND)).alias("wind"),
    )
    return (
        hourly_meter_usage(meter_readings)
        .groupBy(*STATION_HOUR)
        .agg(count("*").alias("n_meters"), F.sum("usage_kwh").alias("usage_kwh"))
        .join(weather, STATION_HOUR, "left")
    )
