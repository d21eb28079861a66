"""Queries that analyse staged rows or compare them with the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import arrivals, constraints, sketches
from stationflow.sources.inputs import InputTables


def dedupe_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows by station and timestamp, keeping the first to arrive."""
    return arrivals.deduplicate_by_arrival(
        InputTables(spark, data_dir).staged_readings()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged batches containing a row with a null timestamp or station id."""
    return constraints.batches_with_null_keys(
        InputTables(spark, data_dir).staged_readings()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated by appending the staged rows as they are."""
    inputs = InputTables(spark, data_dir)
    return constraints.find_key_conflicts(inputs.staged_readings(), inputs.readings())


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids that other tables reference but that are missing from the station table."""
    inputs = InputTables(spark, data_dir)
    tables = {
        "readings": inputs.readings(),
        "staged_readings": inputs.staged_readings(),
        "turbines": inputs.turbines(),
        "meter_readings": inputs.meter_readings(),
    }
    return constraints.find_orphan_keys(tables, inputs.locations())


def dropped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrected values that a first-write-wins load discards."""
    inputs = InputTables(spark, data_dir)
    return arrivals.find_dropped_corrections(
        inputs.staged_readings(), inputs.readings()
    )


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and lag of out-of-order observations per station."""
    return arrivals.out_of_order_arrivals(
        InputTables(spark, data_dir).staged_readings()
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per station."""
    return sketches.estimate_arrival_delays(
        InputTables(spark, data_dir).staged_readings()
    )


def approx_distinct_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct observation and station counts, per arrival day and cumulatively."""
    return sketches.estimate_distinct_growth(
        InputTables(spark, data_dir).staged_readings()
    )
