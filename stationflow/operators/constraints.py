"""Constraint checks for the readings table that return the violations they find."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from stationflow.functions.numbers import bitset_mask, bit_or_if, bitset_word_index
from stationflow.operators.arrivals import drop_null_keys
from stationflow.schemas import MEASURES, POINT, READING_KEY


def with_rejection_reason(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``reason``, the first constraint that a staged row violates, or null for a valid row."""
    known_stations = stations.select("location_id", lit(True).alias("is_known"))
    reason = (
        when(isnull("observed_at"), "null_time")
        .when(isnull("location_id"), "null_station")
        .when(isnull("is_known"), "unknown_station")
    )
    return (
        staged.join(known_stations, "location_id", "left")
        .withColumn("reason", reason)
        .drop("is_known")
    )


def filter_known_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    return df.join(stations, "location_id", "left_semi")


def batches_with_null_keys(staged: DataFrame) -> DataFrame:
    """Return the batches containing a null timestamp or station ID. Redelivered rows count once.

    Positions are aggregated into bitsets, which deduplicates them before the shuffle and emits
    one row per 64 positions.
    """
    mask = bitset_mask("pos")
    is_null_time = isnull("observed_at")
    is_null_station = isnull("location_id")
    conditions = {
        "n_rows": lit(True),
        "n_null_time": is_null_time,
        "n_null_location": is_null_station,
    }
    return (
        staged.groupBy("batch_id", bitset_word_index("pos"))
        .agg(
            *[
                bit_or_if(mask, condition).alias(name)
                for name, condition in conditions.items()
            ],
            F.min(when(is_null_time | is_null_station, col("pos"))).alias("first_pos"),
        )
        .groupBy("batch_id")
        .agg(
            *[F.sum(bit_count(name)).alias(name) for name in conditions],
            F.min("first_pos").alias("first_pos"),
        )
        .filter(isnotnull("first_pos"))
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*key).count().filter("count > 1")


def find_key_conflicts(staged: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the keys that appending ``staged`` would duplicate, with their distinct version counts."""
    columns = [*READING_KEY, *MEASURES]
    incoming = drop_null_keys(staged).select(*columns, lit(False).alias("is_stored"))
    return (
        incoming.union(readings.select(*columns, lit(True)))
        .groupBy(*columns)
        .agg(
            count_if(~col("is_stored")).alias("n"),
            bool_or("is_stored").alias("is_stored"),
        )
        .groupBy("observed_at", "location_id")
        .agg(
            F.sum("n").alias("n_staged"),
            bool_or("is_stored").alias("is_stored"),
            count("*").alias("n_versions"),
        )
        .filter(col("n_staged") + col("is_stored").cast("int") > 1)
    )


def find_orphan_keys(tables: Mapping[str, DataFrame], stations: DataFrame) -> DataFrame:
    """Return each table's station IDs that are missing from ``stations``, with their row counts."""
    counts = [
        df.filter(isnotnull("location_id"))
        .groupBy(lit(name).alias("table_name"), "location_id")
        .agg(count("*").alias("n_rows"))
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, counts)
        .join(stations, "location_id", "left_anti")
        .select("table_name", "location_id", "n_rows")
    )


def count_constraint_violations(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per store constraint, with the number of rows or keys that violate it."""
    violations = {
        "station_not_null": stations.filter(
            isnull("location_id") | isnull("x_coordinate") | isnull("y_coordinate")
        ),
        "station_id_unique": find_duplicate_keys(stations, ["location_id"]),
        "station_point_unique": find_duplicate_keys(stations, POINT),
        "reading_not_null": readings.filter(
            isnull("location_id") | isnull("observed_at")
        ),
        "reading_key_unique": find_duplicate_keys(readings, READING_KEY),
        "reading_has_station": find_orphan_keys({"readings": readings}, stations),
    }
    counts = [
        df.agg(lit(name).alias("constraint_name"), count("*").alias("n_violations"))
        for name, df in violations.items()
    ]
    return reduce(DataFrame.union, counts)
