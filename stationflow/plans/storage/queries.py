"""Queries that load the input stations and readings into a store or database and read them back."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stationflow.functions.instants import utc_day
from stationflow.functions.numbers import finite_or_null
from stationflow.jobs import setup
from stationflow.jobs.compaction import compact_days
from stationflow.operators.constraints import count_constraint_violations
from stationflow.operators.skew import deal_to_tasks
from stationflow.operators.summaries import (
    compute_day_inventory,
    get_earliest_readings,
    compute_station_inventory,
)
from stationflow.plans.workspace import create_scratch_store, create_seeded_store
from stationflow.schemas import GUST
from stationflow.scratch import materialize
from stationflow.sources.inputs import InputTables
from stationflow.spans import Span

_ROWS_PER_TASK = 5_000_000


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup twice on a new store and return its per-day inventory."""
    inputs = InputTables(spark, data_dir)
    path = create_seeded_store(spark, inputs).path
    store = setup.create_store(spark, path, inputs.locations(), inputs.readings())
    return compute_day_inventory(store.scan_readings())


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key, not-null and foreign-key constraint on stations and readings."""
    inputs = InputTables(spark, data_dir)
    return count_constraint_violations(inputs.locations(), inputs.readings())


def preview_readings(spark: SparkSession, data_dir: str, n_rows: int = 25) -> DataFrame:
    """Return the earliest readings to confirm that data was loaded."""
    return get_earliest_readings(InputTables(spark, data_dir).readings(), n_rows)


def scan_readings_range(
    spark: SparkSession,
    data_dir: str,
    span: Span = Span("2025-02-16T18:00", "2025-02-18T06:00"),
) -> DataFrame:
    """Return the readings in ``span``, scanning only the day partitions that overlap it."""
    return create_scratch_store(
        spark, readings=InputTables(spark, data_dir).readings()
    ).scan_readings(span)


def _repartition_by_load_day(rows: DataFrame) -> DataFrame:
    """Give each ``inserted_at`` day its own tasks to simulate the file layout of daily loads."""
    load_day = coalesce(utc_day("inserted_at").cast("string"), lit("unknown"))
    row_counts = dict(rows.groupBy(load_day).count().collect())
    return deal_to_tasks(
        rows, load_day, {day: n // _ROWS_PER_TASK + 1 for day, n in row_counts.items()}
    )


def compact_day_chunks(
    spark: SparkSession, data_dir: str, before: date = date(2025, 2, 20)
) -> DataFrame:
    """Compact a store fragmented by daily loads.

    Return each day's row count and its file counts before and after compaction.
    """
    table = create_scratch_store(spark).readings
    table.append(
        InputTables(spark, data_dir).readings(), layout=_repartition_by_load_day
    )
    files_before = materialize(
        table.file_totals().selectExpr("obs_day", "n_files AS files_before")
    )
    compact_days(table, before)
    is_closed = (col("obs_day") < before).alias("is_closed")
    return (
        compute_day_inventory(table.read())
        .select("obs_day", is_closed, "n_readings", "n_locations")
        .join(files_before, "obs_day")
        .join(
            table.file_totals().selectExpr("obs_day", "n_files AS files_after"),
            "obs_day",
        )
    )
