"""Incrementally maintain hourly averages from a stream of readings, with no limit on lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from stationflow.operators.rollup import hourly_averages
from stationflow.schemas import BIGINT, DOUBLE, HOURLY, MEASURES, STATION_HOUR, schema
from stationflow.scratch import Scratch
from stationflow.sources.tables import DayPartitionedTable
from stationflow.streaming.sinks import ChangeSet, aggregate_into

# Store each mean's sum and count so that it can be updated as more readings arrive.
RUNNING_HOURLY = schema(
    HOURLY,
    n_readings=BIGINT,
    **{f"sum_{name}": DOUBLE for name in MEASURES},
    **{f"count_{name}": BIGINT for name in MEASURES},
)


def open_running_hourly_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    return DayPartitionedTable(spark, path, RUNNING_HOURLY, STATION_HOUR, "hour_bucket")


def _aggregate_batch(readings: DataFrame) -> DataFrame:
    totals = [
        expr(f"{agg}({m}) AS {agg}_{m}") for agg in ("sum", "count") for m in MEASURES
    ]
    return hourly_averages(readings, count("*").alias("n_readings"), *totals)


def _merge_hourly_aggregates(hourly_df: DataFrame) -> DataFrame:
    means = [expr(f"try_divide(sum(sum_{m}), sum(count_{m})) AS {m}") for m in MEASURES]
    totals = [
        expr(f"sum({name}) AS {name}") for name in RUNNING_HOURLY.names[len(HOURLY) :]
    ]
    return hourly_df.groupBy(*STATION_HOUR).agg(*means, *totals)


def maintain_hourly_averages(
    table: DayPartitionedTable, readings: DataFrame
) -> DataStreamWriter:
    """Merge each micro-batch into a table returned by ``open_running_hourly_table``.

    Only the station-hours present in the batch are re-aggregated.
    """

    def merge_batch(hourly_df: DataFrame, _: Scratch) -> ChangeSet:
        days = table.partitions_of(hourly_df)
        keys_df = hourly_df.select(STATION_HOUR)
        affected_df = table.read_days(days).join(keys_df, STATION_HOUR, "left_semi")
        return ChangeSet(
            _merge_hourly_aggregates(affected_df.unionByName(hourly_df)), days, keys_df
        )

    return aggregate_into(table, readings, _aggregate_batch, merge_batch)
