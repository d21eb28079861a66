"""Sessionise strong gusts into episodes, which late-arriving readings may extend or merge."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from stationflow.functions.instants import (
    DAY,
    HOUR,
    floor_timestamp,
    to_micros,
    add_duration,
)
from stationflow.functions.limits import MeasureLimits
from stationflow.operators.summaries import extent_aggregates
from stationflow.operators.temporal import merge_intervals
from stationflow.schemas import BIGINT, DOUBLE, GUST, INSTANT, schema
from stationflow.scratch import Scratch
from stationflow.sources.tables import DayPartitionedTable
from stationflow.streaming.sinks import ChangeSet, aggregate_into

EPISODES = schema(
    location_id=BIGINT,
    first_at=INSTANT,
    last_at=INSTANT,
    n_readings=BIGINT,
    max_gust=DOUBLE,
)
_EPISODE_KEY = ["location_id", "first_at"]


class EpisodeTable(DayPartitionedTable):
    """Stores each episode under every day it overlaps, so each day partition is self-contained."""

    def read(self) -> DataFrame:
        """Return one row per episode."""
        return (
            super().read().filter(col("midnight") <= col("first_at")).drop("midnight")
        )


def open_episode_table(spark: SparkSession, path: str) -> EpisodeTable:
    return EpisodeTable(
        spark, path, schema(EPISODES, midnight=INSTANT), _EPISODE_KEY, "midnight"
    )


def _explode_by_day(
    episodes: DataFrame, padding: timedelta = timedelta(0)
) -> DataFrame:
    """Return a row per episode and day (``midnight``) it overlaps, with ``padding`` on each side."""
    start = floor_timestamp(add_duration("first_at", -padding), DAY)
    end = add_duration("last_at", padding)
    day_starts = sequence(unix_micros(start), unix_micros(end), lit(to_micros(DAY)))
    return episodes.withColumn(
        "midnight", explode(transform(day_starts, timestamp_micros))
    )


def maintain_gust_episodes(
    table: EpisodeTable,
    readings: DataFrame,
    limits: MeasureLimits,
    min_gust_mps: float = 20.0,
    session_gap: timedelta = HOUR,
) -> DataStreamWriter:
    """Group plausible gusts of at least ``min_gust_mps`` into episodes.

    A gap of ``session_gap`` or longer ends an episode.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Gusts in the same bucket of length ``session_gap`` always belong to the same episode.
        bucket = floor_timestamp("observed_at", session_gap).alias("period")
        max_gust = F.max(GUST).alias("max_gust")
        return (
            batch_df.groupBy("location_id", bucket)
            .agg(*extent_aggregates(), max_gust)
            .drop("period")
        )

    def merge_episodes(partial_episodes: DataFrame, scratch: Scratch) -> ChangeSet:
        exploded_df = _explode_by_day(partial_episodes, session_gap)
        existing_df = table.read_days(table.partitions_of(exploded_df))
        candidates_df = existing_df.join(
            exploded_df, ["location_id", "midnight"], "left_semi"
        )
        candidates_df = candidates_df.select(EPISODES.names).distinct()
        aggs = F.sum("n_readings").alias("n_readings"), F.max("max_gust").alias(
            "max_gust"
        )
        merged_df = merge_intervals(
            candidates_df.unionByName(partial_episodes),
            ["location_id"],
            session_gap,
            *aggs,
        )
        updates_df = scratch.keep(_explode_by_day(merged_df))
        return ChangeSet(
            updates_df,
            table.partitions_of(updates_df),
            candidates_df.select(_EPISODE_KEY),
        )

    strong_gusts = readings.filter(
        limits.are_plausible(GUST) & (col(GUST) >= min_gust_mps)
    )
    return aggregate_into(
        table,
        strong_gusts.select("location_id", "observed_at", GUST),
        aggregate_batch,
        merge_episodes,
    )
