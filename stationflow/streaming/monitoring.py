"""Live monitoring views whose state stays small enough for Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from stationflow.functions.numbers import is_finite
from stationflow.operators.arrivals import drop_null_keys
from stationflow.operators.documents import parse_responses
from stationflow.schemas import (
    ARRIVAL_ORDER,
    BIGINT,
    DOUBLE,
    INSTANT,
    MEASURES,
    TEXT,
    schema,
)
from stationflow.sources.tables import DayPartitionedTable, StationShardedTable
from stationflow.streaming.sinks import upsert_into

LATEST_CONDITIONS = schema(
    location_id=BIGINT, measure_name=TEXT, observed_at=INSTANT, latest_value=DOUBLE
)
LOAD_HEALTH = schema(
    window_start=INSTANT,
    n_responses=BIGINT,
    n_http_errors=BIGINT,
    n_invalid=BIGINT,
    failure_share=DOUBLE,
)


def open_conditions_table(spark: SparkSession, path: str) -> StationShardedTable:
    return StationShardedTable(
        spark, path, LATEST_CONDITIONS, ["location_id", "measure_name"]
    )


def open_health_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    return DayPartitionedTable(
        spark, path, LOAD_HEALTH, ["window_start"], "window_start"
    )


def maintain_latest_conditions(
    table: StationShardedTable, staged_df: DataFrame
) -> DataStreamWriter:
    """Maintain the most recently observed finite value for each station and measure.

    Timestamp ties are broken by earliest arrival. The state is one row per station.
    """
    arrival_tiebreakers = [bitwise_not(name) for name in ARRIVAL_ORDER]

    def aggregate_latest(measure: str):
        candidate = struct(
            "observed_at", *arrival_tiebreakers, col(measure).alias("latest_value")
        )
        return F.max(when(is_finite(measure), candidate)).alias(measure)

    conditions_df = (
        drop_null_keys(staged_df)
        .groupBy("location_id")
        .agg(*[aggregate_latest(measure) for measure in MEASURES])
        .unpivot("location_id", list(MEASURES), "measure_name", "latest")
        .filter(isnotnull("latest"))
        .select(
            "location_id", "measure_name", "latest.observed_at", "latest.latest_value"
        )
    )
    return upsert_into(table, conditions_df)


def maintain_load_health(
    table: DayPartitionedTable, responses: DataFrame
) -> DataStreamWriter:
    """Maintain the response failure rate over one-hour windows that slide every ten minutes.

    The state is one row per window: 144 per day, regardless of response volume.
    """
    fault = col("fault")
    health_df = (
        parse_responses(responses.select("received_at", "http_status", "body"))
        .groupBy(window("received_at", "1 hour", "10 minutes"))
        .agg(
            count("*").alias("n_responses"),
            count_if(fault == "http_error").alias("n_http_errors"),
            count_if(fault != "http_error").alias("n_invalid"),
            (count(fault) / count("*")).alias("failure_share"),
        )
        .withColumn("window_start", col("window.start"))
        .select(LOAD_HEALTH.names)
    )
    return upsert_into(table, health_df)
