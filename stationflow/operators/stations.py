"""Station extraction, lookup and location history. Stations are keyed by their exact coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct

from stationflow.operators.ordered import (
    MAX_AGGREGATE,
    SUM_AGGREGATE,
    assign_range_blocks,
    with_preceding_aggregate,
)
from stationflow.schemas import POINT
from stationflow.scratch import materialize


def extract_stations(documents: DataFrame) -> DataFrame:
    """Return one row per distinct point, with the id and station code of its first response."""
    return documents.groupBy(*POINT).agg(
        min_by("identifier", "response_id").alias("station_code"),
        F.min("response_id").alias("first_response_id"),
    )


def attach_location_id(
    documents: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up each document's ``location_id``. Joining before exploding costs one probe per document."""
    return documents.join(stations.select(*POINT, "location_id"), POINT, how)


def build_location_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each identifier's coordinates, with numbered versions.

    A version is a run of consecutive valid responses with the same coordinates. It is valid from
    the arrival of its first response until the next version starts.
    """
    key, order = ["identifier"], ["response_id"]
    valid_documents = documents.filter(col("is_sound") & isnotnull("identifier"))
    # Range partitioning reads its input twice, so materialize first to avoid reparsing the bodies.
    locations = materialize(valid_documents.select(*key, *order, "received_at", *POINT))
    blocks = materialize(assign_range_blocks(locations, *key, *order))

    point = struct(*POINT)
    location_record = struct("response_id", point.alias("point"))
    change_flag = (~point.eqNullSafe(col("previous.point"))).cast("long")
    with_previous = with_preceding_aggregate(
        blocks, "previous", MAX_AGGREGATE, location_record, key, order
    )
    versions = materialize(
        with_preceding_aggregate(
            with_previous, "earlier_moves", SUM_AGGREGATE, change_flag, key, order
        )
        .groupBy(*key, (col("earlier_moves") + change_flag).alias("version_no"), *POINT)
        .agg(
            count("*").alias("n_responses"),
            min_by("received_at", "response_id").alias("valid_from"),
        )
    )
    end_times = versions.select(
        *key,
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, [*key, "version_no"], "left")
