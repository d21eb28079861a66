"""Main ingestion job: load fetched responses into the stations and readings tables."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from stationflow.functions.instants import hour_start
from stationflow.operators import documents
from stationflow.operators.ordered import (
    keep_first_per_key,
    assign_range_blocks,
    with_row_number,
)
from stationflow.operators.stations import attach_location_id, extract_stations
from stationflow.parallel import run_concurrently
from stationflow.schemas import READING_KEY
from stationflow.scratch import Scratch
from stationflow.sources.store import Store
from stationflow.sources.tables import Table
from stationflow.spans import utc, utc_now

logger = logging.getLogger(__name__)

# Outcome of a request skipped because its day is already fully loaded. Not counted as a failure.
COMPLETE = "complete"


class InvalidResponsesError(ValueError):
    """Raised when an all-or-nothing load contains an invalid response."""


class LoadResult(NamedTuple):
    """Failure counts by reason, and the inserted readings (valid until scratch is cleaned up)."""

    faults: dict[str, int]
    added: DataFrame


def upsert_stations(store: Store, parsed: DataFrame, scratch: Scratch) -> DataFrame:
    """Insert a station per new coordinate pair, with ids in arrival order; return the new points.

    Existing stations are never updated, even if their coordinates arrive with a new identifier.
    """
    with store.writing():
        return _add_stations(store.stations, parsed, scratch)


def _add_stations(stations: Table, parsed: DataFrame, scratch: Scratch) -> DataFrame:
    order_by = ["first_response_id"]
    new_stations = scratch.keep(
        assign_range_blocks(stations.unseen(extract_stations(parsed)), *order_by)
    )
    if not new_stations.isEmpty():
        (max_id,) = stations.read().agg(zeroifnull(F.max("location_id"))).first()
        with_ids = with_row_number(new_stations, "location_id", order_by, after=max_id)
        stations.append(with_ids.withColumn("station_name", lit(None).cast("string")))
    return new_stations


class ResponseLoader:
    """Load a batch of responses into a store.

    All responses are parsed and validated once, up front. Each later step checks against the
    current state of the store, so an interrupted load can be completed by rerunning it.

    Strict mode accepts only fully valid responses. Lenient mode accepts all structurally valid
    ones, storing bad cells as nulls and skipping observations without a valid timestamp.

    With ``by_request``, the input comes from ``fetch``: runs are keyed by request id, and those
    without a successful response use their ``outcome`` as the failure reason.
    """

    def __init__(
        self,
        store: Store,
        responses: DataFrame,
        scratch: Scratch,
        lenient: bool = False,
        loaded_at: datetime | None = None,
        by_request: bool = False,
    ):
        self._store = store
        self._scratch = scratch
        self._lenient = lenient
        self.loaded_at = utc(loaded_at or utc_now())
        id_kind = "request" if by_request else "response"
        fetch_error = (
            nullif("outcome", lit("ok")) if by_request else lit(None).cast("string")
        )
        run_id = col(f"{id_kind}_id").alias("response_id")
        runs = responses.select(
            run_id, "http_status", "body", fetch_error.alias("setback")
        )
        parsed = documents.parse_responses(runs)
        validation_columns = {
            "id_kind": lit(id_kind),
            "is_usable": col("is_sound") if lenient else isnull("fault"),
            "fault": coalesce("setback", "fault"),
            # The raw body is only needed for quarantined responses.
            "body": when(isnotnull("fault"), col("body")),
        }
        self._documents = scratch.keep(
            parsed.withColumns(validation_columns).drop("setback")
        )
        self._failed = self._documents.filter(
            ~col("is_usable") & (col("fault") != COMPLETE)
        )
        self._usable = self._documents.filter("is_usable")

    @cached_property
    def days(self) -> list[str]:
        """The daily partitions covered by readings in the usable responses."""
        timestamps = self._usable.select(explode("times").alias("observed_at"))
        return self._store.readings.partitions_of(timestamps)

    def faults(self) -> dict[str, int]:
        """Count the responses that cannot be loaded, by failure reason."""
        return dict(self._failed.groupBy("fault").count().collect())

    def quarantine(self) -> dict[str, int]:
        """Idempotently write rejected records to the quarantine tables and return ``faults``."""
        failure_counts = self.faults()
        if failure_counts:
            logger.warning("Responses quarantined, per fault: %s", failure_counts)
            self._store.failed_responses.append_unseen(self._failed)
        if self._lenient:
            invalid_records = self._scratch.keep(
                documents.find_invalid_records(self._usable)
            )
            self._store.invalid_times.append_unseen(
                documents.invalid_times(invalid_records)
            )
            self._store.bad_cells.append_unseen(documents.bad_cells(invalid_records))
        return failure_counts

    def store_stations(self) -> DataFrame:
        return _add_stations(self._store.stations, self._usable, self._scratch)

    def unseen_readings(self) -> DataFrame:
        """Return readings of known stations that are not yet stored, each with its ``response_id``.

        Deduplicates by station and timestamp, keeping the lowest response id, then lowest position.
        """
        with_location = attach_location_id(self._usable, self._store.stations.read())
        observations = documents.explode_observations(
            with_location, keep=["response_id", "location_id"]
        )
        deduplicated = keep_first_per_key(
            observations.filter(isnotnull("observed_at")),
            READING_KEY,
            ["response_id", "pos"],
        )
        new_readings = self._store.readings.unseen(deduplicated, self.days)
        return new_readings.withColumn("inserted_at", lit(self.loaded_at))

    def run(self, log_runs: bool = False) -> LoadResult:
        """Acquire the write lock, then quarantine rejected records and store the rest."""
        with self._store.writing():
            steps = self.quarantine, lambda: self._store_rows(log_runs)
            return LoadResult(*run_concurrently(self._store.spark, *steps))

    def _store_rows(self, log_runs: bool) -> DataFrame:
        """Write stations before their readings to preserve referential integrity."""
        new_stations, _ = run_concurrently(
            self._store.spark, self.store_stations, lambda: self.days
        )
        # This compares against a snapshot of the files, so it returns the same rows after the append.
        new_readings = self.unseen_readings()
        if log_runs:
            new_readings = self._scratch.keep(new_readings)
        self._store.readings.append(new_readings)
        if log_runs:
            self._store.run_log.append(self._report(new_stations, new_readings))
        return new_readings

    def _report(self, new_stations: DataFrame, new_readings: DataFrame) -> DataFrame:
        insert_counts = new_readings.groupBy("response_id").agg(
            count("*").alias("n_inserted"),
            count_distinct(hour_start("observed_at")).alias("n_hours"),
        )
        new_station_flags = new_stations.selectExpr(
            "first_response_id AS response_id", "true AS founded"
        )
        return (
            self._documents.join(insert_counts, "response_id", "left")
            .join(new_station_flags, "response_id", "left")
            .select(
                "id_kind",
                "response_id",
                when(col("is_usable"), "loaded")
                .otherwise(col("fault"))
                .alias("outcome"),
                col("n_times").alias("n_collected"),
                zeroifnull("n_inserted").alias("n_inserted"),
                zeroifnull("n_hours").alias("n_hours"),
                isnotnull("founded").alias("new_station"),
                lit(self.loaded_at).alias("loaded_at"),
            )
        )


def ingest(
    store: Store,
    responses: DataFrame,
    *,
    lenient: bool = False,
    all_or_nothing: bool = False,
    log_runs: bool = False,
    loaded_at: datetime | None = None,
) -> dict[str, int]:
    """Validate ``responses``, get or create their stations, and append their new readings.

    Responses that cannot be loaded are quarantined without blocking the rest. With
    ``all_or_nothing``, they raise ``InvalidResponsesError`` before any write. ``log_runs``
    adds one row per response to the run log. Returns failed response counts by reason.
    """
    with Scratch(store.spark) as scratch:
        loader = ResponseLoader(store, responses, scratch, lenient, loaded_at)
        if all_or_nothing and (failure_counts := loader.faults()):
            raise InvalidResponsesError(
                f"nothing was loaded; responses per fault: {failure_counts}"
            )
        return loader.run(log_runs).faults
