"""Storage for stations, readings, hourly averages and quarantined records."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.files import SharedPath
from stationflow.operators.summaries import get_earliest_readings
from stationflow.schemas import BIGINT, BOOLEAN, INSTANT, INT, TEXT, schema
from stationflow.session import sortable_splits
from stationflow.sources.tables import DayPartitionedTable, Table
from stationflow.sources.turns import LOCK_TIMEOUT, WriterLock
from stationflow.spans import ALL_TIME, Span

STATIONS = schema(schemas.LOCATIONS, first_response_id=BIGINT)
# A refresh uses the row count and checksum to detect changes to an hour's readings.
STORED_HOURLY = schema(
    schemas.HOURLY, n_readings=BIGINT, checksum=BIGINT, refreshed_at=INSTANT
)
HOURLY_CHANGES = schema(
    schemas.HOURLY, n_readings=BIGINT, refreshed_at=INSTANT, change_kind=TEXT
)
# A run is keyed by its response ID, or by its request ID if the job fetched the response itself.
_RUN_KEY_SCHEMA = schema(id_kind=TEXT, response_id=BIGINT)
RUN_LOG = schema(
    _RUN_KEY_SCHEMA,
    outcome=TEXT,
    n_collected=BIGINT,
    n_inserted=BIGINT,
    n_hours=BIGINT,
    new_station=BOOLEAN,
    loaded_at=INSTANT,
)
FAILED_RESPONSES = schema(_RUN_KEY_SCHEMA, fault=TEXT, http_status=INT, body=TEXT)
INVALID_TIMES = schema(response_id=BIGINT, pos=INT, raw_time=TEXT)
BAD_CELLS = schema(
    response_id=BIGINT, pos=INT, measure_name=TEXT, cell_kind=TEXT, raw_json=TEXT
)
REFUSED_ROWS = schema(schemas.STAGED_READINGS, reason=TEXT)


class Store:
    """A collection of tables under one root directory.

    Pass ``readings`` to maintain hourly averages over an external readings table. ``patience`` is
    the timeout for acquiring the writer lock, after which a job raises ``StoreBusy``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        readings: Table | None = None,
        patience: timedelta = LOCK_TIMEOUT,
    ):
        self.spark = spark
        self.path = path
        self._turn = WriterLock(spark, f"{path}/_writers", patience)

        def make_table(name: str, *table_args) -> Table:
            return Table(spark, f"{path}/{name}", *table_args, fence=self._turn.fence)

        def make_partitioned_table(name: str, *table_args) -> DayPartitionedTable:
            return DayPartitionedTable(
                spark, f"{path}/{name}", *table_args, fence=self._turn.fence
            )

        self.stations = make_table("stations", STATIONS, schemas.POINT)
        managed_readings = make_partitioned_table(
            "readings", schemas.READINGS, schemas.READING_KEY, "observed_at"
        )
        self.readings = readings or managed_readings
        self.hourly = make_partitioned_table(
            "hourly", STORED_HOURLY, schemas.STATION_HOUR, "hour_bucket"
        )
        change_key = ["refreshed_at", *schemas.STATION_HOUR]
        self.hourly_changes = make_partitioned_table(
            "hourly_changes", HOURLY_CHANGES, change_key, "refreshed_at"
        )
        self.run_log = make_table(
            "run_log", RUN_LOG, ["loaded_at", *_RUN_KEY_SCHEMA.names]
        )

        position_key = ["response_id", "pos"]
        self.failed_responses = make_table(
            "quarantine/responses", FAILED_RESPONSES, _RUN_KEY_SCHEMA.names
        )
        self.invalid_times = make_table("quarantine/times", INVALID_TIMES, position_key)
        self.bad_cells = make_table(
            "quarantine/cells", BAD_CELLS, [*position_key, "measure_name"]
        )
        self.refused_rows = make_table(
            "quarantine/rows", REFUSED_ROWS, schemas.ARRIVAL_ORDER
        )
        self.refused_calls = make_table(
            "quarantine/calls", schemas.REFRESH_CALLS, ["call_id"]
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Store:
        """Open an existing store. Raise if ``path`` is missing, so a typo is not read as empty."""
        if not SharedPath(spark, path).exists():
            raise FileNotFoundError(f"there is no store at {path}")
        return cls(spark, path)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the writer lock for a ``with`` block, first completing any interrupted rewrite."""
        with self._turn(), sortable_splits(self.spark):
            self.readings.recover()
            yield

    def scan_readings(self, span: Span = ALL_TIME) -> DataFrame:
        """Return the stored readings observed within ``span``."""
        return self.readings.read_span(span)

    def preview(self, n_rows: int, span: Span = ALL_TIME) -> DataFrame:
        """Return the earliest readings in ``span``, scanning only as many day partitions as needed."""
        days, n_found = [], 0
        for day in self.readings.days(span):
            if n_found >= n_rows:
                break
            days.append(day)
            n_found += len(
                self._of_days([day], span).select("location_id").take(n_rows)
            )
        return get_earliest_readings(self._of_days(days, span), n_rows)

    def scan_hourly(self, span: Span = ALL_TIME) -> DataFrame:
        """Return the hourly averages as of the last refresh.

        The result is empty before the first refresh and may be stale between refreshes.
        """
        return self.hourly.read_span(span).select(schemas.HOURLY.names)

    def lookup_hourly(
        self, stations: DataFrame | list[int], span: Span = ALL_TIME
    ) -> DataFrame:
        """Return hourly averages for ``stations``, a list of IDs or a DataFrame with ``location_id``."""
        hourly = self.scan_hourly(span).select(*schemas.STATION_HOUR, *schemas.MEASURES)
        if isinstance(stations, DataFrame):
            return hourly.join(
                stations.select("location_id").distinct(), "location_id", "left_semi"
            )
        return hourly.filter(hourly.location_id.isin(stations))

    def _of_days(self, days: list[str], span: Span) -> DataFrame:
        return self.readings.read_days(days).filter(span.contains("observed_at"))
