"""Per-day refresh state that lets incremental refreshes skip unchanged partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.pandas.types import to_arrow_schema

from stationflow.files import SharedPath
from stationflow.functions.instants import DAY, HOUR, to_micros
from stationflow.schemas import INSTANT, TEXT, schema
from stationflow.scratch import Scratch, materialize
from stationflow.sources.tables import Table
from stationflow.spans import Span, day_number, utc_now

# A non-null ``version`` means the hour reflects that version of its day's reading files. It includes
# readings loaded up to ``seen_until``; ``next_load`` is the day's earliest load time after that.
LEDGER_ENTRIES = schema(
    day=TEXT,
    hour_bucket=INSTANT,
    version=TEXT,
    seen_until=INSTANT,
    next_load=INSTANT,
    refreshed_at=INSTANT,
)


class RefreshLedger:
    """Tracks refresh state in a small Parquet table under the hourly table's directory.

    If the ledger is missing, every day is treated as stale.
    """

    def __init__(self, hourly: Table):
        self._spark = hourly.spark
        self._fence = hourly.fence
        self._file = SharedPath(
            hourly.spark, f"{hourly.path}/_refreshes/ledger.parquet"
        )

    def due(
        self, versions: Mapping[str, str], span: Span, as_of: datetime | None
    ) -> list[str]:
        """Return the days whose hourly rows in ``span`` are not known to be current at ``as_of``."""
        if not (versions and self._file.exists()):
            return list(versions)
        is_current = isnull("next_load")
        if as_of:
            is_current = (is_current | (col("next_load") > as_of)) & (
                col("seen_until") <= as_of
            )
        expected = self._entries(versions, span, {})
        current = self._read().where(is_current)
        unmatched = expected.join(current, ["hour_bucket", "version"], "left_anti")
        stale_days = {row.day for row in unmatched.select("day").distinct().collect()}
        return [day for day in versions if day in stale_days]

    def forget(self, days: Sequence[str]) -> None:
        """Mark ``days`` as stale. Call before changing their hourly rows, in case the write fails."""
        if not self._file.exists():
            return
        entries = self._read()
        is_affected = col("day").isin(*days)
        if not entries.where(is_affected & isnotnull("version")).isEmpty():
            self._write(
                entries.withColumn("version", when(~is_affected, col("version")))
            )

    def note_refresh(
        self,
        versions: Mapping[str, str],
        span: Span,
        as_of: datetime | None,
        next_loads: Mapping[str, int | None],
        refreshed_at: datetime,
    ) -> None:
        """Record that a refresh covered the hours in ``span`` for the days in ``versions``.

        ``next_loads`` maps each scanned day to its next load timestamp in microseconds.
        """
        if not versions:
            return
        scanned_versions = {day: versions[day] for day in next_loads}
        in_span = span.contains("hour_bucket")
        new_entries = self._entries(scanned_versions, span, next_loads)
        retained_entries = self._read().where(
            ~(in_span & col("day").isin(*scanned_versions))
        )
        entries = retained_entries.union(
            new_entries.withColumn("seen_until", lit(as_of or utc_now()))
        )
        last_refresh = when(
            in_span & col("day").isin(*versions), refreshed_at
        ).otherwise(col("refreshed_at"))
        self._write(entries.withColumn("refreshed_at", last_refresh))

    def last_refreshes(self) -> DataFrame:
        """Return each ``hour_bucket`` with the time of its latest refresh as ``refreshed_at``."""
        # Materialize a snapshot that stays readable after the next refresh overwrites the ledger.
        return materialize(self._read().select("hour_bucket", "refreshed_at"))

    def _entries(
        self,
        versions: Mapping[str, str],
        span: Span,
        next_loads: Mapping[str, int | None],
    ) -> DataFrame:
        rows = [
            {
                "day": day,
                "hour_bucket": to_micros(day_number(day) * DAY + hour * HOUR),
                "version": version,
                "next_load": next_loads.get(day),
            }
            for day, version in versions.items()
            for hour in span.hours_of(day)
        ]
        return self._spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(LEDGER_ENTRIES))
        )

    def _read(self) -> DataFrame:
        """Read the ledger entries. The result is empty if the file is missing or truncated by a crash."""
        if not self._file.exists():
            return self._entries({}, Span(), {})
        reader = self._spark.read.schema(LEDGER_ENTRIES).option(
            "ignoreCorruptFiles", True
        )
        return reader.parquet(self._file.location)

    def _write(self, entries: DataFrame) -> None:
        """Overwrite a single file in place so that frequent refreshes leave no old versions behind."""
        with Scratch(self._spark) as scratch:
            (staged_file,) = scratch.keep(entries.coalesce(1)).inputFiles()
            self._fence()
            self._file.overwrite_with(SharedPath(self._spark, unquote(staged_file)))
