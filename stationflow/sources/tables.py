"""Parquet tables with a declared schema and a key.

Parquet does not enforce keys, so uniqueness relies on these write methods and on a single writer
per table. Appends and rewrites are staged in their own hidden directory, and the completed files
are then moved into place. Files left by an interrupted write are never published by a later append.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, timestamp_micros
from pyspark.sql.types import DataType, StructType

from stationflow import schemas
from stationflow.files import OwnedPath, SharedPath
from stationflow.functions.instants import DAY, to_micros, utc_day
from stationflow.parallel import run_concurrently
from stationflow.session import apply_defaults
from stationflow.spans import Span, day_number

Layout = Callable[[DataFrame], DataFrame]

# Marks a rewrite's files as complete. Clusters often disable Spark's own ``_SUCCESS`` marker.
_COMPLETION_MARKER = "_COMPLETE"


class UnfinishedRewrite(RuntimeError):
    """A table was read while only some of its partitions had been swapped."""


def _get_rewrite_name(attempt_dir: SharedPath) -> str:
    return attempt_dir.name.rpartition("@")[0]


def _collect_distinct_strings(df: DataFrame, column: Column) -> list[str]:
    distinct_df = df.select(column.alias("value")).distinct()
    rows = distinct_df.select(distinct_df.value.cast("string")).collect()
    return sorted(value for (value,) in rows if value is not None)


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. A table that does not exist yet reads as empty.

    ``fence`` is called before a write becomes visible to readers, and may raise to abort it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    time_column: str | None = None
    fence: Callable[[], None] = lambda: None

    def create(self) -> None:
        """Create the table if it does not exist. Raises ``ValueError`` on a schema mismatch."""
        schema_file = SharedPath(self.spark, f"{self.path}/_schema")
        declared_schema = self.schema.simpleString()
        if not schema_file.exists():
            schema_file.write_text(declared_schema)
        elif (stored_schema := schema_file.read_text()) != declared_schema:
            raise ValueError(
                f"{self.path} was created as {stored_schema}, not as {declared_schema}"
            )

    def read(self) -> DataFrame:
        return self._scan([self.path] if self.has_files() else [])

    def read_span(self, time_range: Span) -> DataFrame:
        return self.read().filter(time_range.contains(self.time_column))

    def read_days(self, days: Sequence[date | str]) -> DataFrame:
        # Only the plain range predicate is pushed down to the scan, where it skips row groups.
        epoch_days = [day_number(day) for day in days] or [0]
        start, end = (
            lit(n * to_micros(DAY)) for n in (min(epoch_days), max(epoch_days) + 1)
        )
        in_range = col(self.time_column).between(
            timestamp_micros(start), timestamp_micros(end)
        )
        return self.read().filter(in_range & utc_day(self.time_column).isin(*days))

    def day_versions(self, time_range: Span) -> dict[str, str]:
        """Return a version string for each day that may have rows in ``time_range``.

        A day's version changes whenever its rows do.
        """
        if not self.has_files():
            return {}
        if time_range.start and time_range.end:
            days = map(str, time_range.days())
        else:
            days = _collect_distinct_strings(
                self.read_span(time_range), utc_day(self.time_column)
            )
        return dict.fromkeys(days, self._root().version())

    def recover(self) -> None:
        """Complete an interrupted rewrite. This is a no-op for append-only tables."""

    def append(self, df: DataFrame, layout: Layout | None = None) -> None:
        """Append ``df``. ``layout`` controls how rows are distributed over tasks, and thus files."""
        staging_dir = self.stage(df, layout)
        self.publish(staging_dir.data_entries())
        staging_dir.remove()

    def stage(self, df: DataFrame, layout: Layout | None = None) -> OwnedPath:
        """Write ``df`` to a staging directory hidden from readers (first phase of an append)."""
        staging_dir = OwnedPath(self.spark, f"{self.path}/_staging")
        self._writer(df, layout).parquet(staging_dir.location)
        return staging_dir

    def publish(self, entries: Sequence[SharedPath]) -> None:
        """Move staged files or partition directories into the table (second phase of an append)."""
        self.recover()
        self.fence()
        root = self._root()
        for entry in entries:
            target = root.child(entry.name)
            if target.exists():
                for file in entry.data_entries():
                    file.move_to(target.child(file.name))
            else:
                entry.move_to(target)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not currently in the table."""
        return df.join(self.read().select(*self.key), list(self.key), "left_anti")

    def append_unseen(self, df: DataFrame) -> None:
        """Append only rows with new keys. ``df`` must already be deduplicated by key."""
        self.append(self.unseen(df))

    def has_files(self) -> bool:
        return self._root().holds_data()

    def _root(self) -> SharedPath:
        return SharedPath(self.spark, self.path)

    def _writer(self, df: DataFrame, layout: Layout | None) -> DataFrameWriter:
        apply_defaults(df.sparkSession)
        df = df.select(self.schema.names)
        return (layout(df) if layout else df.hint("rebalance")).write

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._no_rows(self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _no_rows(self, schema: StructType) -> DataFrame:
        columns = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        ]
        return self.spark.range(1).selectExpr(*columns).limit(0)


def append_in_order(spark: SparkSession, *appends: tuple[Table, DataFrame]) -> None:
    """Stage appends to several tables concurrently, then publish them in the given order."""
    staging_dirs = run_concurrently(
        spark, *[partial(table.stage, df) for table, df in appends]
    )
    for (table, _), staging_dir in zip(appends, staging_dirs):
        table.publish(staging_dir.data_entries())
        staging_dir.remove()


@dataclass(frozen=True)
class PartitionedTable(Table, ABC):
    """A table with one subdirectory per partition and files sorted by key.

    The partition is derived from the key, so an update reads and rewrites only the affected
    partitions.
    """

    partition_column: ClassVar[str]
    partition_type: ClassVar[DataType]

    @abstractmethod
    def partition_value(self) -> Column:
        """Return the expression that computes a row's partition value."""

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df`` as strings."""
        return _collect_distinct_strings(df, self.partition_value())

    def read(self) -> DataFrame:
        self._require_whole()
        return super().read().drop(self.partition_column)

    def read_partitions(self, partitions: Sequence) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        requested = {str(value) for value in partitions}
        return self._scan(
            [path for value, path in self._folders().items() if value in requested]
        )

    def unseen(self, df: DataFrame, partitions: Sequence | None = None) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        Finding their partitions requires a scan of ``df``. If a superset of them is cheaper
        to compute, pass it as ``partitions``.
        """
        self.recover()
        if not self.has_files():
            return df
        partitions = self.partitions_of(df) if partitions is None else partitions
        return df.join(self.read_partitions(partitions), list(self.key), "left_anti")

    def replace(self, df: DataFrame, layout: Layout | None = None) -> None:
        """Replace the partitions present in ``df`` using dynamic partition overwrite.

        Spark swaps the directories one by one, so a crash mid-commit can lose a partition. Use
        ``rewrite`` for data that cannot be recomputed.
        """
        self.fence()
        writer = self._writer(df, layout).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def rewrite(
        self,
        df: DataFrame,
        rewrite_name: str | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Like ``replace``, but write all of ``df``, once, before swapping any partition.

        After a crash, reads fail until ``recover`` has completed the swap. The old directories
        are moved to ``_replaced``. Pass ``rewrite_name`` so ``has_applied`` can detect a replay.
        """
        attempt_dir = OwnedPath(
            self.spark, f"{self.path}/_pending", f"{rewrite_name or uuid.uuid4().hex}@"
        )
        self._writer(df, layout).parquet(attempt_dir.location)
        self.fence()
        attempt_dir.child(_COMPLETION_MARKER).touch()
        self._swap_in(attempt_dir)
        attempt_dir.remove()

    def has_applied(self, rewrite_name: str) -> bool:
        return self._receipt(rewrite_name).exists()

    def recover(self) -> None:
        """Complete any rewrite that was interrupted after all its rows were written."""
        for attempt_dir in self._unfinished():
            self._swap_in(attempt_dir)

    def upsert(
        self,
        df: DataFrame,
        rewrite_name: str | None = None,
        partitions: Sequence | None = None,
        delete_keys_df: DataFrame | None = None,
    ) -> None:
        """Insert ``df``, replacing existing rows with the same key.

        If ``delete_keys_df`` is given, existing rows that match on its columns are deleted
        instead. Pass the ``partitions`` of ``df`` if they are already known.
        """
        self.recover()
        existing_df = self.read_partitions(partitions or self.partitions_of(df))
        delete_keys_df = (
            df.select(*self.key) if delete_keys_df is None else delete_keys_df
        )
        unchanged_df = existing_df.join(
            delete_keys_df, delete_keys_df.columns, "left_anti"
        )
        self.rewrite(
            unchanged_df.unionByName(df.select(self.schema.names)), rewrite_name
        )

    def file_totals(self) -> DataFrame:
        """Return the data file count and total size in bytes for each partition."""
        if self.has_files():
            reader = self.spark.read.format("binaryFile").option(
                "pathGlobFilter", "*.parquet"
            )
            files_df = reader.load(self.path)
        else:
            partition_field = {self.partition_column: self.partition_type}
            files_df = self._no_rows(
                schemas.schema(**partition_field, length=schemas.BIGINT)
            )
        partition = (
            col(self.partition_column)
            .cast(self.partition_type)
            .alias(self.partition_column)
        )
        return files_df.groupBy(partition).agg(
            count("*").alias("n_files"), F.sum("length").alias("n_bytes")
        )

    def _folders(self) -> dict[str, str]:
        """Map each stored partition value, as a string, to its directory."""
        self._require_whole()
        prefix = f"{self.partition_column}="
        return {
            name.removeprefix(prefix): f"{self.path}/{name}"
            for name in self._root().names()
            if name.startswith(prefix)
        }

    def _unfinished(self) -> list[SharedPath]:
        return [
            attempt_dir
            for attempt_dir in SharedPath(
                self.spark, f"{self.path}/_pending"
            ).data_entries()
            if attempt_dir.child(_COMPLETION_MARKER).exists()
            and not self.has_applied(_get_rewrite_name(attempt_dir))
        ]

    def _require_whole(self) -> None:
        if self._unfinished():
            raise UnfinishedRewrite(
                f"{self.path} is half rewritten; the next job finishes it"
            )

    def _swap_in(self, attempt_dir: SharedPath) -> None:
        """Swap in staged partitions. Safe to retry: only unswapped ones remain in ``attempt_dir``."""
        root = self._root()
        backup_dir = root.child(f"_replaced/{attempt_dir.name}")
        backup_dir.make_folder()
        for partition_dir in attempt_dir.data_entries():
            target = root.child(partition_dir.name)
            if target.exists():
                target.move_to(backup_dir.child(partition_dir.name))
            partition_dir.move_to(target)
        self._receipt(_get_rewrite_name(attempt_dir)).touch()

    def _receipt(self, rewrite_name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_applied/{rewrite_name}")

    def _writer(self, df: DataFrame, layout: Layout | None) -> DataFrameWriter:
        apply_defaults(df.sparkSession)
        column = self.partition_column
        df = df.select(*self.schema.names, self.partition_value().alias(column))
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        df = layout(df) if layout else df.hint("rebalance", column)
        return df.sortWithinPartitions(column, *self.key).write.partitionBy(column)


@dataclass(frozen=True)
class DayPartitionedTable(PartitionedTable):
    """A table partitioned by the UTC day of its time column."""

    partition_column = "obs_day"
    partition_type = schemas.DATE

    def partition_value(self) -> Column:
        return utc_day(self.time_column)

    def days(self, time_range: Span) -> list[str]:
        """Return the stored days that overlap ``time_range``, oldest first."""
        return sorted(filter(time_range.touches, self._folders()), key=day_number)

    def day_versions(self, time_range: Span) -> dict[str, str]:
        root = self._root()
        day_dirs = {
            day: root.child(f"{self.partition_column}={day}")
            for day in self.days(time_range)
        }
        return {day: day_dir.version() for day, day_dir in day_dirs.items()}

    def read_span(self, time_range: Span) -> DataFrame:
        """Read the rows within ``time_range``, pruning partitions that do not overlap it."""
        return self.read_partitions(self.days(time_range)).filter(
            time_range.contains(self.time_column)
        )

    def read_days(self, days: Sequence[date | str]) -> DataFrame:
        return self.read_partitions(days)


@dataclass(frozen=True)
class StationShardedTable(PartitionedTable):
    """A table hash-partitioned by station into a fixed number of shards."""

    n_shards: int = 16

    partition_column = "shard"
    partition_type = schemas.INT

    def partition_value(self) -> Column:
        return pmod(F.hash("location_id"), self.n_shards)
