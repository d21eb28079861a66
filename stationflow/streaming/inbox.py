"""A landing directory that receives data deliveries and is read as a streaming source."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stationflow.files import SharedPath
from stationflow.session import apply_defaults

# By default, Spark silently skips files that are a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A landing directory where each delivery appears atomically as a Parquet subdirectory.

    A micro-batch consumes all pending deliveries, so they are never split or processed out of
    order. First-write-wins loading depends on this.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def deliver(self, df: DataFrame) -> None:
        delivery_id = uuid.uuid4().hex
        staging_dir = SharedPath(self.spark, f"{self.path}/_{delivery_id}")
        df.select(self.schema.names).write.parquet(staging_dir.location)
        staging_dir.move_to(SharedPath(self.spark, f"{self.path}/{delivery_id}"))

    def stream(self) -> DataFrame:
        SharedPath(self.spark, self.path).make_folder()
        reader = apply_defaults(self.spark).readStream.schema(self.schema)
        return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(
            self.path, recursiveFileLookup=True
        )


def run_stream(
    writer: DataStreamWriter, trigger_interval: timedelta | None = None
) -> None:
    """Run a stream from its checkpoint.

    Process all available input and stop, or keep triggering every ``trigger_interval`` if given.
    """
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        )
    writer.start().awaitTermination()


class ReplaySource(NamedTuple):
    """A table to replay into an inbox, and the integer or timestamp column to order it by."""

    inbox: Inbox
    rows: DataFrame
    order: str

    def deliveries(self, n: int) -> list[DataFrame]:
        """Split the rows into at most ``n`` consecutive ranges of similar size, nulls first."""
        column = col(self.order)
        data_type = self.rows.schema[self.order].dataType
        quantiles = percentile_approx(
            column.cast("long"), [i / n for i in range(n)], 100
        )
        bounds = sorted(set(self.rows.agg(quantiles).first()[0] or []))[1:]
        if not bounds:
            return [self.rows]
        split_points = [lit(bound).cast(data_type) for bound in bounds]
        predicates = [
            column.isNull() | (column < split_points[0]),
            *[
                (column >= start) & (column < end)
                for start, end in pairwise(split_points)
            ],
            column >= split_points[-1],
        ]
        return [self.rows.filter(predicate) for predicate in predicates]


def replay(
    writer: DataStreamWriter, sources: Sequence[ReplaySource], n_deliveries: int
) -> None:
    """Backfill a stream from ``sources``, running it to completion after each round of deliveries."""
    for chunks in zip_longest(*[source.deliveries(n_deliveries) for source in sources]):
        for source, df in zip(sources, chunks):
            if df is not None:
                source.inbox.deliver(df)
        run_stream(writer)
