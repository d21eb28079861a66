"""Idempotent sinks that write micro-batches to partitioned tables.

Each stream stores its checkpoint inside its target table's directory, so that the two are
copied, restored and dropped together.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stationflow.scratch import Scratch
from stationflow.sources.tables import PartitionedTable, Table


class ChangeSet(NamedTuple):
    """Rows to upsert, their partitions, and the keys of the rows they replace."""

    rows: DataFrame
    partitions: list[str]
    superseded: DataFrame


def foreach_batch(
    stream_df: DataFrame,
    table: Table,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each micro-batch to ``process_batch``, which must be idempotent to handle replays."""
    checkpoint_dir = f"{table.path}/_progress/{job_name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)


def upsert_into(table: PartitionedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Write a streaming aggregation to ``table``, upserting the rows that each batch updates."""

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        with Scratch(table.spark) as scratch:
            table.upsert(scratch.keep(updates_df))

    return foreach_batch(aggregated_df, table, "upsert", upsert_batch).outputMode(
        "update"
    )


def aggregate_into(
    table: PartitionedTable,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, Scratch], ChangeSet],
) -> DataStreamWriter:
    """Use ``table`` as the state of an aggregation whose results are never finalised.

    ``aggregate`` reduces a batch, and ``merge`` combines the result with the affected stored rows.
    Each batch is one named rewrite, so a replayed batch is completed or skipped but never
    applied twice.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        rewrite_name = f"batch-{batch_id}"
        table.recover()
        if table.has_applied(rewrite_name):
            return
        with Scratch(table.spark) as scratch:
            updates_df, partitions, delete_keys_df = merge(
                scratch.keep(aggregate(batch_df)), scratch
            )
            if partitions:
                table.upsert(updates_df, rewrite_name, partitions, delete_keys_df)

    return foreach_batch(stream_df, table, "fold", apply_batch)
