"""Compact the small files that repeated and late loads create in daily partitions."""

from __future__ import annotations

import math
from datetime import date
from functools import partial

from pyspark.sql.functions import col

from stationflow.operators.skew import deal_to_tasks
from stationflow.sources.tables import DayPartitionedTable

SMALL_FILE_BYTES = 64 * 2**20


def compact_days(
    table: DayPartitionedTable, cutoff: date, file_bytes: int = SMALL_FILE_BYTES
) -> list[str]:
    """Compact each daily partition before ``cutoff`` to at most ``ceil(size / file_bytes)`` files.

    Later and already compact partitions are left untouched. Any interrupted compaction is
    completed first. Returns the days that were rewritten. When compacting a store's readings,
    call this inside ``Store.writing``.
    """
    table.recover()
    day_col = col(table.partition_column).cast("string")
    rewritten_days = set()
    # Merged files compress better, so a partition may shrink enough to need a second pass.
    while target_counts := _target_file_counts(table, cutoff, file_bytes):
        layout = partial(deal_to_tasks, group=day_col, n_tasks=target_counts)
        table.rewrite(table.read_days(list(target_counts)), layout=layout)
        rewritten_days |= set(target_counts)
    return sorted(rewritten_days)


def _target_file_counts(
    table: DayPartitionedTable, cutoff: date, file_bytes: int
) -> dict[str, int]:
    """Return the target file count per fragmented partition, at ``2 * file_bytes`` per file."""
    partition_col = col(table.partition_column)
    eligible_partitions = table.file_totals().filter(partition_col < cutoff)
    totals = eligible_partitions.select(
        partition_col.cast("string"), "n_files", "n_bytes"
    ).collect()
    return {
        day: math.ceil(n_bytes / (2 * file_bytes))
        for day, n_files, n_bytes in totals
        if n_files > math.ceil(n_bytes / file_bytes)
    }
