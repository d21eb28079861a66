"""Order-dependent operators that avoid sending all rows of a key to a single task.

A window partitioned by key processes each key in one task. These operators first range-partition
the rows into evenly sized *blocks* by sort order. Windows run within each block, and one partial
aggregate row per block propagates state to the following blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from stationflow.operators.temporal import rows_before_current
from stationflow.scratch import materialize

BLOCK = "block"


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


MAX_AGGREGATE = MergeableAggregate(F.max, greatest)
SUM_AGGREGATE = MergeableAggregate(
    F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
)


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order``.

    Spark plans this as a partial top-1 before the shuffle, so even a heavily duplicated key
    shuffles only one row per input task.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("rank", rank).filter("rank = 1").drop("rank")


def assign_range_blocks(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` and add ``block``, an id that is non-decreasing in that order.

    Range boundaries are sampled, so materialize the result before reading it more than once.
    """
    return df.repartitionByRange(*order).withColumn(BLOCK, spark_partition_id())


def with_preceding_aggregate(
    blocks: DataFrame,
    output_column: str,
    aggregator: MergeableAggregate,
    value: Column,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``output_column``, the aggregate of ``value`` over all preceding rows with the same key."""
    preceding_blocks = rows_before_current(Window.partitionBy(*key).orderBy(BLOCK))
    preceding_rows = rows_before_current(
        Window.partitionBy(*key, BLOCK).orderBy(*order)
    )
    prefix_aggregates = (
        blocks.groupBy(*key, BLOCK)
        .agg(aggregator.aggregate(value).alias("carried"))
        .withColumn("carried", aggregator.aggregate("carried").over(preceding_blocks))
    )
    within_block = aggregator.aggregate(value).over(preceding_rows)
    return (
        blocks.join(prefix_aggregates, [*key, BLOCK])
        .withColumn(output_column, aggregator.merge(col("carried"), within_block))
        .drop("carried")
    )


def with_row_number(
    blocks: DataFrame, output_column: str, order: Sequence[str], after: int
) -> DataFrame:
    """Add consecutive global row numbers, sorted by ``order`` and starting at ``after + 1``."""
    row_counts = dict(blocks.groupBy(BLOCK).count().collect())
    block_sizes = [
        row_counts.get(block, 0) for block in range(max(row_counts, default=0))
    ]
    offsets = expr(
        f"array({', '.join(f'{n}L' for n in accumulate(block_sizes, initial=after))})"
    )
    within_block = row_number().over(Window.partitionBy(BLOCK).orderBy(*order))
    return blocks.withColumn(output_column, offsets[col(BLOCK)] + within_block)


def compute_exact_median(
    df: DataFrame, key: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the count ``n`` and the exact ``median`` per key, for groups of any size."""
    blocks = materialize(
        assign_range_blocks(df.groupBy(*key, value_column).count(), *key, value_column)
    )
    count = col("count")
    n_below = col("below")
    n = col("n")
    return (
        with_preceding_aggregate(
            blocks, "below", SUM_AGGREGATE, count, key, [value_column]
        )
        .join(materialize(blocks.groupBy(*key).agg(F.sum(count).alias("n"))), list(key))
        .filter((2 * n_below <= n) & (2 * (n_below + count) >= n))
        .groupBy(*key, "n")
        .agg(avg(value_column).alias("median"))
    )
