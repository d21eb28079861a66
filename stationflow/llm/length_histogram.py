"""Exact token counts from a histogram of document lengths.

A single pass aggregates the corpus to one row per distinct length. Suffix sums then give totals,
quantiles and the effect of any context limit without rescanning the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from stationflow.operators.ordered import (
    SUM_AGGREGATE,
    MergeableAggregate,
    assign_range_blocks,
    with_preceding_aggregate,
)
from stationflow.scratch import materialize

# Generate the limits between two lengths in chunks of this size, so large gaps keep arrays bounded.
_LIMITS_PER_RUN = 10_000


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct document ``length``, always including length 0.

    - ``length`` and ``n_docs``: the length and the number of documents with exactly that length.
    - ``longer_docs`` and ``longer_tokens``: sums over all greater lengths.
    - ``next_length``: the next greater length; null in the last row.
    - ``total_docs`` and ``total_tokens``: corpus totals.

    Null lengths are treated as 0. All rows are counted, including duplicates. Empty input returns
    no rows.
    """
    counts = docs.select(
        zeroifnull(length).cast("long").alias("length"), lit(1).alias("n")
    )
    zero_row = docs.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS length", "0 AS n"
    )
    histogram = materialize(
        counts.union(zero_row).groupBy("length").agg(F.sum("n").alias("n_docs"))
    )
    n_tokens = col("length") * col("n_docs")
    total_docs, total_tokens = histogram.agg(F.sum("n_docs"), F.sum(n_tokens)).first()

    suffix_aggregates = {
        "longer_docs": (SUM_AGGREGATE, col("n_docs")),
        "longer_tokens": (SUM_AGGREGATE, n_tokens),
        "next_length": (MergeableAggregate(F.min, least), col("length")),
    }
    df = materialize(
        assign_range_blocks(
            histogram.withColumn("descent", -histogram.length), "descent"
        )
    )
    for name, (aggregate, value) in suffix_aggregates.items():
        df = with_preceding_aggregate(
            df, name, aggregate, value, key=[], order=["descent"]
        )
    return df.filter(lit(total_docs > 0)).select(
        *histogram.columns,
        *suffix_aggregates,
        lit(total_docs).cast("long").alias("total_docs"),
        lit(total_tokens).cast("long").alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact nearest-rank quantile of ``length`` for each probability (``share``)."""
    probability_array = array(*[lit(Decimal(str(p))) for p in probabilities])
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    cumulative_docs = col("total_docs") - col("longer_docs")
    return (
        histogram.withColumn("share", explode(probability_array))
        .filter((cumulative_docs - col("n_docs") < rank) & (rank <= cumulative_docs))
        .select(col("share").cast("double"), "length")
    )


def context_limit_stats(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Compute truncation statistics per ``context_limit``, by default from 0 to the maximum length.

    - ``n_docs``: documents of exactly that length.
    - ``truncated_docs``: documents that exceed the limit.
    - ``fitting_share``: the fraction of documents within the limit, i.e. its quantile rank.
    - ``truncated_total``: tokens remaining after truncating every document to the limit.
    - ``total_docs`` and ``total_tokens``: corpus totals before truncation.
    """
    length = col("length")
    next_length = col("next_length")
    limit = col("context_limit")
    if limits is None:
        last_limit = coalesce(next_length - 1, length)
        chunk_starts = explode(sequence(length, last_limit, lit(_LIMITS_PER_RUN)))
        histogram = histogram.withColumn("run", chunk_starts)
        row_limits = sequence(
            "run", least(last_limit, col("run") + _LIMITS_PER_RUN - 1)
        )
    else:
        requested_limits = lit(list(limits)).cast("array<long>")
        row_limits = F.filter(
            requested_limits,
            lambda x: (length <= x) & (x < coalesce(next_length, x + 1)),
        )

    longer_docs = col("longer_docs")
    total_docs = col("total_docs")
    dropped_tokens = col("longer_tokens") - limit * longer_docs
    return histogram.withColumn("context_limit", explode(row_limits)).select(
        limit,
        when(limit == length, col("n_docs")).otherwise(0).alias("n_docs"),
        longer_docs.alias("truncated_docs"),
        try_divide(total_docs - longer_docs, total_docs).alias("fitting_share"),
        (col("total_tokens") - dropped_tokens).alias("truncated_total"),
        "total_docs",
        "total_tokens",
    )
