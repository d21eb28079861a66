"""Deduplication and diagnostics for duplicate, corrected and out-of-order staged rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    isnotnull,
    lit,
    shiftright,
    struct,
    unix_micros,
    zeroifnull,
)

from stationflow.functions.instants import hour_bucket, to_micros, utc_day
from stationflow.functions.numbers import is_finite
from stationflow.functions.reshape import stack_rows
from stationflow.operators.ordered import (
    MAX_AGGREGATE,
    assign_range_blocks,
    with_preceding_aggregate,
)
from stationflow.operators.skew import MAX_COLLECTED_GROUP_SIZE
from stationflow.operators.temporal import rows_through_current
from stationflow.schemas import ARRIVAL_ORDER, MEASURES, READING_KEY, STATION_HOUR
from stationflow.scratch import materialize

# Batches are sorted in chunks of 2**16 positions to spread a large batch across tasks.
_STRETCH_BITS = 16
# The comparison adds one partition per this many staged rows to spark.sql.shuffle.partitions.
_STAGED_ROWS_PER_TASK = 250_000
_STATION_DAY = ["day", "location_id"]
_KEPT_COLUMNS = {name: f"kept_{name}" for name in MEASURES}


def drop_null_keys(staged: DataFrame) -> DataFrame:
    """Drop staged rows with a null station ID or timestamp."""
    return staged.filter(isnotnull("location_id") & isnotnull("observed_at"))


def deduplicate_by_arrival(staged: DataFrame) -> DataFrame:
    """Return the first row to arrive per station and timestamp, with the key's row count."""
    # Rows tied in arrival order are identical, so the measures never act as a tiebreaker.
    first_row = F.min(struct(*ARRIVAL_ORDER, *MEASURES))
    return (
        drop_null_keys(staged)
        .groupBy(*READING_KEY)
        .agg(first_row.alias("first"), count("*").alias("n_offered"))
        .select("observed_at", "location_id", "first.*", "n_offered")
    )


def _attach_first_by_window(df: DataFrame, n_tasks: int) -> DataFrame:
    """Add the measures of each key's first row. Uses one shuffle, but cannot split a hot key."""
    arrival_window = Window.partitionBy(*STATION_HOUR, "observed_at").orderBy(
        *ARRIVAL_ORDER, *MEASURES
    )
    first_values = {
        alias: first(name).over(rows_through_current(arrival_window))
        for name, alias in _KEPT_COLUMNS.items()
    }
    # Rows of a station-hour are similar, so colocating them improves shuffle compression.
    return df.repartition(n_tasks, *STATION_HOUR).withColumns(first_values)


def _attach_first_by_join(df: DataFrame, n_tasks: int) -> DataFrame:
    """Add the measures of each key's first row, dropping keys with a single row.

    Handles hot keys at the cost of several shuffles.
    """
    first_rows = (
        deduplicate_by_arrival(df)
        .filter("n_offered > 1")
        .select(*READING_KEY, *MEASURES)
    )
    # Materialize the first rows so the join reads a plain scan, which lets Spark split a hot key.
    joined = df.join(
        materialize(first_rows.withColumnsRenamed(_KEPT_COLUMNS)), READING_KEY
    )
    # Repartition before unpivoting so that deduplicating the cells needs no further shuffle.
    return joined.repartition(n_tasks, *READING_KEY, *ARRIVAL_ORDER)


def _find_differing_cells(df: DataFrame) -> DataFrame:
    """Return the distinct finite staged cells that differ from their key's first row.

    ``hour_bucket`` is retained until after deduplication to avoid an extra shuffle.
    """
    column_pairs = {name: (alias, name) for name, alias in _KEPT_COLUMNS.items()}
    cells = stack_rows(column_pairs, "measure_name", "kept_value", "offered_value")
    staged_value = col("offered_value")
    return (
        df.filter(
            col("is_staged") & (array(*MEASURES) != array(*_KEPT_COLUMNS.values()))
        )
        .select(*ARRIVAL_ORDER, *READING_KEY, "hour_bucket", cells)
        .filter(is_finite(staged_value) & ~staged_value.eqNullSafe(col("kept_value")))
        .distinct()
        .select(
            *ARRIVAL_ORDER, "measure_name", *READING_KEY, "kept_value", "offered_value"
        )
    )


def find_dropped_corrections(staged: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the finite staged values that differ from the row kept by first-write-wins loading.

    Rows are shuffled once, except for station-days large enough to contain a hot key.
    """
    columns = [
        utc_day("observed_at").alias("day"),
        hour_bucket(),
        *READING_KEY,
        *MEASURES,
    ]
    staged = drop_null_keys(staged).select(
        *columns, *ARRIVAL_ORDER, lit(True).alias("is_staged")
    )
    stored = drop_null_keys(readings).select(*columns, lit(False).alias("is_staged"))
    # Stored rows take precedence because their arrival position is null and nulls sort first.
    combined = staged.unionByName(stored, allowMissingColumns=True)

    daily_counts = materialize(staged.groupBy(_STATION_DAY).count())
    is_skewed = col("count") > MAX_COLLECTED_GROUP_SIZE
    n_staged, n_skewed = daily_counts.agg(
        zeroifnull(F.sum("count")), count_if(is_skewed)
    ).first()
    n_tasks = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks += n_staged // _STAGED_ROWS_PER_TASK
    if not n_skewed:
        return _find_differing_cells(_attach_first_by_window(combined, n_tasks))
    skewed_keys = materialize(daily_counts.filter(is_skewed))
    non_skewed_rows = _attach_first_by_window(
        combined.join(skewed_keys, _STATION_DAY, "left_anti"), n_tasks
    )
    skewed_rows = _attach_first_by_join(
        materialize(combined.join(skewed_keys, _STATION_DAY, "left_semi")), n_tasks
    )
    return _find_differing_cells(non_skewed_rows).union(
        _find_differing_cells(skewed_rows)
    )


def out_of_order_arrivals(staged: DataFrame) -> DataFrame:
    """Count each station's rows that arrived after a newer observation, and report the maximum lag.

    Rows are sorted only within their chunk of a batch (``stretch``). The latest timestamp of all
    preceding chunks comes from a running maximum over one summary row per chunk.
    """
    order_cols = ["batch_id", "stretch"]
    chunk_key = ["location_id", *order_cols]
    rows = drop_null_keys(staged).select(
        *READING_KEY, *ARRIVAL_ORDER, shiftright("pos", _STRETCH_BITS).alias("stretch")
    )
    summaries = rows.groupBy(*chunk_key).agg(F.max("observed_at").alias("newest"))
    blocks = materialize(assign_range_blocks(summaries, *chunk_key))
    preceding_max = with_preceding_aggregate(
        blocks, "before", MAX_AGGREGATE, col("newest"), ["location_id"], order_cols
    )

    running_window = rows_through_current(Window.partitionBy(*chunk_key).orderBy("pos"))
    running_max = greatest("before", F.max("observed_at").over(running_window))
    lag = col("lag")
    return (
        rows.distinct()
        .join(preceding_max, chunk_key)
        .withColumn("lag", unix_micros(running_max) - unix_micros("observed_at"))
        .groupBy("location_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(lag > 0).alias("n_behind"),
            count_if(lag > to_micros(timedelta(hours=12))).alias("n_over_12h"),
            expr("max(lag) DIV 1000000").alias("max_lag_seconds"),
        )
    )
