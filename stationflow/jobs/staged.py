"""Load flat, staged rows into the readings table.

Both jobs deduplicate hot keys before joining to stations. After a join on station, Spark would
reuse that partitioning and skip the map-side aggregation that mitigates the skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    first,
    floor,
    isnotnull,
    last,
    lit,
    pmod,
    row_number,
    unix_date,
    when,
    xxhash64,
)

from stationflow.functions.instants import hour_start, utc_day
from stationflow.operators.arrivals import drop_null_keys
from stationflow.operators.constraints import (
    filter_known_stations,
    with_rejection_reason,
)
from stationflow.operators.ordered import keep_first_per_key
from stationflow.operators.skew import MAX_COLLECTED_GROUP_SIZE
from stationflow.parallel import run_concurrently
from stationflow.schemas import ARRIVAL_ORDER, MEASURES, READING_KEY
from stationflow.scratch import Scratch
from stationflow.sources.store import Store
from stationflow.spans import utc, utc_now

_STATION_DAY = ["day", "location_id"]
# Merge tasks should be large enough to avoid small files and small enough to sort in memory.
_MIN_ROWS_PER_TASK = 50_000
_MOST_ROWS_PER_TASK = 1_000_000


def _load_time(loaded_at: Column | datetime | None) -> Column:
    return (
        loaded_at if isinstance(loaded_at, Column) else lit(utc(loaded_at or utc_now()))
    )


def insert_new_readings(
    store: Store, staged: DataFrame, loaded_at: Column | datetime | None = None
) -> None:
    """Append the first staged row for each new key. Existing rows are never updated.

    Rows without a timestamp or a known station are quarantined once, with a rejection reason.
    Inserted rows have ``inserted_at`` set to ``loaded_at``, which defaults to the current time.
    """

    def quarantine() -> None:
        rejected = with_rejection_reason(staged, store.stations.read()).filter(
            isnotnull("reason")
        )
        store.refused_rows.append_unseen(rejected.distinct())

    def insert() -> None:
        deduplicated = keep_first_per_key(
            drop_null_keys(staged), READING_KEY, ARRIVAL_ORDER
        )
        new_rows = store.readings.unseen(
            deduplicated, store.readings.partitions_of(staged)
        )
        valid_rows = filter_known_stations(new_rows, store.stations.read())
        store.readings.append(
            valid_rows.withColumn("inserted_at", _load_time(loaded_at))
        )

    with store.writing():
        run_concurrently(store.spark, quarantine, insert)


def _latest_first() -> list[Column]:
    return [desc(name) for name in ARRIVAL_ORDER]


def _get_merge_candidates(
    df: DataFrame, staged_stats: DataFrame, stations: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the staged rows for known stations, with hot keys deduplicated.

    Only rows from skewed station-days are shuffled. The joins use the skewed station-days and the
    unknown stations, which are small enough to broadcast even when the station table is not.
    """
    skewed = staged_stats.filter(col("count") > MAX_COLLECTED_GROUP_SIZE)
    if not skewed.isEmpty():
        skewed = scratch.keep(skewed)
        regular, hot = (
            df.join(skewed, _STATION_DAY, how) for how in ("left_anti", "left_semi")
        )
        df = regular.unionByName(keep_first_per_key(hot, READING_KEY, _latest_first()))
    unknown_stations = (
        staged_stats.select("location_id")
        .distinct()
        .join(stations, "location_id", "left_anti")
    )
    return df.join(scratch.keep(unknown_stations), "location_id", "left_anti")


def _count_rows_per_day(stored: DataFrame, staged_stats: DataFrame) -> dict[int, int]:
    """Count stored and staged rows per day, keyed and sorted by days since the Unix epoch."""
    stored_counts = stored.select(
        utc_day("observed_at").alias("day"), lit(1).alias("count")
    )
    all_counts = stored_counts.union(staged_stats.select("day", "count"))
    return dict(sorted(all_counts.groupBy(unix_date("day")).sum("count").collect()))


def _repartition_evenly(df: DataFrame, day_counts: Mapping[int, int]) -> DataFrame:
    """Repartition ``df`` into evenly sized, day-ordered partitions by an added ``task`` column.

    Small days share a task and large ones are split by station-hour. Range partitioning would do
    the same, but Spark needs an extra scan to sample the range boundaries.
    """
    spark = df.sparkSession
    sizes = list(day_counts.values())
    n_rows = sum(sizes)
    parallelism = spark.sparkContext.defaultParallelism
    rows_per_task = min(
        max(n_rows // parallelism + 1, _MIN_ROWS_PER_TASK), _MOST_ROWS_PER_TASK
    )
    n_tasks = n_rows // rows_per_task + 1
    day_ranges = pa.table(
        {"day": list(day_counts), "size": sizes, "end": list(accumulate(sizes))}
    )
    days = spark.createDataFrame(day_ranges, "day int, size bigint, end bigint")
    offset = (
        days.end
        - 1
        - pmod(xxhash64("location_id", hour_start("observed_at")), days.size)
    )
    task_id = floor(offset / (n_rows // n_tasks + 1)).cast("int").alias("task")
    return (
        df.join(broadcast(days), unix_date(utc_day("observed_at")) == days.day, "left")
        .select(*df.columns, task_id)
        .repartitionById(n_tasks, "task")
    )


def _apply_upserts(
    stored: DataFrame,
    candidates: DataFrame,
    load_time: Column,
    day_counts: Mapping[int, int],
) -> DataFrame:
    """Upsert ``candidates`` into ``stored`` and return all rows with ``day`` and ``merge_action``.

    A single shuffle co-locates the versions of each key and also produces the table's file
    layout: evenly sized partitions of consecutive days.
    """
    is_stored = col("is_stored")
    latest = col("latest")
    target = stored.withColumn("is_stored", lit(True))
    source = candidates.select(*READING_KEY, *ARRIVAL_ORDER, *MEASURES)
    source = source.withColumn("is_stored", lit(False))
    key_window = Window.partitionBy(*READING_KEY, "task").orderBy(
        is_stored, *_latest_first()
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "latest": array(*[first(name).over(full_window) for name in MEASURES]),
        "was_staged": ~first(is_stored).over(full_window),
        "was_stored": last(is_stored).over(full_window),
        "rank": row_number().over(key_window),
    }
    action = (
        when(~is_stored, "inserted")
        .when(col("was_staged") & ~latest.eqNullSafe(array(*MEASURES)), "updated")
        .otherwise("kept")
    )

    def update_if_changed(name: str, value: Column) -> Column:
        return (
            when(col("merge_action") == "kept", col(name)).otherwise(value).alias(name)
        )

    return (
        _repartition_evenly(
            target.unionByName(source, allowMissingColumns=True), day_counts
        )
        .withColumns(window_cols)
        .filter("is_stored OR (rank = 1 AND NOT was_stored)")
        .withColumn("merge_action", action)
        .select(
            utc_day("observed_at").alias("day"),
            *READING_KEY,
            *[
                update_if_changed(name, latest[index])
                for index, name in enumerate(MEASURES)
            ],
            update_if_changed("inserted_at", load_time),
            "merge_action",
        )
    )


def merge_corrections(
    store: Store, staged: DataFrame, scratch: Scratch, loaded_at: datetime | None = None
) -> DataFrame:
    """Upsert the latest staged row for each key into the readings table.

    Only days that actually change are rewritten. Returns the changed rows, materialized in
    ``scratch``, with their ``merge_action``: ``inserted`` or ``updated``.
    """
    table = store.readings
    df = drop_null_keys(staged).withColumn("day", utc_day("observed_at"))
    aggregates = count("*").alias("count"), F.min("observed_at").alias("observed_at")
    with store.writing():
        # Compute all the staged-row statistics needed to plan the merge in a single pass.
        staged_stats = scratch.keep(df.groupBy(_STATION_DAY).agg(*aggregates))
        stored = table.read_partitions(table.partitions_of(staged_stats))
        candidates = _get_merge_candidates(
            df, staged_stats, store.stations.read(), scratch
        )
        day_counts = _count_rows_per_day(stored, staged_stats)
        merged = scratch.keep(
            _apply_upserts(stored, candidates, _load_time(loaded_at), day_counts)
        )
        changes = merged.filter(col("merge_action") != "kept").drop("day")
        if changed_days := table.partitions_of(changes):
            table.rewrite(
                merged.filter(col("day").isin(changed_days)), layout=lambda df: df
            )
    return changes
