"""Data skew mitigation for cases that adaptive query execution (AQE) does not handle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
)

from stationflow.scratch import Materializer, materialize

# Groups larger than this are never collected into a single array.
MAX_COLLECTED_GROUP_SIZE = 10_000
ROWS_PER_SALT = 1_000


def _lookup(key: Column, keys: Iterable, values: Iterable[int]) -> Column:
    return try_element_at(map_from_arrays(lit(list(keys)), lit(list(values))), key)


def deal_to_tasks(
    rows: DataFrame, group: Column, n_tasks: Mapping[object, int]
) -> DataFrame:
    """Repartition each ``group`` evenly across the number of dedicated partitions in ``n_tasks``."""
    if not n_tasks:
        return rows
    last_partition_id = _lookup(group, n_tasks, accumulate(n_tasks.values())) - 1
    offset = pmod(F.hash(*rows.columns), _lookup(group, n_tasks, n_tasks.values()))
    return rows.repartitionById(sum(n_tasks.values()), last_partition_id - offset)


def aggregate_by_group_size(
    rows: DataFrame,
    members: DataFrame,
    collect_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
    max_collected_size: int = MAX_COLLECTED_GROUP_SIZE,
) -> DataFrame:
    """Aggregate small groups with ``collect_fn`` and large groups with ``distributed_fn``.

    ``distributed_fn`` is the slower equivalent of ``collect_fn``. ``members`` contains only the
    grouping key columns, with one row per group member.
    """
    key = members.columns
    large_groups = (
        members.groupBy(*key).count().filter(col("count") > max_collected_size)
    )
    if large_groups.isEmpty():
        return collect_fn(rows)
    large_groups = materialize(large_groups)
    small_group_rows, large_group_rows = (
        rows.join(large_groups, key, how) for how in ("left_anti", "left_semi")
    )
    return collect_fn(small_group_rows).unionByName(distributed_fn(large_group_rows))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows_per_salt: int = ROWS_PER_SALT,
    how: str = "inner",
    keep: Materializer = materialize,
) -> DataFrame:
    """Inner or left join on ``key``, salting hot keys on the left and replicating them on the right.

    AQE splits skewed joins by input size, so it misses keys whose input is modest but whose
    output, the product of both sides, is huge. ``left`` is read twice.
    """
    key_counts = left.filter(isnotnull(key)).groupBy(key).count()
    salt_counts = key_counts.select(
        key, ceil(col("count") / rows_per_salt).alias("n_salts")
    )
    hot_keys = keep(salt_counts.filter("n_salts > 1"))
    if hot_keys.isEmpty():
        return left.join(right, key, how)

    n_salts = coalesce("n_salts", lit(1))
    row_salt = pmod(F.hash(*left.columns), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_left = (
        left.join(hot_keys, key, "left").withColumn("salt", row_salt).drop("n_salts")
    )
    replicated_right = (
        right.join(hot_keys, key, "left").withColumn("salt", all_salts).drop("n_salts")
    )
    # Repartition both sides so that the work stays distributed even if Spark broadcasts one of them.
    join_keys = [key, "salt"]
    return (
        salted_left.repartition(*join_keys)
        .join(replicated_right.repartition(*join_keys), join_keys, how)
        .drop("salt")
    )
