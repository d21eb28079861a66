"""Shard documents using vector bin packing to balance bytes, tokens and rows together.

Groups of identical texts are assigned largest first, each to the shard whose remaining capacity has
the highest dot product with the group's load (Panigrahy et al., "Heuristics for Vector Bin
Packing"). The algorithm is sequential, so groups are hashed into buckets of bounded size (the
``lane`` column). Each bucket fills its own slice of every shard, and balanced slices add up to
balanced shards. The few groups too heavy for a slice are assigned first, against the full shard
capacity.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    greatest,
    isnull,
    length,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from stationflow.llm.batches import prepare_workers, utf8
from stationflow.llm.carried import pack_passthrough, unpack_passthrough
from stationflow.llm.lookup import salted_lookup
from stationflow.operators.ordered import (
    SUM_AGGREGATE,
    assign_range_blocks,
    with_preceding_aggregate,
)
from stationflow.scratch import Scratch, materialize

# A document's stored size includes its ID as well as its text.
ID_BYTES = 8

_LOAD_COLUMNS = ("size", "n_tokens", "n_rows")
# Bytes take priority when the three load metrics cannot all be balanced.
_LOAD_WEIGHTS = np.array([256.0, 16.0, 1.0])
_GROUPS_PER_SLICE = 128
_PARTS_PER_SHARD = 16
_MAX_HEAVY_GROUPS = 100_000
_PLACEMENT_SCHEMA = "group long, n_rows long, shard int"


def with_load_metrics(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """Add the columns required by ``assign_shards``: ``size``, ``n_tokens`` and ``group``.

    ``size`` is the text's UTF-8 byte length plus 8, and ``group`` is a hash of the text. Null texts
    have size 8 and are grouped with empty texts.
    """
    text = utf8("text")
    size = length(text).cast("long") + ID_BYTES
    return docs.withColumns(
        {"size": size, "n_tokens": n_tokens, "group": xxhash64(text)}
    )


def place_by_dot_product(
    loads: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each row of ``loads`` to a bin; return the assignments and remaining capacities.

    Equal loads are assigned in input order, and ties between bins go to the lowest index.
    """
    weighted_loads = loads * _LOAD_WEIGHTS
    residual = capacity.copy()
    bins = np.empty(len(loads), np.int32)
    for item_idx in np.argsort(-weighted_loads.sum(axis=1), kind="stable"):
        bins[item_idx] = best_bin = (residual @ weighted_loads[item_idx]).argmax()
        residual[best_bin] -= loads[item_idx]
    return bins, residual


def _normalised_loads(groups: pa.Table, full_shard: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([groups[name].to_numpy() for name in _LOAD_COLUMNS])
        / full_shard
    )


def _build_placement_table(groups: pa.Table, shards: np.ndarray) -> pa.Table:
    return groups.select(["group", "n_rows"]).append_column(
        "shard", pa.array(shards, pa.int32())
    )


def _place_bucket(
    groups: pa.Table, full_shard: np.ndarray, room: np.ndarray
) -> pa.Table:
    """Distribute one bucket across shards in proportion to their remaining capacity (``room``)."""
    groups = groups.sort_by("group")
    loads = _normalised_loads(groups, full_shard)
    # Rotate the tie-breaking order per bucket so that no shard gets every bucket's largest group.
    shards = np.roll(np.arange(len(room)), groups["lane"][0].as_py())
    bins, _ = place_by_dot_product(
        loads, room[shards] / room.sum(axis=0) * loads.sum(axis=0)
    )
    return _build_placement_table(groups, shards[bins])


def _shard_fill_ratio(full_shard: np.ndarray) -> Column:
    """Return a group's highest ratio of load to shard capacity across the three load metrics."""
    return greatest(
        *[
            col(name) / capacity
            for name, capacity in zip(_LOAD_COLUMNS, full_shard.tolist())
        ]
    )


def _place_groups(
    groups_df: DataFrame, full_shard: np.ndarray, n_shards: int
) -> DataFrame:
    n_buckets = max(1, math.ceil(groups_df.count() / (_GROUPS_PER_SLICE * n_shards)))
    # Fill ratios sum to at most 3 * n_shards, which bounds the number of heavy groups.
    heavy_threshold = max(
        1 / (4 * n_buckets), len(_LOAD_COLUMNS) * n_shards / _MAX_HEAVY_GROUPS
    )
    is_heavy = _shard_fill_ratio(full_shard) > heavy_threshold

    heavy_groups = groups_df.filter(is_heavy).toArrow().sort_by("group")
    initial_capacity = np.ones((n_shards, len(_LOAD_COLUMNS)))
    shards, residual = place_by_dot_product(
        _normalised_loads(heavy_groups, full_shard), initial_capacity
    )
    place_bucket = partial(
        _place_bucket, full_shard=full_shard, room=residual.clip(min=1e-12)
    )
    return (
        groups_df.filter(~is_heavy)
        .withColumn("lane", pmod(F.hash("group"), n_buckets))
        .groupBy("lane")
        .applyInArrow(lambda bucket: place_bucket(bucket), _PLACEMENT_SCHEMA)
        .union(
            groups_df.sparkSession.createDataFrame(
                _build_placement_table(heavy_groups, shards), _PLACEMENT_SCHEMA
            )
        )
    )


def _group_loads(df: DataFrame) -> DataFrame:
    return df.groupBy("group").agg(*[F.sum(name).alias(name) for name in _LOAD_COLUMNS])


def _split_oversized(
    df: DataFrame, full_shard: np.ndarray, scratch: Scratch
) -> DataFrame:
    """Split groups that exceed shard capacity by salting the group key.

    There are fewer than ``3 * n_shards`` such groups.
    """
    fill_ratio = _shard_fill_ratio(full_shard)
    n_parts = ceil(_PARTS_PER_SHARD * fill_ratio).alias("n_parts")
    oversized_df = _group_loads(df).filter(fill_ratio > 1).select("group", n_parts)
    salted_key = xxhash64("group", pmod(F.hash("doc_id"), "n_parts"))
    return (
        df.join(broadcast(scratch.keep(oversized_df)), "group", "left")
        .withColumn(
            "group", when(isnull("n_parts"), col("group")).otherwise(salted_key)
        )
        .drop("n_parts")
    )


def assign_shards(metrics_df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row number within a shard by ``doc_id``), both zero-based.

    ``metrics_df`` is the output of ``with_load_metrics``; drop the text first if it is not needed
    in the result. A group stays in one shard unless it exceeds the per-shard average of bytes,
    tokens or rows, in which case it is split by ``doc_id``. Every row, including duplicates, gets
    its own slot, and null IDs sort first. With fewer groups than shards, some shards stay empty.
    The result does not depend on how the input is partitioned.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_workers(metrics_df.sparkSession)
    input_cols = [
        zeroifnull(name).cast("long").alias(name)
        for name in ("group", *_LOAD_COLUMNS[:2])
    ]
    with Scratch(metrics_df.sparkSession) as scratch:
        df = scratch.keep(
            pack_passthrough(metrics_df, "doc_id", *input_cols, lit(1).alias("n_rows"))
        )
        totals = df.agg(*map(F.sum, _LOAD_COLUMNS)).first()
        full_shard = np.array([total or 1 for total in totals]) / n_shards

        df = _split_oversized(df, full_shard, scratch)
        placements_df = scratch.keep(
            _place_groups(scratch.keep(_group_loads(df)), full_shard, n_shards)
        )
        sharded_df = salted_lookup(
            df.drop(*_LOAD_COLUMNS), placements_df, "group", "n_rows", deal_by="doc_id"
        )
        blocks_df = materialize(
            assign_range_blocks(sharded_df.drop("group", "n_rows"), "shard", "doc_id")
        )
    numbered_df = with_preceding_aggregate(
        blocks_df, "slot", SUM_AGGREGATE, lit(1), key=["shard"], order=["doc_id"]
    )
    return unpack_passthrough(numbered_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with rows sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
