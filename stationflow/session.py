"""Spark session configuration that the library relies on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # INT96, Spark's default, has no min/max statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Accept JSON objects with duplicate keys and use the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split partitions skewed by a hot station key, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use every core for small shuffles, since their rows often fan out or produce many files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording Python call sites makes building a column expression several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load overflows the default codegen cache, and every micro-batch needs the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Sorting readings takes about twenty times their Parquet size in memory.
_SORTABLE_SPLIT_BYTES = 16 * 2**20


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` to ``spark`` without overriding values that are already set."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file split size so that each task can sort its input in memory."""
    original_value = spark.conf.get(_SPLIT_SETTING, None)
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    if original_value and parse_bytes(original_value) <= _SORTABLE_SPLIT_BYTES:
        yield
        return
    spark.conf.set(_SPLIT_SETTING, _SORTABLE_SPLIT_BYTES)
    try:
        yield
    finally:
        if original_value:
            spark.conf.set(_SPLIT_SETTING, original_value)
        else:
            spark.conf.unset(_SPLIT_SETTING)


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the library's defaults."""
    options = {**STARTUP_DEFAULTS, **(settings or {})}
    builder = SparkSession.builder.appName("stationflow").config(map=options)
    return apply_defaults(builder.getOrCreate())
