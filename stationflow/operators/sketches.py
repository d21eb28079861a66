"""Approximate quantiles and distinct counts from mergeable sketches, in one pass and fixed memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from stationflow.functions.instants import HOUR, elapsed, utc_day
from stationflow.functions.numbers import finite_or_null
from stationflow.operators.arrivals import drop_null_keys
from stationflow.operators.temporal import rows_through_current
from stationflow.schemas import MEASURES, READING_KEY

# Keeping the 2**14 smallest hashes gives distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14
# Quantile sketches are randomised, so they are sized for one fifth of the allowed rank error.
_SAFETY_FACTOR = 5


def _build_kll_sketch(value: Column, rank_error: float) -> Column:
    """Aggregate into a KLL sketch. At size k, the rank error is below 3 / k with 99% confidence."""
    return kll_sketch_agg_double(value, math.ceil(_SAFETY_FACTOR * 3 / rank_error))


def _extract_quantiles(**probabilities: float) -> list[Column]:
    return [
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in probabilities.items()
    ]


def estimate_measure_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each measure's finite values across stations."""
    return (
        readings.agg(
            *[
                _build_kll_sketch(finite_or_null(name), rank_error).alias(name)
                for name in MEASURES
            ]
        )
        .unpivot([], list(MEASURES), "measure_name", "sketch")
        .withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .filter("n_values > 0")
        .select(
            "measure_name", "n_values", *_extract_quantiles(p01=0.01, p50=0.5, p99=0.99)
        )
    )


def estimate_arrival_delays(staged: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Estimate per-station quantiles of the delay between observation and arrival, in hours."""
    delay_sketch = _build_kll_sketch(
        elapsed("observed_at", "received_at", HOUR), rank_error
    )
    return (
        drop_null_keys(staged)
        .groupBy("location_id")
        .agg(count("*").alias("n_rows"), delay_sketch.alias("sketch"))
        .select(
            "location_id",
            "n_rows",
            *_extract_quantiles(p50_hours=0.5, p90_hours=0.9, p99_hours=0.99),
        )
    )


def estimate_distinct_growth(staged: DataFrame) -> DataFrame:
    """Estimate distinct observations per arrival day, and cumulative distinct observations and stations.

    The cumulative counts merge daily sketches, so the unpartitioned window has only one row per
    day. Every estimate comes from a union of theta sketches, which depends only on the set of
    values. A HyperLogLog estimate would also depend on their order.
    """
    cumulative_window = rows_through_current(Window.orderBy("received_day"))
    daily_sketch = theta_union("keys", "keys", _SKETCH_BITS)

    def cumulative_distinct_count(sketch: str) -> Column:
        return theta_sketch_estimate(
            theta_union_agg(sketch, _SKETCH_BITS).over(cumulative_window)
        )

    return (
        drop_null_keys(staged)
        .groupBy(utc_day("received_at").alias("received_day"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(xxhash64(*READING_KEY), _SKETCH_BITS).alias("keys"),
            theta_sketch_agg("location_id", _SKETCH_BITS).alias("stations"),
        )
        .select(
            "received_day",
            "n_rows",
            theta_sketch_estimate(daily_sketch).alias("keys_on_day"),
            cumulative_distinct_count("keys").alias("keys_so_far"),
            cumulative_distinct_count("stations").alias("stations_so_far"),
        )
    )
