"""Compare approximate quantiles and distinct counts with exact values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stationflow.operators.sketches import estimate_distinct_growth
from stationflow.plans.staging.queries import (
    approx_arrival_delay,
    approx_distinct_growth,
)
from stationflow.plans.weather.queries import approx_measure_quantiles
from stationflow.sources.inputs import InputTables
from tests.builders import MIDNIGHT, collect_records
from tests.comparison import assert_same_rows, run_named_sql_as_dict, run_named_sql


def assert_quantiles(quantiles_df, values_by_key, probabilities, rank_error):
    rows = quantiles_df.collect()
    assert sorted(row[0] for row in rows) == sorted(values_by_key)
    for key, n, *estimates in rows:
        values = np.array(values_by_key[key])
        assert n == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + rank_error) * n + 1
            assert (values <= estimate).sum() >= (probability - rank_error) * n - 1


def test_measure_quantiles_are_within_rank_error(spark, data_dir):
    values = run_named_sql_as_dict("finite_values_per_measure", data_dir)
    quantiles_df = approx_measure_quantiles(spark, data_dir)
    assert_quantiles(quantiles_df, values, (0.01, 0.5, 0.99), 0.001)


def test_arrival_delay_quantiles_are_within_rank_error(spark, data_dir):
    delays = run_named_sql_as_dict("delays_per_station", data_dir)
    quantiles_df = approx_arrival_delay(spark, data_dir)
    assert_quantiles(quantiles_df, delays, (0.5, 0.9, 0.99), 0.005)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_named_sql("exact_distinct_growth", data_dir).sort_by(
        "received_day"
    )
    estimates = collect_records(approx_distinct_growth(spark, data_dir), "received_day")
    for estimate, expected in zip(estimates, exact_counts.to_pylist(), strict=True):
        assert all(
            estimate[name] == expected[name] for name in ("received_day", "n_rows")
        )
        for name in ("keys_on_day", "keys_so_far", "stations_so_far"):
            assert abs(estimate[name] - expected[name]) <= max(2, 0.05 * expected[name])


@pytest.mark.parametrize("in_one_day", [False, True])
def test_distinct_counts_ignore_duplicates_and_row_order(spark, sample_dir, in_one_day):
    staged_df = InputTables(spark, sample_dir).staged_readings()
    if in_one_day:
        staged_df = staged_df.withColumn("received_at", lit(MIDNIGHT))
    duplicated_df = staged_df.union(staged_df).repartition(7)
    assert_same_rows(
        *[
            estimate_distinct_growth(df).drop("n_rows")
            for df in (duplicated_df, staged_df)
        ]
    )
