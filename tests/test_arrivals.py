from __future__ import annotations

import math

import pytest

from stationflow import schemas
from stationflow.operators.arrivals import find_dropped_corrections
from stationflow.operators.skew import MAX_COLLECTED_GROUP_SIZE
from stationflow.scratch import materialize
from tests.builders import make_dataframe, make_reading
from tests.shuffles import planned_shuffles


def run_dropped_corrections(spark, incoming, stored):
    """Find dropped corrections, staging each incoming row twice to simulate a resent batch."""
    staged_rows = [
        {"batch_id": 1, "pos": pos, **row} for pos, row in enumerate(incoming)
    ]
    staged_df = make_dataframe(spark, schemas.STAGED_READINGS, staged_rows * 2)
    return find_dropped_corrections(
        staged_df, make_dataframe(spark, schemas.READINGS, stored)
    )


def test_values_are_shuffled_once(spark):
    with planned_shuffles(spark) as shuffles:
        dropped = materialize(
            run_dropped_corrections(
                spark, [make_reading(0, dd_10=2.0)], [make_reading(0, dd_10=1.0)]
            )
        )
    assert dropped.select("kept_value", "offered_value").collect() == [(1, 2)]
    assert (
        sum(not columns <= {"day", "location_id", "count"} for columns in shuffles) == 1
    )


@pytest.mark.parametrize(
    "n_more", [0, MAX_COLLECTED_GROUP_SIZE], ids=["quiet", "crowded"]
)
def test_edge_case_results_match_with_and_without_skew(spark, n_more):
    stored = [
        make_reading(0, dd_10=math.nan),
        make_reading(10, dd_10=1.0),
        make_reading(10, dd_10=9.0),
        make_reading(0, None, dd_10=1.0),
    ]
    incoming = [
        make_reading(0, dd_10=2.0),
        make_reading(0, dd_10=math.inf),
        make_reading(10, dd_10=3.0),
        make_reading(10),
        make_reading(20),
        make_reading(20, dd_10=4.0),
        make_reading(0, 2, dd_10=5.0),
        make_reading(0, 2, dd_10=6.0),
        make_reading(0, None, dd_10=7.0),
        make_reading(0, observed_at=None, dd_10=7.0),
        make_reading(0, observed_at=None, dd_10=8.0),
        *[make_reading(10, dd_10=1.0)] * n_more,
    ]
    dropped = run_dropped_corrections(spark, incoming, stored).selectExpr(
        "pos", "string(kept_value)", "offered_value"
    )
    assert sorted(dropped.collect()) == [
        (0, "NaN", 2),
        (2, "1.0", 3),
        (5, None, 4),
        (7, "5.0", 6),
    ]


def test_hot_key_corrections_are_distributed_across_tasks(spark):
    incoming = [
        make_reading(0, dd_10=float(n)) for n in range(MAX_COLLECTED_GROUP_SIZE + 1)
    ]
    dropped = materialize(run_dropped_corrections(spark, incoming, []))
    rows_per_file = [
        n for _, n in dropped.groupBy("_metadata.file_name").count().collect()
    ]
    assert (
        sum(rows_per_file) == MAX_COLLECTED_GROUP_SIZE
        and max(rows_per_file) < MAX_COLLECTED_GROUP_SIZE / 4
    )


def test_nothing_is_dropped_if_nothing_is_staged(spark):
    assert run_dropped_corrections(spark, [], [make_reading(0, dd_10=1.0)]).isEmpty()
