from __future__ import annotations

import math

import pytest

from stationflow import schemas
from stationflow.jobs.setup import create_store
from stationflow.jobs.staged import insert_new_readings, merge_corrections
from stationflow.operators.skew import MAX_COLLECTED_GROUP_SIZE
from stationflow.plans.loading import queries as loading
from stationflow.plans.storage.queries import audit_constraints
from stationflow.scratch import Scratch
from tests.builders import (
    column,
    list_data_files,
    make_dataframe,
    minute,
    make_reading,
    collect_records,
    make_station,
)
from tests.comparison import assert_same_rows, run_named_sql
from tests.scans import count_rows_read
from tests.shuffles import planned_shuffles, setting

NEXT_DAY = 24 * 60


@pytest.fixture
def stocked(spark, tmp_path):
    existing_rows = [make_reading(0, dd_10=1.0), make_reading(NEXT_DAY, dd_10=math.nan)]
    stations_df = make_dataframe(spark, schemas.LOCATIONS, [make_station(1, 5.0, 52.0)])
    return create_store(
        spark,
        str(tmp_path),
        stations_df,
        make_dataframe(spark, schemas.READINGS, existing_rows),
    )


def staged(spark, *rows):
    numbered_rows = [{"batch_id": 1, "pos": pos, **row} for pos, row in enumerate(rows)]
    return make_dataframe(spark, schemas.STAGED_READINGS, numbered_rows * 2)


def test_rejected_rows_are_quarantined_once_with_reason(spark, stocked):
    staged_df = staged(
        spark,
        make_reading(10, observed_at=None),
        make_reading(10, location_id=None),
        make_reading(10, location_id=99),
        make_reading(10),
        make_reading(0, dd_10=2.0),
    )
    for loaded_at in (minute(100), minute(200)):
        insert_new_readings(stocked, staged_df, loaded_at)
    reasons = column(stocked.refused_rows.read(), "reason", "pos")
    assert reasons == ["null_time", "null_station", "unknown_station"]
    load_times = column(stocked.scan_readings(), "inserted_at", "observed_at")
    assert load_times == [None, minute(100), None]


def test_merge_rewrites_only_changed_partitions(spark, stocked):
    unchanged_partition = f"{stocked.readings.path}/obs_day=2025-02-18"
    files_before = list_data_files(unchanged_partition)
    staged_df = staged(
        spark,
        make_reading(0, dd_10=2.0),
        make_reading(0),
        make_reading(NEXT_DAY, dd_10=math.nan),
    )

    with Scratch(spark) as scratch:
        changes_df = merge_corrections(stocked, staged_df, scratch, minute(5))
        assert column(changes_df, "merge_action") == ["updated"]
        assert merge_corrections(stocked, staged_df, scratch, minute(6)).isEmpty()
    corrected = collect_records(stocked.scan_readings(), "observed_at")[0]
    assert (corrected["dd_10"], corrected["inserted_at"]) == (None, minute(5))
    assert list_data_files(unchanged_partition) == files_before


def test_merge_shuffles_measure_columns_once(spark, stocked):
    staged_df = staged(
        spark,
        make_reading(0, dd_10=2.0),
        make_reading(10, dd_10=3.0),
        make_reading(0, 99, dd_10=4.0),
    )
    with Scratch(spark) as scratch, planned_shuffles(
        spark, broadcast_up_to="1m"
    ) as shuffles:
        changes_df = merge_corrections(stocked, staged_df, scratch)
        assert column(changes_df, "merge_action", "observed_at") == [
            "updated",
            "inserted",
        ]
    assert sum("dd_10" in columns for columns in shuffles) == 1
    assert column(stocked.readings.read_days(["2025-02-17"]), "dd_10") == [2, 3]


def test_merge_keeps_latest_revision_for_skewed_key(spark, stocked):
    revisions = [
        make_reading(0, dd_10=float(n)) for n in range(MAX_COLLECTED_GROUP_SIZE + 1)
    ]
    staged_df = staged(
        spark,
        *revisions,
        make_reading(10, dd_10=5.0),
        make_reading(NEXT_DAY, dd_10=6.0),
    )
    with Scratch(spark) as scratch:
        changes_df = merge_corrections(stocked, staged_df, scratch)
        assert column(changes_df, "merge_action", "observed_at") == [
            "updated",
            "inserted",
            "updated",
        ]
    assert column(stocked.scan_readings(), "dd_10", "observed_at") == [
        MAX_COLLECTED_GROUP_SIZE,
        5,
        6,
    ]


def test_merge_with_many_range_partitions_matches_reference_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("stationflow.jobs.staged._MOST_ROWS_PER_TASK", 200)
    merged_df = loading.merge_corrections(spark, awkward_dir)
    assert_same_rows(merged_df, run_named_sql("merge_corrections", awkward_dir))


def test_merge_scans_staged_rows_once_to_plan_and_once_to_merge(spark, stocked):
    n_rows = 3000
    with Scratch(spark) as scratch:
        staged_df = scratch.keep(
            staged(spark, *[make_reading(0, dd_10=2.0)] * (n_rows // 2))
        )
        n_read = count_rows_read(
            spark, lambda: merge_corrections(stocked, staged_df, scratch)
        )
    assert 2 * n_rows <= n_read < 3 * n_rows
    assert column(stocked.readings.read_days(["2025-02-17"]), "dd_10") == [2]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [make_reading(0, None), make_reading(0, observed_at=None)],
        [make_reading(0, 99)],
    ],
)
def test_merge_without_valid_rows_is_noop(spark, stocked, rows):
    files_before = list_data_files(stocked.readings.path)
    with Scratch(spark) as scratch:
        assert merge_corrections(stocked, staged(spark, *rows), scratch).isEmpty()
    assert list_data_files(stocked.readings.path) == files_before


def test_unchanged_row_inserted_at_merge_timestamp_is_marked_kept(
    spark, tmp_path, monkeypatch
):
    now = minute(500)
    monkeypatch.setattr(loading, "utc_now", lambda: now)
    existing_rows = [
        make_reading(0, inserted_at=now),
        make_reading(10),
        make_reading(20, inserted_at=now),
    ]
    tables = {
        "locations": make_dataframe(
            spark, schemas.LOCATIONS, [make_station(1, 5.0, 52.0)]
        ),
        "readings": make_dataframe(spark, schemas.READINGS, existing_rows),
        "staged_readings": staged(
            spark, make_reading(10), make_reading(20, dd_10=1.0), make_reading(30)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    merged_df = loading.merge_corrections(spark, str(tmp_path))
    assert column(merged_df, "merge_action", "observed_at") == [
        "kept",
        "kept",
        "updated",
        "inserted",
    ]


@pytest.mark.parametrize(
    ("own", "while_writing"), [("1g", str(16 * 2**20)), ("1m", "1m")]
)
def test_max_partition_bytes_is_capped_only_while_writing(
    spark, store, own, while_writing
):
    key = "spark.sql.files.maxPartitionBytes"
    assert spark.conf.get(key, None) is None
    with setting(spark, key, own):
        with store.writing():
            assert spark.conf.get(key) == while_writing
        assert spark.conf.get(key) == own


def test_audit_counts_each_violation_type(spark, tmp_path):
    stations = [
        make_station(1, 5.0, 52.0),
        make_station(1, 6.0, None),
        make_station(2, 5.0, 52.0),
    ]
    readings = [
        make_reading(0),
        make_reading(0),
        make_reading(0, location_id=9),
        make_reading(0, observed_at=None),
    ]
    make_dataframe(spark, schemas.LOCATIONS, stations).write.parquet(
        f"{tmp_path}/locations.parquet"
    )
    make_dataframe(spark, schemas.READINGS, readings).write.parquet(
        f"{tmp_path}/readings.parquet"
    )
    assert column(audit_constraints(spark, str(tmp_path)), "n_violations") == [1] * 6
