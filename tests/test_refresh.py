from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from stationflow import schemas
from stationflow.jobs.refresh import (
    refresh_changed,
    refresh_changed_days,
    refresh_load,
    refresh_trailing,
    refresh_window,
    replay_manual_refreshes,
)
from stationflow.operators.rollup import hourly_averages
from stationflow.sources.ledger import RefreshLedger
from stationflow.sources.tables import DayPartitionedTable
from stationflow.spans import ALL_TIME, Span, subtract_months, utc
from tests.builders import column, list_data_files, make_dataframe, minute, make_reading
from tests.comparison import assert_same_rows
from tests.scans import count_rows_read
from tests.shuffles import planned_shuffles


def add(store, *rows):
    store.readings.append(make_dataframe(store.spark, schemas.READINGS, rows))


def get_hourly_directions(store):
    return column(store.scan_hourly(), "dd_10", "hour_bucket")


def get_ledger_path(store):
    return Path(store.hourly.path, "_refreshes", "ledger.parquet")


@pytest.fixture
def two_hours(store):
    add(
        store,
        make_reading(0, dd_10=350.0),
        make_reading(50, dd_10=10.0),
        make_reading(60, dd_10=90.0),
    )
    return store


def test_refresh_window_skips_partial_hours(two_hours):
    refresh_window(two_hours, Span(minute(30), minute(120)))
    assert get_hourly_directions(two_hours) == [90]


@pytest.mark.parametrize("bounds", [(10, 65), (60, 60), (120, 0)])
def test_rejects_window_without_a_full_hour(store, bounds):
    with pytest.raises(ValueError, match="no whole hour"):
        refresh_window(store, Span(*map(minute, bounds)))


def test_hourly_aggregates_stay_stale_until_refreshed(two_hours):
    refresh_window(two_hours, ALL_TIME)
    add(two_hours, make_reading(10, dd_10=0.0), make_reading(70, dd_10=110.0))
    assert get_hourly_directions(two_hours) == [180, 90]
    refresh_window(two_hours, Span(minute(60), minute(120)))
    assert get_hourly_directions(two_hours) == [180, 100]


@pytest.mark.parametrize(
    ("at", "expected"), [("2025-02-17T13:30", [180]), ("2025-03-17T00:30", [90])]
)
def test_trailing_refresh_skips_last_twelve_hours_and_data_older_than_a_month(
    two_hours, at, expected
):
    for _ in range(2):
        refresh_trailing(two_hours, utc(at))
    assert get_hourly_directions(two_hours) == expected


def test_subtract_months_uses_calendar_months():
    assert subtract_months(utc("2025-03-31T06:00"), 1) == utc("2025-02-28T06:00")
    assert subtract_months(utc("2025-01-15"), 1) == utc("2024-12-15")


@pytest.mark.parametrize("refresh", [refresh_changed, refresh_changed_days])
def test_refresh_detects_late_rows_and_corrections(spark, two_hours, refresh):
    add(two_hours, make_reading(24 * 60, dd_10=5.0))
    refresh_window(two_hours, ALL_TIME)
    unchanged_partition = f"{two_hours.hourly.path}/obs_day=2025-02-18"
    files_before = list_data_files(unchanged_partition)

    add(two_hours, make_reading(10, dd_10=0.0))
    corrected = make_reading(60, dd_10=91.0, inserted_at=minute(999))
    two_hours.readings.upsert(make_dataframe(spark, schemas.READINGS, [corrected]))
    assert refresh(two_hours, ALL_TIME) == ["2025-02-17"]
    assert refresh(two_hours, ALL_TIME) == []
    assert_same_rows(
        two_hours.scan_hourly(), hourly_averages(two_hours.scan_readings())
    )
    assert list_data_files(unchanged_partition) == files_before


def test_replay_reports_rejected_calls_and_preserves_hours_outside_window(
    spark, two_hours
):
    refresh_window(two_hours, Span(end=minute(60)))
    rows = [
        (1, minute(500), minute(60), None),
        (2, minute(500), minute(1), minute(119)),
    ]
    calls = [dict(zip(schemas.REFRESH_CALLS.names, row)) for row in rows]
    add(two_hours, make_reading(0, observed_at=utc("9999-01-01"), dd_10=1.0))
    replay_manual_refreshes(
        two_hours, make_dataframe(spark, schemas.REFRESH_CALLS, calls)
    )
    assert get_hourly_directions(two_hours) == [180, 90, 1]
    assert column(two_hours.refused_calls.read(), "call_id") == [2]


@pytest.mark.parametrize("refresh", [refresh_changed, refresh_changed_days])
def test_refresh_detects_correction_regardless_of_load_time(spark, store, refresh):
    original = make_reading(0, dd_10=1.0, inserted_at=minute(5))
    add(store, original, make_reading(10, inserted_at=minute(900)))
    refresh_window(store, ALL_TIME)
    store.readings.upsert(
        make_dataframe(spark, schemas.READINGS, [original | {"dd_10": 9.0}])
    )
    assert refresh(store, ALL_TIME) == ["2025-02-17"]
    assert get_hourly_directions(store) == [9]


@pytest.mark.parametrize("publish", [False, True])
def test_trailing_refresh_does_not_read_or_rewrite_unchanged_partitions(
    two_hours, publish
):
    add(two_hours, make_reading(-3000, dd_10=5.0))
    run_refresh = partial(refresh_trailing, two_hours, publish=publish)
    assert run_refresh(utc("2025-02-17T13:30")) == ["2025-02-14", "2025-02-17"]
    tables = two_hours.readings, two_hours.hourly
    skipped_files = {
        file
        for table in tables
        for file in list_data_files(f"{table.path}/obs_day=2025-02-14")
    }
    for file in skipped_files:
        file.write_bytes(b"unreadable on purpose")

    assert run_refresh(utc("2025-02-17T13:40")) == []
    assert run_refresh(utc("2025-02-17T14:00")) == ["2025-02-17"]
    add(two_hours, make_reading(-1000, inserted_at=utc("2025-02-17T14:15")))
    run_refresh(utc("2025-02-17T14:10"))
    assert two_hours.hourly.read_days(["2025-02-16"]).isEmpty()
    assert run_refresh(utc("2025-02-17T14:20")) == ["2025-02-16"]
    assert run_refresh(utc("2025-02-17T14:20")) == []
    assert len(skipped_files) == 2 and all(file.exists() for file in skipped_files)
    assert two_hours.hourly_changes.read().count() == (4 if publish else 0)


def test_ledger_is_readable_as_parquet_and_unmatched_days_need_refresh(
    spark, two_hours
):
    add(two_hours, make_reading(24 * 60, dd_10=5.0))
    refresh_window(two_hours, ALL_TIME)
    ledger = RefreshLedger(two_hours.hourly)
    versions = two_hours.readings.day_versions(ALL_TIME)
    ledger_df = spark.read.parquet(str(get_ledger_path(two_hours)))
    assert dict(ledger_df.select("day", "version").collect()) == versions
    assert ledger.due(versions | {"2025-02-18": "other"}, ALL_TIME, None) == [
        "2025-02-18"
    ]

    refreshes = ledger.last_refreshes()
    ledger.forget(["2025-02-17"])
    assert ledger.due(versions, ALL_TIME, None) == ["2025-02-17"]
    assert refreshes.count() == ledger.last_refreshes().count() == 48


def test_refresh_recovers_from_failed_run_and_corrupt_ledger(two_hours, monkeypatch):
    run_at = utc("2025-02-18")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(DayPartitionedTable, "replace", None)
        refresh_trailing(two_hours, run_at, publish=True)
    assert refresh_trailing(two_hours, run_at, publish=True) == ["2025-02-17"]
    # Truncate the ledger to simulate a partial write.
    ledger_path = get_ledger_path(two_hours)
    ledger_path.write_bytes(ledger_path.read_bytes()[: ledger_path.stat().st_size // 2])
    assert refresh_trailing(two_hours, run_at, publish=True) == []
    assert get_hourly_directions(two_hours) == [180, 90]
    assert column(two_hours.hourly_changes.read(), "change_kind") == ["added", "added"]


def test_refresh_load_does_not_shuffle_readings(two_hours):
    add(
        two_hours,
        make_reading(20, dd_10=30.0, inserted_at=minute(500)),
        make_reading(20, 2, dd_10=1.0),
    )
    with planned_shuffles(two_hours.spark) as shuffles:
        refresh_load(two_hours, minute(500), ["2025-02-17"])
    assert get_hourly_directions(two_hours) == [130]
    assert shuffles and not any("observed_at" in columns for columns in shuffles)


def test_publishing_changes_does_not_shuffle_readings(two_hours):
    refresh_window(two_hours, ALL_TIME)
    add(two_hours, make_reading(20, dd_10=30.0), make_reading(120, dd_10=5.0))
    with planned_shuffles(two_hours.spark) as shuffles:
        refresh_changed(two_hours, ALL_TIME, publish=True)
    assert get_hourly_directions(two_hours) == [130, 90, 5]
    change_feed = two_hours.hourly_changes.read()
    assert column(change_feed, "change_kind", "hour_bucket") == ["revised", "added"]
    assert shuffles and not any("observed_at" in columns for columns in shuffles)


def test_refresh_scans_changed_partition_once(spark, store):
    n_readings = 3000
    add(store, *[make_reading(n / 100, dd_10=1.0) for n in range(n_readings)])
    run_refresh = partial(refresh_changed, store, ALL_TIME, publish=True)
    assert n_readings <= count_rows_read(spark, run_refresh) < 2 * n_readings
    add(store, make_reading(59))
    assert n_readings <= count_rows_read(spark, run_refresh) < 2 * n_readings
    assert column(store.hourly_changes.read(), "n_readings") == [
        n_readings,
        n_readings + 1,
    ]


def test_publishing_does_not_scan_changes_from_other_runs(spark, store):
    n_stations = 3000
    add(store, *[make_reading(0, location_id) for location_id in range(n_stations)])
    refresh_changed(store, ALL_TIME, minute(3000), publish=True)
    add(store, make_reading(24 * 60))
    run_refresh = partial(refresh_changed, store, ALL_TIME, minute(3010), publish=True)
    assert 0 < count_rows_read(spark, run_refresh) < n_stations
    assert store.hourly_changes.read().count() == n_stations + 1


def test_publishing_handles_duplicates_null_measures_and_null_station_ids(store):
    add(
        store,
        make_reading(0, dd_10=4.0),
        make_reading(0, dd_10=4.0),
        make_reading(0, None, dd_10=7.0),
    )
    refresh_changed(store, ALL_TIME, minute(900), publish=True)
    add(store, make_reading(10))
    refresh_changed(store, ALL_TIME, minute(910), publish=True)
    change_feed = store.hourly_changes.read().orderBy("refreshed_at", "location_id")
    assert change_feed.select(
        "location_id", "change_kind", "n_readings", "dd_10"
    ).collect() == [
        (1, "added", 2, 4.0),
        (1, "revised", 3, 4.0),
    ]
    assert get_hourly_directions(store) == [4]
