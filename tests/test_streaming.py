"""Test streaming jobs with late-arriving data, restarts and replayed micro-batches."""

from __future__ import annotations

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stationflow import schemas
from stationflow.functions.limits import MeasureLimits
from stationflow.streaming import gusts, hourly, loading, monitoring
from stationflow.streaming.inbox import ReplaySource, Inbox, run_stream
from stationflow.streaming.sinks import foreach_batch
from stationflow.streaming.turbine_weather import TurbineWeatherJoin
from tests.builders import (
    column,
    list_data_files,
    document,
    make_dataframe,
    minute,
    make_reading,
    collect_records,
    responses,
)
from tests.crashes import dying_at_move, simulate_committed_task


@pytest.fixture
def inbox_of(spark, tmp_path_factory):
    return lambda schema: Inbox(spark, str(tmp_path_factory.mktemp("inbox")), schema)


def deliver(inbox, job, *rows):
    inbox.deliver(make_dataframe(inbox.spark, inbox.schema, rows))
    run_stream(job)


def replay_last_batch(job, table):
    """Restart as if the job crashed after writing its last batch, before the checkpoint commit."""
    (commits_dir,) = Path(table.path).glob("_progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()
    run_stream(job)
    assert (commits_dir / str(last_batch_id)).exists()


def test_replay_batches_are_ordered_and_contain_each_row_once(spark, inbox_of):
    timestamps = [None, None, *[minute(n // 3) for n in range(30)]]
    readings_df = make_dataframe(
        spark, schemas.READINGS, [{"inserted_at": ts} for ts in timestamps]
    )
    batches = ReplaySource(
        inbox_of(schemas.READINGS), readings_df, "inserted_at"
    ).deliveries(3)
    batch_timestamps = [
        [r["inserted_at"] for r in collect_records(batch_df.orderBy("inserted_at"))]
        for batch_df in batches
    ]
    assert len(batch_timestamps) == 3 and all(batch_timestamps)
    assert sum(batch_timestamps, []) == timestamps


def test_late_reading_updates_hourly_average_exactly_once(spark, tmp_path, inbox_of):
    inbox = inbox_of(schemas.READINGS)
    table = hourly.open_running_hourly_table(spark, str(tmp_path))
    job = hourly.maintain_hourly_averages(table, inbox.stream())
    deliver(
        inbox,
        job,
        make_reading(0, dd_10=10.0),
        make_reading(10),
        make_reading(90_000, dd_10=1.0),
    )
    deliver(inbox, job, make_reading(20, dd_10=40.0))
    replay_last_batch(job, table)
    hourly_rows = collect_records(table.read(), "hour_bucket")
    assert [(row["n_readings"], row["dd_10"]) for row in hourly_rows] == [
        (3, 25.0),
        (1, 1.0),
    ]


def test_late_gust_merges_two_episodes(spark, tmp_path, inbox_of):
    inbox = inbox_of(schemas.READINGS)
    table = gusts.open_episode_table(spark, str(tmp_path))
    job = gusts.maintain_gust_episodes(table, inbox.stream(), MeasureLimits())
    deliver(
        inbox, job, *[make_reading(offset, fx_10m_10=21.0) for offset in (-50, 50, 110)]
    )
    assert table.read().count() == 3
    deliver(
        inbox, job, make_reading(0, fx_10m_10=30.0), make_reading(80, fx_10m_10=19.9)
    )
    replay_last_batch(job, table)
    assert [
        tuple(episode.values()) for episode in collect_records(table.read(), "first_at")
    ] == [
        (1, minute(-50), minute(50), 3, 30.0),
        (1, minute(110), minute(110), 1, 21.0),
    ]


def test_gust_batch_extends_long_episode_without_rewriting_distant_partitions(
    spark, tmp_path, inbox_of
):
    inbox = inbox_of(schemas.READINGS)
    table = gusts.open_episode_table(spark, str(tmp_path))
    job = gusts.maintain_gust_episodes(table, inbox.stream(), MeasureLimits())
    deliver(
        inbox,
        job,
        *[
            make_reading(offset, fx_10m_10=21.0)
            for offset in (-9000, *range(0, 5000, 50))
        ],
    )
    unaffected_files = list_data_files(f"{table.path}/obs_day=2025-02-10")
    deliver(inbox, job, make_reading(5000, fx_10m_10=30.0))
    assert (
        unaffected_files
        and list_data_files(f"{table.path}/obs_day=2025-02-10") == unaffected_files
    )
    deliver(inbox, job, make_reading(-30, fx_10m_10=22.0))
    assert [
        tuple(episode.values()) for episode in collect_records(table.read(), "first_at")
    ] == [
        (1, minute(-9000), minute(-9000), 1, 21.0),
        (1, minute(-30), minute(5000), 102, 30.0),
    ]


def test_stream_loads_files_with_month_old_modification_time(spark, tmp_path, inbox_of):
    inbox = inbox_of(schemas.READINGS)
    table = hourly.open_running_hourly_table(spark, str(tmp_path))
    job = hourly.maintain_hourly_averages(table, inbox.stream())
    deliver(inbox, job, make_reading(0))
    processed_files = list_data_files(inbox.path)
    inbox.deliver(make_dataframe(spark, schemas.READINGS, [make_reading(10)]))
    for file in list_data_files(inbox.path) - processed_files:
        os.utime(file, (0, time.time() - timedelta(days=30).total_seconds()))
    deliver(inbox, job, make_reading(20))
    assert column(table.read(), "n_readings") == [3]


def test_older_observation_does_not_overwrite_newer(spark, tmp_path, inbox_of):
    inbox = inbox_of(schemas.STAGED_READINGS)
    table = monitoring.open_conditions_table(spark, str(tmp_path))
    job = monitoring.maintain_latest_conditions(table, inbox.stream())
    deliver(inbox, job, make_reading(10, batch_id=2, pos=0, dd_10=1.0, fx_10m_10=1.0))
    older_reading = make_reading(0, batch_id=1, pos=0, dd_10=2.0, ff_10m_10=2.0)
    deliver(
        inbox, job, older_reading, make_reading(10, batch_id=1, pos=1, fx_10m_10=3.0)
    )
    assert column(table.read(), "latest_value", "measure_name") == [1.0, 2.0, 3.0]


def test_streams_join_across_midnight_regardless_of_arrival_order(
    spark, tmp_path, inbox_of
):
    report_inbox = inbox_of(schemas.TURBINE_OUTPUT)
    weather_inbox = inbox_of(schemas.READINGS)
    turbines_df = make_dataframe(
        spark, schemas.TURBINES, [{"turbine_id": 7, "location_id": 1}]
    )
    join = TurbineWeatherJoin(spark, str(tmp_path))
    job = join.maintain(report_inbox.stream(), weather_inbox.stream(), turbines_df)
    report = {"turbine_id": 7, "measured_at": minute(2), "power_kw": 5.0}
    deliver(report_inbox, job, report)
    deliver(weather_inbox, job, make_reading(-3), make_reading(-8))
    deliver(report_inbox, job, report, report | {"power_kw": 6.0})
    replay_last_batch(job, join.pairs)
    pairs = [
        (p["power_kw"], p["observed_at"])
        for p in collect_records(join.pairs.read(), "power_kw")
    ]
    assert pairs == [(5.0, minute(-3)), (6.0, minute(-3))]


def test_retry_after_partial_write_does_not_duplicate_joined_rows(
    spark, tmp_path, inbox_of, monkeypatch
):
    report_inbox = inbox_of(schemas.TURBINE_OUTPUT)
    weather_inbox = inbox_of(schemas.READINGS)
    turbines_df = make_dataframe(
        spark, schemas.TURBINES, [{"turbine_id": 7, "location_id": 1}]
    )
    join = TurbineWeatherJoin(spark, str(tmp_path))
    job = join.maintain(report_inbox.stream(), weather_inbox.stream(), turbines_df)
    deliver(weather_inbox, job, make_reading(0), make_reading(2000))
    reports = [
        {"turbine_id": 7, "measured_at": minute(offset), "power_kw": 5.0}
        for offset in (1, 2001)
    ]
    with dying_at_move(monkeypatch, join.pairs.path, 1):
        deliver(report_inbox, job, *reports)
    simulate_committed_task(join.pairs.path)
    run_stream(job)
    assert column(join.pairs.read(), "measured_at") == [minute(1), minute(2001)]


def test_ingest_stores_all_readings_but_refreshes_only_the_policy_window(
    spark, store, inbox_of
):
    inbox = inbox_of(schemas.RESPONSES)
    job = loading.ingest_responses(store, inbox.stream(), clock=lambda: minute(13 * 60))
    inbox.deliver(responses(spark, document([-90_000, 0, 60]), "not JSON"))
    run_stream(job)
    replay_last_batch(job, store.readings)
    assert store.scan_readings().count() == 3
    assert column(store.scan_hourly(), "hour_bucket") == [minute(0)]
    assert store.failed_responses.read().collect() == [
        ("response", 2, "not_json", 200, "not JSON")
    ]

    loading.catch_up(store, inbox.stream(), clock=lambda: minute(14 * 60))
    assert column(store.scan_hourly(), "hour_bucket") == [minute(0), minute(60)]


def test_run_stream_accepts_processing_time_trigger(spark, store, inbox_of):
    def fail(batch_df, batch_id):
        raise RuntimeError("first batch reached")

    inbox = inbox_of(schemas.RESPONSES)
    inbox.deliver(responses(spark, document()))
    with pytest.raises(StreamingQueryException, match="first batch reached"):
        run_stream(
            foreach_batch(inbox.stream(), store.readings, "job", fail),
            timedelta(minutes=10),
        )
