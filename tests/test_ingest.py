from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from stationflow import schemas
from stationflow.jobs import daily
from stationflow.jobs.compaction import compact_days
from stationflow.jobs.daily import backfill, load_day
from stationflow.jobs.ingest import InvalidResponsesError, ResponseLoader, ingest
from stationflow.jobs.refresh import refresh_changed_days
from stationflow.jobs.setup import create_store
from stationflow.operators.constraints import count_constraint_violations
from stationflow.operators.rollup import hourly_averages
from stationflow.plans.loading.queries import ingest_overlapping_runs, ingest_strict
from stationflow.scratch import Scratch
from stationflow.sources.inputs import InputTables
from stationflow.sources.service import RecordedService
from stationflow.spans import ALL_TIME, Span, utc_now
from tests.builders import (
    column,
    document,
    make_dataframe,
    minute,
    make_reading,
    collect_records,
    response,
    responses,
    make_station,
)
from tests.comparison import assert_same_rows, run_named_sql
from tests.crashes import dying_at_move, simulate_committed_task

START = "2025-02-17T00:00:00Z"


def test_strict_load_matches_reference_sql(spark, data_dir):
    started_at = utc_now()
    loaded_df = ingest_strict(spark, data_dir)
    is_new = coalesce(col("inserted_at").between(started_at, utc_now()), lit(False))
    masked_columns = [
        when(~is_new, col(name)).alias(name) for name in ("location_id", "inserted_at")
    ]
    columns = [
        *schemas.POINT,
        "observed_at",
        *schemas.MEASURES,
        *masked_columns,
        is_new.alias("is_new"),
    ]
    assert_same_rows(
        loaded_df.select(columns), run_named_sql("strict_load_readings", data_dir)
    )
    stations = loaded_df.select(*schemas.POINT, "location_id").distinct().collect()
    assert (
        len(stations) == len({s[:2] for s in stations}) == len({s[2] for s in stations})
    )


def test_first_write_wins_within_and_across_loads(spark, store):
    overlapping_docs = document([0, 0, 10], dd_10=[1, 2, 3]), document(
        [10, 20], value=4
    )
    ingest(store, responses(spark, *overlapping_docs), loaded_at=minute(1))
    ingest(
        store,
        responses(spark, document([0, 30], value=5), first_id=0),
        loaded_at=minute(2),
    )
    stored_rows = collect_records(store.scan_readings(), "observed_at")
    assert [row["dd_10"] for row in stored_rows] == [1, 3, 4, 5]
    assert [row["inserted_at"] for row in stored_rows] == [minute(1)] * 3 + [minute(2)]
    assert store.scan_hourly().isEmpty()


def test_stations_match_on_exact_coordinates_and_are_never_updated(spark, store):
    ingest(store, responses(spark, document(x=7.0, code="b"), document([], code="a")))
    later_docs = document(code="renamed"), document(x=5.180001, code="a")
    ingest(store, responses(spark, *later_docs, first_id=3))
    stations = store.stations.read().select(
        "location_id", "station_code", "x_coordinate"
    )
    assert sorted(stations.collect()) == [
        (1, "b", 7.0),
        (2, "a", 5.18),
        (3, "a", 5.180001),
    ]


def test_invalid_response_is_quarantined_without_blocking_valid_responses(spark, store):
    bodies = document(x=9.0, dd_10=[1, "n/a", 3]), document()
    assert ingest(store, responses(spark, *bodies)) == {"bad_record": 1}
    assert column(store.stations.read(), "x_coordinate") == [5.18]
    assert store.scan_readings().count() == 3
    quarantined = store.failed_responses.read().collect()
    assert quarantined == [("response", 1, "bad_record", 200, json.dumps(bodies[0]))]


def test_jobs_handle_extreme_timestamps(spark, store):
    times = ["0001-01-01T00:00:00+05:00", 0, "9999-12-31T23:00:00-05:00"]
    for x in (1.0, 2.0):
        ingest(store, responses(spark, document(times, x=x)))
    compact_days(store.readings, minute(0).date())
    refresh_changed_days(store, ALL_TIME)
    assert store.scan_hourly().count() == 6
    assert store.scan_readings(Span(minute(0), minute(1))).count() == 2


def test_all_or_nothing_fails_before_any_write(spark, store):
    with pytest.raises(InvalidResponsesError, match="no_identifier"):
        ingest(
            store,
            responses(spark, document(), document(code=None)),
            all_or_nothing=True,
        )
    assert not any(
        t.has_files() for t in (store.stations, store.readings, store.failed_responses)
    )


def test_lenient_load_quarantines_each_error_once(spark, store):
    malformed_doc = document([0, "noon", 20], code=None, dd_10=[" 4,5", [2], None])
    batch = responses(spark, malformed_doc, "not JSON", document([0], value=9))
    for _ in range(2):
        ingest(store, batch, lenient=True)
    assert column(store.scan_readings(), "dd_10") == [None, None]
    assert column(store.stations.read(), "station_code") == [None]
    assert store.failed_responses.read().collect() == [
        ("response", 2, "not_json", 200, "not JSON")
    ]
    assert store.invalid_times.read().collect() == [(1, 1, "noon")]
    assert sorted(store.bad_cells.read().collect()) == [
        (1, 0, "dd_10", "string", '" 4,5"'),
        (1, 1, "dd_10", "array", "[2]"),
        (1, 2, "dd_10", "null", "null"),
    ]


def test_rerun_completes_partial_load_and_preserves_ids(spark, store):
    batch = responses(spark, *[document(x=float(x)) for x in range(30)])
    with Scratch(spark) as scratch:
        loader = ResponseLoader(store, batch, scratch)
        loader.store_stations()
        store.readings.append(loader.unseen_readings().filter("pos = 1"))
    initial_stations = collect_records(store.stations.read(), "location_id")
    assert [row["location_id"] for row in initial_stations] == list(range(1, 31))
    assert [row["x_coordinate"] for row in initial_stations] == list(range(30))

    ingest(store, batch, log_runs=True)
    assert collect_records(store.stations.read(), "location_id") == initial_stations
    assert column(store.run_log.read(), "n_inserted") == [2] * 30
    violations = count_constraint_violations(
        store.stations.read(), store.scan_readings()
    )
    assert set(column(violations, "n_violations")) == {0}


def test_daily_load_rerun_inserts_no_readings(spark, store):
    start = "2025-02-17T00:00:00Z"
    request_rows = [
        {"request_id": n, "station_code": "a", "start_datetime": start}
        for n in (1, 2, 3)
    ]
    response_rows = [
        response(10, document(value=2), request_id=2),
        response(11, document(value=1), request_id=1),
    ]
    load_args = (
        make_dataframe(spark, schemas.REQUESTS, request_rows),
        RecordedService(make_dataframe(spark, schemas.RESPONSES, response_rows)),
    )
    assert load_day(store, *load_args, start).collect() == [("a", 3, 1, 6, 3)]
    assert load_day(store, *load_args, start).collect() == [("a", 3, 1, 6, 0)]
    assert column(store.scan_readings(), "dd_10") == [1, 1, 1]


@pytest.mark.parametrize(
    ("table", "n_published"),
    [("stations", 0), ("readings", 1), ("failed_responses", 0)],
)
def test_retry_after_mid_write_crash_creates_no_duplicates(
    spark, store, monkeypatch, table, n_published
):
    batch = responses(
        spark, *[document([0, 1440, 2880], x=x) for x in (1.0, 2.0)], "not JSON"
    )
    with dying_at_move(monkeypatch, getattr(store, table).path, n_published):
        ingest(store, batch)
    simulate_committed_task(getattr(store, table).path)

    ingest(store, batch)
    assert column(store.stations.read(), "location_id") == [1, 2]
    assert column(store.scan_readings(), "location_id") == [1, 1, 1, 2, 2, 2]
    assert column(store.failed_responses.read(), "response_id") == [3]


def test_setup_writes_stations_before_readings(spark, store, monkeypatch):
    stations = make_dataframe(spark, schemas.LOCATIONS, [make_station(1, 5.0, 52.0)])
    with dying_at_move(monkeypatch, store.stations.path, 0):
        create_store(
            spark,
            store.path,
            stations,
            make_dataframe(spark, schemas.READINGS, [make_reading(0)]),
        )
    assert not store.readings.has_files()


def test_overlapping_loads_do_not_drop_or_duplicate_rows(spark, awkward_dir):
    actual = ingest_overlapping_runs(spark, awkward_dir).toArrow()
    expected = run_named_sql("station_days_after_load", awkward_dir)
    assert_same_rows(actual.drop_columns("location_id"), expected)
    stations = spark.createDataFrame(actual).select(*schemas.POINT, "location_id")
    stations = stations.union(
        InputTables(spark, awkward_dir).locations()[stations.columns]
    ).distinct()
    assert stations.count() == stations.select("location_id").distinct().count()
    assert stations.count() == stations.select(schemas.POINT).distinct().count()


def make_orders(spark, *id_code_pairs):
    rows = [
        {"request_id": n, "station_code": c, "start_datetime": START}
        for n, c in id_code_pairs
    ]
    return make_dataframe(spark, schemas.REQUESTS, rows)


def test_failed_requests_and_responses_with_same_id_are_quarantined_separately(
    spark, store
):
    ingest(store, responses(spark, "not JSON"))
    redirect_loop = response(7, None, 302, request_id=1, redirect_id=7)
    response_rows = [redirect_loop, response(8, "", 500, request_id=3)]
    service = RecordedService(make_dataframe(spark, schemas.RESPONSES, response_rows))
    load_day(store, make_orders(spark, (1, "a"), (2, "a"), (3, "a")), service, START)

    reasons = ["too_many_redirects", "no_answer", "http_error"]
    assert column(store.run_log.read(), "outcome", "response_id") == reasons
    quarantined = column(
        store.failed_responses.read(), "fault", "id_kind", "response_id"
    )
    assert quarantined == [*reasons, "not_json"]


def test_backfill_retry_refreshes_hours_loaded_by_failed_run(spark, store, monkeypatch):
    ingest(
        store,
        responses(spark, document([0], x=9.0, code="other"), document([0], value=7)),
    )
    full_day_response = response(1, document(range(0, 1440, 10)), request_id=1)
    service = RecordedService(
        make_dataframe(spark, schemas.RESPONSES, [full_day_response])
    )
    requests_df = make_orders(spark, (1, "01234"), (2, ""))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(daily, "refresh_load", None)
        backfill(store, requests_df, service)

    runs = backfill(store, requests_df, service)
    assert column(runs, "outcome", "request_id") == ["complete", "invalid"]
    assert column(store.failed_responses.read(), "fault") == ["invalid"]
    backfilled_df = store.scan_readings().filter("location_id = 2")
    assert backfilled_df.count() == 144
    assert_same_rows(store.scan_hourly(), hourly_averages(backfilled_df))
