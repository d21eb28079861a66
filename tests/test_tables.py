from __future__ import annotations

import math
import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from stationflow import schemas
from stationflow.jobs.compaction import compact_days
from stationflow.jobs.refresh import refresh_window
from stationflow.jobs.setup import create_store
from stationflow.plans.storage.queries import compact_day_chunks
from stationflow.scratch import Scratch, shared_folder
from stationflow.sources.store import Store
from stationflow.sources.tables import UnfinishedRewrite
from stationflow.spans import Span
from tests.builders import column, list_data_files, make_dataframe, minute, make_reading
from tests.comparison import assert_same_rows, run_named_sql
from tests.crashes import dying_at_move

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def fragmented(spark, store):
    """Return a readings table with three daily partitions of three files each."""
    for offset in range(3):
        rows = [
            make_reading(day * MINUTES_PER_DAY + offset, dd_10=math.nan)
            for day in range(3)
        ]
        store.readings.append(make_dataframe(spark, schemas.READINGS, rows))
    return store.readings


def test_missing_and_new_stores_read_as_empty(spark, store, tmp_path):
    for empty_store in (store, Store(spark, str(tmp_path / "nowhere"))):
        readings_df = empty_store.scan_readings(Span(minute(0), minute(60)))
        assert readings_df.schema == schemas.READINGS
        assert readings_df.isEmpty() and empty_store.scan_hourly().isEmpty()
        assert compact_days(empty_store.readings, date.max) == []


def test_create_table_rejects_schema_mismatch(store):
    with pytest.raises(ValueError, match="was created as"):
        replace(store.readings, schema=schemas.STAGED_READINGS).create()


def test_range_scan_prunes_partitions(fragmented):
    scan_df = fragmented.read_span(
        Span(minute(MINUTES_PER_DAY + 1), minute(2 * MINUTES_PER_DAY))
    )
    assert {Path(name).parent.name for name in scan_df.inputFiles()} == {
        "obs_day=2025-02-18"
    }
    assert scan_df.count() == 2


def test_compaction_rewrites_only_partitions_before_cutoff(fragmented):
    original_rows = fragmented.read().toArrow()
    active_partition = f"{fragmented.path}/obs_day=2025-02-19"
    active_files = list_data_files(active_partition)
    assert compact_days(fragmented, date(2025, 2, 19)) == ["2025-02-17", "2025-02-18"]
    assert compact_days(fragmented, date(2025, 2, 19)) == []
    assert list_data_files(active_partition) == active_files
    assert len(list_data_files(fragmented.path)) == 1 + 1 + 3
    assert_same_rows(fragmented.read(), original_rows)


def test_large_partition_is_compacted_into_multiple_files(spark, store):
    rng, target_file_bytes = random.Random(0), 20_000
    rows = [make_reading(n / 10, dd_10=rng.random()) for n in range(10_000)]
    store.readings.append(
        make_dataframe(spark, schemas.READINGS, rows), lambda df: df.repartition(30)
    )
    compact_days(store.readings, date.max, target_file_bytes)
    sizes = [path.stat().st_size for path in list_data_files(store.readings.path)]
    assert 1 < len(sizes) <= math.ceil(sum(sizes) / target_file_bytes)
    assert (
        store.scan_readings().distinct().count()
        == store.scan_readings().count()
        == len(rows)
    )


@pytest.fixture
def rows_before_crash(fragmented, monkeypatch):
    """Crash a compaction during the partition swap and return the table's original rows."""
    original_rows = fragmented.read().toArrow()
    with dying_at_move(monkeypatch, fragmented.path, 3):
        compact_days(fragmented, date.max)
    assert (
        fragmented.spark.read.parquet(fragmented.path).count() < original_rows.num_rows
    )
    return original_rows


def test_read_raises_on_incomplete_rewrite(fragmented, rows_before_crash):
    for read in (
        fragmented.read,
        lambda: fragmented.read_span(Span(minute(0), minute(9))),
    ):
        with pytest.raises(UnfinishedRewrite):
            read()


def test_refresh_recovers_incomplete_rewrite_first(store, rows_before_crash):
    refresh_window(store, Span())
    assert column(store.hourly.read(), "n_readings") == [3, 3, 3]


def test_recovery_publishes_pending_files_without_rewriting_them(
    fragmented, monkeypatch
):
    with dying_at_move(monkeypatch, fragmented.path, 0):
        compact_days(fragmented, date.max)
    pending_files = {
        path.name for path in Path(fragmented.path).glob("_pending/*/*/*.parquet")
    }
    fragmented.recover()
    assert {path.name for path in list_data_files(fragmented.path)} == pending_files


def test_preview_scans_only_oldest_partitions(store, fragmented):
    preview_df = store.preview(4)
    assert column(preview_df, "observed_at") == [
        minute(0),
        minute(1),
        minute(2),
        minute(MINUTES_PER_DAY),
    ]
    assert len({Path(name).parent for name in preview_df.inputFiles()}) == 2


def test_restarted_compaction_preserves_all_rows(fragmented, rows_before_crash):
    compact_days(fragmented, date.max)
    assert_same_rows(fragmented.read(), rows_before_crash)
    assert len(list_data_files(fragmented.path)) == 3


def test_rows_appended_between_crash_and_restart_are_preserved(
    spark, fragmented, rows_before_crash
):
    incoming_df = make_dataframe(
        spark, schemas.READINGS, [*rows_before_crash.to_pylist(), make_reading(30)]
    )
    fragmented.append_unseen(incoming_df)
    compact_days(fragmented, date.max)
    assert_same_rows(fragmented.read(), incoming_df)


def test_full_table_compaction_matches_reference_sql(spark, awkward_dir):
    expected = run_named_sql("small_compacted_days", awkward_dir)
    assert_same_rows(compact_day_chunks(spark, awkward_dir), expected)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.is_relative_to(shared_folder(spark).removeprefix("file:"))
        assert scratch_file.exists()
    assert not scratch_file.exists()
