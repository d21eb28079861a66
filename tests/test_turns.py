from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from stationflow.jobs.ingest import ingest
from stationflow.jobs.refresh import refresh_window
from stationflow.sources.store import Store
from stationflow.sources.tables import Table
from stationflow.sources.turns import StoreBusy, WriterLock
from stationflow.spans import ALL_TIME
from tests.builders import list_data_files, document, responses

NO_WAIT = timedelta(0)


def test_concurrent_writer_is_rejected_before_writing(spark, store):
    other_store = Store(spark, store.path, patience=NO_WAIT)
    batch_df = responses(spark, document(), "{")
    with store.writing():
        for job in (
            lambda: ingest(other_store, batch_df),
            lambda: refresh_window(other_store, ALL_TIME),
        ):
            with pytest.raises(StoreBusy):
                job()
    assert not list_data_files(store.path)
    ingest(other_store, batch_df)
    assert store.scan_readings().count() == 3


def test_lock_serializes_concurrent_writers(spark, tmp_path):
    active_writers = []

    def write(writer_id: int) -> list[int]:
        with WriterLock(spark, str(tmp_path))():
            active_writers.append(writer_id)
            time.sleep(0.05)
            return [active_writers.pop() for _ in list(active_writers)]

    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(write, range(16))) == [
            [writer_id] for writer_id in range(16)
        ]


def test_lease_expires_only_when_not_renewed(spark, tmp_path):
    first_lock, second_lock = (
        WriterLock(spark, str(tmp_path), NO_WAIT, timedelta(seconds=1)) for _ in "12"
    )
    (tmp_path / "of-a-dead-job").touch()
    os.utime(tmp_path / "of-a-dead-job", (0, time.time() - 2))
    with first_lock():
        time.sleep(1.5)
        with pytest.raises(StoreBusy), second_lock():
            pass


def test_writer_with_expired_lease_cannot_publish(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(WriterLock, "_renew", lambda *_: None)
    lock = WriterLock(spark, f"{tmp_path}/claims", NO_WAIT, timedelta(milliseconds=1))
    table = Table(spark, f"{tmp_path}/table", spark.range(1).schema, fence=lock.fence)
    with lock(), pytest.raises(StoreBusy, match="lapsed"):
        table.append(spark.range(1))
    assert not table.has_files()
