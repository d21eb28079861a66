"""A lease-based lock that serialises writers through a shared directory."""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from stationflow.files import OwnedPath, SharedPath

logger = logging.getLogger(__name__)

LOCK_TIMEOUT = timedelta(minutes=10)
LEASE_DURATION = timedelta(minutes=1)
_RENEWALS_PER_LEASE = 10
_MAX_BACKOFF_SECONDS = 1.0


class StoreBusy(RuntimeError):
    """A write was rejected because another job holds, or may hold, the lock."""


class WriterLock:
    """A lock that a job acquires by creating a lease file and then finding no other active lease.

    If two jobs race, at least one sees the other's lease and backs off, so no file system locking
    is required. The holder renews its lease. A crashed job's lease expires after
    ``lease_duration``, and ``fence`` stops a job that resumes after stalling for that long.
    """

    def __init__(
        self,
        spark: SparkSession,
        lock_dir: str,
        patience: timedelta = LOCK_TIMEOUT,
        lease_duration: timedelta = LEASE_DURATION,
    ):
        self._spark = spark
        self._folder = lock_dir
        self._patience = patience.total_seconds()
        self._lease = lease_duration.total_seconds()
        self._holder: threading.Thread | None = None
        self._lapses_at = 0.0

    @contextmanager
    def __call__(self) -> Iterator[None]:
        """Hold the lock for a ``with`` block. The lock is reentrant within the same thread."""
        if self._holder is threading.current_thread():
            yield
            return
        lease_file = self._claim()
        stop_event = threading.Event()
        heartbeat = threading.Thread(
            target=self._renew, args=(lease_file, stop_event), daemon=True
        )
        heartbeat.start()
        self._holder = threading.current_thread()
        try:
            yield
        finally:
            self._holder = None
            stop_event.set()
            heartbeat.join()
            lease_file.remove()

    def fence(self) -> None:
        """Raise if the lock was acquired but its lease has expired."""
        if self._holder and time.time() > self._lapses_at:
            raise StoreBusy(
                f"this job's claim in {self._folder} has lapsed; run it again"
            )

    def _claim(self) -> OwnedPath:
        deadline = time.monotonic() + self._patience
        while True:
            lease_file = OwnedPath(self._spark, self._folder)
            requested_at = time.time()
            lease_file.touch()
            mtimes = SharedPath(self._spark, self._folder).write_times()
            now = mtimes.pop(lease_file.name)
            if all(now - renewed_at > self._lease for renewed_at in mtimes.values()):
                self._lapses_at = requested_at + self._lease
                return lease_file
            lease_file.remove()
            if time.monotonic() >= deadline:
                raise StoreBusy(
                    f"another job is writing, as its claim in {self._folder} shows"
                )
            time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))

    def _renew(self, lease_file: OwnedPath, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._lease / _RENEWALS_PER_LEASE):
            renewed_at = time.time()
            try:
                lease_file.touch()
            except Py4JJavaError:
                logger.warning("Could not renew %s; trying again", lease_file.location)
                continue
            if time.time() > self._lapses_at:
                return
            self._lapses_at = renewed_at + self._lease
