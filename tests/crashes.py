"""Fault injection helpers that simulate a job crashing during a write."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from stationflow.files import SharedPath
from tests.builders import list_data_files


@contextmanager
def dying_at_move(
    monkeypatch: pytest.MonkeyPatch, table_path: str, n_moves: int
) -> Iterator[None]:
    """Allow the enclosed job ``n_moves`` file moves within a table, then fail the next one."""
    original_move = SharedPath.move_to
    move_counter = count()

    def move_or_fail(source: SharedPath, target: SharedPath) -> None:
        if (
            target.location.startswith(f"{table_path}/")
            and next(move_counter) >= n_moves
        ):
            raise RuntimeError("stopped for the test")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(SharedPath, "move_to", move_or_fail)
        yield


def simulate_committed_task(table_path: str) -> None:
    """Copy an interrupted write's files to the committed task path of a direct Spark write."""
    (staging_dir,) = Path(table_path).glob("_staging/*")
    task_dir = Path(table_path, "_temporary/0/task_202502170000000000_0001_m_000000")
    assert list_data_files(str(staging_dir))
    shutil.copytree(staging_dir, task_dir, ignore=shutil.ignore_patterns("*_SUCCESS*"))
