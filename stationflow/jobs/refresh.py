"""Refresh jobs for the stored hourly averages.

A refresh recomputes only the hours fully contained in its window. Readings are never deleted, so
a refresh only inserts and replaces rows. Unless forced, a refresh is incremental and reads only
the days that are *due*: those whose reading files have changed since the last refresh, or that
now have more hours inside the window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, unix_micros, when

from stationflow.functions.instants import hour_bucket, utc_day
from stationflow.operators import rollup
from stationflow.parallel import run_concurrently
from stationflow.schemas import HOURLY, STATION_HOUR
from stationflow.scratch import Scratch
from stationflow.sources.ledger import RefreshLedger
from stationflow.sources.store import Store
from stationflow.spans import HOURS_PER_DAY, Span, subtract_months, utc, utc_now


@dataclass(frozen=True)
class RefreshPolicy:
    """Lookback period and late-data delay for the scheduled refresh."""

    months_back: int = 1
    settle: timedelta = timedelta(hours=12)

    def window(self, at: datetime) -> Span:
        return Span(subtract_months(utc(at), self.months_back), utc(at) - self.settle)


DEFAULT_POLICY = RefreshPolicy()


def _build_hourly_rows(readings: DataFrame, refreshed_at: Column) -> DataFrame:
    audit_cols = [
        *rollup.change_detection_aggregates(),
        refreshed_at.alias("refreshed_at"),
    ]
    return rollup.hourly_averages(readings, *audit_cols)


def _next_load_times(readings: DataFrame, as_of: datetime | None) -> dict[str, int]:
    """Return each day's earliest load time after ``as_of``, in epoch microseconds."""
    if as_of is None:
        return {}
    later_readings = readings.filter(col("inserted_at") > as_of)
    by_day = later_readings.groupBy(utc_day("observed_at").cast("string"))
    return dict(by_day.agg(unix_micros(F.min("inserted_at"))).collect())


def _refresh_due_days(
    store: Store,
    window: Span,
    update_fn: Callable[[Store, DataFrame, list[str], Span, Column], list[str]],
    refreshed_at: datetime | None,
    as_of: datetime | None,
    forced: bool = False,
) -> list[str]:
    """Refresh the due days with ``update_fn`` and return the days written."""
    hours, as_of = window.whole_hours(), as_of and utc(as_of)
    refresh_time = utc(refreshed_at or as_of or utc_now())
    with store.writing():
        ledger = RefreshLedger(store.hourly)
        versions = store.readings.day_versions(hours)
        written_days, next_loads = [], {}
        if due := list(versions) if forced else ledger.due(versions, hours, as_of):
            ledger.forget(due)
            readings = store.readings.read_days(due).filter(
                hours.contains("observed_at")
            )
            visible = readings.filter(rollup.is_loaded_by(as_of)) if as_of else readings
            written_days, next_loads = run_concurrently(
                store.spark,
                lambda: update_fn(store, visible, due, hours, lit(refresh_time)),
                lambda: _next_load_times(readings, as_of),
            )
        ledger.note_refresh(
            versions, hours, as_of, {d: next_loads.get(d) for d in due}, refresh_time
        )
    return written_days


def _recompute_days(
    store: Store,
    readings: DataFrame,
    days: list[str],
    hours: Span,
    refresh_time: Column,
) -> list[str]:
    """Overwrite whole day partitions, carrying over existing rows outside ``hours``."""
    partial_days = [day for day in days if len(hours.hours_of(day)) < HOURS_PER_DAY]
    unchanged = store.hourly.read_days(partial_days).filter(
        ~hours.contains("hour_bucket")
    )
    store.hourly.replace(
        unchanged.unionByName(_build_hourly_rows(readings, refresh_time))
    )
    return days


def _recompute_stale_hours(
    store: Store,
    readings: DataFrame,
    days: list[str],
    hours: Span,
    refresh_time: Column,
    publish: bool = False,
    among: DataFrame | None = None,
) -> list[str]:
    """Upsert the stale station-hours, optionally restricted to the keys in ``among``.

    A single scan aggregates the readings by hour, both to detect stale hours and to compute their
    new averages. Raw readings are never shuffled.
    """
    existing = store.hourly.read_days(days).filter(hours.contains("hour_bucket"))
    with Scratch(store.spark) as scratch:
        stale = rollup.find_stale_hours(
            readings, existing, partial(_build_hourly_rows, refreshed_at=refresh_time)
        )
        stale = scratch.keep(
            stale if among is None else stale.join(among, STATION_HOUR)
        )
        if changed_days := store.hourly.partitions_of(stale):
            # A null location_id never matches the join key, so the row could never be replaced.
            upserts = stale.filter(isnotnull("location_id"))
            if publish:
                kind = when(col("was_stored"), "revised").otherwise("added")
                # A literal timestamp is pushed down to the change feed scan, skipping other runs.
                changes = upserts.withColumns(
                    {"change_kind": kind, "refreshed_at": refresh_time}
                )
                # Write the change feed first, so a failure can repeat a change but never lose one.
                store.hourly_changes.append_unseen(changes)
            unchanged = store.hourly.read_days(changed_days).join(
                stale, STATION_HOUR, "left_anti"
            )
            store.hourly.replace(unchanged.unionByName(upserts.drop("was_stored")))
    return changed_days


def refresh_window(store: Store, window: Span, as_of: datetime | None = None) -> None:
    """Recompute every hour in ``window``. Raises ``ValueError`` if it contains no full hour.

    If ``as_of`` is given, only readings loaded by that time are used.
    """
    _refresh_due_days(store, window, _recompute_days, None, as_of, forced=True)


def refresh_changed_days(
    store: Store,
    window: Span,
    refreshed_at: datetime | None = None,
    as_of: datetime | None = None,
) -> list[str]:
    """Recompute and return the days in ``window`` that are due.

    This needs no join, so it is the cheapest refresh after a load that touches most stations.
    """
    return _refresh_due_days(store, window, _recompute_days, refreshed_at, as_of)


def refresh_changed(
    store: Store,
    window: Span,
    refreshed_at: datetime | None = None,
    as_of: datetime | None = None,
    publish: bool = False,
) -> list[str]:
    """Recompute only the station-hours in ``window`` whose readings changed; return their days.

    All other rows keep their values and their ``refreshed_at``. With ``publish``, the recomputed
    rows are also appended to the store's hourly change feed.
    """
    update_fn = partial(_recompute_stale_hours, publish=publish)
    return _refresh_due_days(store, window, update_fn, refreshed_at, as_of)


def refresh_trailing(
    store: Store,
    at: datetime,
    policy: RefreshPolicy = DEFAULT_POLICY,
    publish: bool = False,
) -> list[str]:
    """Run the scheduled trailing-window refresh as of ``at`` and return the days written."""
    if publish:
        return refresh_changed(store, policy.window(at), as_of=at, publish=True)
    return refresh_changed_days(store, policy.window(at), as_of=at)


def refresh_load(store: Store, loaded_at: datetime, days: list[str]) -> None:
    """Refresh the station-hours in ``days`` affected by one load, regardless of their age."""
    with store.writing():
        readings = store.readings.read_days(days)
        inserted = readings.filter(readings.inserted_at == loaded_at)
        affected = inserted.select("location_id", hour_bucket()).distinct()
        RefreshLedger(store.hourly).forget(days)
        _recompute_stale_hours(
            store, readings, days, Span(), lit(utc_now()), among=affected
        )


def with_last_refresh(store: Store) -> DataFrame:
    """Return hourly rows with ``refreshed_at``, the time each was last recomputed or verified."""
    checks = (
        RefreshLedger(store.hourly).last_refreshes().toDF("hour_bucket", "checked_at")
    )
    hourly = store.hourly.read().join(checks, "hour_bucket", "left")
    last_refresh = greatest("refreshed_at", "checked_at").alias("refreshed_at")
    return hourly.select(*HOURLY.names, last_refresh)


def replay_manual_refreshes(store: Store, calls: DataFrame) -> DataFrame:
    """Replay a history of manual refreshes in one pass and return the latest call for each hour.

    Later calls overwrite earlier ones, so each hour is computed once, from the readings visible
    to its latest call. Calls that cover no full hour are quarantined.
    """
    with store.writing(), Scratch(store.spark) as scratch:
        store.refused_calls.append_unseen(
            rollup.align_windows_to_hours(calls).filter("is_refused")
        )
        readings = store.scan_readings().select("*", hour_bucket())
        last_calls = rollup.get_last_refresh_per_hour(
            calls, store.hourly.partitions_of(readings)
        )
        persisted_calls = scratch.keep(last_calls)
        visible = readings.join(persisted_calls, "hour_bucket").filter(
            rollup.is_loaded_by(col("called_at"))
        )
        days = store.hourly.partitions_of(persisted_calls)
        unchanged = store.hourly.read_days(days).join(
            persisted_calls, "hour_bucket", "left_anti"
        )
        RefreshLedger(store.hourly).forget(days)
        store.hourly.replace(
            unchanged.unionByName(_build_hourly_rows(visible, F.max("called_at")))
        )
    return last_calls
