"""Join the turbine and weather streams, regardless of which side arrives first.

Without a watermark, Spark's stream-stream join would keep both sides in its state store forever.
Instead, both are stored in day-partitioned tables, and a batch reads only the days around its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, explode, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from stationflow.functions.instants import SLOT, add_duration
from stationflow.operators.energy import filter_valid_reports, with_recent_readings
from stationflow.parallel import run_concurrently
from stationflow.schemas import (
    BIGINT,
    DOUBLE,
    INSTANT,
    PRESSURE,
    READING_KEY,
    TEMPERATURE,
    WIND,
    schema,
)
from stationflow.scratch import Scratch
from stationflow.sources.tables import DayPartitionedTable
from stationflow.streaming.sinks import foreach_batch

_REPORT = schema(turbine_id=BIGINT, measured_at=INSTANT, power_kw=DOUBLE)
_WEATHER = schema(
    observed_at=INSTANT, **dict.fromkeys((WIND, PRESSURE, TEMPERATURE), DOUBLE)
)


class TurbineWeatherJoin:
    """Stores the join output in ``pairs`` and buffers both inputs to match against later rows."""

    def __init__(self, spark: SparkSession, path: str):
        pair_schema = schema(_REPORT, _WEATHER)
        pair_key = [*_REPORT.names, "observed_at"]
        report_schema, weather_schema = (
            schema(side, location_id=BIGINT) for side in (_REPORT, _WEATHER)
        )
        self.pairs = DayPartitionedTable(
            spark, f"{path}/pairs", pair_schema, pair_key, "measured_at"
        )
        self._reports = DayPartitionedTable(
            spark, f"{path}/reports", report_schema, _REPORT.names, "measured_at"
        )
        self._weather = DayPartitionedTable(
            spark, f"{path}/weather", weather_schema, READING_KEY, "observed_at"
        )

    def maintain(
        self, turbine_output: DataFrame, readings: DataFrame, turbines: DataFrame
    ) -> DataStreamWriter:
        """Join each turbine report to its station's readings from the preceding ten minutes."""
        located_turbines = turbines.filter(isnotnull("location_id"))
        reports = filter_valid_reports(turbine_output).join(
            located_turbines, "turbine_id"
        )
        weather = readings.join(located_turbines, "location_id", "left_semi")
        combined_df = reports.select(self._reports.schema.names).unionByName(
            weather.select(self._weather.schema.names), allowMissingColumns=True
        )
        return foreach_batch(combined_df, self.pairs, "join", self._add)

    def _add(self, batch_df: DataFrame, _: int) -> None:
        with Scratch(self.pairs.spark) as scratch:
            deduped_df = scratch.keep(batch_df.distinct())
            reports = deduped_df.filter(isnotnull("measured_at")).select(
                self._reports.schema.names
            )
            weather = deduped_df.filter(isnotnull("observed_at")).select(
                self._weather.schema.names
            )
            event_time = coalesce("measured_at", "observed_at")
            window_bounds = explode(
                array(add_duration(event_time, -SLOT), add_duration(event_time, SLOT))
            )
            days = self.pairs.partitions_of(
                deduped_df.select(window_bounds.alias("measured_at"))
            )

            # A replayed batch may already be partly stored, so the joins can produce duplicates.
            all_weather = self._weather.read_days(days).unionByName(weather)
            joined_df = with_recent_readings(reports, all_weather).unionByName(
                with_recent_readings(self._reports.read_days(days), weather)
            )

            def append_new_rows(table: DayPartitionedTable, df: DataFrame) -> None:
                table.append(table.unseen(df, days))

            run_concurrently(
                self.pairs.spark,
                lambda: append_new_rows(self._reports, reports),
                lambda: append_new_rows(self._weather, weather),
                lambda: append_new_rows(
                    self.pairs, joined_df.dropDuplicates(self.pairs.key)
                ),
            )
