"""Readers for a directory of input tables, each named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.functions.limits import MeasureLimits
from stationflow.session import apply_defaults
from stationflow.sources.tables import Table


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    A scan that already uses more than half of the cores is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


class InputTables:
    """Reads the input tables with their declared schemas. A missing table raises an error."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = apply_defaults(spark)
        self._folder = data_dir

    def requests(self) -> DataFrame:
        return self._read("requests", schemas.REQUESTS)

    def responses(self) -> DataFrame:
        return self._read("responses", schemas.RESPONSES)

    def responses_to_parse(self) -> DataFrame:
        """Read the responses with enough partitions to parse them in parallel.

        The bodies compress well, so a plain scan yields a few splits that are slow to process.
        """
        return ensure_parallelism(self.responses())

    def locations(self) -> DataFrame:
        return self._read("locations", schemas.LOCATIONS)

    def readings(self) -> DataFrame:
        return self._read("readings", schemas.READINGS)

    def reading_table(self) -> Table:
        """Return the readings as a ``Table`` that a store can aggregate without copying."""
        path = self._path("readings")
        return Table(
            self._spark,
            path,
            self.readings().schema,
            schemas.READING_KEY,
            "observed_at",
        )

    def staged_readings(self) -> DataFrame:
        return self._read("staged_readings", schemas.STAGED_READINGS)

    def refresh_calls(self) -> DataFrame:
        return self._read("refresh_calls", schemas.REFRESH_CALLS)

    def limits(self) -> MeasureLimits:
        return MeasureLimits.from_table(
            self._read("measure_limits", schemas.MEASURE_LIMITS)
        )

    def turbines(self) -> DataFrame:
        return self._read("turbines", schemas.TURBINES)

    def turbine_output(self) -> DataFrame:
        return self._read("turbine_output", schemas.TURBINE_OUTPUT)

    def meter_readings(self) -> DataFrame:
        return self._read("meter_readings", schemas.METER_READINGS)

    def weather_forecasts(self) -> DataFrame:
        return self._read("weather_forecasts", schemas.WEATHER_FORECASTS)

    def _path(self, table_name: str) -> str:
        return f"{self._folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self._path(table_name))
