"""The landing zone, which stores raw response bodies until they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, substring_index

from stationflow.operators.documents import is_success
from stationflow.schemas import BIGINT, INT, TEXT, schema
from stationflow.sources.inputs import ensure_parallelism
from stationflow.sources.tables import Table
from stationflow.sources.turns import WriterLock

LANDED_BODIES = schema(response_id=BIGINT, http_status=INT, body=TEXT)
FAILED_REQUESTS = schema(
    request_id=BIGINT,
    station_code=TEXT,
    start_datetime=TEXT,
    outcome=TEXT,
    http_status=INT,
)
OUTCOMES = schema(
    request_id=BIGINT,
    outcome=TEXT,
    response_id=BIGINT,
    http_status=INT,
    n_redirects=INT,
    body_bytes=BIGINT,
)


class Landing:
    """Stores many response bodies per Parquet file to avoid the small files problem."""

    def __init__(self, spark: SparkSession, path: str):
        self.bodies = Table(spark, f"{path}/bodies", LANDED_BODIES, ["response_id"])
        self.failed_requests = Table(
            spark, f"{path}/rejects", FAILED_REQUESTS, ["request_id"]
        )
        self.outcomes = Table(spark, f"{path}/outcomes", OUTCOMES, ["request_id"])
        self.writing = WriterLock(spark, f"{path}/_writers")

    def unlanded(self, responses: DataFrame) -> DataFrame:
        """Return the successful ``responses`` with a body that is not yet in the landing zone."""
        return self.bodies.unseen(responses.filter(is_success() & isnotnull("body")))

    def land(self, responses: DataFrame) -> None:
        self.bodies.append(self.unlanded(responses))

    def responses(self) -> DataFrame:
        return ensure_parallelism(self.bodies.read())


def read_json_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each ``<response_id>.json`` file as one row with the ``LANDED_BODIES`` columns."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.json")
    response_id = substring_index("_metadata.file_name", ".json", 1).cast("long")
    return files.select(
        response_id.alias("response_id"),
        lit(200).alias("http_status"),
        files.value.alias("body"),
    )
