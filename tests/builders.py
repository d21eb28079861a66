"""Builders for small test rows and documents. All values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.operators.documents import IDENTIFIER_KEY
from stationflow.spans import utc

MIDNIGHT = utc("2025-02-17")


def minute(offset: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=offset)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_records(df: DataFrame, *sort_by: str) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as timezone-aware datetimes."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_by]) if sort_by else table
    ).to_pylist()


def column(df: DataFrame, name: str, *sort_by: str) -> list:
    return [row[name] for row in collect_records(df, *(sort_by or [name]))]


def list_data_files(table_path: str) -> set[Path]:
    """Return a table's Parquet files, excluding hidden directories."""
    return {
        path
        for path in Path(table_path).rglob("*.parquet")
        if not any(
            part.startswith(("_", ".")) for part in path.relative_to(table_path).parts
        )
    }


def make_reading(offset: float, location_id: int = 1, **values) -> dict:
    return {"observed_at": minute(offset), "location_id": location_id, **values}


def make_station(location_id: int, x: float, y: float, code: str | None = None) -> dict:
    return {
        "location_id": location_id,
        "x_coordinate": x,
        "y_coordinate": y,
        "station_code": code,
    }


def document(
    times=(0, 10, 20), x=5.18, y=52.1, code="01234", value=1.0, **measures
) -> dict:
    """Build a document, filling omitted measures with ``value``. Integer times are minute offsets."""
    timestamps = [
        f"{minute(t):%Y-%m-%dT%H:%M:%SZ}" if type(t) is int else t for t in times
    ]
    measures = {
        **{name: [value] * len(timestamps) for name in schemas.MEASURES},
        **measures,
    }
    return {
        IDENTIFIER_KEY: code,
        "domain": {
            "axes": {
                "x": {"values": [x]},
                "y": {"values": [y]},
                "t": {"values": timestamps},
            }
        },
        "ranges": {name: {"values": values} for name, values in measures.items()},
    }


def response(
    response_id: int, body: dict | str | None, status: int | None = 200, **overrides
) -> dict:
    return {
        "response_id": response_id,
        "received_at": MIDNIGHT,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **overrides,
    }


def responses(
    spark: SparkSession, *bodies: dict | str | None, first_id: int = 1
) -> DataFrame:
    rows = [
        response(response_id, body) for response_id, body in enumerate(bodies, first_id)
    ]
    return make_dataframe(spark, schemas.RESPONSES, rows)
