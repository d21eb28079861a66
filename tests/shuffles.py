"""Test helpers for inspecting which columns a Spark job shuffles."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def planned_shuffles(
    spark: SparkSession, broadcast_up_to: str = "-1"
) -> Iterator[list[set[str]]]:
    """Capture the column names of each shuffle planned for Parquet writes within the context."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        with redirect_stdout(io.StringIO()) as plan:
            writer._df.explain("formatted")
        exchange_inputs = re.findall(
            r"^\(\d+\) Exchange\s+Input (.*)", plan.getvalue(), re.M
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_write(writer, path)

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_up_to),
        pytest.MonkeyPatch.context() as patch,
    ):
        patch.setattr(DataFrameWriter, "parquet", explain_and_write)
        yield shuffles
