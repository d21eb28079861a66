"""Pass input columns through joins and shuffles without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

PASSTHROUGH_COLUMN = "given"


def pack_passthrough(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack all input columns into one struct and select it alongside ``columns``."""
    return df.select(struct("*").alias(PASSTHROUGH_COLUMN), *columns)


def unpack_passthrough(df: DataFrame, *output_cols: str) -> DataFrame:
    """Unpack the struct and append ``output_cols``, which replace columns of the same name."""
    names = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *[df[PASSTHROUGH_COLUMN][name].alias(name) for name in names], *output_cols
    )
