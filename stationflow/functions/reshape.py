"""Unpivot columns into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, stack


def stack_rows(rows: Mapping[str, Sequence[Column | str]], *columns: str) -> Column:
    """Build a ``stack`` expression that emits ``(label, *values)`` for each entry in ``rows``."""
    exprs = [expr for label, values in rows.items() for expr in (lit(label), *values)]
    return stack(lit(len(rows)), *exprs).alias(*columns)
