"""Range checks for each measure, expressed as column predicates."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stationflow.functions.numbers import MAX_DOUBLE
from stationflow.schemas import MEASURES


@dataclass(frozen=True)
class MeasureLimit:
    """A measure's inclusive range and its maximum plausible change over ten minutes."""

    min_value: float = -math.inf
    max_value: float = math.inf
    max_step: float = math.inf


class MeasureLimits:
    """Per-measure limits, inlined as literals in query plans to allow predicate pushdown."""

    def __init__(self, limits_by_measure: Mapping[str, MeasureLimit] | None = None):
        self._by_measure = dict(limits_by_measure or {})

    @classmethod
    def from_table(cls, measure_limits: DataFrame) -> MeasureLimits:
        """Load limits from at most one row per measure. Null, NaN or missing means unbounded."""
        rows = measure_limits.filter(col("measure_name").isin(*MEASURES)).take(
            len(MEASURES) + 1
        )
        limits_by_measure = {}
        for row in rows:
            if row.measure_name in limits_by_measure:
                raise ValueError(f"{row.measure_name} has more than one row of limits")
            bounds = {
                name: row[name] for name in ("min_value", "max_value", "max_step")
            }
            limits_by_measure[row.measure_name] = MeasureLimit(
                **{
                    name: v
                    for name, v in bounds.items()
                    if v is not None and not math.isnan(v)
                }
            )
        return cls(limits_by_measure)

    def __getitem__(self, measure: str) -> MeasureLimit:
        return self._by_measure.get(measure, MeasureLimit())

    def are_plausible(self, *measures: str) -> Column:
        """Check that all the given measures are finite and within range."""
        predicates = [
            col(measure).between(
                max(self[measure].min_value, -MAX_DOUBLE),
                min(self[measure].max_value, MAX_DOUBLE),
            )
            for measure in measures
        ]
        return reduce(and_, predicates)

    def plausible(self, measure: str) -> Column:
        """Return the measure's value if it is finite and within range, otherwise null."""
        return when(self.are_plausible(measure), col(measure))
