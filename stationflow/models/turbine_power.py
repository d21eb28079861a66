"""A fleet-wide power curve: turbine load as a function of hub-height wind speed.

Station wind speed is extrapolated to hub height with a power law and corrected for air density.
Both the shear exponent and the power curve are fitted to the training data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    rint,
    when,
)

from stationflow.functions.instants import SLOT
from stationflow.functions.limits import MeasureLimits
from stationflow.functions.numbers import clamp, finite_or_null
from stationflow.operators.energy import running_with_weather
from stationflow.operators.wind import air_density
from stationflow.schemas import PRESSURE, TEMPERATURE, WIND
from stationflow.spans import Span

SHEAR_EXPONENTS = (0.0, 0.1, 0.15, 0.2, 0.3)
_REFERENCE_HUB_HEIGHT_M = 100.0
_STANDARD_AIR_DENSITY = 1.225
# Samples are counted in a fixed-size histogram of wind bins by load levels, so the fit uses exact
# integer arithmetic and does not depend on row order.
_BIN_MS, _N_BINS, _LOAD_LEVELS = 0.25, 240, 500
# A bin with this many samples gets a smoothing bandwidth of one bin.
_MIN_RELIABLE_BIN_COUNT = 50


def _hub_wind_in_bins(limits: MeasureLimits, shear: Column | float) -> Column:
    """Normalise station wind to the reference hub height and standard air density, in bin widths."""
    height = finite_or_null("hub_height_m")
    height_ratio = coalesce(
        when(height > 0, height / _REFERENCE_HUB_HEIGHT_M), lit(1.0)
    )
    density = air_density(limits.plausible(PRESSURE), limits.plausible(TEMPERATURE))
    density_ratio = coalesce(clamp(density / _STANDARD_AIR_DENSITY, 0.5, 1.5), lit(1.0))
    wind = col(WIND) * F.pow(height_ratio, shear) * cbrt(density_ratio)
    return clamp(wind / _BIN_MS, 0.0, _N_BINS - 1.0)


def _smooth_loads(
    bins: np.ndarray, loads: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Smooth loads with a Gaussian kernel (wider for sparse bins) and interpolate to every bin."""
    bandwidth = np.maximum(np.sqrt(_MIN_RELIABLE_BIN_COUNT / counts), 0.5)
    weights = counts * np.exp(-0.5 * ((bins[:, None] - bins) / bandwidth[:, None]) ** 2)
    smoothed_bins, smoothed_loads = (
        weights @ values / weights.sum(axis=1) for values in (bins, loads)
    )
    order = np.argsort(smoothed_bins)
    return np.interp(range(_N_BINS + 1), smoothed_bins[order], smoothed_loads[order])


@dataclass(frozen=True)
class PowerCurve:
    """A shear exponent and the median load for each wind speed bin, starting at 0 m/s."""

    shear: float
    loads: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, limits: MeasureLimits) -> PowerCurve | None:
        """Fit with the shear that minimises within-bin variance; return ``None`` on empty input."""
        load = clamp(col("power_kw") / col("rated_kw"), 0.0, 1.0)
        bins = (
            train_df.withColumn("shear", explode(lit(list(SHEAR_EXPONENTS))))
            .groupBy(
                "shear",
                rint(_hub_wind_in_bins(limits, col("shear"))).alias("bin"),
                rint(load * _LOAD_LEVELS).cast("long").alias("level"),
            )
            .agg(count("*").alias("n"))
            .groupBy("shear", "bin")
            .agg(
                expr("percentile(level, 0.5, n) AS median"),
                expr("sum(n) AS n_examples"),
                expr(
                    "sum(n * level * level) - pow(sum(n * level), 2) / sum(n) AS scatter"
                ),
            )
            .collect()
        )
        if not bins:
            return None
        curves = {
            shear: sorted(b for b in bins if b.shear == shear)
            for shear in SHEAR_EXPONENTS
        }
        shear = min(
            curves, key=lambda exponent: sum(b.scatter for b in curves[exponent])
        )
        observed = np.array(
            [(b.bin, b.median / _LOAD_LEVELS, b.n_examples) for b in curves[shear]]
        )
        return cls(shear, tuple(_smooth_loads(*observed.T).tolist()))

    def predict_kw(self, limits: MeasureLimits) -> Column:
        """Predict power by interpolating between bins; the result is between 0 and rated power."""
        loads = expr(f"array({', '.join(f'{load!r}D' for load in self.loads)})")
        position = _hub_wind_in_bins(limits, self.shear)
        lower_bin = position.cast("int")
        load = loads[lower_bin] + (loads[lower_bin + 1] - loads[lower_bin]) * (
            position - lower_bin
        )
        return least(load, lit(1.0)) * col("rated_kw")


def backtest_power(
    turbine_output: DataFrame,
    turbines: DataFrame,
    readings: DataFrame,
    limits: MeasureLimits,
    train_before: datetime,
) -> DataFrame:
    """Fit on running turbines' measurements before ``train_before`` and predict all later ones."""

    def build_dataset(output_range: Span, weather_range: Span) -> DataFrame:
        output_df = turbine_output.filter(output_range.contains("measured_at"))
        weather_df = readings.filter(weather_range.contains("observed_at"))
        return running_with_weather(output_df, turbines, weather_df, limits).filter(
            "rated_kw > 0"
        )

    train_range = Span(end=train_before)
    curve = PowerCurve.fit(build_dataset(train_range, train_range), limits)
    test_df = build_dataset(Span(train_before), Span(train_before - SLOT))
    predicted = curve.predict_kw(limits) if curve else lit(None).cast("double")
    return test_df.filter(lit(curve is not None)).select(
        "turbine_id", "measured_at", "power_kw", predicted.alias("predicted_kw")
    )
