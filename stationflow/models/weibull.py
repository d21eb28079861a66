"""Maximum-likelihood Weibull fits of wind speed, for all stations at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exp,
    expr,
    floor,
    lit,
    log,
    sort_array,
    when,
)

from stationflow.functions.limits import MeasureLimits
from stationflow.schemas import WIND
from stationflow.scratch import materialize

# ``depth``, or log(max speed / speed), is binned on a log scale. Double precision limits a station
# to under 750,000 bins regardless of row count, and binning adds a relative error of about 1e-9.
_BINS_PER_E_FOLD = 16_384
# shape * mean_depth lies between 1 and roughly log(n_values), so the search starts at 8 and
# covers a factor of 8 in each direction.
_START, _REACH = 8.0, 8.0
_BISECTION_ITERATIONS = 32


def _weighted_bin_sum(term_fn) -> Column:
    return aggregate(
        "bins", lit(0.0), lambda acc, b: acc + b["n"] * term_fn(b["depth"])
    )


def _solve_shape(mean_depth: Column) -> Column:
    """Solve the likelihood equation by bisection; it increases monotonically with the shape."""

    def bisection_step(shape: Column, factor: Column) -> Column:
        residual = _weighted_bin_sum(
            lambda depth: (shape * (mean_depth - depth) - 1.0) * exp(-shape * depth)
        )
        return when(residual > 0, shape / factor).otherwise(shape * factor)

    factors = [_REACH ** (0.5**step) for step in range(1, _BISECTION_ITERATIONS + 1)]
    return aggregate(lit(factors), _START / mean_depth, bisection_step)


def fit_weibull(
    readings: DataFrame, limits: MeasureLimits, min_values: int = 100
) -> DataFrame:
    """Fit shape and scale for stations with at least ``min_values`` positive speeds, not all equal.

    Speeds are transformed to ``depth``, log(station maximum / speed), so exponentiation cannot
    overflow. Each station is aggregated to one row holding a bounded histogram of depths, so the
    solver iterates within that row instead of rescanning the readings on every iteration.
    """
    speeds = readings.filter(limits.are_plausible(WIND) & (col(WIND) > 0))
    station_stats = materialize(
        speeds.groupBy("location_id")
        .agg(
            count("*").alias("n_values"),
            F.max(WIND).alias("top"),
            F.min(WIND).alias("least"),
        )
        .filter((col("n_values") >= min_values) & expr("least < top"))
    )
    station_cols = ["location_id", "n_values", "top"]
    depth = log(col("top") / col(WIND))
    n_values = col("n_values")
    shape = col("weibull_shape")
    scaled_moment = _weighted_bin_sum(lambda value: exp(-shape * value)) / n_values
    return (
        speeds.groupBy("location_id", WIND)
        .agg(count("*").alias("n"))
        .join(station_stats, "location_id")
        .withColumn("depth", depth)
        .groupBy(*station_cols, floor(log("depth") * _BINS_PER_E_FOLD))
        .agg(expr("struct(sum(n * depth) / sum(n) AS depth, sum(n) AS n) AS bin"))
        .groupBy(*station_cols)
        .agg(sort_array(collect_list("bin")).alias("bins"))
        .withColumn("mean_depth", _weighted_bin_sum(lambda value: value) / n_values)
        .withColumn("weibull_shape", _solve_shape(col("mean_depth")))
        .select(
            "location_id",
            n_values,
            shape,
            (col("top") * F.pow(scaled_moment, 1 / shape)).alias("weibull_scale"),
        )
    )
