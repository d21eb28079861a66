"""Spatial neighbour queries over stations and turbines.

Each station's time series is replicated to the few tiles within its search radius. Pairs are
joined and aggregated within a tile and time bucket, so hourly pair rows are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from stationflow.functions.instants import DAY, HOUR, elapsed, floor_timestamp
from stationflow.functions.limits import MeasureLimits
from stationflow.functions.numbers import middle
from stationflow.operators.components import connected_components
from stationflow.operators.ordered import compute_exact_median
from stationflow.operators.skew import MAX_COLLECTED_GROUP_SIZE, aggregate_by_group_size
from stationflow.operators.spatial import (
    TILE_KEY,
    as_points,
    assign_join_tiles,
    nearest,
    source_distance_km,
    source_is_within,
    build_spanning_edges,
)
from stationflow.operators.summaries import CONDITIONS, compute_hourly_means
from stationflow.schemas import STATION_HOUR, TEMPERATURE, WIND
from stationflow.scratch import materialize

NEIGHBOUR_RADIUS_KM = 50.0
SAME_SITE_RADIUS_KM = 0.1
# Distances are clamped to this minimum to keep inverse distance weights finite.
_MIN_WEIGHTING_DISTANCE_KM = 0.1
# A series whose values span less than this counts as constant.
_CONSTANT_SERIES_TOLERANCE = 1e-6
_WEEK = 7 * DAY


def _assign_station_tiles(
    stations: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    points = as_points(stations, "location_id")
    return assign_join_tiles(points, points, radius_km)


def _join_within_radius(
    targets: DataFrame, sources: DataFrame, period_col: str, radius_km: float
) -> DataFrame:
    """Join targets to sources within ``radius_km`` in the same period, partitioned for aggregation."""
    join_key = [*TILE_KEY, period_col]
    candidates = targets.repartition(*join_key).join(
        sources.repartition(*join_key).hint("merge"), join_key
    )
    return candidates.filter(source_is_within(radius_km))


def nearest_stations(
    turbines: DataFrame, stations: DataFrame, readings: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest stations that have readings, per turbine with valid coordinates."""
    reporting_stations = stations.join(
        readings.select("location_id").distinct(), "location_id", "left_semi"
    )
    neighbours = nearest(
        as_points(turbines, "turbine_id"),
        as_points(reporting_stations, "location_id"),
        k,
    )
    return neighbours.selectExpr(
        "left_id AS turbine_id", "nearness", "right_id AS location_id", "distance_km"
    )


def interpolate_weather_at_turbines(
    turbines: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    limits: MeasureLimits,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Interpolate hourly weather per turbine, weighting nearby stations by inverse square distance."""
    target_tiles, source_tiles = assign_join_tiles(
        as_points(turbines, "turbine_id"), as_points(stations, "location_id"), radius_km
    )
    hourly_means = materialize(compute_hourly_means(readings, limits, **CONDITIONS))
    sources = hourly_means.join(
        source_tiles.withColumnRenamed("id", "location_id"), "location_id"
    )
    targets = (
        sources.select(*TILE_KEY, "hour_bucket").distinct().join(target_tiles, TILE_KEY)
    )

    weight = F.pow(greatest(source_distance_km(), lit(_MIN_WEIGHTING_DISTANCE_KM)), -2)
    weighted_means = [
        expr(f"sum(weight * {name}) / sum(weight) AS {name}") for name in CONDITIONS
    ]
    return (
        _join_within_radius(targets, sources, "hour_bucket", radius_km)
        .withColumn("weight", weight)
        .groupBy(*TILE_KEY, col("id").alias("turbine_id"), "hour_bucket")
        .agg(count("*").alias("n_stations"), *weighted_means)
        .drop(*TILE_KEY)
    )


def compare_temperature_to_neighbours(
    stations: DataFrame,
    readings: DataFrame,
    limits: MeasureLimits,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_neighbours: int = 2,
    largest_gathered: int = MAX_COLLECTED_GROUP_SIZE,
) -> DataFrame:
    """Compute the deviation of each station's hourly temperature from its neighbours' median."""
    group_key = [*TILE_KEY, *STATION_HOUR, "temperature"]

    def compute_median_in_memory(df: DataFrame) -> DataFrame:
        median = middle(sort_array(collect_list("offered")))
        return df.groupBy(*group_key).agg(count("*").alias("n"), median.alias("median"))

    def compute_median_distributed(df: DataFrame) -> DataFrame:
        return compute_exact_median(df, group_key, "offered")

    target_tiles, source_tiles = _assign_station_tiles(stations, radius_km)
    hourly_means = compute_hourly_means(readings, limits, temperature=TEMPERATURE)
    targets = hourly_means.join(
        target_tiles.withColumnRenamed("id", "location_id"), "location_id"
    )
    sources = hourly_means.toDF("id", "hour_bucket", "offered").join(source_tiles, "id")
    pairs = _join_within_radius(targets, sources, "hour_bucket", radius_km).filter(
        "id <> location_id"
    )
    return (
        aggregate_by_group_size(
            pairs,
            source_tiles.select(TILE_KEY),
            compute_median_in_memory,
            compute_median_distributed,
            largest_gathered,
        )
        .filter(col("n") >= min_neighbours)
        .selectExpr(
            *STATION_HOUR,
            "temperature",
            "n AS n_neighbours",
            "median AS neighbour_median",
            "temperature - median AS deviation",
        )
    )


def compute_wind_correlation(
    stations: DataFrame,
    readings: DataFrame,
    limits: MeasureLimits,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_hours: int = 24,
) -> DataFrame:
    """Compute the Pearson correlation of hourly wind per nearby station pair over shared hours."""
    week = floor_timestamp("hour_bucket", _WEEK)
    entry = struct(elapsed(week, "hour_bucket", HOUR).cast("int"), "wind")
    hour_offsets = sequence(lit(0), lit(_WEEK // HOUR - 1))
    weekly_series = (
        compute_hourly_means(readings, limits, wind=WIND)
        .groupBy(col("location_id").alias("id"), week.alias("week"))
        .agg(map_from_entries(collect_list(entry)).alias("winds"))
        .withColumn(
            "winds", transform(hour_offsets, lambda hour: try_element_at("winds", hour))
        )
    )
    series_a, series_b = (
        weekly_series.join(tiles, "id").withColumnsRenamed(
            {"id": f"location_{side}", "winds": side}
        )
        for side, tiles in zip("ab", _assign_station_tiles(stations, radius_km))
    )
    both_vary = (
        least(*[F.max(side) - F.min(side) for side in ("a", "b")])
        >= _CONSTANT_SERIES_TOLERANCE
    )
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        _join_within_radius(series_a, series_b, "week", radius_km)
        .filter("location_a < location_b")
        .select("location_a", "location_b", inline(arrays_zip("a", "b")))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("location_a", "location_b")
        .agg(
            count("*").alias("n_hours"),
            avg(col("a") - col("b")).alias("mean_difference"),
            when(both_vary, pearson).alias("correlation"),
        )
        .filter(col("n_hours") >= min_hours)
    )


def group_stations_into_sites(
    stations: DataFrame, radius_km: float = SAME_SITE_RADIUS_KM
) -> DataFrame:
    """Group stations transitively connected by a shared code or a distance within ``radius_km``."""
    stations_with_code = stations.filter(col("station_code") != "")
    # Linking each station to its code's lowest ID yields the same components as linking all pairs.
    min_ids = materialize(
        stations_with_code.groupBy("station_code").agg(
            F.min("location_id").alias("lowest")
        )
    )
    code_edges = stations_with_code.join(min_ids, "station_code").select(
        "location_id", "lowest"
    )
    distance_edges = build_spanning_edges(as_points(stations, "location_id"), radius_km)
    roots = connected_components(code_edges.union(distance_edges)).withColumnRenamed(
        "node", "location_id"
    )
    sites = materialize(
        stations.join(roots, "location_id", "left").select(
            "location_id", coalesce("root", "location_id").alias("site_id")
        )
    )
    site_sizes = materialize(
        sites.groupBy("site_id").agg(count("*").alias("n_members"))
    )
    return sites.join(site_sizes, "site_id").select(
        "location_id", "site_id", "n_members"
    )
