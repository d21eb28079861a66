"""Exact spatial joins, implemented as equi-joins on the cells of a 3D Cartesian grid.

Inputs are *points*: DataFrames with a single struct column ``point``, as produced by ``as_points``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stationflow.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_valid_coordinate,
    to_cartesian_km,
)
from stationflow.operators.skew import ROWS_PER_SALT, salted_join
from stationflow.operators.temporal import rows_through_current
from stationflow.schemas import POINT
from stationflow.scratch import materialize

# Nearest-neighbour search stops subdividing once no cell contains more points than this.
LEAF_SIZE = 128
TILE_KEY = ["cell_id", "share"]

_AXES = ("x", "y", "z")
# One micrometre: well above the floating-point error of positions, and the finest grid resolution.
_TOLERANCE_KM = 1e-9


def as_points(df: DataFrame, id_column: str) -> DataFrame:
    """Convert rows with valid coordinates to ``point`` structs of id, lon/lat and Cartesian position."""
    values = [col(id_column), *map(col, POINT), *to_cartesian_km(*POINT)]
    fields = [
        value.alias(name) for name, value in zip(("id", "lon", "lat", *_AXES), values)
    ]
    return df.filter(is_valid_coordinate(*POINT)).select(struct(*fields).alias("point"))


def _distance(a: str, b: str) -> Column:
    return distance_km(
        *[col(f"{point}.{field}") for point in (a, b) for field in ("lon", "lat")]
    )


def _chord_length(radius_km: float) -> float:
    """Return the straight-line distance between points ``radius_km`` apart on the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)


def _vector_norm(components: list[Column]) -> Column:
    return sqrt(reduce(add, [F.pow(component, 2) for component in components]))


def _grid_cell(cell_size: float) -> Column:
    return array(*[floor(col(f"point.{axis}") / cell_size) for axis in _AXES])


def _assign_grid_cell(points: DataFrame, radius_km: float) -> DataFrame:
    """Add each point's ``cell`` in a grid whose cell size is the search diameter."""
    return points.withColumn(
        "cell", _grid_cell(2 * (_chord_length(radius_km) + _TOLERANCE_KM))
    )


def _explode_candidate_cells(points: DataFrame, radius_km: float) -> DataFrame:
    """Explode each point into every ``_assign_grid_cell`` cell that may hold a point within the radius."""
    search_radius = _chord_length(radius_km) + _TOLERANCE_KM
    for axis in _AXES:
        bounds = [
            floor((col(f"point.{axis}") + offset) / (2 * search_radius))
            for offset in (-search_radius, search_radius)
        ]
        points = points.withColumn(axis, explode(sequence(*bounds)))
    return points.select("point", array(*_AXES).alias("cell"))


def _compute_bounding_boxes(
    points: DataFrame, cell_size: float, parent_cell_size: float
) -> DataFrame:
    """Return each non-empty cell's ``parent`` and a ``box`` with its count, first point and bounds."""
    bounds = [F.min(f"point.{axis}").alias(f"low_{axis}") for axis in _AXES]
    bounds += [F.max(f"point.{axis}").alias(f"high_{axis}") for axis in _AXES]
    box = struct("cell", count("*").alias("n"), F.min("point").alias("first"), *bounds)
    cells = points.withColumns(
        {"parent": _grid_cell(parent_cell_size), "cell": _grid_cell(cell_size)}
    )
    return materialize(
        cells.groupBy("parent", "cell").agg(box.alias("box")).drop("cell")
    )


def _link_cell_members(
    points: DataFrame, boxes: DataFrame, cell_size: float
) -> DataFrame:
    """Return an edge from each point (``left_id``) to the first point of its cell (``right_id``)."""
    joined = points.join(boxes, _grid_cell(cell_size) == col("box.cell"))
    return joined.selectExpr("point.id AS left_id", "box.first.id AS right_id")


def _find_nearby_cells(boxes: DataFrame, radius_km: float) -> DataFrame:
    """Find pairs of cells whose first points are within ``radius_km``.

    The grid geometry limits each cell to a few matches, so the join needs no salting.
    """
    first_points = boxes.select(col("box.first").alias("point"))
    return find_pairs_within_radius(
        first_points, first_points, radius_km, join=lambda a, b, key: a.join(b, key)
    )


def _as_pairs(joined: DataFrame) -> DataFrame:
    return joined.select(
        col("seeker.id").alias("left_id"),
        col("point.id").alias("right_id"),
        _distance("seeker", "point").alias("distance_km"),
    )


def find_pairs_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    join: Callable[[DataFrame, DataFrame, str], DataFrame] = salted_join,
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``distance_km`` for pairs at most ``radius_km`` apart.

    The cell size is the search diameter, so each left point probes eight cells. The default
    ``join`` salts dense cells to distribute them across tasks.
    """
    probes = _explode_candidate_cells(left, radius_km).withColumnRenamed(
        "point", "seeker"
    )
    candidates = join(probes, _assign_grid_cell(right, radius_km), "cell")
    return _as_pairs(candidates).filter(col("distance_km") <= radius_km)


def assign_join_tiles(
    query_points: DataFrame,
    source_points: DataFrame,
    radius_km: float,
    tile_size: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Assign each query point (``seeker``) to one tile, and each ``source`` to all candidate tiles.

    Both results include the point's ``id``. A tile is a grid cell, or one salt bucket of a cell
    with more than ``tile_size`` query points. Time series joined to these results can be matched
    to their neighbours on the tile key, without materializing point pairs.
    """
    query_points = _assign_grid_cell(query_points, radius_km)
    n_tiles = ceil(count("*") / tile_size).alias("n_tiles")
    cells = materialize(
        query_points.groupBy("cell").agg(F.min("point.id").alias("cell_id"), n_tiles)
    )

    def assign_tiles(points: DataFrame, alias: str, salt: Column) -> DataFrame:
        salted = points.join(cells, "cell").withColumn("share", salt)
        return materialize(
            salted.select("point.id", *TILE_KEY, salted.point.alias(alias))
        )

    point_salt = pmod(xxhash64("point.id"), "n_tiles")
    all_salts = explode(sequence(lit(0), col("n_tiles") - 1))
    source_candidates = _explode_candidate_cells(source_points, radius_km)
    return assign_tiles(query_points, "seeker", point_salt), assign_tiles(
        source_candidates, "source", all_salts
    )


def _source_chord_length() -> Column:
    deltas = [col(f"seeker.{axis}") - col(f"source.{axis}") for axis in _AXES]
    return sqrt(reduce(add, [delta * delta for delta in deltas]))


def source_distance_km() -> Column:
    """Return the great-circle distance from ``seeker`` to ``source``, using Cartesian positions."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * asin(least(_source_chord_length() / diameter, lit(1.0)))


def source_is_within(radius_km: float) -> Column:
    """Return whether ``source`` is within ``radius_km`` of ``seeker``.

    Chord lengths are compared first, so only borderline cases need trigonometry.
    """
    margin = _source_chord_length() - _chord_length(radius_km)
    exact_check = _distance("seeker", "source") <= radius_km
    return when(F.abs(margin) > _TOLERANCE_KM, margin < 0).otherwise(exact_check)


def assign_areas(
    points: DataFrame, width_km: float, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Map each point ``id`` to an ``area``, and each area to every ``nearby_area``, including itself.

    Aggregating by area approximates a neighbourhood at a cost independent of point density.
    """
    boxes = _compute_bounding_boxes(points, width_km, width_km)
    nearby_areas = (
        _find_nearby_cells(boxes, radius_km)
        .drop("distance_km")
        .toDF("area", "nearby_area")
    )
    return (
        materialize(_link_cell_members(points, boxes, width_km).toDF("id", "area")),
        nearby_areas,
    )


def nearest(
    left: DataFrame, right: DataFrame, k: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find the ``k`` nearest right points for each left point, breaking ties by lowest id.

    There is no distance limit. The search refines the grid level by level, pruning cells that
    cannot contain one of a left point's nearest neighbours. This limits the candidates to a few
    cells per left point, even for remote left points or dense clusters of right points.
    """
    targets = materialize(right)
    cell_size, root_cells = _compute_covering_cells(targets)
    frontier = left.select(
        col("point").alias("seeker"), explode(root_cells).alias("parent")
    )
    while True:
        cell_size, boxes = cell_size / 4, _compute_bounding_boxes(
            targets, cell_size / 4, cell_size
        )
        frontier = _prune_candidate_cells(frontier.join(boxes, "parent"), k)
        if (
            cell_size < _TOLERANCE_KM
            or boxes.filter(col("box.n") > leaf_size).isEmpty()
        ):
            break
        frontier = materialize(frontier)

    # Round to whole micrometres so that equidistant points are ordered by id, not floating-point noise.
    micrometres = rint(col("distance_km") / _TOLERANCE_KM)
    distance_window = Window.partitionBy("left_id").orderBy(micrometres, "right_id")
    return (
        _as_pairs(frontier.join(targets, col("parent") == _grid_cell(cell_size)))
        .withColumn("nearness", row_number().over(distance_window))
        .filter(col("nearness") <= k)
    )


def _compute_covering_cells(points: DataFrame) -> tuple[float, Column]:
    """Return a cell size spanning the extent of ``points``, and the cells of that size covering them."""
    bound_aggs = [
        zeroifnull(agg_fn(f"point.{axis}"))
        for axis in _AXES
        for agg_fn in (F.min, F.max)
    ]
    bounds_row = points.agg(*bound_aggs).first()
    bounds = list(zip(bounds_row[::2], bounds_row[1::2]))
    cell_size = max(high - low for low, high in bounds) + _TOLERANCE_KM
    indexes = [
        range(math.floor(low / cell_size), math.floor(high / cell_size) + 1)
        for low, high in bounds
    ]
    return cell_size, lit([list(cell) for cell in product(*indexes)]).cast(
        "array<array<bigint>>"
    )


def _prune_candidate_cells(candidates: DataFrame, k: int) -> DataFrame:
    """Drop cells entirely beyond the upper bound on a query point's ``k``-th neighbour distance."""
    axis_offsets = [
        (
            expr(f"box.low_{axis} - seeker.{axis}"),
            expr(f"seeker.{axis} - box.high_{axis}"),
        )
        for axis in _AXES
    ]
    min_distance = _vector_norm(
        [greatest(below, above, lit(0.0)) for below, above in axis_offsets]
    )
    max_distance = _vector_norm([least(below, above) for below, above in axis_offsets])
    query_window = Window.partitionBy("id")
    cumulative_count = F.sum("box.n").over(
        rows_through_current(query_window.orderBy("far"))
    )
    return (
        candidates.withColumns(
            {"id": col("seeker.id"), "near": min_distance, "far": max_distance}
        )
        .withColumn(
            "enough", when(cumulative_count >= k, col("far")).otherwise(math.inf)
        )
        .withColumn("enough", F.min("enough").over(query_window))
        .filter(col("near") <= col("enough") + _TOLERANCE_KM)
        .select("seeker", col("box.cell").alias("parent"))
    )


def build_spanning_edges(points: DataFrame, radius_km: float) -> DataFrame:
    """Build a sparse edge list with the same connected components as all pairs within ``radius_km``.

    Cells are small enough that all points in a cell are within the radius of each other, so each
    point is connected to its cell's first point. A pair of cells needs at most one edge. If neither
    their first points nor their bounding boxes determine whether they are connected, both cells
    are subdivided until the pair is resolved.
    """
    chord = _chord_length(radius_km)
    cell_size = max(chord / 2, _TOLERANCE_KM)
    boxes = _compute_bounding_boxes(points, cell_size, cell_size)
    edges = [_link_cell_members(points, boxes, cell_size)]
    pairs = materialize(
        _find_nearby_cells(boxes, 3 * radius_km)
        .filter("left_id < right_id")
        .join(boxes.selectExpr("box.first.id AS left_id", "box AS a"), "left_id")
        .join(boxes.selectExpr("box.first.id AS right_id", "box AS b"), "right_id")
    )
    edge_key = ["left_id", "right_id"]
    gaps = [
        expr(f"greatest(a.low_{x} - b.high_{x}, b.low_{x} - a.high_{x}, 0)")
        for x in _AXES
    ]
    may_connect = (_vector_norm(gaps) <= chord + _TOLERANCE_KM) & expr("a.n + b.n > 2")
    while True:
        connected = pairs.filter(_distance("a.first", "b.first") <= radius_km).select(
            edge_key
        )
        edges.append(connected)
        unresolved = pairs.filter(may_connect).join(connected, edge_key, "left_anti")
        if cell_size <= _TOLERANCE_KM or unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edges)
        cell_size, child_boxes = cell_size / 2, _compute_bounding_boxes(
            points, cell_size / 2, cell_size
        )
        pairs = materialize(
            unresolved.selectExpr(*edge_key, "a.cell AS of_a", "b.cell AS of_b")
            .join(child_boxes.selectExpr("parent AS of_a", "box AS a"), "of_a")
            .join(child_boxes.selectExpr("parent AS of_b", "box AS b"), "of_b")
        )
