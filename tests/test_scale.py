"""Test query plan structure and code paths that only run on large or skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from stationflow.operators import ordered
from stationflow.operators.energy import with_latest_weather
from stationflow.operators.neighbours import compare_temperature_to_neighbours
from stationflow.operators.skew import salted_join
from stationflow.operators.spatial import (
    TILE_KEY,
    as_points,
    assign_join_tiles,
    find_pairs_within_radius,
    source_is_within,
)
from stationflow.operators.summaries import hourly_statistics
from stationflow.plans.catalog import discover_queries
from stationflow.scratch import materialize
from stationflow.sources.inputs import InputTables
from tests.comparison import assert_same_rows, run_named_sql


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that small test tables span multiple blocks."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def skewed(spark, many_blocks):
    """Return a skewed DataFrame in which about two thirds of the rows have key 0."""
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 50, 0) AS key", "id", "hash(id) AS v"
    )


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name: str) -> str:
        discover_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_hot_key_aggregate_across_blocks_matches_single_window(skewed):
    blocks = materialize(ordered.assign_range_blocks(skewed, "key", "id"))
    assert blocks.filter("key = 0").select(ordered.BLOCK).distinct().count() > 3
    actual = ordered.with_preceding_aggregate(
        blocks, "top", ordered.MAX_AGGREGATE, col("v"), ["key"], ["id"]
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select("id", F.max("v").over(preceding_window).alias("top"))
    assert_same_rows(actual.select("id", "top"), expected)


def test_row_numbers_are_consecutive_across_blocks(skewed):
    blocks = materialize(ordered.assign_range_blocks(skewed, "id"))
    numbered = ordered.with_row_number(blocks, "number", ["id"], after=2**40)
    assert numbered.filter(col("number") == col("id") + 2**40 + 1).count() == 3000


def test_salted_join_matches_unsalted_join(spark, skewed):
    right = spark.range(200).selectExpr("id % 60 AS key", "id AS other")
    salted = salted_join(skewed, right, "key", rows_per_salt=100)
    assert_same_rows(salted, skewed.join(right, "key"))


def test_salted_join_splits_every_hot_key_across_partitions(spark, many_blocks):
    left = spark.range(1500 * 60).selectExpr("id % 1500 AS key", "id")
    joined = salted_join(left, spark.range(1500).toDF("key"), "key", rows_per_salt=3)
    partition_counts = (
        joined.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partition_counts.filter("count > 1").count() == 1500


def test_salted_weather_asof_join_matches_reference_sql(spark, sample_dir):
    inputs = InputTables(spark, sample_dir)
    tables = inputs.turbine_output(), inputs.turbines(), inputs.readings()
    actual = with_latest_weather(*tables, turbines_per_salt=1)
    assert_same_rows(actual, run_named_sql("turbine_weather_asof", sample_dir))


def test_spatial_join_matches_each_pair_once_when_cells_are_split(spark, sample_dir):
    points = as_points(InputTables(spark, sample_dir).locations(), "location_id")
    query_points, source_points = assign_join_tiles(points, points, 50, tile_size=2)
    pairs = query_points.join(source_points, TILE_KEY).filter(source_is_within(50))
    expected = find_pairs_within_radius(points, points, 50).drop("distance_km")
    assert query_points.filter("share > 0").count() > 0
    assert_same_rows(
        pairs.select("seeker.id", "source.id").toDF(*expected.columns), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "neighbour_temperature_check",
        "weather_at_coordinates",
        "station_wind_correlation",
    ],
)
def test_pairs_are_aggregated_before_any_shuffle(plan_of, name):
    post_join_plan = plan_of(name).partition("SortMergeJoin")[0]
    assert re.findall("Aggregate|Exchange", post_join_plan)[-1] == "Aggregate"
    assert post_join_plan.count("Exchange") == (name == "station_wind_correlation")


@pytest.mark.parametrize("name", ["out_of_order_arrivals", "station_point_history"])
def test_ordered_queries_propagate_state_across_blocks(
    spark, awkward_dir, many_blocks, name
):
    actual = discover_queries()[name](spark, awkward_dir)
    assert_same_rows(actual, run_named_sql(name, awkward_dir))


def test_hourly_statistics_for_large_groups_match_reference_sql(
    spark, awkward_dir, many_blocks
):
    actual = hourly_statistics(
        InputTables(spark, awkward_dir).readings(), largest_gathered=1
    )
    assert "Union" in actual._jdf.queryExecution().toString()
    assert_same_rows(actual, run_named_sql("hourly_statistics", awkward_dir))


def test_medians_for_large_neighbourhoods_match_reference_sql(
    spark, awkward_dir, many_blocks
):
    inputs = InputTables(spark, awkward_dir)
    tables = inputs.locations(), inputs.readings(), inputs.limits()
    actual = compare_temperature_to_neighbours(*tables, largest_gathered=2)
    assert_same_rows(actual, run_named_sql("neighbour_temperature_check", awkward_dir))


def test_hourly_averages_shuffle_only_partial_aggregates(plan_of):
    plan = plan_of("hourly_averages")
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "partial_avg" in plan and "inserted_at" not in plan


def test_preview_uses_top_k_instead_of_full_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("preview_readings")


def test_range_filters_are_pushed_down_to_scan(plan_of):
    assert "LessThanOrEqual(ff_10m_10,60.0)" in plan_of("wind_rose")


def test_bodies_are_parsed_in_jvm_without_reparsing_for_filters(plan_of):
    plan = plan_of("explode_observations")
    assert plan.count("from_json(") == 2
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["sudden_steps", "turbine_weather_asof"])
def test_ordered_windows_are_partitioned_by_block(plan_of, name):
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", plan_of(name))
    assert windows and all("block" in window for window in windows)


@pytest.mark.parametrize(
    "name", ["nearest_stations", "weather_at_coordinates", "backfill_requests"]
)
def test_plans_avoid_cartesian_and_nested_loop_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))
