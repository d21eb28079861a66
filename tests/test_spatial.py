"""Compare spatial operators with brute force, including clusters at a pole and the antimeridian."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from stationflow import schemas
from stationflow.operators.components import connected_components
from stationflow.operators.skew import salted_join
from stationflow.operators.spatial import (
    as_points,
    nearest,
    find_pairs_within_radius,
    build_spanning_edges,
)
from tests.builders import make_dataframe, make_station


def scatter(seed, n, spread_degrees, centres=((5, 52), (180, -17), (0, 90))):
    rng = np.random.default_rng(seed)
    points = rng.choice(centres, n) + rng.normal(0, spread_degrees, (n, 2))
    return np.column_stack(
        [(points[:, 0] + 180) % 360 - 180, 90 - np.abs(90 - points[:, 1])]
    )


def make_points_dataframe(spark, points):
    rows = [
        make_station(location_id, x, y)
        for location_id, (x, y) in enumerate(points.tolist())
    ]
    return as_points(make_dataframe(spark, schemas.LOCATIONS, rows), "location_id")


def compute_distances(left, right):
    def to_unit_vectors(points):
        lon, lat = np.radians(points).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    chords = np.linalg.norm(
        to_unit_vectors(left)[:, None] - to_unit_vectors(right)[None], axis=2
    )
    return 2 * 6371 * np.arcsin(np.minimum(chords / 2, 1))


def reference_connected_components(n_nodes, edges):
    labels = np.arange(n_nodes)
    for a, b in edges:
        if labels[a] != labels[b]:
            labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


@pytest.mark.parametrize(
    ("radius_km", "rows_per_salt"), [(50, 1000), (50, 5), (30_000, 1000)]
)
def test_pairs_within_radius_match_brute_force(spark, radius_km, rows_per_salt):
    left = scatter(1, 100, 0.5)
    right = scatter(2, 150, 0.5)
    join = partial(salted_join, rows_per_salt=rows_per_salt)
    pairs_df = find_pairs_within_radius(
        make_points_dataframe(spark, left),
        make_points_dataframe(spark, right),
        radius_km,
        join,
    )
    expected = np.argwhere(compute_distances(left, right) <= radius_km).tolist()
    assert sorted([row.left_id, row.right_id] for row in pairs_df.collect()) == expected


def test_nearest_handles_dense_clusters_and_antipodal_points(spark):
    right = np.vstack([scatter(3, 300, 2), scatter(4, 300, 0.001, centres=[(5, 52)])])
    left = np.vstack(
        [scatter(5, 40, 0.002), scatter(6, 40, 20), [[-175, -52]], right[:3]]
    )
    left = left[np.abs(left[:, 1]) <= 90]
    nearest_df = nearest(
        make_points_dataframe(spark, left),
        make_points_dataframe(spark, right),
        k=3,
        leaf_size=16,
    )
    ranked_ids = [
        row.right_id for row in nearest_df.orderBy("left_id", "nearness").collect()
    ]
    assert (
        ranked_ids
        == np.argsort(compute_distances(left, right), axis=1)[:, :3].ravel().tolist()
    )


@pytest.mark.parametrize("n_targets", [0, 1, 2])
def test_nearest_returns_all_targets_when_fewer_than_k(spark, n_targets):
    left = scatter(7, 4, 1)
    right = scatter(8, n_targets, 1).reshape(-1, 2)
    nearest_df = nearest(
        make_points_dataframe(spark, left), make_points_dataframe(spark, right), k=3
    )
    assert nearest_df.count() == 4 * n_targets


def test_spanning_edges_preserve_components_with_fewer_edges_than_all_pairs(spark):
    points = np.vstack(
        [scatter(9, 500, 0.005), scatter(10, 500, 1e-6, centres=[(5, 52)])]
    )
    edges = build_spanning_edges(make_points_dataframe(spark, points), 0.1).collect()
    all_pairs = np.argwhere(np.triu(compute_distances(points, points) <= 0.1, 1))
    assert reference_connected_components(
        len(points), edges
    ) == reference_connected_components(len(points), all_pairs)
    assert len(edges) < 3 * len(points) < len(all_pairs) / 10


def test_connected_components_handles_long_shuffled_chain_and_star(spark):
    chain = np.random.default_rng(11).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(299, leaf) for leaf in range(200, 299)],
        (300, 300),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert [
        roots.get(node, node) for node in range(301)
    ] == reference_connected_components(301, edges)
