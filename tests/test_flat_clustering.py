import math
import random
from collections import defaultdict

import numpy as np
import pytest

from sparkmine.clustering.dbscan import dbscan
from sparkmine.clustering.kmeans import fit_kmeans
from sparkmine.clustering.online_kmeans import sequential_kmeans
from sparkmine.plans import specimens
from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted_rows

POINTS_SQL = "SELECT specimen_id, site_id, x, y FROM specimens WHERE isfinite(x) AND isfinite(y) ORDER BY 1"


def test_kmeans_keeps_empty_cluster_centroids_and_breaks_ties_by_lowest_index(frame):
    points_df = frame("features array<double>", [([0.0],), ([2.0],)])
    assert fit_kmeans(points_df, 3, [[1], [1], [50]], 1e-6).centroids.tolist() == [
        [1],
        [1],
        [50],
    ]
    with pytest.raises(ValueError, match="needs 3 starting centroids"):
        fit_kmeans(points_df, 3, [[1], [2]], 1e-6)


def _reference_online_rows(rows, epsilon, limit):
    rows_by_site = defaultdict(list)
    for row in rows:
        rows_by_site[row[1]].append(row)
    for site_rows in rows_by_site.values():
        points = np.array(site_rows)[:, 2:]
        labels, centroids, passes = brute_force.online_kmeans(
            points, points[:3], epsilon, limit
        )
        yield from (
            (*row[:2], label, *centroids[label], passes)
            for row, label in zip(site_rows, labels)
        )


def test_online_kmeans_with_initial_centroids_matches_hand_computed_result(frame):
    points_df = frame(
        "id int, site int, features array<double>",
        [(1, 0, [2.0]), (2, 0, [9.0]), (3, 0, [4.0])],
    )
    result = sequential_kmeans(
        points_df, "site", "id", 3, epsilon=0.5, start=[[0], [10], [99]]
    )
    # The first centroid moves to 2 then 3 in pass 1, and to 8 / 3 then 3 in pass 2, so its final shift is 1 / 3.
    assert_rows_equal(
        result.select("id", "cluster", "passes"), [(1, 0, 2), (2, 1, 2), (3, 0, 2)]
    )
    assert np.ravel(result.first().centroids) == pytest.approx([3, 9, 99])
    with pytest.raises(ValueError, match="needs 3 starting centroids"):
        sequential_kmeans(points_df, "site", "id", 3, epsilon=0.5, start=[[0]])


def test_online_kmeans_matches_reference_when_key_exceeds_buffer(frame, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(1)
    rows = [
        (i, min(i % 9, 2), rng.uniform(0, 99), rng.uniform(0, 99)) for i in range(60)
    ]
    points_df = frame(
        "id int, site int, features array<double>",
        [(i, site, [x, y]) for i, site, x, y in rows],
    )
    result = sequential_kmeans(
        points_df, "site", "id", 3, 0.5, max_passes=4, buffered_points=8
    )
    expected = list(_reference_online_rows(rows, 0.5, 4))
    assert max(row[-1] for row in expected if row[1] == 2) > 1
    assert_rows_equal(
        result.selectExpr(
            "id", "site", "cluster", "centroid[0]", "centroid[1]", "passes"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("axes", "min_points", "extent"), [(2, 2, 40), (2, 5, 24), (3, 4, 12), (1, 9, 200)]
)
def test_dbscan_matches_reference_with_dense_region_and_border_points(
    frame, many_partitions, axes, min_points, extent
):
    rng = random.Random(2)
    columns = list("xyz"[:axes])
    coords = [[rng.randint(0, 2 * extent) / 2 for _ in columns] for _ in range(200)]
    coords += [[rng.gauss(5, 0.3) for _ in columns] for _ in range(100)] + [
        [1e200] * axes,
        [-1e200] * axes,
    ]
    points = dict(zip(rng.sample(range(1000), len(coords)), coords))
    df = frame(
        ", ".join(["id int", *(f"{name} double" for name in columns)]),
        [(key, *p) for key, p in points.items()],
    )
    result = dbscan(df, "id", columns, 2.0, min_points)
    assert collect_sorted_rows(result, "id", "core", "cluster") == sorted(
        brute_force.dbscan(points, 2.0, min_points)
    )


@pytest.mark.parametrize(("gap", "clusters"), [(1.9999, 1), (2.0001, 2)])
def test_dbscan_merges_off_axis_circular_clusters_only_within_radius(
    frame, gap, clusters
):
    angles = [math.radians(22.5 + 15 * step) for step in range(24)]
    centres = [
        (0, 0),
        ((gap + 0.6) * math.cos(angles[0]), (gap + 0.6) * math.sin(angles[0])),
    ]
    coords = [
        (x + 0.3 * math.cos(angle), y + 0.3 * math.sin(angle))
        for x, y in centres
        for angle in angles
    ]
    result = dbscan(
        frame("id int, x double, y double", [(i, *p) for i, p in enumerate(coords)]),
        "id",
        ["x", "y"],
        2.0,
        2,
    )
    assert {row.cluster for row in result.collect()} == set(range(1, clusters + 1))


def test_cluster_point_file_skips_malformed_lines(spark, tmp_path):
    (tmp_path / "points.txt").write_text("7,0,0\n3,0,2\n5,9,9\n6,NA,1\n8,NaN,1\n")
    assert_rows_equal(
        specimens.cluster_point_file(spark, str(tmp_path / "points.txt")),
        [(3, 1, 2), (7, 1, 2), (5, 0, 1)],
    )
