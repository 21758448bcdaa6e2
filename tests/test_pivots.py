"""Tests for radius joins and DBSCAN on high-dimensional vectors, checked against a brute-force all-pairs search."""

import math

import numpy as np
import pytest

from sparkmine.clustering.dbscan import dbscan
from sparkmine.operators import pairs as pair_joins
from sparkmine.operators.pairs import radius_join
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "id bigint, vector array<double>"


def make_edge_case_points():
    """Return lattice points exactly one radius apart, a dense region, duplicates, and values whose squares overflow."""
    rng = np.random.default_rng(3)
    outliers = [[1e200, 0, 0, 0, offset] for offset in (0, 1, 3)] + [
        [1e9, -1e9, 0, 0, offset] for offset in (0, 1, 2.000001)
    ]
    vectors = [
        *rng.integers(0, 4, (260, 5)),
        *rng.normal(1.5, 0.1, (60, 5)),
        *np.zeros((40, 5)),
        *outliers,
    ]
    return dict(zip(rng.permutation(1000).tolist(), np.array(vectors, float).tolist()))


def test_radius_join_expands_only_pairs_with_duplicate_vectors(frame, monkeypatch):
    left_row_counts = []
    original_tiled_join = pair_joins.tiled_join

    def spy_tiled_join(left, *args):
        left_row_counts.append(left.count())
        return original_tiled_join(left, *args)

    monkeypatch.setattr(pair_joins, "tiled_join", spy_tiled_join)
    vectors = [[step / 100] * 4 for step in range(30)] + [
        [9.0] * 4,
        [9.0] * 4,
        [9.1] * 4,
    ]
    points = {None if i == 3 else f"p{i}": vector for i, vector in enumerate(vectors)}
    actual = radius_join(
        frame("id string, vector array<double>", points.items()), "id", "vector", 1.0
    ).collect()
    expected = {
        (a, b): math.dist(u, v)
        for a, u in points.items()
        for b, v in points.items()
        if math.dist(u, v) <= 1
    }
    assert len(actual) == len(expected) and {
        (a, b): distance for a, b, distance in actual
    } == pytest.approx(expected)
    assert max(left_row_counts) < 2 * len(points)


def test_dbscan_drops_invalid_vectors_and_does_not_match_different_lengths(frame):
    invalid_vectors = [None, [], [None, 0.0], [math.nan, 0.0], [math.inf, 0.0]]
    df = frame(
        "node string, cell array<float>",
        zip("abcdefgh", [[0.0, 0.0], [-0.0, 0.0], [0.0, 0.0, 0.0], *invalid_vectors]),
    )
    result = dbscan(df, "node", "cell", 1.0, 2)
    assert result.columns == ["node", "cell", "core", "cluster"]
    assert collect_sorted_rows(result.drop("cell")) == [
        ("a", True, 1),
        ("b", True, 1),
        ("c", False, 0),
    ]


def test_empty_input_has_no_clusters_and_negative_radius_raises(frame):
    empty_df = frame("id int, a int, b int, c int, d int", [])
    assert dbscan(empty_df, "id", list("abcd"), 1.0, 2).isEmpty()
    with pytest.raises(ValueError, match="radius"):
        radius_join(empty_df, "id", list("abcd"), -1.0)
