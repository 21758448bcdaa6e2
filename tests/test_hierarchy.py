import math
import random
import string
from collections import defaultdict

import numpy as np
import pytest
from sparkmine.clustering.series import assign_series_periods
from sparkmine.plans import documents
from tests import brute_force
from tests.support import assert_rows_equal, fetch_sql_rows

MEASUREMENTS_SQL_FRAGMENT = (
    "[m0, m1, m2, m3] FROM specimens WHERE isfinite(m0 + m1 + m2 + m3)"
)
COORDINATES_SQL_FRAGMENT = "[x, y] FROM specimens WHERE isfinite(x + y)"
TREE_COLUMNS = ("linkage", "node", "left_node", "right_node", "distance", "size")


def load_vectors_by_group(data_dir, sql):
    """Run a query that selects ``(group, id, vector)`` rows and return ``{group: {id: vector}}``."""
    groups = defaultdict(dict)
    for group, key, vector in fetch_sql_rows(data_dir, sql):
        groups[group][key] = vector
    return groups


def reference_tree_rows(groups, linkages, metric=math.dist):
    return [
        (group, linkage, node, left_node, right_node, distance, len(left + right))
        for group, vectors in groups.items()
        for linkage in linkages
        for node, left_node, right_node, left, right, distance in brute_force.merge_tree(
            vectors, linkage, metric
        )
    ]


def cityblock(u, v):
    return sum(abs(a - b) for a, b in zip(u, v))


@pytest.fixture
def mixed_groups():
    """Return four groups: Gaussian points, a lattice with ties and duplicates, and two that fit in one task."""
    rng = random.Random(1)
    gaussian = [[rng.gauss(0, 1) for _ in range(3)] for _ in range(44)]
    lattice = [
        [float(rng.randint(0, 3)), float(rng.randint(0, 9)), 0.0] for _ in range(44)
    ] + [[1.0, 1.0, 0.0]] * 9
    groups = [gaussian, lattice, gaussian[:5], gaussian[:1]]
    return {
        group: dict(zip(rng.sample(range(999), len(rows)), rows))
        for group, rows in enumerate(groups)
    }


def test_long_series_is_segmented_at_level_shifts(spark):
    series_df = spark.range(5000).selectExpr(
        "id AS step", "array(id div 2000 * 50 + sin(id)) AS features"
    )
    periods_df = (
        assign_series_periods(series_df, [], "step", periods=3)
        .select("period", "first", "last", "size")
        .distinct()
    )
    assert_rows_equal(
        periods_df, [(1, 0, 1999, 2000), (2, 2000, 3999, 2000), (3, 4000, 4999, 1000)]
    )
