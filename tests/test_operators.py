"""Tests for the DataFrame operators, with limits and partitions set so small inputs exercise large-data code paths."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from sparkmine.operators import encoders, graphs, joins, ordering
from sparkmine.operators.cooccurrence import pairwise_dot_products
from sparkmine.operators.encoders import (
    assemble_features,
    impute_by_role,
    label_encode,
    standardize,
)
from sparkmine.operators.folds import stratified_folds
from sparkmine.operators.hot_keys import HotKeySplit
from sparkmine.operators.ordering import RunningAggregate
from sparkmine.operators.pairs import radius_join, unordered_pairs
from tests import brute_force
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_lookup_join_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS payload", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = joins.lookup_join(facts_df, facts_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_tiled_join_distributes_hot_key_across_tasks(frame):
    df = frame("site int, id int", [(int(i > 59), i) for i in range(63)])
    pairs = (
        unordered_pairs(df, ["site"], "id", tile_rows=10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((p.id_a, p.id_b) for p in pairs) == [
        *combinations(range(60), 2),
        *combinations(range(60, 63), 2),
    ]
    assert max(Counter(pair.task for pair in pairs).values()) < len(pairs) / 3


def test_hot_key_split_shuffles_regular_keys_once_and_preserves_results(spark):
    df = spark.range(90).selectExpr(
        "if(id < 30, NULL, id % 6) AS key", "id % 4 AS a", "id % 5 AS b"
    )

    def aggregate(subset_df):
        return subset_df.distinct().groupBy("key").agg(count_distinct("a"), F.sum("b"))

    assert (
        get_physical_plan(HotKeySplit.of(df, "key").per_key(aggregate)).count(
            "Exchange"
        )
        == 1
    )
    assert collect_sorted_rows(
        HotKeySplit.of(df, "key", limit=10).per_key(aggregate)
    ) == collect_sorted_rows(aggregate(df))


def test_materialized_split_avoids_reshuffle_and_isolates_hot_keys(frame):
    df = frame(
        "key int, a int, b int",
        [(i % 9 if i % 3 else None, i % 4, i) for i in range(60)],
    )

    def aggregate(subset_df):
        return subset_df.distinct().groupBy("key").agg(count_distinct("a"))

    projected = (
        HotKeySplit.of(df, "key")
        .stored()
        .transform(lambda subset_df: subset_df.select("key", "a"))
    )
    assert "Exchange" not in get_physical_plan(projected.per_key(aggregate))
    skewed = HotKeySplit.of(df, "key", limit=10).stored()
    assert skewed.hot.count() == 20
    assert_rows_equal(skewed.per_key(aggregate), collect_sorted_rows(aggregate(df)))


def test_attach_features_overwrites_existing_columns_and_fills_nulls(frame):
    users_df = frame("id int, age int, clicks int", [(1, None, 9), (2, 30, 9)])
    result = joins.attach_features(
        users_df, frame("id int, clicks int", [(1, 4)]), ["id"], fill=-1
    )
    assert_rows_equal(result, [(1, None, 4), (2, 30, -1)])


def test_unions_match_columns_by_name(frame):
    dfs = [
        frame("a int, b int", [(1, None), (1, 2)]),
        frame("b int, a int", [(2, 1)]),
        frame("a int", [(1,)]),
    ]
    assert joins.union_all(dfs).count() == 4
    assert_rows_equal(joins.union_distinct(dfs), [(1, None), (1, 2)])


def test_global_index_is_contiguous_across_range_partitions(frame):
    values = random.Random(1).sample(range(-(2**60), 2**60), 500)
    indexed_df = ordering.with_global_index(
        frame("v bigint", [(v,) for v in values]), ["v"], "place"
    )
    assert collect_sorted_rows(indexed_df, "place", "v") == list(
        enumerate(sorted(values))
    )
    assert (
        ordering.with_global_index(frame("v bigint", []), ["v"], "place").count() == 0
    )


@pytest.mark.parametrize("kind", ["int", "double"])
def test_running_aggregates_match_native_window_functions(frame, kind):
    rng = random.Random(2)
    sort_keys = rng.sample(range(-100_000, 100_000), 300)
    df = frame(
        f"key string, at {kind}, v int",
        [
            (rng.choice(["a", "a", None]), sort_key, rng.choice([None, 1, 5, -9]))
            for sort_key in sort_keys
        ],
    )
    frame_ends = {"through": 0, "before": -1, "all": Window.unboundedFollowing}
    specs = {
        f"{name}_{end}": RunningAggregate(name, F.col("v"), end)
        for name, end in product(["sum", "min", "max"], frame_ends)
    }
    window = Window.partitionBy("key").orderBy("at")
    expected_cols = {
        name: getattr(F, spec.function)("v").over(
            window.rowsBetween(Window.unboundedPreceding, frame_ends[spec.rows])
        )
        for name, spec in specs.items()
    }
    assert collect_sorted_rows(
        ordering.with_running_aggregates(df, ["key"], ["at"], specs)
    ) == collect_sorted_rows(df.withColumns(expected_cols))


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_key_with_small_and_large_limits(spark, count):
    df = spark.range(4000).selectExpr("id % 2 AS key", "id AS at")
    assert_rows_equal(
        ordering.top_n_per_key(df, ["key"], ["at"], count),
        [(i % 2, i, i // 2) for i in range(2 * count)],
    )


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in get_physical_plan(
        ordering.top_n_per_key(
            spark.range(99).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
        )
    )


def test_label_encode_assigns_codes_in_numeric_order(frame):
    df = impute_by_role(
        frame("gap bigint", [(10,), (9,), (None,), (9,)]), categorical=["gap"]
    )
    assert_rows_equal(
        label_encode(df, "gap", "code", "size"),
        [(-1, 0, 3), (9, 1, 3), (9, 1, 3), (10, 2, 3)],
    )


def test_standardize_fits_on_training_rows_only(frame):
    df = frame(
        "train boolean, a double, flat double",
        [(True, 1.0, 0.1), (True, 3.0, 0.1), (False, 12.0, 1.1)],
    )
    scaled_df = standardize(df, ["a", "flat"], fit_on=F.col("train"))
    assert_rows_equal(scaled_df, [(True, -1, 0), (True, 1, 0), (False, 10, 1)])
    assert assemble_features(scaled_df, ["train"]).filter(
        "NOT train"
    ).first().features == pytest.approx([10, 1])


def test_stratified_folds_are_balanced_and_deterministic(frame):
    users = [
        (user_id, min(user_id % 11, 3) if user_id > 2 else 9) for user_id in range(203)
    ]

    def assign_folds(rows, seed):
        return collect_sorted_rows(
            stratified_folds(frame("id int, label int", rows), "id", "label", 5, seed)
        )

    assignments = assign_folds(users, 1)
    for labels in ([0], [1], [2], [3], [9], [0, 1, 2, 3, 9]):
        assert (
            np.ptp(
                np.bincount(
                    [fold for _, label, fold in assignments if label in labels],
                    minlength=5,
                )
            )
            <= 1
        )
    assert assignments == assign_folds(users[::-1], 1) != assign_folds(users, 2)


def test_standardize_vectors_scales_each_dimension_independently(frame):
    df = frame("v array<double>", [([1, 5],), ([3, 5],), ([5, 5],)])
    assert collect_sorted_rows(encoders.standardize_vectors(df, "v", 0.5)) == [
        ([-0.5, 0],),
        ([0, 0],),
        ([0.5, 0],),
    ]


def test_pairwise_dot_products_across_bands_match_dense_product(frame):
    dense = np.random.default_rng(5).integers(0, 3, (25, 12))
    entries_df = frame(
        "row int, col int, n int",
        [(row, col, dense[row, col]) for row, col in np.argwhere(dense)],
    )
    expected = [
        (a, b, dense[a] @ dense[b])
        for a, b in combinations(range(25), 2)
        if dense[a] @ dense[b]
    ]
    assert_rows_equal(
        pairwise_dot_products(entries_df, "row", ["col"], "n", rows_per_band=6),
        expected,
    )


@pytest.mark.parametrize("axes", [1, 2, 4])
def test_radius_join_finds_all_neighbours(frame, axes):
    rng = random.Random(6)
    columns = list("wxyz"[:axes])
    points = (
        [[rng.randint(-6, 6) / 2 for _ in columns] for _ in range(50)]
        + [[0.0] * axes] * 25
        + [[1e300] * axes] * 2
    )
    df = frame(
        ", ".join(["id int", *(f"{name} double" for name in columns)]),
        [(i, *p) for i, p in enumerate(points)],
    )
    pairs = [
        (a, b, math.dist(points[a], points[b]))
        for a, b in product(range(len(points)), repeat=2)
    ]
    assert_rows_equal(
        radius_join(df, "id", columns, 2.0, tile_rows=16),
        [pair for pair in pairs if pair[2] <= 2],
    )


def test_connected_components_on_path_and_star_graphs(frame):
    rng = random.Random(8)
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1000, 1000 + i) for i in range(150)]
        + [(-1, -2), (-2, -1)]
    )
    labels = graphs.connected_components(
        frame("a int, b int", rng.sample(edges, len(edges))), edges_per_task=40
    ).collect()
    actual = {
        node: {other for other, label in labels if label == node_label}
        for node, node_label in labels
    }
    assert len(labels) == len(actual) and actual == brute_force.components(edges)


@pytest.mark.parametrize("limit", [30, 1000])
def test_spanning_forest_breaks_ties_by_ids(frame, limit):
    rng = random.Random(9)
    edges = [
        (rng.randint(1, 4), a, b)
        for a, b in rng.sample(list(combinations(range(60), 2)), 120)
    ]
    forest_df = graphs.minimum_spanning_forest(
        frame("weight int, a bigint, b bigint", edges), "weight", limit
    )
    assert collect_sorted_rows(forest_df, "a", "b") == sorted(
        brute_force.kruskal(edge[1:] for edge in sorted(edges))
    )
