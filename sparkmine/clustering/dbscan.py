"""Exact grid-based DBSCAN (Ester et al., 1996; Gan and Tao, 2015) for points with up to three dimensions.

The cell diagonal is at most ``eps``, so all points in a cell are neighbours. In a cell with at least
``min_points`` points, every point is therefore core without any distance computation, and clusters are
connected components of cells. Neighbours are enumerated only for points in sparse cells, which keeps the
pair count linear in the number of points at any density. Higher-dimensional input uses ``vector_density``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, rint

from sparkmine.clustering.vector_density import NOISE, density_clusters
from sparkmine.functions.numbers import TIE_TOLERANCE
from sparkmine.operators.graphs import connected_components
from sparkmine.operators.joins import lookup_join, tiled_join
from sparkmine.operators.ordering import with_global_index
from sparkmine.operators.pairs import (
    supports_grid_index,
    grid_cells,
    add_column_suffix,
    explode_to_neighbour_cells,
)
from sparkmine.runtime import materialize

_CELL_SEARCH_RADIUS = 2
_REGION_CELLS = 256


@dataclass(frozen=True)
class _Grid:
    """Column names and distance predicates for coordinates ``p0, p1, ...`` and cell indices ``cell0, cell1, ...``."""

    dimensions: int
    limit: float

    @property
    def cell_side(self) -> float:
        """Cell side length, reduced slightly so the diagonal stays within ``limit`` despite rounding error."""
        return 0.999 * self.limit / math.sqrt(self.dimensions)

    def names(self, prefix: str) -> list[str]:
        """Return one column name per axis."""
        return [f"{prefix}{axis}" for axis in range(self.dimensions)]

    def within(self, delta_template: str) -> str:
        """Build a SQL predicate that checks whether a Euclidean distance is at most ``limit``.

        ``delta_template`` is the SQL for the difference along one axis, with ``{0}`` as the axis placeholder.
        """
        squared_distance = " + ".join(
            f"({delta_template.format(axis)}) * ({delta_template.format(axis)})"
            for axis in range(self.dimensions)
        )
        return f"sqrt({squared_distance}) <= {self.limit!r}D"

    def meet(
        self,
        query_df: DataFrame,
        candidates_df: DataFrame,
        min_prefix: str,
        max_prefix: str,
    ) -> DataFrame:
        """Join query rows (suffix ``_a``) to all candidate rows (``_b``) in cells within range.

        ``query_df`` should have few rows per cell. ``min_prefix`` and ``max_prefix`` are the column prefixes
        of each query row's bounding box.
        """
        cell_columns = self.names("cell")
        cell_side = f"{self.cell_side!r}D"
        cell_offset = f"greatest({min_prefix}{{0}} / {cell_side} - cell{{0}}, cell{{0}} - {max_prefix}{{0}} / {cell_side})"
        exploded_df = explode_to_neighbour_cells(
            query_df, cell_columns, _CELL_SEARCH_RADIUS
        )
        exploded_df = exploded_df.filter(
            self.within(f"greatest({cell_offset} - 0.501D, 0D) * {cell_side}")
        )
        return add_column_suffix(candidates_df, "b", cell_columns).join(
            add_column_suffix(exploded_df, "a", cell_columns).hint("merge"),
            cell_columns,
        )

    def outline(self) -> list[Column]:
        """Return aggregate expressions for a cell's bounding box and extreme points along each axis and diagonal."""
        axes = range(self.dimensions)
        bounding_box = [
            expr(f"{bound}(p{axis}) AS {bound}{axis}")
            for axis in axes
            for bound in ("min", "max")
        ]
        directions = filter(any, product((-1, 0, 1), repeat=self.dimensions))
        projections = [
            " + ".join(f"{signs[axis]} * p{axis}" for axis in axes)
            for signs in directions
        ]
        extreme_points = ", ".join(
            f"max_by(array({', '.join(self.names('p'))}), {projection})"
            for projection in projections
        )
        return [*bounding_box, expr(f"array_distinct(array({extreme_points})) AS rim")]


def _resolve_ambiguous_cell_pairs(
    core_df: DataFrame, ambiguous_df: DataFrame, grid: _Grid
) -> DataFrame:
    """Return the ambiguous cell pairs that are connected, comparing only points near the other cell's bounding box."""
    cell_columns = grid.names("cell")
    point_columns = grid.names("p")

    def get_candidate_points(suffix: str, other_suffix: str) -> DataFrame:
        pairs_df = ambiguous_df.withColumns(
            {
                cell: col(f"home{axis}_{suffix}")
                for axis, cell in enumerate(cell_columns)
            }
        )
        is_near_box = grid.within(
            f"greatest(min{{0}}_{other_suffix} - p{{0}}, p{{0}} - max{{0}}_{other_suffix}, 0D)"
        )
        points_df = lookup_join(core_df, pairs_df, cell_columns, "inner").filter(
            is_near_box
        )
        return add_column_suffix(
            points_df.select("a", "b", *point_columns).distinct(), suffix, ["a", "b"]
        )

    matches_df = tiled_join(
        get_candidate_points("a", "b"), get_candidate_points("b", "a"), ["a", "b"]
    ).filter(grid.within("p{0}_a - p{0}_b"))
    return ambiguous_df.join(matches_df.select("a", "b").distinct(), ["a", "b"])


def _cluster_core_cells(core_df: DataFrame, grid: _Grid) -> DataFrame:
    """Assign a ``cluster`` to each cell that contains core points."""
    cell_columns = grid.names("cell")
    bounds_df = core_df.groupBy(*cell_columns).agg(
        F.min("id").alias("node"), count("*").alias("points"), *grid.outline()
    )
    bounds_df = materialize(bounds_df).withColumns(
        dict(zip(grid.names("home"), map(col, cell_columns)))
    )

    extremes_in_range = (
        f"exists(rim_a, u -> exists(rim_b, v -> {grid.within('u[{0}] - v[{0}]')}))"
    )
    boxes_in_range = grid.within(
        "greatest(min{0}_a - max{0}_b, min{0}_b - max{0}_a, 0D)"
    )
    pairs_df = grid.meet(bounds_df, bounds_df, "min", "max").withColumnsRenamed(
        {"node_a": "a", "node_b": "b"}
    )
    pairs_df = pairs_df.filter(f"a < b AND {boxes_in_range}").withColumn(
        "touching", expr(extremes_in_range)
    )
    has_inner_points = "points_a > size(rim_a) OR points_b > size(rim_b)"
    pairs_df = materialize(
        pairs_df.filter(f"touching OR {has_inner_points}").drop("rim_a", "rim_b")
    )
    edges_df = pairs_df.filter("touching")
    ambiguous_df = pairs_df.filter("NOT touching")
    if not ambiguous_df.isEmpty():
        edges_df = edges_df.unionByName(
            _resolve_ambiguous_cell_pairs(core_df, ambiguous_df, grid)
        )

    partition_keys = [rint(col(cell) / _REGION_CELLS) for cell in cell_columns]
    components_df = bounds_df.select(*cell_columns, "node").join(
        connected_components(edges_df.repartition(*partition_keys)), "node", "left"
    )
    components_df = materialize(
        components_df.withColumn("component", coalesce("component", "node"))
    )
    cluster_ids_df = with_global_index(
        components_df.groupBy("component").agg(F.min("node").alias("first")),
        ["first"],
        "position",
    )
    return lookup_join(components_df, cluster_ids_df, "component").select(
        *cell_columns, expr("position + 1 AS cluster")
    )


def _find_core_points_and_neighbours(
    points_df: DataFrame, grid: _Grid, min_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their cell and ``core`` flag, and ``(id, neighbour)`` pairs for points in sparse cells."""
    cell_columns = grid.names("cell")
    point_columns = grid.names("p")
    binned_df = points_df.withColumns(grid_cells(point_columns, grid.cell_side))
    cell_density_df = binned_df.groupBy(*cell_columns).agg(
        (count("*") >= min_points).alias("crowded")
    )
    binned_df = materialize(lookup_join(binned_df, cell_density_df, cell_columns))

    pairs_df = grid.meet(binned_df.filter("NOT crowded"), binned_df, "p", "p").filter(
        grid.within("p{0}_a - p{0}_b")
    )
    neighbours_df = materialize(pairs_df.selectExpr("id_a AS id", "id_b AS neighbour"))
    point_density_df = neighbours_df.groupBy("id").agg(
        (count("*") >= min_points).alias("popular")
    )
    flagged_df = binned_df.join(point_density_df, "id", "left").select(
        "id", *point_columns, *cell_columns, expr("crowded OR popular AS core")
    )
    return materialize(flagged_df), neighbours_df


def _assign_border_points(
    non_core_df: DataFrame, clustered_df: DataFrame, neighbours_df: DataFrame
) -> DataFrame:
    """Assign each non-core point the lowest cluster id among its core neighbours, or ``NOISE`` if it has none."""
    candidates_df = lookup_join(neighbours_df, non_core_df, "id", "left_semi")
    neighbour_clusters_df = lookup_join(
        candidates_df,
        clustered_df.selectExpr("id AS neighbour", "cluster"),
        "neighbour",
        "inner",
    )
    min_cluster_df = neighbour_clusters_df.groupBy("id").agg(
        F.min("cluster").alias("cluster")
    )
    return non_core_df.join(min_cluster_df, "id", "left").fillna(NOISE, ["cluster"])


def dbscan(
    df: DataFrame,
    id_column: str,
    coordinates: str | Sequence[str],
    eps: float,
    min_points: int,
) -> DataFrame:
    """Run DBSCAN and return each point's id, coordinates, ``core`` flag and ``cluster``.

    A point is core if at least ``min_points`` points, including itself, are within ``eps``. Clusters are
    numbered from 1 in order of their smallest core id. A non-core point is assigned to the lowest-numbered
    cluster with a core point within ``eps``, or labelled as noise (cluster 0). Ids must be unique.
    ``coordinates`` is either a list of any number of columns or a single array column.
    """
    if not coordinates:
        raise ValueError("DBSCAN needs at least one coordinate")
    if not supports_grid_index(coordinates):
        points_df = df.select(
            id_column, *([coordinates] if isinstance(coordinates, str) else coordinates)
        )
        return points_df.join(
            density_clusters(points_df, id_column, coordinates, eps, min_points),
            id_column,
        )
    grid = _Grid(len(coordinates), eps + TIE_TOLERANCE)
    internal_columns = ["id", *grid.names("p")]
    points_df = df.select(
        id_column, *(col(name).cast("double") for name in coordinates)
    ).toDF(*internal_columns)

    flagged_df, neighbours_df = _find_core_points_and_neighbours(
        points_df, grid, min_points
    )
    core_df = flagged_df.filter("core")
    clustered_df = lookup_join(
        core_df, _cluster_core_cells(core_df, grid), grid.names("cell")
    )
    labelled_df = clustered_df.unionByName(
        _assign_border_points(
            flagged_df.filter("NOT core"), clustered_df, neighbours_df
        )
    )
    return labelled_df.select(*internal_columns, "core", "cluster").toDF(
        id_column, *coordinates, "core", "cluster"
    )
