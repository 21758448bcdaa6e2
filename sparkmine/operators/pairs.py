"""Distance joins: fixed-radius neighbour search, and all-pairs distances for jobs that output them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, first, rint

from sparkmine.functions.distances import Metric, Vector, euclidean
from sparkmine.functions.numbers import TIE_TOLERANCE
from sparkmine.operators.joins import TILE_ROWS, tiled_join
from sparkmine.operators.pivots import CELL_ROWS, PivotCells
from sparkmine.runtime import materialize

MAX_GRID_AXES = 3


def add_column_suffix(
    rows: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Rename all columns except ``exclude`` to ``<name>_<suffix>``, for one side of a self-join."""
    return rows.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in rows.columns)
    )


def suffixed_vector(vector: str | Sequence[str], suffix: str) -> Vector:
    """Return the vector for one side of a self-join, as an array column or a list of coordinate columns."""
    return (
        col(f"{vector}_{suffix}")
        if isinstance(vector, str)
        else [col(f"{name}_{suffix}") for name in vector]
    )


def unordered_pairs(
    rows: DataFrame, keys: Sequence[str], id_column: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all pairs of rows within each group, with suffix ``_a`` for the lower id and ``_b`` for the higher.

    Use this only for inherently pairwise results; the clustering jobs never need it.
    Large groups are split into tiles to distribute pair generation across tasks.
    """
    pairs_df = tiled_join(
        add_column_suffix(rows, "a", keys),
        add_column_suffix(rows, "b", keys),
        keys,
        tile_rows,
    )
    return pairs_df.where(col(f"{id_column}_a") < col(f"{id_column}_b"))


def pair_distances(
    rows: DataFrame,
    keys: Sequence[str],
    id_column: str,
    vector: str | Sequence[str],
    metrics: Mapping[str, Metric],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Compute pairwise distances within each group, with ``id_a < id_b`` and one column per metric.

    A metric is any function that maps two vectors to a column: one from ``functions.distances``,
    a custom expression, or a pandas UDF over two array columns.
    """
    vector_cols = [vector] if isinstance(vector, str) else vector
    pairs_df = unordered_pairs(
        rows.select(*keys, col(id_column).alias("id"), *vector_cols),
        keys,
        "id",
        tile_rows,
    )
    distance_exprs = [
        metric(suffixed_vector(vector, "a"), suffixed_vector(vector, "b")).alias(name)
        for name, metric in metrics.items()
    ]
    return pairs_df.select(*keys, "id_a", "id_b", *distance_exprs)


def grid_cells(coordinates: Sequence[str], cell_size: float) -> dict[str, Column]:
    """Return a grid cell index expression for each axis. Indices are doubles to avoid overflow."""
    return {
        f"cell{axis}": rint(col(name) / cell_size) + 0.0
        for axis, name in enumerate(coordinates)
    }


def explode_to_neighbour_cells(
    rows: DataFrame, cell_cols: Sequence[str], max_offset: int
) -> DataFrame:
    """Replicate each row to every grid cell within ``max_offset`` cells of its own along each axis."""
    for cell_col in cell_cols:
        neighbours_sql = ", ".join(
            f"{cell_col} + {offset}D" for offset in range(-max_offset, max_offset + 1)
        )
        rows = rows.withColumn(
            cell_col, expr(f"explode(array_distinct(array({neighbours_sql})))")
        )
    return rows


def supports_grid_index(coordinates: str | Sequence[str]) -> bool:
    """Return whether the coordinates are separate columns, few enough to keep the number of adjacent grid cells small."""
    return not isinstance(coordinates, str) and len(coordinates) <= MAX_GRID_AXES


def _expand_member_pairs(cells: PivotCells, tile_rows: int) -> DataFrame:
    """Expand the edges between deduplicated vectors into pairs of the original row ids.

    Edges far outnumber rows, so only those involving a duplicated vector are joined. The rest get their ids within the tiles.
    """
    members_df = materialize(cells.members)
    node_ids_df = members_df.groupBy("node").agg(first("id").alias("id"))
    edges_df = materialize(
        cells.with_columns_of(node_ids_df).member_links(), ["copied"]
    )
    symmetrize_sql = "stack(2, {0}_a, {0}_b, {0}_b, {0}_a) AS ({0}_a, {0}_b)"
    singleton_pairs_df = edges_df.where("NOT copied").selectExpr(
        symmetrize_sql.format("id"), "distance"
    )
    pairs_df = edges_df.where("copied").selectExpr(
        symmetrize_sql.format("node"), "distance"
    )
    pairs_df = pairs_df.union(cells.nodes.selectExpr("node", "node", "0D"))
    for side in ("a", "b"):
        pairs_df = tiled_join(
            materialize(pairs_df),
            add_column_suffix(members_df, side),
            [f"node_{side}"],
            tile_rows,
        )
    return singleton_pairs_df.union(pairs_df.select("id_a", "id_b", "distance"))


def radius_join(
    points: DataFrame,
    id_column: str,
    coordinates: str | Sequence[str],
    radius: float,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return all ordered pairs of points within ``radius``, including self-pairs.

    With up to three coordinate columns, only points in the same or adjacent grid cells are compared. More columns,
    or an array column, use pivot-based partitioning; ``PivotCells.links`` returns those pairs for distinct vectors only.
    """
    if not supports_grid_index(coordinates):
        pivot_cells = PivotCells.of(
            points, id_column, coordinates, radius, tile_rows or CELL_ROWS
        )
        return _expand_member_pairs(pivot_cells, tile_rows or TILE_ROWS).toDF(
            id_column, "neighbour_id", "distance"
        )
    max_distance = radius + TIE_TOLERANCE
    cell_exprs = grid_cells(coordinates, max_distance * 1.001)
    indexed_df = points.select(col(id_column).alias("id"), *coordinates).withColumns(
        cell_exprs
    )
    replicated_df = explode_to_neighbour_cells(
        add_column_suffix(indexed_df, "a", cell_exprs), list(cell_exprs), 1
    )
    pairs_df = tiled_join(
        replicated_df,
        add_column_suffix(indexed_df, "b", cell_exprs),
        list(cell_exprs),
        tile_rows or TILE_ROWS,
    ).select(
        col("id_a").alias(id_column),
        col("id_b").alias("neighbour_id"),
        euclidean(
            suffixed_vector(coordinates, "a"), suffixed_vector(coordinates, "b")
        ).alias("distance"),
    )
    return pairs_df.where(col("distance") <= max_distance)
