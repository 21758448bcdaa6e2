"""Sparse count matrices: co-occurrence, TF-IDF, and pairwise row similarities."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    log,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from sparkmine.functions.arrays import to_numpy
from sparkmine.functions.distances import set_similarities
from sparkmine.operators.joins import lookup_join
from sparkmine.operators.pairs import unordered_pairs

MAX_DENSE_WIDTH = 10_000
ROWS_PER_BAND = 512
_DENSE_COLUMNS = 2048


def build_cooccurrence_matrix(
    events: DataFrame, row_key: str | Sequence[str], col_key: str
) -> DataFrame:
    """Build a sparse matrix in which ``n`` is the event count for each row key and column key."""
    return events.groupBy(
        *([row_key] if isinstance(row_key, str) else row_key), col_key
    ).agg(count("*").alias("n"))


def with_marginal_totals(matrix: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Add ``row_total``, ``col_total`` and ``col_rows`` (the number of rows containing the column) to each cell.

    Totals are aggregated and joined back because a window would send all rows of a hot key to one
    task. An existing ``row_total`` column is reused.
    """
    col_totals = matrix.groupBy(col_key).agg(
        F.sum("n").alias("col_total"), count("n").alias("col_rows")
    )
    if "row_total" not in matrix.columns:
        matrix = lookup_join(
            matrix, matrix.groupBy(row_key).agg(F.sum("n").alias("row_total")), row_key
        )
    return lookup_join(matrix, col_totals, col_key)


def tfidf(matrix: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Add ``doc_freq`` and the unsmoothed ``tfidf``: ``n / row_total * ln(num_docs / doc_freq)``."""
    num_docs = matrix.agg(count_distinct(row_key)).scalar()
    weight = col("n") / col("row_total") * log(num_docs / col("col_rows"))
    return with_marginal_totals(matrix, row_key, col_key).select(
        *matrix.columns, col("col_rows").alias("doc_freq"), weight.alias("tfidf")
    )


def to_dense_vectors(
    matrix: DataFrame,
    row_key: str,
    col_key: str,
    value_col: str,
    max_width: int = MAX_DENSE_WIDTH,
) -> DataFrame:
    """Convert each row to a dense ``features`` vector of up to ``max_width`` columns, in ascending column order."""
    distinct_keys = matrix.select(col_key).distinct().limit(max_width + 1).collect()
    if len(distinct_keys) > max_width:
        raise ValueError(
            f"{col_key} has more than {max_width} values, too many for dense vectors"
        )
    cells = matrix.groupBy(row_key).agg(
        map_from_entries(collect_list(struct(col_key, value_col))).alias("cells")
    )
    sorted_keys = lit(sorted(key for (key,) in distinct_keys)).cast(
        ArrayType(matrix.schema[col_key].dataType)
    )
    vector = transform(sorted_keys, lambda key: coalesce(col("cells")[key], lit(0.0)))
    return cells.select(row_key, vector.alias("features"))


def _partial_products(block: pa.RecordBatch, same_band: bool) -> pa.RecordBatch:
    """Multiply a dense block of matrix columns by its transpose and return the non-zero products."""
    cells = block["cells"].flatten()
    ids, first_indices, id_indices = np.unique(
        to_numpy(cells.field("id")), return_index=True, return_inverse=True
    )
    dense = np.zeros((block.num_rows, len(ids)))
    dense[to_numpy(pc.list_parent_indices(block["cells"])), id_indices] = to_numpy(
        cells.field("value")
    )
    products = np.triu(dense.T @ dense, 1)
    if not same_band:
        bands = to_numpy(cells.field("band"))[first_indices]
        products[bands[:, None] == bands] = 0
    a, b = np.nonzero(products)
    return pa.record_batch({"id_a": ids[a], "id_b": ids[b], "product": products[a, b]})


def _multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low = to_numpy(batch["low"])
        high = to_numpy(batch["high"])
        for band_a, band_b in set(zip(low.tolist(), high.tolist())):
            indices = np.flatnonzero((low == band_a) & (high == band_b))
            for start in range(0, len(indices), _DENSE_COLUMNS):
                yield _partial_products(
                    batch.take(indices[start : start + _DENSE_COLUMNS]),
                    band_a == band_b,
                )


def pairwise_dot_products(
    matrix: DataFrame,
    row_key: str,
    col_keys: Sequence[str],
    value_col: str,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Compute the non-zero dot products ``(id_a, id_b, product)`` between the rows of a sparse matrix.

    A self-join on the column key would emit every pair of rows once per shared column. Instead, tasks
    multiply dense blocks of columns and emit only partial sums. Rows are hashed into bands and each
    block spans two bands, so block size does not depend on the number of rows.
    """
    num_bands = max(
        1,
        math.ceil(
            matrix.agg(approx_count_distinct(row_key)).first()[0] / rows_per_band
        ),
    )
    cells = matrix.select(
        struct(*col_keys).alias("column"),
        col(row_key).cast("bigint").alias("id"),
        col(value_col).cast("double").alias("value"),
        pmod(F.hash(row_key), lit(num_bands)).alias("band"),
        expr(f"explode(sequence(0, {num_bands - 1})) AS partner"),
    )
    blocks = (
        cells.groupBy(
            expr("least(band, partner) AS low"),
            expr("greatest(band, partner) AS high"),
            "column",
        )
        .agg(expr("collect_list(struct(id, band, value)) AS cells"))
        .filter("size(cells) > 1")
        .select("low", "high", "cells")
        .sortWithinPartitions("low", "high")
    )
    partial_sums = blocks.mapInArrow(
        _multiply_batches, "id_a bigint, id_b bigint, product double"
    )
    return partial_sums.groupBy("id_a", "id_b").agg(F.sum("product").alias("product"))


def cosine_distances(
    matrix: DataFrame, row_key: str, col_key: str, value_col: str
) -> DataFrame:
    """Compute the cosine distance ``(id_a, id_b, distance)`` for every row pair; it is 1 if either row is all zeros."""
    norms = matrix.groupBy(col(row_key).alias("id")).agg(
        sqrt(F.sum(col(value_col) * col(value_col))).alias("norm")
    )
    pairs = unordered_pairs(norms, [], "id").join(
        pairwise_dot_products(matrix, row_key, [col_key], value_col),
        ["id_a", "id_b"],
        "left",
    )
    return pairs.selectExpr(
        "id_a",
        "id_b",
        "1 - coalesce(try_divide(product, norm_a * norm_b), 0) AS distance",
    )


def row_overlaps(matrix: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Compute overlap metrics for every pair of rows in a count matrix.

    Returns the number of ``shared`` columns, the three set similarities, and ``jaccard_distance``:
    the fraction of the columns present in either row whose counts differ.
    """
    binary_matrix = matrix.withColumn("_one", lit(1))
    shared_counts = pairwise_dot_products(
        binary_matrix, row_key, [col_key], "_one"
    ).withColumnRenamed("product", "shared")
    equal_counts = pairwise_dot_products(
        binary_matrix, row_key, [col_key, "n"], "_one"
    ).withColumnRenamed("product", "equal")
    sizes = matrix.groupBy(col(row_key).alias("id")).agg(count("*").alias("size"))
    join_keys = ["id_a", "id_b"]
    pairs = (
        unordered_pairs(sizes, [], "id")
        .join(shared_counts, join_keys, "left")
        .join(equal_counts, join_keys, "left")
        .fillna(0)
    )
    similarities = set_similarities(col("shared"), col("size_a"), col("size_b"))
    return pairs.select(
        *join_keys,
        col("shared").cast("bigint"),
        *(metric.alias(name) for name, metric in similarities.items()),
        expr(
            "(size_a + size_b - shared - equal) / (size_a + size_b - shared) AS jaccard_distance"
        ),
    )
