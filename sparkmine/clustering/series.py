"""Segment series into periods by agglomerative clustering of adjacent periods.

Only the distances between adjacent periods are stored, so memory is linear in the length of a series.
Each pairwise distance is computed once, when the elements' periods first become adjacent (see ``links``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkmine.clustering.hierarchy import per_group
from sparkmine.clustering.linkage import (
    Merge,
    check_linkages,
    euclidean_matrix,
    merge_columns,
)
from sparkmine.clustering.links import link_combiner, link_distance, union_spread
from sparkmine.functions.arrays import to_numpy, with_group_keys
from sparkmine.functions.numbers import TIE_TOLERANCE

_PAIRS_PER_CHUNK = 1 << 20


def merge_adjacent_periods(vectors: np.ndarray, linkage: str) -> Iterator[Merge]:
    """Repeatedly merge the two closest adjacent periods. A period's ID is the index of its first element."""
    count = len(vectors)
    combine = link_combiner(linkage)
    sizes = np.ones(count, np.int64)
    spreads = np.zeros(count)
    weights = np.ones(count)
    predecessors = np.arange(count) - 1
    # The link value and the linkage distance between each period and the next.
    links = np.linalg.norm(np.diff(vectors.astype(np.float64), axis=0), axis=1)
    next_distances = np.append(links, np.inf)

    def compute_link(a: int, b: int) -> float:
        right = slice(b, b + sizes[b])
        chunk_size = max(1, _PAIRS_PER_CHUNK // sizes[b])
        partials = []
        for start in range(a, a + sizes[a], chunk_size):
            left = slice(start, min(start + chunk_size, a + sizes[a]))
            distances = euclidean_matrix(vectors[left], vectors[right])
            use_mean = combine is np.add
            partials.append(
                weights[left] @ distances @ weights[right]
                if use_mean
                else combine.reduce(distances, None)
            )
        return combine.reduce(partials)

    for _ in range(count - 1):
        i = np.flatnonzero(next_distances <= next_distances.min() + TIE_TOLERANCE)[-1]
        h, j = predecessors[i], i + sizes[i]
        k = j + sizes[j]
        yield Merge(int(i), int(j), float(next_distances[i]), int(k - i))

        fraction, spreads[i] = union_spread(
            linkage, next_distances[i], sizes[i], sizes[j], spreads[i], spreads[j]
        )
        weight_i, weight_j = (fraction, 1 - fraction) if combine is np.add else (1, 1)
        if h >= 0:
            links[h] = combine(weight_i * links[h], weight_j * compute_link(h, j))
        if k < count:
            links[i], predecessors[k] = (
                combine(weight_i * compute_link(i, k), weight_j * links[j]),
                i,
            )
        weights[i:j] *= weight_i
        weights[j:k] *= weight_j
        sizes[i], next_distances[[i, j]] = k - i, np.inf
        for a, b in ((h, i), (i, k)):
            if a >= 0 and b < count:
                next_distances[a] = link_distance(
                    linkage, links[a], sizes[a], sizes[b], spreads[a], spreads[b]
                )


def segment_series(
    df: DataFrame, keys: Sequence[str], order_by: str, linkage: str = "ward"
) -> DataFrame:
    """Split each key's series of ``features`` into nested periods.

    Returns one row per merge: the period's ``first`` and ``last`` value of ``order_by``, the ``split``
    at which its later part starts, and the cumulative merge distance as ``height``. Ties go to the
    latest pair. Each series is processed by a single task, so aggregate events to calendar intervals first.
    """
    check_linkages([linkage])

    def segment_group(series: pa.Table) -> pa.Table:
        series = series.sort_by(order_by)
        order_values = series[order_by].combine_chunks()
        vectors = to_numpy(series["features"])
        tree = merge_columns(
            merge_adjacent_periods(vectors, linkage), np.arange(len(vectors))
        )
        columns = {
            "step": tree["step"],
            "first": order_values.take(tree["left_id"]),
            "split": order_values.take(tree["right_id"]),
            "last": order_values.take(tree["left_id"] + tree["size"] - 1),
            "size": tree["size"],
            "height": tree["distance"].cumsum(),
        }
        return with_group_keys(series, keys, columns)

    order_type = df.schema[order_by].dataType.simpleString()
    output_schema = f"step int, first {order_type}, split {order_type}, last {order_type}, size int, height double"
    return per_group(
        df.select(*keys, order_by, "features"), keys, segment_group, output_schema
    )


def assign_series_periods(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    periods: int,
    linkage: str = "ward",
) -> DataFrame:
    """Assign each row to a period, stopping the merges of ``segment_series`` when ``periods`` periods remain.

    Replaces ``features`` with the 1-based ``period``, its ``first`` and ``last`` value of ``order_by``,
    and its ``size``.
    """
    check_linkages([linkage])
    if periods < 1:
        raise ValueError(f"a series has at least one period, not {periods}")
    passthrough_schema = df.drop(*keys, "features").schema

    def assign_periods(series: pa.Table) -> pa.Table:
        series, is_start = series.sort_by(order_by), np.ones(series.num_rows, bool)
        merges = islice(
            merge_adjacent_periods(to_numpy(series["features"]), linkage),
            max(series.num_rows - periods, 0),
        )
        is_start[[merge.right for merge in merges]] = False
        bounds = np.append(np.flatnonzero(is_start), len(is_start))
        period = is_start.cumsum(dtype=np.int32)
        columns = {
            "period": period,
            "first": series[order_by].take(bounds[period - 1]),
            "last": series[order_by].take(bounds[period] - 1),
            "size": np.diff(bounds).astype(np.int32)[period - 1],
        }
        return with_group_keys(
            series,
            keys,
            {name: series[name] for name in passthrough_schema.names} | columns,
        )

    order_type = df.schema[order_by].dataType.simpleString()
    period_schema = f"period int, first {order_type}, last {order_type}, size int"
    return per_group(
        df,
        keys,
        assign_periods,
        f"{passthrough_schema.toNullable().toDDL()}, {period_schema}",
    )
