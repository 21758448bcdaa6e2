"""Minimum covariance determinant estimates for many nested groups at once, in built-in functions alone.

The raw estimate is the mean and covariance of the given share of a group's points whose covariance has the
smallest determinant. It is approached by concentration steps (Rousseeuw and Van Driessen, 1999): take
the points nearest to the present estimate and estimate again. A step is one aggregation into rings
of similar distance, so no group is ever sorted or gathered, and the estimates stay in a table.

The final estimate is that of all points that the raw one finds ordinary. Both are blended with the estimate of
the enclosing group, as if that had added a fixed number of points. A small group thus follows its parent and
a large one itself, by the same rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    size,
)

from sparkmine.llm.documents import store
from sparkmine.operators.joins import lookup_join, union_all
from sparkmine.operators.ordering import dedup_first
from sparkmine.runtime import release

# Added to every variance, only to keep a covariance invertible.
RIDGE = 1e-8
# The squared distances within one ring differ by a factor of at most exp(1 / 16).
BINS_PER_LOG_UNIT = 16
# Quartiles are taken on a grid with this many steps per unit, which bounds the values that they remember.
QUARTILE_GRID = 1024
# The distance between the quartiles of a standard normal distribution.
NORMAL_IQR = 2 * NormalDist().inv_cdf(0.75)
_FIT_KEY_COLUMNS = ("group", "start")
_QUARTILE_START = 1


def _wilson_hilferty_distribution(degrees: int) -> NormalDist:
    """The distribution of ``(chi_square / degrees) ** (1 / 3)``, after Wilson and Hilferty (1931)."""
    return NormalDist(1 - 2 / (9 * degrees), math.sqrt(2 / (9 * degrees)))


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The squared distance within which this share of normally distributed points lies."""
    return degrees * _wilson_hilferty_distribution(degrees).inv_cdf(probability) ** 3


def consistency_factor(share: float, degrees: int) -> float:
    """By how much keeping only the nearest ``share`` of normally distributed points shrinks their covariance."""
    edge = chi_square_quantile(share, degrees)
    return share / _wilson_hilferty_distribution(degrees + 2).cdf(
        (edge / (degrees + 2)) ** (1 / 3)
    )


def _matrix_column_name(row: int, column: int) -> str:
    return f"cell_{min(row, column)}_{max(row, column)}"


@dataclass(frozen=True)
class RobustCovariance:
    """Fits points with ``width`` ``features`` of moderate size, such as logarithms, in groups nested ``depth`` deep.

    ``support`` is the share of points in the raw estimate, so the others may be outliers of any kind. The final
    estimate takes the points within the ``inlier_share`` quantile of normal distances. A parent's estimate weighs
    as much as ``prior_points``. A fit stops when a step lowers the log determinant by less than ``tolerance``.
    """

    width: int
    depth: int
    support: float = 0.75
    prior_points: float = 50
    inlier_share: float = 0.975
    tolerance: float = 0.02
    max_steps: int = 20

    @property
    def _axes(self) -> range:
        return range(self.width)

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(self._axes, 2))

    @property
    def _moments(self) -> dict[str, str]:
        """What is summed over points, by the name of the sum."""
        sums = {f"sum_{i}": f"features[{i}]" for i in self._axes}
        return {
            "n": "1D",
            **sums,
            **{
                f"sum_{i}_{j}": f"features[{i}] * features[{j}]" for i, j in self._pairs
            },
        }

    def _sums(self, weight: str = "1") -> list[Column]:
        return [
            expr(f"sum({weight} * {value}) AS {name}")
            for name, value in self._moments.items()
        ]

    def squared_distance(self) -> Column:
        """The squared Mahalanobis distance of ``features`` from the estimate in the same row."""
        terms = (
            f"{1 if i == j else 2} * {_matrix_column_name(i, j)} * (features[{i}] - mean_{i}) * (features[{j}] - mean_{j})"
            for i, j in self._pairs
        )
        return expr(f"abs({' + '.join(terms)})")

    def _inverted(self, estimates: DataFrame) -> DataFrame:
        """Turn the cells of the covariance into those of its negated inverse, by sweeping, and add ``log_det``."""
        ridged = {
            _matrix_column_name(i, i): col(_matrix_column_name(i, i)) + RIDGE
            for i in self._axes
        }
        estimates = estimates.withColumns({**ridged, "log_det": lit(0.0)})
        for k in self._axes:
            pivot = _matrix_column_name(k, k)
            swept = {
                _matrix_column_name(
                    i, j
                ): f"{_matrix_column_name(i, j)} - {_matrix_column_name(i, k)} * {_matrix_column_name(k, j)} / {pivot}"
                for i, j in self._pairs
            }
            swept |= {
                _matrix_column_name(i, k): f"{_matrix_column_name(i, k)} / {pivot}"
                for i in self._axes
            }
            swept |= {pivot: f"-1 / {pivot}", "log_det": f"log_det + ln({pivot})"}
            estimates = estimates.selectExpr(
                *(f"{swept.get(name, name)} AS `{name}`" for name in estimates.columns)
            )
        return estimates

    def _from_sums(self, share: float | None = None) -> list[str]:
        """The means and the covariance of points that are the nearest ``share`` of their group, or all of it."""
        scale = 1.0 if share is None else consistency_factor(share, self.width)
        n = "if(n > 0, n, 1)"
        means = [f"sum_{i} / {n} AS mean_{i}" for i in self._axes]
        return means + [
            f"{scale}D * (sum_{i}_{j} - sum_{i} * sum_{j} / {n}) / {n} AS {_matrix_column_name(i, j)}"
            for i, j in self._pairs
        ]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Two starts per group: the plain mean and covariance, and the medians with the quartiles' spread."""
        quartiles = [
            expr(
                f"percentile(rint(features[{i}] * {QUARTILE_GRID}), array(0.25, 0.5, 0.75)) AS quartiles_{i}"
            )
            for i in self._axes
        ]
        unit = QUARTILE_GRID * NORMAL_IQR
        robust = [
            f"quartiles_{i}[1] / {QUARTILE_GRID} AS mean_{i}" for i in self._axes
        ] + [
            f"{int(i == j)} * pow(greatest(quartiles_{i}[2] - quartiles_{i}[0], 1) / {unit}D, 2) AS {_matrix_column_name(i, j)}"
            for i, j in self._pairs
        ]
        starts = enumerate([self._from_sums(), robust])
        structs = ", ".join(
            f"struct({index} AS start, {', '.join(start)})" for index, start in starts
        )
        return (
            points.groupBy("group")
            .agg(*self._sums(), *quartiles)
            .selectExpr("group", f"inline(array({structs}))")
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Sum and estimate anew over the nearest points. The ring in which the support runs out counts in part."""
        ring = floor(log(self.squared_distance() + 1e-9) * BINS_PER_LOG_UNIT).alias(
            "ring"
        )
        before = estimates.drop(*self._moments).withColumnRenamed("log_det", "before")
        rings = (
            lookup_join(points, before, "group", "inner")
            .groupBy(*_FIT_KEY_COLUMNS, "before", ring)
            .agg(*self._sums())
        )
        fit = Window.partitionBy(*_FIT_KEY_COLUMNS)
        nearer = F.sum("n").over(fit.orderBy("ring")) - col("n")
        share = least(
            (self.support * F.sum("n").over(fit) - nearer) / col("n"), lit(1.0)
        )
        inside = (
            rings.withColumn("share", share)
            .filter("share > 0")
            .groupBy(*_FIT_KEY_COLUMNS, "before")
        )
        sums = inside.agg(
            *(expr(f"sum(share * {name}) AS {name}") for name in self._moments)
        )
        estimates = self._inverted(sums.selectExpr("*", *self._from_sums(self.support)))
        return estimates.withColumn(
            "settled", col("before") - col("log_det") < self.tolerance
        ).drop("before")

    def _raw_sums(self, points: DataFrame, starts: DataFrame) -> DataFrame:
        """Each group's sums over the support that has the smallest determinant."""
        moving = self._inverted(starts).withColumn("log_det", lit(math.inf))
        steps = []
        for _ in range(self.max_steps):
            steps.append(store(self._concentrate(points, moving)))
            moving = steps[-1].filter("NOT settled")
            if moving.isEmpty():
                break
        ends = union_all([moving, *(step.filter("settled") for step in steps)])
        best = store(
            dedup_first(ends, ["group"], ["log_det", "start"]).select(
                "group", *self._moments
            )
        )
        release(*steps)
        return best

    def _blended(
        self, sums: DataFrame, share: float, outermost: DataFrame
    ) -> DataFrame:
        """The inverted estimates of all groups, each a mixture of its own and its parent's."""
        means = [
            f"own * mean_{i} + (1 - own) * parent.mean_{i} AS mean_{i}"
            for i in self._axes
        ]
        cells = [
            f"own * {_matrix_column_name(i, j)} + (1 - own) * (parent.{_matrix_column_name(i, j)}"
            f" + own * (mean_{i} - parent.mean_{i}) * (mean_{j} - parent.mean_{j})) AS {_matrix_column_name(i, j)}"
            for i, j in self._pairs
        ]
        estimates = sums.selectExpr(
            "group", f"n / (n + {self.prior_points}) AS own", *self._from_sums(share)
        )
        levels = [outermost]
        for depth in range(self.depth + 1):
            above = F.slice("group", 1, max(depth - 1, 0))
            level = estimates.filter(size("group") == depth).withColumn("above", above)
            parents = levels[-1].selectExpr("group AS above", "struct(*) AS parent")
            levels.append(
                lookup_join(level, parents, "above").selectExpr("group", *means, *cells)
            )
        return store(self._inverted(union_all(levels[1:])))

    def fit(self, points: DataFrame) -> DataFrame:
        """One estimate for each ``group`` of the distinct rows of ``points``, and for each group that encloses one.

        A group is an array of ``depth`` names, broadest first, and its parent lacks the last. The parent of the
        group of all points is their medians and quartiles. Join the result to points by ``group`` to use
        ``squared_distance``. Its centre is ``mean_0``, ``mean_1``, ...
        """
        enclosing = explode(
            array(*(F.slice("group", 1, depth) for depth in range(self.depth + 1)))
        )
        points = store(
            points.withColumn("group", enclosing).distinct().select("group", "features")
        )
        starts = store(self._starts(points))
        outermost = starts.filter(f"size(group) = 0 AND start = {_QUARTILE_START}")
        raw_sums = self._raw_sums(points, starts)
        raw = self._blended(raw_sums, self.support, outermost)

        ordinary = (
            self.squared_distance()
            <= chi_square_quantile(self.inlier_share, self.width)
        ).cast("int")
        weighted = lookup_join(points, raw, "group").withColumn("weight", ordinary)
        sums = store(weighted.groupBy("group").agg(*self._sums("weight")))
        final = self._blended(sums, self.inlier_share, outermost)
        release(points, starts, raw_sums, raw, sums)
        return final
