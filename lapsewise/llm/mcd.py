"""Minimum covariance determinant (MCD) estimates for many strata at once, in SQL alone.

The estimate of a stratum is the mean and covariance of the share of its points whose covariance has
the smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from
two fixed starts, the medians and the classical estimate. The identity is added to each covariance,
so a coordinate that is constant for most points cannot make it singular.

A step reads all points once. It sums their moments by narrow bands of distance, so the nearest
points of even the largest stratum are picked from a few hundred rows and are never sorted.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm import chi_squared
from lapsewise.llm.frames import materialize_lookup

# Distances within about 1.5% of each other share a band.
_BANDS_PER_LOG = 64
# The final estimate is taken from the points within this quantile of the raw one.
_REWEIGHTING_QUANTILE = 0.975
# Steps end once no log determinant falls by more than this.
_CONVERGENCE_TOLERANCE = 0.01


class RobustEstimator:
    """Fits points with a long ``stratum`` and coordinates ``x0``, ``x1`` and so on.

    Coordinates should lie on a grid, which bounds the memory of their exact quartiles, and be
    scaled so that a difference of 1 is unremarkable.
    """

    def __init__(
        self, dimensions: int, support: float, min_points: int, max_steps: int = 30
    ):
        if not 0.5 <= support < 1:
            raise ValueError("support must be at least 0.5 and below 1.")
        self._axes = range(dimensions)
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._support = support
        self._min_points = min_points
        self._max_steps = max_steps
        self._moments = {
            "n": "1D",
            **{f"s{i}": f"x{i}" for i in self._axes},
            **{f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs},
        }

    def fit(self, points: DataFrame) -> DataFrame:
        """The centre ``m<i>`` and precision ``p<i>_<j>`` of each stratum with enough points."""
        trials = materialize_lookup(self._starts(points))
        for _ in range(self._max_steps):
            trials = materialize_lookup(self._concentrate(points, trials))
            if trials.filter(
                f"former_log_det - log_det > {_CONVERGENCE_TOLERANCE}"
            ).isEmpty():
                break
        rank = F.row_number().over(
            Window.partitionBy("stratum").orderBy("log_det", "trial")
        )
        best = materialize_lookup(trials.withColumn("rank", rank).filter("rank = 1"))
        limit = chi_squared.critical_value(1 - _REWEIGHTING_QUANTILE, len(self._axes))
        inliers = points.join(best, "stratum").filter(self.squared_distance() <= limit)
        sums = inliers.groupBy("stratum").agg(*self._sums())
        return materialize_lookup(
            self._estimate(sums, _REWEIGHTING_QUANTILE, "stratum")
        )

    def squared_distance(self) -> Column:
        """The squared Mahalanobis distance of a point from the estimate joined to it."""
        terms = (
            f"{1 if i == j else 2} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._pairs
        )
        return F.abs(F.expr(" + ".join(terms)))

    def _sums(self) -> list[Column]:
        return [
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        ]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Trial 1 starts from medians and quartiles.

        Trial 0 has precision zero: all points tie, so its first step is the classical estimate.
        """
        quartiles = [
            F.expr(f"percentile(x{i}, array(.25, .5, .75)) AS q{i}") for i in self._axes
        ]
        # The quartiles of a normal distribution lie 1.349 standard deviations apart.
        precision = [
            f"trial * {int(i == j)} / (1 + pow((q{i}[2] - q{i}[0]) / 1.349, 2)) AS p{i}_{j}"
            for i, j in self._pairs
        ]
        return (
            points.groupBy("stratum")
            .agg(F.count("*").alias("n"), *quartiles)
            .filter(F.col("n") >= self._min_points)
            .selectExpr("*", "explode(array(0, 1)) AS trial")
            .selectExpr(
                "stratum",
                "trial",
                "double('inf') AS log_det",
                *(f"q{i}[1] AS m{i}" for i in self._axes),
                *precision,
            )
        )

    def _concentrate(self, points: DataFrame, trials: DataFrame) -> DataFrame:
        """Estimate each trial anew from its nearest points. The band at the edge counts in part."""
        keys = ("stratum", "trial", "former_log_det")
        band = F.floor(_BANDS_PER_LOG * F.log1p(self.squared_distance())).alias("band")
        measured = points.join(
            trials.withColumn("former_log_det", F.col("log_det")), "stratum"
        )
        trial = Window.partitionBy("stratum", "trial")
        nearer = F.sum("n").over(trial.orderBy("band")) - F.col("n")
        room = self._support * F.sum("n").over(trial) - nearer
        sums = (
            measured.groupBy(*keys, band)
            .agg(*self._sums())
            .withColumn("part", F.least(room / F.col("n"), F.lit(1.0)))
            .filter("part > 0")
            .groupBy(*keys)
            .agg(*(F.expr(f"sum(part * {name}) AS {name}") for name in self._moments))
        )
        return self._estimate(sums, self._support, *keys)

    def _estimate(self, sums: DataFrame, share: float, *keys: str) -> DataFrame:
        """Centre, precision and log determinant from the moments of the central ``share``."""
        edge = chi_squared.critical_value(1 - share, len(self._axes))
        consistency = share / (
            1 - chi_squared.survival_function(edge, len(self._axes) + 2)
        )
        matrix = sums.selectExpr(
            *keys,
            *(f"s{i} / n AS m{i}" for i in self._axes),
            "0D AS log_det",
            *(
                f"{consistency}D * (s{i}_{j} - s{i} * s{j} / n) / n + {int(i == j)} AS p{i}_{j}"
                for i, j in self._pairs
            ),
        )
        fixed = (*keys, *(f"m{i}" for i in self._axes))
        for pivot in self._axes:
            matrix = matrix.selectExpr(
                *fixed,
                f"log_det + ln({_matrix_entry_name(pivot, pivot)}) AS log_det",
                *(
                    f"{_sweep_entry_expr(i, j, pivot)} AS {_matrix_entry_name(i, j)}"
                    for i, j in self._pairs
                ),
            )
        inverse = (
            f"-{_matrix_entry_name(i, j)} AS {_matrix_entry_name(i, j)}"
            for i, j in self._pairs
        )
        return matrix.selectExpr(*fixed, "log_det", *inverse)


def _matrix_entry_name(i: int, j: int) -> str:
    return f"p{min(i, j)}_{max(i, j)}"


def _sweep_entry_expr(i: int, j: int, k: int) -> str:
    """An entry after the sweep on pivot ``k``. Sweeping every pivot leaves minus the inverse."""
    if i == j == k:
        return f"-1 / {_matrix_entry_name(k, k)}"
    if k in (i, j):
        return f"{_matrix_entry_name(i, j)} / {_matrix_entry_name(k, k)}"
    return f"{_matrix_entry_name(i, j)} - {_matrix_entry_name(i, k)} * {_matrix_entry_name(k, j)} / {_matrix_entry_name(k, k)}"
