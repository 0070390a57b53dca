"""Minimum covariance determinant estimates for many groups at once, with built-in functions only.

A group's estimate is the mean and covariance of that share of its rows whose covariance has the
smallest determinant, so that the other rows cannot pull it, however far off they lie. It is found
by concentration steps from two fixed starts: rank the rows by their distance under the current
estimate, and estimate again from the nearest.

A step is one aggregation over all rows and never sorts a group. Rows are summed by thin shells of
distance, and the shells are taken from the inside out, the last one in part.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.steps import CheckpointManager
from spokeflow.operators.joins import join_dimension

SUPPORT_FRACTION = 0.75
INLIER_QUANTILE = 0.975
BINS_PER_OCTAVE = 16
MAX_ITERATIONS = 30
CONVERGENCE_TOLERANCE = 0.01


def chi_square_cdf(value: float, freedom: int) -> float:
    """The chi-square distribution function, by the series of the incomplete gamma function."""
    shape, half = freedom / 2, value / 2
    powers = (shape + term for term in range(1000))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(share: float, freedom: int) -> float:
    """The squared distance within which that share of a normal distribution lies."""
    low, high = 0.0, 500.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, freedom) < share else (low, middle)
        )
    return high


class MCDEstimator:
    """Works on rows with a ``cohort`` and one finite number for each key of ``floors``.

    A floor is a deviation too small to matter. Its square is added to the variance, which keeps
    the covariance invertible where most rows agree on a value.

    A model has its ``rows``, the means ``m<i>`` and the Cholesky factor ``l<i>_<j>``.
    """

    def __init__(self, floors: Mapping[str, float]):
        self.names = list(floors)
        self.floors = list(floors.values())
        self.axes = range(len(floors))
        self.pairs = [(i, j) for j, i in combinations_with_replacement(self.axes, 2)]
        self.model_bytes = 8 * (len(self.axes) + len(self.pairs) + 6)

    def fit(self, rows: DataFrame, steps: CheckpointManager) -> DataFrame:
        """One model per cohort, estimated once more from all rows that the best start accepts."""
        models = steps.save(self._starts(rows))
        size = models.count() * self.model_bytes
        tried = rows.withColumn("start", F.explode(F.lit([0, 1])))
        for _ in range(MAX_ITERATIONS):
            measured = self._with_distance(
                join_dimension(tried, models, ["cohort", "start"], size)
            )
            models = steps.save(self._concentrate(measured))
            if models.filter(
                f"abs(log_det - earlier) > {CONVERGENCE_TOLERANCE}"
            ).isEmpty():
                break
        best = models.groupBy("cohort").agg(
            F.expr("min_by(struct(*), (log_det, start)) AS best")
        )
        measured = self._with_distance(
            join_dimension(rows, best.select("best.*"), ["cohort"], size)
        )
        near = measured.filter(
            F.col("distance2") <= chi_square_quantile(INLIER_QUANTILE, len(self.axes))
        )
        sums = near.groupBy("cohort", "rows").agg(*map(F.expr, self._sums()))
        return steps.save(self._model(sums, INLIER_QUANTILE, "cohort", "rows"))

    def distances(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        """Add the Mahalanobis ``distance`` from the cohort's model; null where there is none."""
        measured = self._with_distance(join_dimension(rows, models, ["cohort"]))
        return measured.select(*rows.columns, F.sqrt("distance2").alias("distance"))

    def _starts(self, rows: DataFrame) -> DataFrame:
        """Two first guesses: the medians with quartile spreads, and the means with variances."""
        summaries = rows.groupBy("cohort").agg(
            *(
                F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q_{x}")
                for x in self.names
            ),
            *(F.array(F.avg(x), F.var_pop(x)).alias(f"a_{x}") for x in self.names),
        )
        spreads = [
            f"if(start = 0, pow((q_{x}[2] - q_{x}[0]) / 1.349, 2), a_{x}[1])"
            for x in self.names
        ]
        guesses = summaries.withColumn("start", F.explode(F.lit([0, 1]))).selectExpr(
            *("cohort", "start"),
            *(
                f"if(start = 0, q_{x}[1], a_{x}[0]) AS m{i}"
                for i, x in enumerate(self.names)
            ),
            *(f"{spreads[i] if i == j else '0d'} AS c{i}_{j}" for i, j in self.pairs),
        )
        return self._factor(guesses)

    def _concentrate(self, measured: DataFrame) -> DataFrame:
        """Estimate each model again from the nearest ``SUPPORT`` of its rows."""
        shell = F.floor(F.log2(F.col("distance2") + 0.01) * BINS_PER_OCTAVE).alias(
            "shell"
        )
        shells = measured.groupBy("cohort", "start", shell).agg(
            F.max("log_det").alias("earlier"), *map(F.expr, self._sums())
        )
        weighted = shells.selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY cohort, start) AS rows",
            "sum(n) OVER (PARTITION BY cohort, start ORDER BY shell) - n AS nearer",
        ).withColumn(
            "taken",
            F.expr(f"least(1, greatest(0, (rows * {SUPPORT_FRACTION}d - nearer) / n))"),
        )
        totals = [name.rpartition(" AS ")[2] for name in self._sums()]
        sums = weighted.groupBy("cohort", "start", "rows", "earlier").agg(
            *(F.sum(F.col(name) * F.col("taken")).alias(name) for name in totals)
        )
        return self._model(sums, SUPPORT_FRACTION, "cohort", "start", "rows", "earlier")

    def _sums(self) -> list[str]:
        x = self.names
        return [
            "count(*) AS n",
            *(f"sum({x[i]}) AS s{i}" for i in self.axes),
            *(f"sum({x[i]} * {x[j]}) AS s{i}_{j}" for i, j in self.pairs),
        ]

    def _model(self, sums: DataFrame, share: float, *kept: str) -> DataFrame:
        """The model of a distribution from the sums of its innermost ``share``."""
        freedom = len(self.axes)
        widening = share / chi_square_cdf(
            chi_square_quantile(share, freedom), freedom + 2
        )
        moments = sums.selectExpr(
            *kept,
            *(f"s{i} / n AS m{i}" for i in self.axes),
            *(
                f"{widening}d * (s{i}_{j} - s{i} * s{j} / n) / n AS c{i}_{j}"
                for i, j in self.pairs
            ),
        )
        return self._factor(moments)

    def _factor(self, moments: DataFrame) -> DataFrame:
        """Replace the covariances ``c<i>_<j>`` by their Cholesky factor and log determinant."""
        entries = []
        for i, j in self.pairs:
            rest = " - ".join(
                [f"c{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
            )
            entry = (
                f"sqrt({rest} + {self.floors[i] ** 2}d)"
                if i == j
                else f"({rest}) / l{j}_{j}"
            )
            entries.append(f"{entry} AS l{i}_{j}")
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self.axes)
        factored = moments.selectExpr("*", *entries, f"{log_det} AS log_det")
        return factored.drop(*(f"c{i}_{j}" for i, j in self.pairs))

    def _with_distance(self, rows: DataFrame) -> DataFrame:
        """Add the squared distance ``distance2`` by forward substitution."""
        whitened = []
        for i, name in enumerate(self.names):
            rest = " - ".join([name, f"m{i}", *(f"l{i}_{k} * z{k}" for k in range(i))])
            whitened.append(f"({rest}) / l{i}_{i} AS z{i}")
        squares = " + ".join(f"z{i} * z{i}" for i in self.axes)
        return rows.selectExpr("*", *whitened, f"{squares} AS distance2")
