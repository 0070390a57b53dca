"""Ordinary least squares from means and covariances, for any number of groups in one pass.

The moments are sufficient statistics for a linear fit and its squared error. Spark partially
aggregates them before the shuffle, so groups can be arbitrarily large. The normal equations are
then solved in column expressions, with one row per group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import all_of
from spokeflow.functions.numbers import is_finite

# Features are treated as collinear if the determinant of their correlation matrix is below this.
MIN_DETERMINANT = 1e-9
# The determinant expression grows factorially with the number of features.
MAX_FEATURES = 5


@dataclass(frozen=True)
class Regression:
    """Unregularised linear regression of ``target`` on ``features``, with an intercept.

    A fitted model is a row with ``intercept`` and ``coef``, an array of weights in feature order.
    """

    features: tuple[str, ...]
    target: str

    def __post_init__(self):
        if not 1 <= len(self.features) <= MAX_FEATURES:
            raise ValueError(f"a regression takes 1 to {MAX_FEATURES} features")

    @property
    def columns(self) -> list[str]:
        return [*self.features, self.target]

    def usable(self, df: DataFrame) -> DataFrame:
        """Keep rows whose features and target are all finite."""
        return df.filter(all_of(is_finite(F.col(name)) for name in self.columns))

    def moments(self) -> Column:
        """Aggregate ``n``, ``mean_i`` and ``cov_i_j`` into a ``moments`` struct, with the target last.

        A constant column gets its exact value as the mean and a covariance of exactly 0, which
        floating-point sums alone would not guarantee.
        """
        values = [f"double(`{name}`)" for name in self.columns]
        is_constant = [f"min({value}) = max({value})" for value in values]
        means = [
            f"if({is_constant[i]}, min({value}), avg({value}))"
            for i, value in enumerate(values)
        ]
        covariances = [
            f"if({is_constant[i]} OR {is_constant[j]}, 0, covar_pop({values[i]}, {values[j]}))"
            for i, j in self._pairs()
        ]
        return F.expr(self._packed(f"count({values[-1]})", means, covariances)).alias(
            "moments"
        )

    def fit(self, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Fit one model per group. Expects rows filtered by ``usable``; see ``solve`` for the output."""
        return self.solve(df.groupBy(*group_cols).agg(self.moments()))

    def solve(self, summaries: DataFrame) -> DataFrame:
        """Replace ``moments`` with ``intercept``, ``coef``, ``train_rows``, ``r2`` and ``is_unique``.

        If a feature is constant or features are collinear, there is no unique solution. The model
        then has zero weights and predicts the target mean.
        """
        num_features = len(self.features)
        indexes = range(num_features)
        stddevs = [f"sqrt({_cov('moments', i, i)})" for i in indexes]
        correlations = [
            f"try_divide({_cov('moments', i, j)}, {stddevs[i]} * {stddevs[j]}) AS _r{i}{j}"
            for i, j in combinations(indexes, 2)
        ]
        rhs = [
            f"try_divide({_cov('moments', i, num_features)}, {stddevs[i]}) AS _g{i}"
            for i in indexes
        ]
        matrix = [
            ["1" if i == j else f"_r{min(i, j)}{max(i, j)}" for j in indexes]
            for i in indexes
        ]

        def build_coef_sql(index: int) -> str:
            """Apply Cramer's rule to the symmetric, standardised system and restore the original scale."""
            substituted = [
                *matrix[:index],
                [f"_g{i}" for i in indexes],
                *matrix[index + 1 :],
            ]
            return f"if(is_unique, {_determinant(substituted)} / _det / {stddevs[index]}, 0)"

        has_variance = " AND ".join(f"{_cov('moments', i, i)} > 0" for i in indexes)
        explained_variance = " + ".join(
            f"coef[{i}] * {_cov('moments', i, num_features)}" for i in indexes
        )
        return (
            summaries.selectExpr("*", *correlations, *rhs)
            .selectExpr("*", f"{_determinant(matrix)} AS _det")
            .selectExpr(
                "*",
                f"({has_variance} AND _det >= {MIN_DETERMINANT}) IS TRUE AS is_unique",
            )
            .selectExpr(
                "*", f"array({', '.join(map(build_coef_sql, indexes))}) AS coef"
            )
            .selectExpr(
                *(name for name in summaries.columns if name != "moments"),
                f"{self._mean_offset('moments')} AS intercept",
                "coef",
                "moments.n AS train_rows",
                f"coalesce(try_divide({explained_variance}, {_cov('moments', num_features, num_features)}), 1) AS r2",
                "is_unique",
            )
        )

    def prediction(self) -> Column:
        """Return the prediction of a row's model, or null unless all of its features are finite."""
        terms = " + ".join(
            f"coef[{i}] * `{name}`" for i, name in enumerate(self.features)
        )
        all_finite = all_of(is_finite(F.col(name)) for name in self.features)
        return F.when(all_finite, F.expr(f"intercept + {terms}"))

    def squared_error(self, moments_col: str = "moments") -> Column:
        """Return the mean squared error of a row's model on the data summarised by ``moments_col``."""
        factors = [*(f"coef[{i}]" for i in range(len(self.features))), "-1"]
        residual_variance = " + ".join(
            f"{1 if i == j else 2} * {factors[i]} * {factors[j]} * {_cov(moments_col, i, j)}"
            for i, j in self._pairs()
        )
        return F.expr(
            f"greatest({residual_variance}, 0) + pow({self._mean_offset(moments_col)} - intercept, 2)"
        )

    def r2(self, moments_col: str = "moments") -> Column:
        """Return the R2 of a row's model on the data summarised by ``moments_col``."""
        num_features = len(self.features)
        magnitude = " + ".join(
            f"pow(coef[{i}], 2) * ({_cov(moments_col, i, i)} + pow({moments_col}.mean_{i}, 2))"
            for i in range(num_features)
        )
        tolerance = F.expr(f"1e-14 * ({magnitude})")
        return r_squared(
            self.squared_error(moments_col),
            F.col(_cov(moments_col, num_features, num_features)),
            tolerance,
        )

    def with_earlier_moments(
        self, summaries: DataFrame, order_by: str, own: str
    ) -> DataFrame:
        """Rename ``moments`` to ``own`` and replace it with the combined moments of all earlier rows.

        The window runs in a single partition, so the input must be small, such as one row per time
        period. Sums are centred on the first row's means to stay precise for values far from zero.
        """
        indexes = range(len(self.columns))
        offsets = [
            f"moments.mean_{i} - first(moments.mean_{i}) OVER (ORDER BY {order_by}) AS _d{i}"
            for i in indexes
        ]
        prior_rows_window = f"OVER (ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        count = f"sum(moments.n) {prior_rows_window}"

        def build_mean_sql(value: str) -> str:
            return f"(sum(moments.n * ({value})) {prior_rows_window} / {count})"

        means = [
            f"moments.mean_{i} - _d{i} + {build_mean_sql(f'_d{i}')}" for i in indexes
        ]
        covariances = [
            f"{build_mean_sql(f'moments.cov_{i}_{j} + _d{i} * _d{j}')} - {build_mean_sql(f'_d{i}')} * {build_mean_sql(f'_d{j}')}"
            for i, j in self._pairs()
        ]
        return summaries.selectExpr("*", *offsets).selectExpr(
            order_by,
            f"moments AS {own}",
            f"{self._packed(count, means, covariances)} AS moments",
        )

    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(len(self.columns)), 2))

    def _packed(
        self, count: str, means: Sequence[str], covariances: Sequence[str]
    ) -> str:
        fields = [
            f"{count} AS n",
            *(f"{mean} AS mean_{i}" for i, mean in enumerate(means)),
        ]
        fields += [
            f"{cov} AS cov_{i}_{j}" for cov, (i, j) in zip(covariances, self._pairs())
        ]
        return f"struct({', '.join(fields)})"

    def _mean_offset(self, moments_col: str) -> str:
        """Return SQL for the target mean minus the dot product of ``coef`` and the feature means."""
        num_features = len(self.features)
        dot_product = " + ".join(
            f"coef[{i}] * {moments_col}.mean_{i}" for i in range(num_features)
        )
        return f"({moments_col}.mean_{num_features} - ({dot_product}))"


def r_squared(
    squared_error: Column, variance: Column, tolerance: Column | float = 0.0
) -> Column:
    """1 - SSE/SST. For a constant target it is 1 if the error is within ``noise`` of 0, else 0."""
    is_perfect = (squared_error <= tolerance).cast("double")
    return F.when(variance > 0, 1 - squared_error / variance).otherwise(is_perfect)


def _cov(moments_col: str, i: int, j: int) -> str:
    return f"{moments_col}.cov_{min(i, j)}_{max(i, j)}"


def _determinant(matrix: Sequence[Sequence[str]]) -> str:
    """Return SQL for the determinant of a matrix of SQL terms, by first-row cofactor expansion."""
    if len(matrix) == 1:
        return matrix[0][0]
    terms = []
    for column, entry in enumerate(matrix[0]):
        minor = [[*row[:column], *row[column + 1 :]] for row in matrix[1:]]
        terms.append(f"{'-' if column % 2 else '+'} {entry} * {_determinant(minor)}")
    return f"({' '.join(terms)})"
