"""Per-group Mahalanobis distances from minimum covariance determinant (MCD) estimates, using built-in expressions.

The MCD estimate is the mean and covariance of the most concentrated subset of a group. It is computed with the
concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the points nearest to the current estimate,
then refit. Two initializations run in parallel, the classical estimate and a diagonal covariance centered on the
medians, and the one with the smaller final determinant is selected.

Each step is one aggregation over all points. It sums their moments into narrow distance bins, so a group's points are
never sorted or collected. Coordinates are integers, which makes the sums exact and independent of the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.steps import is_broadcastable, materialize

_BINS_PER_DOUBLING = 16


def chi_square_tail(value: float, dof: int) -> float:
    """Return the probability that a chi-square variable exceeds ``value`` (the survival function)."""
    half_value, first_power = value / 2, dof % 2 / 2
    terms = (
        half_value ** (first_power + i) / math.gamma(first_power + i + 1)
        for i in range(dof // 2)
    )
    return dof % 2 * math.erfc(math.sqrt(half_value)) + math.exp(-half_value) * sum(
        terms
    )


def chi_square_cutoff(tail_prob: float, dof: int) -> float:
    """Return the critical value that a chi-square variable exceeds with probability ``tail_prob``."""
    low, high = 0.0, 2000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_tail(mid, dof) > tail_prob else (low, mid)
    return high


def fit_robust_covariance(
    points: DataFrame,
    min_stds: Sequence[float],
    support: float = 0.75,
    num_steps: int = 4,
) -> DataFrame:
    """Estimate the ``center``, inverse covariance (``precision``) and ``log_determinant`` of each ``cohort``.

    Args:
        points: rows with a non-null ``cohort`` and a ``point``, an array of integers of moderate magnitude.
        min_stds: the minimum standard deviation per dimension. The squares are added to the covariance diagonal to keep
            the matrix invertible when most points share a coordinate value.
        support: the fraction of a cohort used for its estimate. The rest may be arbitrary outliers.
        num_steps: the number of concentration steps.
    """
    dims = range(len(min_stds))
    pairs = list(combinations_with_replacement(dims, 2))
    terms = {"n": "1L"} | {f"s{i}": f"point[{i}]" for i in dims}
    terms |= {f"s{i}_{j}": f"bigint(point[{i}]) * point[{j}]" for i, j in pairs}
    moments = [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]
    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    correction = support / (
        1
        - chi_square_tail(
            chi_square_cutoff(1 - support, len(min_stds)), len(min_stds) + 2
        )
    )

    def estimate_sql(
        scale: float, center: str = f"array({', '.join(f's{i} / n' for i in dims)})"
    ) -> str:
        def entry_sql(i: int, j: int) -> str:
            return f"{scale}D * (s{min(i, j)}_{max(i, j)} / n - s{i} / n * (s{j} / n)) + {(i == j) * min_stds[i] ** 2}D"

        rows = (f"array({', '.join(entry_sql(i, j) for j in dims)})" for i in dims)
        return f"{center}, array({', '.join(rows)})"

    medians = F.array(*(F.median(F.col("point")[i]) for i in dims)).alias("medians")
    init_sql = f"stack(2, 0, {estimate_sql(1)}, 1, {estimate_sql(0, 'medians')}) AS (start, center, covariance)"
    estimates = materialize(
        _invert_covariance(
            points.groupBy("cohort")
            .agg(medians, *moments)
            .selectExpr("cohort", init_sql)
        )
    )
    join_hint = "broadcast" if is_broadcastable(estimates) else "merge"

    distance_bin = F.floor(
        F.log2(squared_mahalanobis(len(min_stds)) + 0.01) * _BINS_PER_DOUBLING
    ).alias("shell")
    window = Window.partitionBy("cohort", "start")
    in_support = F.sum("n").over(window.orderBy("shell")) - F.col(
        "n"
    ) < support * F.sum("n").over(window)
    for _ in range(num_steps):
        bins = (
            points.join(estimates.hint(join_hint), "cohort")
            .groupBy("cohort", "start", distance_bin)
            .agg(*moments)
        )
        support_bins = bins.withColumn("is_inside", in_support).filter("is_inside")
        totals = support_bins.groupBy("cohort", "start").agg(
            *(F.sum(name).alias(name) for name in terms)
        )
        updated = totals.selectExpr(
            "cohort",
            "start",
            f"stack(1, {estimate_sql(correction)}) AS (center, covariance)",
        )
        estimates = materialize(_invert_covariance(updated))

    best = F.min(F.struct("log_determinant", "start", "center", "precision")).alias(
        "best"
    )
    return (
        estimates.groupBy("cohort").agg(best).select("cohort", "best.*").drop("start")
    )


def squared_mahalanobis(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, using the row's ``center`` and ``precision`` columns."""
    terms = (
        f"{1 if i == j else 2} * precision[{i}][{j}] * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(num_dims), 2)
    )
    return F.expr(" + ".join(terms))


def _invert_covariance(estimates: DataFrame) -> DataFrame:
    """Invert ``covariance`` by in-place Gauss-Jordan elimination. The determinant is the product of the pivots."""
    inverse_sql = """
        aggregate(
            sequence(0, size(covariance) - 1),
            named_struct('precision', covariance, 'log_determinant', 0D),
            (was, k) -> named_struct(
                'precision', transform(was.precision, (line, i) -> transform(line, (entry, j) -> CASE
                    WHEN i = k THEN if(j = k, 1, entry) / line[k]
                    WHEN j = k THEN -entry / was.precision[k][k]
                    ELSE entry - line[k] * was.precision[k][j] / was.precision[k][k] END)),
                'log_determinant', was.log_determinant + ln(was.precision[k][k])))"""
    return estimates.selectExpr(
        "cohort", "start", "center", f"inline(array({inverse_sql}))"
    )
