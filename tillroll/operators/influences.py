"""Measure how holidays, weather and discounts are associated with sale amounts."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import (
    CATEGORY_COLUMNS,
    DEFAULT_THRESHOLDS,
    ConditionThresholds,
)
from tillroll.functions.dates import format_month
from tillroll.functions.money import mean_to_cents, safe_divide
from tillroll.functions.numbers import finite_or_null
from tillroll.operators.metrics import prepare_reportable_sales
from tillroll.operators.trends import with_month

EFFECT_COLUMNS = (
    "holiday_effect",
    "rain_effect",
    "temperature_effect",
    "discount_effect",
)


def product_uplift(
    sales: DataFrame, conditions: ConditionThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each product's average sale with and without each factor, and the ratio of the two.

    A row with a missing value for a factor is excluded from that factor only.
    """
    factors = {
        "holiday": conditions.is_holiday(),
        "rain": conditions.is_rainy(),
        "high_discount": conditions.is_high_discount(),
    }
    factor_totals = (
        prepare_reportable_sales(sales)
        .dropna(subset=["product_id", "sale_amount"])
        .groupBy(
            "product_id",
            *(predicate.alias(name) for name, predicate in factors.items()),
        )
        .agg(F.count("*").alias("row_count"), F.sum("sale_amount").alias("amount"))
        .unpivot(
            ["product_id", "row_count", "amount"], list(factors), "factor", "holds"
        )
        .groupBy("product_id", "factor")
        .agg(
            F.expr("sum(if(holds, row_count, 0)) AS rows_with"),
            F.expr("sum(if(NOT holds, row_count, 0)) AS rows_without"),
            F.expr("sum(amount) FILTER (WHERE holds) AS amount_with"),
            F.expr("sum(amount) FILTER (WHERE NOT holds) AS amount_without"),
        )
    )
    avg_with, avg_without = (
        safe_divide(F.col(f"amount_{suffix}"), F.col(f"rows_{suffix}"))
        for suffix in ("with", "without")
    )
    uplift_columns = {
        "avg_with": avg_with,
        "avg_without": avg_without,
        "uplift": safe_divide(avg_with, avg_without),
    }
    return factor_totals.withColumns(uplift_columns).drop(
        "amount_with", "amount_without"
    )


def aggregate_sales_by_conditions(
    sales: DataFrame, conditions: ConditionThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate monthly sales for every combination of the four category columns, labelling subtotals ``All``.

    Sales are pre-aggregated, so the cube's sixteen grouping sets expand at most 36 rows per month.
    """
    pre_aggregated = (
        with_month(sales)
        .withColumns(conditions.classes())
        .groupBy("month", *CATEGORY_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.sum("sale_amount").alias("amount"),
            F.count("sale_amount").alias("amounts"),
        )
    )
    return (
        pre_aggregated.cube("month", *CATEGORY_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("amount").alias("total_sales"),
            mean_to_cents(F.sum("amount"), F.sum("amounts")).alias("avg_sales"),
        )
        .where("month IS NOT NULL")
        .fillna("All", list(CATEGORY_COLUMNS))
        .withColumn("month", format_month("month"))
    )


def fit_city_effects(
    sales: DataFrame,
    conditions: ConditionThresholds = DEFAULT_THRESHOLDS,
    penalty: float = 1.0,
    min_rows: int = 30,
) -> DataFrame:
    """Fit a ridge regression of sale amount on holiday, rain, temperature and discount for each city.

    Spark computes each city's means and covariances in one pass. Only the 4x4 systems are solved in Python.
    """
    variables = {
        "holiday": (
            finite_or_null(F.col("holiday_flag")) >= conditions.holiday_from
        ).cast("double"),
        "rain": (finite_or_null(F.col("precpt")) > conditions.rain_above).cast(
            "double"
        ),
        "temperature": finite_or_null(F.col("avg_temperature")),
        "discount": finite_or_null(F.col("discount")),
        "amount": F.col("sale_amount").cast("double"),
    }
    # Force zero covariance for constant variables; rounding error would otherwise produce a tiny non-zero coefficient.
    covariance_exprs = [
        f"if(min({a}) = max({a}) OR min({b}) = max({b}), 0D, covar_pop({a}, {b}))"
        for a, b in combinations_with_replacement(variables, 2)
    ]
    moments = (
        prepare_reportable_sales(sales)
        .select("city_id", *(value.alias(name) for name, value in variables.items()))
        .dropna()
        .groupBy("city_id")
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(F.avg, variables)).alias("means"),
            F.array(*map(F.expr, covariance_exprs)).alias("covariances"),
        )
        .where(F.col("row_count") >= min_rows)
    )

    @F.pandas_udf(
        ", ".join(f"{name} double" for name in ("intercept", *EFFECT_COLUMNS, "rmse"))
    )
    def fit(
        row_count: pd.Series, means: pd.Series, covariances: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            _solve_ridge(
                np.stack(means), np.stack(covariances), penalty / row_count.to_numpy()
            )
        )

    fitted = moments.withColumn("model", fit("row_count", "means", "covariances"))
    return fitted.select("city_id", "row_count", "model.*")


def _solve_ridge(
    means: np.ndarray, upper_triangles: np.ndarray, penalty_per_row: np.ndarray
) -> np.ndarray:
    """Return the intercept, coefficients and RMSE for a batch of cities. The target is the last variable."""
    num_variables = means.shape[1]
    row_indices, col_indices = np.triu_indices(num_variables)
    covariance = np.empty((len(means), num_variables, num_variables))
    covariance[:, row_indices, col_indices] = covariance[
        :, col_indices, row_indices
    ] = upper_triangles

    regularized = covariance[:, :-1, :-1] + penalty_per_row[:, None, None] * np.eye(
        num_variables - 1
    )
    coefficients = np.linalg.solve(regularized, covariance[:, :-1, -1:])[:, :, 0] + 0.0
    residual_weights = np.column_stack([-coefficients, np.ones(len(means))])
    mse = np.einsum("ci,cij,cj->c", residual_weights, covariance, residual_weights)
    return np.column_stack(
        [(means * residual_weights).sum(axis=1), coefficients, np.sqrt(mse.clip(min=0))]
    )
